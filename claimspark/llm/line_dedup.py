"""Drop lines that many documents repeat, such as menus, footers and licence lines.

Two Bloom filters, for line hashes seen in one and in two documents, let every
task tell which of its lines may repeat at all.  Only those lines are shuffled,
to count their documents exactly; all other lines stay where they are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.llm.seen_filters import seen_filters
from claimspark.llm.text import Batches, as_batch, numbers, original_id, slices, text_rows
from claimspark.session import store, tune

SUSPECTS = pa.schema([("id", pa.int64()), ("twin", pa.int32()), ("line", pa.binary())])
KEPT = pa.schema([("id", pa.int64()), ("text", pa.binary()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])


def line_key(line: bytes) -> bytes:
    """A line without white space at its ends, in lower case (ASCII only, for both)."""
    return line.strip().lower()


def _keys(text: bytes, min_chars: int) -> list[bytes]:
    """The distinct keys of a text that are long enough to be judged."""
    found = {line_key(line) for line in text.split(b"\n")}
    return [k for k in found if len(k) >= min_chars and (min_chars < 2 or len(k.decode()) >= min_chars)]


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False, filter_bits: int = 2**27
) -> DataFrame:
    """``(doc_id, text, n_lines, n_dropped)`` of every document of ``docs (doc_id, text)``.

    A line whose key has ``min_chars`` characters or more and stands in
    ``min_docs`` documents or more is dropped from all of them; with
    ``keep_first`` the document with the smallest id keeps the first such line.
    ``n_lines`` counts the lines before dropping.  A null or empty text is one
    empty line.  Each row counts as a document, repeated rows too; other
    columns are ignored; an empty table gives an empty result.
    ``filter_bits`` is the size of each Bloom filter (a power of two).
    """
    tune(docs.sparkSession)
    rows = text_rows(docs)

    def hashes(batch: pa.RecordBatch) -> np.ndarray:
        keys = (k for text in batch.column("text").to_pylist() for k in _keys(text, min_chars))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)

    seen = docs.sparkSession.sparkContext.broadcast(seen_filters(rows.select("text"), hashes, filter_bits))

    def suspects(batches: Batches) -> Batches:
        for batch in slices(batches):
            per_doc = [_keys(text, min_chars) for text in batch.column("text").to_pylist()]
            keys = [k for own in per_doc for k in own]
            owner = np.repeat(np.arange(len(per_doc)), [len(own) for own in per_doc])
            found = np.flatnonzero(seen.value.seen_twice(np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64)))
            yield as_batch(
                SUSPECTS, id=numbers(batch, "id")[owner[found]], twin=numbers(batch, "twin")[owner[found]], line=[keys[i] for i in found]
            )

    suspected = rows.mapInArrow(suspects, "id long, twin int, line binary")
    counts = suspected.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first"))
    repeated = store(counts.filter(F.col("n") >= min_docs).select("line", "first"), "repeated-lines")
    dropped = (
        suspected.join(repeated, "line")
        .groupBy("id", "twin")
        .agg(F.collect_set(F.struct("line", (F.lit(keep_first) & (F.col("id") == F.col("first"))).alias("keeps"))).alias("repeated"))
    )

    def cut(batches: Batches) -> Batches:
        for batch in slices(batches):
            out: dict[str, list] = {"text": [], "n_lines": [], "n_dropped": []}
            for text, repeated in zip(batch.column("text").to_pylist(), batch.column("repeated").to_pylist(), strict=True):
                lines = text.split(b"\n")
                keeps = {r["line"]: r["keeps"] for r in repeated or ()}
                kept = []
                for line in lines:
                    key = line_key(line) if keeps else None
                    if key not in keeps:
                        kept.append(line)
                    elif keeps[key]:
                        kept.append(line)
                        keeps[key] = False
                out["text"].append(b"\n".join(kept))
                out["n_lines"].append(len(lines))
                out["n_dropped"].append(len(lines) - len(kept))
            yield as_batch(KEPT, id=batch.column("id"), **out)

    return (
        rows.join(dropped, ["id", "twin"], "left").select("id", "text", "repeated")
        .mapInArrow(cut, "id long, text binary, n_lines long, n_dropped long")
        .select(original_id().alias("doc_id"), F.col("text").cast("string").alias("text"), "n_lines", "n_dropped")
    )
