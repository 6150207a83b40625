"""Remove passages that already stand earlier in the corpus.

Every document is cut into non-overlapping blocks of half a window, and the
blocks' hashes are indexed.  Any passage of a full window that occurs twice
holds a whole block of the other occurrence, so probing the index with every
rolling block finds all places where a repeat can be; the rest of the corpus is
never shuffled.  Hits are extended to maximal exact repeats: the windows around
them are matched by their whole word sequence, and overlapping matches merge.

Repeats within one task are settled there, and only a window's first occurrence
in each task is compared across tasks, so a passage that a third of all
documents share stays small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.llm.seen_filters import seen_filters
from claimspark.llm.text import Batches, as_batch, hashed_words, numbers, original_id, places, sequence_hashes, slices, text_rows
from claimspark.session import tune

# Two odd factors: together they name a word sequence by 128 bits.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

# a, b: the window's hashes, null for a run of repeats that is already settled.
FOUND = pa.schema(
    [("a", pa.int64()), ("b", pa.int64()), ("id", pa.int64()), ("twin", pa.int32()), ("start", pa.int32()), ("windows", pa.int32())]
)
KEPT = pa.schema([("id", pa.int64()), ("text", pa.binary()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def _blocks(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all rolling blocks, which of them lie within one text, and which are the indexed ones."""
    rolling = sequence_hashes(words, size, FACTORS[0])
    owner, place = places(counts)
    owner, place = owner[: len(rolling)], place[: len(rolling)]
    whole = place + size <= counts[owner]
    return rolling, whole, whole & (place % size == 0)


def _windows_with_hits(hit: np.ndarray, window: int, block: int) -> np.ndarray:
    """Starts of the windows that hold at least one hit block."""
    before = np.concatenate([[0], np.cumsum(hit)])
    span = window - block + 1
    return np.flatnonzero(before[span:] > before[:-span]) if len(hit) >= span else np.zeros(0, np.int64)


def drop_repeated_passages(docs: DataFrame, window: int = 20, filter_bits: int = 2**28) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)`` of every document of ``docs (doc_id, text)``.

    A word is removed if it lies in ``window`` consecutive words that also
    start earlier: in a document with a smaller id, or further up in the same
    one.  Windows are judged on the input.  Kept words are joined by one space;
    a null, empty or blank text has no words.  A null id comes before all
    others.  Rows equal in id and text are one document listed repeatedly and
    are not repeats of each other.  Other columns are ignored.
    ``filter_bits`` is the size of each index filter (a power of two).
    """
    tune(docs.sparkSession)
    rows = text_rows(docs)
    block = (window + 1) // 2

    def indexed(batch: pa.RecordBatch) -> np.ndarray:
        rolling, _, aligned = _blocks(*hashed_words(batch.column("text").to_pylist()), block)
        return rolling[aligned]

    index = docs.sparkSession.sparkContext.broadcast(seen_filters(rows.select("text"), indexed, filter_bits))

    def probe(batches: Batches) -> Batches:
        for batch in slices(batches, 2048):
            ids, twins = numbers(batch, "id"), numbers(batch, "twin")
            order = np.lexsort([twins, ids])
            texts = batch.column("text").to_pylist()
            words, counts = hashed_words([texts[i] for i in order])
            rolling, whole, aligned = _blocks(words, counts, block)
            # An indexed block always finds itself, so it has to be there twice.
            hit = np.where(aligned, index.value.seen_twice(rolling), index.value.seen_once(rolling)) & whole
            at = _windows_with_hits(hit, window, block)
            owner, place = places(counts)
            at = at[place[at] + window <= counts[owner[at]]]
            a, b = (sequence_hashes(words, window, f)[at] for f in FACTORS)
            ids, twins, place = ids[order][owner[at]], twins[order][owner[at]], place[at]

            # Windows are in document order; equal ones stand together after a stable sort.
            by = np.argsort(a, kind="stable")
            new = np.ones(len(by), bool)
            new[1:] = (a[by][1:] != a[by][:-1]) | (b[by][1:] != b[by][:-1])
            first = by[np.maximum.accumulate(np.where(new, np.arange(len(by)), 0))]
            same = (ids[first] == ids[by]) & (twins[first] == twins[by]) & (place[first] == place[by])
            later = np.zeros(len(by), bool)
            later[by] = ~new & ~same

            yield as_batch(
                FOUND, a=a[~later].view(np.int64), b=b[~later].view(np.int64), id=ids[~later], twin=twins[~later],
                start=place[~later], windows=np.ones(np.count_nonzero(~later), np.int32),
            )
            ids, twins, place, at = ids[later], twins[later], place[later], at[later]
            starts = np.flatnonzero(np.diff(at, prepend=-2) != 1) if len(at) else np.zeros(0, np.int64)
            none = pa.nulls(len(starts), pa.int64())
            yield as_batch(
                FOUND, a=none, b=none, id=ids[starts], twin=twins[starts], start=place[starts],
                windows=np.diff(np.append(starts, len(at))),
            )

    found = rows.mapInArrow(probe, "a long, b long, id long, twin int, start int, windows int")
    settled = found.filter(F.col("a").isNull()).select("id", "twin", "start", "windows")
    earliest_first = Window.partitionBy("a", "b").orderBy("id", "twin", "start")
    across = (
        found.filter(F.col("a").isNotNull()).withColumn("nth", F.rank().over(earliest_first))
        .filter(F.col("nth") > 1).select("id", "twin", "start", "windows")
    )
    repeats = settled.union(across).groupBy("id", "twin").agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows")
    )

    def cut(batches: Batches) -> Batches:
        for batch in slices(batches):
            out: dict[str, list] = {"text": [], "n_words": [], "n_removed": []}
            for text, starts, windows in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "windows")), strict=True):
                words = text.split()
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, np.array(starts or (), np.int64), 1)
                np.add.at(change, np.array(starts or (), np.int64) + np.array(windows or (), np.int64) + (window - 1), -1)
                kept = [w for w, covers in zip(words, np.cumsum(change).tolist(), strict=False) if not covers] if starts else words
                out["text"].append(b" ".join(kept))
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
            yield as_batch(KEPT, id=batch.column("id"), **out)

    return (
        rows.join(repeats, ["id", "twin"], "left").select("id", "text", "starts", "windows")
        .mapInArrow(cut, "id long, text binary, n_words long, n_removed long")
        .select(original_id().alias("doc_id"), F.col("text").cast("string").alias("text"), "n_words", "n_removed")
    )
