"""Near-duplicate groups by SimHash fingerprints and covering hash tables.

A fingerprint has 64 bits, set by the majority of the document's shingle
hashes.  To find all pairs of fingerprints within ``radius`` bits, every bit
gets a vector of ``radius + 1`` bits, and each non-zero vector gives one table,
whose mask keeps the bits at an odd overlap with it.  Fewer differing bits than
dimensions always leave a vector that overlaps none of them, so such a pair
agrees in at least one table: nothing within the radius is missed.

Equal fingerprints are linked by grouping, so only distinct ones enter the
tables.  Within a bucket only as many links are emitted as connect it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.llm.text import NO_ID, Batches, as_batch, numbers, original_id, text_rows
from claimspark.operators.graph import connected_components
from claimspark.session import store, tune

PRINTS = pa.schema([("id", pa.int64()), ("twin", pa.int32()), ("print", pa.int64())])
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
BITS, SEED, CHUNK = 64, 42, 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    ones = sum(
        np.unpackbits(hashes[i : i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        for i in range(0, len(hashes), CHUNK)
    )
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def covering_masks(radius: int) -> list[int]:
    """One mask per non-zero vector of ``radius + 1`` bits."""
    tables = 2 ** (radius + 1) - 1
    return [sum(1 << bit for bit in range(BITS) if ((bit % tables + 1) & v).bit_count() % 2) for v in range(1, tables + 1)]


def _connect(run: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all prints of equal ``run`` that lie within the radius.

    Prints are compared with the next, the next but one, and so on, as long as
    a run reaches that far.  Pairs that earlier links connect are left out.
    """
    root = np.arange(len(prints))
    links = []
    at = np.arange(len(prints))
    for step in range(1, len(prints)):
        at = at[at + step < len(prints)]
        at = at[run[at] == run[at + step]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= radius]
        near = near[root[near] != root[near + step]]
        if len(near):
            links.append((near, near + step))
            a, b = root[near], root[near + step]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    a, b = (np.concatenate([link[i] for link in links]) if links else np.zeros(0, np.int64) for i in (0, 1))
    return prints[a], prints[b]


def _link_buckets(radius: int):
    def link(batches: Batches) -> Batches:
        """Rows come sorted by bucket; the last bucket of a batch waits for the next batch."""
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def links(tables: np.ndarray, buckets: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            run = np.cumsum((np.diff(tables, prepend=-1) != 0) | (np.diff(buckets, prepend=0) != 0))
            a, b = _connect(run, prints.view(np.uint64), radius)
            return as_batch(LINKS, a=a.view(np.int64), b=b.view(np.int64))

        for batch in batches:
            new = tuple(numbers(batch, c) for c in ("table", "bucket", "print"))
            if not batch.num_rows:
                continue
            last = np.flatnonzero((new[0] != new[0][-1]) | (new[1] != new[1][-1]))
            cut = last[-1] + 1 if len(last) else 0
            if held and (cut or (held[-1][0][-1], held[-1][1][-1]) != (new[0][0], new[1][0])):
                yield links(*(np.concatenate(c) for c in zip(*held, tuple(c[:cut] for c in new), strict=True)))
                held = []
            elif cut:
                yield links(*(c[:cut] for c in new))
            held.append(tuple(c[cut:] for c in new))
        if held:
            yield links(*(np.concatenate(c) for c in zip(*held, strict=True)))

    return link


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """Group the documents of ``docs (doc_id, text)`` whose fingerprints are linked by up to ``radius`` bits.

    Returns one row per row of ``docs``: ``doc_id``, ``twin`` (tells rows apart
    that share an id but not the text), ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest doc_id reachable over any number of links.
    Shingles ignore the case of A-Z; a text of fewer words is one shingle, and
    all texts without words, null included, share fingerprint 0.  A null id is
    the smallest.  Other columns are ignored; an empty table gives an empty result.
    """
    tune(docs.sparkSession)

    def prints(batches: Batches) -> Batches:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield as_batch(PRINTS, id=batch.column("id"), twin=batch.column("twin"), print=found.view(np.int64))

    rows = store(text_rows(docs).mapInArrow(prints, "id long, twin int, print long"), "fingerprints")
    distinct = store(rows.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    masks = F.array(*(F.lit(m - 2**64 if m >= 2**63 else m) for m in covering_masks(radius)))
    buckets = (
        distinct.select("print", F.posexplode(masks).alias("table", "mask"))
        .select("table", F.col("print").bitwiseAND(F.col("mask")).alias("bucket"), "print")
        .repartition("table", "bucket").sortWithinPartitions("table", "bucket")
    )
    links = buckets.mapInArrow(_link_buckets(radius), "a long, b long")
    components = connected_components(links, "a", "b")
    reach = distinct.join(components, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    smallest = reach.groupBy("component").agg(F.min("first").alias("smallest"))
    groups = store(reach.join(smallest, "component").select("print", "smallest"), "fingerprint-groups")
    return rows.join(groups, "print").select(
        original_id().alias("doc_id"), "twin", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        original_id("smallest").alias("component_id"),
    )


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """The rows of ``docs``, with all their columns, less all but one of each near-duplicate group.

    The document with the smallest id stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    is_first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    stays = (
        groups.filter(is_first).groupBy("component_id").agg(F.min("twin").alias("twin"))
        .select(F.coalesce("component_id", F.lit(NO_ID)).alias("id"), "twin")
    )
    keyed = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.hash(F.coalesce(F.col("text"), F.lit(""))).alias("twin"),
    )
    return keyed.join(stays, ["id", "twin"]).dropDuplicates(["id", "twin"]).select("row.*")
