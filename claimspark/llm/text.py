"""Shared handling of document rows: ids, whole texts as bytes, and word hashes.

Words are runs without ASCII white space, which is what ``bytes.split()``
gives; ``bytes.lower()`` lower-cases A-Z only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Batches = Iterator[pa.RecordBatch]

NO_ID = -(2**63)

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def text_rows(docs: DataFrame, *more: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, twin, text)`` of every row, and ``more`` columns.

    ``id`` replaces a null id by the smallest long, ``text`` is UTF-8 with null
    as empty, and ``twin`` tells rows apart that share an id but not the text.
    Rows equal in both are one document listed repeatedly.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"),
        F.hash(text).alias("twin"),
        text.cast("binary").alias("text"),
        *more,
    )


def original_id(column: str = "id") -> Column:
    return F.when(F.col(column) != NO_ID, F.col(column))


def slices(batches: Batches, rows: int = 1024) -> Batches:
    """The same rows in smaller batches, which bounds what their arrays take at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def numbers(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words in order, and each text's number of words."""
    hashes = [np.zeros(0, np.uint64)]
    for text in texts:
        words = text.split()
        hashes.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    return np.concatenate(hashes), np.array([len(h) for h in hashes[1:]], np.int64)


def places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word of the texts laid end to end: its text's index and its place in that text."""
    owner = np.repeat(np.arange(len(counts)), counts)
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else np.zeros(0, np.int64)
    return owner, np.arange(len(owner)) - starts[owner]


def sequence_hashes(words: np.ndarray, n: int, factor: int) -> np.ndarray:
    """The hash of each run of ``n`` words, as a polynomial in ``factor`` built by doubling."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    power = lambda k: np.uint64(pow(factor, k, 2**64))
    done, size, part, width = None, 0, words, 1
    while True:
        if n & width:
            done = part if done is None else done[: len(done) - width] * power(width) + part[size:]
            size += width
        if size == n:
            return done[: len(words) - n + 1]
        part = part[: len(part) - width] * power(width) + part[width:]
        width *= 2


def as_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


