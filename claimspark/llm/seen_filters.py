"""A pair of Bloom filters, for hashes seen at least once and at least twice.

Each task fills its own pair from the rows it reads; the pairs are merged block
by block, and a hash that two tasks have each seen once counts as seen twice.
The filters have a fixed size, whatever the input.  They never miss a repeat;
when they fill up, more hashes look repeated, which costs time in the exact
step that follows, not correctness.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from claimspark.llm.text import Batches, as_batch, slices

BLOCK = 8192
PARTS = pa.schema([("block", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])


class SeenFilters:
    """Hashes seen once and twice, in filters of ``bits`` bits (a power of two) each."""

    def __init__(self, bits: int, probes: int = 3):
        self.bits, self.probes = bits, probes
        self.once = np.zeros(bits // 8, np.uint8)
        self.twice = np.zeros(bits // 8, np.uint8)

    def _bits(self, hashes: np.ndarray):
        step = (hashes >> np.uint64(33)) | np.uint64(1)
        for i in range(self.probes):
            at = (hashes + np.uint64(i) * step) & np.uint64(self.bits - 1)
            yield (at >> np.uint64(3)).astype(np.int64), (at & np.uint64(7)).astype(np.uint8)

    def _set(self, field: np.ndarray, hashes: np.ndarray) -> None:
        for byte, bit in self._bits(hashes):
            for k in range(8):  # one bit at a time, so that equal bytes in one call do not undo each other
                own = byte[bit == k]
                field[own] |= np.uint8(1 << k)

    def _has(self, field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for byte, bit in self._bits(hashes):
            found &= (field[byte] >> bit) & 1 == 1
        return found

    def add(self, hashes: np.ndarray) -> None:
        each, counts = np.unique(hashes, return_counts=True)
        self._set(self.twice, each[(counts > 1) | self._has(self.once, each)])
        self._set(self.once, each)

    def seen_once(self, hashes: np.ndarray) -> np.ndarray:
        return self._has(self.once, hashes)

    def seen_twice(self, hashes: np.ndarray) -> np.ndarray:
        return self._has(self.twice, hashes)


def _merge(batches: Batches) -> Batches:
    """Merge the parts of each block; a task holds the blocks that it was dealt, once each."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for block, once, twice in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            once, twice = np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)
            if block in merged:
                a, b = merged[block]
                merged[block] = (a | once, b | twice | (a & once))
            else:
                merged[block] = (once, twice)
    for block, (once, twice) in merged.items():
        yield as_batch(PARTS, block=[block], once=[once.tobytes()], twice=[twice.tobytes()])


def seen_filters(rows: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], bits: int, probes: int = 3) -> SeenFilters:
    """Filters over ``hashes(batch)`` of all ``rows``.

    The rows are read by one task per core, without a shuffle, so that the
    parts to merge grow with the cluster and not with the input.
    """

    def fill(batches: Batches) -> Batches:
        own = SeenFilters(bits, probes)
        for batch in slices(batches):
            own.add(hashes(batch))
        for block in range(0, bits // 8, BLOCK):
            once = own.once[block : block + BLOCK]
            if once.any():
                yield as_batch(PARTS, block=[block // BLOCK], once=[once.tobytes()], twice=[own.twice[block : block + BLOCK].tobytes()])

    schema = "block int, once binary, twice binary"
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    merged = rows.coalesce(tasks).mapInArrow(fill, schema).repartition(tasks, "block").mapInArrow(_merge, schema)
    whole = SeenFilters(bits, probes)
    for part in merged.toLocalIterator():
        at = part.block * BLOCK
        whole.once[at : at + BLOCK] = np.frombuffer(part.once, np.uint8)
        whole.twice[at : at + BLOCK] = np.frombuffer(part.twice, np.uint8)
    return whole
