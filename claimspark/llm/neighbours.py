"""Nearest neighbours by counting collisions along random directions.

A block of vectors is projected on random orthonormal directions, and its rows
are sorted along each.  For a query, a window opens around its own projection
on every direction, as wide as a search radius; a vector collides with the
query on each direction whose window holds it.  Near vectors collide on most
directions, so only those above a number of collisions are compared exactly.
The radius grows, and the windows with it, until the wanted number of
neighbours lies within the radius.

The windows widen in place, so each row is counted once per direction however
often the radius grows, and the last radius is the distance of the last
neighbour found.  No number of candidates ends the search early.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.dataset
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.llm.text import Batches, as_batch, numbers
from claimspark.llm.vectors import matrix, usable_vectors
from claimspark.session import new_work_dir, tune

FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

# A vector as far away as the search radius differs from the query by radius / sqrt(length) on an average direction;
# windows reach WIDTH times as far, so that it collides on about 68 % of the directions.
DIRECTIONS, COLLISIONS, WIDTH, GROWTH = 64, 0.62, 1.0, 1.5
BLOCK_ROWS, QUERY_ROWS = 1 << 15, 256


def directions(length: int, count: int, seed: int = 7) -> np.ndarray:
    """``count`` random unit vectors as columns, orthogonal to each other in groups of ``length``."""
    random = np.random.default_rng(seed)
    groups = [np.linalg.qr(random.standard_normal((length, length)))[0] for _ in range(-(-count // length))]
    return np.concatenate(groups, axis=1)[:, :count]


class CollisionIndex:
    """A block of vectors, sorted along each direction."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, along: np.ndarray, collisions: float):
        self.ids, self.vectors, self.along = ids, vectors, along
        self.needed = int(np.ceil(collisions * along.shape[1]))
        projected = (vectors @ along).T
        self.order = np.argsort(projected, axis=1)
        self.sorted = np.take_along_axis(projected, self.order, axis=1)

    def _windows(self, at: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first and last places of each query's window (a column) on each direction (a row)."""
        ends = [(np.searchsorted(s, q - half), np.searchsorted(s, q + half, side="right")) for s, q in zip(self.sorted, at, strict=True)]
        return np.array([e[0] for e in ends]), np.array([e[1] for e in ends])

    def _first_radius(self, at: np.ndarray, k: int) -> np.ndarray:
        """A width at which about half of the windows hold ``k`` rows."""
        last = self.sorted.shape[1] - 1
        gaps = []
        for s, q in zip(self.sorted, at, strict=True):
            place = np.searchsorted(s, q)
            gaps.append(np.minimum(abs(q - s[np.maximum(place - k, 0)]), abs(s[np.minimum(place + k - 1, last)] - q)))
        return np.median(gaps, axis=0)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` nearest rows of this block for every query, as ``(query number, row, distance)``."""
        rows, scale = len(self.ids), np.sqrt(queries.shape[1]) / WIDTH
        at = (queries @ self.along).T
        half = self._first_radius(at, k)
        counts = np.zeros((len(queries), rows), np.int32)
        low = high = np.array([np.searchsorted(s, q) for s, q in zip(self.sorted, at, strict=True)])
        best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in queries]
        active = np.arange(len(queries))
        while len(active):
            new_low, new_high = self._windows(at[:, active], half[active])
            new_low, new_high = np.minimum(new_low, low), np.maximum(new_high, high)
            still = []
            for i, q in enumerate(active):
                fresh = self._collided(counts[q], new_low[:, i], low[:, i], high[:, i], new_high[:, i])
                if len(fresh):
                    best[q] = self._nearest(best[q], fresh[self.ids[fresh] != query_ids[q]], queries[q], k)
                radius, found = half[q] * scale, best[q][1]
                if (len(found) == k and found[-1] <= radius) or (new_high[:, i] - new_low[:, i] == rows).all():
                    continue
                wider = found[-1] if len(found) == k else radius * GROWTH
                half[q] = wider / scale * (1 + 1e-12) if wider > radius else np.inf
                still.append(i)
            low, high, active = new_low[:, still], new_high[:, still], active[still]
        owner = np.repeat(np.arange(len(queries)), [len(b[0]) for b in best])
        return owner, np.concatenate([b[0] for b in best]), np.concatenate([b[1] for b in best])

    def _collided(self, counts: np.ndarray, new_low, low, high, new_high) -> np.ndarray:
        """Count the rows that the wider windows take in; returns those that now have enough collisions."""
        parts = [o[a:b] for o, a, b in zip(self.order, new_low, low, strict=True) if a < b]
        parts += [o[a:b] for o, a, b in zip(self.order, high, new_high, strict=True) if a < b]
        if not parts:
            return np.zeros(0, np.int64)
        before = counts < self.needed
        np.add(counts, np.bincount(np.concatenate(parts), minlength=len(counts)), out=counts, casting="unsafe")
        return np.flatnonzero(before & (counts >= self.needed))

    def _nearest(self, best: tuple[np.ndarray, np.ndarray], rows: np.ndarray, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        apart = self.vectors[rows] - query
        distance = np.sqrt((apart * apart).sum(axis=1))
        if len(distance) > k:
            close = distance <= np.partition(distance, k - 1)[k - 1]
            rows, distance = rows[close], distance[close]
        rows, distance = np.concatenate([best[0], rows]), np.concatenate([best[1], distance])
        first = np.lexsort((self.ids[rows], distance))[:k]
        return rows[first], distance[first]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, number_of_directions: int = DIRECTIONS, collisions: float = COLLISIONS
) -> DataFrame:
    """The ``k`` rows of ``vectors (vec_id, embedding)`` nearest to each row of ``queries``, by Euclidean distance.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    distance; equal distances rank by vec_id.  A row is no neighbour of a query
    with its own vec_id, and a query has fewer neighbours if there are no more.
    A neighbour can be missed if it collides on fewer than the share
    ``collisions`` of the directions; every reported distance is exact.

    Rows without a vec_id, or whose vector is null, zero throughout, or holds a
    null or non-finite component, take no part, nor do vectors of another length
    than most (see :func:`usable_vectors`).  Of queries that share a vec_id, the
    one with the smallest vector counts.  Other columns are ignored; an empty
    table gives an empty result.

    The queries are stored once in the shared folder.  Every task reads its
    vectors in blocks of bounded size and takes the stored queries against each
    block, a few at a time, so neither table is held whole anywhere.
    """
    spark = tune(vectors.sparkSession)
    rows, length = usable_vectors(vectors.filter(F.col("vec_id").isNotNull()), zero=False)
    asked, _ = usable_vectors(queries.filter(F.col("vec_id").isNotNull()), zero=False)
    asked = asked.filter(F.size("vector") == length).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    folder = new_work_dir(spark, "neighbour-queries")
    asked.write.parquet(folder)

    def search(batches: Batches) -> Batches:
        store, path = fs.FileSystem.from_uri(folder)
        stored = pa.dataset.dataset(path, filesystem=store, format="parquet")
        along = directions(length, number_of_directions)
        for ids, block in _blocks(batches, length):
            index = CollisionIndex(ids, block, along, collisions)
            for some in stored.to_batches(batch_size=QUERY_ROWS, batch_readahead=1, fragment_readahead=1):
                if some.num_rows:
                    query_ids = numbers(some, "vec_id")
                    owner, found, distance = index.search(query_ids, matrix(some.column("vector"), length), k)
                    yield as_batch(FOUND, query_id=query_ids[owner], vec_id=ids[found], score=distance)

    found = rows.mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _blocks(batches: Batches, length: int):
    """The rows of a task in blocks of up to ``BLOCK_ROWS`` rows: their ids and vectors."""
    held, count = [], 0
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.slice(first, BLOCK_ROWS)
            if held and count + part.num_rows > BLOCK_ROWS:
                yield tuple(np.concatenate(c) for c in zip(*held, strict=True))
                held, count = [], 0
            held.append((numbers(part, "vec_id"), matrix(part.column("vector"), length)))
            count += part.num_rows
    if count:
        yield tuple(np.concatenate(c) for c in zip(*held, strict=True))
