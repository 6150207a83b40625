"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are turned into integers, so every sum, distance and tie is exact and
results do not depend on how the rows are spread.

Each part position is handled by itself.  The rows of a task are sorted along
a Hilbert curve through the space of that part and cut into flat blocks of
neighbours, which keep the smallest and largest value per component and the sum
of their rows.  In a round, the distances from a block's box to the entries
leave a short list of those that can be nearest to any of its rows.  If one
entry is left, the block's sum goes to it as a whole; otherwise the rows are
compared with the entries on the list only.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.llm.text import Batches, as_batch, numbers
from claimspark.llm.vectors import matrix, usable_vectors
from claimspark.session import store, tune

CHUNK_ROWS, BLOCK_ROWS = 1 << 14, 128

BLOCKS = "part int, rows long, low array<long>, high array<long>, total array<long>, members binary"
BLOCKS_ARROW = pa.schema([
    ("part", pa.int32()), ("rows", pa.int64()), *((c, pa.list_(pa.int64())) for c in ("low", "high", "total")), ("members", pa.binary()),
])
SHARES = pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("place", pa.int32()), ("total", pa.int64()), ("rows", pa.int64())])


@dataclass
class Codebooks:
    """Per part position, the components it covers and its entries, one per row."""

    places: list[tuple[int, int]]
    entries: list[np.ndarray]

    def sha256(self) -> str:
        numbers_in_order = (str(x) for book in self.entries for x in book.reshape(-1).tolist())
        return hashlib.sha256(",".join(numbers_in_order).encode()).hexdigest()


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, held within the range in which squared distances fit 64 bits."""
    limit = float(int((2**62 / max(1, vectors.shape[1])) ** 0.5) // 2)
    return np.clip(np.floor(vectors * scale), -limit, limit).astype(np.int64)


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of ``points`` along a Hilbert curve through their bounding box (by Skilling's bit operations).

    The curve is followed on a grid with as many bits per component as fit 62
    bits in all, one bit at a time from the coarsest: reflections and exchanges
    of axes turn each cell's part of the curve into that of the whole.
    """
    points = points[:, :62]
    n = points.shape[1]
    bits = max(1, min(16, 62 // n))
    low = points.min(axis=0)
    span = np.maximum(points.max(axis=0) - low, 1)
    x = ((points - low) * ((1 << bits) - 1) // span).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for i in range(n):
            inside = (x[i] & bit) != 0
            exchange = np.where(inside, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(inside, below, exchange)
            x[i] ^= exchange
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            place = (place << 1) | ((x[i] >> level) & 1)
    return np.argsort(place, kind="stable")


def short_list(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The entries that may be nearest to some point of the box from ``low`` to ``high``, in order.

    Each entry is measured against the one nearest to the middle of the box,
    from the corner that favours it most.  An entry that is farther away even
    from there is farther from every point of the box.
    """
    middle = (low + high) // 2
    rival = entries[((entries - middle) ** 2).sum(axis=1).argmin()]
    corner = np.where(entries > rival, high, low)
    return np.flatnonzero(((corner - entries) ** 2).sum(axis=1) <= ((corner - rival) ** 2).sum(axis=1))


def assign(points: np.ndarray, entries: np.ndarray, listed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest listed entry, the lower one of equals, and the squared distance to it."""
    apart = points[:, None, :] - entries[listed]
    distance = np.einsum("pew,pew->pe", apart, apart)
    nearest = distance.argmin(axis=1)
    return listed[nearest], distance[np.arange(len(points)), nearest]


def _chunks(batches: Batches) -> Batches:
    for batch in batches:
        for first in range(0, batch.num_rows, CHUNK_ROWS):
            yield batch.slice(first, CHUNK_ROWS)


def _flat_blocks(points: np.ndarray):
    """Rows of ``points`` in blocks of neighbours on the curve."""
    order = hilbert_order(points)
    for first in range(0, len(order), BLOCK_ROWS):
        yield order[first : first + BLOCK_ROWS]


def train_codebooks(rows: DataFrame, length: int, parts: int, entries: int, rounds: int, scale: int) -> Codebooks:
    """Codebooks after ``rounds`` rounds, started from the ``entries`` rows with the smallest vec_id."""
    cuts = np.linspace(0, length, parts + 1).astype(int).tolist()
    places = list(zip(cuts[:-1], cuts[1:], strict=True))

    def blocks(batches: Batches) -> Batches:
        for batch in _chunks(batches):
            whole = whole_numbers(matrix(batch.column("vector"), length), scale)
            for part, (a, b) in enumerate(places):
                own = [np.ascontiguousarray(whole[block, a:b]) for block in _flat_blocks(whole[:, a:b])]
                yield as_batch(
                    BLOCKS_ARROW, part=[part] * len(own), rows=[len(m) for m in own], low=[m.min(axis=0) for m in own],
                    high=[m.max(axis=0) for m in own], total=[m.sum(axis=0) for m in own], members=[m.tobytes() for m in own],
                )

    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = whole_numbers(np.array([r.vector for r in first]), scale)
    books = Codebooks(places, [start[:, a:b].copy() for a, b in places])
    stored = store(rows.mapInArrow(blocks, BLOCKS), "vector-blocks")
    for _ in range(rounds):
        shares = (
            stored.mapInArrow(_shares(books), "part int, entry int, place int, total long, rows long")
            .groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("rows").alias("rows"))
        )
        # One row per component of the codebooks, however many vectors there are.
        for share in shares.collect():
            books.entries[share.part][share.entry, share.place] = int(share.total) // share.rows
    return books


def _shares(books: Codebooks):
    """Sums and numbers of the rows nearest to each entry, per task."""

    def shares(batches: Batches) -> Batches:
        totals = [np.zeros(book.shape, np.int64) for book in books.entries]
        counts = [np.zeros(len(book), np.int64) for book in books.entries]
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("part", "rows", "members")]
            boxes = [batch.column(c).flatten().to_numpy() for c in ("low", "high", "total")]
            at = 0
            for part, rows, members in zip(*columns, strict=True):
                book = books.entries[part]
                width = book.shape[1]
                low, high, total = (box[at : at + width] for box in boxes)
                at += width
                listed = short_list(low, high, book)
                if len(listed) == 1:
                    totals[part][listed[0]] += total
                    counts[part][listed[0]] += rows
                    continue
                points = np.frombuffer(members, np.int64).reshape(rows, width)
                nearest, _ = assign(points, book, listed)
                np.add.at(totals[part], nearest, points)
                counts[part] += np.bincount(nearest, minlength=len(book))
        for part, (total, count) in enumerate(zip(totals, counts, strict=True)):
            entry, place = np.nonzero(np.broadcast_to(count[:, None] > 0, total.shape))
            yield as_batch(SHARES, part=np.full(len(entry), part), entry=entry, place=place, total=total[entry, place], rows=count[entry])

    return shares


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> DataFrame:
    """Codes of all usable rows of ``vectors (vec_id, embedding, label)``.

    Returns ``vec_id``, ``label``, ``code`` (two hex digits per part),
    ``error`` (squared distance between the integer vector and its entries),
    ``label_error`` (the error summed over rows of equal label, nulls together)
    and ``codebooks_sha256``.

    A component x becomes ``floor(scale * x)``.  Codebooks start as the parts of
    the ``entries`` rows with the smallest vec_id, or of all rows if they are
    fewer; each round replaces an entry by the rounded-down mean of the parts
    nearest to it, and leaves entries without any as they are.  Equal distances
    go to the lower entry.  If the length cannot be divided by ``parts``, parts
    differ by one component.

    Null and empty vectors, those with a null or non-finite component, and those
    of another length than the row with the smallest vec_id are dropped; zero
    vectors and repeated rows take part.  Components beyond the range in which
    squared distances fit 64 bits are moved to its edge.  Other columns are
    ignored; an empty table gives an empty result.
    """
    tune(vectors.sparkSession)
    rows, length = usable_vectors(vectors, "label")
    schema = "vec_id long, label {}, code string, error long".format(vectors.schema["label"].dataType.simpleString())
    if not length:
        digest = hashlib.sha256(b"").hexdigest()
        empty = rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
        return empty.select("*", F.col("error").alias("label_error"), F.lit(digest).alias("codebooks_sha256"))
    books = train_codebooks(rows, length, parts, entries, rounds, scale)

    def encode(batches: Batches) -> Batches:
        for batch in _chunks(batches):
            whole = whole_numbers(matrix(batch.column("vector"), length), scale)
            codes, error = np.zeros((len(whole), parts), np.uint8), np.zeros(len(whole), np.int64)
            for part, ((a, b), book) in enumerate(zip(books.places, books.entries, strict=True)):
                for block in _flat_blocks(whole[:, a:b]):
                    points = whole[block, a:b]
                    codes[block, part], distance = assign(points, book, short_list(points.min(axis=0), points.max(axis=0), book))
                    error[block] += distance
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array([c.tobytes().hex() for c in codes]), pa.array(error)],
                names=["vec_id", "label", "code", "error"],
            )

    coded = store(rows.mapInArrow(encode, schema), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256")
    )
