"""Find documents that hold passages of a benchmark, also reworded ones.

Documents are cut into overlapping passages.  Passages and benchmark items are
compared in a latent space: the leading directions of the matrix of passages by
benchmark words, weighted by inverse frequency, found by a randomised singular
value decomposition whose products with the matrix run over all documents.
Passages close to an item are then checked word by word: how much of the item
stands there in order, and whether its answer does.

Only words of the benchmark can match an item, so documents are first stored as
their benchmark words' numbers; all later steps read that small table.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator
from itertools import batched, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.llm.text import NO_ID, UPPER, Batches, as_batch, original_id, slices, text_rows
from claimspark.session import store, tune

HALF = 24  # words; a passage is two halves, and passages overlap by one
DIMENSIONS, ROUNDS, SIDE_BY_SIDE = 64, 2, 4096
SUMS = pa.schema([("block", pa.int32()), ("part", pa.binary())])
SUM_ROWS = 256
MATCHES = pa.schema([
    ("id", pa.int64()), ("twin", pa.int32()), ("item_id", pa.int64()), ("similarity", pa.float64()),
    ("words_in_order", pa.int32()), ("item_words", pa.int32()), ("has_answer", pa.bool_()),
])
MATCH_COLUMNS = "id long, twin int, item_id long, similarity double, words_in_order int, item_words int, has_answer boolean"


def _punctuation() -> tuple[bytes, re.Pattern[bytes]]:
    """A table that lower-cases A-Z and blanks ASCII punctuation, and a pattern of all other punctuation in UTF-8."""
    marks = [chr(c).encode() for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)).startswith("P")]
    ascii_marks = b"".join(m for m in marks if len(m) == 1)
    endings: dict[bytes, bytes] = {}
    for mark in marks:
        if len(mark) > 1:
            endings[mark[:-1]] = endings.get(mark[:-1], b"") + mark[-1:]
    others = b"|".join(re.escape(start) + b"[" + re.escape(ends) + b"]" for start, ends in endings.items())
    return bytes.maketrans(UPPER.encode() + ascii_marks, UPPER.lower().encode() + b" " * len(ascii_marks)), re.compile(others)


PLAIN, OTHER_MARKS = _punctuation()


def plain_words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text without punctuation, with A-Z in lower case."""
    return (text if text.isascii() else OTHER_MARKS.sub(b" ", text)).translate(PLAIN).split()


def summed(rows: DataFrame, add: Callable[[np.ndarray, pa.RecordBatch], None], shape: tuple[int, int]) -> np.ndarray:
    """The sum over all rows of a matrix that ``add`` adds a batch to.

    One task per core adds up its rows; the parts are summed in blocks of
    matrix rows, so only one matrix of ``shape`` reaches the driver.
    """

    def parts(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for batch in slices(batches):
            add(total, batch)
        for i in range(0, len(total), SUM_ROWS):
            yield as_batch(SUMS, block=[i // SUM_ROWS], part=[total[i : i + SUM_ROWS].tobytes()])

    def merge(batches: Batches) -> Batches:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                merged[block] = merged.get(block, 0) + np.frombuffer(part)
        for block, part in merged.items():
            yield as_batch(SUMS, block=[block], part=[part.tobytes()])

    tasks = rows.sparkSession.sparkContext.defaultParallelism
    schema = "block int, part binary"
    merged = rows.coalesce(tasks).mapInArrow(parts, schema).repartition(tasks, "block").mapInArrow(merge, schema).collect()
    return np.concatenate([np.frombuffer(r.part) for r in sorted(merged)] or [np.zeros(0)]).reshape(-1, shape[1])


class Halves:
    """The half passages of a batch of documents, as rows of word numbers.

    ``none`` stands for words that are not in the benchmark and fills up short
    halves.  An empty half follows each document, so that no passage crosses.
    """

    def __init__(self, batch: pa.RecordBatch, none: int, word_type: np.dtype):
        self.docs = [np.frombuffer(words, word_type) for words in batch.column("words").to_pylist()]
        counts = np.array([len(d) // HALF + 2 for d in self.docs], np.int64)
        self.starts = np.cumsum(counts) - counts
        flat = np.full(int(counts.sum()) * HALF, none, np.int64)
        for words, start in zip(self.docs, (self.starts * HALF).tolist(), strict=True):
            flat[start : start + len(words)] = words
        self.words = flat.reshape(-1, HALF)

    def passages(self, directions: np.ndarray) -> np.ndarray:
        """Each passage, by its first half, as the sum of its words' rows of ``directions``."""
        total = np.zeros((len(self.words), directions.shape[1]), np.float32)
        for i in range(0, len(total), SIDE_BY_SIDE):
            for column in self.words[i : i + SIDE_BY_SIDE].T:
                total[i : i + SIDE_BY_SIDE] += directions[column]
        total[:-1] += total[1:]
        return total


def latent_directions(rows: DataFrame, none: int, word_type: np.dtype, seed: int = 0) -> np.ndarray:
    """A row per benchmark word (and a zero row for ``none``) that maps word counts to the latent space.

    Randomised subspace iteration: random directions are multiplied by the
    passage matrix and its transpose and made orthogonal again; the last
    product also gives the singular values, by which directions are evened out.
    """

    def count(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for words in batch.column("words").to_pylist():
            total[:, 0] += np.bincount(np.frombuffer(words, word_type), minlength=none + 1)

    weight = 1 / np.sqrt(1 + summed(rows, count, (none + 1, 1)))
    weight[none] = 0
    found = np.random.default_rng(seed).normal(size=(none + 1, min(DIMENSIONS, none + 1)))
    for _ in range(ROUNDS):
        found, _ = np.linalg.qr(found * (weight > 0))
        directions = (found * weight).astype(np.float32)

        def multiply(total: np.ndarray, batch: pa.RecordBatch, directions: np.ndarray = directions) -> None:
            halves = Halves(batch, none, word_type)
            back = halves.passages(directions)
            back[1:] += back[:-1].copy()
            words = halves.words.ravel()
            order = np.argsort(words.astype(word_type), kind="stable")
            order = order[: np.searchsorted(words[order], none)]
            starts = np.flatnonzero(np.diff(words[order], prepend=-1))
            for start, end in pairwise([*starts.tolist(), len(order)]):
                total[words[order[start]]] += back[order[start:end] // HALF].sum(axis=0)

        product = summed(rows, multiply, found.shape) * weight
        spread, turn = np.linalg.eigh(found.T @ product)
        basis, found = found, product
    scale = np.where(spread > 1e-9 * max(spread.max(), 1e-9), 1 / np.sqrt(np.maximum(spread, 1e-30)), 0)
    return (basis @ turn * scale * weight).astype(np.float32)


def words_in_order(places: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence; ``places`` has a bit for each place of a word in the item."""
    free = everything = (1 << length) - 1
    for word in words:
        taken = free & places.get(word, 0)
        free = (free + taken | free - taken) & everything
    return length - free.bit_count()


def _places(words: list[int]) -> dict[int, int]:
    places: dict[int, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    return places


def last_sentence(text: str) -> list[bytes]:
    """The words of the last sentence; of a text of one sentence, the last third of its words."""
    sentences = [words for part in re.split(r"(?<=[.!?])[^\w\s]*\s|\n", text) if (words := plain_words(part.encode()))]
    return sentences[-1] if len(sentences) > 1 else [w for words in sentences for w in words[2 * len(words) // 3 :]]


def _items(benchmark: DataFrame) -> Iterator[tuple[int, list[bytes], list[bytes]]]:
    """Id, words and answer words of each item; without an ``answer`` column its last sentence is the answer."""
    answered = "answer" in benchmark.columns
    answer = F.coalesce(F.col("answer").cast("string") if answered else F.lit(""), F.lit(""))
    for item, text, last in benchmark.select(F.coalesce(F.col("item_id").cast("long"), F.lit(NO_ID)), F.coalesce("text", F.lit("")), answer).toLocalIterator():
        if words := plain_words(text.encode()):
            yield item, words, plain_words(last.encode()) if answered else last_sentence(text)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.5, min_copied: float = 0.8, min_reworded: float = 0.6,
    items_at_once: int = 1024,
) -> DataFrame:
    """Which documents of ``docs (doc_id, text)`` hold which items of ``benchmark (item_id, text[, answer])``.

    A document holds an item if some passage is close to it in the latent space
    (cosine of ``min_similarity`` or more) and, around that passage, a share of
    ``min_copied`` of the item's words stands in the item's order; or a share of
    ``min_reworded`` and the item's answer too.  Without an ``answer`` column,
    the answer is the item's last sentence, or the last third of its words if it
    has only one.  Words ignore punctuation and the case of A-Z.

    Returns a row per document and item: ``doc_id``, ``twin`` (tells rows apart
    that share an id but not the text), ``item_id``, ``similarity``,
    ``words_in_order``, ``item_words`` and ``has_answer``.  Documents and items
    without words match nothing; repeated rows match alike; other columns are
    ignored.  Items are searched for ``items_at_once`` at a time.
    """
    spark = tune(docs.sparkSession)
    found = [_search(docs, list(items), min_similarity, min_copied, min_reworded) for items in batched(_items(benchmark), items_at_once)]
    matches = found[0] if found else spark.createDataFrame([], MATCH_COLUMNS)
    for more in found[1:]:
        matches = matches.union(more)
    return matches.select(original_id().alias("doc_id"), "twin", original_id("item_id").alias("item_id"), *MATCHES.names[3:])


def _search(docs: DataFrame, items: list, min_similarity: float, min_copied: float, min_reworded: float) -> DataFrame:
    numbers = {word: i for i, word in enumerate(sorted({w for _, words, last in items for w in words + last}))}
    none = len(numbers)
    word_type = np.dtype("<u2" if none < 2**16 else "<u4")
    known = docs.sparkSession.sparkContext.broadcast(numbers)

    def number(batches: Batches) -> Batches:
        schema = pa.schema([("id", pa.int64()), ("twin", pa.int32()), ("words", pa.binary())])
        for batch in batches:
            split = (plain_words(text) for text in batch.column("text").to_pylist())
            words = [np.fromiter(map(known.value.get, own, repeat(none)), word_type, len(own)).tobytes() for own in split]
            yield as_batch(schema, id=batch.column("id"), twin=batch.column("twin"), words=words)

    rows = store(text_rows(docs).mapInArrow(number, "id long, twin int, words binary"), "benchmark-words")
    directions = latent_directions(rows.select("words"), none, word_type)
    wanted = [([numbers[w] for w in words], [numbers[w] for w in last]) for _, words, last in items]
    targets = np.stack([directions[words].sum(axis=0) for words, _ in wanted])
    targets /= np.maximum(np.linalg.norm(targets, axis=1, keepdims=True), 1e-12)
    query = docs.sparkSession.sparkContext.broadcast((directions, targets, [(_places(w), len(w), _places(a), len(a)) for w, a in wanted]))

    def search(batches: Batches) -> Batches:
        directions, targets, places = query.value
        for batch in slices(batches):
            halves = Halves(batch, none, word_type)
            passages = halves.passages(directions)
            passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-12)
            best: dict[tuple[int, int], tuple] = {}
            for i in range(0, len(passages), SIDE_BY_SIDE):
                cosines = passages[i : i + SIDE_BY_SIDE] @ targets.T
                for passage, item in np.argwhere(cosines >= min_similarity).tolist():
                    doc = int(np.searchsorted(halves.starts, i + passage, "right")) - 1
                    item_places, length, answer_places, answer_length = places[item]
                    start = (i + passage - int(halves.starts[doc])) * HALF
                    around = halves.docs[doc][max(0, start - length) : start + 2 * HALF + length].tolist()
                    ordered = words_in_order(item_places, length, around)
                    if ordered < min(min_copied, min_reworded) * length:
                        continue
                    answer = answer_length > 0 and words_in_order(answer_places, answer_length, around) == answer_length
                    if ordered >= min_copied * length or answer:
                        best[doc, item] = max(best.get((doc, item), (0, 0.0, False)), (ordered, float(cosines[passage, item]), answer))
            docs_found = pa.array([doc for doc, _ in best], pa.int64())
            yield as_batch(
                MATCHES, id=batch.column("id").take(docs_found), twin=batch.column("twin").take(docs_found),
                item_id=[items[item][0] for _, item in best], similarity=[s for _, s, _ in best.values()],
                words_in_order=[n for n, _, _ in best.values()], item_words=[places[item][1] for _, item in best],
                has_answer=[a for _, _, a in best.values()],
            )

    return rows.mapInArrow(search, MATCH_COLUMNS)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no item of the benchmark."""
    matches = benchmark_matches(docs, benchmark, **options).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "twin").distinct()
    keyed = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.hash(F.coalesce(F.col("text"), F.lit(""))).alias("twin"),
    )
    return keyed.join(matches, ["id", "twin"], "left_anti").select("row.*")
