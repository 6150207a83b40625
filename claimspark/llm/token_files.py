"""Token ids in compressed files that can be read document by document.

Each document is a zstandard frame of its own.  The file ends in two skippable
frames: the documents' ids, and a seek table in the layout of the seekable
zstandard format (compressed size, size and checksum of every frame), so a
reader fetches and decompresses only the documents it is asked for, and any
zstandard tool can still decompress the file as a whole.
"""

from __future__ import annotations

import json
import os
import string
import struct
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import regex
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimspark.llm.shared_files import create, open_random
from claimspark.llm.text import Batches, as_batch, numbers, original_id, text_rows
from claimspark.session import new_work_dir, store, tune

# Magic numbers, flags and entry layouts of zstandard skippable frames and seek tables.
INDEX_MAGIC, SEEK_MAGIC, SEEK_FOOTER_MAGIC, HAS_CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80
FRAME = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
HEADER, FOOTER = struct.Struct("<II"), struct.Struct("<IBI")

FILES = pa.schema([("path", pa.string()), ("part", pa.int32()), ("docs", pa.int64()), ("tokens", pa.int64())])
TOKENS = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.binary())])
KNOWN_WORDS = 1 << 20
SLICE = 128


class TokenFileWriter:
    def __init__(self, stream, id_type: str):
        self.stream, self.id_type = stream, np.dtype(id_type)
        self.pack = zstandard.ZstdCompressor(level=3)
        self.docs: list[int] = []
        self.frames: list[tuple[int, int, int]] = []

    def add(self, doc: int, ids: bytes) -> None:
        packed = self.pack.compress(ids)
        self.stream.write(packed)
        self.docs.append(doc)
        self.frames.append((len(packed), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))

    def close(self) -> None:
        docs = struct.pack("<B", self.id_type.itemsize) + np.array(self.docs, "<i8").tobytes()
        seek = np.array(self.frames, FRAME).tobytes() + FOOTER.pack(len(self.frames), HAS_CHECKSUMS, SEEK_FOOTER_MAGIC)
        self.stream.write(HEADER.pack(INDEX_MAGIC, len(docs)) + docs + HEADER.pack(SEEK_MAGIC, len(seek)) + seek)
        self.stream.close()


class TokenFile:
    """Reads single documents of a token file; ``docs`` holds their ids in order."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - FOOTER.size)
        count, _, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEK_FOOTER_MAGIC:
            raise ValueError("not a token file: it has no seek table")
        source.seek(size - FOOTER.size - count * FRAME.itemsize)
        self.frames = np.frombuffer(source.read(count * FRAME.itemsize), FRAME)
        self.starts = np.concatenate([[0], np.cumsum(self.frames["packed"], dtype=np.int64)])
        source.seek(int(self.starts[-1]) + HEADER.size)
        self.id_type = np.dtype(f"<u{source.read(1)[0]}")
        self.docs = np.frombuffer(source.read(count * 8), "<i8")
        self.unpack = zstandard.ZstdDecompressor()

    def tokens(self, place: int) -> np.ndarray:
        """The token ids of the document at a place of the file."""
        return next(self.run(place, place + 1))

    def run(self, first: int, end: int) -> Iterator[np.ndarray]:
        """The token ids of documents that follow each other, fetched in one read."""
        self.source.seek(int(self.starts[first]))
        packed = memoryview(self.source.read(int(self.starts[end] - self.starts[first])))
        at = (self.starts[first : end + 1] - self.starts[first]).tolist()
        for i, frame in enumerate(self.frames[first:end]):
            ids = self.unpack.decompress(packed[at[i] : at[i + 1]], max_output_size=int(frame["size"]))
            if len(ids) != frame["size"] or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != frame["checksum"]:
                raise ValueError(f"document {self.docs[first + i]} is damaged")
            yield np.frombuffer(ids, self.id_type)


def keeps_words_apart(definition: dict) -> bool:
    """Whether a tokenizer cuts texts at white space, and words before their closing punctuation.

    Then the ids of a text are those of its words in a row.  Tokenizers that
    cut by a pattern and drop the rest are recognised.
    """
    first = definition.get("pre_tokenizer") or {}
    if first.get("type") == "Sequence":
        first = first["pretokenizers"][0]
    pattern = first.get("pattern", {}).get("Regex")
    if first.get("type") != "Split" or first.get("behavior") != "Removed" or not first.get("invert") or not pattern:
        return False
    pieces = [m.group() for m in regex.finditer(pattern, "\u00e9b, c'.  1 2\n\n; -- .\td")]
    return pieces == ["\u00e9b", ",", "c", "'.", "1", "2", ";", "--", ".", "d"]


class TextEncoder:
    """Token ids of whole texts, with each distinct word encoded once where the tokenizer allows it.

    A word is looked up without its closing punctuation, and in lower case if
    the tokenizer ignores case, so that fewer words have to be encoded.  A
    worker process keeps the words it knows from one task to the next.
    """

    def __init__(self, definition: str, id_type: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer, self.id_type, self.known = Tokenizer.from_str(definition), np.dtype(id_type), {}
        parts = json.loads(definition)
        self.by_word = keeps_words_apart(parts)
        normal = parts.get("normalizer") or {}
        self.ignores_case = "Lowercase" in [n["type"] for n in normal.get("normalizers", [normal]) if n]

    @staticmethod
    @lru_cache(maxsize=1)
    def of_process(definition: str, id_type: str) -> TextEncoder:
        return TextEncoder(definition, id_type)

    def _encoded(self, texts: list[str]) -> list[bytes]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        flat = np.fromiter(chain.from_iterable(ids), self.id_type, sum(map(len, ids))).tobytes()
        ends = [self.id_type.itemsize * n for n in accumulate(map(len, ids), initial=0)]
        return [flat[a:b] for a, b in pairwise(ends)]

    def _learn(self, words: list[bytes]) -> None:
        split = []
        for word in words:
            text = word.decode()
            stem = text.rstrip(string.punctuation)
            # Only a letter is sure to be cut from what follows it.
            split.append((text[: len(stem)], text[len(stem) :]) if stem and stem[-1].isalpha() else (text, ""))
        pieces = [p for p in {p for pair in split for p in pair} if p not in self.pieces]
        self.pieces.update(zip(pieces, self._encoded(pieces), strict=True))
        self.known.update((word, self.pieces[a] + self.pieces[b]) for word, (a, b) in zip(words, split, strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if not self.by_word:
            return self._encoded([text.decode() for text in texts])
        if len(self.known) > KNOWN_WORDS or not self.known:
            self.known, self.pieces = {}, {"": b""}
        split = [(text.lower() if self.ignores_case else text).split() for text in texts]
        self._learn([w for w in {w for words in split for w in words} if w not in self.known])
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, by: Sequence[Column] = ()) -> DataFrame:
    """Write the token ids of ``docs (doc_id, text)`` to ``folder``; one row per file.

    Documents are in ascending order of doc_id over all files, null first, or
    in the order of the expressions ``by``.  ``end_id`` closes every document, so a
    null or empty text gives one id.  Repeated rows are written repeatedly.
    Returns ``path``, ``part`` (the files' order), ``docs`` and ``tokens``.
    """
    spark = tune(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    largest = max(end_id, Tokenizer.from_str(definition.value).get_vocab_size() - 1)
    id_type = "<u2" if largest < 2**16 else "<u4"
    end = np.array([end_id], id_type).tobytes()

    def write(batches: Batches) -> Batches:
        encoder = path = None
        tokens = 0
        for batch in batches:
            if encoder is None:
                encoder = TextEncoder.of_process(definition.value, id_type)
                path, stream = create(folder, "tokens", ".zst")
                file = TokenFileWriter(stream, id_type)
            for first in range(0, batch.num_rows, SLICE):
                some = batch.slice(first, SLICE)
                for doc, ids in zip(some.column("id").to_pylist(), encoder.encode(some.column("text").to_pylist()), strict=True):
                    file.add(doc, ids + end)
                    tokens += len(ids) // len(end) + 1
        if path:
            file.close()
            part = int(os.path.basename(path).split("-")[1])
            yield as_batch(FILES, path=[path], part=[part], docs=[len(file.docs)], tokens=[tokens])

    order = [F.col(f"_{i}") for i in range(len(by))] or [F.col("id"), F.col("twin")]
    rows = text_rows(docs, *(c.alias(f"_{i}") for i, c in enumerate(by)))
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text")
    return store(in_order.mapInArrow(write, "path string, part int, docs long, tokens long"), "token-file-list")


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """The documents of token files, from the rows that :func:`write_token_files` returned.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``,
    ``ids_crc32`` (over the ids as little-endian 32-bit integers) and ``ids``
    (those bytes; null without ``with_ids``).  Checksums are verified.
    """

    def read(batches: Batches) -> Batches:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with open_random(path) as source:
                    file = TokenFile(source)
                    for first in range(0, len(file.docs), 256):
                        ids = [x.astype("<u4") for x in file.run(first, min(first + 256, len(file.docs)))]
                        counts = np.array([len(x) for x in ids])
                        yield as_batch(
                            TOKENS, id=file.docs[first : first + 256], start=start + np.cumsum(counts) - counts, n_tokens=counts,
                            ids_crc32=[zlib.crc32(x) for x in ids], ids=[x.tobytes() if with_ids else None for x in ids],
                        )
                        start += int(counts.sum())

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return (
        placed.select("path", "start").repartition(max(files.count(), 1))
        .mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long, ids binary")
        .select(original_id().alias("doc_id"), "start", "n_tokens", "ids_crc32", "ids")
    )


def token_folder(spark: SparkSession) -> str:
    return new_work_dir(spark, "token-files")
