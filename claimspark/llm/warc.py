"""Web archives (WARC 1.1): write pages as records, and read archives record by record.

Each record is a gzip member of its own.  The reader decompresses a member
piece by piece and follows the record's content length, so its memory does not
depend on the size of a record or an archive; it checks the digests as it goes.
Pages whose payload another page already holds are written as short revisit
records that name that page.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.llm.shared_files import create, open_sequential
from claimspark.llm.text import NO_ID, Batches, as_batch, original_id
from claimspark.session import store, tune

IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"
PIECE = 1 << 16

FILES = pa.schema([("path", pa.string()), ("records", pa.int64())])
RECORDS = pa.schema([
    ("id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
])


def digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def record(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member."""
    headers = headers | {"WARC-Block-Digest": f"sha1:{digest(hashlib.sha1(block))}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode()) + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


def page_record(page: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%:/?#[]@!$&'()*+,;=~") if url else f"{PAGE}{page}",
        "WARC-Payload-Digest": f"sha1:{digest(hashlib.sha1(payload))}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        headers |= {"WARC-Profile": IDENTICAL, "WARC-Refers-To": f"<{PAGE}{refers_to}>"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return record(headers, http + payload if refers_to is None else http)


class Member:
    """A gzip member that is decompressed as far as it is read."""

    def __init__(self, stream, raw: bytes):
        self.stream, self.raw, self.text = stream, raw, b""
        self.unpack = zlib.decompressobj(31)

    def _more(self) -> bool:
        if self.unpack.eof:
            return False
        raw = self.unpack.unconsumed_tail or self.raw or self.stream.read(PIECE)
        self.raw = b""
        if not raw:
            raise ValueError("the archive ends within a record")
        self.text += self.unpack.decompress(raw, PIECE)
        return True

    def headers(self) -> tuple[str, dict[str, str]]:
        """The first line and the named fields up to the next empty line."""
        while b"\r\n\r\n" not in self.text and self._more():
            pass
        head, _, self.text = self.text.partition(b"\r\n\r\n")
        first, *lines = head.decode().split("\r\n")
        return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}

    def pieces(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            if not self.text and not self._more():
                raise ValueError("a record is shorter than its content length")
            piece, self.text = self.text[:size], self.text[size:]
            size -= len(piece)
            yield piece

    def rest(self) -> bytes:
        """Check that only the record's end is left; return the bytes of the archive read beyond it."""
        while self._more():
            pass
        if self.text != b"\r\n\r\n":
            raise ValueError("a record is longer than its content length")
        return self.unpack.unused_data


def read_records(stream, with_payload: bool) -> Iterator[dict]:
    """The page records of an archive, in order."""
    raw = stream.read(PIECE)
    while raw:
        member = Member(stream, raw)
        _, fields = member.headers()
        left = int(fields["content-length"])
        page = fields["warc-type"] in ("response", "revisit")
        block, payload, kept = hashlib.sha1(), hashlib.sha1(), []
        http, in_payload, size = b"", not page, 0
        for piece in member.pieces(left):
            block.update(piece)
            if not in_payload:
                http += piece
                head, end, piece = http.partition(b"\r\n\r\n")
                in_payload = bool(end)
            if in_payload and page:
                payload.update(piece)
                size += len(piece)
                if with_payload:
                    kept.append(piece)
        if fields.get("warc-block-digest", f"sha1:{digest(block)}") != f"sha1:{digest(block)}":
            raise ValueError(f"record {fields['warc-record-id']} does not match its block digest")
        raw = member.rest() or stream.read(PIECE)
        if not page:
            continue
        revisit = fields["warc-type"] == "revisit"
        named = fields["warc-payload-digest"].removeprefix("sha1:")
        if not revisit and named != digest(payload):
            raise ValueError(f"record {fields['warc-record-id']} does not match its payload digest")
        length = next(int(v) for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")) if k.lower() == b"content-length")
        refers_to = fields["warc-refers-to"].strip("<>").removeprefix(PAGE) if revisit else None
        yield {
            "id": int(fields["warc-record-id"].strip("<>").removeprefix(PAGE)), "url": fields["warc-target-uri"],
            "payload_bytes": length if revisit else size, "payload_digest": named, "record_type": fields["warc-type"],
            "refers_to": refers_to and int(refers_to), "payload": b"".join(kept) if with_payload and not revisit else None,
        }


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages (page_id, url, html)``; returns ``path`` and ``records`` per archive.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with
    the largest page_id is the response and the others revisit it.  Rows that
    repeat that page_id too are all responses.  A null html is an empty
    payload, a null page_id the smallest, and a null url is replaced by the
    record's name.  Other columns are ignored.
    """
    tune(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select(
        F.coalesce(F.col("page_id").cast("long"), F.lit(NO_ID)).alias("id"), "url", payload.cast("binary").alias("payload"), F.sha2(payload, 256).alias("same")
    )
    repeated = store(
        rows.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("same")
        .agg(F.max("id").alias("response"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("same", "response"),
        "repeated-payloads",
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Batches) -> Batches:
        path, records = None, 0
        for batch in batches:
            if path is None:
                path, stream = create(folder, "pages", ".warc.gz")
                stream.write(record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:file:{path.rsplit('/', 1)[-1]}>", "WARC-Date": date,
                                     "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
            for page, url, payload, response in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                stream.write(page_record(page, url, payload, None if response == page else response, date))
                records += 1
        if path:
            stream.close()
            yield as_batch(FILES, path=[path], records=[records])

    marked = rows.join(repeated, "same", "left").select("id", "url", "payload", "response")
    return store(marked.mapInArrow(write, "path string, records long"), "archive-list")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The page records of the archives listed in column ``path``, one row each.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest`` (base32
    SHA-1), ``record_type``, ``refers_to`` and ``payload`` (null for revisits
    and without ``with_payload``).  Size and digest are those of the full
    payload, for revisits too.  A damaged record raises an error.
    """

    def read(batches: Batches) -> Batches:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                held, size = [], 0
                with open_sequential(path) as stream:
                    for found in read_records(stream, with_payload):
                        held.append(found)
                        size += len(found["payload"] or b"") + 200
                        if size > 1 << 22:
                            yield pa.RecordBatch.from_pylist(held, schema=RECORDS)
                            held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=RECORDS)

    schema = "id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return (
        archives.select("path").repartition(max(archives.count(), 1)).mapInArrow(read, schema)
        .select(
            original_id().alias("page_id"), "url", "payload_bytes", "payload_digest", "record_type",
            original_id("refers_to").alias("refers_to"), "payload",
        )
    )
