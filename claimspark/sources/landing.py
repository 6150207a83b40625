"""Landing area: downloaded archives, their members, and the landed-file inventory.

Archives are rows ``(archive_path, family, fetched_ts, content)`` holding the
ZIP bytes.  Expansion runs in the tasks that hold the archives (Python's
``zipfile`` over Arrow batches); one archive is one task's unit of work, and
an archive that cannot be opened is reported instead of failing the job.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.sources.extracts import CSV_SOURCE

CCDA_SOURCE = "SOURCE_CCDA"

MEMBER_SCHEMA = (
    "family string, archive_path string, member string, size bigint, content binary, "
    "fetched_ts timestamp, error string"
)


_MEMBER_COLUMNS = ["family", "archive_path", "member", "size", "content", "fetched_ts", "error"]

# Rows per output chunk of the Python tasks, so memory holds one chunk at a time.
CHUNK_ROWS = 256


def _expand(batches: Iterator[pd.DataFrame], wanted: str | None = None) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for family, path, fetched, content in zip(
            batch["family"], batch["archive_path"], batch["fetched_ts"], batch["content"]
        ):
            try:
                zf = zipfile.ZipFile(io.BytesIO(bytes(content)))
                infos = [i for i in zf.infolist() if not i.is_dir() and wanted in (None, i.filename)]
            except Exception as exc:  # a damaged archive is reported, not fatal
                error = f"{type(exc).__name__}: {exc}"
                yield pd.DataFrame([(family, path, None, None, None, fetched, error)], columns=_MEMBER_COLUMNS)
                continue
            with zf:
                chunk = []
                for info in infos:
                    try:
                        data = zf.read(info)
                        chunk.append((family, path, info.filename, len(data), data, fetched, None))
                    except Exception as exc:  # the other members are still good
                        chunk.append((family, path, info.filename, None, None, fetched, f"{type(exc).__name__}: {exc}"))
                    if len(chunk) >= CHUNK_ROWS:
                        yield pd.DataFrame(chunk, columns=_MEMBER_COLUMNS)
                        chunk = []
                if chunk:
                    yield pd.DataFrame(chunk, columns=_MEMBER_COLUMNS)


def expand_archives(archives: DataFrame, member: str | None = None) -> DataFrame:
    """One row per member of every archive, with an error if it is damaged; one error row per archive that does not open.

    With ``member``, only members of that name are unpacked.
    """
    rows = archives.select("family", "archive_path", "fetched_ts", "content")
    return rows.mapInPandas(lambda batches: _expand(batches, member), MEMBER_SCHEMA)


def landing_members(expanded: DataFrame) -> DataFrame:
    """Members of the archives that opened: family, archive, member path, size, bytes."""
    return expanded.filter(F.col("error").isNull()).select(
        "family", "archive_path", "member", "size", "content"
    )


def landing_failures(expanded: DataFrame) -> DataFrame:
    """Archives that could not be opened (member null) and members that could not be read, with the reason."""
    return expanded.filter(F.col("error").isNotNull()).select(
        "family", "archive_path", "member", "fetched_ts", F.col("error").alias("reason")
    )


def write_landing(expanded: DataFrame, root: str) -> None:
    """Store expanded members under ``root/family=<family>`` keyed by member path,
    and the archives that failed under ``root/_failures``.

    Only the families present in this run are replaced, so rerunning one
    family leaves the others' members as they were.
    """
    (
        landing_members(expanded)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("family")
        .parquet(root)
    )
    landing_failures(expanded).write.mode("overwrite").parquet(f"{root}/_failures")


def landing_inventory(bundle_files: DataFrame, ccda_documents: DataFrame, archives: DataFrame) -> DataFrame:
    """Every landed path once, with its byte size and landing time."""
    files = (
        bundle_files.select(
            F.col("file_path").alias("path"),
            F.octet_length("content").alias("size"),
            F.col("landed_ts").alias("modified"),
        )
        .unionByName(
            ccda_documents.select(
                F.col("file_path").alias("path"),
                F.octet_length("content").alias("size"),
                F.col("landed_ts").alias("modified"),
            )
        )
        .unionByName(
            archives.select(
                F.col("archive_path").alias("path"),
                F.octet_length("content").alias("size"),
                F.col("fetched_ts").alias("modified"),
            )
        )
    )
    return files.groupBy("path").agg(
        F.max("size").cast("bigint").alias("size"), F.max("modified").alias("modified")
    )


# ----------------------------------------------------------- CSV members


def _decode(data) -> str:
    text = bytes(data).decode("utf-8")
    return text[1:] if text.startswith("\ufeff") else text


def member_header(expanded: DataFrame, member: str) -> list[str]:
    """Column names of one member type, in first-seen order across archives.

    Headers are read from the whole first record, in the tasks; one row per
    distinct header reaches the driver.
    """

    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            first = [next(csv.reader(io.StringIO(_decode(content), newline="")), []) for content in batch["content"]]
            yield pd.DataFrame({"archive_path": batch["archive_path"], "header": first})

    heads = (
        expanded.filter(F.col("error").isNull() & (F.col("member") == F.lit(member)))
        .select("archive_path", "content")
        .mapInPandas(headers, "archive_path string, header array<string>")
        .groupBy("header").agg(F.min("archive_path").alias("first"))
        .orderBy("first")
        .collect()
    )
    names: list[str] = []
    for row in heads:
        for name in row.header:
            if name not in names:
                names.append(name)
    return names


def bronze_csv_member(expanded: DataFrame, member: str, columns: list[str] | None = None) -> DataFrame:
    """Rows of one CSV member of every archive, all fields as text, with lineage.

    Headed, comma-separated UTF-8 with double-quote quoting; empty fields
    become null; repeated rows are kept.  ``_source_file`` is the archive
    path followed by the member path.
    """
    names = columns if columns is not None else member_header(expanded, member)
    out_cols = names + ["_ingest_ts", "_record_source", "_source_file"]
    schema = ", ".join(f"`{c}` string" for c in names) + (
        ", _ingest_ts timestamp, _record_source string, _source_file string"
    )

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, fetched, content in zip(
                batch["archive_path"], batch["fetched_ts"], batch["content"]
            ):
                reader = csv.reader(io.StringIO(_decode(content), newline=""))
                header = next(reader, [])
                chunk = []
                for record in reader:
                    if not record:
                        continue
                    values = dict(zip(header, record))
                    chunk.append(
                        [values.get(c) or None for c in names]
                        + [fetched, CSV_SOURCE, f"{path}/{member}"]
                    )
                    if len(chunk) >= 10 * CHUNK_ROWS:
                        yield pd.DataFrame(chunk, columns=out_cols)
                        chunk = []
                if chunk:
                    yield pd.DataFrame(chunk, columns=out_cols)

    rows = expanded.filter(F.col("error").isNull() & (F.col("member") == F.lit(member))).select(
        "archive_path", F.col("fetched_ts"), "content"
    )
    return rows.mapInPandas(parse, schema)


def bronze_ccda(documents: DataFrame) -> DataFrame:
    """One row per physical line of each C-CDA document, with lineage.

    Lines end at LF, CR LF or CR; a final terminator adds no empty line, and
    the XML is not parsed.
    """
    content = F.col("content")
    lines = documents.select(
        "file_path",
        "landed_ts",
        F.posexplode(
            F.when(content == F.lit(""), F.array().cast("array<string>")).otherwise(
                F.split(F.regexp_replace(content, r"(\r\n|\r|\n)\z", ""), r"\r\n|\r|\n", -1)
            )
        ).alias("pos", "value"),
    )
    return lines.select(
        "value",
        (F.col("pos") + 1).cast("bigint").alias("line_number"),
        F.col("landed_ts").alias("_ingest_ts"),
        F.lit(CCDA_SOURCE).alias("_record_source"),
        F.col("file_path").alias("_source_file"),
    )
