"""FHIR bundle files: bronze tables and the shared per-resource split.

A landed bundle file is one row of ``(file_path, family, delivery_id,
sender_id, landed_ts, content)``.  A path listed twice is the same file, so
files are made distinct on their path before anything is counted; the paths
alone are shuffled for that, not the files' text.  The whole file is one JSON
document; parsing is a per-row expression, so files spread over tasks like any
other rows and no file is ever split.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.session import store

# Source system tags stamped on bronze rows, by landed family.
RECORD_SOURCES = {
    "fhir_r4": "SOURCE_FHIR_R4",
    "fhir_stu3": "SOURCE_FHIR_STU3",
    "fhir_dstu2": "SOURCE_FHIR_DSTU2",
}

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


def _keeps_cores_busy(files: DataFrame) -> bool:
    """True if no task of the scan holds more than twice its share of the rows, were they dealt evenly to all cores.

    The rows are counted, because scans also plan tasks that find no storage block of their own.
    """
    held = files.select(F.spark_partition_id().alias("task")).groupBy("task").count().agg(F.max("count").alias("most"), F.sum("count").alias("all")).first()
    return held.all is not None and held.most * files.sparkSession.sparkContext.defaultParallelism <= 2 * held.all


def landed_files(bundle_files: DataFrame, family: str | None = None, stored: bool = True) -> DataFrame:
    """Distinct landed files (one row per ``file_path``), optionally of one family.

    A table whose scan keeps the session's cores about evenly busy is read in place:
    rows are told apart by their position in storage, so only paths are
    shuffled.  The paths listed more than once are stored with the position of
    their first row, and the other rows of those paths are left out of the scan.

    The text of a smaller table, which would keep only a few tasks busy with
    parsing, is spread by path over all cores, and so are rows without a
    position in storage.  ``stored=False`` says at once that they have none, as
    in a stream's batch.
    """
    files = bundle_files
    if family is not None:
        files = files.filter(F.col("family") == F.lit(family))
    if not stored:
        cores = files.sparkSession.sparkContext.defaultParallelism
        return files.repartition(cores, "file_path").dropDuplicates(["file_path"])
    try:
        placed = files.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    except AnalysisException:
        return files.dropDuplicates(["file_path"])
    if not _keeps_cores_busy(files):
        return files.dropDuplicates(["file_path"])
    repeated = store(
        placed.groupBy(F.col("file_path").alias("_path"))
        .agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > 1).select("_path", "_first"),
        "repeated-files",
    )
    return (
        placed.join(repeated, F.col("file_path").eqNullSafe(F.col("_path")), "left")
        .filter(F.col("_first").isNull() | (F.col("_first") == F.col("_place")))
        .select(*files.columns)
    )


def _parsed_envelope(content: Column) -> Column:
    """The file's one JSON object, or null if the text holds anything before or after it.

    The text is read as the only element of an array, because the parser stops
    at the end of the first object otherwise.
    """
    parsed = F.from_json(F.concat(F.lit("["), content, F.lit("]")), f"ARRAY<STRUCT<{schemas.BUNDLE_ENVELOPE}>>", _PARSE_OPTIONS)
    return F.when(F.array_size(parsed) == 1, F.get(parsed, F.lit(0)))


def parses_as_bundle(envelope: Column) -> Column:
    """True when the file text parsed as one JSON object."""
    return envelope.isNotNull() & envelope.getField("_corrupt_record").isNull()


def bronze_bundles(bundle_files: DataFrame, family: str = "fhir_r4", stored: bool = True) -> DataFrame:
    """Raw bundle table: one row per distinct file of ``family``.

    ``entry`` keeps each entry's ``resource`` and ``request`` as compact JSON
    text, so pretty-printing or escaped characters in the file change nothing.
    A file that does not parse keeps its text in ``_corrupt_record`` and has
    null parsed columns.
    """
    return parsed_bundles(landed_files(bundle_files, family, stored), F.lit(RECORD_SOURCES.get(family, family)))


def bronze_all_families(bundle_files: DataFrame) -> DataFrame:
    """The raw bundles of every family in one pass; ``_record_source`` tells them apart."""
    sources = F.create_map(*(F.lit(x) for pair in RECORD_SOURCES.items() for x in pair))
    return parsed_bundles(landed_files(bundle_files), sources[F.col("family")])


def parsed_bundles(files: DataFrame, record_source: Column) -> DataFrame:
    """The raw bundle row of every row of ``files``, which holds ``file_path``, ``landed_ts`` and ``content``."""
    env = files.select(
        "file_path", "landed_ts", "content", record_source.alias("source"), _parsed_envelope(F.col("content")).alias("b")
    )
    ok = parses_as_bundle(F.col("b"))

    def parsed(field: str) -> Column:
        return F.when(ok, F.col("b").getField(field))

    return env.select(
        parsed("resourceType").alias("resourceType"),
        parsed("id").alias("id"),
        parsed("type").alias("type"),
        F.when(ok, F.coalesce(F.array_size(F.col("b.entry")), F.lit(0))).cast("int").alias("entry_count"),
        parsed("entry").alias("entry"),
        F.when(~ok, F.col("content")).alias("_corrupt_record"),
        F.col("landed_ts").alias("_ingest_ts"),
        F.col("source").alias("_record_source"),
        F.col("file_path").alias("_source_file"),
    )


def resource_split(bronze: DataFrame) -> DataFrame:
    """One row per bundle entry of every parsed file, all resource types kept.

    ``resource`` is the resource as compact JSON text; type and id are read
    once here so that each conform job only filters and parses its own rows.
    """
    entries = bronze.filter(F.col("entry").isNotNull()).select(
        "_source_file",
        "_ingest_ts",
        "_record_source",
        F.posexplode("entry").alias("_entry_index", "e"),
    )
    header = F.from_json(F.col("e.resource"), schemas.RESOURCE_HEADER)
    return entries.select(
        "_source_file",
        F.col("_entry_index").cast("int").alias("_entry_index"),
        "_ingest_ts",
        header.getField("resourceType").alias("resource_type"),
        header.getField("id").alias("resource_id"),
        F.col("e.resource").alias("resource"),
        "_record_source",
    )


def corrupt_files(bundle_files: DataFrame) -> DataFrame:
    """Landed files of any family whose text is not one complete JSON object."""
    files = landed_files(bundle_files).select(
        "file_path", "family", "sender_id", "landed_ts", "content"
    )
    env = _parsed_envelope(F.col("content"))
    return files.filter(~parses_as_bundle(env)).select(
        "file_path",
        "family",
        "sender_id",
        "landed_ts",
        F.octet_length("content").cast("bigint").alias("size_bytes"),
    )
