"""Lineage columns stamped on every bronze row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lineage_stamp(df: DataFrame, record_source: str, ingest_ts=None, source_file=None) -> DataFrame:
    """Add ``_ingest_ts``, ``_record_source`` and ``_source_file``.

    ``ingest_ts`` and ``source_file`` may be columns (for example a landing
    time or path carried by the rows) or constants; by default the load time
    of the run and the path of the file each row was read from.
    """

    def as_column(value, default: Column) -> Column:
        if value is None:
            return default
        return value if isinstance(value, Column) else F.lit(value)

    return df.withColumns(
        {
            "_ingest_ts": as_column(ingest_ts, F.current_timestamp()).cast("timestamp"),
            "_record_source": F.lit(record_source),
            "_source_file": as_column(source_file, F.col("_metadata.file_path")).cast("string"),
        }
    )
