"""Rows of the CSV extracts delivered as tables: procedures and payers.

Values stay text exactly as delivered: no type inference, so a code such as
``007`` keeps its leading zeros.  Every row is kept, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.sources.lineage import lineage_stamp

CSV_SOURCE = "SOURCE_CSV"


def _load_ts(load_ts) -> Column:
    return F.current_timestamp() if load_ts is None else F.lit(load_ts).cast("timestamp")


def bronze_csv_procedures(procedure_rows: DataFrame, load_ts=None) -> DataFrame:
    """Raw procedures extract with lineage; ``_source_file`` is the delivered file."""
    rows = procedure_rows.select(
        *[F.col(c).cast("string").alias(c) for c in schemas.PROCEDURE_COLUMNS],
        F.col("source_file").alias("_file"),
    )
    return lineage_stamp(rows, CSV_SOURCE, _load_ts(load_ts), F.col("_file")).drop("_file")


def bronze_csv_payers(payer_rows: DataFrame, load_ts=None, file_name: str = "payers.csv") -> DataFrame:
    """Raw payers extract with lineage, one row per delivered row.

    ``file_name`` is the delivered file, or a column of ``payer_rows`` that holds it.
    """
    source = file_name if isinstance(file_name, Column) else F.lit(file_name)
    rows = payer_rows.select(*[F.col(c).cast("string").alias(c) for c in schemas.PAYER_COLUMNS], source.alias("_file"))
    return lineage_stamp(rows, CSV_SOURCE, _load_ts(load_ts), F.col("_file")).drop("_file")
