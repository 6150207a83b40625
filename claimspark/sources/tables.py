"""Access to landed input tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the landed table ``name`` from ``tables_dir`` (``<name>.parquet``)."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
