"""Embedding rows that vector operators can use, and their vectors as numpy arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, *more: str, zero: bool = True) -> tuple[DataFrame, int]:
    """``(vec_id, vector, *more)`` of the rows whose vector can take part, and the vectors' length.

    Left out are vectors that are null or empty, or hold a component that is
    null or not finite, and those of another length than the vector with the
    smallest vec_id; with ``zero=False`` also those that are zero throughout.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), *more)
    rows = rows.filter((F.size("vector") > 0) & F.forall("vector", finite))
    if not zero:
        rows = rows.filter(F.exists("vector", lambda x: x != 0))
    length = rows.agg(F.min_by(F.size("vector"), F.struct(F.col("vec_id").isNull(), "vec_id", F.size("vector")))).first()[0]
    return rows.filter(F.size("vector") == (length or 0)), length or 0


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """The vectors of a batch, one per row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
