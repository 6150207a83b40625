"""Joins that keep null keys from piling into one partition.

A left join on a key that is null for many rows sends all of them to one
partition, although none of them can match.  ``left_join_spread_nulls``
replaces a null key by a surrogate built from a column that is unique per row
(a value no real key can take, since it starts with a NUL character), so
those rows spread over all partitions and still find no match.  It is one
join: nothing upstream is computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_JOIN_KEY = "__join_key"


def left_join_spread_nulls(left: DataFrame, right: DataFrame, key: str, spread: str) -> DataFrame:
    """Same rows and columns as ``left.join(right, key, "left")``."""
    surrogate = F.concat(F.lit("\u0000"), F.col(spread).cast("string"))
    keyed_left = left.withColumn(_JOIN_KEY, F.coalesce(F.col(key), surrogate))
    keyed_right = right.withColumnRenamed(key, _JOIN_KEY)
    joined = keyed_left.join(keyed_right, _JOIN_KEY, "left")
    right_cols = [c for c in right.columns if c != key]
    return joined.select(*left.columns, *right_cols)
