"""Keyed deduplication and duplicate audits.

``first_per_key`` keeps the first row of each key under a total order with
``row_number() = 1``, which Spark runs as a partial per-partition top-1 before
the shuffle.  ``latest_per_key`` also counts the key's rows, in the same
aggregation as the winner.  Either way a key holding a large share of all
rows is reduced to one row per input partition before it is shuffled, and
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"
_WINNER = "__winner"


def first_per_key(df: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """One row per value of ``key``: the first under ``order`` (nulls group together)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str], count_col: str) -> DataFrame:
    """Winner per key plus ``count_col``, the number of input rows with that key.

    The winner is the row with the greatest ``order_cols`` tuple (compared
    left to right; a null sorts lowest, so it never beats a value).  Winner
    and count come from one aggregation with map-side partial aggregation:
    one shuffle, and a key with a large share of the rows is reduced to one
    row per input partition before it moves.  The null key forms its own group.
    """
    payload = [c for c in df.columns if c != key]
    agg = df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_col),
        F.max_by(
            F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order_cols])
        ).alias(_WINNER),
    )
    return agg.select(key, *[F.col(f"{_WINNER}.{c}").alias(c) for c in payload], count_col)


def rows_of_repeated_keys(df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Every row whose key occurs in more than one row, with that occurrence count."""
    repeated = key_counts(df, key, count_col).filter(F.col(count_col) > 1)
    return df.join(repeated, key, "inner")
