"""Positions and predecessors within a key, without gathering a key in one task.

``number_within_key`` gives each row its 1-based position among the rows of
its key under a total order, and the previous row's values.  A window
partitioned by the key would send every row of a key to one task; here the
rows are range-partitioned on (key, order), so a key holding a large share of
the rows is cut into several contiguous segments.  Each segment is numbered
locally, and a small table with one row per (segment, key) supplies the
offset of each segment and the last values of the segment before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimspark.session import materialize

_SEG = "__segment"
_LOCAL = "__local"


def number_within_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    position: str = "position",
    segments: int | None = None,
) -> DataFrame:
    """Add ``position`` and ``previous_<c>`` for each column in ``carry``.

    ``order`` must make rows of a key distinct (a total order within the key).
    """
    spark = df.sparkSession
    n = segments or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, key, *order).withColumn(_SEG, F.spark_partition_id())

    in_segment = Window.partitionBy(_SEG, key).orderBy(*order)
    # Stored once: segment numbers come from sampled range bounds, so both uses
    # below must see the same assignment.
    local = materialize(
        ranged.select(
            "*",
            F.row_number().over(in_segment).alias(_LOCAL),
            *[F.lag(c).over(in_segment).alias(f"__lag_{c}") for c in carry],
        )
    )

    # One row per (segment, key): its size and its last row's carried values.
    seg = local.groupBy(_SEG, key).agg(
        F.count(F.lit(1)).alias("__n"),
        F.max_by(F.struct(*[F.col(c) for c in carry]), F.col(_LOCAL)).alias("__last"),
    )
    across = Window.partitionBy(key).orderBy(_SEG)
    offsets = seg.select(
        _SEG,
        key,
        F.coalesce(
            F.sum("__n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
        F.lag("__last").over(across).alias("__before"),
    )

    joined = local.join(offsets, [_SEG, key], "inner")
    previous = [
        F.when(F.col(_LOCAL) == 1, F.col(f"__before.{c}"))
        .otherwise(F.col(f"__lag_{c}"))
        .alias(f"previous_{c}")
        for c in carry
    ]
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("__offset") + F.col(_LOCAL)).cast("int").alias(position),
        *previous,
    )


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], totals: Sequence[str], segments: int | None = None
) -> DataFrame:
    """Replace each column in ``totals`` by its sum over the key's rows up to and including this one.

    As with ``number_within_key``, ``order`` must make the rows of a key
    distinct, and a key with many rows is summed in several tasks.
    """
    n = segments or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *keys, *order).withColumn(_SEG, F.spark_partition_id()))
    across = Window.partitionBy(*keys).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(_SEG, *keys).agg(*[F.sum(c).alias(c) for c in totals])
        .select(_SEG, *keys, *[F.coalesce(F.sum(c).over(across), F.lit(0)).alias(f"__before_{c}") for c in totals])
    )
    local = Window.partitionBy(_SEG, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranged.select(
        _SEG, *[c for c in df.columns if c not in totals], *[F.sum(c).over(local).alias(c) for c in totals]
    )
    return summed.join(offsets, [_SEG, *keys]).select(
        *[(F.col(c) + F.col(f"__before_{c}")).alias(c) if c in totals else F.col(c) for c in df.columns]
    )
