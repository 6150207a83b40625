"""Connected components by alternating star contraction.

Edges are repeatedly re-hung so that every node points at the smallest node it
can see: first each node's larger neighbours are linked to the node's smallest
neighbour, then each node's smaller neighbours are.  The number of steps grows
with the logarithm of the longest chain, not with its length, and the loop
runs until a step changes nothing.  Every step is a minimum per node (with
map-side partial aggregation) joined back to the edges, so a hub with a large
share of the edges is split by adaptive skew-join handling; each step's edges
are materialised, so a lost executor repeats one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.session import materialize


def _hang_on_smallest(edges: DataFrame) -> DataFrame:
    """One contraction step over edges ``(u, v)`` with ``u > v``."""
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
    larger = (
        both.filter(F.col("v") > F.col("u")).join(low, "u")
        .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
    )
    low = larger.groupBy("u").agg(F.min("v").alias("low"))
    smaller = larger.join(low, "u").filter(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return smaller.union(low.select("u", F.col("low").alias("v"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """``(node, component)`` of every node with a link to another node.

    ``component`` is the smallest node reachable.  Nodes linked only to
    themselves, and edges with a null end, are not returned.
    """
    stars = materialize(
        edges.filter(F.col(source) != F.col(target))
        .select(F.greatest(source, target).alias("u"), F.least(source, target).alias("v"))
        .distinct()
    )
    before = _fingerprint(stars)
    while before[0]:
        stars = materialize(_hang_on_smallest(stars))
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Component label of every left node and every right node.

    The label of a component is its smallest left-node id.  Returns
    ``(left_labels, right_labels)`` with columns ``(<left>, label)`` and
    ``(<right>, label)``.  Left nodes that share a right node are linked
    through that right node's smallest neighbour, never pair by pair.
    """
    edges = materialize(edges.select(left, right).distinct())
    first = edges.groupBy(right).agg(F.min(left).alias("first"))
    linked = connected_components(edges.join(first, right), left, "first").withColumnRenamed("node", left)
    labels = materialize(
        edges.select(left).distinct().join(linked, left, "left")
        .select(left, F.coalesce("component", left).alias("label"))
    )
    right_labels = first.join(labels, F.col("first") == F.col(left)).select(right, "label")
    return labels, right_labels


def component_summary(left_labels: DataFrame, right_labels: DataFrame, left: str) -> DataFrame:
    """Per left node: its component label, and the component's left and right node counts."""
    sizes = left_labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("left_size"))
    rights = right_labels.groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("right_size"))
    return (
        left_labels.join(sizes, "label", "left")
        .join(rights, "label", "left")
        .select(
            left,
            F.col("label").alias("component_id"),
            F.col("left_size"),
            F.coalesce(F.col("right_size"), F.lit(0)).cast("bigint").alias("right_size"),
        )
    )
