"""Mix sources to target weights along a curriculum.

Each source gets a share of the corpus by weight, but no more than a few passes
over its own words; what it cannot use goes to the others.  Within a source,
documents are put in a random but repeatable order and taken until the target
is met, over several passes where needed.

A source's weight may rise or fall during training.  Its schedule is integrated
to the number of words it has to supply by any moment; inverting that gives the
moment at which each document is due, and documents are sorted by it.

The running count of a source's words is built from sums over 4,096 slices of
every source, so no task has to walk through a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.llm.text import NO_ID, original_id
from claimspark.session import store, tune

SLICES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def _nth(values: Sequence[float], place: Column) -> Column:
    """The value for a place, going round."""
    return F.element_at(F.array(*(F.lit(float(v)) for v in values)), (place % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: Sequence[float], tilts: Sequence[float], passes: int) -> DataFrame:
    """``(source, source_size, target, tilt)`` from one row ``(source, source_size)`` per source.

    Sources that would need more than ``passes`` passes are held there.  In
    order of the passes a weight asks for, a source is held exactly if its
    share of what the held ones before it leave would still be too much.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_need = Window.orderBy(F.col("most") / F.col("weight"), F.col("place"))
    before, onwards = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    return (
        sizes.withColumn("place", F.row_number().over(listed) - 1)
        .withColumn("weight", _nth(weights, F.col("place")))
        .withColumn("tilt", _nth(tilts, F.col("place")))
        .withColumn("most", F.col("source_size") * float(passes))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onwards),
        )
        .withColumn("held", F.col("most") < F.col("level") * F.col("weight"))
        .withColumn("level", F.max(F.when(~F.col("held"), F.col("level"))).over(everything))
        .select("source", "source_size", F.when(F.col("held"), F.col("most")).otherwise(F.col("weight") * F.col("level")).alias("target"), "tilt")
    )


def due(share: Column, tilt: Column) -> Column:
    """When a source has to have supplied ``share`` of its words, with training running from 0 to 1.

    The weight goes evenly from ``1 - tilt`` to ``1 + tilt`` times its mean, so
    by moment t the source supplies ``(1 - tilt) t + tilt t^2``.
    """
    rise = 1 - tilt
    return F.when(tilt == 0, share).otherwise((F.sqrt(rise * rise + 4 * tilt * share) - rise) / (2 * tilt))


def curriculum(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), tilts: Sequence[float] = (0.5, 0.0, -0.5), passes: int = 3, seed: int = 0
) -> DataFrame:
    """How often and when training takes each document of ``docs (doc_id, text, source)``.

    Returns one row per row of ``docs``: ``doc_id``, ``twin`` (tells rows apart
    that share an id but not the text), ``size`` in words, ``source_size``,
    ``target`` (words wanted from its source), ``taken`` (its words, counted as
    often as it is taken), ``positions``, a list of moments from 0 to 1, and
    ``places``, its places (from 0) when the documents of all sources are sorted
    by these moments into the one order of training.

    Sources in code point order, null last, take ``weights`` and ``tilts`` in
    turn.  Documents are taken whole; a source misses its target by at most
    half a document.  Null texts have size 0; a source without words is not
    taken.  Other columns are ignored; an empty table gives an empty result.
    """
    tune(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = store(
        docs.select(
            F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.hash(text).alias("twin"), "source",
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        )
        .withColumn("draw", F.xxhash64("id", "twin", F.lit(seed)))
        .withColumn("slice", F.pmod("draw", F.lit(SLICES)).cast("int"))
        .withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
        .withColumn("row", F.monotonically_increasing_id()),
        "document-sizes",
    )
    slices = sized.groupBy("source_key", "source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sources, weights, tilts, passes)
    so_far = Window.partitionBy("source_key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        slices.withColumn("offset", F.coalesce(F.sum("slice_size").over(so_far), F.lit(0)))
        .join(targets.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source"), "source_key")
        .select("source_key", "slice", "offset", "source_size", "target", "tilt")
    )
    in_slice = Window.partitionBy("source_key", "slice").orderBy("draw", "id", "twin").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("offset") + F.col("running") - F.col("size") / 2
    times = F.greatest(F.ceil((F.col("target") - F.col("middle")) / F.col("source_size")), F.lit(0)).cast("int")
    plan = (
        sized.withColumn("running", F.sum("size").over(in_slice))
        .join(offsets, ["source_key", "slice"])
        .withColumn("middle", middle)
        .withColumn("times", F.when(F.col("source_size") > 0, times).otherwise(0))
        .withColumn(
            "positions",
            F.when(F.col("times") > 0, F.transform(
                F.sequence(F.lit(0), F.col("times") - 1),
                lambda i: due((i * F.col("source_size") + F.col("middle")) / F.col("target"), F.col("tilt")),
            )).otherwise(F.array().cast("array<double>")),
        )
        .select("row", "id", "twin", "size", "source_size", "target", (F.col("times") * F.col("size")).cast("long").alias("taken"), "positions")
    )
    return in_training_order(store(plan, "mix-plan")).select(
        original_id().alias("doc_id"), "twin", "size", "source_size", "target", "taken", "positions", "places"
    )


def in_training_order(plan: DataFrame) -> DataFrame:
    """``plan`` with ``places``: where each row's ``positions`` come when those of all rows are sorted.

    Moments are numbered within slices of the training, which follow each other.
    """
    slice_of = F.least(F.floor(F.col("at") * SLICES), F.lit(SLICES - 1)).cast("int")
    turns = plan.select("row", "id", "twin", F.explode("positions").alias("at")).withColumn("slice", slice_of)
    before = F.sum("turns").over(Window.orderBy("slice")) - F.col("turns")
    offsets = turns.groupBy("slice").agg(F.count(F.lit(1)).alias("turns")).select("slice", before.alias("offset"))
    in_slice = Window.partitionBy("slice").orderBy("at", "id", "twin", "row")
    placed = turns.withColumn("place", F.row_number().over(in_slice) - 1).join(offsets, "slice").withColumn("place", F.col("place") + F.col("offset"))
    places = placed.groupBy("row").agg(F.array_sort(F.collect_list("place")).alias("places"))
    return plan.join(places, "row", "left").withColumn("places", F.coalesce("places", F.array().cast("array<bigint>")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs``, as often as :func:`curriculum` takes them, in the order of training.

    All columns of ``docs`` are returned.  Of rows that repeat both id and text
    one is returned, as often as all of them are taken.
    """
    plan = curriculum(docs, **options).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "twin", F.explode("places").alias("at"))
    keyed = docs.select(
        F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"),
        F.hash(F.coalesce(F.col("text"), F.lit(""))).alias("twin"),
    )
    turns = plan.groupBy("id", "twin").agg(F.collect_list("at").alias("turns"))
    return (
        keyed.join(turns, ["id", "twin"]).dropDuplicates(["id", "twin"])
        .select("row", "id", F.explode("turns").alias("at"))
        .repartitionByRange("at", "id").sortWithinPartitions("at", "id")
        .select("row.*")
    )
