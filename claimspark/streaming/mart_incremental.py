"""Feature mart kept current delivery by delivery.

Claims are parsed once, however many deliveries are waiting, and stored by
delivery.  Applying deliveries then touches only their own keys:

* a claim whose new version wins is stored with a plus sign, and the version it
  replaces with a minus sign;
* the signed rows are added to the stored statistics of their patients and
  providers; a table of claim counts per provider and patient keeps the number
  of distinct patients exact.  Only where an amount of a patient or provider was
  taken away is the largest one looked up among that one's claims.

All waiting deliveries are applied in one pass: running sums over each key's
deliveries, in order, give its state after every one of them.  So the number of
Spark jobs does not grow with the number of deliveries.

Each delivery's rows go to folders of its own, and the latest row per key
counts.  The mart joins the current claims to the current statistics, so after
every delivery it equals a full build over the deliveries applied so far, and it
can be read as it stood after any of them.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimspark.functions import is_blank
from claimspark.functions.amounts import MONEY_DECIMAL, amount_parts
from claimspark.plans import features, gold, silver
from claimspark.session import store
from claimspark.sources import bundles
from claimspark.streaming.claim_store import MergeLog, _exists, write_layer

STATISTICS = (
    f"kind string, id string, patient_id string, claims long, exact_amount {MONEY_DECIMAL}, large_amount double, "
    "amounts long, line_count long, max_amount double, patients long, layer long"
)


def claim_versions(bundle_files: DataFrame) -> DataFrame:
    """The latest version of each claim in every delivery: ``delivery_id``, facts, line statistics and order."""
    r4 = bundle_files.filter(F.col("family") == "fhir_r4")
    deliveries = r4.groupBy(F.col("file_path").alias("_source_file")).agg(F.min("delivery_id").alias("delivery_id"))
    claims = silver.claims_passing(silver.claim_extract(bundles.resource_split(bundles.bronze_bundles(bundle_files, "fhir_r4"))))
    # Facts and lines are built per claim id, so each delivery's copy of a claim gets an id of its own for a while.
    own_id = F.concat_ws(":", F.col("delivery_id").cast("string"), "claim_id")
    versions = store(silver.claim_dedup(claims.join(deliveries, "_source_file").withColumn("claim_id", own_id)), "claim-versions")
    facts = gold.fact_claim(versions).drop("patient_reference_raw", "provider_reference_raw")
    place = F.instr("claim_id", F.lit(":"))
    return (
        facts.join(features.line_stats(silver.claim_lines(versions)), "claim_id")
        .join(versions.select("claim_id", F.struct(*silver.LATEST_KEYS).alias("version")), "claim_id")
        .withColumn("delivery_id", F.left("claim_id", place - 1).cast("bigint"))
        .withColumn("claim_id", F.substring("claim_id", place + 1, F.length("claim_id")))
    )


def _latest(rows: DataFrame, *keys: str) -> DataFrame:
    """Each key's row of the latest delivery."""
    values = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "layer").alias("s")).select(*keys, "s.*")


class FeatureMartIncremental:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions_path = os.path.join(root, "versions")
        self.changes_path = os.path.join(root, "changes")
        self.statistics_path = os.path.join(root, "statistics")
        self.log = MergeLog(spark, os.path.join(root, "applied"))

    def stage(self, bundle_files: DataFrame) -> list[int]:
        """Parse and store all claims of ``bundle_files``; returns their deliveries in order.

        Staging a delivery again replaces its stored claims.
        """
        rows = claim_versions(bundle_files)
        _write_by(rows, "delivery_id", self.versions_path)
        # The delivery numbers: one small row per weekly delivery.
        r4 = bundle_files.filter(F.col("family") == "fhir_r4")
        return [r.delivery_id for r in r4.select("delivery_id").distinct().orderBy("delivery_id").collect()]

    @cached_property
    def schema(self) -> str:
        """The columns of a stored claim version."""
        stored = self.spark.read.parquet(self.versions_path).drop("delivery_id").schema
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored)

    def _read(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)

    def _changes(self) -> DataFrame:
        return self._read(self.changes_path, self.schema + ", sign int, layer long")

    def apply(self, bundle_files: DataFrame, delivery_id: int) -> bool:
        """Stage one delivery of ``bundle_files`` and bring the mart up to date with it; False if that was done before."""
        if int(delivery_id) in self.log:
            return False
        self.stage(bundle_files.filter(F.col("delivery_id") == delivery_id))
        return self.apply_staged(delivery_id)

    def apply_staged(self, delivery_id: int) -> bool:
        """Bring the mart up to date with a staged delivery; False if that was done before."""
        return self.apply_in_order([delivery_id]) > 0

    def apply_in_order(self, deliveries: list[int]) -> int:
        """Apply staged deliveries, skipping those applied before; returns how many were applied.

        Deliveries are logged once all their rows are written.  After a stop
        before that, applying them again writes the same rows to the same places.
        """
        waiting = sorted(int(d) for d in deliveries if int(d) not in self.log)
        if waiting:
            self._store_changes(waiting)
            self._store_statistics(waiting)
            for layer in waiting:
                self.log.record(layer)
        return len(waiting)

    def _store_changes(self, layers: list[int]) -> None:
        versions = self._read(self.versions_path, self.schema + ", delivery_id long")
        new = versions.filter(F.col("delivery_id").isin(layers)).withColumnRenamed("delivery_id", "layer")
        earlier = self._changes().filter(F.col("layer") < layers[0]) if _exists(self.spark, self.changes_path) else None
        _write_layers(self._signed(new, earlier, layers[0]), self.changes_path, layers)

    def _store_statistics(self, layers: list[int]) -> None:
        changes = self._changes().filter(F.col("layer") <= layers[-1])
        delta = changes.filter(F.col("layer") >= layers[0])
        earlier = _exists(self.spark, self.statistics_path)
        before = self._read(self.statistics_path, STATISTICS).filter(F.col("layer") < layers[0]) if earlier else None
        pairs = self._pairs(delta, before)
        _write_layers(pairs.unionByName(self._entities(delta, changes, before, pairs, layers[0])), self.statistics_path, layers)

    @staticmethod
    def _signed(new: DataFrame, earlier: DataFrame | None, first: int) -> DataFrame:
        """New versions that win, and the versions that they replace, with the ``layer`` in which that happens."""
        rows = new
        if earlier is not None:
            own = earlier.filter(F.col("sign") == 1).drop("sign").join(new.select("claim_id"), "claim_id", "left_semi")
            rows = new.unionByName(_latest(own, "claim_id"))
        in_order = Window.partitionBy("claim_id").orderBy("layer")
        best = F.max("version").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        won = rows.withColumn("best", best).filter(F.col("best").isNull() | (F.col("version") > F.col("best"))).drop("best")
        row = F.struct(*(c for c in new.columns if c != "layer"))
        both = won.select("layer", row.alias("new"), F.lag(row).over(in_order).alias("old")).filter(F.col("layer") >= first)
        sides = F.array(F.struct(F.col("new").alias("row"), F.lit(1).alias("sign")), F.struct(F.col("old").alias("row"), F.lit(-1).alias("sign")))
        return both.select("layer", F.explode(sides).alias("side")).select("side.row.*", "side.sign", "layer").filter(F.col("version").isNotNull())

    @staticmethod
    def _pairs(delta: DataFrame, before: DataFrame | None) -> DataFrame:
        """Claims per provider and patient of the changed claims; ``patients`` tells whether the pair came or went."""
        keys = ["id", "patient_id"]
        moved = (
            delta.filter(~is_blank("provider_id") & F.col("patient_id").isNotNull())
            .groupBy(F.col("provider_id").alias("id"), "patient_id", "layer").agg(F.sum("sign").alias("moved"))
        )
        known = moved.withColumn("had", F.lit(0))
        if before is not None:
            own = before.filter(F.col("kind") == "pair").select(*keys, "claims", "layer").join(moved.select(*keys), keys, "left_semi")
            known = moved.join(_latest(own, *keys).select(*keys, F.col("claims").alias("had")), keys, "left")
        now = F.coalesce("had", F.lit(0)) + F.sum("moved").over(Window.partitionBy(*keys).orderBy("layer"))
        had = F.col("now") - F.col("moved")
        return _statistics(
            known.withColumn("now", now), kind=F.lit("pair"), claims=F.col("now"), patients=(F.col("now") > 0).cast("int") - (had > 0).cast("int")
        )

    @staticmethod
    def _entities(delta: DataFrame, changes: DataFrame, before: DataFrame | None, pairs: DataFrame, first: int) -> DataFrame:
        """The statistics of every patient and provider of a changed claim, after each change."""
        keys, sign, amount = ["kind", "id"], F.col("sign"), F.col("claim_total_amount")
        exact, large = amount_parts(amount)
        moved = _by_entity(delta, "claim_line_count").groupBy(*keys, "layer").agg(
            F.sum(sign).alias("claims"), F.sum(exact * sign).alias("exact_amount"), F.sum(large * sign).alias("large_amount"),
            F.sum(F.when(amount.isNotNull(), sign)).alias("amounts"), F.sum(F.col("claim_line_count") * sign).alias("line_count"),
            F.max(F.when(sign > 0, amount)).alias("came"), F.max(F.when(sign < 0, amount)).alias("went"),
        )
        reached = pairs.groupBy(F.lit("provider").alias("kind"), "id", "layer").agg(F.sum("patients").alias("patients"))
        moved = moved.join(reached, [*keys, "layer"], "left")
        sums = ["claims", "exact_amount", "large_amount", "amounts", "line_count", "patients"]
        if before is None:
            both = moved.withColumn("old", F.struct(*(F.lit(0).alias(c) for c in sums), F.lit(None).cast("double").alias("max_amount")))
        else:
            known = _latest(before.drop("patient_id").join(moved.select(*keys), keys, "left_semi"), *keys)
            both = moved.join(known.select(*keys, F.struct(*sums, "max_amount").alias("old")), keys, "left")
        shrunk = moved.filter(F.col("went").isNotNull()).select(*keys).distinct()
        left = _largest_left(_by_entity(changes).join(shrunk, keys, "left_semi"), moved.select(*keys, "layer"), first)
        so_far = Window.partitionBy(*keys).orderBy("layer")
        taken_away = F.max("went").over(so_far).isNotNull()
        largest = F.when(taken_away, F.col("largest_left")).otherwise(F.greatest(F.max("came").over(so_far), "old.max_amount"))
        total = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) + F.coalesce(F.col(f"old.{c}"), F.lit(0)) for c in sums}
        return _statistics(both.join(left, [*keys, "layer"], "left"), max_amount=largest, **total)

    def current(self, as_of: int | None = None) -> DataFrame:
        """The mart after the delivery ``as_of``, by default after the last one applied."""
        until = F.lit(True) if as_of is None else F.col("layer") <= as_of
        claims = _latest(self._changes().filter(until & (F.col("sign") == 1)), "claim_id")
        line_columns = ["line_count_from_detail", "line_net_amount_total", "avg_line_amount", "max_line_amount", "min_line_amount"]
        statistics = self._read(self.statistics_path, STATISTICS).filter(until & F.col("kind").isin("patient", "provider"))
        latest = _latest(statistics.drop("patient_id"), "kind", "id")
        total = F.coalesce(F.col("exact_amount").cast("double"), F.lit(0)) + F.coalesce("large_amount", F.lit(0))

        def named(kind: str, *more: Column) -> DataFrame:
            return latest.filter(F.col("kind") == kind).select(
                F.col("id").alias(f"{kind}_id"), F.col("claims").alias(f"{kind}_claim_count"), *more,
                F.when(F.col("amounts") > 0, total).alias(f"{kind}_total_claim_amount"),
                F.when(F.col("amounts") > 0, total / F.col("amounts")).alias(f"{kind}_avg_claim_amount"),
                F.col("max_amount").alias(f"{kind}_max_claim_amount"),
                F.try_divide(F.col("line_count"), F.col("claims")).alias(f"{kind}_avg_line_count"),
            )

        providers = named("provider", F.col("patients").alias("provider_unique_patient_count"))
        mart = features.assemble_mart(claims.drop(*line_columns), claims.select("claim_id", *line_columns), named("patient"), providers)
        return mart.select(*features.FEATURE_NAMES)


def _write_by(rows: DataFrame, column: str, path: str) -> None:
    """Write ``rows`` to a folder per value of ``column``, replacing those folders only."""
    gathered = rows.hint("rebalance", column)
    gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def _write_layers(rows: DataFrame, path: str, layers: list[int]) -> None:
    if len(layers) == 1:
        write_layer(rows.drop("layer"), path, layers[0])
    else:
        _write_by(rows, "layer", path)


def _largest_left(signed: DataFrame, points: DataFrame, first: int) -> DataFrame:
    """``largest_left``: the largest amount that each patient or provider of ``signed`` has after each delivery of ``points``.

    An amount is there from one delivery until another.  Only the largest of
    those that come and go together is kept, so there are no more of them than
    pairs of deliveries.
    """
    keys = ["kind", "id"]
    moved = signed.filter(F.col("claim_total_amount").isNotNull()).groupBy(
        *keys, "claim_total_amount", F.greatest("layer", F.lit(first)).alias("since")
    ).agg(F.sum("sign").alias("moved"))
    in_order = Window.partitionBy(*keys, "claim_total_amount").orderBy("since")
    there = moved.select("*", F.sum("moved").over(in_order).alias("rows"), F.lead("since").over(in_order).alias("until")).filter(F.col("rows") > 0)
    periods = there.groupBy(*keys, "since", "until").agg(F.max("claim_total_amount").alias("amount"))
    valid = (F.col("since") <= F.col("layer")) & (F.col("until").isNull() | (F.col("until") > F.col("layer")))
    return points.join(periods, keys).filter(valid).groupBy(*keys, "layer").agg(F.max("amount").alias("largest_left"))


def _by_entity(changes: DataFrame, *more: str) -> DataFrame:
    """Signed claim rows once for their patient and once for their provider, where these are known."""
    entity = lambda kind: F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"))
    rows = changes.select(F.inline(F.array(entity("patient"), entity("provider"))), "claim_total_amount", "sign", "layer", *more)
    return rows.filter(~is_blank("id"))


def _statistics(rows: DataFrame, **values: Column) -> DataFrame:
    """Rows of the statistics table; columns that a kind has no use for are null."""
    fields = [f.split(" ", 1) for f in STATISTICS.split(", ")]
    own = {c: F.col(c) for c in ("kind", "id", "patient_id", "layer") if c in rows.columns} | values
    return rows.select(*(own.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields))


def feature_mart_incremental(spark: SparkSession, bundle_files: DataFrame, root: str) -> DataFrame:
    """Apply every delivery in order and return the final mart."""
    mart = FeatureMartIncremental(spark, root)
    mart.apply_in_order(mart.stage(bundle_files))
    return mart.current()
