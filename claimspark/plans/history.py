"""The feature mart as it stood at earlier deliveries.

A claim's latest version changes with some deliveries, so each version is valid
from one delivery until another.  Statistics at a delivery cover the versions
valid then.  They are first summed per key and period of validity, of which
there are no more than pairs of deliveries, however many claims a provider has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions.amounts import MONEY_DECIMAL
from claimspark.plans import gold, silver
from claimspark.plans.features import assemble_mart, line_stats
from claimspark.session import store

VERSION = ["claim_id", "_source_file", "_entry_index"]


def claim_periods(passing: DataFrame, bundle_files: DataFrame) -> DataFrame:
    """The claim facts of each version that was ever the latest, with the deliveries ``since`` and ``until`` (exclusive) it was.

    ``until`` is null for versions that still are.  A file listed in several
    deliveries came with the first; files without a delivery are left out.
    """
    files = bundle_files.filter(F.col("delivery_id").isNotNull()).groupBy(F.col("file_path").alias("_source_file")).agg(F.min("delivery_id").alias("since"))
    facts = gold.fact_claim(passing, _source_file=F.col("_source_file"), _entry_index=F.col("_entry_index"))
    rank = F.struct(*silver.LATEST_KEYS)
    delivered = facts.drop("patient_reference_raw", "provider_reference_raw").join(files, "_source_file").withColumn("rank", rank)
    columns = [c for c in delivered.columns if c not in ("claim_id", "since", "rank")]
    best = delivered.groupBy("claim_id", "since").agg(F.max_by(F.struct(*columns), "rank").alias("fact"), F.max("rank").alias("rank"))
    deliveries = Window.partitionBy("claim_id").orderBy("since")
    # A delivery may hold only versions that are older than what had come before.
    latest = best.withColumn("latest", F.max("rank").over(deliveries)).filter(F.col("rank") == F.col("latest"))
    return latest.select("claim_id", "since", F.lead("since").over(deliveries).alias("until"), "fact.*")


def _valid_at(delivery: str) -> Column:
    return (F.col("since") <= F.col(delivery)) & (F.col("until").isNull() | (F.col("until") > F.col(delivery)))


def _stats_at(periods: DataFrame, points: DataFrame, key: str, name: str) -> DataFrame:
    """Per ``(key, delivery_id)`` of ``points``: claims valid then, amount sum, mean and max, and mean line count."""
    amount = F.col("claim_total_amount")
    exact = amount.try_cast(MONEY_DECIMAL)
    summed = periods.join(points.select(key).distinct(), key, "left_semi").groupBy(key, "since", "until").agg(
        F.count(F.lit(1)).alias("claims"), F.count(amount).alias("amounts"), F.count(exact).alias("exact_amounts"),
        F.try_sum(exact).alias("exact_total"), F.sum(amount).alias("total"), F.max(amount).alias("highest"), F.sum("claim_line_count").alias("lines"),
    )
    is_exact = (F.col("amounts") == F.col("exact_amounts")) & (F.col("exact_total").isNotNull() | (F.col("amounts") == 0))
    total = F.when(F.bool_and(is_exact), F.coalesce(F.try_sum("exact_total").cast("double"), F.sum("total"))).otherwise(F.sum("total"))
    return summed.join(points, key).filter(_valid_at("delivery_id")).groupBy(key, "delivery_id").agg(
        F.sum("claims").alias(f"{name}_claim_count"), total.alias(f"{name}_total_claim_amount"),
        F.try_divide(total, F.sum("amounts")).alias(f"{name}_avg_claim_amount"), F.max("highest").alias(f"{name}_max_claim_amount"),
        F.try_divide(F.sum("lines").cast("double"), F.sum("claims")).alias(f"{name}_avg_line_count"),
    )


def _patients_at(periods: DataFrame, points: DataFrame) -> DataFrame:
    """Per ``(provider_id, delivery_id)`` of ``points``: the distinct patients of the claims valid then."""
    pair = ["provider_id", "patient_id"]
    known = periods.filter(F.col("patient_id").isNotNull()).join(points.select("provider_id").distinct(), "provider_id", "left_semi")
    changes = F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("change")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))
    per_delivery = known.select(*pair, F.inline(changes)).filter(F.col("at").isNotNull()).groupBy(*pair, "at").agg(F.sum("change").alias("change"))
    claims = F.sum("change").over(Window.partitionBy(*pair).orderBy("at"))
    # A patient comes with the first valid claim and goes with the last.
    seen = per_delivery.select("provider_id", "at", (claims > 0).cast("int").alias("now"), (claims - F.col("change") > 0).cast("int").alias("before"))
    moves = seen.groupBy("provider_id", "at").agg(F.sum(F.col("now") - F.col("before")).alias("patients"))
    return points.join(moves, "provider_id").filter(F.col("at") <= F.col("delivery_id")).groupBy("provider_id", "delivery_id").agg(
        F.sum("patients").alias("provider_unique_patient_count")
    )


def _dated(*names: str) -> list[Column]:
    """Ids with the delivery in front, so that one mart can hold claims of many deliveries; null stays null."""
    return [F.concat(F.col("delivery_id").cast("string"), F.lit("|"), F.col(n)).alias(n) for n in names]


def mart_at_deliveries(passing: DataFrame, bundle_files: DataFrame, wanted: DataFrame) -> DataFrame:
    """``delivery_id`` and the mart's columns for each ``(claim_id, delivery_id)`` of ``wanted``.

    Each row is what the mart would show had no later delivery ever come.
    Claims that had not been delivered by then have no row.  ``passing`` are the
    extracted claims that break no rule, every version.
    """
    passing = store(passing, "claim-versions")
    periods = store(claim_periods(passing, bundle_files), "claim-periods")
    chosen = store(periods.join(wanted.select("claim_id", "delivery_id").distinct(), "claim_id").filter(_valid_at("delivery_id")), "claims-then")

    payloads = passing.select(*VERSION, "claim_payload", "_ingest_ts", "_record_source").join(chosen.select(*VERSION, "delivery_id"), VERSION)
    lines = silver.claim_lines(payloads.select(*_dated("claim_id"), "claim_payload", *silver.LINEAGE))
    points = {key: chosen.filter(F.col(key).isNotNull()).select(key, "delivery_id").distinct() for key in ("patient_id", "provider_id")}
    patients = _stats_at(periods, points["patient_id"], "patient_id", "patient")
    providers = _stats_at(periods, points["provider_id"], "provider_id", "provider").join(
        _patients_at(periods, points["provider_id"]), ["provider_id", "delivery_id"], "left"
    ).fillna(0, "provider_unique_patient_count")

    dated = lambda df, *ids: df.select(*_dated(*ids), *(c for c in df.columns if c not in (*ids, "delivery_id")))
    mart = assemble_mart(
        dated(chosen, "claim_id", "patient_id", "provider_id"), line_stats(lines), dated(patients, "patient_id"), dated(providers, "provider_id")
    )
    plain = lambda name: F.regexp_replace(name, r"^-?[0-9]+\|", "").alias(name)
    return mart.select(
        F.substring_index("claim_id", "|", 1).cast("bigint").alias("delivery_id"),
        *(plain(c) if c in ("claim_id", "patient_id", "provider_id") else F.col(c) for c in mart.columns),
    )


def review_training_set(reviews: DataFrame, review_versions: DataFrame, passing: DataFrame, bundle_files: DataFrame) -> DataFrame:
    """Each review's outcome with the mart's features of its claim as they stood at the delivery under review.

    Nothing that came later reaches a row, so a model trained on it sees what
    was known then.  Reviews without a recorded delivery, or of claims that had
    not been delivered by then, have no row.
    """
    delivered = review_versions.filter(F.col("delivery_id").isNotNull()).groupBy("review_id").agg(F.max("delivery_id").alias("delivery_id"))
    reviewed = store(reviews.select("review_id", "claim_id", "outcome").distinct().join(delivered, "review_id"), "reviews")
    mart = mart_at_deliveries(passing, bundle_files, reviewed)
    return reviewed.join(mart, ["claim_id", "delivery_id"]).select("review_id", "outcome", "delivery_id", *(c for c in mart.columns if c != "delivery_id"))
