"""Datasets for investigators: outlying providers, services billed twice,
patient histories, the patients each source knows, what became of reviewed
claims, and how the mart's features moved over the years.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimspark import schemas
from claimspark.functions import exact_avg, exact_sum, first_uuid, is_blank, to_amount, utc_date, written_date
from claimspark.operators import first_per_key
from claimspark.operators.sequence import number_within_key, running_totals
from claimspark.plans.features import FEATURES
from claimspark.plans.silver import LATEST_KEYS, latest_first
from claimspark.session import store

# Means closer than this share of their size count as equal: division rounds equal means apart.
SAME_MEAN = 1e-12


def _differ(low: Column, high: Column) -> Column:
    return high - low > F.greatest(F.abs(low), F.abs(high)) * SAME_MEAN


def provider_peer_outliers(facts: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Providers whose mean amount for a claim type lies ``threshold`` (above 0)
    or more standard deviations above the mean of the type's other providers.

    The figures of a provider's peers are those of the whole type less its own.
    The provider with the highest mean could make up nearly all of the type's
    spread, and taking it away would leave only rounding errors, so its peers
    are summarised by themselves.
    """
    means = store(
        facts.filter(F.col("claim_total_amount").isNotNull() & ~is_blank("provider_id"))
        .groupBy("claim_type", "provider_id")
        .agg(F.count(F.lit(1)).alias("claims"), exact_avg("claim_total_amount").alias("mean_amount")),
        "provider-means",
    )
    top = means.groupBy("claim_type").agg(F.max_by("provider_id", F.struct("mean_amount", "provider_id")).alias("_top"))
    marked = means.join(top.withColumnRenamed("claim_type", "_type"), F.col("claim_type").eqNullSafe(F.col("_type")))
    is_top = F.col("provider_id") == F.col("_top")

    def summary(of: Column) -> Column:
        mean = F.when(of, F.col("mean_amount"))
        return F.struct(
            F.count(mean).alias("n"), F.avg(mean).alias("mean"), F.var_pop(mean).alias("variance"),
            F.min(mean).alias("low"), F.max(mean).alias("high"),
        )

    types = marked.groupBy(F.col("claim_type").alias("_of")).agg(
        summary(F.lit(True)).alias("all"), summary(~is_top).alias("rest")
    )
    n, gap = F.col("all.n"), F.col("mean_amount") - F.col("all.mean")
    squares = n * F.col("all.variance") - gap * gap * n / (n - 1)
    scored = (
        marked.join(types, F.col("claim_type").eqNullSafe(F.col("_of")))
        .filter((n > 2) & F.when(is_top, _differ(F.col("rest.low"), F.col("rest.high"))).otherwise(_differ(F.col("all.low"), F.col("all.high"))))
        .select(
            "claim_type", "provider_id", "claims", "mean_amount",
            F.when(is_top, F.col("rest.mean")).otherwise(F.col("all.mean") - gap / (n - 1)).alias("peer_mean"),
            F.sqrt(F.when(is_top, F.col("rest.variance") * (n - 1)).otherwise(squares) / (n - 2)).alias("peer_stddev"),
        )
    )
    return scored.withColumn(
        "score", F.try_divide(F.col("mean_amount") - F.col("peer_mean"), F.col("peer_stddev"))
    ).filter((F.col("score") >= threshold) & ~F.isnan("score"))


def repeat_billing(lines: DataFrame, facts: DataFrame) -> DataFrame:
    """Services billed to one patient for overlapping days in more than one active claim.

    Overlaps are chained over one row per patient, service and first day, so
    the window that orders them never holds more rows than there are days.
    """
    active = facts.filter((F.col("claim_status") == "active") & ~is_blank("patient_id"))
    billed = lines.filter(F.col("service_code").isNotNull() & F.col("service_start").isNotNull()).select(
        "claim_id", "service_code", F.col("service_start").alias("day"),
        F.greatest("service_start", "service_end").alias("until"), "line_net_amount",
    ).join(active.select("claim_id", "patient_id", "provider_id"), "claim_id")
    billed = store(billed, "billed-services")

    by_day = Window.partitionBy("patient_id", "service_code").orderBy("day")
    days = billed.groupBy("patient_id", "service_code", "day").agg(F.max("until").alias("_until"))
    reached = F.max("_until").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    starts = days.withColumn("_start", F.when(reached.isNull() | (F.col("day") > reached), F.col("day")))
    spans = starts.select("patient_id", "service_code", "day", F.last("_start", ignorenulls=True).over(by_day).alias("first_day"))

    return (
        billed.join(spans, ["patient_id", "service_code", "day"])
        .groupBy("patient_id", "service_code", "first_day")
        .agg(
            F.max("until").alias("last_day"),
            F.count_distinct("claim_id").alias("claims"),
            F.count_distinct("provider_id").alias("providers"),
            F.count(F.lit(1)).alias("lines"),
            exact_sum("line_net_amount").alias("net_amount"),
        )
        .filter(F.col("claims") > 1)
    )


def patient_timeline(facts: DataFrame, encounters: DataFrame, procedures: DataFrame) -> DataFrame:
    """Each patient's claims, encounters and procedures as one numbered history."""

    def events(df: DataFrame, kind: str, event_id: str, ts: str, patient: Column, amount: Column) -> DataFrame:
        return df.select(
            patient.alias("patient_id"), F.col(ts).alias("event_ts"), F.lit(kind).alias("event_type"),
            F.col(event_id).alias("event_id"), amount.cast("double").alias("claim_amount"),
        )

    every = [
        events(facts, "claim", "claim_id", "claim_created_ts", F.col("patient_id"), F.col("claim_total_amount")),
        events(encounters, "encounter", "encounter_id", "encounter_start_ts", first_uuid("patient_reference"), F.lit(None)),
        events(procedures, "procedure", "procedure_id", "procedure_date", F.col("patient_id"), F.lit(None)),
    ]
    dated = reduce(DataFrame.unionByName, every).filter(F.col("event_ts").isNotNull() & ~is_blank("patient_id"))
    numbered = number_within_key(
        dated, "patient_id", ["event_ts", "event_type", "event_id"], ["event_ts"], position="event_number"
    )
    return numbered.select(
        "patient_id", F.col("event_number").cast("bigint").alias("event_number"), "event_ts", "event_type", "event_id",
        "claim_amount",
        F.date_diff(utc_date("event_ts"), utc_date("previous_event_ts")).cast("bigint").alias("days_since_previous"),
    )


# ------------------------------------------------------- patients by source


@F.pandas_udf(T.ArrayType(T.StringType()))
def _document_patients(content: pd.Series) -> pd.Series:
    """The patient ids of C-CDA documents; none where the text is not well-formed XML."""

    def ids(text: str | None) -> list[str]:
        try:
            root = ET.fromstring(text or "")
        except (ET.ParseError, ValueError):
            return []
        return [i.get("extension") for i in root.findall(".//{*}recordTarget/{*}patientRole/{*}id")]

    return content.map(ids, na_action=None)


def provider_billing_shifts(monthly: DataFrame, min_months: int = 3) -> DataFrame:
    """The month in which each provider's billing moved most clearly to a new level.

    ``monthly`` holds ``(provider_id, month, total_amount)``; months without
    claims or amounts count as zero from a provider's first month to its last.
    The shift is the cut into two periods, each of ``min_months`` at least, that
    leaves the least squared deviation from the periods' means, the earliest of
    equally good ones.  ``strength`` is the share of the whole deviation that the
    cut explains.  Providers with too few months or equal amounts throughout have
    no row.

    Windows run over a provider's months, however many claims it has.
    """
    span = monthly.groupBy("provider_id").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = span.select("provider_id", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    series = months.join(monthly.select("provider_id", "month", "total_amount"), ["provider_id", "month"], "left").select(
        "provider_id", "month", F.coalesce("total_amount", F.lit(0.0)).alias("value")
    )
    provider = Window.partitionBy("provider_id")
    until = provider.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    after = provider.orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    # Amounts are taken relative to the largest one and to their mean, so that sums of squares lose no digits.
    largest = F.max(F.abs("value")).over(provider)
    placed = series.select(
        "*", F.count("*").over(provider).alias("n"), F.count("*").over(until).alias("k"), largest.alias("largest"),
        (F.max("value").over(provider) > F.min("value").over(provider)).alias("moves"),
        F.avg("value").over(until).alias("mean_before"), F.avg("value").over(after).alias("mean_after"),
        F.try_divide(F.col("value") - F.avg("value").over(provider), largest).alias("apart"),
    ).filter("moves")
    n, k = F.col("n"), F.col("k")
    # What a cut explains follows from the sum of the values before it.
    explained = F.pow(F.sum("apart").over(until), F.lit(2)) * n / (k * (n - k)) / F.sum(F.col("apart") * F.col("apart")).over(provider)
    cuts = placed.select(
        "provider_id", F.add_months("month", 1).alias("shift_month"), "mean_before", "mean_after",
        F.when(k < n, explained).alias("strength"), k.between(min_months, n - min_months).alias("allowed"),
    ).filter("allowed")
    best = cuts.withColumn("best", F.max("strength").over(provider)).filter(F.col("best") - F.col("strength") <= SAME_MEAN)
    return first_per_key(best, "provider_id", [F.col("shift_month")]).select("provider_id", "shift_month", "mean_before", "mean_after", "strength")


def bundle_patients(split: DataFrame) -> DataFrame:
    """Patient ids and birth dates of a family's bundle resources."""
    birth = F.from_json("resource", schemas.PATIENT).getField("birthDate")
    return split.filter(F.col("resource_type") == "Patient").select(
        F.col("resource_id").alias("patient_id"), written_date(birth).alias("birth_date")
    )


def document_patients(documents: DataFrame) -> DataFrame:
    """Patient ids of C-CDA documents, which are read without their birth dates."""
    return documents.select(
        F.explode(_document_patients("content")).alias("patient_id"), F.lit(None).cast("date").alias("birth_date")
    )


def extract_patients(rows: DataFrame) -> DataFrame:
    """Patient ids and birth dates of the archives' patient extracts."""
    return rows.select(F.col("Id").alias("patient_id"), written_date("BIRTHDATE").alias("birth_date"))


def patient_source_index(sources: dict[str, DataFrame]) -> DataFrame:
    """One row per patient: which of the ``sources`` hold them, and their birth date if all copies agree."""
    known = reduce(DataFrame.unionByName, [df.withColumn("_source", F.lit(name)) for name, df in sources.items()])
    found = known.filter(~is_blank("patient_id")).groupBy("patient_id").agg(
        *[F.bool_or(F.col("_source") == name).alias(f"in_{name}") for name in sources],
        F.min("birth_date").alias("_first"),
        F.max("birth_date").alias("_last"),
    )
    return found.select(
        "patient_id",
        *[f"in_{name}" for name in sources],
        reduce(Column.__add__, [F.col(f"in_{name}").cast("int") for name in sources]).alias("source_count"),
        F.when(F.col("_first") == F.col("_last"), F.col("_first")).alias("birth_date"),
        F.coalesce(F.col("_first") < F.col("_last"), F.lit(False)).alias("birth_date_conflict"),
    )


# ---------------------------------------------------------- reviewed claims


def reviewed_claim_versions(reviews: DataFrame, review_versions: DataFrame, passing: DataFrame, bundle_files: DataFrame) -> DataFrame:
    """Each review with the claim version it was about, and the claim as it is now.

    Only versions of reviewed claims are parsed and stored.
    """
    delivered = review_versions.groupBy("review_id").agg(F.max("delivery_id").alias("delivery_id"))
    reviewed = reviews.select("review_id", "claim_id", "outcome").distinct().join(delivered, "review_id", "left")
    versions = store(
        passing.join(reviews.select("claim_id").distinct(), "claim_id", "left_semi").select(
            "claim_id", *LATEST_KEYS, F.from_json("claim_payload", "status STRING, total STRUCT<value: STRING>").alias("c"),
        ).select("claim_id", *LATEST_KEYS, F.col("c.status").alias("status"), to_amount(F.col("c.total.value")).alias("amount")),
        "reviewed-versions",
    )
    current = first_per_key(versions, "claim_id", latest_first()).select("claim_id", F.struct(*LATEST_KEYS, "status", "amount").alias("_now"))
    files = bundle_files.select(F.col("file_path").alias("_source_file"), "delivery_id").distinct()
    in_delivery = (
        versions.join(files, "_source_file").groupBy("claim_id", "delivery_id")
        .agg(F.max(F.struct(*LATEST_KEYS, "status", "amount")).alias("_then"))
    )
    state = (
        F.when(F.col("delivery_id").isNull(), "not_recorded")
        .when(F.col("_then").isNull(), "not_found")
        .when(F.struct(*[f"_then.{k}" for k in LATEST_KEYS]) == F.struct(*[f"_now.{k}" for k in LATEST_KEYS]), "current")
        .otherwise("superseded")
    )
    return reviewed.join(in_delivery, ["claim_id", "delivery_id"], "left").join(current, "claim_id", "left").select(
        "review_id", "claim_id", "outcome", "delivery_id", state.alias("version_state"),
        F.col("_then.status").alias("reviewed_status"), F.col("_then.amount").alias("reviewed_amount"),
        F.col("_now.status").alias("current_status"), F.col("_now.amount").alias("current_amount"),
    )


# ------------------------------------------------------------ feature drift


def feature_drift(mart: DataFrame) -> DataFrame:
    """How far each numeric feature's distribution moved since the last year that has claims.

    The distance is the largest gap between the two years' cumulative shares
    (Kolmogorov-Smirnov), exact over all claims: equal values are counted
    first, then summed up in order over ranges of values.
    """
    names = [name for name, dtype, *_ in FEATURES if dtype in ("DOUBLE", "BIGINT", "INT")]
    values = F.array(*[
        F.struct(F.lit(n).alias("feature_name"), F.round(F.col(n).cast("double"), 6).alias("value")) for n in names
    ])
    counts = store(
        mart.filter(F.col("claim_created_ts").isNotNull())
        .select(F.year(utc_date("claim_created_ts")).alias("year"), F.inline(values))
        .groupBy("feature_name", "year", "value").agg(F.count(F.lit(1)).alias("n")),
        "feature-values",
    )
    # One row per feature and year, with the year before it that has claims.
    earlier = Window.partitionBy("feature_name").orderBy("year")
    years = (
        counts.groupBy("feature_name", "year")
        .agg(F.sum("n").alias("claims"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("present"))
        .select("*", F.lag("year").over(earlier).alias("_before"), F.lag("present").over(earlier).alias("_present_before"))
        .filter(F.col("_before").isNotNull())
    )
    seen = counts.filter(F.col("value").isNotNull())
    before = seen.withColumnRenamed("year", "_before").join(years.select("feature_name", "year", "_before"), ["feature_name", "_before"])
    both = (
        seen.select("feature_name", "year", "value", F.col("n").alias("now"), F.lit(0).cast("bigint").alias("then"))
        .unionByName(before.select("feature_name", "year", "value", F.lit(0).cast("bigint").alias("now"), F.col("n").alias("then")))
        .groupBy("feature_name", "year", "value").agg(F.sum("now").alias("now"), F.sum("then").alias("then"))
    )
    summed = running_totals(both, ["feature_name", "year"], ["value"], ["now", "then"])
    gap = F.abs(F.try_divide("now", "present") - F.try_divide("then", "_present_before"))
    distances = summed.join(years, ["feature_name", "year"]).groupBy("feature_name", "year").agg(F.max(gap).alias("ks_distance"))
    return years.join(distances, ["feature_name", "year"], "left").select(
        "feature_name", "year", "claims", ((F.col("claims") - F.col("present")) / F.col("claims")).alias("missing_share"), "ks_distance"
    )
