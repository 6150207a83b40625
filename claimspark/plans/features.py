"""Claim feature mart: one row per claim for fraud and anomaly analysis.

Statistics are aggregated before they are joined, so every join is
many-to-one and the claim grain is preserved.  Patient and provider
statistics cover all of a patient's or provider's claims (earlier and later
ones, any status); see ``plans.analytics.patient_prior_claim_features`` for
point-in-time statistics.

Joins are left equi-joins without forced broadcast: the statistics grow with
the data, so the planner chooses the strategy from measured sizes, and
adaptive execution splits a provider or patient key that holds a large share
of the claims.  Claims without a patient or provider id are
spread over all partitions instead of piling into one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.functions import exact_avg, exact_sum, is_blank
from claimspark.operators.joins import left_join_spread_nulls

HIGH_AMOUNT_THRESHOLD = 1000.0

# The mart's columns in order: (name, type, group, validation rule, definition).
FEATURES = [
    ("claim_id", "STRING", "IDENTIFIER", "Required", "Claim identifier from the claim fact."),
    ("patient_id", "STRING", "IDENTIFIER", "Required", "First UUID in the claim's patient reference."),
    ("provider_id", "STRING", "IDENTIFIER", "Required", "First UUID in the claim's provider reference."),
    ("claim_type", "STRING", "CLAIM", "Source dependent", "Claim type as compact JSON text."),
    ("claim_status", "STRING", "CLAIM", "Source dependent", "Claim status as delivered."),
    ("service_start_date", "DATE", "TEMPORAL", "Source dependent", "Date the billable period starts."),
    ("service_end_date", "DATE", "TEMPORAL", "Source dependent", "Date the billable period ends."),
    ("claim_created_ts", "TIMESTAMP", "TEMPORAL", "Source dependent", "Instant the claim was created."),
    ("claim_total_amount", "DOUBLE", "FINANCIAL", ">= 0", "Header total amount of the claim."),
    ("claim_total_currency", "STRING", "FINANCIAL", "Source dependent", "Currency of the header total."),
    ("claim_line_count", "BIGINT", "CLAIM", ">= 0", "Number of items on the claim; 0 when none."),
    ("line_count_from_detail", "BIGINT", "LINE", ">= 0", "Claim-line rows, including the placeholder row of an item-less claim."),
    ("line_net_amount_total", "DOUBLE", "FINANCIAL", "Source dependent", "Sum of line net amounts."),
    ("avg_line_amount", "DOUBLE", "FINANCIAL", "Source dependent", "Mean line net amount."),
    ("max_line_amount", "DOUBLE", "FINANCIAL", "Source dependent", "Largest line net amount."),
    ("min_line_amount", "DOUBLE", "FINANCIAL", "Source dependent", "Smallest line net amount."),
    ("claim_vs_line_amount_difference", "DOUBLE", "FINANCIAL", "Diagnostic only", "Header total minus the sum of line nets; a gap is not by itself an error."),
    ("claim_amount_per_line", "DOUBLE", "FINANCIAL", "Derived", "Header total divided by the item count; null without items."),
    ("claim_amount_log", "DOUBLE", "FINANCIAL", "Derived", "Natural log of one plus the header total; null for negative totals."),
    ("service_duration_days", "BIGINT", "TEMPORAL", "Derived", "Days from service start to service end."),
    ("patient_claim_count", "BIGINT", "PATIENT", ">= 1", "Claims of the same patient."),
    ("patient_total_claim_amount", "DOUBLE", "PATIENT", "Derived", "Total claim amount of the patient."),
    ("patient_avg_claim_amount", "DOUBLE", "PATIENT", "Derived", "Mean claim amount of the patient."),
    ("patient_max_claim_amount", "DOUBLE", "PATIENT", "Derived", "Largest claim amount of the patient."),
    ("patient_avg_line_count", "DOUBLE", "PATIENT", "Derived", "Mean item count of the patient's claims."),
    ("provider_claim_count", "BIGINT", "PROVIDER", ">= 1", "Claims of the same provider."),
    ("provider_unique_patient_count", "BIGINT", "PROVIDER", ">= 1", "Distinct patients of the provider."),
    ("provider_total_claim_amount", "DOUBLE", "PROVIDER", "Derived", "Total claim amount of the provider."),
    ("provider_avg_claim_amount", "DOUBLE", "PROVIDER", "Derived", "Mean claim amount of the provider."),
    ("provider_max_claim_amount", "DOUBLE", "PROVIDER", "Derived", "Largest claim amount of the provider."),
    ("provider_avg_line_count", "DOUBLE", "PROVIDER", "Derived", "Mean item count of the provider's claims."),
    ("claim_to_patient_avg_ratio", "DOUBLE", "ANOMALY", "Derived", "Claim amount over the patient's mean claim amount."),
    ("claim_to_provider_avg_ratio", "DOUBLE", "ANOMALY", "Derived", "Claim amount over the provider's mean claim amount."),
    ("high_amount_flag", "INT", "ANOMALY", "0 or 1", "1 when the claim amount is at least the high-amount threshold."),
    ("multi_line_flag", "INT", "ANOMALY", "0 or 1", "1 when the claim has more than one item."),
    ("missing_patient_flag", "INT", "DATA_QUALITY", "0 or 1", "1 when no patient id could be read."),
    ("missing_provider_flag", "INT", "DATA_QUALITY", "0 or 1", "1 when no provider id could be read."),
    ("_ingest_ts", "TIMESTAMP", "LINEAGE", "Lineage only", "When the winning claim version landed."),
    ("_record_source", "STRING", "LINEAGE", "Lineage only", "Source system of the claim."),
]

FEATURE_NAMES = [f[0] for f in FEATURES]


def line_stats(lines: DataFrame) -> DataFrame:
    """Per claim: line rows (placeholders included) and line net sum, mean, max, min."""
    amount = F.col("line_net_amount")
    return lines.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("line_count_from_detail"),
        exact_sum(amount).alias("line_net_amount_total"),
        exact_avg(amount).alias("avg_line_amount"),
        F.max(amount).alias("max_line_amount"),
        F.min(amount).alias("min_line_amount"),
    )


def patient_stats(facts: DataFrame) -> DataFrame:
    """Per patient with a readable id: claims, amount sum/mean/max, mean line count."""
    amount = F.col("claim_total_amount")
    return (
        facts.filter(~is_blank("patient_id"))
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("patient_claim_count"),
            exact_sum(amount).alias("patient_total_claim_amount"),
            exact_avg(amount).alias("patient_avg_claim_amount"),
            F.max(amount).alias("patient_max_claim_amount"),
            F.avg("claim_line_count").alias("patient_avg_line_count"),
        )
    )


def provider_stats(facts: DataFrame) -> DataFrame:
    """Per provider with a readable id: as patient statistics plus distinct patients."""
    amount = F.col("claim_total_amount")
    return (
        facts.filter(~is_blank("provider_id"))
        .groupBy("provider_id")
        .agg(
            F.count(F.lit(1)).alias("provider_claim_count"),
            F.count_distinct("patient_id").alias("provider_unique_patient_count"),
            exact_sum(amount).alias("provider_total_claim_amount"),
            exact_avg(amount).alias("provider_avg_claim_amount"),
            F.max(amount).alias("provider_max_claim_amount"),
            F.avg("claim_line_count").alias("provider_avg_line_count"),
        )
    )


def _derived_columns():
    amount = F.col("claim_total_amount")
    return [
        (amount - F.col("line_net_amount_total")).alias("claim_vs_line_amount_difference"),
        F.try_divide(amount, F.col("claim_line_count").cast("double")).alias(
            "claim_amount_per_line"
        ),
        F.when(amount >= 0, F.log1p(amount)).alias("claim_amount_log"),
        F.datediff("service_end_date", "service_start_date")
        .cast("bigint")
        .alias("service_duration_days"),
    ]


def _ratio_columns():
    amount = F.col("claim_total_amount")
    return [
        F.try_divide(amount, F.col("patient_avg_claim_amount")).alias("claim_to_patient_avg_ratio"),
        F.try_divide(amount, F.col("provider_avg_claim_amount")).alias(
            "claim_to_provider_avg_ratio"
        ),
    ]


def _flag_columns(threshold: float):
    return [
        F.coalesce(F.col("claim_total_amount") >= F.lit(threshold), F.lit(False))
        .cast("int")
        .alias("high_amount_flag"),
        F.coalesce(F.col("claim_line_count") > 1, F.lit(False)).cast("int").alias("multi_line_flag"),
        is_blank("patient_id").cast("int").alias("missing_patient_flag"),
        is_blank("provider_id").cast("int").alias("missing_provider_flag"),
    ]


def claim_derived_measures(facts: DataFrame, lstats: DataFrame) -> DataFrame:
    joined = facts.join(lstats, "claim_id", "left")
    return joined.select("claim_id", *_derived_columns())


def claim_peer_ratios(facts: DataFrame, pstats: DataFrame, prstats: DataFrame) -> DataFrame:
    with_patients = left_join_spread_nulls(facts, pstats, "patient_id", "claim_id")
    joined = left_join_spread_nulls(with_patients, prstats, "provider_id", "claim_id")
    return joined.select("claim_id", *_ratio_columns())


def claim_flags(facts: DataFrame, threshold: float = HIGH_AMOUNT_THRESHOLD) -> DataFrame:
    return facts.select("claim_id", *_flag_columns(threshold))


def claim_features(
    facts: DataFrame, lines: DataFrame, threshold: float = HIGH_AMOUNT_THRESHOLD
) -> DataFrame:
    """The 39-column mart: claim header, line, patient and provider statistics,
    derived measures, peer ratios and flags, one row per claim."""
    return assemble_mart(
        facts, line_stats(lines), patient_stats(facts), provider_stats(facts), threshold
    )


def assemble_mart(
    facts: DataFrame,
    lstats: DataFrame,
    pstats: DataFrame,
    prstats: DataFrame,
    threshold: float = HIGH_AMOUNT_THRESHOLD,
) -> DataFrame:
    """Join precomputed statistics onto claim facts and derive the mart columns."""
    base = facts.select(
        "claim_id",
        "patient_id",
        "provider_id",
        "claim_type",
        "claim_status",
        "service_start_date",
        "service_end_date",
        "claim_created_ts",
        "claim_total_amount",
        "claim_total_currency",
        F.col("claim_line_count").cast("bigint").alias("claim_line_count"),
        "_ingest_ts",
        "_record_source",
    )
    with_lines = base.join(lstats, "claim_id", "left")
    with_patients = left_join_spread_nulls(with_lines, pstats, "patient_id", "claim_id")
    joined = left_join_spread_nulls(with_patients, prstats, "provider_id", "claim_id")
    out = joined.select(
        "*", *_derived_columns(), *_ratio_columns(), *_flag_columns(threshold)
    )
    return out.select(*FEATURE_NAMES)


def feature_contract(spark) -> DataFrame:
    """The published contract of the mart: one row per column."""
    rows = [(name, dtype, group, definition, rule) for name, dtype, group, rule, definition in FEATURES]
    return spark.createDataFrame(
        rows,
        "feature_name string, data_type string, feature_group string, "
        "definition string, validation_rule string",
    )
