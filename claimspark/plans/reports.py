"""Reporting layer: summaries of the claim fact and consumer reads of the mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions import exact_avg, exact_sum


def _count_where(cond) -> F.Column:
    # Sum of 0/1; null on empty input, like any sum.
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def report_claim_summary(facts: DataFrame) -> DataFrame:
    """The claim fact as published for reporting; no aggregation."""
    return facts.select(*facts.columns)


def report_provider_summary(facts: DataFrame) -> DataFrame:
    """Per provider id, the null provider included as its own group."""
    amount = F.col("claim_total_amount")
    return facts.groupBy("provider_id").agg(
        F.count_distinct("claim_id").alias("claim_count"),
        F.count_distinct("patient_id").alias("patient_count"),
        exact_sum(amount).alias("total_claim_amount"),
        exact_avg(amount).alias("avg_claim_amount"),
    )


def report_claim_trends(facts: DataFrame) -> DataFrame:
    """Per service start date (null is its own group); no gap filling."""
    amount = F.col("claim_total_amount")
    return facts.groupBy("service_start_date").agg(
        F.count_distinct("claim_id").alias("claim_count"),
        exact_sum(amount).alias("total_claim_amount"),
        exact_avg(amount).alias("avg_claim_amount"),
    )


def claim_quality_counts(facts: DataFrame, prefix: str = "") -> list:
    """Row count, distinct ids and null counts of patient, provider and amount."""
    return [
        F.count(F.lit(1)).alias(f"{prefix}rows" if prefix else "claim_rows"),
        F.count_distinct("claim_id").alias(f"{prefix}unique_claims" if prefix else "unique_claims"),
        _count_where(F.col("patient_id").isNull()).alias("missing_patient"),
        _count_where(F.col("provider_id").isNull()).alias("missing_provider"),
        _count_where(F.col("claim_total_amount").isNull()).alias("missing_amount"),
    ]


def report_data_quality(facts: DataFrame) -> DataFrame:
    """One row of claim rows, distinct claims and null counts."""
    return facts.agg(*claim_quality_counts(facts))


def feature_sample(view: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` mart rows by creation time then claim id, nulls first."""
    return view.orderBy(
        F.col("claim_created_ts").asc_nulls_first(), F.col("claim_id").asc_nulls_first()
    ).limit(n)


def feature_cardinality(mart: DataFrame) -> DataFrame:
    return mart.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("claim_id").alias("unique_claims"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.count_distinct("provider_id").alias("unique_providers"),
    )


def top_providers_by_amount(pstats: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` providers with the largest total claim amount, ranked 1..n."""
    order = [
        F.col("provider_total_claim_amount").desc_nulls_last(),
        F.col("provider_id").asc_nulls_last(),
    ]
    top = pstats.orderBy(*order).limit(n)
    # The window runs over at most n rows after the limit.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "provider_id",
        "provider_claim_count",
        "provider_total_claim_amount",
    )


def amounts_differ() -> Column:
    """Whether a claim's header total and line nets differ in whole cents."""
    return F.round("claim_vs_line_amount_difference", 2) != 0


def claim_reconciliation_report(mart: DataFrame) -> DataFrame:
    """Claims whose header total and line nets differ, in whole cents."""
    gap = F.col("claim_vs_line_amount_difference")
    return mart.filter(amounts_differ()).select(
        "claim_id",
        "provider_id",
        "claim_total_amount",
        "line_net_amount_total",
        "claim_vs_line_amount_difference",
        F.try_divide(gap, F.col("claim_total_amount")).alias("relative_gap"),
    )
