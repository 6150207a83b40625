"""Governance: grain and quality records, the data dictionary, the feature
contract's coverage and rule checks, and the declared check suite.

Every check is a single global aggregation over its table (map-side partial
aggregates, one tiny final task); results are stacked with ``unionByName``.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimspark.functions import is_blank

# Spark type of each contract data type name.
CONTRACT_TYPES = {
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "DOUBLE": T.DoubleType(),
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
}


def _run_ts(run_ts) -> Column:
    return F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")


def dq_governance(facts: DataFrame, dedup: DataFrame, run_ts=None) -> DataFrame:
    """One row: gold and silver row and distinct-id counts, null counts, grain verdicts.

    Both tables are stacked and summarised in one aggregation, each figure
    conditional on its side, so no join is needed to put them side by side.
    """
    gold = facts.select(
        F.lit(True).alias("_gold"), "claim_id", "patient_id", "provider_id", "claim_total_amount"
    )
    silver = dedup.select(
        F.lit(False).alias("_gold"),
        "claim_id",
        F.lit(None).cast("string").alias("patient_id"),
        F.lit(None).cast("string").alias("provider_id"),
        F.lit(None).cast("double").alias("claim_total_amount"),
    )
    is_gold = F.col("_gold")

    def gold_missing(c: str) -> Column:
        # Null, like a sum, when the claim fact is empty.
        n = F.count_if(is_gold & F.col(c).isNull())
        return F.when(F.count_if(is_gold) > 0, n).cast("bigint")

    both = gold.unionByName(silver).agg(
        F.count_if(is_gold).cast("bigint").alias("gold_rows"),
        F.count_distinct(F.when(is_gold, F.col("claim_id"))).cast("bigint").alias("gold_unique_claims"),
        gold_missing("patient_id").alias("missing_patient"),
        gold_missing("provider_id").alias("missing_provider"),
        gold_missing("claim_total_amount").alias("missing_amount"),
        F.count_if(~is_gold).cast("bigint").alias("silver_rows"),
        F.count_distinct(F.when(~is_gold, F.col("claim_id"))).cast("bigint").alias("silver_unique_claims"),
    )
    return both.select(
        "*",
        (F.col("gold_rows") == F.col("gold_unique_claims")).alias("gold_grain_ok"),
        (F.col("silver_rows") == F.col("silver_unique_claims")).alias("silver_grain_ok"),
        _run_ts(run_ts).alias("run_ts"),
    )


# The documented tables by layer, and the columns that identify a row; none if rows are kept as delivered.
CORE_TABLES = {
    "SILVER": {
        "silver_claim_dedup": ["claim_id"],
        "silver_claim_line_fhir_r4": ["claim_id", "line_number"],
        "silver_claim_adjudication_fhir_r4": ["claim_id", "line_number", "adjudication_id"],
    },
    "GOLD": {
        "dim_patient": ["patient_id"],
        "dim_provider": ["provider_id"],
        "dim_payer": [],
        "fact_claim": ["claim_id"],
        "fact_claim_line": ["claim_id", "line_number"],
        "fact_claim_adjudication": ["claim_id", "line_number", "adjudication_id"],
    },
}


def data_dictionary(spark: SparkSession) -> DataFrame:
    """Layer, domain and grain of the core published objects, from their keys."""
    rows = [
        (name, layer, (keys or [name.split("_")[-1]])[-1].rsplit("_", 1)[0], f"unique by {', '.join(keys)}" if keys else "rows as delivered")
        for layer, tables in CORE_TABLES.items()
        for name, keys in tables.items()
    ]
    return spark.createDataFrame(rows, "object_name string, layer string, domain string, grain string")


def _columns_frame(spark: SparkSession, df: DataFrame) -> DataFrame:
    """The column names and type names of a DataFrame's schema, as rows."""
    rows = [(f.name, f.dataType.simpleString().upper()) for f in df.schema.fields]
    return spark.createDataFrame(rows, "feature_name string, column_type string")


def contract_coverage(contract: DataFrame, mart: DataFrame) -> DataFrame:
    """Contract names missing from the mart, and mart columns missing from the contract."""
    spark = contract.sparkSession
    names = contract.select("feature_name")
    columns = _columns_frame(spark, mart).select("feature_name")
    missing_in_mart = names.join(columns, "feature_name", "left_anti").withColumn(
        "direction", F.lit("missing_in_mart")
    )
    missing_in_contract = columns.join(names, "feature_name", "left_anti").withColumn(
        "direction", F.lit("missing_in_contract")
    )
    return missing_in_mart.unionByName(missing_in_contract)


# Checkable validation rules: rule text -> violation condition on a value.
RULE_CHECKS = {
    "Required": lambda c: is_blank(c.cast("string")),
    ">= 0": lambda c: c < 0,
    ">= 1": lambda c: c < 1,
    "0 or 1": lambda c: ~c.isin(0, 1),
}


def contract_violations(contract: DataFrame, mart: DataFrame) -> DataFrame:
    """Violations per contract feature and rule: the declared type, plus each
    checkable value rule, evaluated in one pass over the mart."""
    spark = contract.sparkSession
    # The contract has one row per mart column: a bounded, small table.
    specs = contract.select("feature_name", "data_type", "validation_rule").collect()
    mart_types = {f.name: f.dataType for f in mart.schema.fields}

    type_rows = []
    checks = []
    for spec in specs:
        declared = CONTRACT_TYPES.get((spec.data_type or "").upper())
        actual = mart_types.get(spec.feature_name)
        type_ok = actual is not None and declared is not None and actual == declared
        type_rows.append((spec.feature_name, "type", 0 if type_ok else 1))
        rule = spec.validation_rule
        if rule in RULE_CHECKS and actual is not None:
            cond = RULE_CHECKS[rule](F.col(f"`{spec.feature_name}`"))
            checks.append((spec.feature_name, rule, cond))

    types = spark.createDataFrame(type_rows, "feature_name string, rule string, violations bigint")
    if not checks:
        return types.withColumn("passed", F.col("violations") == 0)
    counts = mart.agg(
        *[
            F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}")
            for i, (_, _, cond) in enumerate(checks)
        ]
    )
    stacked = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("feature_name"),
                        F.lit(rule).alias("rule"),
                        F.col(f"c{i}").cast("bigint").alias("violations"),
                    )
                    for i, (name, rule, _) in enumerate(checks)
                ]
            )
        )
    )
    return types.unionByName(stacked).withColumn("passed", F.col("violations") == 0)


class Check(NamedTuple):
    """A declared check: its observed value, and whether zero or a positive value passes."""

    check_id: str
    name: str
    layer: str
    severity: str
    observed: Column
    positive_passes: bool = False


def check_not_null(column: str, check_id: str, layer: str, severity: str = "critical", name: str | None = None) -> Check:
    """Observes the rows where ``column`` is null."""
    return Check(check_id, name or f"{column}_not_null", layer, severity, F.count_if(F.col(column).isNull()))


def check_grain(key: str, check_id: str, layer: str, severity: str = "critical", name: str | None = None) -> Check:
    """Observes rows minus distinct keys, so a repeated or a null key counts against the grain."""
    return Check(check_id, name or f"{key}_unique", layer, severity, F.count(F.lit(1)) - F.count_distinct(key))


def check_non_negative(column: str, check_id: str, layer: str, severity: str = "high", name: str | None = None) -> Check:
    """Observes the rows where ``column`` is below zero; nulls pass."""
    return Check(check_id, name or f"{column}_non_negative", layer, severity, F.count_if(F.col(column) < 0))


def check_non_empty(name: str, check_id: str, layer: str, severity: str = "high") -> Check:
    """Observes the table's rows, and passes if there are any."""
    return Check(check_id, name, layer, severity, F.count(F.lit(1)), positive_passes=True)


def run_checks(frame: DataFrame, *checks: Check) -> DataFrame:
    """One row per check with its observed value and verdict, from a single aggregation of ``frame``."""
    seen = frame.agg(*[c.observed.cast("bigint").alias(f"c{i}") for i, c in enumerate(checks)])
    rows = [
        F.struct(
            *[F.lit(getattr(c, f)).alias(f) for f in ("check_id", "name", "layer", "severity")],
            F.col(f"c{i}").alias("observed"),
            (F.col(f"c{i}") > 0 if c.positive_passes else F.col(f"c{i}") == 0).alias("passed"),
        )
        for i, c in enumerate(checks)
    ]
    return seen.select(F.inline(F.array(*rows)))


def governance_suite(
    dedup: DataFrame,
    facts: DataFrame,
    mart: DataFrame,
    dictionary: DataFrame,
    dq: DataFrame,
) -> DataFrame:
    """The eight declared checks with layer, severity, observed value and verdict."""
    results = [
        run_checks(
            dedup,
            check_not_null("claim_id", "SIL-001", "silver"),
            check_grain("claim_id", "SIL-002", "silver", name="claim_dedup_unique"),
        ),
        run_checks(
            facts,
            check_grain("claim_id", "GLD-001", "gold", name="fact_claim_unique"),
            check_non_negative("claim_total_amount", "AI-003", "gold", name="claim_amount_non_negative"),
        ),
        run_checks(
            mart,
            check_grain("claim_id", "AI-002", "gold", name="ai_materialized_view_unique_claim"),
            check_non_empty("ai_materialized_view_exists", "AI-001", "gold", severity="critical"),
        ),
        run_checks(dictionary, check_non_empty("governance_dictionary_exists", "GOV-001", "governance")),
        run_checks(dq, check_non_empty("governance_dq_exists", "GOV-002", "governance")),
    ]
    return reduce(DataFrame.unionByName, results)


def feature_quality_profile(mart: DataFrame) -> DataFrame:
    """The mart's published quality figures in one row."""
    return mart.agg(
        F.count(F.lit(1)).cast("bigint").alias("feature_rows"),
        F.count_distinct("claim_id").cast("bigint").alias("distinct_claims"),
        F.count_distinct("patient_id").cast("bigint").alias("distinct_patients"),
        F.count_distinct("provider_id").cast("bigint").alias("distinct_providers"),
        F.count_if(is_blank("patient_id")).cast("bigint").alias("missing_patient_ids"),
        F.count_if(is_blank("provider_id")).cast("bigint").alias("missing_provider_ids"),
        F.count_if(F.col("claim_total_amount").isNull()).cast("bigint").alias("missing_claim_amounts"),
        F.count_if(F.col("claim_line_count").isNull()).cast("bigint").alias("missing_line_counts"),
        F.count_if(F.col("claim_total_amount") < 0).cast("bigint").alias("negative_claim_amounts"),
    )
