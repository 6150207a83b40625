"""Analytical jobs over the claim model: sketches, trends, point-in-time
features, integrity checks, lineage yields and review-label coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.functions import (
    exact_avg,
    exact_sum,
    is_blank,
    is_plain_decimal,
    parse_instant,
    to_amount,
    utc_date,
)
from claimspark.functions.amounts import amount_parts
from claimspark.operators import first_failing_rule
from claimspark.operators.dedup import rows_of_repeated_keys
from claimspark.operators.graph import bipartite_components, component_summary
from claimspark.operators.joins import left_join_spread_nulls
from claimspark.operators.sequence import number_within_key
from claimspark.plans.silver import LATEST_KEYS, claim_rules
from claimspark.session import store

# Log2 of the HLL sketch size used for distinct-count estimates: 2^14 buckets
# give a relative standard error of about 0.8%, and small sets are counted
# exactly while the sketch is still in its list and set modes.
SKETCH_LG_K = 14


def approx_distinct(c: Column, lg_k: int = SKETCH_LG_K) -> Column:
    """Mergeable HLL estimate of the distinct non-null values of ``c``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("bigint")


def approx_feature_cardinality(mart: DataFrame) -> DataFrame:
    """Exact row count and sketch estimates of distinct claims, patients, providers."""
    return mart.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_rows"),
        approx_distinct(F.col("claim_id")).alias("approx_unique_claims"),
        approx_distinct(F.col("patient_id")).alias("approx_unique_patients"),
        approx_distinct(F.col("provider_id")).alias("approx_unique_providers"),
    )


def provider_patient_reach_approx(facts: DataFrame) -> DataFrame:
    """Per provider: exact claim count and a sketch estimate of distinct patients.

    Sketches are built per map partition and merged, so a provider holding a
    large share of the claims never gathers its patients in one task.
    """
    return (
        facts.filter(~is_blank("provider_id"))
        .groupBy("provider_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("claims"),
            approx_distinct(F.col("patient_id")).alias("approx_patients"),
        )
    )


def claim_amount_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per claim type: row count and median, 90th and 99th percentile amounts.

    The quantile sketch has rank error of at most ``n / accuracy`` and returns
    amounts that occur in the group.
    """
    amount = F.col("claim_total_amount")
    q = F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy)
    return (
        facts.filter(amount.isNotNull())
        .groupBy("claim_type")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("q"))
        .select(
            "claim_type",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def provider_monthly_trends(facts: DataFrame) -> DataFrame:
    """Per provider and service month: claims, amount and change from the
    provider's previous active month.  The window runs over monthly
    aggregates, a few rows per provider, however many claims it has."""
    monthly = (
        facts.filter(F.col("provider_id").isNotNull() & F.col("service_start_date").isNotNull())
        .groupBy("provider_id", F.trunc("service_start_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("claims"),
            exact_sum("claim_total_amount").alias("total_amount"),
        )
    )
    w = Window.partitionBy("provider_id").orderBy("month")
    return monthly.select(
        "provider_id",
        "month",
        "claims",
        "total_amount",
        F.lag("month").over(w).alias("prev_month"),
        (F.col("total_amount") - F.lag("total_amount").over(w)).alias("amount_change"),
    )


def patient_prior_claim_features(facts: DataFrame) -> DataFrame:
    """Point-in-time patient statistics over each claim's strictly earlier claims.

    Claims are bucketed by patient and UTC day.  Earlier days contribute
    running totals computed over per-day aggregates (a few rows per patient
    per day); earlier claims of the same day come from a window over that
    day only.  No window ever holds all claims of one patient, so a patient
    with a large share of the claims is spread over its days.
    """
    ts = F.col("claim_created_ts")
    valid = ~is_blank("patient_id") & ts.isNotNull()
    base = facts.select(
        "claim_id",
        "patient_id",
        "claim_created_ts",
        "claim_total_amount",
        valid.alias("_valid"),
    )
    exact, large = amount_parts("claim_total_amount")
    claims = base.filter("_valid").select(
        "claim_id",
        "patient_id",
        "claim_created_ts",
        "claim_total_amount",
        utc_date(ts).alias("_day"),
        F.unix_micros(ts).alias("_us"),
        exact.alias("_amt"),
        large.alias("_large"),
    )

    # Earlier claims of the same patient and day.
    same_day = Window.partitionBy("patient_id", "_day").orderBy("_us").rangeBetween(
        Window.unboundedPreceding, -1
    )
    within = claims.select(
        "*",
        F.count(F.lit(1)).over(same_day).alias("_d_n"),
        F.sum("_amt").over(same_day).alias("_d_sum"),
        F.sum("_large").over(same_day).alias("_d_large"),
        F.count("claim_total_amount").over(same_day).alias("_d_nn"),
        F.max("claim_total_amount").over(same_day).alias("_d_max"),
        F.max("claim_created_ts").over(same_day).alias("_d_last"),
    )

    # Running totals of all strictly earlier days of the patient.
    days = claims.groupBy("patient_id", "_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_amt").alias("s"),
        F.sum("_large").alias("large"),
        F.count("claim_total_amount").alias("nn"),
        F.max("claim_total_amount").alias("mx"),
        F.max("claim_created_ts").alias("last"),
    )
    earlier = Window.partitionBy("patient_id").orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = days.select(
        "patient_id",
        "_day",
        F.sum("n").over(earlier).alias("_p_n"),
        F.sum("s").over(earlier).alias("_p_sum"),
        F.sum("large").over(earlier).alias("_p_large"),
        F.sum("nn").over(earlier).alias("_p_nn"),
        F.max("mx").over(earlier).alias("_p_max"),
        F.max("last").over(earlier).alias("_p_last"),
    )

    joined = within.join(before, ["patient_id", "_day"], "left")
    n = F.coalesce(F.col("_d_n"), F.lit(0)) + F.coalesce(F.col("_p_n"), F.lit(0))
    either = lambda c: F.coalesce(F.col(f"_d_{c}"), F.lit(0)) + F.coalesce(F.col(f"_p_{c}"), F.lit(0))
    total = either("sum").cast("double") + either("large")
    nn = F.coalesce(F.col("_d_nn"), F.lit(0)) + F.coalesce(F.col("_p_nn"), F.lit(0))
    avg = F.when(nn > 0, F.try_divide(total, nn))
    last = F.coalesce(F.col("_d_last"), F.col("_p_last"))
    valid_rows = joined.select(
        "claim_id",
        n.cast("bigint").alias("prior_claim_count"),
        avg.alias("prior_avg_amount"),
        F.greatest(F.col("_d_max"), F.col("_p_max")).alias("prior_max_amount"),
        F.datediff(F.col("_day"), utc_date(last)).cast("bigint").alias("days_since_prior"),
        F.try_divide(F.col("claim_total_amount"), avg).alias("amount_to_prior_avg"),
    )
    no_prior = base.filter(~F.col("_valid")).select(
        "claim_id",
        F.lit(0).cast("bigint").alias("prior_claim_count"),
        F.lit(None).cast("double").alias("prior_avg_amount"),
        F.lit(None).cast("double").alias("prior_max_amount"),
        F.lit(None).cast("bigint").alias("days_since_prior"),
        F.lit(None).cast("double").alias("amount_to_prior_avg"),
    )
    return valid_rows.unionByName(no_prior)


def claim_reference_integrity(facts: DataFrame, split: DataFrame) -> DataFrame:
    """Resolve each claim's patient and provider ids against the delivered entities.

    The distinct ids of all three entity types come from one pass over the
    resource split and are stored once.
    """
    entities = store(
        split.filter(F.col("resource_type").isin("Patient", "Practitioner", "Organization") & F.col("resource_id").isNotNull())
        .select("resource_type", "resource_id").distinct(),
        "entity-ids",
    )

    def ids(resource_type: str, key: str, found: str) -> DataFrame:
        rows = entities.filter(F.col("resource_type") == F.lit(resource_type))
        return rows.select(F.col("resource_id").alias(key), F.lit(True).alias(found))

    p = ids("Patient", "patient_id", "_patient")
    pr = ids("Practitioner", "provider_id", "_practitioner")
    o = ids("Organization", "provider_id", "_organization")
    claims = facts.select("claim_id", "patient_id", "provider_id")
    with_patients = left_join_spread_nulls(claims, p, "patient_id", "claim_id")
    with_practitioners = left_join_spread_nulls(with_patients, pr, "provider_id", "claim_id")
    joined = left_join_spread_nulls(with_practitioners, o, "provider_id", "claim_id")
    return joined.select(
        "claim_id",
        F.when(F.col("patient_id").isNull(), "missing")
        .when(F.col("_patient"), "found")
        .otherwise("unknown")
        .alias("patient_status"),
        F.when(F.col("provider_id").isNull(), "missing")
        .when(F.col("_practitioner"), "practitioner")
        .when(F.col("_organization"), "organization")
        .otherwise("unknown")
        .alias("provider_status"),
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    return quarantine.groupBy("_source_file", "_dq_reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("quarantined_rows"),
        F.min("_ingest_ts").alias("first_ingest_ts"),
    )


def source_file_yield(bronze: DataFrame) -> DataFrame:
    """Per landed R4 file: parsed or not, and its claims extracted, quarantined
    and surviving deduplication.

    One pass over the files stores a narrow row per claim, and one per file at
    position 0; the counts and the surviving versions are taken from those.
    """
    header = F.from_json(F.col("e.resource"), schemas.RESOURCE_HEADER)
    entries = bronze.select(
        "_source_file", "_ingest_ts", F.col("_corrupt_record").isNull().alias("parsed"),
        F.posexplode(F.concat(F.array(F.lit(None)), F.coalesce("entry", F.array()))).alias("_entry_index", "e"),
    )
    rows = store(
        entries.select(
            "_source_file", "_ingest_ts", "parsed", "_entry_index",
            header.getField("resourceType").alias("resource_type"),
            header.getField("id").alias("claim_id"), F.col("e.resource").alias("claim_payload"),
        )
        .filter((F.col("_entry_index") == 0) | (F.col("resource_type") == F.lit("Claim")))
        .select("*", first_failing_rule(claim_rules()).isNotNull().alias("bad")).drop("claim_payload", "resource_type"),
        "claim-entries",
    )
    is_claim = F.col("_entry_index") > 0
    files = rows.groupBy("_source_file").agg(
        F.first("parsed").alias("parsed"),
        F.count_if(is_claim).cast("bigint").alias("extracted"),
        F.count_if(is_claim & F.col("bad")).cast("bigint").alias("quarantined"),
    )
    winners = rows.filter(is_claim & ~F.col("bad")).groupBy("claim_id").agg(
        F.max(F.struct(*LATEST_KEYS)).alias("latest")
    )
    surviving = winners.groupBy(F.col("latest._source_file").alias("_source_file")).agg(
        F.count(F.lit(1)).cast("bigint").alias("surviving")
    )
    return files.join(surviving, "_source_file", "left").select(
        F.col("_source_file").alias("file_path"), "parsed", "extracted", "quarantined",
        F.coalesce("surviving", F.lit(0)).cast("bigint").alias("surviving"),
    )


def claim_revision_history(passing: DataFrame) -> DataFrame:
    """Every delivered version of re-sent claims, oldest first, with the change
    in status and amount from the previous version.

    The few fields needed are parsed and stored once.  Versions are numbered
    over range-partitioned segments of each claim id, so a claim id with a very
    large share of the rows never lands in one task.
    """
    fields = passing.select(
        "claim_id", "_ingest_ts", "_source_file", "_entry_index",
        F.from_json("claim_payload", "status STRING, total STRUCT<value: STRING>").alias("c"),
    ).select(
        "claim_id", "_ingest_ts", "_source_file", "_entry_index",
        F.col("c.status").alias("claim_status"),
        to_amount(F.col("c.total.value")).alias("claim_total_amount"),
    )
    parsed = rows_of_repeated_keys(store(fields, "claim-versions"), "claim_id", "_duplicate_count")
    versions = number_within_key(
        parsed,
        "claim_id",
        ["_ingest_ts", "_source_file", "_entry_index"],
        ["claim_status", "claim_total_amount"],
        position="version",
    )
    return versions.select(
        "claim_id",
        "version",
        "_ingest_ts",
        "_source_file",
        "_entry_index",
        "claim_status",
        "claim_total_amount",
        F.col("previous_claim_status").alias("previous_status"),
        F.col("previous_claim_total_amount").alias("previous_amount"),
        (F.col("version") == F.col("_duplicate_count")).alias("is_winner"),
    )


def key_collision_audit(lines: DataFrame, adjudications: DataFrame, transactions: DataFrame) -> DataFrame:
    """Hashed fact keys occurring in more than one row, per table."""

    def repeated(df: DataFrame, table: str, key: str) -> DataFrame:
        return (
            df.groupBy(F.col(key).alias("key_value"))
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("occurrences"),
                F.min("claim_id").alias("claim_id"),
            )
            .filter(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), "key_value", "claim_id", "occurrences")
        )

    return (
        repeated(lines, "claim_lines", "claim_line_id")
        .unionByName(repeated(adjudications, "claim_adjudications", "adjudication_id"))
        .unionByName(repeated(transactions, "fact_claim_transaction", "transaction_id"))
    )


def procedure_cost_summary(procedures: DataFrame) -> DataFrame:
    """Per procedure code (null is a group): rows, distinct patients, cost statistics."""
    cost = F.col("base_cost")
    return procedures.groupBy("procedure_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("procedures"),
        F.count_distinct(F.when(~is_blank("patient_id"), F.col("patient_id"))).cast("bigint").alias(
            "patients"
        ),
        exact_sum(cost).alias("total_cost"),
        exact_avg(cost).alias("avg_cost"),
        F.min(cost).alias("min_cost"),
        F.max(cost).alias("max_cost"),
    )


def procedure_data_quality(typed_rows: DataFrame) -> DataFrame:
    """Per delivered procedures file: rows, distinct keys, missing ids, bad dates and costs.

    ``typed_rows`` are the raw rows with their typed columns and key (before
    any deduplication), keeping the raw text columns for the checks.
    """
    return typed_rows.groupBy("_source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
        F.count_distinct("procedure_id").cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("dq_missing_patient") == 1).cast("bigint").alias("missing_patient"),
        F.count_if(F.col("dq_missing_encounter") == 1).cast("bigint").alias("missing_encounter"),
        F.count_if(parse_instant(F.col("_raw_date")).isNull()).cast("bigint").alias("bad_date"),
        F.count_if(~is_plain_decimal("_raw_cost")).cast("bigint").alias("bad_cost"),
        F.count_if(F.col("base_cost") < 0)
        .cast("bigint")
        .alias("negative_cost"),
    ).withColumnRenamed("_source_file", "source_file")


def review_label_coverage(reviews: DataFrame, mart: DataFrame) -> DataFrame:
    """Per review outcome: reviews, claims whose final outcome it is, those in
    the mart, and those reviewed more than once."""
    finals = reviews.groupBy("claim_id").agg(
        F.max_by("outcome", F.struct("reviewed_ts", "review_id")).alias("outcome"),
        F.count(F.lit(1)).alias("_reviews"),
    )
    in_mart = mart.select("claim_id", F.lit(True).alias("_in_mart"))
    finals = finals.join(in_mart, "claim_id", "left")
    per_final = finals.groupBy("outcome").agg(
        F.count(F.lit(1)).cast("bigint").alias("final_claims"),
        F.count_if(F.coalesce(F.col("_in_mart"), F.lit(False))).cast("bigint").alias("in_mart"),
        F.count_if(F.col("_reviews") > 1).cast("bigint").alias("rereviewed"),
    )
    per_review = reviews.groupBy("outcome").agg(F.count(F.lit(1)).cast("bigint").alias("reviews"))
    joined = per_review.join(per_final, "outcome", "left")
    return joined.select(
        "outcome",
        "reviews",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("final_claims", "in_mart", "rereviewed")],
    )


def provider_shared_patient_components(facts: DataFrame) -> DataFrame:
    """Providers grouped into connected components through shared patients.

    The component id is the smallest provider id in the component; sizes
    count its providers and its patients.
    """
    edges = facts.filter(~is_blank("patient_id") & ~is_blank("provider_id")).select(
        "provider_id", "patient_id"
    )
    providers, patients = bipartite_components(edges, "provider_id", "patient_id")
    return component_summary(providers, patients, "provider_id").select(
        "provider_id",
        "component_id",
        F.col("left_size").alias("component_size"),
        F.col("right_size").alias("component_patients"),
    )
