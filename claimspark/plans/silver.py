"""Silver layer: claims extracted, validated and deduplicated; entities conformed.

All claim and entity jobs read the shared resource split (one row per bundle
entry), so each bundle is exploded once however many jobs consume it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.functions import (
    first_coding,
    first_uuid,
    hash_key,
    hash_key_filled,
    is_blank,
    is_plain_decimal,
    parse_instant,
    to_amount,
    utc_text,
    written_date,
)
from claimspark.operators import first_per_key, first_failing_rule
from claimspark.operators.dedup import rows_of_repeated_keys

# Latest delivered version first: newest ingest time, then greatest source
# file, then greatest position in the file.  The order is total, so the winner
# does not depend on how rows are partitioned.
def latest_first() -> list[Column]:
    return [
        F.col("_ingest_ts").desc_nulls_last(),
        F.col("_source_file").desc_nulls_last(),
        F.col("_entry_index").desc_nulls_last(),
    ]

# The same order as a tuple compared greatest-first.
LATEST_KEYS = ["_ingest_ts", "_source_file", "_entry_index"]

LINEAGE = ["_ingest_ts", "_record_source", "_source_file"]

def claim_rules() -> list[tuple[str, Column]]:
    """Quarantine rules for extracted claims, checked in this order."""
    return [
        ("MISSING_CLAIM_ID", F.col("claim_id").isNull()),
        ("MISSING_CLAIM_PAYLOAD", F.col("claim_payload").isNull()),
    ]


def _run_ts(run_ts) -> Column:
    return F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")


def claim_extract(split: DataFrame) -> DataFrame:
    """Every Claim entry with its whole payload; duplicates and missing ids kept."""
    return split.filter(F.col("resource_type") == F.lit("Claim")).select(
        F.col("resource_type"),
        F.col("resource_id").alias("claim_id"),
        F.col("resource").alias("claim_payload"),
        "_entry_index",
        *LINEAGE,
    )


def claim_quarantine(extract: DataFrame, run_ts=None) -> DataFrame:
    """Extracted claims failing validation, each with its first failing reason."""
    reason = first_failing_rule(claim_rules())
    return (
        extract.withColumn("_dq_reason", reason)
        .filter(F.col("_dq_reason").isNotNull())
        .select(
            "claim_id",
            "_entry_index",
            "_dq_reason",
            _run_ts(run_ts).alias("_quarantine_ts"),
            *LINEAGE,
            "resource_type",
            "claim_payload",
        )
    )


def claims_passing(extract: DataFrame) -> DataFrame:
    """Extracted claims that break no quarantine rule."""
    return extract.filter(first_failing_rule(claim_rules()).isNull())


def claim_dedup(passing: DataFrame, run_ts=None) -> DataFrame:
    """Latest version of each claim id with its version count and dedup status.

    Rows that are deduplicated already count as the versions they stand for, so
    applying this to its own result changes only ``_dedup_ts``.
    """
    versions = F.sum("_duplicate_count") if "_duplicate_count" in passing.columns else F.count(F.lit(1))
    winner = F.max_by(F.struct("claim_payload", "_entry_index", *LINEAGE), F.struct(*LATEST_KEYS))
    deduped = passing.groupBy("claim_id").agg(versions.alias("_duplicate_count"), winner.alias("w")).select(
        "claim_id", "_duplicate_count", "w.*"
    )
    return deduped.select(
        "claim_id",
        "claim_payload",
        "_entry_index",
        "_duplicate_count",
        F.when(F.col("_duplicate_count") > 1, F.lit("DUPLICATE_RESOLVED"))
        .otherwise(F.lit("UNIQUE"))
        .alias("_dedup_status"),
        _run_ts(run_ts).alias("_dedup_ts"),
        *LINEAGE,
    )


def claim_duplicates(passing: DataFrame, run_ts=None) -> DataFrame:
    """Every row of a claim id delivered more than once, the winner included."""
    rows = passing.select("claim_id", "_entry_index", *LINEAGE)
    return rows_of_repeated_keys(rows, "claim_id", "_duplicate_count").select(
        "claim_id",
        "_entry_index",
        "_duplicate_count",
        _run_ts(run_ts).alias("_audit_ts"),
        *LINEAGE,
    )


# ---------------------------------------------------------------- entities


def _entities(split: DataFrame, resource_type: str, schema: str) -> DataFrame:
    """One copy per id of a resource type, parsed with that type's schema.

    The copy is chosen before parsing (latest delivered), so only winners are
    parsed, and every column of an output row comes from that one copy.
    """
    rows = split.filter(
        (F.col("resource_type") == F.lit(resource_type)) & F.col("resource_id").isNotNull()
    )
    winners = first_per_key(rows, "resource_id", latest_first())
    return winners.select(
        F.col("resource_id").alias("id"),
        F.from_json("resource", schema).alias("r"),
        *LINEAGE,
    )


def patient_conform(split: DataFrame) -> DataFrame:
    p = _entities(split, "Patient", schemas.PATIENT)
    return p.select(
        F.col("id").alias("patient_id"),
        F.col("r.gender").alias("gender"),
        written_date(F.col("r.birthDate")).alias("birth_date"),
        F.col("r.name").alias("patient_name"),
        F.col("r.address").alias("address_json"),
        *LINEAGE,
    )


def provider_conform(split: DataFrame) -> DataFrame:
    p = _entities(split, "Practitioner", schemas.PRACTITIONER)
    return p.select(
        F.col("id").alias("provider_id"),
        F.col("r.name").alias("provider_name"),
        F.col("r.gender").alias("gender"),
        *LINEAGE,
    )


def organization_conform(split: DataFrame) -> DataFrame:
    o = _entities(split, "Organization", schemas.ORGANIZATION)
    return o.select(
        F.col("id").alias("organization_id"),
        F.col("r.name").alias("organization_name"),
        F.col("r.address").alias("address_json"),
        *LINEAGE,
    )


def encounter_conform(split: DataFrame) -> DataFrame:
    e = _entities(split, "Encounter", schemas.ENCOUNTER)
    return e.select(
        F.col("id").alias("encounter_id"),
        F.col("r.status").alias("encounter_status"),
        F.col("r.type").alias("encounter_type"),
        F.col("r.subject.reference").alias("patient_reference"),
        F.col("r.serviceProvider.reference").alias("organization_reference"),
        parse_instant(F.col("r.period.start")).alias("encounter_start_ts"),
        parse_instant(F.col("r.period.end")).alias("encounter_end_ts"),
        *LINEAGE,
    )


def encounter_days(split: DataFrame) -> DataFrame:
    """``(patient_id, first_day, last_day)`` of each encounter, as dates are written; the first day alone if no later one ends it."""
    e = _entities(split, "Encounter", schemas.ENCOUNTER)
    start = written_date(F.col("r.period.start"))
    return e.select(
        first_uuid("r.subject.reference").alias("patient_id"), start.alias("first_day"),
        F.greatest(start, written_date(F.col("r.period.end"))).alias("last_day"),
    )


# ------------------------------------------------------------- claim detail


def _claim_items(dedup: DataFrame) -> DataFrame:
    """One row per item of each claim; an item-less claim gives one null item."""
    parsed = dedup.select(
        "claim_id", F.from_json("claim_payload", schemas.CLAIM).alias("c"), *LINEAGE
    )
    return parsed.select("claim_id", F.explode_outer("c.item").alias("item"), *LINEAGE)


def claim_lines(dedup: DataFrame) -> DataFrame:
    """Claim lines keyed by ``H(claim_id, line_number)``; repeated sequences repeat keys."""
    items = _claim_items(dedup)
    line_number = F.col("item.sequence").try_cast("bigint")
    coding = F.col("item.productOrService.coding")
    lines = items.select(
        "claim_id",
        line_number.alias("line_number"),
        first_coding(coding, "code").alias("service_code"),
        first_coding(coding, "display").alias("service_description"),
        written_date(F.col("item.servicedPeriod.start")).alias("service_start"),
        written_date(F.col("item.servicedPeriod.end")).alias("service_end"),
        to_amount(F.col("item.net.value")).alias("line_net_amount"),
        F.col("item.net.currency").alias("currency"),
        *LINEAGE,
    )
    return lines.select(
        hash_key("claim_id", "line_number").alias("claim_line_id"),
        *[c for c in lines.columns],
    )


def claim_adjudications(dedup: DataFrame) -> DataFrame:
    """One row per item and adjudication, outer at both levels."""
    items = _claim_items(dedup)
    adj = items.select(
        "claim_id",
        F.col("item.sequence").try_cast("bigint").alias("line_number"),
        F.explode_outer("item.adjudication").alias("a"),
        *LINEAGE,
    )
    coding = F.col("a.category.coding")
    rows = adj.select(
        "claim_id",
        "line_number",
        first_coding(coding, "code").alias("adjudication_category_code"),
        first_coding(coding, "display").alias("adjudication_category"),
        to_amount(F.col("a.amount.value")).alias("adjudication_amount"),
        F.col("a.amount.currency").alias("currency"),
        *LINEAGE,
    )
    return rows.select(
        hash_key(
            "claim_id", "line_number", F.coalesce(F.col("adjudication_category_code"), F.lit(""))
        ).alias("adjudication_id"),
        *rows.columns,
    )


# --------------------------------------------------------------- procedures


def procedure_key(patient, encounter, date, code, description) -> Column:
    """Procedure identity: patient, encounter, UTC time, code and description."""
    return hash_key_filled(patient, encounter, utc_text(date), code, description)


def typed_procedures(bronze_procedures: DataFrame) -> DataFrame:
    """Rename and type the procedure extract's columns and add key and flags."""
    typed = bronze_procedures.select(
        F.col("PATIENT").alias("patient_id"),
        F.col("ENCOUNTER").alias("encounter_id"),
        parse_instant(F.col("DATE")).alias("procedure_date"),
        F.col("CODE").alias("procedure_code"),
        F.col("DESCRIPTION").alias("procedure_description"),
        F.when(is_plain_decimal("BASE_COST"), F.trim("BASE_COST").try_cast("double")).alias(
            "base_cost"
        ),
        F.col("REASONCODE").alias("reason_code"),
        F.col("REASONDESCRIPTION").alias("reason_description"),
        *LINEAGE,
        F.col("DATE").alias("_raw_date"),
        F.col("BASE_COST").alias("_raw_cost"),
    )
    return typed.select(
        "*",
        procedure_key(
            "patient_id", "encounter_id", "procedure_date", "procedure_code", "procedure_description"
        ).alias("procedure_id"),
        is_blank("patient_id").cast("int").alias("dq_missing_patient"),
        is_blank("encounter_id").cast("int").alias("dq_missing_encounter"),
    )


def earliest_procedure_first() -> list[Column]:
    """Procedure copies: the earliest delivered row wins, then a fixed content order."""
    return [
        F.col("_source_file").asc_nulls_last(),
        F.col("base_cost").asc_nulls_last(),
        F.col("reason_code").asc_nulls_last(),
        F.col("reason_description").asc_nulls_last(),
    ]


def procedure_conform(bronze_procedures: DataFrame) -> DataFrame:
    """One conformed row per procedure key; the earliest delivered copy is kept.

    Keys are shuffled as bytes, which take half the room of their hexadecimal text.
    """
    typed = typed_procedures(bronze_procedures).withColumn("procedure_id", F.unhex("procedure_id"))
    kept = first_per_key(typed, "procedure_id", earliest_procedure_first())
    return kept.withColumn("procedure_id", F.lower(F.hex("procedure_id"))).select(*procedure_conform_columns())


def procedure_conform_columns() -> list[str]:
    """Column order of the conformed procedure table."""
    return [
        "procedure_id",
        "patient_id",
        "encounter_id",
        "procedure_date",
        "procedure_code",
        "procedure_description",
        "base_cost",
        "reason_code",
        "reason_description",
        "dq_missing_patient",
        "dq_missing_encounter",
        *LINEAGE,
    ]
