"""Gold layer: facts and dimensions.

Facts keep natural ids; dimensions add a SHA-256 surrogate key of the id.
No history is kept and no fact is joined to a dimension here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark import schemas
from claimspark.functions import first_uuid, hash_key_filled, parse_instant, to_amount, written_date
from claimspark.sources.bundles import RECORD_SOURCES


def fact_claim(dedup: DataFrame, **more: Column) -> DataFrame:
    """Claim header flattened to one row per claim; ``more`` adds columns worked out from ``dedup``.

    Patient and provider ids are the first UUID written in the reference
    object's display, else in its reference (case kept); ``Patient/123``
    style references give null.
    """
    c = dedup.select(
        "claim_id", F.from_json("claim_payload", schemas.CLAIM).alias("c"), "_ingest_ts", "_record_source",
        *(column.alias(name) for name, column in more.items()),
    )
    return c.select(
        "claim_id",
        first_uuid(F.col("c.patient.display"), F.col("c.patient.reference")).alias("patient_id"),
        first_uuid(F.col("c.provider.display"), F.col("c.provider.reference")).alias("provider_id"),
        F.col("c.type").alias("claim_type"),
        F.col("c.status").alias("claim_status"),
        written_date(F.col("c.billablePeriod.start")).alias("service_start_date"),
        written_date(F.col("c.billablePeriod.end")).alias("service_end_date"),
        parse_instant(F.col("c.created")).alias("claim_created_ts"),
        to_amount(F.col("c.total.value")).alias("claim_total_amount"),
        F.col("c.total.currency").alias("claim_total_currency"),
        F.coalesce(F.array_size("c.item"), F.lit(0)).cast("int").alias("claim_line_count"),
        F.col("c.patient").cast("string").alias("patient_reference_raw"),
        F.col("c.provider").cast("string").alias("provider_reference_raw"),
        "_ingest_ts",
        "_record_source",
        *more,
    )


def fact_claim_all_versions(dedup: DataFrame) -> DataFrame:
    """One claim fact for deduplicated claims of every FHIR version; ``family`` tells the version.

    DSTU2 has no billable period, total or status: the service dates are those
    of the first and last item, and the amount is the sum of the items' nets,
    null if no item has one.  ``claim_type`` is the first code of the type, which
    DSTU2 writes as plain text.
    """
    family = F.create_map(*(F.lit(x) for family, source in RECORD_SOURCES.items() for x in (source, family)))
    items = F.from_json("claim_payload", schemas.DSTU2_ITEMS)["item"]
    nets = F.filter(F.transform(items, lambda i: to_amount(i["net"]["value"])), lambda x: x.isNotNull())
    facts = fact_claim(
        dedup,
        family=family[F.col("_record_source")],
        item_dates=F.transform(items, lambda i: written_date(i["serviceDate"])),
        item_total=F.when(F.size(nets) > 0, F.aggregate(nets, F.lit(0.0), lambda total, x: total + x)),
    )
    is_dstu2 = F.col("family") == "fhir_dstu2"
    by_version = lambda old, new: F.when(is_dstu2, old).otherwise(F.col(new)).alias(new)
    first_code = F.get_json_object("claim_type", "$.coding[0].code")
    return facts.select(
        "claim_id", "family", "patient_id", "provider_id",
        F.when(F.col("claim_type").startswith("{"), first_code).otherwise(F.col("claim_type")).alias("claim_type"),
        by_version(F.lit(None), "claim_status"),
        by_version(F.array_min("item_dates"), "service_start_date"), by_version(F.array_max("item_dates"), "service_end_date"),
        "claim_created_ts", by_version(F.col("item_total"), "claim_total_amount"), "claim_line_count",
    )


def fact_claim_transaction(adjudications: DataFrame) -> DataFrame:
    """One financial event per adjudication row, with its own hashed id."""
    return adjudications.select(
        hash_key_filled("adjudication_id", "claim_id", "line_number").alias("transaction_id"),
        "adjudication_id",
        "claim_id",
        "line_number",
        F.lit("CLAIM_ADJUDICATION").alias("transaction_type"),
        "adjudication_category_code",
        "adjudication_category",
        F.col("adjudication_amount").alias("transaction_amount"),
        F.col("currency").alias("transaction_currency"),
        "_ingest_ts",
        "_record_source",
        "_source_file",
    )


# Column order of the procedure fact.
PROCEDURE_FACT_COLUMNS = [
    "procedure_id",
    "patient_id",
    "encounter_id",
    "procedure_code",
    "procedure_description",
    "procedure_date",
    "base_cost",
    "reason_code",
    "reason_description",
    "dq_missing_patient",
    "dq_missing_encounter",
    "_ingest_ts",
    "_record_source",
    "_source_file",
]


def fact_procedure(procedures: DataFrame) -> DataFrame:
    return procedures.select(*PROCEDURE_FACT_COLUMNS)


def keyed_dimension(conformed: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Prepend the SHA-256 of the id; the conformed input already has one row per id."""
    return conformed.select(F.sha2(F.col(id_col), 256).alias(key_col), *conformed.columns)


def dim_claim_type(facts: DataFrame) -> DataFrame:
    types = facts.select("claim_type").filter(F.col("claim_type").isNotNull()).distinct()
    return types.select("claim_type", F.sha2("claim_type", 256).alias("claim_type_key"))


MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
DAYS = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _named(names: list[str], number: Column) -> Column:
    """A name by its number, so that the session's time zone and language have no say."""
    return F.element_at(F.array(*map(F.lit, names)), number)


def dim_date(facts: DataFrame) -> DataFrame:
    """Calendar from the earliest to the latest service date of the claims, one row per day.

    ``week_of_year`` is the ISO week while ``year`` is the calendar year, so
    early-January days can fall in week 52 or 53.
    """
    span = facts.agg(
        F.min(F.least("service_start_date", "service_end_date")).alias("first"),
        F.max(F.greatest("service_start_date", "service_end_date")).alias("last"),
    )
    days = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("calendar_date"))
    d = F.col("calendar_date")
    return days.select(
        d,
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        _named(MONTHS, F.month(d)).alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        _named(DAYS, F.dayofweek(d)).alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def dim_source(spark: SparkSession, prefix: str = "SOURCE_") -> DataFrame:
    """The five source systems with a SHA-256 key of the system name."""
    # (system suffix, format, version) of each landed source family.
    systems = [
        ("CSV", "CSV", None),
        ("FHIR_R4", "FHIR", "R4"),
        ("FHIR_STU3", "FHIR", "STU3"),
        ("FHIR_DSTU2", "FHIR", "DSTU2"),
        ("CCDA", "C-CDA", None),
    ]
    rows = [(prefix + s, f, v) for s, f, v in systems]
    df = spark.createDataFrame(
        rows, "source_system string, source_format string, source_version string"
    )
    return df.withColumn("source_key", F.sha2("source_system", 256))


__all__ = [
    "fact_claim",
    "fact_claim_transaction",
    "fact_procedure",
    "keyed_dimension",
    "dim_claim_type",
    "dim_date",
    "dim_source",
]
