"""What speaks for and against a claim: the care on record for the billed days, and everything known about it in one row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.functions import is_blank, utc_date
from claimspark.plans.reports import amounts_differ
from claimspark.session import store


def _events_within(spans: DataFrame, events: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``(claim_id, *keys)`` of ``spans``, ``n``: the events with these keys that share a day with the span.

    Both have a ``first_day`` and a ``last_day``.  The events that share a day
    are those begun by the span's last day less those over before its first, so
    running totals per day answer it and no span is compared with every event.
    """
    day = lambda c, begun, over: F.struct(c.alias("day"), F.lit(begun).alias("begun"), F.lit(over).alias("over"))
    changes = events.select(*keys, F.inline(F.array(day(F.col("first_day"), 1, 0), day(F.col("last_day"), 0, 1))))
    ends = F.array(
        F.struct(F.col("last_day").alias("day"), F.lit(True).alias("is_last")),
        F.struct(F.date_sub("first_day", 1).alias("day"), F.lit(False).alias("is_last")),
    )
    asked = spans.select("claim_id", *keys, F.inline(ends))
    days = changes.unionByName(asked.select(*keys, "day", F.lit(0).alias("begun"), F.lit(0).alias("over")))
    per_day = days.groupBy(*keys, "day").agg(F.sum("begun").alias("begun"), F.sum("over").alias("over"))
    so_far = Window.partitionBy(*keys).orderBy("day")
    totals = per_day.select(*keys, "day", F.sum("begun").over(so_far).alias("begun"), F.sum("over").over(so_far).alias("over"))
    return asked.join(totals, [*keys, "day"]).groupBy("claim_id", *keys).agg(
        F.sum(F.when(F.col("is_last"), F.col("begun")).otherwise(-F.col("over"))).alias("n")
    )


def claim_care_evidence(facts: DataFrame, lines: DataFrame, encounters: DataFrame, procedures: DataFrame) -> DataFrame:
    """Per claim: the patient's encounters and procedures on the billed days, and how many billed services were performed then.

    ``encounters`` holds ``(patient_id, first_day, last_day)``.  The billed days
    run from the start of service to its end, or are the start alone if the end
    is missing or earlier.  A claim without a patient or a start has no counts
    but that of its services.
    """
    patient = F.lower("patient_id").alias("patient")
    spans = store(
        facts.filter(F.col("patient_id").isNotNull() & F.col("service_start_date").isNotNull()).select(
            "claim_id", patient, F.col("service_start_date").alias("first_day"), F.greatest("service_start_date", "service_end_date").alias("last_day")
        ),
        "billed-days",
    )
    day = utc_date("procedure_date")
    performed = store(
        procedures.filter(F.col("patient_id").isNotNull() & F.col("procedure_date").isNotNull())
        .select(patient, F.col("procedure_code").alias("service_code"), day.alias("first_day"), day.alias("last_day")),
        "performed",
    )
    visits = encounters.filter(F.col("patient_id").isNotNull() & F.col("first_day").isNotNull()).select(patient, "first_day", "last_day")
    services = store(lines.filter(F.col("service_code").isNotNull()).select("claim_id", "service_code").distinct(), "billed-services")

    count = lambda rows, name: rows.select("claim_id", F.col("n").alias(name))
    done = _events_within(spans.join(services, "claim_id"), performed.filter(F.col("service_code").isNotNull()), ["patient", "service_code"])
    per_claim = lambda rows: rows.groupBy("claim_id").agg(F.count(F.lit(1)).alias("n"))
    counts = [
        spans.select("claim_id", F.lit(0).alias("none")),
        count(_events_within(spans, visits, ["patient"]), "encounters"),
        count(_events_within(spans, performed, ["patient"]), "procedures"),
        count(per_claim(services), "billed_services"),
        count(per_claim(done.filter("n > 0")), "performed_services"),
    ]
    joined = reduce(lambda a, b: a.join(b, "claim_id", "left"), counts, facts.select("claim_id"))
    return joined.select(
        "claim_id", *(F.coalesce(c, "none").cast("bigint").alias(c) for c in ("encounters", "procedures")),
        F.coalesce("billed_services", F.lit(0)).cast("bigint").alias("billed_services"),
        F.coalesce("performed_services", "none").cast("bigint").alias("performed_services"),
    )


def repeatedly_billed(lines: DataFrame, facts: DataFrame, repeats: DataFrame) -> DataFrame:
    """The claims with a line in one of the ``repeats`` (see ``investigation.repeat_billing``)."""
    active = facts.filter((F.col("claim_status") == "active") & ~is_blank("patient_id")).select("claim_id", "patient_id")
    billed = lines.select("claim_id", "service_code", "service_start").join(active, "claim_id")
    days = repeats.select("patient_id", "service_code", "first_day", "last_day")
    return billed.join(days, ["patient_id", "service_code"]).filter(F.col("service_start").between(F.col("first_day"), F.col("last_day"))).select("claim_id")


def claim_findings(facts: DataFrame, measures: DataFrame, outliers: DataFrame, repeated: DataFrame, integrity: DataFrame) -> DataFrame:
    """``(claim_id, findings)`` of claims with any: the names of what was found, in alphabetical order."""
    kind, provider = F.col("claim_type").alias("_type"), F.col("provider_id").alias("_provider")
    of_outliers = (F.col("provider_id") == F.col("_provider")) & F.col("claim_type").eqNullSafe(F.col("_type"))
    found = {
        "amount_gap": measures.filter(amounts_differ()),
        "provider_outlier": facts.join(outliers.select(kind, provider), of_outliers, "left_semi"),
        "repeat_billing": repeated,
        "unknown_patient": integrity.filter(F.col("patient_status") == "unknown"),
        "unknown_provider": integrity.filter(F.col("provider_status") == "unknown"),
    }
    rows = reduce(DataFrame.unionByName, (df.select("claim_id", F.lit(name).alias("finding")) for name, df in found.items()))
    return rows.groupBy("claim_id").agg(F.array_sort(F.collect_set("finding")).alias("findings"))


def claim_investigation_packs(facts: DataFrame, lines: DataFrame, history: DataFrame, reviews: DataFrame, findings: DataFrame) -> DataFrame:
    """One row per claim with its lines, delivered versions, reviews and findings, each a complete list.

    A claim that came once has one version, itself.  A claim's lists are held by
    one row, so the rows of a single claim id have to fit a task's memory.
    """

    def listed(rows: DataFrame, name: str, *columns: str | Column) -> DataFrame:
        return rows.groupBy("claim_id").agg(F.sort_array(F.collect_list(F.struct(*columns))).alias(name))

    version = ["version", "_ingest_ts", "claim_status", "claim_total_amount"]
    parts = [
        listed(lines, "lines", "line_number", "service_code", "service_start", "service_end", "line_net_amount"),
        listed(history, "versions", *version),
        listed(reviews, "reviews", "reviewed_ts", "review_id", "outcome"),
        findings,
    ]
    joined = reduce(lambda a, b: a.join(b, "claim_id", "left"), parts, facts)
    none = lambda name: F.array().cast(joined.schema[name].dataType)
    itself = F.array(F.struct(F.lit(1).alias("version"), *version[1:]))
    in_order = F.transform("reviews", lambda r: F.struct(r["review_id"].alias("review_id"), r["reviewed_ts"].alias("reviewed_ts"), r["outcome"].alias("outcome")))
    return joined.select(
        "claim_id", "patient_id", "provider_id",
        # The lines of a claim without items are one placeholder.
        F.when((F.col("claim_line_count") > 0) & F.col("lines").isNotNull(), F.col("lines")).otherwise(none("lines")).alias("lines"),
        F.coalesce("versions", itself).alias("versions"),
        F.coalesce(in_order, F.array()).alias("reviews"),
        F.coalesce("findings", none("findings")).alias("findings"),
    )
