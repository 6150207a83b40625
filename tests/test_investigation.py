"""Datasets for investigators, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from claimspark.operators.sequence import running_totals
from claimspark.plans import ccda, gold, investigation, models
from claimspark.plans.features import FEATURES

D = dt.date
T = dt.datetime


def rows(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


def test_calendar_spans_service_dates(spark):
    schema = "service_start_date date, service_end_date date"
    facts = spark.createDataFrame([(D(2021, 1, 2), None), (None, D(2020, 12, 31)), (None, None)], schema)
    days = gold.dim_date(facts).orderBy("calendar_date").collect()
    assert [tuple(d) for d in days] == [
        (D(2020, 12, 31), 20201231, 2020, 4, 12, "December", 53, 31, "Thursday", False),
        (D(2021, 1, 1), 20210101, 2021, 1, 1, "January", 53, 1, "Friday", False),
        (D(2021, 1, 2), 20210102, 2021, 1, 1, "January", 53, 2, "Saturday", True),
    ]
    assert gold.dim_date(facts.limit(0)).count() == 0


def peer_outliers(claims, threshold):
    """Every provider against the list of its peers' means."""
    means = {}
    for kind, provider, amount in claims:
        if amount is not None and provider and provider.strip():
            means.setdefault(kind, {}).setdefault(provider, []).append(amount)
    found = {}
    for kind, providers in means.items():
        mean = {p: sum(a) / len(a) for p, a in providers.items()}
        for p in mean:
            peers = [m for q, m in mean.items() if q != p]
            if len(peers) > 1 and (spread := statistics.stdev(peers)) > 0:
                score = (mean[p] - statistics.mean(peers)) / spread
                if score >= threshold:
                    found[(kind, p)] = score
    return found


@pytest.mark.parametrize("factor", [1.0, 1e-6])
def test_peer_outliers_match_a_direct_comparison(spark, factor):
    rng = random.Random(3)
    claims = [(kind, f"p{p}", round(rng.gauss(100, 5), 2)) for kind in ("a", None) for p in range(30) for _ in range(3)]
    claims += [("a", "far", 1e7), ("a", "near", 160.0), (None, "far", 170.0), ("a", " ", 1e9), ("a", None, 1e9), ("a", "p1", None)]
    # Equal means whose quotients differ in the last digit, and a type with a single peer.
    claims += [("same", "x", 0.1), ("same", "y", 0.1), ("same", "y", 0.1), ("same", "y", 0.1), ("same", "far", 9.0), ("two", "x", 1.0), ("two", "y", 9.0)]
    facts = spark.createDataFrame(claims, "claim_type string, provider_id string, claim_total_amount double")
    facts = facts.withColumn("claim_total_amount", F.col("claim_total_amount") * factor)
    got = {(r.claim_type, r.provider_id): r.score for r in investigation.provider_peer_outliers(facts).collect()}
    expected = {k: v for k, v in peer_outliers(claims, 3.0).items() if k[0] != "same"}
    assert got == pytest.approx(expected, rel=1e-4) and ("a", "far") in got and (None, "far") in got


def test_repeat_billing_chains_overlaps(spark):
    facts = spark.createDataFrame(
        [("c1", "active", "P", "x"), ("c2", "active", "P", "y"), ("c3", "active", "P", None), ("c4", "draft", "P", "x"), ("c5", "active", " ", "x")],
        "claim_id string, claim_status string, patient_id string, provider_id string",
    )
    lines = spark.createDataFrame(
        [
            ("c1", "s", D(2020, 1, 1), D(2020, 1, 5), 10.0), ("c2", "s", D(2020, 1, 5), D(2020, 1, 4), 5.5),
            ("c1", "s", D(2020, 1, 2), None, None), ("c3", "s", D(2020, 1, 3), D(2020, 1, 9), None),
            ("c2", "s", D(2020, 1, 9), None, 1.0), ("c4", "s", D(2020, 1, 9), D(2020, 2, 9), 1.0),
            ("c1", "s", D(2020, 1, 10), D(2020, 1, 11), 7.0), ("c1", "s", D(2020, 1, 11), None, 7.0),  # one claim only
            ("c1", "t", D(2020, 1, 1), None, None), ("c2", "t", D(2020, 1, 1), None, None),
            ("c1", None, D(2020, 1, 1), None, 1.0), ("c2", "u", None, None, 1.0), ("c5", "s", D(2020, 1, 1), None, 1.0),
        ],
        "claim_id string, service_code string, service_start date, service_end date, line_net_amount double",
    )
    found = investigation.repeat_billing(lines, facts)
    assert rows(found, *found.columns) == [
        ("P", "s", D(2020, 1, 1), D(2020, 1, 9), 3, 2, 5, 16.5),
        ("P", "t", D(2020, 1, 1), D(2020, 1, 1), 2, 2, 2, None),
    ]


def test_timeline_numbers_events_of_all_kinds(spark):
    p = "11111111-0000-4000-8000-000000000001"
    facts = spark.createDataFrame(
        [("c1", T(2020, 1, 2, 1), p, 9.0), ("c2", None, p, 1.0), ("c3", T(2020, 1, 1), "", 1.0)],
        "claim_id string, claim_created_ts timestamp, patient_id string, claim_total_amount double",
    )
    encounters = spark.createDataFrame(
        [("e1", T(2020, 1, 1, 23), f"urn:uuid:{p}"), ("e2", T(2020, 1, 1), "Patient/1")],
        "encounter_id string, encounter_start_ts timestamp, patient_reference string",
    )
    procedures = spark.createDataFrame(
        [("r2", T(2020, 1, 2, 1), p), ("r1", T(2020, 1, 2, 1), p)], "procedure_id string, procedure_date timestamp, patient_id string"
    )
    events = investigation.patient_timeline(facts, encounters, procedures)
    assert rows(events, "event_number", "event_type", "event_id", "claim_amount", "days_since_previous") == [
        (1, "encounter", "e1", None, None), (2, "claim", "c1", 9.0, 1), (3, "procedure", "r1", None, 0), (4, "procedure", "r2", None, 0),
    ]


def test_patients_by_source(spark):
    documents = spark.createDataFrame(
        [
            ('<?xml version="1.0" encoding="UTF-8"?><d xmlns="urn:x"><id extension="no"/><recordTarget><patientRole>'
             '<id extension="p1"/><id extension=" "/><id/><x><id extension="no"/></x></patientRole></recordTarget></d>',),
            ('<h:d xmlns:h="urn:x"><h:recordTarget><h:patientRole><h:id extension="P1"/></h:patientRole></h:recordTarget></h:d>',),
            ('<d><recordTarget><patientRole><id extension="cut"/>',), ("",), (None,),
        ],
        "content string",
    )
    dated = "patient_id string, birth_date date"
    index = investigation.patient_source_index({
        "ccda": investigation.document_patients(documents),
        "csv": spark.createDataFrame([("p1", D(1980, 1, 1)), ("p2", D(1980, 1, 1)), ("p2", D(1981, 1, 1)), (None, None)], dated),
    })
    assert rows(index, *index.columns) == [
        ("P1", True, False, 1, None, False), ("p1", True, True, 2, D(1980, 1, 1), False), ("p2", False, True, 1, None, True),
    ]


def test_reviewed_versions(spark):
    def version(claim, day, file, total):
        return (claim, T(2020, 1, day), file, 0, f'{{"status": "active", "total": {{"value": {total}}}}}')

    passing = spark.createDataFrame(
        [version("c", 1, "a", 1), version("c", 2, "b", 2), version("d", 1, "a", 3)],
        "claim_id string, _ingest_ts timestamp, _source_file string, _entry_index int, claim_payload string",
    )
    files = spark.createDataFrame([("a", 1), ("b", 2), ("b", 2)], "file_path string, delivery_id bigint")
    reviews = spark.createDataFrame(
        [(1, "c", "x"), (2, "c", "x"), (3, "d", None), (4, "d", "x"), (5, "gone", "x")], "review_id bigint, claim_id string, outcome string"
    )
    seen = spark.createDataFrame([(1, 1), (2, 2), (3, 2), (5, 1)], "review_id bigint, delivery_id bigint")
    result = investigation.reviewed_claim_versions(reviews, seen, passing, files)
    assert rows(result, "review_id", "version_state", "reviewed_amount", "current_amount") == [
        (1, "superseded", 1.0, 2.0), (2, "current", 2.0, 2.0), (3, "not_found", None, 3.0), (4, "not_recorded", None, 3.0), (5, "not_found", None, None),
    ]


def test_running_totals_cross_segments(spark):
    df = spark.range(200).selectExpr("CAST(id % 2 AS string) AS k", "id AS v", "1 AS n")
    summed = running_totals(df, ["k"], ["v"], ["n"], segments=7)
    assert rows(summed, "v", "n") == sorted(((v, v // 2 + 1) for v in range(200)), key=str)


def test_drift_is_the_largest_gap_between_cumulative_shares(spark):
    values = {2019: [1.0, 2.0, 3.0, None], 2021: [1.0, 1.0, 2.0, 2.0, 3.0, 3.0], 2022: [9.0, 3.0], 2023: [None]}
    claims = [(T(year, 12, 31, 23), v) for year, vs in values.items() for v in vs] + [(None, 5.0)]
    mart = spark.createDataFrame(claims, "claim_created_ts timestamp, claim_total_amount double").select(
        "*", *[F.lit(None).cast("double").alias(n) for n, t, *_ in FEATURES if t in ("DOUBLE", "BIGINT", "INT") and n != "claim_total_amount"]
    )
    drift = investigation.feature_drift(mart)
    amount = drift.filter("feature_name = 'claim_total_amount'")
    assert rows(amount, "year", "claims", "missing_share", "ks_distance") == [
        (2021, 6, 0.0, 0.0), (2022, 2, 0.0, pytest.approx(2 / 3)), (2023, 1, 1.0, None),
    ]
    assert drift.filter("feature_name = 'claim_amount_log' AND ks_distance IS NULL AND missing_share = 1").count() == 3


def test_explanations_lead_with_the_score_s_own_feature(spark):
    mart = spark.createDataFrame(
        [(f"c{i}", float(i % 5), float(i % 3)) for i in range(20)] + [("odd", 50.0, 9.0), ("none", None, None)],
        "claim_id string, claim_amount_log double, service_duration_days double",
    )
    mart = mart.select("*", *[F.lit(None).cast("double").alias(c) for c in models.ANOMALY_FEATURES if c not in mart.columns])
    scores = {r.claim_id: (r.top_feature, r.anomaly_score) for r in models.claim_anomaly_score(mart).collect() if r.anomaly_score}
    explained = models.claim_score_explanations(mart)
    assert {r.claim_id: (r.feature, r.deviation) for r in explained.filter("rank = 1").collect()} == scores
    assert rows(explained.filter("claim_id = 'odd'"), "rank", "feature", "value") == [
        (1, "claim_amount_log", 50.0), (2, "service_duration_days", 9.0),
    ]
    assert models.claim_score_explanations(mart.limit(0)).count() == 0


def shift_by_hand(values, least):
    """The best cut by trying all of them: how many months before it, and the share explained."""
    spread = lambda v: sum((x - sum(v) / len(v)) ** 2 for x in v)
    cuts = [(spread(values[:k]) + spread(values[k:]), k) for k in range(least, len(values) - least + 1)]
    if not cuts or len(set(values)) == 1:
        return None
    left = min(cuts)[0]
    k = next(k for s, k in cuts if s <= left + 1e-9 * spread(values))
    return k, 1 - left / spread(values)


def test_billing_shifts_against_all_cuts(spark):
    rng = random.Random(4)
    series = {f"p{i}": [rng.choice([None, 0, 10, 12, 500]) for _ in range(rng.randrange(1, 20))] for i in range(60)}
    series |= {"level": [7.5] * 9, "step": [1e6 + 0.01] * 5 + [1e6 + 0.02] * 6, "even": [0, 0, 0, 5, 0, 0, 0], "short": [1, 2, 3, 4, 5]}
    month = lambda i: D(2019 + i // 12, i % 12 + 1, 1)
    built = [(p, month(i), None if v is None else float(v)) for p, vs in series.items() for i, v in enumerate(vs) if v != 0 or i in (0, len(vs) - 1)]
    monthly = spark.createDataFrame(built, "provider_id string, month date, total_amount double")
    found = {r.provider_id: r for r in investigation.provider_billing_shifts(monthly).collect()}
    scaled = {r.provider_id: r.shift_month for r in investigation.provider_billing_shifts(monthly.withColumn("total_amount", F.col("total_amount") * 0.37)).collect()}
    assert scaled == {p: r.shift_month for p, r in found.items()}
    for provider, values in series.items():
        values = [v or 0.0 for v in values]
        expected = shift_by_hand(values, 3)
        assert (provider in found) == (expected is not None), provider
        if expected:
            k, strength = expected
            row = found[provider]
            assert (row.shift_month, row.strength) == (month(k), pytest.approx(strength, abs=1e-6)), provider
            assert (row.mean_before, row.mean_after) == pytest.approx((sum(values[:k]) / k, sum(values[k:]) / (len(values) - k)))
    assert found["even"].shift_month == month(3) and found["step"].shift_month == month(5)


def test_procedures_of_ccda_documents(spark):
    head = '<c:ClinicalDocument xmlns:c="urn:hl7-org:v3" xmlns:o="urn:other">'
    patient = "<c:recordTarget><c:patientRole><c:id extension='007'/><c:id extension='2'/><c:patient><c:name><c:family>O&apos;Néil</c:family></c:name></c:patient></c:patientRole></c:recordTarget>"
    procedure = '<c:procedure><c:code displayName="A &amp; B" code="01"/>{}</c:procedure>'
    documents = {
        "nested": head + patient + procedure.format("<c:entryRelationship>" + procedure.format("") + "</c:entryRelationship>") + "</c:ClinicalDocument>",
        "other": head + "<o:procedure><o:code code='9'/></o:procedure><c:procedure/><!-- <c:procedure><c:code/></c:procedure> --><c:procedure><c:code/></c:procedure></c:ClinicalDocument>",
        "cut": head + patient, "empty": "", "plain": "<ClinicalDocument><procedure><code code='1'/></procedure></ClinicalDocument>",
    }
    table = spark.createDataFrame([(p, None, text) for p, text in documents.items()], "file_path string, landed_ts timestamp, content string")
    assert rows(ccda.ccda_procedures(table), "_source_file", "procedure_number", "patient_id", "family_name", "procedure_code", "procedure_description") == [
        ("nested", 1, "007", "O'Néil", "01", "A & B"), ("nested", 2, "007", "O'Néil", "01", "A & B"), ("other", 1, None, None, None, None),
    ]
    assert {r.file_path for r in ccda.ccda_failures(table).collect()} == {"cut", "empty"}
