"""Evidence for and against claims, against direct comparisons; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from claimspark.plans import Lakehouse, evidence

FACTS = "claim_id string, patient_id string, service_start_date date, service_end_date date"


def day(n):
    return None if n is None else dt.date(2021, 1, 1) + dt.timedelta(days=n)


def test_care_on_the_billed_days(spark):
    rng = random.Random(11)
    span = lambda: (rng.choice((None, *range(30))), rng.choice((None, *range(30))))
    claims = [(f"c{i}", rng.choice(("a", "A", "b", None)), *map(day, span())) for i in range(60)]
    services = [(c[0], rng.choice(("s1", "s2", "S1", None))) for c in claims for _ in range(rng.randrange(4))]
    visits = [(rng.choice(("a", "B", None)), first, last if last is None or first is None else max(first, last)) for first, last in (span() for _ in range(40))]
    visits = [(p, day(f), day(f if l is None else l)) for p, f, l in visits]
    done = [(rng.choice(("a", "b", "B", None, " ")), dt.datetime(2021, 1, 1, 23) + dt.timedelta(days=rng.randrange(30)), rng.choice(("s1", "s2", None))) for _ in range(50)]

    expected = set()
    for claim, patient, start, end in claims:
        billed = {s for c, s in services if c == claim and s}
        if patient is None or start is None:
            expected.add((claim, None, None, len(billed), None))
            continue
        until = max(start, end or start)
        same = lambda p: p is not None and p.lower() == patient.lower()
        then = [code for p, at, code in done if same(p) and start <= at.date() <= until]
        seen = sum(same(p) and f is not None and f <= until and l >= start for p, f, l in visits)
        expected.add((claim, seen, len(then), len(billed), len(billed & set(then))))
    found = evidence.claim_care_evidence(
        spark.createDataFrame(claims, FACTS), spark.createDataFrame(services, "claim_id string, service_code string"),
        spark.createDataFrame(visits, "patient_id string, first_day date, last_day date"),
        spark.createDataFrame(done, "patient_id string, procedure_date timestamp, procedure_code string"),
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_packs_hold_all_that_is_known(spark, data_root, folder):
    lake = Lakehouse(spark, os.path.join(data_root, folder))
    packs = {r.claim_id: r for r in lake.claim_investigation_packs.collect()}
    facts = lake.fact_claim.collect()
    assert len(packs) == len(facts)
    lines, versions, reviews = {}, {}, {}
    for r in lake.claim_lines.collect():
        lines.setdefault(r.claim_id, []).append((r.line_number, r.service_code, r.service_start, r.service_end, r.line_net_amount))
    for r in lake.claim_revision_history.orderBy("version").collect():
        versions.setdefault(r.claim_id, []).append((r.version, r._ingest_ts, r.claim_status, r.claim_total_amount))
    for r in lake.claim_reviews.orderBy("reviewed_ts", "review_id").collect():
        reviews.setdefault(r.claim_id, []).append((r.review_id, r.reviewed_ts, r.outcome))
    nulls_first = lambda row: [(v is not None, v) if v is not None else (False,) for v in row]
    for f in facts:
        pack = packs[f.claim_id]
        assert [tuple(x) for x in pack.lines] == (sorted(lines[f.claim_id], key=nulls_first) if f.claim_line_count else [])
        assert [tuple(x) for x in pack.versions] == versions.get(f.claim_id, [(1, f._ingest_ts, f.claim_status, f.claim_total_amount)])
        assert [tuple(x) for x in pack.reviews] == reviews.get(f.claim_id, [])
        assert pack.findings == sorted(set(pack.findings))

    with_finding = lambda name: {c for c, p in packs.items() if name in p.findings}
    ids = lambda df: {r.claim_id for r in df.select("claim_id").collect()}
    assert with_finding("amount_gap") == ids(lake.claim_reconciliation_report)
    assert with_finding("unknown_patient") == ids(lake.claim_reference_integrity.filter("patient_status = 'unknown'"))
    outliers = {(r.claim_type, r.provider_id) for r in lake.provider_peer_outliers.collect()}
    assert with_finding("provider_outlier") == {f.claim_id for f in facts if (f.claim_type, f.provider_id) in outliers}
    # Each repeated service is billed by as many claims as its row counts.
    billed = lake.claim_lines.join(lake.fact_claim.filter("claim_status = 'active'").select("claim_id", "patient_id"), "claim_id")
    groups = lake.repeat_billing.withColumnRenamed("claims", "expected").join(billed, ["patient_id", "service_code"])
    groups = groups.filter("service_start BETWEEN first_day AND last_day").groupBy("patient_id", "service_code", "first_day", "expected")
    counted = groups.agg(F.collect_set("claim_id").alias("claims")).collect()
    assert all(len(r.claims) == r.expected for r in counted)
    assert with_finding("repeat_billing") == {c for r in counted for c in r.claims}


def test_care_evidence_reads_the_landed_bundles_for_one_purpose_only(spark, data_root):
    """Claims and encounters are taken from one stored split, so no bundle is parsed again for the result."""
    evidence_rows = Lakehouse(spark, os.path.join(data_root, "sf0.001")).claim_care_evidence
    assert evidence_rows.inputFiles() and not [f for f in evidence_rows.inputFiles() if "bundle_files" in f]
