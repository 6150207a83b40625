"""Sketch bounds, quantile rank error, components and point-in-time features
checked against brute-force computations over the sf0.01 tables."""

from __future__ import annotations

from collections import defaultdict

import pytest

from claimspark import jobs
from claimspark.plans import Lakehouse


@pytest.fixture(scope="module")
def facts(spark, sf001):
    return Lakehouse(spark, sf001).fact_claim.toPandas()


def test_approx_cardinality_within_bounds(spark, sf001):
    approx = jobs.approx_feature_cardinality(spark, sf001).first()
    exact = jobs.feature_cardinality(spark, sf001).first()
    assert approx.total_rows == exact.total_rows
    for a, e in ((approx.approx_unique_claims, exact.unique_claims),
                 (approx.approx_unique_patients, exact.unique_patients),
                 (approx.approx_unique_providers, exact.unique_providers)):
        assert a == e if e < 100 else abs(a - e) <= 0.05 * e


def test_provider_reach_within_bounds(spark, sf001, facts):
    exact = defaultdict(set)
    claims = defaultdict(int)
    for p, pat in zip(facts.provider_id, facts.patient_id):
        if p is not None and p.strip():
            claims[p] += 1
            if pat is not None:
                exact[p].add(pat)
    got = {r.provider_id: r for r in jobs.provider_patient_reach_approx(spark, sf001).collect()}
    assert set(got) == set(claims)
    for p, r in got.items():
        assert r.claims == claims[p]
        e = len(exact[p])
        assert abs(r.approx_patients - e) <= max(2, 0.05 * e)


def test_quantiles_have_bounded_rank_error(spark, sf001, facts):
    groups = defaultdict(list)
    for t, a in zip(facts.claim_type, facts.claim_total_amount):
        if a == a and a is not None:
            groups[t].append(a)
    for r in jobs.claim_amount_quantiles(spark, sf001).collect():
        values = groups[r.claim_type]
        n = len(values)
        assert r.n == n
        e = 0.01 * n + 1
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            assert sum(x <= v for x in values) >= q * n - e
            assert sum(x < v for x in values) <= q * n + e


def test_components_match_union_find(spark, sf001, facts):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    providers = set()
    for p, pat in zip(facts.provider_id, facts.patient_id):
        if p and p.strip() and pat and pat.strip():
            providers.add(p)
            a, b = find(("v", p)), find(("t", pat))
            if a != b:
                parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        provs = sorted(n[1] for n in nodes if n[0] == "v")
        pats = [n for n in nodes if n[0] == "t"]
        for p in provs:
            expected[p] = (provs[0], len(provs), len(pats))
    got = {r.provider_id: (r.component_id, r.component_size, r.component_patients)
           for r in jobs.provider_shared_patient_components(spark, sf001).collect()}
    assert got == {p: expected[p] for p in providers}


def test_prior_claim_features_match_brute_force(spark, sf001, facts):
    rows = list(zip(facts.claim_id, facts.patient_id, facts.claim_created_ts, facts.claim_total_amount))
    got = {r.claim_id: r for r in jobs.patient_prior_claim_features(spark, sf001).collect()}
    assert len(got) == len(rows)
    for cid, pat, ts, amt in rows[:400]:
        r = got[cid]
        if pat is None or not pat.strip() or ts is None or ts != ts:
            assert r.prior_claim_count == 0
            continue
        prior = [(t, a) for _, p, t, a in rows if p == pat and t == t and t is not None and t < ts]
        assert r.prior_claim_count == len(prior)
        amounts = [a for _, a in prior if a == a and a is not None]
        if amounts:
            assert abs(r.prior_avg_amount - sum(amounts) / len(amounts)) < 1e-6
            assert r.prior_max_amount == max(amounts)
        else:
            assert r.prior_avg_amount is None
        if prior:
            last = max(t for t, _ in prior)
            assert r.days_since_prior == (ts.date() - last.date()).days


def test_reference_integrity_statuses(spark, sf001):
    lh = Lakehouse(spark, sf001)
    patients = {r.patient_id for r in lh.patient_conform.select("patient_id").collect()}
    practitioners = {r.provider_id for r in lh.provider_conform.select("provider_id").collect()}
    orgs = {r.organization_id for r in lh.organization_conform.select("organization_id").collect()}
    facts = {r.claim_id: r for r in lh.fact_claim.collect()}
    for r in jobs.claim_reference_integrity(spark, sf001).collect():
        f = facts[r.claim_id]
        want_p = "missing" if f.patient_id is None else ("found" if f.patient_id in patients else "unknown")
        want_v = ("missing" if f.provider_id is None else "practitioner" if f.provider_id in practitioners
                  else "organization" if f.provider_id in orgs else "unknown")
        assert (r.patient_status, r.provider_status) == (want_p, want_v)


def test_revision_history_orders_versions(spark, sf001):
    rows = jobs.claim_revision_history(spark, sf001).collect()
    by_claim = defaultdict(list)
    for r in rows:
        by_claim[r.claim_id].append(r)
    dedup = {r.claim_id: r for r in jobs.claim_dedup(spark, sf001).collect()}
    for cid, versions in by_claim.items():
        versions.sort(key=lambda r: r.version)
        assert [v.version for v in versions] == list(range(1, len(versions) + 1))
        keys = [(v._ingest_ts, v._source_file, v._entry_index) for v in versions]
        assert keys == sorted(keys)
        assert [v.is_winner for v in versions] == [False] * (len(versions) - 1) + [True]
        assert (versions[-1]._source_file, versions[-1]._entry_index) == (
            dedup[cid]._source_file, dedup[cid]._entry_index)
        assert versions[0].previous_status is None
        for prev, cur in zip(versions, versions[1:]):
            assert cur.previous_status == prev.claim_status


def test_governance_suite_passes_on_clean_mart(spark, sf001):
    checks = {r.check_id: r for r in jobs.governance_suite(spark, sf001).collect()}
    assert set(checks) == {"SIL-001", "SIL-002", "GLD-001", "AI-002", "AI-001", "GOV-001", "GOV-002", "AI-003"}
    for cid in ("SIL-001", "SIL-002", "GLD-001", "AI-002", "AI-001", "GOV-001", "GOV-002"):
        assert checks[cid].passed, cid
    # The tables hold negative totals, which the non-negative check must report.
    assert checks["AI-003"].observed > 0 and not checks["AI-003"].passed
