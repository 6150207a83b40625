"""Physical-plan checks: the claim chain stays on the JVM, pushes filters and
projections into the scan, deduplicates with one shuffle of claims, and never
uses a cartesian product."""

from __future__ import annotations

import re

from claimspark.plans import Lakehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_mart_runs_without_python_or_cartesian_products(spark, sf001):
    plan = _plan(Lakehouse(spark, sf001, store_claims=False).claim_features)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_bundle_scan_prunes_columns_and_pushes_family_filter(spark, sf001):
    plan = _plan(Lakehouse(spark, sf001).claim_extract)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "EqualTo(family,fhir_r4)" in scan
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    assert "content" in columns and "delivery_id" not in columns and "sender_id" not in columns


def test_claim_dedup_shuffles_claims_once_with_partial_aggregation(spark, sf001):
    plan = _plan(Lakehouse(spark, sf001).claim_dedup)
    claim_shuffles = [line for line in plan.splitlines()
                      if "Exchange hashpartitioning(claim_id" in line]
    assert len(claim_shuffles) == 1
    assert "partial_max_by" in plan and "partial_count" in plan
    assert "Window" not in plan


def test_entity_conform_limits_each_key_before_the_shuffle(spark, sf001):
    plan = _plan(Lakehouse(spark, sf001).patient_conform)
    below_shuffle = plan.split("Exchange hashpartitioning(resource_id")[1]
    assert "WindowGroupLimit" in below_shuffle
