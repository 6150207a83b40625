"""The Spark jobs agree with the DuckDB statements of the claim chain on real
input tables (the sf0.01 tables and the small table set with odd rows)."""

from __future__ import annotations

import os

import pytest

from claimspark import jobs
from claimspark.plans import claims_sql as sql

from compare import assert_same_rows, duckdb_frame

CASES = [
    ("fact_claim", sql.FACT_CLAIM_SQL, None),
    ("claim_lines", sql.CLAIM_LINES_SQL, None),
    ("line_stats", sql.LINE_STATS_SQL, None),
    ("patient_stats", sql.PATIENT_STATS_SQL, None),
    ("provider_stats", sql.PROVIDER_STATS_SQL, None),
    ("claim_flags", sql.CLAIM_FLAGS_SQL, None),
    ("claim_peer_ratios", sql.CLAIM_PEER_RATIOS_SQL, None),
    ("claim_derived_measures", sql.CLAIM_DERIVED_MEASURES_SQL, None),
    ("claim_features", sql.CLAIM_FEATURES_SQL, None),
    ("feature_cardinality", sql.FEATURE_CARDINALITY_SQL, None),
    ("feature_quality_profile", sql.FEATURE_QUALITY_PROFILE_SQL, None),
    ("report_provider_summary", sql.REPORT_PROVIDER_SUMMARY_SQL, None),
    ("report_claim_trends", sql.REPORT_CLAIM_TRENDS_SQL, None),
    ("report_data_quality", sql.REPORT_DATA_QUALITY_SQL, None),
    ("top_providers_by_amount", sql.TOP_PROVIDERS_BY_AMOUNT_SQL, None),
    ("claim_reconciliation_report", sql.CLAIM_RECONCILIATION_REPORT_SQL, None),
    ("provider_monthly_trends", sql.PROVIDER_MONTHLY_TRENDS_SQL, None),
    ("quarantine_summary", sql.QUARANTINE_SUMMARY_SQL, None),
    ("source_file_yield", sql.SOURCE_FILE_YIELD_SQL, None),
    ("dim_claim_type", sql.DIM_CLAIM_TYPE_SQL, None),
    ("review_label_coverage", sql.REVIEW_LABEL_COVERAGE_SQL, None),
    ("corrupt_bundle_report", sql.CORRUPT_BUNDLE_REPORT_SQL, None),
    ("claim_adjudications", sql.CLAIM_ADJUDICATIONS_SQL, None),
    ("fact_claim_transaction", sql.FACT_CLAIM_TRANSACTION_SQL, None),
    ("key_collision_audit", sql.KEY_COLLISION_AUDIT_SQL, None),
    ("feature_sample", sql.FEATURE_SAMPLE_SQL, None),
    ("patient_prior_claim_features", sql.PATIENT_PRIOR_CLAIM_FEATURES_SQL, None),
    ("claim_revision_history", sql.CLAIM_REVISION_HISTORY_SQL, None),
    ("claim_reference_integrity", sql.CLAIM_REFERENCE_INTEGRITY_SQL, None),
    ("procedure_cost_summary", sql.PROCEDURE_COST_SUMMARY_SQL, None),
    ("procedure_data_quality", sql.PROCEDURE_DATA_QUALITY_SQL, None),
    ("bronze_ccda", sql.BRONZE_CCDA_SQL, None),
    ("landing_inventory", sql.LANDING_INVENTORY_SQL, None),
    ("claim_extract", sql.CLAIM_EXTRACT_SQL, None),
    ("resource_split", sql.RESOURCE_SPLIT_SQL, None),
    ("patient_conform", sql.PATIENT_CONFORM_SQL, None),
    ("provider_conform", sql.PROVIDER_CONFORM_SQL, None),
    ("organization_conform", sql.ORGANIZATION_CONFORM_SQL, None),
    ("encounter_conform", sql.ENCOUNTER_CONFORM_SQL, None),
    ("fact_encounter", sql.ENCOUNTER_CONFORM_SQL, None),
    ("dim_patient", sql.DIM_PATIENT_SQL, None),
    ("dim_provider", sql.DIM_PROVIDER_SQL, None),
    ("dim_organization", sql.DIM_ORGANIZATION_SQL, None),
    ("dim_encounter", sql.DIM_ENCOUNTER_SQL, None),
    ("claim_intake_daily", sql.CLAIM_INTAKE_DAILY_SQL, None),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,statement,columns", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, folder, name, statement, columns):
    tables = os.path.join(data_root, folder)
    result = getattr(jobs, name)(spark, tables)
    expected = duckdb_frame(statement, tables)
    assert_same_rows(result, expected, columns)


def test_key_collisions_of_lines_match_sql(spark, sf001):
    result = jobs.key_collision_audit(spark, sf001).filter("table_name = 'claim_lines'")
    assert_same_rows(result, duckdb_frame(sql.KEY_COLLISION_AUDIT_LINES_SQL, sf001))
