"""Claim extraction, quarantine, deduplication, facts and lines on built bundles."""

from __future__ import annotations

import datetime as dt

import pytest

from claimspark.plans import features, gold, governance, silver
from claimspark.sources import bundles

from bundles_for_tests import BUNDLE_SCHEMA, DOC, ORG, P1, sample_bundle_rows


@pytest.fixture(scope="module")
def layers(spark):
    files = spark.createDataFrame(sample_bundle_rows(), BUNDLE_SCHEMA)
    bronze = bundles.bronze_bundles(files, "fhir_r4")
    split = bundles.resource_split(bronze)
    extract = silver.claim_extract(split)
    passing = silver.claims_passing(extract)
    dedup = silver.claim_dedup(passing)
    facts = gold.fact_claim(dedup)
    lines = silver.claim_lines(dedup)
    return dict(files=files, bronze=bronze, split=split, extract=extract, passing=passing,
                dedup=dedup, facts=facts, lines=lines)


def test_bronze_has_one_row_per_file_and_keeps_unparseable_text(layers):
    rows = {r._source_file: r for r in layers["bronze"].collect()}
    assert set(rows) == {"landing/d1/a.json", "landing/d2/b.json", "landing/d2/c.json",
                         "landing/d3/t.json", "landing/d3/e.json"}
    assert rows["landing/d1/a.json"].entry_count == 10
    assert rows["landing/d3/t.json"].entry is None and rows["landing/d3/t.json"]._corrupt_record
    assert rows["landing/d3/e.json"].entry is None and rows["landing/d3/e.json"]._corrupt_record == ""
    assert rows["landing/d1/a.json"]._record_source == "SOURCE_FHIR_R4"


def test_pretty_printing_and_escapes_do_not_change_resources(layers):
    texts = [r.resource for r in layers["split"].filter("_source_file = 'landing/d2/b.json'").collect()]
    assert all("\n" not in t and "\\u" not in t for t in texts)


def test_extract_keeps_missing_and_empty_ids_and_skips_other_types(layers):
    ids = sorted((r.claim_id is None, r.claim_id or "") for r in layers["extract"].collect())
    assert len(ids) == 8  # five claims in a.json, two in b.json, one in c.json
    assert (True, "") in ids and (False, "") in ids


def test_quarantine_takes_only_missing_ids(layers):
    q = silver.claim_quarantine(layers["extract"]).collect()
    assert [(r.claim_id, r._dq_reason) for r in q] == [(None, "MISSING_CLAIM_ID")]


def test_dedup_keeps_latest_version_with_total_order(layers):
    rows = {r.claim_id: r for r in layers["dedup"].collect()}
    assert set(rows) == {"c1", "", "c2", "c3", "c4"}
    assert rows["c1"]._duplicate_count == 2 and rows["c1"]._dedup_status == "DUPLICATE_RESOLVED"
    assert rows["c1"]._source_file == "landing/d2/b.json"
    # Same landing time: the greater source file wins.
    assert rows["c4"]._source_file == "landing/d2/c.json" and rows["c4"]._duplicate_count == 2
    assert rows["c2"]._dedup_status == "UNIQUE"


def test_dedup_is_idempotent(layers):
    once = layers["dedup"].drop("_dedup_ts", "_duplicate_count", "_dedup_status")
    twice = silver.claim_dedup(once.withColumn("resource_type", once.claim_id)).drop(
        "_dedup_ts", "_duplicate_count", "_dedup_status")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.select(*once.columns).collect()))


def test_duplicates_audit_counts_match_removed_rows(layers):
    dups = silver.claim_duplicates(layers["passing"]).collect()
    removed = layers["passing"].count() - layers["dedup"].count()
    per_id = {r.claim_id: r._duplicate_count for r in dups}
    assert sum(c - 1 for c in per_id.values()) == removed
    assert len(dups) == sum(per_id.values())


def test_fact_claim_parses_header(layers):
    rows = {r.claim_id: r for r in layers["facts"].collect()}
    c1 = rows["c1"]
    assert (c1.patient_id, c1.provider_id, c1.claim_status) == (P1, ORG, "cancelled")
    assert c1.claim_total_amount == 90.0 and c1.claim_line_count == 0
    assert c1.service_start_date == dt.date(2020, 1, 1) and c1.service_end_date == dt.date(2020, 1, 3)
    assert c1.claim_created_ts == dt.datetime(2020, 1, 2, 10, 0, 0)
    assert c1.claim_type == '{"coding":[{"system":"urn:example:claim-type","code":"oral"}]}'
    assert rows["c2"].patient_id is None and rows["c2"].claim_total_amount == 12.5
    assert rows["c3"].claim_total_amount is None and rows["c3"].provider_id == DOC
    assert rows["c3"].claim_created_ts == dt.datetime(2020, 2, 1)
    assert rows["c4"].claim_total_amount == 7.0


def test_lines_have_placeholders_and_repeated_keys(layers):
    lines = layers["lines"].collect()
    by_claim = {}
    for r in lines:
        by_claim.setdefault(r.claim_id, []).append(r)
    assert len(by_claim["c2"]) == 1 and by_claim["c2"][0].line_number is None
    c3 = by_claim["c3"]
    assert len(c3) == 2 and c3[0].claim_line_id == c3[1].claim_line_id
    assert {r.service_code for r in c3} == {"0123"}


def test_mart_matches_its_contract(spark, layers):
    mart = features.claim_features(layers["facts"], layers["lines"])
    assert mart.columns == features.FEATURE_NAMES
    contract = features.feature_contract(spark)
    assert governance.contract_coverage(contract, mart).count() == 0
    types = governance.contract_violations(contract, mart).filter("rule = 'type'")
    assert types.filter("violations > 0").count() == 0
    rows = {r.claim_id: r for r in mart.collect()}
    assert rows["c2"].line_count_from_detail == 1 and rows["c2"].claim_line_count == 0
    assert rows["c2"].missing_patient_flag == 1 and rows["c2"].patient_claim_count is None
    assert rows["c3"].high_amount_flag == 0 and rows["c3"].multi_line_flag == 1
    assert rows["c3"].line_net_amount_total == 5.0
    assert rows["c4"].claim_amount_log is not None
    assert rows["c1"].claim_amount_per_line is None


def test_entities_take_one_whole_copy_per_id(spark, layers):
    patients = silver.patient_conform(layers["split"]).collect()
    assert len(patients) == 1 and patients[0].birth_date == dt.date(1980, 1, 1)
    assert patients[0].patient_name == '[{"family":"Zoë"}]'
    enc = silver.encounter_conform(layers["split"]).collect()[0]
    assert enc.encounter_start_ts == dt.datetime(2020, 1, 1, 14, 0) and enc.encounter_end_ts is None


def test_corrupt_report_lists_truncated_and_empty_files(layers):
    rows = {r.file_path: r.size_bytes for r in bundles.corrupt_files(layers["files"]).collect()}
    assert set(rows) == {"landing/d3/t.json", "landing/d3/e.json"}
    assert rows["landing/d3/e.json"] == 0
