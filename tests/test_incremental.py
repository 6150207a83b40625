"""Per-delivery merges end equal to the batch jobs, and reruns change nothing."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from claimspark.plans import Lakehouse
from claimspark.sources.tables import read_input
from claimspark.streaming import incremental, mart_incremental
from claimspark.streaming.claim_store import ClaimStore

KEYS = ["claim_id", "_duplicate_count", "_dedup_status", "_ingest_ts", "_source_file", "_entry_index"]


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_claim_upsert_equals_dedup_and_rerun_is_noop(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    files = read_input(spark, tables, "bundle_files")
    root = tempfile.mkdtemp(prefix="run-upsert-")
    final = incremental.claim_upsert_incremental(spark, files, root)
    expected = Lakehouse(spark, tables).claim_dedup
    assert _sorted(final, KEYS) == _sorted(expected, KEYS)

    store = ClaimStore(spark, root)
    r4 = files.filter(F.col("family") == "fhir_r4")
    first = sorted(r.delivery_id for r in r4.select("delivery_id").distinct().collect())[0]
    assert incremental.merge_claim_delivery(store, r4, first) is False
    assert _sorted(store.current(), KEYS) == _sorted(expected, KEYS)


def test_procedure_upsert_keeps_conform_keys(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    rows = read_input(spark, tables, "procedure_rows")
    final = incremental.procedure_upsert_incremental(spark, rows, tempfile.mkdtemp(prefix="run-proc-"))
    expected = Lakehouse(spark, tables).procedure_conform
    cols = ["procedure_id", "patient_id", "encounter_id", "procedure_date", "procedure_code",
            "dq_missing_patient", "dq_missing_encounter", "_source_file"]
    assert _sorted(final, cols) == _sorted(expected, cols)


def bundle_of_claims(*claims):
    return json.dumps({"resourceType": "Bundle", "entry": [{"resource": {"resourceType": "Claim", **c}} for c in claims]})


def made_deliveries(spark):
    """Claims, made up for the test, that change amount, patient and provider between deliveries, or arrive out of order."""
    who = lambda n: {"reference": f"Patient/00000000-0000-4000-8000-{n:012d}"}
    claim = lambda i, patient, provider, amount, items=1: {
        "id": i, "patient": who(patient), "provider": who(provider), "total": {"value": amount}, "item": [{"net": {"value": 1.5}}] * items,
    }
    deliveries = [
        (3, 10, [claim("a", 1, 7, 100), claim("b", 1, 7, 50, 2), claim("c", 2, 7, 1e30), claim("a", 1, 7, 120)]),
        (4, 20, [claim("a", 1, 7, 10), {"id": "d"}]),  # the patient's largest amount is taken away
        (5, 5, [claim("b", 2, 8, 999)]),  # lands before the version that is stored, so it changes nothing
        (7, 30, [claim("b", 2, 8, 70), claim("c", 2, 8, None)]),  # to another patient and provider
        (9, 40, [claim("a", 3, 8, 70), claim("b", 3, 7, "x", 0)]),
    ]
    rows = [(f"f{d}", "fhir_r4", d, "s", dt.datetime(2024, 1, 1) + dt.timedelta(days=day), bundle_of_claims(*claims)) for d, day, claims in deliveries]
    return spark.createDataFrame(rows, "file_path string, family string, delivery_id long, sender_id string, landed_ts timestamp, content string")


def same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_mart_equals_a_full_build_after_every_delivery(spark, tmp_path):
    files = made_deliveries(spark)
    mart = mart_incremental.FeatureMartIncremental(spark, str(tmp_path / "mart"))
    done = []
    for delivery in mart.stage(files):
        assert mart.apply_staged(delivery) and not mart.apply_staged(delivery)
        done.append(delivery)
        target = tmp_path / f"until-{delivery}"
        files.filter(F.col("delivery_id") <= delivery).write.parquet(str(target / "bundle_files.parquet"))
        assert same(mart.current(), Lakehouse(spark, str(target)).claim_features), delivery
    for delivery in done:
        assert same(mart.current(as_of=delivery), Lakehouse(spark, str(tmp_path / f"until-{delivery}")).claim_features), delivery


def test_incremental_mart_equals_full_build(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    files = read_input(spark, tables, "bundle_files")
    inc = mart_incremental.feature_mart_incremental(spark, files, tempfile.mkdtemp(prefix="run-mart-"))
    full = Lakehouse(spark, tables).claim_features
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0


def test_waiting_deliveries_are_applied_in_one_pass(spark, tmp_path):
    files = made_deliveries(spark)
    one_by_one = mart_incremental.FeatureMartIncremental(spark, str(tmp_path / "one-by-one"))
    together = mart_incremental.FeatureMartIncremental(spark, str(tmp_path / "together"))
    deliveries = one_by_one.stage(files)
    for delivery in deliveries:
        one_by_one.apply_staged(delivery)
    together.stage(files)
    together.apply_staged(deliveries[0])
    assert together.apply_in_order(deliveries) == len(deliveries) - 1 and together.apply_in_order(deliveries) == 0
    for delivery in deliveries:
        assert same(together.current(as_of=delivery), one_by_one.current(as_of=delivery)), delivery


def test_a_file_listed_in_two_deliveries_counts_once(spark, tmp_path):
    files = made_deliveries(spark)
    again = files.filter("delivery_id = 3").withColumn("delivery_id", F.lit(9).cast("long"))
    final = incremental.claim_upsert_incremental(spark, files.unionByName(again), str(tmp_path / "upsert"))
    files.write.parquet(str(tmp_path / "bundle_files.parquet"))
    assert _sorted(final, KEYS) == _sorted(Lakehouse(spark, str(tmp_path)).claim_dedup, KEYS)
