"""Literal expected values for small built inputs, in two time zones."""

from __future__ import annotations

import io
import random
import zipfile

import pytest
from pyspark.sql import functions as F

from claimspark.functions import exact_avg, exact_sum, to_amount
from claimspark.functions.temporal import parse_instant, utc_date, utc_text
from claimspark.operators.graph import bipartite_components
from claimspark.plans import models, silver
from claimspark.sources import bundles, landing
from claimspark.streaming import mart_incremental
from claimspark.streaming.mart_incremental import FeatureMartIncremental


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_instants_do_not_depend_on_the_zone(spark, zone):
    texts = {
        "2019-03-10T02:30:00Z": "2019-03-10 02:30:00", "2019-03-10": "2019-03-10 00:00:00", "2019-11-03T01:30:00-05:00": "2019-11-03 06:30:00",
        "1969-12-31T23:59:59.5Z": "1969-12-31 23:59:59", "12:30:00": None, "2019": None, "2019-3-1": None, "junk": None, "": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("ts", parse_instant("t"))
    found = {r.t: (r.text, r.day) for r in rows.select("t", utc_text("ts").alias("text"), utc_date("ts").cast("string").alias("day")).collect()}
    assert found == {t: (v, v and v[:10]) for t, v in texts.items()}


def test_amounts_keep_all_their_digits(spark):
    texts = ["0.00004", "0.00004", "12d", "NaN", "Infinity", "x", None]
    amounts = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("a", to_amount("t"))
    assert amounts.agg(exact_sum("a"), exact_avg("a"), F.count("a")).first()[:] == (0.00008, 0.00004, 2)
    large = spark.createDataFrame([(1e30,), (2.0,)], "a double")
    assert large.agg(exact_sum("a"), exact_avg("a")).first()[:] == (1e30, 5e29)


def test_only_one_whole_json_object_is_a_bundle(spark):
    good = '{"resourceType": "Bundle", "entry": [{"resource": {"id": "a"}}]}'
    bad = [good + good, good + " xyz", f"[{good}]", good[:-3], "", "null", f"{good},{good}", "7"]
    rows = [(f"f{i}", "fhir_r4", None, None, c) for i, c in enumerate([good, f" {good}\n", *bad])]
    files = spark.createDataFrame(rows, "file_path string, family string, sender_id string, landed_ts timestamp, content string")
    assert {r.file_path for r in bundles.corrupt_files(files).collect()} == {f"f{i}" for i in range(2, 2 + len(bad))}
    assert {r._source_file: r.entry_count for r in bundles.bronze_bundles(files).filter("_corrupt_record is null").collect()} == {"f0": 1, "f1": 1}


def test_deduplication_of_its_own_result_changes_nothing(spark):
    columns = "claim_id string, claim_payload string, _entry_index int, _ingest_ts timestamp, _record_source string, _source_file string"
    rows = spark.createDataFrame([("a", "1", 0, None, "s", "f1"), ("a", "2", 0, None, "s", "f2"), ("b", "3", 1, None, "s", "f1")], columns)
    once = silver.claim_dedup(rows)
    again = silver.claim_dedup(once)
    assert again.columns == once.columns
    assert sorted(again.drop("_dedup_ts").collect()) == sorted(once.drop("_dedup_ts").collect())
    assert {r.claim_id: (r.claim_payload, r._duplicate_count) for r in once.collect()} == {"a": ("2", 2), "b": ("3", 1)}


def test_a_long_chain_is_one_component(spark):
    names = list(range(1, 400))
    random.Random(0).shuffle(names)
    chain = [*names, 0]  # the smallest id stands at the end
    edges = [(p, i + side) for i, p in enumerate(chain) for side in (0, 1)] + [(1000, 9999)]
    labels, _ = bipartite_components(spark.createDataFrame(edges, "provider long, patient long"), "provider", "patient")
    assert {r.provider: r.label for r in labels.collect()} == {p: 0 for p in chain} | {1000: 1000}


def archive(members: dict[str, bytes], damage: bytes = b"") -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as zf:
        for name, content in members.items():
            zf.writestr(name, content)
    return out.getvalue().replace(damage, damage[::-1]) if damage else out.getvalue()


def test_damaged_members_are_listed_and_long_headers_read(spark):
    header = ",".join(f"spälte{i:05d}" for i in range(9000))  # above 64 KiB, with accented letters
    rows = [
        ("csv", "a.zip", None, archive({"m.csv": f"{header}\n1,2\n".encode(), "bad.csv": b"made-up"}, b"made-up")),
        ("csv", "b.zip", None, b"not a zip"), ("csv", "c.zip", None, b""),
    ]
    expanded = landing.expand_archives(spark.createDataFrame(rows, "family string, archive_path string, fetched_ts timestamp, content binary"))
    failures = {(r.archive_path, r.member) for r in landing.landing_failures(expanded).collect() if r.reason.strip()}
    assert failures == {("a.zip", "bad.csv"), ("b.zip", None), ("c.zip", None)}
    assert landing.member_header(expanded, "m.csv") == header.split(",")


def test_a_stopped_delivery_is_redone(spark, data_root, tmp_path, monkeypatch):
    files = spark.read.parquet(f"{data_root}/sf0.001/bundle_files.parquet").filter("family = 'fhir_r4'")
    delivery = files.agg(F.min("delivery_id")).first()[0]
    whole = FeatureMartIncremental(spark, str(tmp_path / "whole"))
    assert whole.apply(files, delivery) and not whole.apply(files, delivery)
    write = mart_incremental.write_layer
    for table in ("changes", "statistics", "log"):
        stopped = FeatureMartIncremental(spark, str(tmp_path / table))

        def stop_at(df, path, layer):
            if path.endswith(table):
                raise RuntimeError("stopped")
            write(df, path, layer)

        with monkeypatch.context() as patch:
            patch.setattr(mart_incremental, "write_layer", stop_at)
            if table == "log":
                patch.setattr(stopped.log, "record", lambda _: stop_at(None, table, 0))
            with pytest.raises(RuntimeError):
                stopped.apply(files, delivery)
        assert stopped.apply(files, delivery)
        assert stopped.current().exceptAll(whole.current()).count() == 0 == whole.current().exceptAll(stopped.current()).count()


def test_a_feature_that_most_claims_share_still_counts(spark):
    rows = [(str(i), *[float(i % 7)] * 5, 500.0 if i == 3 else 0.0) for i in range(100)]
    mart = spark.createDataFrame(rows, ", ".join(["claim_id string", *(f"{c} double" for c in models.ANOMALY_FEATURES)]))
    top = models.claim_anomaly_score(mart).orderBy(F.desc("anomaly_score")).first()
    assert (top.claim_id, top.top_feature) == ("3", "claim_vs_line_amount_difference")
    assert models.claim_anomaly_score(mart.filter("false")).count() == 0


def test_fraud_scores_without_enough_labels(spark, data_root, tmp_path):
    from claimspark.plans import Lakehouse

    mart = Lakehouse(spark, f"{data_root}/sf0.001").claim_features
    reviews = spark.read.parquet(f"{data_root}/sf0.001/claim_reviews.parquet")
    for some, score in ((reviews.filter("false"), 0.0), (reviews.filter("outcome = 'not_fraud'"), 0.0)):
        found = models.fraud_label_model(mart, some, str(tmp_path)).collect()
        assert len(found) == mart.count() and {r.fraud_score for r in found} == {score}
