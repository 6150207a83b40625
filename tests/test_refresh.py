"""The full refresh publishes every layer, the view and governance tables,
and a second run on the same input changes nothing but run-time columns."""

from __future__ import annotations

import os
import tempfile

from claimspark.plans import publish

RUN_TIME_COLUMNS = {"_dedup_ts", "_audit_ts", "_quarantine_ts", "run_ts", "_ingest_ts"}


def _snapshot(spark, tables):
    snap = {}
    for layer, name in tables:
        df = spark.table(f"{layer}.{name}")
        cols = sorted(c for c in df.columns if c not in RUN_TIME_COLUMNS
                      and not (layer == "bronze" and name.startswith("bronze_csv_p")))
        snap[(layer, name)] = sorted(map(str, df.select(*cols).collect()))
    return snap


def test_refresh_publishes_all_layers_and_is_idempotent(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="run-refresh-")
    first = {(r.layer, r.table_name): r.row_count for r in publish.refresh(spark, tables_dir, root).collect()}
    assert {layer for layer, _ in first} == set(publish.LAYERS)
    assert len(first) == 47  # 11 bronze, 12 silver, 15 gold, 5 reporting, 4 governance
    span = spark.table("gold.fact_claim").selectExpr(
        "datediff(max(greatest(service_start_date, service_end_date)), min(least(service_start_date, service_end_date))) + 1 AS days"
    ).first()
    assert first[("gold", "dim_date")] == span.days
    assert first[("gold", "dim_source")] == 5 and first[("governance", "data_dictionary")] == 9
    assert first[("governance", "ai_feature_contract")] == 39
    assert first[("reporting", "ai_claim_features")] == first[("gold", "mv_ai_claim_features")]
    assert first[("gold", "fact_claim")] == first[("silver", "silver_claim_dedup")]
    checks = spark.table("governance.governance_checks").collect()
    assert len(checks) == 8
    comment = spark.sql("SHOW TBLPROPERTIES gold.fact_claim ('comment')").first()
    assert comment is not None and "claim" in comment.value.lower()

    before = _snapshot(spark, first)
    second = {(r.layer, r.table_name): r.row_count for r in publish.refresh(spark, tables_dir, root).collect()}
    assert second == first
    assert _snapshot(spark, first) == before


def test_feature_view_follows_the_mart_without_being_recreated(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="run-view-")
    publish.ensure_layers(spark, root)
    first = spark.createDataFrame([("c1", 1.0)], "claim_id string, claim_total_amount double")
    publish.publish_table(first, "gold", "view_probe_mart", "probe mart")
    view = publish.publish_feature_view(spark, "gold.view_probe_mart")
    assert [tuple(r) for r in view.collect()] == [("c1", 1.0)]
    second = spark.createDataFrame([("c2", 2.0), ("c3", 3.0)], "claim_id string, claim_total_amount double")
    publish.publish_table(second, "gold", "view_probe_mart", "probe mart")
    again = spark.table("reporting.ai_claim_features")
    assert sorted(tuple(r) for r in again.collect()) == [("c2", 2.0), ("c3", 3.0)]


def test_published_keys_are_stored_in_little_more_than_their_bits(spark, tmp_path):
    publish.ensure_layers(spark, str(tmp_path), "packed_")
    keys = spark.range(20_000).selectExpr("sha2(CAST(id AS STRING), 256) AS key").coalesce(1)
    stored = publish.publish_table(keys, "packed_gold", "hashed_keys", "made for the test")
    written = sum(f.stat().st_size for f in (tmp_path / "packed_gold" / "hashed_keys").glob("*.parquet"))
    assert stored.count() == 20_000 and 0 < written < 20_000 * 32 * 1.25


def test_release_is_held_back_by_a_critical_failure(spark, data_root, monkeypatch):
    tables_dir = os.path.join(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="run-release-")

    def candidate(claims, passed):
        """Stands in for a full refresh: a mart of ``claims`` rows and two checks."""
        def refresh(session, tables, where, run_ts, prefix):
            publish.ensure_layers(session, where, prefix)
            publish.publish_table(session.range(claims).selectExpr("id AS claim_id"), f"{prefix}gold", publish.FEATURE_MART, "mart")
            checks = session.createDataFrame(
                [("A", "critical", 0, passed), ("B", "high", 3, False)], "check_id string, severity string, observed bigint, passed boolean"
            )
            publish.publish_table(checks, f"{prefix}governance", "governance_checks", "checks")
        monkeypatch.setattr(publish, "refresh", refresh)
        rows = publish.gated_release(spark, tables_dir, root, "next_", "now_").collect()
        return {(r.released, r.live_claims) for r in rows}

    assert candidate(4, passed=False) == {(False, None)}
    assert candidate(5, passed=True) == {(True, 5)}
    assert candidate(6, passed=False) == {(False, 5)}
    assert candidate(7, passed=True) == {(True, 7)}
    assert spark.table("now_reporting.ai_claim_features").count() == 7


def test_readers_see_old_or_new_tables_during_a_release(spark, monkeypatch):
    """A query over two tables, run after each step of a release, never mixes two releases."""
    root = tempfile.mkdtemp(prefix="run-switch-")
    both = f"SELECT m.release, f.release, m.* FROM swap_gold.{publish.FEATURE_MART} m CROSS JOIN swap_gold.fact_claim f"
    seen = []
    written = publish.publish_table

    def watched(df, layer, name, *rest, **more):
        stored = written(df, layer, name, *rest, **more)
        if layer == "swap_gold" and seen:
            seen.append(tuple(spark.sql(both).first())[:2])
        return stored

    monkeypatch.setattr(publish, "publish_table", watched)
    for number in range(1, 5):
        publish.ensure_layers(spark, root, "draft_")
        for name in (publish.FEATURE_MART, "fact_claim"):
            extra = ["'x' AS added"] if number == 3 else []
            written(spark.range(1).selectExpr(f"{number} AS release", *extra), "draft_gold", name, "made for the test")
        publish.release(spark, root, "draft_", "swap_")
        seen.append(tuple(spark.sql(both).first())[:2])
    assert all(mart == fact for mart, fact in seen)
    assert sorted(set(seen)) == [(n, n) for n in range(1, 5)] and seen == sorted(seen)
    assert spark.table("swap_reporting.ai_claim_features").columns == ["release"]
