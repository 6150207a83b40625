"""Column expressions checked against plain Python on small built rows."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from claimspark.functions import (
    exact_avg,
    exact_sum,
    first_uuid,
    hash_key,
    hash_key_filled,
    is_blank,
    is_plain_decimal,
    parse_instant,
    to_amount,
    utc_text,
    written_date,
)
from claimspark.plans.analytics import patient_prior_claim_features
from claimspark.plans.gold import dim_date
from claimspark.streaming.bundle_stream import claim_intake_daily


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def test_hash_keys_skip_or_fill_nulls(spark):
    df = spark.createDataFrame([("a", None, 3), (None, None, None), ("é", "b", 0)], "x string, y string, z int")
    rows = df.select(hash_key("x", "y", "z").alias("h"), hash_key_filled("x", "y", "z").alias("f")).collect()
    assert rows[0].h == _sha("a||3") and rows[0].f == _sha("a||||3")
    assert rows[1].h == _sha("") and rows[1].f == _sha("||||")
    assert rows[2].h == _sha("é||b||0") and rows[2].f == _sha("é||b||0")


def test_blank_is_null_or_spaces_only(spark):
    df = spark.createDataFrame([(None,), ("",), ("   ",), ("\t",), (" a ",)], "v string")
    assert [r.b for r in df.select(is_blank("v").alias("b")).collect()] == [True, True, True, False, False]


def test_first_uuid_prefers_display_and_keeps_case(spark):
    rows = [
        ("Dr. X", "urn:uuid:5418912b-0000-4319-be7e-00000000006a"),
        ("see 9AF23105-0000-4191-B2EB-000000000008", "urn:uuid:5418912b-0000-4319-be7e-00000000006a"),
        ("Kana", "Patient/37571"),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "d string, r string")
    got = [r.u for r in df.select(first_uuid(F.col("d"), F.col("r")).alias("u")).collect()]
    assert got == [
        "5418912b-0000-4319-be7e-00000000006a",
        "9AF23105-0000-4191-B2EB-000000000008",
        None,
        None,
    ]


def test_instants_apply_offsets_whatever_the_session_zone(spark):
    texts = ["2019-01-09T03:48:17-08:00", "2019-01-09T03:48:17Z", "2021-10-30", "2019-01-09T03:48:17", "junk", None]
    expected = [
        dt.datetime(2019, 1, 9, 11, 48, 17),
        dt.datetime(2019, 1, 9, 3, 48, 17),
        dt.datetime(2021, 10, 30, 0, 0, 0),
        dt.datetime(2019, 1, 9, 3, 48, 17),
        None,
        None,
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r.u for r in df.select(utc_text(parse_instant("t")).alias("u")).collect()]
            want = [e.strftime("%Y-%m-%d %H:%M:%S") if e else None for e in expected]
            assert got == want, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_written_dates_ignore_time_and_offset(spark):
    df = spark.createDataFrame(
        [("2019-03-01T23:30:00-05:00",), ("1980",), ("2019-02-30",), ("junk",), (None,)], "t string"
    )
    got = [r.d for r in df.select(written_date("t").alias("d")).collect()]
    assert got == [dt.date(2019, 3, 1), dt.date(1980, 1, 1), None, None, None]


def test_amount_text_and_plain_decimals(spark):
    df = spark.createDataFrame([("64.95",), ('12',), ("x",), ("12,50",), ("",), ("-5.00",), (None,)], "t string")
    rows = df.select(to_amount("t").alias("a"), is_plain_decimal("t").alias("p")).collect()
    assert [r.a for r in rows] == [64.95, 12.0, None, None, None, -5.0, None]
    assert [r.p for r in rows] == [True, True, False, False, False, True, False]


def test_exact_sums_do_not_depend_on_partitioning(spark):
    values = [0.1, 0.2, 0.3, 1e6 + 0.07, None, 19.99, 0.01] * 50
    df = spark.createDataFrame([(v,) for v in values], "v double")
    expected_sum = sum(round(v * 100) for v in values if v is not None) / 100
    for parts in (1, 3, 7):
        row = df.repartition(parts).agg(exact_sum("v").alias("s"), exact_avg("v").alias("m")).first()
        assert row.s == expected_sum
        assert abs(row.m - expected_sum / sum(v is not None for v in values)) < 1e-9
    empty = df.filter("v is null").agg(exact_sum("v").alias("s"), exact_avg("v").alias("m")).first()
    assert empty.s is None and empty.m is None


def test_only_iso_text_is_a_date(spark):
    texts = ["2019-03-01", "2019-03", "2019", " 2019-03-01 ", "2019-03-01T23:30:00-05:00", "2019031", "2019-03-01Tjunk", "2019-02-30", "junk", "", None]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", written_date("t").alias("d"))
    dates = [str(r.d) if r.d else None for r in found.orderBy("i").collect()]
    assert dates == ["2019-03-01", "2019-03-01", "2019-01-01", "2019-03-01", "2019-03-01", None, None, None, None, None, None]


def test_calendar_names_ignore_the_session_zone(spark):
    facts = spark.sql("SELECT DATE'2011-12-30' AS service_start_date, DATE'2012-01-01' AS service_end_date")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Apia")  # a zone that skipped 30 December 2011
        days = {str(r.calendar_date): (r.day_name, r.month_name) for r in dim_date(facts).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert days == {"2011-12-30": ("Friday", "December"), "2011-12-31": ("Saturday", "December"), "2012-01-01": ("Sunday", "January")}


def test_amounts_beyond_the_decimal_type_count(spark):
    """A mean over earlier claims and a daily total that hold an amount of 1e30."""
    rows = [("a", 1e30, 1), ("b", 2.0, 2), ("c", None, 3), ("d", 1.0, 26), ("e", 5.0, 30)]
    facts = spark.createDataFrame(rows, "claim_id string, claim_total_amount double, hour int").selectExpr(
        "claim_id", "'p' AS patient_id", "claim_total_amount",
        "timestamp_seconds(3600 * hour) AS claim_created_ts", "timestamp_seconds(0) AS _ingest_ts",
    )
    prior = {r.claim_id: r.prior_avg_amount for r in patient_prior_claim_features(facts).collect()}
    assert prior == {"a": None, "b": 1e30, "c": 5e29, "d": 5e29, "e": pytest.approx(1e30 / 3)}
    assert {str(r.created_date): r.total_amount for r in claim_intake_daily(facts).collect()} == {"1970-01-01": 1e30, "1970-01-02": 6.0}
