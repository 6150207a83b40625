"""Landing archives, CSV members, C-CDA lines and procedure rows on built inputs."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import zipfile

from claimspark.plans import analytics, silver
from claimspark.sources import extracts, landing


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("csv/", b"")
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


ARCHIVE_SCHEMA = "archive_path string, family string, fetched_ts timestamp, content binary"


def test_unzip_lists_members_and_reports_damaged_archives(spark):
    # Made-up extract rows; the second archive is cut short on purpose.
    good = _zip({"csv/patients.csv": b"Id,NAME\n1,Ann\n", "csv/conditions.csv": b"PATIENT,CODE\n1,007\n"})
    rows = [
        ("landing/archives/a.zip", "csv", dt.datetime(2021, 1, 1), good),
        ("landing/archives/b.zip", "csv", dt.datetime(2021, 1, 2), good[: len(good) // 3]),
    ]
    expanded = landing.expand_archives(spark.createDataFrame(rows, ARCHIVE_SCHEMA))
    members = {(r.archive_path, r.member): r for r in landing.landing_members(expanded).collect()}
    assert set(members) == {("landing/archives/a.zip", "csv/patients.csv"),
                            ("landing/archives/a.zip", "csv/conditions.csv")}
    assert bytes(members[("landing/archives/a.zip", "csv/patients.csv")].content) == b"Id,NAME\n1,Ann\n"
    assert members[("landing/archives/a.zip", "csv/patients.csv")].size == 14
    failures = landing.landing_failures(expanded).collect()
    assert [f.archive_path for f in failures] == ["landing/archives/b.zip"]


def test_csv_members_keep_text_quotes_and_empty_fields(spark):
    # Made-up rows with a quoted comma, a quoted line break, an empty field and a repeat.
    text = 'Id,NAME,CODE\r\n1,"Smith, Ann",007\r\n2,"two\nlines",\r\n2,"two\nlines",\r\n'
    rows = [("landing/archives/a.zip", "csv", dt.datetime(2021, 1, 1),
             _zip({"csv/patients.csv": text.encode("utf-8")}))]
    expanded = landing.expand_archives(spark.createDataFrame(rows, ARCHIVE_SCHEMA))
    out = landing.bronze_csv_member(expanded, "csv/patients.csv").orderBy("Id").collect()
    assert [(r.Id, r.NAME, r.CODE) for r in out] == [
        ("1", "Smith, Ann", "007"), ("2", "two\nlines", None), ("2", "two\nlines", None)]
    assert out[0]._source_file == "landing/archives/a.zip/csv/patients.csv"
    assert out[0]._record_source == "SOURCE_CSV" and out[0]._ingest_ts == dt.datetime(2021, 1, 1)


def test_ccda_lines_split_on_every_terminator(spark):
    docs = [
        ("d1.xml", dt.datetime(2021, 1, 1), "<a>\r\n  <b/>\n\n</a>\n"),
        ("d2.xml", dt.datetime(2021, 1, 1), "one\rtwo"),
        ("d3.xml", dt.datetime(2021, 1, 1), ""),
    ]
    df = spark.createDataFrame(docs, "file_path string, landed_ts timestamp, content string")
    got = sorted((r._source_file, r.line_number, r.value) for r in landing.bronze_ccda(df).collect())
    assert got == [
        ("d1.xml", 1, "<a>"), ("d1.xml", 2, "  <b/>"), ("d1.xml", 3, ""), ("d1.xml", 4, "</a>"),
        ("d2.xml", 1, "one"), ("d2.xml", 2, "two"),
    ]


PROCEDURE_SCHEMA = (
    "source_file string, DATE string, PATIENT string, ENCOUNTER string, CODE string, "
    "DESCRIPTION string, BASE_COST string, REASONCODE string, REASONDESCRIPTION string"
)


def _procedure_rows(spark):
    # Made-up procedure rows: a repeat, a later copy with another cost, bad dates and costs.
    rows = [
        ("f1.csv", "2021-03-01T10:00:00Z", "p1", "e1", "007", "Scan, full", "12.50", None, None),
        ("f1.csv", "2021-03-01T10:00:00Z", "p1", "e1", "007", "Scan, full", "12.50", None, None),
        ("f2.csv", "2021-03-01T10:00:00Z", "p1", "e1", "007", "Scan, full", "99.00", "r", "why"),
        ("f2.csv", "2021-03-02", "   ", None, "007", "Scan, full", "N/A", None, None),
        ("f2.csv", "not recorded", "p2", "e2", "08", "Other", "12,50", None, None),
        ("f2.csv", "2021-03-03T00:00:00Z", "p2", "e3", "08", "Other", "-5.00", None, None),
    ]
    return spark.createDataFrame(rows, PROCEDURE_SCHEMA)


def test_procedures_keep_codes_and_earliest_copy(spark):
    conformed = silver.procedure_conform(extracts.bronze_csv_procedures(_procedure_rows(spark)))
    rows = conformed.collect()
    assert len(rows) == 4
    scan = [r for r in rows if r.patient_id == "p1"][0]
    expected_key = hashlib.sha256("p1||e1||2021-03-01 10:00:00||007||Scan, full".encode()).hexdigest()
    assert scan.procedure_id == expected_key and scan.base_cost == 12.5 and scan._source_file == "f1.csv"
    blank = [r for r in rows if r.patient_id == "   "][0]
    assert (blank.dq_missing_patient, blank.dq_missing_encounter) == (1, 1)
    assert blank.procedure_date == dt.datetime(2021, 3, 2) and blank.base_cost is None
    assert {r.procedure_code for r in rows} == {"007", "08"}


def test_procedure_quality_per_file(spark):
    typed = silver.typed_procedures(extracts.bronze_csv_procedures(_procedure_rows(spark)))
    got = {r.source_file: r for r in analytics.procedure_data_quality(typed).collect()}
    assert (got["f1.csv"].raw_rows, got["f1.csv"].distinct_keys) == (2, 1)
    f2 = got["f2.csv"]
    assert (f2.raw_rows, f2.missing_patient, f2.missing_encounter) == (4, 1, 1)
    assert (f2.bad_date, f2.bad_cost, f2.negative_cost) == (1, 2, 1)


def test_rerunning_one_family_replaces_only_its_members(spark):
    import os
    import tempfile

    root = tempfile.mkdtemp(prefix="run-landing-")
    # Made-up archives of two families.
    first = [
        ("landing/archives/a.zip", "csv", dt.datetime(2021, 1, 1), _zip({"csv/patients.csv": b"Id\n1\n"})),
        ("landing/archives/c.zip", "ccda", dt.datetime(2021, 1, 1), _zip({"ccda/doc.xml": b"<a/>\n"})),
    ]
    landing.write_landing(landing.expand_archives(spark.createDataFrame(first, ARCHIVE_SCHEMA)), root)
    rerun = [("landing/archives/b.zip", "csv", dt.datetime(2021, 2, 1), _zip({"csv/payers.csv": b"Id\n9\n"}))]
    landing.write_landing(landing.expand_archives(spark.createDataFrame(rerun, ARCHIVE_SCHEMA)), root)
    stored = {(r.family, r.archive_path, r.member) for r in spark.read.parquet(root).collect()}
    assert stored == {
        ("csv", "landing/archives/b.zip", "csv/payers.csv"),
        ("ccda", "landing/archives/c.zip", "ccda/doc.xml"),
    }
    assert os.path.isdir(os.path.join(root, "_failures"))
