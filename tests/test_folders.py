"""Loose landed files become the same tables as delivered rows; all files here are made up for the tests."""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from claimspark import jobs
from claimspark.schemas import PAYER_COLUMNS, PROCEDURE_COLUMNS
from claimspark.sources import bundles


@pytest.fixture
def small_scan_tasks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_files_listed_twice_count_once_without_shuffling_their_text(spark, tmp_path, small_scan_tasks):
    rows = [("a", "fhir_r4", "x"), ("b", "fhir_r4", "y"), ("a", "fhir_r4", "x"), (None, "fhir_r4", "z"), (None, "fhir_r4", "z")]
    rows += [(f"other{i}", "fhir_stu3", "v") for i in range(90)]  # enough files for more scan tasks than cores
    built = spark.createDataFrame(rows, "file_path string, family string, content string")
    built.repartition(12).write.parquet(str(tmp_path / "files"))
    stored = spark.read.parquet(str(tmp_path / "files"))
    expected = [(None, "z"), ("a", "x"), ("b", "y")]
    for files in (built, stored):
        found = bundles.landed_files(files, "fhir_r4").select("file_path", "content").collect()
        assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    plan = bundles.landed_files(stored)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_files_in_one_storage_block_per_core_are_read_in_place(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    rows = [(f"f{i % 390}", "fhir_r4", os.urandom(15_000).hex()) for i in range(400)]
    spark.createDataFrame(rows, "file_path string, family string, content string").repartition(cores).write.parquet(str(tmp_path / "files"))
    files = bundles.landed_files(spark.read.parquet(str(tmp_path / "files")), "fhir_r4")
    assert "hashpartitioning" not in files._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.file_path for r in files.select("file_path").collect()) == sorted({path for path, *_ in rows})


def test_text_of_a_small_table_is_spread_over_the_cores(spark, tmp_path):
    rows = [(f"f{i}", "fhir_r4", os.urandom(15_000).hex()) for i in range(400)]
    spark.createDataFrame(rows, "file_path string, family string, content string").coalesce(1).write.parquet(str(tmp_path / "files"))
    stored = spark.read.parquet(str(tmp_path / "files"))
    assert stored.select("family", F.spark_partition_id()).distinct().count() == 1
    spread = bundles.landed_files(stored).select(F.spark_partition_id().alias("task"), F.length("content")).collect()
    assert len({r.task for r in spread}) >= spark.sparkContext.defaultParallelism


def test_unpacking_again_replaces_the_earlier_output(spark, tmp_path):
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zf:
        zf.writestr("csv/patients.csv", "Id\n1\n")
    schema = "archive_path string, family string, fetched_ts timestamp, content binary"
    target = str(tmp_path / "landing_archives.parquet")
    for path in ("old.zip", "new.zip"):
        spark.createDataFrame([(path, "csv", None, archive.getvalue())], schema).write.mode("overwrite").parquet(target)
        for _ in range(2):
            assert [(r.archive_path, r.member) for r in jobs.landing_unzip(spark, str(tmp_path)).collect()] == [(path, "csv/patients.csv")]
