"""The mart at earlier deliveries against marts built from only the files that had come by then."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bundles_for_tests import BUNDLE_SCHEMA, DOC, ORG, P1, P2, bundle, claim, item, ts
from claimspark.plans import Lakehouse, history
from claimspark.plans.features import FEATURE_NAMES


def made_up_deliveries():
    """Claims that change patient, provider and amount, a late older version, and one amount too large for a decimal."""
    files = [
        (1, 5, [claim("a", total=10.0, items=[item(1, 4.0), item(2, 6.0)]), claim("b", patient=P2, total=20.5), claim("", total=1.0)]),
        (2, 6, [claim("a", total=30.0, patient=P2, items=[item(1, 30.0)]), claim("c", total=None, provider=DOC)]),
        (3, 2, [claim("a", total=99.0), claim("b", total=99.0), claim("d", patient="Patient/1", total=1e30)]),
        (4, 8, [claim("b", patient=P1, provider=DOC, total=-5.0), claim("", total=2.0, provider="none"), claim("d", total=3.0)]),
    ]
    return [(f"landing/{d}.json", "fhir_r4", d, ORG, ts(day), bundle(claims)) for d, day, claims in files]


def as_text(df):
    """Rows as text, amounts to 9 digits."""
    show = lambda v: f"{v:.9g}" if isinstance(v, float) else str(v)
    return sorted(tuple(show(r[c]) for c in ["delivery_id", *FEATURE_NAMES]) for r in df.collect())


def test_every_claim_at_every_delivery(spark, tmp_path):
    files = spark.createDataFrame(made_up_deliveries(), BUNDLE_SCHEMA)
    files.unionByName(files.limit(1)).write.parquet(str(tmp_path / "all" / "bundle_files.parquet"))
    lake = Lakehouse(spark, str(tmp_path / "all"))
    wanted = spark.createDataFrame([(c, d) for c in ("a", "b", "c", "d", "", "unknown", None) for d in range(6)], "claim_id string, delivery_id long")
    found = history.mart_at_deliveries(lake.claims_passing, lake.bundle_files, wanted)
    expected = []
    for delivery in range(1, 6):
        folder = tmp_path / str(delivery)
        files.filter(F.col("delivery_id") <= delivery).write.parquet(str(folder / "bundle_files.parquet"))
        expected += as_text(Lakehouse(spark, str(folder)).claim_features.withColumn("delivery_id", F.lit(delivery)))
    assert as_text(found) == sorted(expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reviews_at_one_delivery(spark, data_root, tmp_path, folder):
    lake = Lakehouse(spark, os.path.join(data_root, folder))
    found = lake.review_training_set.cache()
    assert found.count() == found.select("review_id").distinct().count() > 0
    delivery = found.groupBy("delivery_id").count().orderBy(F.desc("count"), "delivery_id").first().delivery_id
    lake.bundle_files.filter(F.col("delivery_id") <= delivery).write.parquet(str(tmp_path / "bundle_files.parquet"))
    then = Lakehouse(spark, str(tmp_path)).claim_features.withColumn("delivery_id", F.lit(delivery))
    rows = found.filter(F.col("delivery_id") == delivery)
    assert as_text(rows.drop("review_id", "outcome").distinct()) == as_text(then.join(rows, "claim_id", "left_semi"))
