"""Fraud classifier quality on held-out folds, and the anomaly score's shape."""

from __future__ import annotations

import json
import os
import tempfile

from claimspark.plans import Lakehouse


def test_fraud_model_scores_every_claim_with_cross_validated_auc(spark, data_root):
    lh = Lakehouse(spark, os.path.join(data_root, "sf0.1"))
    model_dir = tempfile.mkdtemp(prefix="run-model-")
    scores = lh.fraud_label_model(model_dir)
    rows = scores.collect()
    assert len(rows) == lh.claim_features.count()
    assert all(0.0 <= r.fraud_score <= 1.0 for r in rows)
    metrics = json.loads(spark.read.text(os.path.join(model_dir, "metrics")).first().value)
    assert metrics["labelled_claims"] == sum(r.labelled for r in rows)
    if metrics["labelled_claims"] >= 100:
        assert metrics["cv_roc_auc"] >= 0.75
    assert os.path.isdir(os.path.join(model_dir, "model"))


def test_anomaly_scores_cover_every_claim(spark, sf001):
    lh = Lakehouse(spark, sf001)
    rows = lh.claim_anomaly_score.collect()
    assert len(rows) == lh.claim_features.count()
    assert all(r.anomaly_score is not None and r.anomaly_score >= 0 for r in rows)
    assert len({r.claim_id for r in rows}) == len(rows)
