"""Scoring jobs on the feature mart: a supervised fraud classifier trained on
investigation outcomes, and an unsupervised anomaly score.

Training data is the small labelled share of claims; scoring runs as a
distributed transform over every claim.  Both use Spark ML on the JVM.
"""

from __future__ import annotations

import json
import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimspark.plans.features import FEATURES
from claimspark.session import materialize

# Mart columns that are not model inputs: identifiers, lineage, free text.
NON_FEATURES = {
    "claim_id",
    "patient_id",
    "provider_id",
    "claim_type",
    "claim_status",
    "claim_total_currency",
    "service_start_date",
    "service_end_date",
    "claim_created_ts",
    "_ingest_ts",
    "_record_source",
}

NUMERIC_FEATURES = [
    name for name, dtype, *_ in FEATURES if name not in NON_FEATURES and dtype in ("DOUBLE", "BIGINT", "INT")
]

# Review outcomes that give a label; any other outcome gives none.
OUTCOME_LABELS = {"confirmed_fraud": 1.0, "not_fraud": 0.0}

FOLDS = 5


def review_labels(reviews: DataFrame) -> DataFrame:
    """Label per claim from its latest review (ties to the larger review id)."""
    latest = reviews.groupBy("claim_id").agg(
        F.max_by("outcome", F.struct("reviewed_ts", "review_id")).alias("outcome")
    )
    label = None
    for outcome, value in OUTCOME_LABELS.items():
        cond = F.col("outcome") == F.lit(outcome)
        label = F.when(cond, F.lit(value)) if label is None else label.when(cond, F.lit(value))
    return latest.select("claim_id", label.alias("label")).filter(F.col("label").isNotNull())


def model_frame(mart: DataFrame) -> DataFrame:
    """Model inputs per claim: numeric features (nulls as 0 plus missing markers),
    the claim type code and status, and the cross-validation fold."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES]
    missing = [
        F.col(c).isNull().cast("double").alias(f"{c}_missing")
        for c in ("claim_total_amount", "line_net_amount_total", "service_duration_days")
    ]
    return mart.select(
        "claim_id",
        *cols,
        *missing,
        F.coalesce(F.get_json_object("claim_type", "$.coding[0].code"), F.lit("?")).alias("type_code"),
        F.coalesce(F.col("claim_status"), F.lit("?")).alias("status_code"),
        F.pmod(F.xxhash64("claim_id"), F.lit(FOLDS)).cast("int").alias("fold"),
    )


def _pipeline(input_cols: list[str], seed: int) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="type_code", outputCol="type_idx", handleInvalid="keep"),
            StringIndexer(inputCol="status_code", outputCol="status_idx", handleInvalid="keep"),
            VectorAssembler(inputCols=input_cols + ["type_idx", "status_idx"], outputCol="features"),
            RandomForestClassifier(
                labelCol="label", featuresCol="features", numTrees=60, maxDepth=6, seed=seed
            ),
        ]
    )


def _score(model, frame: DataFrame) -> DataFrame:
    scored = model.transform(frame)
    return scored.select("claim_id", vector_to_array("probability")[1].alias("fraud_score"))


def fraud_label_model(mart: DataFrame, reviews: DataFrame, model_dir: str, seed: int = 7) -> DataFrame:
    """Fraud score for every mart claim, and whether the claim has a label.

    Labelled claims are scored out of fold: five folds by claim id, each
    scored by a model trained on the other four.  Unlabelled claims are
    scored by the model trained on all labels, which is saved under
    ``model_dir`` with the cross-validated ROC AUC.
    """
    # The model inputs are computed once and stored: training reads the
    # labelled rows many times, and scoring reads every claim once more.
    frame = materialize(model_frame(mart))
    input_cols = [c for c in frame.columns if c not in ("claim_id", "type_code", "status_code", "fold")]
    labelled = materialize(frame.join(review_labels(reviews), "claim_id", "inner"))
    classes = labelled.groupBy("fold", "label").count().collect()
    if any(len({r.label for r in classes if r.fold != k}) < 2 for k in range(FOLDS)):
        # Too few labels of one class to train on: every claim gets the share of confirmed fraud.
        share = sum(r["count"] for r in classes if r.label == 1) / max(sum(r["count"] for r in classes), 1)
        known = labelled.select("claim_id", F.lit(True).alias("_known"))
        return frame.join(known, "claim_id", "left").select(
            "claim_id", F.lit(share).alias("fraud_score"), F.coalesce("_known", F.lit(False)).alias("labelled")
        )

    oof_parts = []
    for k in range(FOLDS):
        train = labelled.filter(F.col("fold") != k)
        model = _pipeline(input_cols, seed).fit(train)
        held = labelled.filter(F.col("fold") == k)
        oof_parts.append(_score(model, held))
    oof = oof_parts[0]
    for part in oof_parts[1:]:
        oof = oof.unionByName(part)

    auc = BinaryClassificationEvaluator(
        labelCol="label", rawPredictionCol="fraud_score", metricName="areaUnderROC"
    ).evaluate(oof.join(labelled.select("claim_id", "label"), "claim_id"))

    final = _pipeline(input_cols, seed).fit(labelled)
    final.write().overwrite().save(os.path.join(model_dir, "model"))
    n_labelled = labelled.count()
    metrics = {"cv_roc_auc": auc, "folds": FOLDS, "labelled_claims": n_labelled}
    spark = mart.sparkSession
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string").write.mode("overwrite").text(
        os.path.join(model_dir, "metrics")
    )

    everyone = _score(final, frame)
    oof_named = oof.withColumnRenamed("fraud_score", "_oof")
    return (
        everyone.join(oof_named, "claim_id", "left")
        .select(
            "claim_id",
            F.coalesce(F.col("_oof"), F.col("fraud_score")).alias("fraud_score"),
            F.col("_oof").isNotNull().alias("labelled"),
        )
    )


# Features of the unsupervised score: how far a claim sits from typical claims.
ANOMALY_FEATURES = [
    "claim_amount_log",
    "claim_to_patient_avg_ratio",
    "claim_to_provider_avg_ratio",
    "claim_amount_per_line",
    "service_duration_days",
    "claim_vs_line_amount_difference",
]


def _deviations(mart: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The stored anomaly features, and per feature a struct of its robust
    z-score, name, value and median.

    A z-score is the distance from the median in units of the scaled median
    absolute deviation.  Where more than half of the claims share the median,
    the mean absolute deviation takes the place of the median one.  Features
    without any spread are left out.
    """
    mart = materialize(mart.select("claim_id", *ANOMALY_FEATURES))
    cols = {c: F.col(c).cast("double") for c in ANOMALY_FEATURES}
    medians = mart.agg(
        *[F.percentile_approx(v, 0.5, 10000).alias(c) for c, v in cols.items()]
    ).first()
    deviations = mart.agg(
        *[
            F.struct(
                (1.4826 * F.percentile_approx(F.abs(v - F.lit(medians[c])), 0.5, 10000)).alias("median"),
                (1.2533 * F.avg(F.abs(v - F.lit(medians[c])))).alias("mean"),
            ).alias(c)
            for c, v in cols.items()
            if medians[c] is not None
        ]
    ).first() if any(m is not None for m in medians) else None
    scores = []
    for c, v in cols.items():
        med = medians[c]
        spread = med is not None and (deviations[c]["median"] or deviations[c]["mean"])
        if not spread:  # all claims are alike, or none has a value
            continue
        z = F.abs(v - F.lit(med)) / F.lit(spread)
        scores.append(F.struct(
            F.coalesce(z, F.lit(0.0)).alias("z"), F.lit(c).alias("feature"), v.alias("value"), F.lit(med).cast("double").alias("typical")
        ))
    return mart, scores


def claim_anomaly_score(mart: DataFrame) -> DataFrame:
    """Unsupervised anomaly score per claim: the largest robust z-score over a
    few amount, ratio and duration features, with the feature that drives it.
    The few input columns are stored once; medians come from one
    approximate-percentile pass and the scores are a per-row projection."""
    mart, scores = _deviations(mart)
    if not scores:
        return mart.select("claim_id", F.lit(0.0).alias("anomaly_score"), F.lit(None).cast("string").alias("top_feature"))
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return mart.select("claim_id", top.alias("t")).select(
        "claim_id", F.col("t.z").alias("anomaly_score"), F.col("t.feature").alias("top_feature")
    )


def claim_score_explanations(mart: DataFrame, features: int = 3) -> DataFrame:
    """The ``features`` that drive each claim's anomaly score most, strongest first.

    One row per claim and feature: its rank, the claim's value, the value of a
    typical claim and how far the two lie apart (``deviation``, a robust
    z-score; that of rank 1 is the claim's anomaly score).  Features in which a
    claim is typical explain nothing and give no row.
    """
    mart, scores = _deviations(mart)
    if not scores:
        return mart.limit(0).select(
            "claim_id", F.lit(0).alias("rank"), F.lit("").alias("feature"),
            *[F.lit(0.0).alias(c) for c in ("value", "typical_value", "deviation")],
        )
    strongest = F.slice(F.sort_array(F.array(*scores), asc=False), 1, features)
    return mart.select("claim_id", F.posexplode(strongest).alias("pos", "s")).filter(F.col("s.z") > 0).select(
        "claim_id", (F.col("pos") + 1).alias("rank"), "s.feature", "s.value",
        F.col("s.typical").alias("typical_value"), F.col("s.z").alias("deviation"),
    )
