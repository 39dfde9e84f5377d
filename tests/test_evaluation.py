"""Evaluation jobs against DuckDB, a hand-worked example and Spark's own evaluators."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from conftest import assert_same, duck
from tidings.operators import evaluation as ev
from tidings.operators import predictions
from tidings.operators.curves import cumulative_counts
from tidings.plans import evaluation as plans

CASES = [
    ("accuracy", plans.accuracy, plans.ACCURACY_SQL),
    ("confusion_matrix", plans.confusion_matrix, plans.CONFUSION_MATRIX_SQL),
    ("binary_roc_auc", plans.binary_roc_auc, plans.BINARY_ROC_AUC_SQL),
    ("binary_pr_auc", plans.binary_pr_auc, plans.BINARY_PR_AUC_SQL),
    ("class_roc_curve", plans.class_roc_curve, plans.CLASS_ROC_CURVE_SQL),
    ("class_roc_auc", plans.class_roc_auc, plans.CLASS_ROC_AUC_SQL),
    ("class_pr_curve", plans.class_pr_curve, plans.CLASS_PR_CURVE_SQL),
    ("class_pr_auc", plans.class_pr_auc, plans.CLASS_PR_AUC_SQL),
    ("one_vs_rest", plans.one_vs_rest, plans.ONE_VS_REST_SQL),
    ("sort_by_prediction", plans.sort_by_prediction, plans.SORT_BY_PREDICTION_SQL),
    ("distinct_labels", plans.distinct_labels, plans.DISTINCT_LABELS_SQL),
    ("prediction_counts", plans.prediction_counts, plans.PREDICTION_COUNTS_SQL),
    ("prediction_share", plans.prediction_share, plans.PREDICTION_SHARE_SQL),
    ("sentiment_names", plans.sentiment_names, plans.SENTIMENT_NAMES_SQL),
    ("evaluate_by_model_version", plans.evaluate_by_model_version, plans.EVALUATE_BY_MODEL_VERSION_SQL),
    ("class_probability_roc_auc", plans.class_probability_roc_auc, plans.CLASS_PROBABILITY_ROC_AUC_SQL),
    ("class_probability_pr_auc", plans.class_probability_pr_auc, plans.CLASS_PROBABILITY_PR_AUC_SQL),
    ("evaluate_holdout", plans.evaluate_holdout, plans.EVALUATE_HOLDOUT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def twelve_rows(spark):
    """Confusion [[5,1,0],[1,2,1],[0,1,1]], true class by row."""
    cells = {(0, 0): 5, (0, 1): 1, (1, 0): 1, (1, 1): 2, (1, 2): 1, (2, 1): 1, (2, 2): 1}
    rows = [(float(t), float(p)) for (t, p), n in cells.items() for _ in range(n)]
    return spark.createDataFrame(rows, "label double, prediction double")


def test_worked_example(spark):
    scored = twelve_rows(spark)
    counts = ev.confusion_counts(scored)
    assert ev.accuracy(scored).first()["accuracy"] == pytest.approx(8 / 12)
    areas = ev.binary_areas_from_counts(counts).first()
    assert areas["roc_auc"] == pytest.approx(62 / 72)
    assert areas["pr_auc"] == pytest.approx(65 / 72)
    roc = {r["class"]: r["auc"] for r in ev.class_roc_areas(counts).collect()}
    assert roc == pytest.approx({0.0: 0.833333, 1.0: 0.625, 2.0: 0.7}, abs=1e-6)
    pr = {r["class"]: r["auc"] for r in ev.class_pr_areas(counts).collect()}
    assert pr == pytest.approx({0.0: 0.875, 1.0: 0.583333, 2.0: 0.541667}, abs=1e-6)
    cells = ev.confusion_matrix(scored).collect()
    assert len(cells) == 9 and sum(r["count"] for r in cells) == 12


def test_spark_evaluators_agree(spark):
    scored = twelve_rows(spark)
    acc = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                            metricName="accuracy").evaluate(scored)
    assert ev.accuracy(scored).first()["accuracy"] == pytest.approx(acc)
    binary = scored.withColumn("label", (F.col("label") > 0.5).cast("double"))
    for metric, key in (("areaUnderROC", "roc_auc"), ("areaUnderPR", "pr_auc")):
        want = BinaryClassificationEvaluator(rawPredictionCol="prediction", labelCol="label",
                                             metricName=metric).evaluate(binary)
        got = ev.binary_areas(scored).first()[key]
        assert got == pytest.approx(want)


def test_probability_areas_match_rank_statistic(spark):
    # Scores with ties: the ROC area is P(pos > neg) + P(tie) / 2.
    rows = [(0.0, [0.9, 0.1]), (0.0, [0.6, 0.4]), (1.0, [0.6, 0.4]), (1.0, [0.2, 0.8]), (0.0, [0.3, 0.7]),
            (1.0, None), (None, [0.5, 0.5]), (1.0, [0.1])]
    scored = spark.createDataFrame(rows, "label double, probability array<double>")
    got = {r["class"]: r for r in ev.probability_areas(scored).collect()}
    kept = [(l, p) for l, p in rows if l is not None and p is not None]
    for c in (0.0, 1.0):
        pairs = [(p[int(c)], l == c) for l, p in kept if len(p) > int(c)]
        pos = [s for s, y in pairs if y]
        neg = [s for s, y in pairs if not y]
        want = sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))
        assert got[c]["roc_auc"] == pytest.approx(want)


def test_close_scores_are_dealt_over_all_ranges(spark):
    rows = spark.range(4000).select(F.lit("a").alias("group"), (1 - F.col("id") / 1e9).alias("score"),
                                    (F.col("id") % 2).alias("pos"), (1 - F.col("id") % 2).alias("neg"))
    got = cumulative_counts(rows, ["group"]).orderBy(F.desc("score")).collect()
    assert [r["tp"] for r in got] == [(i + 1) // 2 for i in range(4000)]
    assert [r["fp"] for r in got] == [i // 2 + 1 for i in range(4000)]
    assert {(r["P"], r["N"]) for r in got} == {(2000, 2000)}


def test_single_true_class_and_only_predicted(spark):
    scored = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 1.0), (None, 0.0)],
                                   "label double, prediction double")
    counts = ev.confusion_counts(scored)
    roc = ev.class_roc_areas(counts).collect()
    assert [r["class"] for r in roc] == [1.0] and roc[0]["auc"] is None
    cells = ev.confusion_matrix(scored).collect()
    assert len(cells) == 4 and sum(r["count"] for r in cells) == 3


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).cast("double").alias("prediction"),
                                     (F.lit(10_000) - F.col("id")).alias("review_id"),
                                     F.lit(1.0).alias("label"))
    got = predictions.sort_by_prediction(df).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 5001))
    keys = [(r["prediction"], r["review_id"]) for r in got]
    assert keys == sorted(keys)
