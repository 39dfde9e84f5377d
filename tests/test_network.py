"""The network on sparse features: its gradient, and agreement with Spark's own stage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tidings.plans import model as M
from tidings.plans import network

# Wide features: spelled out, these rows would take some 6 GB.
WIDE = M.ModelSettings(num_features=250_000, hidden=(3,), max_iter=12)


def test_gradient_is_the_slope_of_the_loss():
    sizes, draw = [9, 4, 3, 3], np.random.default_rng(3)
    labels, lengths = np.array([0, 2, 1, 2]), np.array([2, 0, 3, 1])
    buckets, values = np.array([1, 4, 0, 4, 8, 7]), draw.uniform(1, 3, 6)

    def evaluate(weights):
        total = np.zeros(len(weights))
        return network.add_gradient(network.layers_of(weights, sizes), network.layers_of(total, sizes), labels, lengths, buckets, values), total

    weights = draw.normal(size=sum((a + 1) * b for a, b in zip(sizes, sizes[1:])))
    slopes = [(evaluate(weights + step)[0] - evaluate(weights - step)[0]) / 2e-5 for step in 1e-5 * np.eye(len(weights))]
    assert evaluate(weights)[1] == pytest.approx(slopes, abs=1e-6)


def test_wide_features_train_and_score_as_sparks_own_stage(spark):
    signs = ("plans", "gains", "drops")
    rows = spark.createDataFrame([(signs[i % 3], f"{signs[i % 3]} w{i % 700}" if i % 50 else "") for i in range(3000)], "label string, news string").repartition(4)
    pipeline, model = M.fit(rows, WIDE)
    assert np.array_equal(M.fit_pipeline(pipeline, rows).stages[-1].weights, model.stages[-1].weights)
    losses = model.stages[-1].losses
    assert len(losses) <= 13
    assert losses == sorted(losses, reverse=True) and losses[-1] < losses[0]
    scored = M.score(model, rows).select("label", "news", "probability", "prediction", "sentiment").collect()
    assert sum(r["sentiment"] == r["label"] for r in scored) > 2900
    texts = {r["news"]: (r["probability"], r["prediction"]) for r in scored}
    assert all(texts[r["news"]] == (r["probability"], r["prediction"]) for r in scored)
    own = model.transform(rows.where(F.col("news").endswith("7")).distinct()).select("news", vector_to_array("probability").alias("probability"), "prediction").collect()
    assert own and all(texts[r["news"]][0] == pytest.approx(r["probability"], abs=1e-9) and texts[r["news"]][1] == r["prediction"] for r in own)


def test_training_prepares_its_rows_once(spark, monkeypatch):
    rows = spark.createDataFrame([(("up", "down")[i % 2], f"{('gains', 'drops')[i % 2]} w{i % 9}") for i in range(60)], "label string, news string")
    calls, own = [], type(rows).mapInArrow
    monkeypatch.setattr(type(rows), "mapInArrow", lambda self, *args, **named: calls.append(args) or own(self, *args, **named))
    _, model = M.fit(rows, M.ModelSettings(num_features=50, hidden=(3,), max_iter=4))
    assert len(model.stages[-1].losses) == 5
    assert len(calls) == 1


def test_scoring_reads_vectors_without_a_detour_by_text(spark):
    rows = spark.createDataFrame([("up", "gains"), ("down", "drops"), ("up", "")], "label string, news string")
    _, model = M.fit(rows, M.ModelSettings(num_features=50, hidden=(3,), max_iter=1))
    plan = M.score(model, rows)._jdf.queryExecution().toString()
    assert "probabilities(" in plan and "json" not in plan


def test_training_reads_vectors_without_a_detour_by_text(spark, monkeypatch):
    rows = spark.createDataFrame([("up", "gains"), ("down", "drops"), ("up", "")], "label string, news string")
    plans, own = [], type(rows).mapInArrow
    monkeypatch.setattr(type(rows), "mapInArrow", lambda self, *args, **named: plans.append(self._jdf.queryExecution().toString()) or own(self, *args, **named))
    M.fit(rows, M.ModelSettings(num_features=50, hidden=(3,), max_iter=1))
    assert plans and all("entries(" in plan and "json" not in plan for plan in plans)


def test_scoring_computes_its_rows_once(spark):
    rows = spark.createDataFrame([("up", "gains"), ("down", "drops"), ("up", "")], "label string, news string")
    _, model = M.fit(rows, M.ModelSettings(num_features=50, hidden=(3,), max_iter=1))
    read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def passed(text):
        read.add(1)
        return text is not None

    assert M.score(model, rows.where(passed("news"))).count() == 3
    assert read.value == 3
