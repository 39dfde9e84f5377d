"""Model properties: split, indexing, probabilities, reload and refit equality, scoring."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tidings.operators import features
from tidings.operators.predictions import prediction_share
from tidings.plans import model as M
from tidings.sources.tables import read_table


@pytest.fixture(scope="module")
def trained(spark, folder):
    return M.train_sentiment_model(spark, folder).cache()


def test_holdout_accuracy_and_index_rule(spark, folder, trained):
    rows = trained.collect()
    assert rows
    acc = sum(r["prediction"] == r["indexed_label"] for r in rows) / len(rows)
    assert acc >= 0.80
    train, test = M.split_corpus(read_table(spark, folder, "labelled_news"))
    index = {r["label"]: r["label_index"] for r in features.label_index(train).collect()}
    assert all(index[r["label"]] == r["indexed_label"] for r in rows)
    assert all(r["sentiment"] == {v: k for k, v in index.items()}[r["prediction"]] for r in rows)
    both = train.select("news").intersect(test.select("news")).count()
    assert both == 0


def test_split_is_stable_and_near_seventy_thirty(spark, folder):
    corpus = read_table(spark, folder, "labelled_news")
    a = M.split_corpus(corpus)[1].select("news").distinct()
    b = M.split_corpus(corpus.repartition(7))[1].select("news").distinct()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    distinct = M.complete_rows(corpus).select("news").distinct().count()
    assert abs(a.count() / distinct - 0.3) < 0.02


def test_holdout_probabilities(spark, folder, trained):
    rows = M.score_holdout(spark, folder).collect()
    by_text = {}
    for r in rows:
        p = r["probability"]
        assert all(0.0 <= x <= 1.0 for x in p) and abs(sum(p) - 1.0) < 1e-9
        assert r["prediction"] == float(max(range(len(p)), key=lambda i: (p[i], -i)))
        by_text.setdefault(r["news"], set()).add((r["prediction"], tuple(p)))
    assert all(len(v) == 1 for v in by_text.values())


def test_saved_model_evaluation_matches_memory(spark, folder, trained):
    report = {(r["metric"], r["class"], r["predicted"]): r["value"]
              for r in M.evaluate_saved_model(spark, folder).collect()}
    rows = trained.collect()
    acc = sum(r["prediction"] == r["indexed_label"] for r in rows) / len(rows)
    assert report[("accuracy", None, None)] == pytest.approx(acc)
    cells = [v for (m, _, _), v in report.items() if m == "confusion"]
    assert sum(cells) == len(rows)


def test_round_trip(spark, folder):
    rows = M.model_round_trip(spark, folder).collect()
    assert rows
    assert all(r["prediction_before"] == r["prediction_after"] == r["refit_prediction"] for r in rows)
    pipeline = M.sentiment_pipeline(3)
    loaded = Pipeline.load(f"{M.model_store(spark, folder).folder}/pipeline")
    assert [type(s).__name__ for s in loaded.getStages()] == [type(s).__name__ for s in pipeline.getStages()]
    for a, b in zip(loaded.getStages(), pipeline.getStages()):
        assert {p.name: v for p, v in a.extractParamMap().items()} == \
               {p.name: v for p, v in b.extractParamMap().items()}


def test_score_archive_and_unique_counts(spark, folder, trained):
    scored = M.score_archive(spark, folder).cache()
    archive = read_table(spark, folder, "headline_archive").where(F.col("news").isNotNull())
    assert scored.select("timestamp", "news").exceptAll(archive).count() == 0
    assert archive.exceptAll(scored.select("timestamp", "news")).count() == 0
    assert scored.groupBy("news").agg(F.countDistinct("prediction").alias("n")).where("n > 1").count() == 0
    per_headline = scored.groupBy("news", "prediction").agg(F.count("*").alias("rows"))
    assert sorted(M.archive_share(per_headline).collect()) == sorted(prediction_share(scored).collect())
    unique = M.unique_headline_sentiment(spark, folder).collect()
    assert sum(r["polled_rows"] for r in unique) == archive.count()
    assert sum(r["headlines"] for r in unique) == archive.select("news").distinct().count()
    direct = M.score(M.saved_model(spark, folder), archive.select("news").distinct()) \
        .select("news", F.col("prediction").alias("direct"))
    assert scored.join(direct, "news").where(F.col("prediction") != F.col("direct")).count() == 0


def test_mlp_loss_history_and_training_accuracy(spark, folder):
    rows, fitted = M.fit_complete_rows(spark, folder)
    hist = M.loss_history(fitted, spark).orderBy("iteration").collect()
    assert 0 < len(hist) <= 51
    assert [r["iteration"] for r in hist] == list(range(len(hist)))
    losses = [r["loss"] for r in hist]
    assert all(b <= a + 1e-12 for a, b in zip(losses, losses[1:])) and losses[-1] < losses[0]
    scored = M.score(fitted, rows).select("indexed_label", "prediction").collect()
    assert sum(r["indexed_label"] == r["prediction"] for r in scored) / len(scored) >= 0.85


def test_sentiment_by_day_totals(spark, folder, trained):
    from tidings.plans import archive
    by_day = M.headline_sentiment_by_day(spark, folder).collect()
    volume = {r["day"]: r for r in archive.daily_headline_volume(spark, folder).collect()}
    totals = {}
    for r in by_day:
        h, n = totals.get(r["day"], (0, 0))
        totals[r["day"]] = (h + r["headlines"], n + r["polled_rows"])
    for day, (h, n) in totals.items():
        assert h == volume[day]["headlines"]
        assert n == volume[day]["rows"] - volume[day]["null_titles"]
