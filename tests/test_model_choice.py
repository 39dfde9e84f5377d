"""Cross-validation, learning from reviews and publishing on a small made-up corpus with a tiny network."""

from __future__ import annotations

import random

import pytest

from tidings.plans import model as M
from tidings.sources.tables import LABELLED_NEWS, REVIEWED_PREDICTIONS

SMALL = M.ModelSettings(hidden=(8,), max_iter=15)
SIGNS = {"neutral": "plans", "positive": "gains", "negative": "drops"}


@pytest.fixture(scope="module")
def small_folder(spark, tmp_path_factory):
    """Made-up labelled and reviewed sentences; the reviews use a word that the corpus never has."""
    rng = random.Random(7)
    folder = tmp_path_factory.mktemp("news")
    labels = rng.choices(list(SIGNS), (5, 3, 2), k=400)
    corpus = [(label, f"{SIGNS[label]} {rng.choice('abcdefgh')} {i % 150}") for i, label in enumerate(labels)]
    corpus += corpus[:20] + [(None, "plans"), ("neutral", None)]
    spark.createDataFrame(corpus, LABELLED_NEWS).write.parquet(f"{folder}/labelled_news.parquet")
    # Every seventh row has no reviewed class, or one without a name.
    reviews = [(i, "v1", None, f"{'surge' if i % 2 else 'plunge'} {i % 90}", float(1 if i % 2 else 2) if i % 7 else (9.0 if i % 2 else None), 0.0, None)
               for i in range(300)]
    spark.createDataFrame(reviews, REVIEWED_PREDICTIONS).write.parquet(f"{folder}/reviewed_predictions.parquet")
    return str(folder)


def test_stopped_training_leaves_the_old_model(spark, small_folder, monkeypatch):
    old = M.saved_model(spark, small_folder, SMALL).uid

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(M.ev, "accuracy", stop)
        with pytest.raises(RuntimeError):
            M.train_and_save(spark, small_folder, SMALL)
    assert M.saved_model(spark, small_folder, SMALL).uid == old
    M.train_and_save(spark, small_folder, SMALL)
    assert M.saved_model(spark, small_folder, SMALL).uid != old
