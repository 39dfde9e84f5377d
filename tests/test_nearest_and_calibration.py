"""Nearest articles against SQL and plain loops, and confidence curves against plain pooling of single rows."""

from __future__ import annotations

import datetime
import json
import random
from itertools import groupby

import pytest

from conftest import assert_same, data_dir, duck
from tidings.operators.calibration import calibrate_confidence
from tidings.operators.nearest import enrich_archive
from tidings.plans import archive, evaluation
from tidings.sources.tables import HEADLINE_ARCHIVE, NEWS_MESSAGES, REVIEWED_PREDICTIONS

START = datetime.datetime(2026, 3, 2, tzinfo=datetime.UTC)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
def test_archive_rows_get_the_articles_that_sql_finds(spark, scale):
    assert_same(archive.enrich_archive(spark, data_dir(scale)), duck(data_dir(scale)), archive.ENRICH_ARCHIVE_SQL)


@pytest.mark.parametrize("stretch_s", [1, 7, 1000])
def test_nearest_article_across_stretches(spark, stretch_s):
    """Made-up polls and messages of few titles, with ties, copies and titles that only one side has."""
    rng = random.Random(stretch_s)
    at = lambda second: START + datetime.timedelta(seconds=second)
    polls = [(at(rng.randrange(100)), rng.choice(["a", "b", "B", "", None])) for _ in range(200)]
    sent = [(rng.randrange(100), i % 3, i // 3, rng.choice(["a", "b", "", "c", None])) for i in range(40)]
    records = [("raw_news", part, offset, at(second), None, bytearray(json.dumps({"title": title, "url": f"u{part}-{offset}"}).encode()))
               for second, part, offset, title in sent + sent[:9]]
    records.append(("news", 0, 0, at(50), None, bytearray(b'{"title": "B"}')))
    got = enrich_archive(spark.createDataFrame(polls, HEADLINE_ARCHIVE), spark.createDataFrame(records, NEWS_MESSAGES), stretch_s * 1_000_000).collect()

    def nearest(time, title):
        near = [(abs((at(s) - time).total_seconds()), s, p, o) for s, p, o, t in sent if t == title and t is not None]
        return "u{2}-{3}".format(*min(near)) if near else None

    stamp = lambda r: r["timestamp"].astimezone(datetime.UTC)
    assert sorted(map(repr, ((stamp(r), r["news"], r["url"]) for r in got))) == sorted(map(repr, ((t, n, nearest(t, n)) for t, n in polls)))


def _curve(rows):
    """Isotonic regression by pooling single confidences."""
    steps = []
    for confidence, group in groupby(sorted(rows), key=lambda row: row[0]):
        right = [r for _, r in group]
        steps.append([confidence, confidence, len(right), sum(right)])
        while len(steps) > 1 and steps[-2][3] * steps[-1][2] >= steps[-1][3] * steps[-2][2]:
            last = steps.pop()
            steps[-1] = [steps[-1][0], last[1], steps[-1][2] + last[2], steps[-1][3] + last[3]]
    return steps


def _check_curves(rows, curves):
    expected = {}
    for version, label, prediction, probability in rows:
        if label is not None and probability and 0 <= prediction < len(probability) and (p := probability[int(prediction)]) is not None and p == p:
            expected.setdefault(version, []).append((p, prediction == label))
    found = {}
    for r in sorted(curves, key=lambda r: (r["model_version"], r["step"])):
        steps = found.setdefault(r["model_version"], [])
        steps.append([r["from_confidence"], r["to_confidence"], r["rows"], r["correct"]])
        inside = [p for p, _ in expected[r["model_version"]] if r["from_confidence"] <= p <= r["to_confidence"]]
        assert r["step"] == len(steps) and r["actual"] == r["correct"] / r["rows"] and r["stated"] == pytest.approx(sum(inside) / len(inside))
    assert found == {version: _curve(part) for version, part in expected.items()}


def test_confidence_curves_of_reviews(spark, folder):
    rows = evaluation.reviewed(spark, folder).select("model_version", "label", "prediction", "probability").collect()
    _check_curves(rows, evaluation.calibrate_confidence(spark, folder).collect())


def test_confidence_curves_of_odd_rows(spark):
    probabilities = [None, [], [None, 0.5, 0.5], [float("nan"), 0.2, 0.8], [0.3, 0.7, 0.0], [0.9, 0.1, 0.0]]
    rows = [(i, version, None, "n", label, prediction, p) for i, (version, label, prediction, p) in enumerate(
        (v, y, q, p) for v in ("v1", "v2 ") for y in (None, 0.0, 1.0) for q in (0.0, 1.0, 5.0) for p in probabilities)]
    table = spark.createDataFrame(rows, REVIEWED_PREDICTIONS)
    _check_curves([(r[1], r[4], r[5], r[6]) for r in rows], calibrate_confidence(table).collect())
    assert calibrate_confidence(table.limit(0)).collect() == []
