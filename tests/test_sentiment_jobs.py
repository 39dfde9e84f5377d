"""Jobs that use the sentiment model, with a tiny network, against plain loops over the same rows."""

from __future__ import annotations

import datetime
import json
import math
from collections import defaultdict

import pytest

from conftest import data_dir
from tidings.plans import model as M
from tidings.sources.tables import NEWS_MESSAGES, read_table
from tidings.streaming import alerts
from tidings.streaming.sinks import latest_totals, publish_totals, run_available

SMALL = M.ModelSettings(hidden=(8,), max_iter=15)


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def _sentiments(spark, small, texts):
    """What the saved model says of each text."""
    scored = M.score(M.saved_model(spark, small, SMALL), spark.createDataFrame([(t,) for t in texts], "news string")).collect()
    return {r["news"]: (r["sentiment"], sorted(r["probability"])) for r in scored}


def _articles(row):
    try:
        body = json.loads(row["body"]) if row["status_code"] == 200 and row["body"] else None
    except ValueError:
        body = None
    found = body.get("articles") if isinstance(body, dict) else None
    return [a for a in found if isinstance(a, dict)] if isinstance(found, list) else []


def test_late_news_corrects_its_hour_and_the_next_day(spark, small, tmp_path):
    """Made-up messages of real headlines in two rounds; the second brings copies and late ones."""
    titles = [r["news"] for r in read_table(spark, small, "labelled_news").select("news").distinct().orderBy("news").collect() if r["news"]]
    known = _sentiments(spark, small, titles)
    bad, good = ([t for t in titles if (known[t][0] == "negative") == wanted] for wanted in (True, False))
    start = datetime.datetime(2026, 3, 2, tzinfo=datetime.UTC)
    sent = [(hour, title) for hour in (0, 1, 5, 23) for title in [*good[:9], *bad[:1]]] + [(24, t) for t in [*bad[:8], *good[:1], good[0]]] + [(60, bad[0])]
    late = [(1, t) for t in bad[1:9]] + [(30, good[0]), (30, good[0])]
    rows = [("raw_news", 0, i, start + datetime.timedelta(hours=hour, minutes=i % 60), None, bytearray(json.dumps({"title": title}).encode()))
            for i, (hour, title) in enumerate(sent + late)]
    rounds = rows[:len(sent)], rows[len(sent):] + rows[:5] + [("raw_news", 1, 0, start, None, bytearray(b"{")), ("news", 0, 0, start, None, rows[0][5])]
    model, source, target = M.saved_model(spark, small, SMALL), str(tmp_path / "topic"), str(tmp_path / "hours")
    expected_rounds = sent, sent + late
    for part, seen in zip(rounds, expected_rounds):
        spark.createDataFrame(part, NEWS_MESSAGES).write.mode("append").parquet(source)
        hours = alerts.hourly_sentiment(spark.readStream.schema(NEWS_MESSAGES).parquet(source), model)
        run_available(publish_totals(hours, target, str(tmp_path / "checkpoint"), finish=alerts.with_alerts))
        by_hour = defaultdict(set)
        for hour, title in seen:
            by_hour[hour].add(title)
        expected = []
        for hour, held in sorted(by_hour.items()):
            count = lambda names: sum(known[t][0] == "negative" for t in names)
            day = [(count(by_hour[h]), len(by_hour[h])) for h in list(by_hour) if hour - 24 <= h < hour]
            usual = sum(n for n, _ in day) / sum(n for _, n in day) if day else None
            share = count(held) / len(held)
            jump = usual is not None and share > usual + 3 * math.sqrt(usual * (1 - usual) / len(held))
            expected.append((start + datetime.timedelta(hours=hour), len(held), count(held), usual, jump))
        got = latest_totals(spark, target).orderBy("hour").collect()
        assert [(r["hour"].astimezone(datetime.UTC), *tuple(r)[1:]) for r in got] == expected
        assert {r["hour"].astimezone(datetime.UTC) for r in got if r["alert"]} == {start + datetime.timedelta(hours=24)} or part is rounds[1]
