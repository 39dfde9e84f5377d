"""The live chain and a subscription over rounds of made-up rows."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from tidings.plans import model as M
from tidings.sources.tables import FEED_REQUESTS, FEED_RESPONSES, NEWS_MESSAGES, stream_folder
from tidings.streaming import ingest
from tidings.streaming.live_feed import LiveFeed
from tidings.streaming.sinks import run_available

START = datetime.datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def small_model(spark):
    """Knows two made-up words."""
    rows = [("positive", f"gain {i}") for i in range(20)] + [("negative", f"loss {i}") for i in range(19)]
    return M.fit(spark.createDataFrame(rows, "label string, news string"), M.ModelSettings(hidden=(4,), max_iter=20))[1]


def _response(number, minute, articles, status=200):
    return number, 1, START + datetime.timedelta(minutes=minute), status, articles if isinstance(articles, str) else json.dumps({"articles": articles})


def test_chain_passes_each_article_on_once(spark, tmp_path, small_model):
    gain = {"title": "gain é", "url": "u", "source": {"id": None, "name": "S"}, "publishedAt": "2026-03-02T00:00:00Z"}
    loss = {"title": "loss", "url": 5}
    rounds = [
        [_response(1, 0, [gain])],  # before the subscription starts
        [_response(2, 5, [loss]), _response(3, 10, [gain, loss, gain, None, {"title": None}, "text", {}]), _response(4, 19, [loss])],
        [_response(5, 20, [loss], status=429), _response(6, 30, '{"articles": ['), _response(7, 41, [])],
        [_response(8, 51, [loss]), _response(9, 52, [gain])],
        [],
    ]
    requests = spark.createDataFrame([(1, "us", "business", None, 600)], FEED_REQUESTS)
    landing = str(tmp_path / "responses")
    for number, rows in enumerate(rounds):
        feed = LiveFeed(spark, str(tmp_path / "chain"), requests, small_model)  # each round is a restart
        spark.createDataFrame(rows, FEED_RESPONSES).write.mode("append").parquet(landing)
        responses = stream_folder(spark, landing, "feed_responses")
        if number == 0:
            run_available(feed.publish(responses))
            feed.start()
        else:
            feed.follow(responses)
    got = sorted((tuple(r) for r in feed.scored().collect()), key=str)
    good = ("gain é", "S", "u", "2026-03-02T00:00:00Z", 0.0, "positive")
    bad = ("loss", None, None, None, 1.0, "negative")
    assert got == [good, good, bad, bad]
    assert {r["sentiment"]: r["count"] for r in feed.counts().collect()} == {"positive": 2, "negative": 2}
    assert feed.topic.read(spark).count() == 9


def test_subscription_delivers_what_comes_after_it(spark, tmp_path):
    def record(topic, partition, offset):
        return topic, partition, offset, START, None, b"{}"

    rounds = [[record("raw_news", 0, i) for i in (0, 1, 2)] + [record("news", 1, 9)],
              [record("raw_news", 0, 3), record("raw_news", 0, 3), record("raw_news", 1, 0), record("news", 0, 5), record("raw_news", 0, 2)],
              [record("raw_news", 0, 3), record("raw_news", 0, 5)], [record("raw_news", 0, 4)]]
    place, counts = str(tmp_path / "subscription"), []
    for rows in rounds:
        spark.createDataFrame(rows, NEWS_MESSAGES).write.mode("append").parquet(str(tmp_path / "records"))
        run_available(ingest.deliver_latest(spark, str(tmp_path / "records"), place))
        delivered = spark.read.schema(ingest.LANDED_SCHEMA).parquet(f"{place}/delivered")
        counts.append(delivered.count())
    assert counts == [0, 2, 3, 4]
    assert sorted(map(tuple, delivered.select("kafka_partition", "kafka_offset").collect())) == [(0, 3), (0, 4), (0, 5), (1, 0)]
    assert delivered.where(F.col("topic") != "raw_news").count() == 0
