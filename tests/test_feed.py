"""Feed fetching on the executors and the live poll stream, with a canned transport."""

from __future__ import annotations

import sys
import time
from dataclasses import dataclass

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tidings.plans import feeds
from tidings.sources import feed


@dataclass(frozen=True)
class CannedTransport(feed.HttpTransport):
    """Answers every request with a made-up body; country 'xx' fails like a rate limit."""

    def get(self, url: str):
        if "country=xx" in url:
            return 429, '{"status": "error"}'
        return 200, '{"articles": [{"title": "Made-up headline"}, {"title": null}, {"url": "u"}]}'


# The transport class travels to the Python workers by value, not by module name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def requests_frame(spark):
    return spark.createDataFrame([(1, "us", "business", 100, 600), (2, "xx", None, None, 60)],
                                 "request_id long, country string, category string, page_size int, interval_s int")


def test_url_building():
    t = feed.HttpTransport("https://feed.invalid/top")
    assert t.url("us", None, 100) == "https://feed.invalid/top?country=us&pageSize=100"
    assert t.url("gb", "business", None) == "https://feed.invalid/top?country=gb&category=business"


def test_fetch_and_titles(spark):
    fetched = feed.fetch(requests_frame(spark), CannedTransport("https://feed.invalid/top"))
    rows = {r["request_id"]: r for r in fetched.collect()}
    assert rows[1]["status_code"] == 200 and rows[2]["status_code"] == 429
    titles = {r["request_id"]: r["titles"] for r in feed.titles_or_null(fetched).collect()}
    assert titles == {1: ["Made-up headline", None, None], 2: None}


def test_replay_answers_each_request(spark, folder):
    out = feeds.fetch_feed(spark, folder)
    requests = feeds.read_table(spark, folder, "feed_requests")
    assert out.count() == requests.count()
    latest = feeds.responses(spark, folder).groupBy("request_id").agg(F.max("requested_at").alias("m"))
    joined = out.join(latest, "request_id")
    assert joined.where(F.col("fetched_at") != F.col("m")).count() == 0


def test_replay_matches_sql(spark, folder):
    from conftest import assert_same, duck
    assert_same(feeds.fetch_feed(spark, folder), duck(folder), feeds.FETCH_FEED_SQL)
    assert_same(feeds.fetch_titles(spark, folder), duck(folder), feeds.FETCH_TITLES_SQL)


def write_canned_feed(folder) -> str:
    """A made-up feed body stored under the exact URL the transport builds for one request."""
    base = f"file://{folder}/top"
    url = feed.HttpTransport(base).url("us", "business", 100)
    with open(url[len("file://"):], "w", encoding="utf-8") as out:
        out.write('{"articles": [{"title": "Made-up headline"}]}')
    return base


def test_feed_data_source_batch_and_stream(spark, tmp_path):
    import json as _json

    from tidings.sources.feed_source import HeadlineFeedSource
    spark.dataSource.register(HeadlineFeedSource)
    base = write_canned_feed(tmp_path)
    reqs = _json.dumps([{"request_id": 1, "country": "us", "category": "business", "page_size": 100},
                        {"request_id": 2, "country": "zz", "category": None, "page_size": None}])
    batch = {r["request_id"]: r for r in spark.read.format("headline_feed").option("base_url", base)
             .option("requests", reqs).load().collect()}
    assert batch[1]["status_code"] == 200 and "Made-up headline" in batch[1]["body"]
    assert batch[2]["status_code"] is None and batch[2]["body"] is None
    stream = (spark.readStream.format("headline_feed").option("base_url", base).option("requests", reqs)
              .option("interval_s", "1").load())
    target, ckpt = str(tmp_path / "polls"), str(tmp_path / "ckpt")
    q = (stream.writeStream.format("parquet").option("path", target).option("checkpointLocation", ckpt)
         .trigger(processingTime="1 second").start())
    deadline = time.time() + 60
    try:
        while time.time() < deadline and not any(p["numInputRows"] > 0 for p in q.recentProgress):
            time.sleep(0.5)
    finally:
        q.stop()
    polled = spark.read.parquet(target)
    assert polled.where("request_id = 1 AND status_code = 200").count() >= 1


def test_feed_latency_against_brute_force(spark, folder):
    import datetime as dt
    import json as _json
    got = {r["request_id"]: r for r in feeds.feed_latency(spark, folder).collect()}
    first = {}
    for r in feeds.responses(spark, folder).collect():
        if r["status_code"] != 200 or r["body"] is None:
            continue
        try:
            doc = _json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("articles"), list):
            continue
        for a in doc["articles"]:
            a = a if isinstance(a, dict) else {}
            key = a.get("url") if isinstance(a.get("url"), str) else a.get("title")
            if not isinstance(key, str):
                continue
            pub = a.get("publishedAt")
            try:
                pub = dt.datetime.fromisoformat(pub.replace("Z", "+00:00")) if isinstance(pub, str) else None
            except ValueError:
                pub = None
            polled = r["requested_at"].replace(tzinfo=dt.timezone.utc)
            old = first.get((r["request_id"], key))
            pubs = [p for p in ((old or (None, None))[1], pub) if p is not None]
            first[(r["request_id"], key)] = (min(polled, old[0]) if old else polled, min(pubs) if pubs else None)
    per_request = {}
    for (req, _), (poll, pub) in first.items():
        per_request.setdefault(req, []).append(None if pub is None else (poll - pub).total_seconds())
    assert set(got) == set(per_request)
    for req, delays in per_request.items():
        timed = [d for d in delays if d is not None]
        assert got[req]["articles"] == len(delays) and got[req]["timed_articles"] == len(timed)
        if timed:
            assert got[req]["mean_latency_s"] == pytest.approx(sum(timed) / len(timed), abs=1e-3)
            assert got[req]["max_latency_s"] == pytest.approx(max(timed), abs=1e-3)
