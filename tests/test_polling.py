"""Polls at each request's interval and headlines kept once per time bound, against plain loops."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from tidings.sources.tables import FEED_REQUESTS, FEED_RESPONSES, HEADLINE_ARCHIVE, read_table, stream_folder
from tidings.streaming import polling, recent
from tidings.streaming.sinks import append_files, run_available

START = datetime.datetime(2026, 3, 2)


def _after(seconds: float) -> datetime.datetime:
    return START + datetime.timedelta(seconds=seconds)


def test_each_request_polls_at_its_own_interval(spark, tmp_path):
    """Made-up responses in rounds of ten minutes; request 4 isn't configured, request 3 has no interval."""
    rng = random.Random(2)
    body = '{"articles": [{"title": "Made-up headline"}, {}]}'
    responses = [(i, rng.randint(1, 4), _after(rng.randint(0, 3599)), rng.choice([200, 200, 429]), body) for i in range(600)]
    requests = spark.createDataFrame([(1, "us", None, None, 1), (2, "us", None, None, 60), (3, "us", None, None, None)], FEED_REQUESTS)
    want = []
    for request, wait in ((1, 1), (2, 60), (3, 600)):
        last = None
        for r in sorted((r for r in responses if r[1] == request), key=lambda r: (r[2], r[0])):
            if last is None or r[2] >= last + datetime.timedelta(seconds=wait):
                last = r[2]
                want += [(request, last, "Made-up headline"), (request, last, None)] if r[3] == 200 else []
    landing, target = str(tmp_path / "responses"), str(tmp_path / "titles")
    for part in range(6):
        rows = [r for r in responses if _after(600 * part) <= r[2] < _after(600 * part + 600)]
        spark.createDataFrame(rows, FEED_RESPONSES).write.mode("append").parquet(landing)
        titles = polling.polled_titles(stream_folder(spark, landing, "feed_responses"), requests)
        run_available(append_files(titles, target, str(tmp_path / "checkpoint")))
    got = [tuple(r) for r in spark.read.schema(polling.TITLE_SCHEMA).parquet(target).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_polled_titles_match_sql(spark, folder):
    assert_same(polling.poll_headline_stream(spark, folder), duck(folder), polling.POLL_HEADLINE_STREAM_SQL)


def _assert_kept_once(rows, kept, bound):
    """Kept rows are input rows, more than the bound apart by headline, and leave no row without one near it."""
    times = defaultdict(list)
    for at, news in sorted(kept):
        times[news].append(at)
    assert set(kept) <= set(rows)
    assert all(b - a > bound for found in times.values() for a, b in zip(found, found[1:]))
    assert all(any(abs(at - other) <= bound for other in times[news]) for at, news in rows if news is not None)


@pytest.mark.parametrize("seed", range(2))
def test_headlines_are_kept_once_per_bound(spark, tmp_path, seed):
    """Rounds in random order of time, so most rows are late; one round is written again as after a stop."""
    rng = random.Random(seed)
    rows = [(_after(rng.randint(0, 400) * 30), rng.choice(["a", "A", "", "b ", None])) for _ in range(500)]
    bound, table = datetime.timedelta(minutes=10), str(tmp_path / "kept")
    for part in range(5):
        batch = spark.createDataFrame(rows[100 * part:100 * part + 100], HEADLINE_ARCHIVE)
        recent.keep_unrepeated(batch, table, bound)
        before = spark.read.parquet(table).count()
        recent.keep_unrepeated(batch, table, bound)
        assert spark.read.parquet(table).count() == before
    kept = [tuple(r) for r in spark.read.schema(recent.KEPT_SCHEMA).parquet(table).select("timestamp", "news").collect()]
    _assert_kept_once(rows, kept, bound)


def test_archive_is_kept_once_per_day(spark, folder):
    rows = read_table(spark, folder, "headline_archive")
    kept = recent.dedup_headlines_within_watermark(spark, folder)
    _assert_kept_once({tuple(r) for r in rows.collect()}, [tuple(r) for r in kept.collect()], recent.BOUND)
    assert kept.groupBy("news").agg(F.count("*").alias("n")).where("n > 1").count() > 0
