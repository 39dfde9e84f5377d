"""Archive, feed-response and broker-message jobs against DuckDB and hand-built rows."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, spark_rows
from tidings.operators import archive as archive_ops
from tidings.operators import messages as message_ops
from tidings.operators import responses as response_ops
from tidings.plans import archive, feeds, messages

CASES = [
    ("latest_headlines", archive.latest_headlines, archive.LATEST_HEADLINES_SQL),
    ("headline_first_seen", archive.headline_first_seen, archive.HEADLINE_FIRST_SEEN_SQL),
    ("daily_headline_volume", archive.daily_headline_volume, archive.DAILY_HEADLINE_VOLUME_SQL),
    ("trending_words", archive.trending_words, archive.TRENDING_WORDS_SQL),
    ("compare_ingest_routes", archive.compare_ingest_routes, archive.COMPARE_INGEST_ROUTES_SQL),
    ("partition_archive_by_date", archive.partition_archive_by_date, archive.PARTITION_ARCHIVE_BY_DATE_SQL),
    ("filter_ok_responses", feeds.filter_ok_responses, feeds.FILTER_OK_RESPONSES_SQL),
    ("response_titles", feeds.response_titles, feeds.RESPONSE_TITLES_SQL),
    ("feed_health", feeds.feed_health, feeds.FEED_HEALTH_SQL),
    ("dedup_messages", messages.dedup_messages, messages.DEDUP_MESSAGES_SQL),
    ("decode_articles", messages.decode_articles, messages.DECODE_ARTICLES_SQL),
    ("quarantine_bad_messages", messages.quarantine_bad_messages, messages.QUARANTINE_BAD_MESSAGES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def test_trending_words_needs_a_full_week_and_counts_headlines_once(spark):
    day = lambda n: datetime.datetime(2026, 3, n, 12, tzinfo=datetime.UTC)
    rows = [(day(1), "Rain"), (day(2), "rain again"), (day(8), "Rain rain"), (day(8), "Rain rain"), (day(8), "Storm"), (day(8), None)]
    got = archive_ops.trending_words(spark.createDataFrame(rows, "timestamp timestamp, news string"))
    assert [tuple(r)[1:5] for r in got.orderBy("rank").collect()] == [(1, "storm", 1, 0), (2, "rain", 1, 2)]


def test_approx_distinct_within_five_percent(spark, folder):
    est = {r["day"]: r["distinct_estimate"] for r in archive.approx_distinct_headlines(spark, folder).collect()}
    exact = {r["day"]: r["headlines"] for r in archive.daily_headline_volume(spark, folder).collect()
             if r["headlines"] > 0}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_quantiles_have_bounded_rank_error(spark, folder):
    lengths = sorted(r[0] for r in archive.headlines(spark, folder).where(F.col("news").isNotNull())
                     .select(F.length("news")).collect())
    n = len(lengths)
    for r in archive.approx_length_quantiles(spark, folder).collect():
        positions = [i for i, x in enumerate(lengths) if x == r["length_estimate"]]
        assert positions, r
        assert min(abs(i - r["p"] * n) for i in positions) <= 0.01 * n + 1


def test_feed_response_cases(spark):
    # Made-up responses, including deliberately broken bodies.
    ts = datetime.datetime(2026, 3, 2, 0, 0)
    rows = [(1, 200, '{"articles":[{"title":"A"},{"title":"A"}]}'), (2, 200, '{"articles":[{"title":null},{}]}'),
            (3, 200, '{"articles":[]}'), (4, 200, '{}'), (5, 200, '{bad'), (6, 429, '{"articles":[{"title":"B"}]}'),
            (7, 200, None), (8, 200, '{"articles":"x"}'), (9, 200, '<html>error</html>')]
    df = spark.createDataFrame([(i, 10, ts, s, b) for i, s, b in rows],
                               "response_id long, request_id long, requested_at timestamp, status_code int, body string")
    heads = spark_rows(response_ops.headline_rows(df), ["news"])
    assert heads == [("A",), ("A",), (None,), (None,)]
    ok = {r["response_id"]: r["article_count"] for r in response_ops.ok_responses(df).collect()}
    assert ok == {1: 2, 2: 2, 3: 0}
    kinds = {r["response_id"]: r["body_kind"] for r in response_ops.parsed_responses(df).collect()}
    assert kinds == {1: "usable", 2: "usable", 3: "usable", 4: "empty_object", 5: "corrupt", 6: "failed",
                     7: "corrupt", 8: "corrupt", 9: "corrupt"}
    msgs = response_ops.article_messages(df).orderBy("response_id", "position").collect()
    assert [json.loads(bytes(m["value"])) for m in msgs] == [{"title": "A"}, {"title": "A"}, {"title": None}, {}]


def test_message_reasons(spark):
    # Made-up broker records, one per kind of defect.
    values = [b'{"title":"ok"}', b'{"title":""}', b'{"x":1}', b'{"title":null}', b'{"title":5}', b'{"title":"cut',
              b'', None, b'not json', b'[1,2]', b'{"title":"caf\\u00e9","source":{"name":"S"}}']
    rows = [("raw_news", 0, i, datetime.datetime(2026, 3, 2), None, v) for i, v in enumerate(values)]
    rows.append(rows[0])
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, kafka_ts timestamp, "
                                     "msg_key binary, value binary")
    reasons = {r["kafka_offset"]: r["reason"] for r in message_ops.quarantine(df).collect()}
    assert reasons == {2: "no_title", 3: "null_title", 4: "bad_title", 5: "not_json", 6: "not_json",
                       7: "not_json", 8: "not_json", 9: "not_json"}
    decoded = {r["kafka_offset"]: r for r in message_ops.decode_articles(df).collect()}
    assert len(decoded) == len(values)
    assert decoded[10]["title"] == "café" and decoded[10]["source_name"] == "S"
    assert decoded[5]["is_corrupt"] and decoded[5]["title"] is None


def test_partitioned_archive_prunes(spark, folder, tmp_path):
    target = str(tmp_path / "by_date")
    archive_ops.partition_by_date(archive.headlines(spark, folder), target)
    one_day = spark.read.parquet(target).where(F.col("poll_date") == F.lit(datetime.date(2026, 3, 3)))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "poll_date" in plan
    files = [r[0] for r in one_day.select(F.input_file_name()).distinct().collect()]
    assert files and all("poll_date=2026-03-03" in f for f in files)


def test_feed_to_topic_publishes_every_article(spark, folder):
    out = feeds.feed_to_topic(spark, folder)
    rows = out.collect()
    expected = sum(r["article_count"] for r in feeds.filter_ok_responses(spark, folder).collect())
    assert len(rows) == expected
    for r in rows[:200]:
        article = json.loads(bytes(r["value"]).decode("utf-8"))
        title = article.get("title") if isinstance(article, dict) else None
        assert r["title"] == (title if isinstance(title, str) else None)


def test_latest_by_file(spark, tmp_path):
    rows = spark.createDataFrame([(datetime.datetime(2026, 3, 2, h), f"t{h}") for h in range(6)],
                                 "timestamp timestamp, news string")
    rows.repartition(3).write.parquet(str(tmp_path / "a"))
    tagged = archive.tag_source_files(spark, str(tmp_path / "a"))
    top = archive_ops.latest_by_file(tagged, 2).collect()
    assert [r["rank"] for r in top] == [1, 2]
    assert top[0]["file_path"] == max(r["file_path"] for r in tagged.collect())
