"""Streams: restarts lose and repeat nothing, and streamed results equal batch results."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, spark_rows
from tidings.operators import messages as message_ops
from tidings.operators import responses as response_ops
from tidings.plans import evaluation, model, messages
from tidings.sources.tables import NEWS_MESSAGES, read_table, stream_folder, stream_table
from tidings.streaming import ingest, live, titles
from tidings.streaming.sinks import append_files, run_available


def staged(spark, folder, name, tmp_path, parts=3):
    """Splits a table into ``parts`` files by a hash of its rows; returns (landing folder, part frames)."""
    rows = read_table(spark, folder, name)
    bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(parts))
    landing = str(tmp_path / f"{name}_landing")
    os.makedirs(landing)
    return landing, [rows.where(bucket == i) for i in range(parts)]


def test_restart_ingest_with_arrivals(spark, folder, tmp_path):
    landing, chunks = staged(spark, folder, "news_messages", tmp_path)
    target, ckpt = str(tmp_path / "landed"), str(tmp_path / "ckpt")
    for chunk in chunks:
        chunk.write.mode("append").parquet(landing)
        run_available(ingest.land_records(stream_folder(spark, landing, "news_messages"), target, ckpt))
    run_available(ingest.land_records(stream_folder(spark, landing, "news_messages"), target, ckpt))
    got = spark.read.schema(ingest.LANDED_SCHEMA).parquet(target)
    want = messages.dedup_messages(spark, folder).where(F.col("topic") == "raw_news")
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_registered_restart_ingest(spark, folder):
    got = ingest.restart_ingest(spark, folder)
    want = messages.dedup_messages(spark, folder).where(F.col("topic") == "raw_news")
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_replay_topic_equals_batch_decode(spark, folder):
    got = ingest.replay_topic(spark, folder)
    want = (message_ops.decode_articles(read_table(spark, folder, "news_messages"))
            .where(F.col("topic") == "news")
            .select("kafka_partition", "kafka_offset", "kafka_ts", "is_corrupt", "title", "source_name"))
    assert spark_rows(got) == spark_rows(want)


def test_poll_to_archive_equals_batch_rows(spark, folder, tmp_path):
    landing, chunks = staged(spark, folder, "feed_responses", tmp_path, parts=2)
    target, ckpt = str(tmp_path / "archive"), str(tmp_path / "ckpt")
    for chunk in chunks:
        chunk.write.mode("append").parquet(landing)
        run_available(ingest.archive_polls(stream_folder(spark, landing, "feed_responses"), target, ckpt,
                                           catch_up=True))
    got = spark.read.parquet(target)
    want = response_ops.headline_rows(read_table(spark, folder, "feed_responses"))
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_dedup_stream_equals_batch(spark, folder, tmp_path):
    landing, chunks = staged(spark, folder, "news_messages", tmp_path)
    for chunk in reversed(chunks):
        chunk.write.mode("append").parquet(landing)
    stream = message_ops.dedup_messages(stream_folder(spark, landing, "news_messages", max_files_per_trigger=1))
    target, ckpt = str(tmp_path / "dedup"), str(tmp_path / "ckpt")
    run_available(stream.writeStream.format("parquet").option("path", target)
                  .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    got = spark.read.parquet(target)
    want = messages.dedup_messages(spark, folder)
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_topic_titles_to_table(spark, folder):
    got = titles.topic_titles_to_table(spark, folder)
    good = (message_ops.good_titles(message_ops.dedup_messages(read_table(spark, folder, "news_messages")))
            .where(F.col("topic") == "raw_news")
            .select("kafka_partition", "kafka_offset", F.col("title").alias("processed_text")))
    assert spark_rows(got) == spark_rows(good)


def test_score_topic_stream_matches_batch(spark, folder):
    got = titles.score_topic_stream(spark, folder)
    m = model.saved_model(spark, folder)
    good = (message_ops.good_titles(message_ops.dedup_messages(read_table(spark, folder, "news_messages")))
            .where(F.col("topic") == "raw_news"))
    want = titles.with_sentiment(good, m).select(*got.columns)
    assert spark_rows(got) == spark_rows(want)


def test_live_counts_equal_batch(spark, folder):
    got = {r["prediction"]: (r["sentiment"], r["count"]) for r in live.live_sentiment_counts(spark, folder).collect()}
    counts = {r["prediction"]: r["count"] for r in evaluation.prediction_counts(spark, folder).collect()}
    assert {k: v[1] for k, v in got.items()} == counts
    names = {r["review_id"]: r for r in evaluation.sentiment_names(spark, folder).collect()}
    by_pred = {r["prediction"]: r["sentiment"] for r in names.values()}
    assert {k: v[0] for k, v in got.items()} == by_pred


SQL_CASES = [
    ("restart_ingest", ingest.restart_ingest, ingest.RESTART_INGEST_SQL),
    ("replay_topic", ingest.replay_topic, ingest.REPLAY_TOPIC_SQL),
    ("poll_to_archive", ingest.poll_to_archive, ingest.POLL_TO_ARCHIVE_SQL),
    ("topic_titles_to_table", titles.topic_titles_to_table, titles.TOPIC_TITLES_TO_TABLE_SQL),
    ("live_sentiment_counts", live.live_sentiment_counts, live.LIVE_SENTIMENT_COUNTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_streams_match_sql(spark, folder, name, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def test_record_memory_is_a_few_ranges():
    """Random deliveries, repeats among them, against a set of all offsets seen."""
    rng, seen = np.random.default_rng(1), set()
    starts = ends = np.zeros(0, dtype=np.int64)
    for _ in range(60):
        offsets = rng.integers(0, 300, 20)
        new = message_ops.unseen(offsets, starts, ends)
        assert offsets[new].tolist() == [o for o in dict.fromkeys(offsets.tolist()) if o not in seen]
        seen |= set(offsets.tolist())
        starts, ends = message_ops.joined_ranges(offsets[new], starts, ends)
        assert [o for s, e in zip(starts, ends) for o in range(s, e)] == sorted(seen)
        assert (starts[1:] > ends[:-1]).all()


def test_late_new_record_is_delivered(spark, tmp_path):
    def record(partition, offset, at=1):
        return ("raw_news", partition, offset, datetime.datetime(2026, 3, at), None, b"x")

    rounds = [[record(0, 5), record(0, 6), record(1, 5)], [record(0, 6), record(0, 7)], [record(0, 2), record(0, 5), record(0, 2)],
              [(*record(0, 2**53 + 1)[:3], None, None, None), record(0, 2**53 + 2), record(0, 8)]]
    got, landing, target = [], str(tmp_path / "records"), str(tmp_path / "landed")
    for rows in rounds:
        spark.createDataFrame(rows, NEWS_MESSAGES).coalesce(1).write.mode("append").parquet(landing)
        run_available(ingest.land_records(stream_folder(spark, landing, "news_messages"), target, str(tmp_path / "checkpoint")))
        got.append(spark.read.schema(ingest.LANDED_SCHEMA).parquet(target).count())
    assert got == [3, 4, 5, 8]
    late = spark.read.schema(ingest.LANDED_SCHEMA).parquet(target).where("kafka_offset > 100").orderBy("kafka_offset").collect()
    assert [(r["kafka_offset"], r["kafka_ts"] is None, r["value"]) for r in late] == [(2**53 + 1, True, None), (2**53 + 2, False, b"x")]


def test_stream_quarantine_equals_batch(spark, folder, tmp_path):
    run_available(append_files(titles.bad_records(stream_table(spark, folder, "news_messages")), str(tmp_path / "bad"), str(tmp_path / "ckpt")))
    got = spark.read.parquet(str(tmp_path / "bad"))
    want = message_ops.quarantine(read_table(spark, folder, "news_messages")).where(F.col("topic") == "raw_news")
    assert spark_rows(got) == spark_rows(want.select(*got.columns))
