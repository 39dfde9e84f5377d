"""Tables stored as folders, half-written batches, repeated publishing, strict JSON."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidings.functions.json import accept_repeated_names, is_object, parse_json
from tidings.operators.archive import with_file_path
from tidings.operators.responses import article_messages
from tidings.sources.broker import FolderTopic
from tidings.sources.tables import SCHEMAS, read_table, stream_table
from tidings.streaming.sinks import append_files, latest_totals, run_available


def _streamed(spark, folder, name, path):
    run_available(append_files(stream_table(spark, folder, name), f"{path}/out", f"{path}/checkpoint"))
    return spark.read.schema(SCHEMAS[name]).parquet(f"{path}/out")


def test_stream_reads_a_table_stored_as_a_folder(spark, folder, tmp_path):
    rows = read_table(spark, folder, "news_messages")
    rows.repartition(3).write.parquet(str(tmp_path / "data/news_messages.parquet"))
    for number, place in enumerate((folder, str(tmp_path / "data"))):
        assert _streamed(spark, place, "news_messages", tmp_path / str(number)).count() == rows.count()


def test_half_written_batch_is_not_read(spark, folder, tmp_path):
    written = _streamed(spark, folder, "feed_requests", tmp_path)
    rows = read_table(spark, folder, "feed_requests")
    rows.limit(1).write.parquet(str(tmp_path / "unfinished"))
    part = next((tmp_path / "unfinished").glob("*.parquet"))
    (tmp_path / "out" / part.name).write_bytes(part.read_bytes())
    assert spark.read.schema(SCHEMAS["feed_requests"]).parquet(str(tmp_path / "out")).count() == written.count() == rows.count()


def test_totals_published_again_count_once(spark, tmp_path):
    path = str(tmp_path / "totals")
    for batch, n in ((0, 5), (1, 7), (1, 7)):
        spark.createDataFrame([("good", n, batch), ("bad", 1, batch)], "sentiment string, count long, batch_id long").write.mode("append").parquet(path)
    assert sorted(tuple(r) for r in latest_totals(spark, path).collect()) == [("bad", 1), ("good", 7)]


def test_published_articles_are_read_back(spark, tmp_path):
    topic, other = (FolderTopic(str(tmp_path / "topic"), name) for name in ("raw_news", "other"))
    values = spark.createDataFrame([(1, 0, "a"), (1, 1, "b")], "response_id long, position int, value string")
    topic.publish(values)
    other.publish(values.limit(1))
    assert sorted((r["response_id"], r["position"], bytes(r["value"])) for r in topic.read(spark).collect()) == [(1, 0, b"a"), (1, 1, b"b")]


@pytest.mark.parametrize("text, good", [
    ('{"title":"A"}', True), ('{"title":"A","title":"B"}', True), (' {} ', True), ('{"title":"A"} trailing', False),
    ('{"title":"A"}{"title":"B"}', False), ('{"title":"A"},{"title":"B"}', False), ('{"title"', False), ("", False), ("[]", False), (None, False)])
def test_only_one_whole_object_counts(spark, text, good):
    rows = accept_repeated_names(spark.createDataFrame([(text,)], "text string"))
    assert rows.select(is_object(parse_json("text"))).first()[0] is good


def test_articles_keep_long_numbers(spark):
    number = "123456789012345678901234567890123456789012345"
    rows = spark.createDataFrame([(1, 200, f'{{"articles":[{{"title":"A","n":{number}}},null]}}')], "response_id long, status_code int, body string")
    values = [bytes(r["value"]).decode() for r in article_messages(rows.withColumn("requested_at", F.current_timestamp())).orderBy("position").collect()]
    assert number in values[0] and values[1] == "null"


def test_file_path_is_written_plainly(spark, tmp_path):
    place = str(tmp_path / "a b+c")
    spark.range(3).write.parquet(place)
    assert all(os.path.exists(r["file_path"]) for r in with_file_path(spark.read.parquet(place)).collect())
