"""Titles of a topic as streams: plain, scored, and the records that hold none.

Records count once by their broker position.  Good records, whose title is a
JSON string, and bad ones with their reason are two streams with a checkpoint
each; where they end is up to the caller: a Parquet folder (``append_files``)
or a relational table (``JdbcTable.append``).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.json import utf8_text
from tidings.operators.messages import classified_messages, dedup_messages, good_titles
from tidings.plans.model import saved_model, score
from tidings.session import run_folder
from tidings.sources.tables import stream_table
from tidings.streaming.sinks import append_files, run_available

BATCH_INTERVAL = {"processingTime": "5 seconds"}

TITLES_SCHEMA = "kafka_partition int, kafka_offset bigint, processed_text string"
ARTICLE = ("title", "source_name", "url", "published_at")
SCORED_SCHEMA = ("kafka_partition int, kafka_offset bigint, title string, source_name string, url string, "
                 "published_at string, prediction double, sentiment string")


def processed_titles(records: DataFrame, topic: str = "raw_news") -> DataFrame:
    """Position and whole title of each good record."""
    good = good_titles(dedup_messages(records.where(F.col("topic") == topic)))
    return good.select("kafka_partition", "kafka_offset", F.col("title").alias("processed_text"))


def bad_records(records: DataFrame, topic: str = "raw_news") -> DataFrame:
    """Records without a usable title, with the reason and the value as text."""
    bad = classified_messages(dedup_messages(records.where(F.col("topic") == topic))).where(F.col("reason").isNotNull())
    return bad.select("topic", "kafka_partition", "kafka_offset", "reason", utf8_text(F.col("value")).alias("value_text"))


def with_sentiment(articles: DataFrame, model: PipelineModel) -> DataFrame:
    """Adds ``prediction`` and ``sentiment`` of each ``title``, none of them null; works on batches and streams."""
    if articles.isStreaming:
        # The forward pass is heavy and its input small, so it is dealt to every core.
        articles = articles.repartition(articles.sparkSession.sparkContext.defaultParallelism)
    scored = score(model, articles.withColumn("news", F.col("title")))
    return scored.select(*articles.columns, "prediction", "sentiment")


def scored_titles(records: DataFrame, model: PipelineModel, topic: str = "raw_news") -> DataFrame:
    """Each good record's position and article fields with its sentiment."""
    good = good_titles(dedup_messages(records.where(F.col("topic") == topic)))
    return with_sentiment(good.select("kafka_partition", "kafka_offset", *ARTICLE), model)


def topic_titles_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Streams ``raw_news`` titles into a table in two runs on one checkpoint, and bad records into another; reads the titles."""
    run = run_folder(spark, "topic_titles_to_table")
    for _ in range(2):
        records = stream_table(spark, folder, "news_messages")
        run_available(append_files(processed_titles(records), f"{run}/titles", f"{run}/checkpoint_titles"))
        run_available(append_files(bad_records(records), f"{run}/quarantine", f"{run}/checkpoint_quarantine"))
    return spark.read.schema(TITLES_SCHEMA).parquet(f"{run}/titles")


def score_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Scores streamed ``raw_news`` titles with the saved model into a table in two runs on one checkpoint; reads the table."""
    model = saved_model(spark, folder)
    run = run_folder(spark, "score_topic_stream")
    for _ in range(2):
        run_available(append_files(scored_titles(stream_table(spark, folder, "news_messages"), model), f"{run}/scored", f"{run}/checkpoint"))
    return spark.read.schema(SCORED_SCHEMA).parquet(f"{run}/scored")


TOPIC_TITLES_TO_TABLE_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value FROM news_messages
           WHERE topic = 'raw_news'),
t AS (SELECT *, try(decode(value)) AS txt FROM m)
SELECT kafka_partition, kafka_offset, json_extract_string(txt, '$.title') AS processed_text
FROM t WHERE try(json_type(txt)) = 'OBJECT' AND try(json_type(txt, '$.title')) = 'VARCHAR'
"""
