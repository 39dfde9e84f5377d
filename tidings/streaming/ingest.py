"""Ingestion streams: land broker records, replay a topic, archive feed polls.

Every query keeps a checkpoint: the source offsets (Kafka offsets or the
list of processed files), the de-duplication state and the sink's commit
log.  A stopped query restarted on the same checkpoint resumes after its last
committed batch, and the file sink's log keeps a batch that is re-run after a
failure from being written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.functions.json import string_member
from tidings.operators.messages import dedup_messages, with_article
from tidings.operators.responses import headline_rows
from tidings.session import path_exists, run_folder
from tidings.sources.tables import HEADLINE_ARCHIVE, NEWS_MESSAGES, stream_table
from tidings.streaming.sinks import append_files, run_available

POLL_INTERVAL = "600 seconds"

LANDED_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value binary"
REPLAY_SCHEMA = ("kafka_partition int, kafka_offset bigint, kafka_ts timestamp, is_corrupt boolean, "
                 "title string, source_name string")


def land_records(records: DataFrame, target: str, checkpoint: str, topic: str = "raw_news",
                 trigger: dict | None = None) -> StreamingQuery:
    """Appends each distinct record of ``topic`` (raw bytes kept) to a Parquet folder."""
    rows = dedup_messages(records.where(F.col("topic") == topic))
    return append_files(rows, target, checkpoint, trigger)


def replay_decoded(records: DataFrame, target: str, checkpoint: str, topic: str = "news",
                   trigger: dict | None = None) -> StreamingQuery:
    """Decodes each distinct record of ``topic`` into title and source, appended to a Parquet folder."""
    rows = with_article(dedup_messages(records.where(F.col("topic") == topic)))
    decoded = rows.select(
        "kafka_partition", "kafka_offset", "kafka_ts", "is_corrupt",
        F.when(~F.col("is_corrupt"), string_member(F.col("_article"), "$.title")).alias("title"),
        F.when(~F.col("is_corrupt"), string_member(F.col("_article"), "$.source.name")).alias("source_name"))
    return append_files(decoded, target, checkpoint, trigger)


def archive_polls(responses: DataFrame, target: str, checkpoint: str, interval: str = POLL_INTERVAL,
                  catch_up: bool = False) -> StreamingQuery:
    """Appends every title of each usable poll, stamped with its poll time, to the archive folder.

    The trigger interval is the poll cadence: one micro-batch, and so one set
    of archive files, per interval rather than per response.  ``catch_up``
    instead consumes what is available now and stops (a backfill run).
    """
    trigger = {"availableNow": True} if catch_up else {"processingTime": interval}
    return append_files(headline_rows(responses), target, checkpoint, trigger)


def after_end_offsets(records: DataFrame, end_offsets: DataFrame) -> DataFrame:
    """Records past the end offsets a subscription saw when it started (Kafka's ``latest``).

    ``end_offsets`` has one row per (topic, partition); a partition missing
    from it is new, so all of its records are delivered.
    """
    ends = end_offsets.select("topic", "kafka_partition", F.col("kafka_offset").alias("_end"))
    return (records.join(F.broadcast(ends), ["topic", "kafka_partition"], "left")
            .where(F.col("_end").isNull() | (F.col("kafka_offset") > F.col("_end"))).drop("_end"))


def end_offsets(records: DataFrame, topic: str = "raw_news") -> DataFrame:
    """Last offset per partition of a topic, from a batch read of its records."""
    return (records.where(F.col("topic") == topic).groupBy("topic", "kafka_partition")
            .agg(F.max("kafka_offset").alias("kafka_offset")))


def restart_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Lands ``raw_news`` records in two runs on one checkpoint and reads the landed folder.

    The second run finds no new input and must add nothing; new files of the
    table arriving between runs would be picked up by the next run.
    """
    run = run_folder(spark, "restart_ingest")
    for _ in range(2):
        run_available(land_records(stream_table(spark, folder, "news_messages"), f"{run}/landed", f"{run}/checkpoint"))
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{run}/landed")


def replay_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Replays topic ``news`` from its earliest record, decoded, in two runs on one checkpoint."""
    run = run_folder(spark, "replay_topic")
    for _ in range(2):
        run_available(replay_decoded(stream_table(spark, folder, "news_messages"), f"{run}/decoded", f"{run}/checkpoint"))
    return spark.read.schema(REPLAY_SCHEMA).parquet(f"{run}/decoded")


def poll_to_archive(spark: SparkSession, folder: str, interval: str = POLL_INTERVAL) -> DataFrame:
    """Archives the titles of streamed feed responses, stopping and restarting once, and reads the archive."""
    run = run_folder(spark, "poll_to_archive")
    for _ in range(2):
        run_available(archive_polls(stream_table(spark, folder, "feed_responses"), f"{run}/archive",
                                    f"{run}/checkpoint", interval, catch_up=True))
    return spark.read.schema(HEADLINE_ARCHIVE).parquet(f"{run}/archive")


def deliver_latest(spark: SparkSession, records: str, place: str, topic: str = "raw_news", trigger: dict | None = None) -> StreamingQuery:
    """Appends to ``place``/delivered the records that reach ``topic`` after the subscription began.

    ``records`` is a folder that broker records land in.  The first call for a
    ``place`` notes where each partition ends; later calls deliver everything
    beyond that which was not delivered yet.
    """
    start = f"{place}/start"
    if not path_exists(spark, start):
        end_offsets(spark.read.schema(NEWS_MESSAGES).parquet(records), topic).write.parquet(start)
    arriving = spark.readStream.schema(NEWS_MESSAGES).parquet(records).where(F.col("topic") == topic)
    new = after_end_offsets(arriving, spark.read.parquet(start))
    return append_files(dedup_messages(new), f"{place}/delivered", f"{place}/checkpoint", trigger)


RESTART_INGEST_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value FROM news_messages WHERE topic = 'raw_news'
"""

REPLAY_TOPIC_SQL = """
WITH m AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value FROM news_messages
           WHERE topic = 'news'),
t AS (SELECT *, try(decode(value)) AS txt FROM m),
p AS (SELECT *, coalesce(try(json_type(txt)) = 'OBJECT', false) AS ok FROM t)
SELECT kafka_partition, kafka_offset, kafka_ts, NOT ok AS is_corrupt,
       CASE WHEN ok AND try(json_type(txt, '$.title')) = 'VARCHAR' THEN json_extract_string(txt, '$.title') END
         AS title,
       CASE WHEN ok AND try(json_type(txt, '$.source.name')) = 'VARCHAR'
            THEN json_extract_string(txt, '$.source.name') END AS source_name
FROM p
"""

POLL_TO_ARCHIVE_SQL = """
WITH u AS (SELECT requested_at, CAST(json_extract(body, '$.articles') AS JSON[]) AS articles FROM feed_responses
           WHERE status_code = 200 AND try(json_type(body)) = 'OBJECT'
             AND try(json_type(body, '$.articles')) = 'ARRAY'),
a AS (SELECT requested_at, unnest(articles) AS article FROM u)
SELECT requested_at AS timestamp,
       CASE WHEN try(json_type(article, '$.title')) = 'VARCHAR' THEN json_extract_string(article, '$.title') END
         AS news
FROM a
"""
