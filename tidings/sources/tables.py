"""The stored tables of the product and their declared schemas.

Each table is Parquet.  Reading with a declared schema skips footer-driven
inference surprises and gives streaming readers the schema they require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("interval_s", T.IntegerType()),
])

FEED_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

NEWS_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

HEADLINE_ARCHIVE = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("news", T.StringType()),
])

LABELLED_NEWS = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("news", T.StringType()),
])

REVIEWED_PREDICTIONS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
    T.StructField("news", T.StringType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "feed_requests": FEED_REQUESTS,
    "feed_responses": FEED_RESPONSES,
    "news_messages": NEWS_MESSAGES,
    "headline_archive": HEADLINE_ARCHIVE,
    "labelled_news": LABELLED_NEWS,
    "reviewed_predictions": REVIEWED_PREDICTIONS,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a table's Parquet files.

    The table is one file or a folder of files; new files are picked up as they
    land, so a table that grows by appended files behaves as an unbounded
    source.  The stream source records processed files in the
    checkpoint; a restart resumes with unseen files only.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A file stream takes a single file only as a pattern.
    return reader.parquet(table_path(folder, name).removesuffix(".parquet") + "[.]parquet")


def stream_folder(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of Parquet files holding rows of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
