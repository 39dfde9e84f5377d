"""Broker topics: Kafka when the connector is on the classpath, Parquet folders otherwise.

``KafkaTopic`` maps Spark's Kafka source and sink columns to and from the shape
of the ``news_messages`` table (topic, kafka_partition, kafka_offset, kafka_ts,
msg_key, value).  ``FolderTopic`` keeps published articles in a Parquet folder,
which serves where no broker is reachable.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.session import path_exists

RECORDS = "topic string, response_id long, position int, value binary"


def from_kafka_rows(rows: DataFrame) -> DataFrame:
    """Spark Kafka source columns renamed to the broker-record shape."""
    return rows.select(
        F.col("topic"), F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"), F.col("key").alias("msg_key"), F.col("value"))


@dataclass
class KafkaTopic:
    """A Kafka topic reached through Spark's Kafka connector."""

    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)

    def _reader_options(self, starting: str) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.servers, "subscribe": self.topic, "startingOffsets": starting}
        opts.update(self.options)
        return opts

    def subscribe(self, spark: SparkSession, starting: str = "latest") -> DataFrame:
        """Stream of records; ``latest`` delivers only records published after the query starts.

        With a checkpoint the query resumes from its committed offsets and
        ``startingOffsets`` applies only to its first run.
        """
        return from_kafka_rows(spark.readStream.format("kafka").options(**self._reader_options(starting)).load())

    def read(self, spark: SparkSession, starting: str = "earliest") -> DataFrame:
        """Batch read of the retained records."""
        return from_kafka_rows(spark.read.format("kafka").options(**self._reader_options(starting)).load())

    def publish(self, values: DataFrame) -> None:
        """Writes one keyless record per row of ``values`` (column ``value``)."""
        (values.select(F.col("value").cast("binary").alias("value"))
         .write.format("kafka").option("kafka.bootstrap.servers", self.servers).option("topic", self.topic)
         .options(**self.options).save())


@dataclass
class FolderTopic:
    """A topic kept as a Parquet folder of ``RECORDS``, where no broker is reachable.

    A record is known by the response and place that its article comes from.
    """

    path: str
    topic: str

    def publish(self, messages: DataFrame) -> None:
        """Appends one keyless record per row of ``(response_id, position, value)``."""
        self.records(messages).write.mode("append").parquet(self.path)

    def records(self, messages: DataFrame) -> DataFrame:
        """The rows as they are stored; a stream of them can be appended to an own folder."""
        return messages.select(F.lit(self.topic).alias("topic"), "response_id", "position", F.col("value").cast("binary").alias("value"))

    def read(self, spark: SparkSession) -> DataFrame:
        """Batch read of every record in the folder."""
        return spark.read.schema(RECORDS).parquet(self.path).where(F.col("topic") == self.topic)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream of the records of new files as they land; a folder without any is made first."""
        if not path_exists(spark, self.path):
            spark.createDataFrame([], RECORDS).write.parquet(self.path)
        return spark.readStream.schema(RECORDS).parquet(self.path).where(F.col("topic") == self.topic)
