"""Where streams end: Parquet folders, relational tables and small published tables.

Spark's file sink lists the files of each committed micro-batch beside them, so
a batch that was half written or is run again counts once.  ``JdbcTable``
appends to a relational table through Spark's JDBC writer (batched inserts, one
transaction per partition); a replayed batch can insert twice there, so its
rows carry their broker position for de-duplication.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


def append_files(rows: DataFrame, target: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Appends a stream to a Parquet folder, each micro-batch once; by default what is available now, then stops."""
    return (rows.writeStream.format("parquet").outputMode("append").option("path", target).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def publish_totals(totals: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                   finish: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> StreamingQuery:
    """Publishes the whole small result of a streaming aggregate, as ``finish`` turns it, after each micro-batch; see :func:`latest_totals`."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        finish(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).coalesce(1).write.mode("append").parquet(target)

    return (totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def latest_totals(spark: SparkSession, target: str) -> DataFrame:
    """The result published last; one that was published twice after a stop counts once."""
    published = spark.read.parquet(target)
    return published.where(F.col("batch_id") == published.agg(F.max("batch_id")).first()[0]).drop("batch_id").distinct()


@dataclass
class JdbcTable:
    """A relational table reached over JDBC."""

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 1000

    def append(self, rows: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Appends every micro-batch of a stream."""
        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.jdbc(self.url, self.table, mode="append", properties={"batchsize": str(self.batch_size), **self.properties})

        return rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)


def run_available(query: StreamingQuery) -> None:
    """Waits for an ``availableNow`` query to finish and surfaces its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
