"""Headlines once per time bound, however late they arrive.

Every headline's time line is cut into cells as long as the bound, so a cell
needs one kept row at most and can only conflict with its two neighbours.
Each micro-batch fills first the even cells, then the odd ones; no two filled
at once can be too close.  Both steps are joins by headline and cell, which
spread a headline that every poll repeats.

The table of kept rows is the memory: a batch reads the days around its own
rows and no streaming state is held.  Late rows are therefore treated like any
other, and a batch that is repeated after a stop finds its rows and adds none.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.session import path_exists, run_folder
from tidings.sources.tables import stream_table
from tidings.streaming.sinks import run_available

DAY_US = 86_400_000_000
BOUND = datetime.timedelta(hours=24)
KEPT_SCHEMA = "timestamp timestamp, news string, day long"


def _day(micros: F.Column) -> F.Column:
    return F.floor(micros / DAY_US).cast("long")


def keep_unrepeated(batch: DataFrame, table: str, bound: datetime.timedelta = BOUND) -> None:
    """Appends to the Parquet folder ``table`` those rows of ``(timestamp, news)`` that no kept row of their headline is near.

    Afterwards kept rows of one headline are more than ``bound`` apart, and
    every row of the batch has one at most ``bound`` away, earlier or later.
    Rows without a time or headline are left out; repeated rows count once.
    """
    spark, width = batch.sparkSession, bound // datetime.timedelta(microseconds=1)
    at = F.unix_micros("timestamp")
    rows = (batch.where("timestamp IS NOT NULL AND news IS NOT NULL").select("timestamp", "news").distinct()
            .withColumns({"at": at, "cell": F.floor(at / width).cast("long")}).persist())
    around = F.explode(F.sequence(_day(F.col("at") - width), _day(F.col("at") + width)))
    days = [r["day"] for r in rows.select(around.alias("day")).distinct().collect()]
    for parity in (0, 1):
        fresh = rows.where(F.pmod("cell", F.lit(2)) == parity)
        if path_exists(spark, table):
            cell = F.floor(at / width).cast("long")
            kept = (spark.read.schema(KEPT_SCHEMA).parquet(table).where(F.col("day").isin(days))
                    .select(F.col("news").alias("kept_news"), at.alias("kept_at"), F.explode(F.sequence(cell - 1, cell + 1)).alias("kept_cell")))
            near = (F.col("news") == F.col("kept_news")) & (F.col("cell") == F.col("kept_cell")) & (F.abs(F.col("at") - F.col("kept_at")) <= width)
            fresh = fresh.join(kept, near, "left_anti")
        (fresh.groupBy("news", "cell").agg(F.min("timestamp").alias("timestamp")).select("timestamp", "news", _day(at).alias("day"))
         .hint("rebalance", "day").write.partitionBy("day").mode("append").parquet(table))
    rows.unpersist()


def unrepeated_headlines(headlines: DataFrame, table: str, checkpoint: str, bound: datetime.timedelta = BOUND,
                         trigger: dict | None = None) -> StreamingQuery:
    """Keeps :func:`keep_unrepeated` of every micro-batch of streamed headlines."""
    return (headlines.writeStream.foreachBatch(lambda batch, _: keep_unrepeated(batch, table, bound))
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def dedup_headlines_within_watermark(spark: SparkSession, folder: str, bound: datetime.timedelta = BOUND) -> DataFrame:
    """The polled headlines without those polled again within ``bound``, streamed into a table."""
    run = run_folder(spark, "dedup_headlines")
    for _ in range(2):  # the second run resumes from the checkpoint and adds nothing
        run_available(unrepeated_headlines(stream_table(spark, folder, "headline_archive"), f"{run}/kept", f"{run}/checkpoint", bound))
    return spark.read.schema(KEPT_SCHEMA).parquet(f"{run}/kept").select("timestamp", "news")
