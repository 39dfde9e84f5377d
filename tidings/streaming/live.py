"""Live sentiment counts: the table behind a dashboard.

A streaming ``groupBy(prediction).count()`` keeps one state row per class;
in complete mode every micro-batch emits the whole (tiny) result, which is
published as the newest totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.features import label_index
from tidings.operators.predictions import with_names
from tidings.session import checkpointed, run_folder
from tidings.sources.tables import read_table, stream_table
from tidings.streaming.sinks import latest_totals, publish_totals, run_available


def live_counts(predictions: DataFrame) -> DataFrame:
    """Running number of streamed predictions per class."""
    return predictions.groupBy("prediction").agg(F.count(F.lit(1)).alias("count"))


def live_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running class counts over the streamed predictions, read from the published totals and named as in the corpus."""
    run = run_folder(spark, "live_sentiment_counts")
    names = checkpointed(label_index(read_table(spark, folder, "labelled_news")))
    run_available(publish_totals(live_counts(stream_table(spark, folder, "reviewed_predictions")), f"{run}/counts", f"{run}/checkpoint"))
    return with_names(latest_totals(spark, f"{run}/counts"), names, "prediction", "sentiment").select("prediction", "sentiment", "count")


LIVE_SENTIMENT_COUNTS_SQL = """
WITH idx AS (
  SELECT label, CAST(row_number() OVER (ORDER BY count DESC, label ASC) - 1 AS DOUBLE) AS label_index
  FROM (SELECT label, count(*) AS count FROM labelled_news WHERE label IS NOT NULL GROUP BY label)),
c AS (SELECT prediction, count(*) AS count FROM reviewed_predictions GROUP BY prediction)
SELECT c.prediction, idx.label AS sentiment, c.count FROM c LEFT JOIN idx ON idx.label_index = c.prediction
"""
