"""Alerts for sudden bad news on a topic.

A stream counts the distinct headlines of each clock hour and those scored as
negative.  The totals, one row an hour, are compared with the day before and
published after every micro-batch, so a late message corrects its own hour and
the day that follows it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.operators.messages import good_titles
from tidings.plans.model import DEFAULT_SETTINGS, ModelSettings, saved_model
from tidings.session import run_folder
from tidings.sources.tables import stream_table
from tidings.streaming.sinks import latest_totals, publish_totals, run_available
from tidings.streaming.titles import with_sentiment

HOUR_S = 3600
USUAL_HOURS = 24
DEVIATIONS = 3


def hourly_sentiment(records: DataFrame, model: PipelineModel, topic: str = "raw_news") -> DataFrame:
    """``(hour, headlines, negative)``: distinct titles of each clock hour, each scored once an hour; copies of a record change nothing."""
    hour = F.timestamp_seconds(F.floor(F.unix_micros("kafka_ts") / (HOUR_S * 1_000_000)) * HOUR_S)
    good = good_titles(records.where((F.col("topic") == topic) & F.col("kafka_ts").isNotNull()))
    titles = good.select(hour.alias("hour"), "title").dropDuplicates(["hour", "title"])
    return with_sentiment(titles, model).groupBy("hour").agg(F.count("*").alias("headlines"), F.count_if(F.col("sentiment") == "negative").alias("negative"))


def with_alerts(hours: DataFrame) -> DataFrame:
    """Adds ``usual``, the negative share of the 24 hours before, and whether the hour's own share lies far above it.

    The table has one row an hour, so a single task orders it.
    """
    day = Window.orderBy(F.unix_seconds("hour")).rangeBetween(-USUAL_HOURS * HOUR_S, -1)
    usual, headlines = F.col("usual"), F.col("headlines")
    alert = F.col("negative") / headlines > usual + DEVIATIONS * F.sqrt(usual * (1 - usual) / headlines)
    return (hours.withColumn("usual", F.sum("negative").over(day) / F.sum("headlines").over(day))
            .select("hour", "headlines", "negative", "usual", F.coalesce(alert, F.lit(False)).alias("alert")))


def sentiment_alerts(spark: SparkSession, folder: str, settings: ModelSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Hours of the streamed topic with an alert where bad news jumps, published in two runs on one checkpoint."""
    model = saved_model(spark, folder, settings)
    run = run_folder(spark, "sentiment_alerts")
    for _ in range(2):
        hours = hourly_sentiment(stream_table(spark, folder, "news_messages"), model)
        run_available(publish_totals(hours, f"{run}/hours", f"{run}/checkpoint", finish=with_alerts))
    return latest_totals(spark, f"{run}/hours")
