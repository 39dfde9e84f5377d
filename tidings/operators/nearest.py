"""Articles for archived headlines: of those with the same title the one nearest in time.

A headline that is polled for weeks has no end of rows, so its history is cut
into stretches of time.  Each stretch is told the last article before it and
the first one after it, and is then matched by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.operators.messages import good_titles

STRETCH_US = 3_600_000_000
FOUND = ("source_name", "url", "published_at")


def titled_articles(messages: DataFrame, topic: str = "raw_news") -> DataFrame:
    """``(news, at, article)``: one article for each title and broker time, that of the lowest position.

    Copies of a record are equal, so they need no step of their own.
    """
    good = good_titles(messages.where((F.col("topic") == topic) & F.col("kafka_ts").isNotNull()))
    at = F.unix_micros("kafka_ts").alias("at")
    article = F.struct(at, "kafka_partition", "kafka_offset", *FOUND)
    return good.groupBy(F.col("title").alias("news"), at).agg(F.min(article).alias("article"))


def _neighbours(articles: DataFrame, polled: DataFrame) -> DataFrame:
    """For each stretch with polled rows the last article before it and the first one after it, as articles of that stretch."""
    none = F.lit(None).cast(articles.schema["article"].dataType)
    held = (articles.select("news", "stretch", "article", F.lit(False).alias("polled"))
            .unionAll(polled.select("news", "stretch", none, F.lit(True)))
            .groupBy("news", "stretch").agg(F.min("article").alias("first"), F.max("article").alias("last"), F.max("polled").alias("polled")))
    history = Window.partitionBy("news").rowsBetween(Window.unboundedPreceding, -1)
    around = held.withColumns({"before": F.max("last").over(history.orderBy("stretch")), "after": F.min("first").over(history.orderBy(F.desc("stretch")))})
    return (around.where("polled").select("news", "stretch", F.explode(F.array("before", "after")).alias("article")).where("article IS NOT NULL")
            .select("news", F.col("article.at").alias("at"), "article", "stretch"))


def enrich_archive(archive: DataFrame, messages: DataFrame, stretch_us: int = STRETCH_US) -> DataFrame:
    """Every archive row with outlet, link, publication and broker time of the article with its title that is nearest in time.

    Of two equally near ones the earlier counts.  Rows without a title or
    without an article keep nulls; repeated rows repeat.
    """
    stretch = F.floor(F.col("at") / stretch_us).alias("stretch")
    articles = titled_articles(messages).select("news", "at", "article", stretch)
    rows = archive.select("timestamp", "news")
    polled = rows.where("news IS NOT NULL").withColumn("at", F.unix_micros("timestamp")).select("*", stretch)
    known = articles.unionByName(_neighbours(articles, polled))
    together = polled.unionByName(known, allowMissingColumns=True)
    sides = Window.partitionBy("news", "stretch")
    # Growing frames take time in proportion to the rows, frames that shrink would take its square.
    matched = (together.withColumn("before", F.max("article").over(sides.orderBy("at")))
               .withColumn("after", F.min("article").over(sides.orderBy(F.desc("at")))).where("timestamp IS NOT NULL"))
    later = F.col("before").isNull() | (F.col("after.at") - F.col("at") < F.col("at") - F.col("before.at"))
    found = matched.select("timestamp", "news", F.when(later, F.col("after")).otherwise(F.col("before")).alias("article"))
    untitled = rows.where("news IS NULL").withColumn("article", F.lit(None).cast(found.schema["article"].dataType))
    return found.unionAll(untitled).select("timestamp", "news", *[f"article.{name}" for name in FOUND], F.timestamp_micros("article.at").alias("article_ts"))
