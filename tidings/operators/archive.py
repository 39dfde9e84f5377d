"""The polled headline archive: recency, first sightings, daily volume, lineage.

Each poll appends all of its current titles, so one headline recurs over many
polls and a pinned story heads every poll.  Aggregations group by headline or
by day with partial aggregation first, so a hot headline is collapsed on the
map side before the shuffle; distinct counts are planned by Spark as a
two-level aggregation keyed by (group, value), which spreads a hot group's
distinct values across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.text import text_length, without_stop_words, word_tokens
from tidings.operators.common import attach_row
from tidings.operators.messages import dedup_messages, good_titles

QUANTILE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.9, 0.99)


def utc_day(ts: str = "timestamp") -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))


def latest_headlines(archive: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most recently polled rows: timestamp descending, then news ascending, nulls last.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of
    ``n`` rows per partition, never a full sort.
    """
    order = [F.col("timestamp").desc(), F.col("news").asc_nulls_last()]
    top = archive.select("timestamp", "news").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "timestamp", "news")


def latest_by_file(rows_with_paths: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows of the greatest data-file paths (then newest, then by text).

    For archives whose file names sort in write order; Spark names its files
    by partition and a random id, so :func:`latest_headlines` (poll time) is
    the dependable order.
    """
    order = [F.col("file_path").desc(), F.col("timestamp").desc(), F.col("news").asc_nulls_last()]
    top = rows_with_paths.select("timestamp", "news", "file_path").orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "timestamp", "news", "file_path")


def headline_first_seen(archive: DataFrame) -> DataFrame:
    """Per distinct non-null headline: first and last poll time, distinct polls and rows."""
    return (archive.where(F.col("news").isNotNull())
            .groupBy("news")
            .agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"),
                 F.countDistinct("timestamp").alias("polls"), F.count(F.lit(1)).alias("rows")))


def daily_volume(archive: DataFrame) -> DataFrame:
    """Per UTC day: rows, polls, distinct headlines, null titles and headlines first seen that day."""
    days = archive.select(utc_day("timestamp").alias("day"), "timestamp", "news")
    per_day = (days.groupBy("day")
               .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("timestamp").alias("polls"),
                    F.countDistinct("news").alias("headlines"),
                    F.count(F.when(F.col("news").isNull(), 1)).alias("null_titles")))
    first = (archive.where(F.col("news").isNotNull()).groupBy("news").agg(F.min("timestamp").alias("first_ts"))
             .groupBy(utc_day("first_ts").alias("day")).agg(F.count(F.lit(1)).alias("new_headlines")))
    return (per_day.join(first, "day", "left")
            .select("day", "rows", "polls", "headlines", "null_titles",
                    F.coalesce(F.col("new_headlines"), F.lit(0)).cast("long").alias("new_headlines")))


def trending_words(archive: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """Per UTC day, the ``k`` words whose presence in headlines rose most against the ``days`` days before.

    A headline counts once per day, and a word once per headline.  ``rise``
    compares the day with the daily mean before it, each with one headline
    added, so a new word doesn't rise without bound.  Days without a full
    period before them have no rows.  The window over a word's history holds
    one row per day, however often the word occurs.
    """
    headlines = archive.where(F.col("news").isNotNull()).select(utc_day("timestamp").alias("day"), "news")
    words = F.explode(F.array_distinct(without_stop_words(word_tokens(F.col("news"))))).alias("word")
    counts = headlines.distinct().select("day", words).groupBy("day", "word").agg(F.count(F.lit(1)).alias("headlines"))
    history = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("headlines").over(history), F.lit(0)))
    rise = (days * (F.col("headlines") + 1)).cast("double") / (F.col("before") + days)
    counts = (attach_row(counts.withColumn("rise", rise), headlines.agg(F.min("day").alias("first_day")))
              .where(F.col("day") >= F.date_add("first_day", days)))
    order = Window.partitionBy("day").orderBy(F.col("rise").desc(), F.col("headlines").desc(), F.col("word"))
    return (counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("day", "rank", "word", "headlines", "before", "rise"))


def compare_routes(archive: DataFrame, messages: DataFrame, topic: str = "raw_news") -> DataFrame:
    """Per distinct headline, whether it came by the archive, the topic or both, since when and how often.

    Redelivered records count once; records without a title are left out.
    Both sides are collapsed to one row per headline before they are joined.
    """
    polled = (archive.where(F.col("news").isNotNull()).groupBy("news")
              .agg(F.min("timestamp").alias("archive_first"), F.count(F.lit(1)).alias("archive_rows")))
    received = (good_titles(dedup_messages(messages.where(F.col("topic") == topic))).groupBy(F.col("title").alias("news"))
                .agg(F.min("kafka_ts").alias("topic_first"), F.count(F.lit(1)).alias("messages")))
    route = F.when(F.col("messages").isNull(), "archive").when(F.col("archive_rows").isNull(), "topic").otherwise("both")
    return polled.join(received, "news", "full").select(
        "news", route.alias("route"), "archive_first", "topic_first",
        F.coalesce("archive_rows", F.lit(0)).alias("archive_rows"), F.coalesce("messages", F.lit(0)).alias("messages"))


def approx_distinct_per_day(archive: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null headlines per UTC day.

    ``relative_sd`` 0.01 keeps the estimate well inside 5% of the exact count
    while each day's sketch stays a few kilobytes, merged on the map side.
    """
    return (archive.where(F.col("news").isNotNull())
            .groupBy(utc_day("timestamp").alias("day"))
            .agg(F.approx_count_distinct("news", rsd=relative_sd).cast("double").alias("distinct_estimate")))


def approx_length_quantiles(archive: DataFrame, probabilities: tuple[float, ...] = QUANTILE_PROBABILITIES,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of headline length (code points), rank error about 1/accuracy of n.

    ``percentile_approx`` keeps a mergeable sketch per partition, so no sort or
    shuffle of the lengths happens; every estimate is a length that occurs.
    """
    lengths = archive.where(F.col("news").isNotNull()).select(text_length(F.col("news")).alias("n"))
    q = lengths.agg(F.percentile_approx("n", list(probabilities), accuracy).alias("q"))
    return (q.where(F.col("q").isNotNull())
            .select(F.posexplode("q").alias("i", "length_estimate"))
            .select(F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"),
                    F.col("length_estimate").cast("int").alias("length_estimate")))


def with_file_path(rows: DataFrame) -> DataFrame:
    """Adds ``file_path``: the full path of the data file each row was read from.

    ``rows`` must come straight from a file scan, which exposes the hidden
    ``_metadata`` column; a local ``file:`` scheme is stripped and
    escaped characters are written plainly.
    """
    path = F.col("_metadata.file_path")
    plain = F.url_decode(F.replace(F.regexp_replace(path, r"^file:(//)?", ""), F.lit("+"), F.lit("%2B")))
    return rows.withColumn("file_path", plain)


def partition_by_date(archive: DataFrame, target: str) -> None:
    """Writes the archive partitioned by UTC poll date; filters on ``poll_date`` prune folders.

    No shuffle: the archive is appended in poll order, so each input split
    spans few days and its task writes few partition folders; a busy day is
    spread over many tasks instead of one.  ``maxRecordsPerFile`` caps files.
    ``target`` must not exist yet.
    """
    (archive.withColumn("poll_date", utc_day("timestamp"))
     .write.mode("errorifexists").option("maxRecordsPerFile", 5_000_000)
     .partitionBy("poll_date").parquet(target))


def read_partitioned_archive(spark: SparkSession, target: str) -> DataFrame:
    """The date-partitioned archive read back: timestamp, news, poll_date."""
    return spark.read.parquet(target).select("timestamp", "news", "poll_date")

