"""Jobs over the polled headline archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import archive as ops
from tidings.operators import nearest
from tidings.operators.features import vocabulary_gap
from tidings.plans.corpus import _STOP_LIST_SQL, _WORD_TOKENS_SQL
from tidings.plans.messages import DECODE_ARTICLES_SQL
from tidings.plans.model import complete_rows
from tidings.session import run_folder
from tidings.sources.tables import HEADLINE_ARCHIVE, read_table

_UTC_DAY_SQL = "CAST(timezone('UTC', timestamp) AS DATE)"


def headlines(spark: SparkSession, folder: str) -> DataFrame:
    """The headline archive table."""
    return read_table(spark, folder, "headline_archive")


def archive_vocabulary_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, how much of the headlines' wording the model's corpus lacks, and how much of that it takes for other words."""
    polled = headlines(spark, folder).where("news IS NOT NULL").select(ops.utc_day().alias("day"), "news")
    return vocabulary_gap(polled, complete_rows(read_table(spark, folder, "labelled_news")))


def latest_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """The five most recently polled archive rows."""
    return ops.latest_headlines(headlines(spark, folder))


LATEST_HEADLINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, news ASC NULLS LAST) AS INTEGER) AS rank, timestamp, news
FROM headline_archive QUALIFY rank <= 5
"""


def headline_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct headline: first and last sighting, polls and rows."""
    return ops.headline_first_seen(headlines(spark, folder))


HEADLINE_FIRST_SEEN_SQL = """
SELECT news, min(timestamp) AS first_seen, max(timestamp) AS last_seen, count(DISTINCT timestamp) AS polls,
       count(*) AS rows
FROM headline_archive WHERE news IS NOT NULL GROUP BY news
"""


def daily_headline_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day: rows, polls, distinct, new and null headlines."""
    return ops.daily_volume(headlines(spark, folder))


DAILY_HEADLINE_VOLUME_SQL = f"""
WITH d AS (SELECT {_UTC_DAY_SQL} AS day, timestamp, news FROM headline_archive),
f AS (SELECT CAST(timezone('UTC', min(timestamp)) AS DATE) AS day FROM headline_archive
      WHERE news IS NOT NULL GROUP BY news),
n AS (SELECT day, count(*) AS new_headlines FROM f GROUP BY day)
SELECT d.day, count(*) AS rows, count(DISTINCT timestamp) AS polls, count(DISTINCT news) AS headlines,
       count(*) FILTER (WHERE news IS NULL) AS null_titles, coalesce(max(n.new_headlines), 0) AS new_headlines
FROM d LEFT JOIN n ON n.day = d.day GROUP BY d.day
"""


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, the ten words that rose most in the headlines against the week before."""
    return ops.trending_words(headlines(spark, folder))


TRENDING_WORDS_SQL = f"""
WITH h AS (SELECT DISTINCT {_UTC_DAY_SQL} AS day, news FROM headline_archive WHERE news IS NOT NULL),
w AS (SELECT day, unnest(list_distinct(list_filter({_WORD_TOKENS_SQL},
                                                   lambda x: NOT list_contains({_STOP_LIST_SQL}, lower(x))))) AS word FROM h),
c AS (SELECT day, word, count(*) AS headlines FROM w GROUP BY day, word),
b AS (SELECT c.day, c.word, c.headlines, CAST(coalesce(sum(p.headlines), 0) AS BIGINT) AS before
      FROM c LEFT JOIN c AS p ON p.word = c.word AND p.day BETWEEN c.day - 7 AND c.day - 1
      GROUP BY c.day, c.word, c.headlines),
r AS (SELECT *, CAST(7 * (headlines + 1) AS DOUBLE) / (before + 7) AS rise FROM b
      WHERE day >= (SELECT min(day) FROM h) + 7)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, headlines DESC, word) AS INTEGER) AS rank,
       word, headlines, before, rise
FROM r QUALIFY rank <= 10
"""


def compare_ingest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Which headlines reached the archive, the topic or both, and when each first had them."""
    return ops.compare_routes(headlines(spark, folder), read_table(spark, folder, "news_messages"))


COMPARE_INGEST_ROUTES_SQL = f"""
WITH a AS (SELECT news, min(timestamp) AS archive_first, count(*) AS archive_rows FROM headline_archive
           WHERE news IS NOT NULL GROUP BY news),
k AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts FROM news_messages),
t AS (SELECT title AS news, min(kafka_ts) AS topic_first, count(*) AS messages
      FROM ({DECODE_ARTICLES_SQL}) JOIN k USING (topic, kafka_partition, kafka_offset)
      WHERE topic = 'raw_news' AND title IS NOT NULL GROUP BY title)
SELECT news, CASE WHEN messages IS NULL THEN 'archive' WHEN archive_rows IS NULL THEN 'topic' ELSE 'both' END AS route,
       archive_first, topic_first, coalesce(archive_rows, 0) AS archive_rows, coalesce(messages, 0) AS messages
FROM a FULL JOIN t USING (news)
"""


def enrich_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every archive row with the outlet, link and times of the topic's article of that title nearest in time."""
    return nearest.enrich_archive(headlines(spark, folder), read_table(spark, folder, "news_messages"))


ENRICH_ARCHIVE_SQL = f"""
WITH k AS (SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts FROM news_messages),
t AS (SELECT * FROM ({DECODE_ARTICLES_SQL}) JOIN k USING (topic, kafka_partition, kafka_offset) WHERE topic = 'raw_news' AND title IS NOT NULL),
a AS (SELECT DISTINCT timestamp, news FROM headline_archive),
n AS (SELECT timestamp, news, source_name, url, published_at, kafka_ts AS article_ts FROM a JOIN t ON title = news
      QUALIFY row_number() OVER (PARTITION BY timestamp, news ORDER BY abs(epoch_us(kafka_ts) - epoch_us(timestamp)), kafka_ts,
                                 kafka_partition, kafka_offset) = 1)
SELECT timestamp, news, source_name, url, published_at, article_ts FROM headline_archive LEFT JOIN n USING (timestamp, news)
"""


def approx_distinct_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, a HyperLogLog estimate of distinct headlines."""
    return ops.approx_distinct_per_day(headlines(spark, folder))


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of headline length with bounded rank error."""
    return ops.approx_length_quantiles(headlines(spark, folder))


def partition_archive_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrites the archive partitioned by UTC poll date and reads the folder back."""
    target = run_folder(spark, "archive_by_date")
    ops.partition_by_date(headlines(spark, folder), target)
    return ops.read_partitioned_archive(spark, target)


PARTITION_ARCHIVE_BY_DATE_SQL = f"SELECT timestamp, news, {_UTC_DAY_SQL} AS poll_date FROM headline_archive"


def tag_source_files(spark: SparkSession, archive_folder: str) -> DataFrame:
    """Archive rows of a folder of Parquet files, each tagged with the file it came from."""
    rows = spark.read.schema(HEADLINE_ARCHIVE).parquet(archive_folder)
    return ops.with_file_path(rows).select("timestamp", "news", "file_path")
