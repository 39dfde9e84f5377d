"""Jobs over feed responses: usable article lists, titles, health and broker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import responses as ops
from tidings.session import run_folder
from tidings.sources import broker, feed
from tidings.sources.tables import read_table


def responses(spark: SparkSession, folder: str) -> DataFrame:
    """The feed responses table."""
    return read_table(spark, folder, "feed_responses")


_USABLE_SQL = """
SELECT *, CAST(json_extract(body, '$.articles') AS JSON[]) AS articles FROM feed_responses
WHERE status_code = 200 AND try(json_type(body)) = 'OBJECT' AND try(json_type(body, '$.articles')) = 'ARRAY'
"""


def filter_ok_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses that carry an article list, with its length."""
    return ops.ok_responses(responses(spark, folder))


FILTER_OK_RESPONSES_SQL = f"""
SELECT response_id, requested_at, CAST(len(articles) AS INTEGER) AS article_count FROM ({_USABLE_SQL})
"""


def response_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered titles of every usable response, null titles kept."""
    return ops.response_titles(responses(spark, folder))


RESPONSE_TITLES_SQL = f"""
SELECT response_id, requested_at,
       [CASE WHEN try(json_type(a, '$.title')) = 'VARCHAR' THEN json_extract_string(a, '$.title') END
        FOR a IN articles] AS titles
FROM ({_USABLE_SQL})
"""


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per request and status: usable, empty and corrupt responses and article totals."""
    return ops.feed_health(responses(spark, folder), read_table(spark, folder, "feed_requests"))


FEED_HEALTH_SQL = """
WITH p AS (
  SELECT *, try(json_type(body)) = 'OBJECT' AS obj, try(json_type(body, '$.articles')) AS akind,
         CASE WHEN try(json_type(body, '$.articles')) = 'ARRAY' THEN json_array_length(body, '$.articles') END AS n
  FROM feed_responses),
k AS (
  SELECT *, status_code = 200 AND coalesce(obj, false) AND akind = 'ARRAY' AND n > 0 AS is_usable,
         status_code = 200 AND coalesce(obj, false) AND (akind IS NULL OR (akind = 'ARRAY' AND n = 0)) AS is_empty
  FROM p)
SELECT k.request_id, status_code, r.country, r.category, count(*) AS responses,
       count(*) FILTER (WHERE is_usable) AS usable, count(*) FILTER (WHERE is_empty) AS empty,
       count(*) FILTER (WHERE status_code = 200 AND NOT is_usable AND NOT is_empty) AS corrupt,
       coalesce(sum(n) FILTER (WHERE is_usable), 0) AS articles,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM k LEFT JOIN feed_requests r ON r.request_id = k.request_id
GROUP BY k.request_id, status_code, r.country, r.category
"""


def feed_to_topic(spark: SparkSession, folder: str, target: broker.KafkaTopic | None = None) -> DataFrame:
    """One keyless JSON message per article of each usable response, published to ``raw_news``.

    Corrupt status-200 responses and skipped responses per status are written
    next to the published messages as reports.  Without ``target`` the topic
    is a Parquet folder under the session's checkpoint folder.
    """
    resp = responses(spark, folder)
    messages = ops.article_messages(resp)
    run = run_folder(spark, "feed_to_topic")
    topic = target or broker.FolderTopic(f"{run}/topic", "raw_news")
    topic.publish(messages)
    ops.corrupt_responses(resp).write.parquet(f"{run}/corrupt_responses")
    ops.skipped_by_status(resp).write.parquet(f"{run}/skipped_by_status")
    return messages


def fetch_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Status and raw body for each configured request, answered from the recorded polls.

    ``tidings.sources.feed.fetch`` with an ``HttpTransport`` runs the same
    request table against a live endpoint.
    """
    return feed.replay(read_table(spark, folder, "feed_requests"), responses(spark, folder))


def fetch_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The latest business titles for the country of each configured request, or null when their fetch failed.

    Live, ``feed.fetch(..., category="business", page_size=100)`` asks for up to 100.
    """
    return feed.titles_or_null(feed.replay_category(read_table(spark, folder, "feed_requests"), responses(spark, folder), "business"))


FETCH_FEED_SQL = """
WITH l AS (SELECT request_id, requested_at, status_code, body,
                  row_number() OVER (PARTITION BY request_id ORDER BY requested_at DESC, response_id DESC) AS k
           FROM feed_responses)
SELECT r.request_id, l.requested_at AS fetched_at, l.status_code, l.body
FROM feed_requests r LEFT JOIN l ON l.request_id = r.request_id AND l.k = 1
"""

FETCH_TITLES_SQL = """
WITH l AS (SELECT q.country, r.status_code, r.body,
                  row_number() OVER (PARTITION BY q.country ORDER BY r.requested_at DESC, r.response_id DESC) AS k
           FROM feed_responses r JOIN feed_requests q ON q.request_id = r.request_id WHERE q.category = 'business'),
f AS (SELECT r.request_id, l.status_code, l.body FROM feed_requests r LEFT JOIN l ON l.country = r.country AND l.k = 1),
u AS (SELECT request_id, CAST(json_extract(body, '$.articles') AS JSON[]) AS articles FROM f
      WHERE status_code = 200 AND try(json_type(body)) = 'OBJECT' AND try(json_type(body, '$.articles')) = 'ARRAY')
SELECT f.request_id,
       [CASE WHEN try(json_type(a, '$.title')) = 'VARCHAR' THEN json_extract_string(a, '$.title') END
        FOR a IN u.articles] AS titles
FROM f LEFT JOIN u ON u.request_id = f.request_id
"""


def feed_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per configured request, how long after publication its articles first reached a poll."""
    return ops.first_poll_latency(responses(spark, folder))
