"""Polls at each request's own interval, as a stream.

A feed answers more often than a request needs it.  ``due_polls`` keeps a
request's first response and then each next one that comes at least its
interval after the last one kept.  The streaming state is one stored time per
request, so it doesn't grow with the polls.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators.responses import parsed_responses, titles_of
from tidings.session import run_folder
from tidings.sources.tables import read_table, stream_table
from tidings.streaming.sinks import append_files, run_available

DEFAULT_INTERVAL_S = 600
POLL_SCHEMA = "request_id long, response_id long, polled_at long, texts array<string>"
TITLE_SCHEMA = "request_id long, timestamp timestamp, news string"


def due_times(times: np.ndarray, wait: int, last: int | None) -> list[int]:
    """Places in the ascending ``times`` that are polled, when the last poll was at ``last`` and polls are ``wait`` apart."""
    picked = []
    place = 0 if last is None else int(np.searchsorted(times, last + wait))
    while place < len(times):
        picked.append(place)
        place = max(place + 1, int(np.searchsorted(times, times[place] + wait)))
    return picked


def _choose(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(frames)).sort_values(["polled_at", "response_id"])
    last = state.get[0] if state.exists else None
    picked = rows.iloc[due_times(rows["polled_at"].to_numpy(), int(rows["wait"].iloc[0]), last)]
    if len(picked):
        state.update((int(picked["polled_at"].iloc[-1]),))
        yield picked[["request_id", "response_id", "polled_at", "texts"]]


def due_polls(responses: DataFrame, requests: DataFrame, texts: F.Column, default_interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """``(request_id, response_id, requested_at, texts)`` of the streamed responses that ``requests`` poll.

    ``texts`` is what to carry of a response, an array of strings.  Responses
    count in order of time, then id, whatever their status.  One that arrives in a
    later micro-batch than a poll after it is skipped: its time has passed.
    Requests without an interval use ``default_interval_s``; responses without
    a request, id or time are no polls.  The responses of one request in a
    micro-batch are chosen in one task, so give a long backlog to the stream
    in several files.
    """
    wait = F.coalesce("interval_s", F.lit(default_interval_s)).cast("long") * 1_000_000
    waits = requests.where("request_id IS NOT NULL").groupBy("request_id").agg(F.min(wait).alias("wait"))
    polls = (responses.where("response_id IS NOT NULL AND requested_at IS NOT NULL").join(waits, "request_id")
             .select("request_id", "response_id", F.unix_micros("requested_at").alias("polled_at"), "wait", texts.alias("texts")))
    return (polls.groupBy("request_id").applyInPandasWithState(_choose, POLL_SCHEMA, "last long", "Append", "NoTimeout")
            .select("request_id", "response_id", F.timestamp_micros("polled_at").alias("requested_at"), "texts"))


def polled_titles(responses: DataFrame, requests: DataFrame, default_interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """``(request_id, timestamp, news)``: every title of each due poll, null titles kept."""
    titles = F.when(F.col("body_kind") == "usable", titles_of(F.col("_articles")))
    return (due_polls(parsed_responses(responses), requests, titles, default_interval_s)
            .select("request_id", F.col("requested_at").alias("timestamp"), F.explode("texts").alias("news")))


def poll_headline_stream(spark: SparkSession, folder: str, default_interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    """The titles that the configured requests see when each polls the recorded feed at its own interval."""
    run = run_folder(spark, "poll_headline_stream")
    requests = read_table(spark, folder, "feed_requests")
    for _ in range(2):  # the second run resumes from the checkpoint and adds nothing
        titles = polled_titles(stream_table(spark, folder, "feed_responses"), requests, default_interval_s)
        run_available(append_files(titles, f"{run}/titles", f"{run}/checkpoint"))
    return spark.read.schema(TITLE_SCHEMA).parquet(f"{run}/titles")


POLL_HEADLINE_STREAM_SQL = """
WITH RECURSIVE r AS (
  SELECT request_id, requested_at, min(response_id) AS response_id, coalesce(any_value(interval_s), 600) AS wait
  FROM feed_responses JOIN feed_requests USING (request_id) GROUP BY request_id, requested_at),
n AS (SELECT a.request_id, a.response_id, a.requested_at, b.requested_at AS next_at
      FROM (SELECT *, requested_at + to_seconds(wait) AS due FROM r) a
      ASOF LEFT JOIN r b ON a.request_id = b.request_id AND a.due <= b.requested_at),
polled AS (
  SELECT n.* FROM n JOIN (SELECT request_id, min(requested_at) AS first_at FROM r GROUP BY request_id) f
    ON n.request_id = f.request_id AND n.requested_at = f.first_at
  UNION ALL
  SELECT n.* FROM polled p JOIN n ON n.request_id = p.request_id AND n.requested_at = p.next_at),
u AS (SELECT p.request_id, p.requested_at, CAST(json_extract(body, '$.articles') AS JSON[]) AS articles
      FROM polled p JOIN feed_responses f ON f.response_id = p.response_id
      WHERE status_code = 200 AND try(json_type(body)) = 'OBJECT' AND try(json_type(body, '$.articles')) = 'ARRAY'),
a AS (SELECT request_id, requested_at, unnest(articles) AS article FROM u)
SELECT request_id, requested_at AS timestamp,
       CASE WHEN try(json_type(article, '$.title')) = 'VARCHAR' THEN json_extract_string(article, '$.title') END AS news
FROM a
"""
