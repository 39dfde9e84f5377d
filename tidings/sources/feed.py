"""Headline feed: fetch top headlines per configured request, live or from recorded polls.

Requests (country, optional category and page size) are rows of a
DataFrame.  ``fetch`` spreads them over tasks and calls the feed from the
executors with ``mapInPandas``, one HTTP request per row, so a slow or failing
endpoint never blocks the driver and the responses come back as rows
``(request_id, fetched_at, status_code, body)``.  ``replay`` answers the same
question from recorded responses, with a join instead of network calls.

The endpoint and key are parameters; nothing here names a provider or holds
a credential.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.operators.responses import titles_of, usable_responses

RESPONSE_SCHEMA = "request_id bigint, fetched_at timestamp, status_code int, body string"


@dataclass(frozen=True)
class HttpTransport:
    """GET ``base_url`` with the request's parameters; the key goes in a header."""

    base_url: str
    api_key: str | None = None
    timeout_s: float = 30.0
    key_header: str = "X-Api-Key"

    def url(self, country: str | None, category: str | None, page_size: int | None) -> str:
        params = {k: v for k, v in (("country", country), ("category", category), ("pageSize", page_size))
                  if v is not None and not (isinstance(v, float) and pd.isna(v))}
        if "pageSize" in params:
            params["pageSize"] = int(params["pageSize"])
        sep = "&" if "?" in self.base_url else "?"
        return self.base_url + (sep + urllib.parse.urlencode(params) if params else "")

    def get(self, url: str) -> tuple[int | None, str | None]:
        req = urllib.request.Request(url)
        if self.api_key:
            req.add_header(self.key_header, self.api_key)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return getattr(resp, "status", 200) or 200, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, OSError, ValueError):
            return None, None


def _fetch_batches(transport: HttpTransport, overrides: dict):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                country = overrides.get("country", getattr(row, "country", None))
                category = overrides.get("category", getattr(row, "category", None))
                page_size = overrides.get("page_size", getattr(row, "page_size", None))
                status, body = transport.get(transport.url(country, category, page_size))
                out.append((row.request_id, pd.Timestamp.now(tz="UTC").tz_localize(None), status, body))
            yield pd.DataFrame(out, columns=["request_id", "fetched_at", "status_code", "body"])
    return run


def fetch(requests: DataFrame, transport: HttpTransport, **overrides) -> DataFrame:
    """One live response per request row, fetched on the executors.

    ``overrides`` (``country``, ``category``, ``page_size``) replace the row's
    values, e.g. ``category="business", page_size=100`` for title fetches.
    """
    spread = requests.repartition(max(requests.sparkSession.sparkContext.defaultParallelism, 1))
    return spread.mapInPandas(_fetch_batches(transport, overrides), RESPONSE_SCHEMA)


def replay(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The latest recorded response of each request, in the shape ``fetch`` returns.

    Responses are reduced to one per request before the join (``max_by`` keeps
    only the running latest; the response id breaks ties), so the join sees one
    row per request.
    """
    order = F.struct("requested_at", "response_id")
    latest = (responses.groupBy("request_id")
              .agg(F.max_by(F.struct("requested_at", "status_code", "body"), order).alias("r")))
    return (requests.join(latest, "request_id", "left")
            .select("request_id", F.col("r.requested_at").alias("fetched_at"),
                    F.col("r.status_code").alias("status_code"), F.col("r.body").alias("body")))


def replay_category(requests: DataFrame, responses: DataFrame, category: str) -> DataFrame:
    """Per request, the latest recorded response for its country in ``category``; null where none was polled."""
    polled = requests.where(F.col("category") == category).select("request_id", "country")
    order = F.struct("requested_at", "response_id")
    latest = (responses.join(polled, "request_id").groupBy("country")
              .agg(F.max_by(F.struct("requested_at", "status_code", "body"), order).alias("r")))
    return (requests.join(latest, "country", "left")
            .select("request_id", F.col("r.requested_at").alias("fetched_at"), F.col("r.status_code").alias("status_code"), F.col("r.body").alias("body")))


def titles_or_null(responses: DataFrame) -> DataFrame:
    """Per fetched request: all its titles in feed order, or null when the fetch failed."""
    shaped = responses.withColumnRenamed("fetched_at", "requested_at").withColumn("response_id", F.col("request_id"))
    usable = usable_responses(shaped).select("request_id", titles_of(F.col("_articles")).alias("titles"))
    return responses.select("request_id").join(usable, "request_id", "left")

