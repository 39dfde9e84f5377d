"""The headline feed as a Spark data source, for batch and streaming reads.

    spark.dataSource.register(HeadlineFeedSource)
    (spark.readStream.format("headline_feed")
         .option("base_url", url).option("api_key", key)
         .option("requests", json.dumps([{"request_id": 1, "country": "us", "category": "business",
                                          "page_size": 100}]))
         .option("interval_s", "600").load())

Each configured request is one input partition, fetched on an executor.  A
streaming read advances one poll per ``interval_s`` of wall-clock time; a
micro-batch fetches every request once for the newest poll only, since a feed
answers with its current headlines and missed polls cannot be recovered.  A
live feed cannot be replayed either, so land the raw rows (``status_code``,
``body``) before parsing them.
"""

from __future__ import annotations

import datetime
import json
import time
from collections.abc import Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from tidings.sources.feed import HttpTransport

FEED_SCHEMA = "request_id bigint, poll bigint, fetched_at timestamp, status_code int, body string"


class RequestPartition(InputPartition):
    """One request of one poll."""

    def __init__(self, request: dict, poll: int):
        super().__init__(json.dumps([request, poll]))
        self.request = request
        self.poll = poll


def _transport(options) -> HttpTransport:
    return HttpTransport(options["base_url"], options.get("api_key"),
                         float(options.get("timeout_s", "30")))


def _requests(options) -> list[dict]:
    return json.loads(options.get("requests", "[]"))


def _fetch(transport: HttpTransport, partition: RequestPartition) -> Iterator[tuple]:
    r = partition.request
    status, body = transport.get(transport.url(r.get("country"), r.get("category"), r.get("page_size")))
    yield (int(r["request_id"]), int(partition.poll), datetime.datetime.now(datetime.timezone.utc), status, body)


class FeedBatchReader(DataSourceReader):
    def __init__(self, options):
        self.options = dict(options)

    def partitions(self):
        return [RequestPartition(r, 0) for r in _requests(self.options)]

    def read(self, partition):
        yield from _fetch(_transport(self.options), partition)


class FeedStreamReader(DataSourceStreamReader):
    def __init__(self, options):
        self.options = dict(options)
        self.interval = max(int(self.options.get("interval_s", "600")), 1)

    def _current_poll(self) -> int:
        return int(time.time() // self.interval)

    def initialOffset(self) -> dict:
        return {"poll": self._current_poll() - 1}

    def latestOffset(self) -> dict:
        return {"poll": self._current_poll()}

    def partitions(self, start: dict, end: dict):
        if end["poll"] <= start["poll"]:
            return []
        return [RequestPartition(r, end["poll"]) for r in _requests(self.options)]

    def read(self, partition):
        yield from _fetch(_transport(self.options), partition)

    def commit(self, end: dict) -> None:
        return None


class HeadlineFeedSource(DataSource):
    """``format("headline_feed")``: one row per request and poll with status and raw body."""

    @classmethod
    def name(cls) -> str:
        return "headline_feed"

    def schema(self) -> str:
        return FEED_SCHEMA

    def reader(self, schema):
        return FeedBatchReader(self.options)

    def streamReader(self, schema):
        return FeedStreamReader(self.options)
