"""The live chain: polled feed, topic, model and stored sentiment.

Three streams, each with its own checkpoint, hand over through folders: due
polls publish their articles to a topic, a subscription scores what arrives
there, and a running count follows the scored rows.  Every stream can stop and
go on alone; Spark's file sink and source pass each row on exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidings.operators.messages import good_titles
from tidings.operators.responses import article_texts, parsed_responses
from tidings.sources.broker import FolderTopic
from tidings.streaming.polling import due_polls
from tidings.streaming.sinks import append_files, latest_totals, publish_totals, run_available
from tidings.streaming.titles import ARTICLE, with_sentiment

SCORED_SCHEMA = "title string, source_name string, url string, published_at string, prediction double, sentiment string"


@dataclass
class LiveFeed:
    """The chain's place in shared storage, with the requests to poll and the model to score with."""

    spark: SparkSession
    place: str
    requests: DataFrame
    model: PipelineModel
    trigger: dict | None = None

    @property
    def topic(self) -> FolderTopic:
        return FolderTopic(f"{self.place}/topic", "raw_news")

    def publish(self, responses: DataFrame) -> StreamingQuery:
        """One keyless message per article of each due poll of the streamed responses."""
        polls = due_polls(parsed_responses(responses), self.requests, article_texts())
        messages = polls.select("response_id", F.posexplode("texts").alias("position", "text"))
        records = self.topic.records(messages.withColumn("value", F.encode("text", "UTF-8")))
        return append_files(records, self.topic.path, f"{self.place}/checkpoint_topic", self.trigger)

    def start(self) -> None:
        """Subscribes from the latest position: what the topic holds by now is passed over."""
        run_available(append_files(self._scored().where(F.lit(False)), f"{self.place}/scored", f"{self.place}/checkpoint_scored"))

    def receive(self) -> StreamingQuery:
        """Scores the articles that arrived since the last call and stores them."""
        return append_files(self._scored(), f"{self.place}/scored", f"{self.place}/checkpoint_scored", self.trigger)

    def _scored(self) -> DataFrame:
        return with_sentiment(good_titles(self.topic.subscribe(self.spark)).select(*ARTICLE), self.model)

    def count(self) -> StreamingQuery:
        """Keeps the running number of stored rows per sentiment."""
        stored = self.spark.readStream.schema(SCORED_SCHEMA).parquet(f"{self.place}/scored")
        totals = stored.groupBy("sentiment").agg(F.count(F.lit(1)).alias("count"))
        return publish_totals(totals, f"{self.place}/counts", f"{self.place}/checkpoint_counts", self.trigger)

    def follow(self, responses: DataFrame) -> None:
        """One round: publishes, receives and counts what is there, then stops."""
        run_available(self.publish(responses))
        run_available(self.receive())
        run_available(self.count())

    def scored(self) -> DataFrame:
        """Every stored article with its sentiment."""
        return self.spark.read.schema(SCORED_SCHEMA).parquet(f"{self.place}/scored")

    def counts(self) -> DataFrame:
        """The latest ``(sentiment, count)``."""
        return latest_totals(self.spark, f"{self.place}/counts")
