"""Broker messages: redelivery removal, decoding and quarantine of bad records.

A record is identified by (topic, partition, offset); redelivered copies are
identical, so keeping any one copy is exact.  Values are UTF-8 JSON articles
parsed once into a VARIANT, which tells a missing title from a JSON null and
from a non-string title.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.json import article_fields, is_object, member_kind, utf8_text, with_parsed

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]
OFFSETS_PER_GROUP = 1_000_000
NO_TIME = -(2 ** 63)


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One row per record position, with its broker time and value unchanged.

    Works on a batch or a stream.  A stream remembers the offsets it has seen as
    ranges, one for each unbroken run of a partition, so its state follows the
    gaps and not the records, and a new record counts however late it comes.
    """
    rows = messages.select(*RECORD_KEY, "kafka_ts", "value")
    return first_deliveries(rows) if rows.isStreaming else rows.dropDuplicates(RECORD_KEY)


def unseen(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places of the ``offsets`` outside all ranges [start, end), the first of equal ones."""
    first = np.sort(np.unique(offsets, return_index=True)[1])
    before = np.searchsorted(starts, offsets[first], side="right") - 1
    inside = (before >= 0) & (offsets[first] < np.append(ends, 0)[before])
    return first[~inside]


def joined_ranges(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest ranges [start, end) that hold the given ones and the new ``offsets``."""
    if not len(offsets):
        return starts, ends
    starts, ends = np.concatenate([starts, offsets]), np.concatenate([ends, offsets + 1])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    new = np.append(True, starts[1:] > ends[:-1])
    return starts[new], ends[np.append(new[1:], True)]


def _deliver(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(part, dtype=np.int64) for part in (state.get if state.exists else ([], [])))
    for frame in frames:
        offsets = frame["kafka_offset"].to_numpy(dtype=np.int64)
        new = unseen(offsets, starts, ends)
        starts, ends = joined_ranges(offsets[new], starts, ends)
        yield frame.iloc[new][["topic", "kafka_partition", "kafka_offset", "at", "value"]]
    state.update((starts.tolist(), ends.tolist()))


def first_deliveries(rows: DataFrame) -> DataFrame:
    """The streamed records without those whose position came before; records without a position are left out.

    A partition is split into stretches of ``OFFSETS_PER_GROUP`` offsets, which
    spreads the backlog of a busy one over tasks.
    """
    stretch = F.floor(F.col("kafka_offset") / OFFSETS_PER_GROUP).alias("stretch")
    placed = rows.where(" AND ".join(f"{name} IS NOT NULL" for name in RECORD_KEY))
    at = F.coalesce(F.unix_micros("kafka_ts"), F.lit(NO_TIME)).alias("at")
    return (placed.select(*RECORD_KEY, at, "value", stretch).groupBy("topic", "kafka_partition", "stretch")
            .applyInPandasWithState(_deliver, "topic string, kafka_partition int, kafka_offset long, at long, value binary",
                                    "starts array<long>, ends array<long>", "Append", "NoTimeout")
            .select(*RECORD_KEY, F.timestamp_micros(F.nullif("at", F.lit(NO_TIME))).alias("kafka_ts"), "value"))


def with_article(messages: DataFrame) -> DataFrame:
    """Adds ``_article`` (variant of the UTF-8 value, or null) and ``is_corrupt``."""
    return with_parsed(messages, utf8_text(F.col("value")), _article=lambda v: v, is_corrupt=lambda v: ~is_object(v))


def decode_articles(messages: DataFrame) -> DataFrame:
    """Article fields of every record; all null when the value is not a JSON object."""
    decoded = with_article(dedup_messages(messages))
    fields = article_fields(F.col("_article"))
    return decoded.select(
        *RECORD_KEY, "kafka_ts", "is_corrupt",
        *[F.when(~F.col("is_corrupt"), c).alias(name) for name, c in fields.items()])


def title_reason(article: F.Column) -> F.Column:
    """Why a record yields no headline, or null when its title is a JSON string."""
    kind = member_kind(article, "$.title")
    return (F.when(~is_object(article), F.lit("not_json"))
            .when(kind == "NULL", F.lit("no_title"))
            .when(kind == "VOID", F.lit("null_title"))
            .when(kind != "STRING", F.lit("bad_title")))


def classified_messages(messages: DataFrame) -> DataFrame:
    """Records with ``reason`` (null for good records) and the decoded article fields."""
    decoded = with_article(messages)
    fields = article_fields(F.col("_article"))
    return decoded.select("*", title_reason(F.col("_article")).alias("reason"),
                          *[c.alias(name) for name, c in fields.items()])


def quarantine(messages: DataFrame) -> DataFrame:
    """Bad records with the reason and the value as text (invalid UTF-8 replaced)."""
    return (classified_messages(dedup_messages(messages))
            .where(F.col("reason").isNotNull())
            .select(*RECORD_KEY, "reason", utf8_text(F.col("value")).alias("value_text")))


def good_titles(messages: DataFrame) -> DataFrame:
    """Records whose title is a JSON string, with their metadata."""
    return classified_messages(messages).where(F.col("reason").isNull())
