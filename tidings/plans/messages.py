"""Jobs over broker messages: redelivery removal, decoding and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import messages as ops
from tidings.sources.tables import read_table


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The broker messages table."""
    return read_table(spark, folder, "news_messages")


def dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return ops.dedup_messages(messages(spark, folder))


DEDUP_MESSAGES_SQL = "SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value FROM news_messages"

_PARSED_SQL = f"""
WITH m AS ({DEDUP_MESSAGES_SQL}),
t AS (SELECT *, try(decode(value)) AS txt FROM m)
SELECT *, coalesce(try(json_type(txt)) = 'OBJECT', false) AS ok, try(json_type(txt, '$.title')) AS tkind FROM t
"""


def _string_member_sql(path: str) -> str:
    return f"CASE WHEN ok AND try(json_type(txt, '{path}')) = 'VARCHAR' THEN json_extract_string(txt, '{path}') END"


def decode_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Article fields of every record, with a corrupt flag."""
    return ops.decode_articles(messages(spark, folder)).drop("kafka_ts")


DECODE_ARTICLES_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, NOT ok AS is_corrupt,
       {_string_member_sql('$.title')} AS title, {_string_member_sql('$.source.name')} AS source_name,
       {_string_member_sql('$.author')} AS author, {_string_member_sql('$.url')} AS url,
       {_string_member_sql('$.publishedAt')} AS published_at
FROM ({_PARSED_SQL})
"""


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Records that cannot yield a headline, with the reason."""
    return ops.quarantine(messages(spark, folder))


QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT topic, kafka_partition, kafka_offset,
       CASE WHEN NOT ok THEN 'not_json' WHEN tkind IS NULL THEN 'no_title' WHEN tkind = 'NULL' THEN 'null_title'
            ELSE 'bad_title' END AS reason,
       txt AS value_text
FROM ({_PARSED_SQL}) WHERE NOT ok OR tkind IS DISTINCT FROM 'VARCHAR'
"""
