"""Jobs that expose the model's features: tokens, hashed counts, IDF and weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidings.operators import features as ops
from tidings.plans.model import complete_rows
from tidings.sources.tables import read_table


def _corpus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labelled_news")


def whitespace_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """The model's white-space tokens of each distinct text, with positions."""
    return ops.whitespace_tokens(ops.distinct_texts(_corpus(spark, folder)))


WHITESPACE_TOKENIZE_SQL = """
WITH t AS (SELECT DISTINCT news FROM labelled_news WHERE news IS NOT NULL),
k AS (SELECT news, CASE WHEN news <> '' AND regexp_full_match(news, '[ \\t\\n\\r\\f\\x0B]+') THEN []
                        ELSE string_split_regex(regexp_replace(lower(news), '[ \\t\\n\\r\\f\\x0B]+$', ''),
                                                '[ \\t\\n\\r\\f\\x0B]') END AS tokens FROM t)
SELECT news, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS token FROM k
"""


def hashing_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed term counts of each distinct text over 4,000 buckets."""
    return ops.hashed_entries(ops.distinct_texts(_corpus(spark, folder)))


def tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and IDF of every bucket over the complete corpus rows."""
    return ops.document_frequencies(complete_rows(_corpus(spark, folder)))


def tf_idf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weights of each distinct text, IDF learned on the complete rows."""
    corpus = _corpus(spark, folder)
    idf = ops.document_frequencies(complete_rows(corpus))
    return ops.weighted_entries(ops.distinct_texts(corpus), idf)


def hash_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets shared by several distinct tokens."""
    return ops.bucket_collisions(_corpus(spark, folder))
