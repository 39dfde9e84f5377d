"""Jobs over the labelled corpus: profiling, cleaning, label indexing and splitting.

Each job takes the session and the data folder and returns a DataFrame.  The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.functions.text import ENGLISH_STOP_WORDS, without_stop_words, word_tokens
from tidings.operators import features, profile, split
from tidings.sources.tables import read_table


def corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled corpus table."""
    return read_table(spark, folder, "labelled_news")


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per label before cleaning, null label as its own group."""
    return profile.label_counts(corpus(spark, folder))


LABEL_COUNTS_SQL = "SELECT label, count(*) AS count FROM labelled_news GROUP BY label"


def length_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of text length."""
    return profile.length_summary(corpus(spark, folder))


LENGTH_SUMMARY_SQL = """
SELECT count(length(news)) AS count, avg(length(news)) AS mean, stddev_samp(length(news)) AS stddev,
       CAST(min(length(news)) AS INTEGER) AS min, CAST(max(length(news)) AS INTEGER) AS max
FROM labelled_news
"""


def length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """30 equal-width bins of text length, empty bins included."""
    return profile.length_histogram(corpus(spark, folder))


LENGTH_HISTOGRAM_SQL = """
WITH x AS (SELECT length(news) AS x FROM labelled_news WHERE news IS NOT NULL),
s AS (SELECT min(x) AS lo_x, max(x) AS hi_x FROM x HAVING count(*) > 0),
b AS (
  SELECT CASE WHEN lo_x = hi_x THEN 15 ELSE least(29, ((x - lo_x) * 30) // (hi_x - lo_x)) END AS bin,
         count(*) AS count
  FROM x, s GROUP BY 1),
g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(30))
SELECT g.bin,
       CASE WHEN lo_x = hi_x THEN lo_x - 0.5 ELSE CAST(lo_x AS DOUBLE) END
         + g.bin * CASE WHEN lo_x = hi_x THEN 1.0 / 30 ELSE CAST(hi_x - lo_x AS DOUBLE) / 30 END AS lo,
       CASE WHEN lo_x = hi_x THEN lo_x - 0.5 ELSE CAST(lo_x AS DOUBLE) END
         + (g.bin + 1) * CASE WHEN lo_x = hi_x THEN 1.0 / 30 ELSE CAST(hi_x - lo_x AS DOUBLE) / 30 END AS hi,
       coalesce(b.count, 0) AS count
FROM g CROSS JOIN s LEFT JOIN b ON b.bin = g.bin
"""


def _token_rows(tokens: F.Column, texts: DataFrame) -> DataFrame:
    return (texts.select("news", F.posexplode(tokens).alias("pos", "token"))
            .select("news", F.col("pos").cast("int").alias("pos"), "token"))


def regex_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Profiling tokens of each distinct text with their positions."""
    texts = features.distinct_texts(corpus(spark, folder))
    return _token_rows(word_tokens(F.col("news")), texts)


_WORD_TOKENS_SQL = "regexp_extract_all(lower(news), '[A-Za-z0-9_]+')"
_STOP_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

REGEX_TOKENIZE_SQL = f"""
WITH t AS (SELECT DISTINCT news FROM labelled_news WHERE news IS NOT NULL),
k AS (SELECT news, {_WORD_TOKENS_SQL} AS tokens FROM t)
SELECT news, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS token FROM k
"""


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Profiling tokens without stop words, positions renumbered among the kept tokens."""
    texts = features.distinct_texts(corpus(spark, folder))
    return _token_rows(without_stop_words(word_tokens(F.col("news"))), texts)


REMOVE_STOP_WORDS_SQL = f"""
WITH t AS (SELECT DISTINCT news FROM labelled_news WHERE news IS NOT NULL),
k AS (SELECT news, list_filter({_WORD_TOKENS_SQL}, lambda x: NOT list_contains({_STOP_LIST_SQL}, lower(x))) AS tokens
      FROM t)
SELECT news, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS pos, unnest(tokens) AS token FROM k
"""


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each non-stop word per label."""
    return profile.word_counts(corpus(spark, folder))


_WORDS_SQL = f"""
SELECT label, unnest(list_filter({_WORD_TOKENS_SQL}, lambda x: NOT list_contains({_STOP_LIST_SQL}, lower(x)))) AS word
FROM labelled_news WHERE news IS NOT NULL
"""

WORD_COUNTS_SQL = f"SELECT label, word, count(*) AS count FROM ({_WORDS_SQL}) GROUP BY label, word"


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most frequent non-stop words of the positive and of the negative class."""
    return profile.top_words(corpus(spark, folder))


TOP_WORDS_SQL = f"""
WITH c AS (SELECT label, word, count(*) AS count FROM ({_WORDS_SQL}) WHERE label IN ('positive', 'negative')
           GROUP BY label, word),
r AS (SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY count DESC, word ASC) AS INTEGER) AS rank,
             word, count FROM c)
SELECT label, rank, word, count FROM r WHERE rank <= 10
"""


def profile_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form profile: label counts, length statistics, histogram and top words."""
    return profile.profile_corpus(corpus(spark, folder))


PROFILE_CORPUS_SQL = f"""
SELECT 'label_count' AS report, label, CAST(NULL AS VARCHAR) AS item, CAST(count AS DOUBLE) AS value,
       CAST(NULL AS INTEGER) AS rank
FROM ({LABEL_COUNTS_SQL})
UNION ALL
SELECT 'length', NULL, i.item,
       CASE i.item WHEN 'count' THEN CAST(s.count AS DOUBLE) WHEN 'mean' THEN CAST(s.mean AS DOUBLE)
                   WHEN 'stddev' THEN CAST(s.stddev AS DOUBLE) WHEN 'min' THEN CAST(s.min AS DOUBLE)
                   ELSE CAST(s.max AS DOUBLE) END, NULL
FROM ({LENGTH_SUMMARY_SQL}) s, (VALUES ('count'), ('mean'), ('stddev'), ('min'), ('max')) i(item)
UNION ALL
SELECT 'length_bin', NULL, CAST(bin AS VARCHAR), CAST(count AS DOUBLE), NULL FROM ({LENGTH_HISTOGRAM_SQL})
UNION ALL
SELECT 'top_word', label, word, CAST(count AS DOUBLE), rank FROM ({TOP_WORDS_SQL})
"""


def conflicting_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Texts occurring more than once and whether they carry different labels."""
    return profile.conflicting_labels(corpus(spark, folder))


CONFLICTING_LABELS_SQL = """
SELECT news, count(*) AS rows, count(DISTINCT label) AS labels, count(*) FILTER (WHERE label IS NULL) AS null_labels,
       count(DISTINCT label) > 1 AS conflicting
FROM labelled_news WHERE news IS NOT NULL GROUP BY news HAVING count(*) >= 2
"""


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus rows with both label and text present."""
    return profile.drop_incomplete(corpus(spark, folder))


DROP_INCOMPLETE_SQL = "SELECT label, news FROM labelled_news WHERE label IS NOT NULL AND news IS NOT NULL"


def index_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Class index of each label by descending frequency, ties by label."""
    return features.label_index(corpus(spark, folder))


INDEX_LABELS_SQL = """
SELECT label, count, CAST(row_number() OVER (ORDER BY count DESC, label ASC) - 1 AS DOUBLE) AS label_index
FROM (SELECT label, count(*) AS count FROM labelled_news WHERE label IS NOT NULL GROUP BY label)
"""


def keyed_split(spark: SparkSession, folder: str, test_fraction: float = 0.3, seed: int = 1984) -> DataFrame:
    """Complete rows marked train or test by a seeded hash of the text."""
    return split.keyed_split(corpus(spark, folder), test_fraction, seed)
