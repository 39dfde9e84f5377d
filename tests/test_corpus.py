"""Corpus jobs against their DuckDB statements, plus small hand-worked cases."""

from __future__ import annotations

import pytest

from conftest import assert_same, duck
from tidings.plans import corpus

CASES = [
    ("label_counts", corpus.label_counts, corpus.LABEL_COUNTS_SQL),
    ("length_summary", corpus.length_summary, corpus.LENGTH_SUMMARY_SQL),
    ("length_histogram", corpus.length_histogram, corpus.LENGTH_HISTOGRAM_SQL),
    ("regex_tokenize", corpus.regex_tokenize, corpus.REGEX_TOKENIZE_SQL),
    ("remove_stop_words", corpus.remove_stop_words, corpus.REMOVE_STOP_WORDS_SQL),
    ("word_counts", corpus.word_counts, corpus.WORD_COUNTS_SQL),
    ("top_words", corpus.top_words, corpus.TOP_WORDS_SQL),
    ("profile_corpus", corpus.profile_corpus, corpus.PROFILE_CORPUS_SQL),
    ("conflicting_labels", corpus.conflicting_labels, corpus.CONFLICTING_LABELS_SQL),
    ("drop_incomplete", corpus.drop_incomplete, corpus.DROP_INCOMPLETE_SQL),
    ("index_labels", corpus.index_labels, corpus.INDEX_LABELS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, job, sql):
    assert_same(job(spark, folder), duck(folder), sql)


def frame(spark, rows):
    return spark.createDataFrame(rows, "label string, news string")


def test_profiling_tokens(spark):
    from tidings.functions.text import ENGLISH_STOP_WORDS, without_stop_words, word_tokens
    df = frame(spark, [("positive", " Up  5.2%, café isn't a_b  "), ("positive", ""), ("positive", "  ")])
    got = [r[0] for r in df.select(word_tokens("news")).collect()]
    assert got == [["up", "5", "2", "caf", "isn", "t", "a_b"], [], []]
    kept = df.select(without_stop_words(word_tokens("news"))).first()[0]
    assert kept == ["5", "2", "caf", "isn", "a_b"]  # "up" and "t" are stop words
    assert len(ENGLISH_STOP_WORDS) == 181


def test_stop_word_list_is_sparks(spark):
    from pyspark.ml.feature import StopWordsRemover

    from tidings.functions.text import ENGLISH_STOP_WORDS
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_constant_length_histogram(spark):
    from tidings.operators import profile
    rows = profile.length_histogram(frame(spark, [("a", "abc"), ("b", "xyz"), (None, None)])).collect()
    assert len(rows) == 30
    assert [r["bin"] for r in rows if r["count"]] == [15] and sum(r["count"] for r in rows) == 2
    first = min(rows, key=lambda r: r["bin"])
    assert first["lo"] == pytest.approx(2.5) and first["hi"] == pytest.approx(2.5 + 1 / 30)


def test_empty_input(spark):
    from tidings.operators import profile
    empty = frame(spark, [])
    assert profile.length_histogram(empty).count() == 0
    summary = profile.length_summary(empty).first()
    assert summary["count"] == 0 and summary["mean"] is None and summary["max"] is None
    assert profile.top_words(empty).count() == 0


def test_top_words_tie_at_rank_ten(spark):
    from tidings.operators import profile
    words = " ".join(f"w{i:02d}" for i in range(12))
    rows = profile.top_words(frame(spark, [("positive", words), ("positive", "w11 w11")])).collect()
    ranked = sorted((r["rank"], r["word"], r["count"]) for r in rows)
    assert ranked[0] == (1, "w11", 3)
    assert [w for _, w, _ in ranked[1:]] == [f"w{i:02d}" for i in range(9)]
