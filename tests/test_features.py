"""Feature tables against the stock Spark ML stages and hand-worked values."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck
from tidings.functions.vectors import sparse_entries
from tidings.operators import features as ops
from tidings.plans import features as plans
from tidings.plans.model import complete_rows
from tidings.sources.tables import read_table


def test_whitespace_tokens_match_sql(spark, folder):
    assert_same(plans.whitespace_tokenize(spark, folder), duck(folder), plans.WHITESPACE_TOKENIZE_SQL)


def test_token_cases(spark):
    texts = spark.createDataFrame([(" Up  5.2%, café isn't a_b  ",), ("",), ("  ",)], "news string")
    got = {}
    for r in ops.whitespace_tokens(texts).collect():
        got.setdefault(r["news"], []).append((r["pos"], r["token"]))
    assert [t for _, t in sorted(got[" Up  5.2%, café isn't a_b  "])] == ["", "up", "", "5.2%,", "café", "isn't", "a_b"]
    assert got[""] == [(0, "")] and "  " not in got


def test_bucket_values(spark):
    words = ["", "a", "up", "net", "loss", "profit"]
    df = spark.createDataFrame([(w,) for w in words], "w string").withColumn("one", F.array("w"))
    hashed = ops.hasher("one", "h").transform(df).select("w", sparse_entries("h")[0]["index"].alias("b"))
    assert {r["w"]: r["b"] for r in hashed.collect()} == dict(zip(words, [1372, 2467, 3751, 2077, 1329, 1096]))


def test_sparse_entries_equal_dense_nonzeros(spark):
    corpus = read_table(spark, data_dir("sf0.001"), "labelled_news")
    texts = ops.distinct_texts(corpus)
    got = {(r["news"], r["bucket"]): r["tf"] for r in ops.hashed_entries(texts).collect()}
    raw = ops.hasher().transform(ops.tokenizer().transform(texts))
    dense = raw.select("news", F.posexplode(vector_to_array("raw_features")).alias("bucket", "tf")).where("tf > 0")
    want = {(r["news"], r["bucket"]): int(r["tf"]) for r in dense.collect()}
    assert got == want


def test_document_frequencies_match_idf_stage(spark, folder):
    docs = complete_rows(read_table(spark, folder, "labelled_news"))
    table = {r["bucket"]: r for r in ops.document_frequencies(docs).collect()}
    assert sorted(table) == list(range(4000))
    raw = ops.hasher().transform(ops.tokenizer().transform(docs))
    model = IDF(inputCol="raw_features", outputCol="f", minDocFreq=0).fit(raw)
    for b, (df_, idf) in enumerate(zip(model.docFreq, model.idf.toArray())):
        assert table[b]["doc_freq"] == df_
        assert table[b]["idf"] == pytest.approx(idf)


def test_idf_small_case(spark):
    docs = spark.createDataFrame([("a b",), ("a",), ("a",)], "news string")
    table = {r["bucket"]: r for r in ops.document_frequencies(docs).collect()}
    a = ops.hashed_entries(spark.createDataFrame([("a",)], "news string")).first()["bucket"]
    b = ops.hashed_entries(spark.createDataFrame([("b",)], "news string")).first()["bucket"]
    assert table[a]["idf"] == pytest.approx(0.0)
    assert table[b]["idf"] == pytest.approx(0.693147, abs=1e-6)
    empty = next(k for k in range(4000) if k not in (a, b))
    assert table[empty]["idf"] == pytest.approx(1.386294, abs=1e-6)


def test_collisions_against_driver_hashing(spark, folder):
    corpus = read_table(spark, folder, "labelled_news")
    got = {r["bucket"]: r for r in plans.hash_collisions(spark, folder).collect()}
    words = ops.tokenizer().transform(corpus.where(F.col("news").isNotNull())).select(F.explode("words").alias("t"))
    counts = {r["t"]: r["n"] for r in words.groupBy("t").agg(F.count("*").alias("n")).collect()}
    hasher = ops.hasher()
    by_bucket = {}
    for t, n in counts.items():
        by_bucket.setdefault(hasher.indexOf(t), []).append((t, n))
    want = {b: v for b, v in by_bucket.items() if len(v) >= 2}
    assert set(got) == set(want)
    for b, v in want.items():
        assert got[b]["tokens"] == len(v) and got[b]["occurrences"] == sum(n for _, n in v)
        assert got[b]["first_token"] == min(t for t, _ in v)


def test_weights_are_tf_times_idf(spark, folder):
    vec = plans.tf_idf_vectors(spark, folder)
    idf = {r["bucket"]: r["idf"] for r in plans.tf_idf(spark, folder).collect()}
    for r in vec.limit(500).collect():
        assert r["weight"] == pytest.approx(r["tf"] * idf[r["bucket"]])
    assert vec.count() == plans.hashing_tf(spark, folder).count()


def test_vocabulary_gap_against_loops(spark):
    """Eight buckets, so new words often share one with a known word."""
    corpus = spark.createDataFrame([("up  5%",), ("Profit",), ("profit",)], "news string")
    rows = [(1, "PROFIT rose"), (1, "PROFIT rose"), (1, "rose rose fell,"), (1, ""), (2, "   "), (3, "up 5%"), (3, None), (4, "new words only é")]
    got = {r["day"]: tuple(r)[1:] for r in ops.vocabulary_gap(spark.createDataFrame(rows, "day int, news string"), corpus, 8).collect()}
    hasher = ops.hasher(num_features=8)
    known = {"up", "", "5%", "profit"}
    buckets = {hasher.indexOf(t) for t in known}
    want = {}
    for day in {day for day, _ in rows}:
        texts = {news for d, news in rows if d == day and news is not None}
        tokens = [t for news in texts if news != "   " for t in news.lower().split(" ")]
        unseen = [t for t in tokens if t not in known]
        misread = [t for t in unseen if hasher.indexOf(t) in buckets]
        want[day] = len(texts), len(tokens), len(unseen), len(misread), len(unseen) / len(tokens) if tokens else None
    assert got == want and sum(w[3] for w in want.values()) > 0
