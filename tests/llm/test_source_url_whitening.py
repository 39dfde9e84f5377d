"""Source audit, URL filter and whitening on small rows made for the tests, against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.llm import source_divergence, url_filter, whitening


def _audit(rows: list[tuple], least: int = 3, top: int = 200) -> set[tuple]:
    """The audit of (text, lang, source) rows by plain loops over every term."""
    texts = defaultdict(list)
    for text, lang, source in rows:
        texts[lang or "", source or ""].append(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    result = set()
    for lang in {lang for lang, _ in texts}:
        groups = {source: docs for (other, source), docs in texts.items() if other == lang}
        documents = Counter(term for docs in groups.values() for doc in docs for term in set(doc))
        kept = sorted((t for t, n in documents.items() if n >= least), key=str.encode)
        uses = {source: Counter(t for doc in docs for t in doc if documents[t] >= least) for source, docs in groups.items()}

        def shares(counts: Counter) -> dict[str, int]:
            return {t: 1 + 10**9 * (counts[t] + 1) // (counts.total() + len(kept)) for t in kept}

        share = {source: shares(counts) for source, counts in uses.items()}
        whole = shares(sum(uses.values(), Counter()))
        for source, p in share.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()) for other, q in share.items() if other != source]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if uses[source][t] and p[t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                result |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(sorted(found)[:most])}
    return result


def test_source_audit_equals_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "FLUSH_TERMS", 50)
    rng = random.Random(4)
    words = ["Amber", "bölt", "CORAL", "dune", "Éclair", "fern", "ß", "\u0085x", "漢字", "gale", "hush", "iris", "x" * 5000]
    rows = [(rng.choice([" ", "-", "7", "\n"]).join(rng.choices(words, range(1, 14), k=rng.randint(0, 30))), rng.choice(["aa", "bb", None]), rng.choice("rstu"))
            for _ in range(150)]
    rows += rows[:9] + [(None, "aa", "v"), ("", "aa", None), ("12 34", "cc", "r"), ("once", "cc", "s"), (None, None, None), ("one one one", "dd", "only")]
    found = source_divergence.audit_sources(spark.createDataFrame(rows, "text string, lang string, source string").withColumn("share", F.lit("kept")), top_terms=4)
    assert found.count() == len(want := _audit(rows, top=4)) and {tuple(r) for r in found.collect()} == want
    assert source_divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


URLS = [
    ("http://Example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    ("http://a.www.example.com/en/", "a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("https://myexample.com/en/x?y=/en/", "myexample.com", "/en/x", "com/", "allow"),
    ("//x://shop.net/fr/#://", "shop.net", "/fr/", "net/fr/", "block"),
    ("http://shop.net/fr", "shop.net", "/fr", None, "allow"),
    ("http://shop.com", "shop.com", "", None, "allow"),
    ("http://shop.com?x=/", "shop.com", "", None, "allow"),
    ("shop.com/en/", "", "", None, "allow"),
    ("http://\nÉÀ.org/a\nb", "\nÉÀ.org", "/a\nb", None, "allow"),
    ("http://" + "q" * 20_000 + ".org/", "q" * 20_000 + ".org", "/", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


@pytest.fixture(scope="module")
def url_model(spark):
    """Learned from made-up addresses, a tenth of them unwanted."""
    rng = random.Random(5)
    plain, bad = ["garden", "letters", "river", "museum", "bakery"], ["luckycasino", "casinobonus", "cheappills", "bonuspills"]
    urls = [f"{''.join(rng.sample(plain, 2))}.org/{i}" for i in range(450)] + [f"{rng.choice(bad)}{rng.randint(1, 9)}.org/{i}" for i in range(50)]
    texts = spark.createDataFrame([(f"<p class='lucky'>{' '.join(plain)} a lucky bonus, cheap</p>",), (None,), ("",)], "text string")
    rows = spark.createDataFrame([tuple(url.split("/", 1)) for url in urls], "host string, path string")
    return url_filter.train_url_model(rows, url_filter.learn_words(texts))


def test_urls_follow_the_longest_rule(spark, url_model):
    pages = spark.createDataFrame([(2**53 + i if i else None, u[0], "kept") for i, u in enumerate(URLS)] * 2, "page_id long, url string, rule string")
    found = url_filter.judge_urls(pages, url_model).collect()
    got = {(r["page_id"], r["host"], r["path"], r["rule"], r["verdict"]) for r in found}
    assert len(found) == 2 * len(URLS) and got == {(2**53 + i if i else None, *u[1:]) for i, u in enumerate(URLS)}


def test_unwanted_hosts_are_known_by_their_words(url_model):
    assert url_model.splitter.host_words("luckycasino77.river-museum.org") == ["lucky", "casino", "#", "river", "museum", *url_model.splitter.split("org")]
    hosts = ["casinohotel.org", "luckybonus.org", "cheapbonus.org", "rivergarden.org", "bakeryletters.org", None]
    scores = list(url_model.score(hosts, ["/1"] * 6))
    assert [s and s > 0.5 for s in scores] == [True, True, True, False, False, None]


def test_url_model_without_examples_allows(spark):
    none = spark.createDataFrame([], "host string, path string, text string")
    model = url_filter.train_url_model(none, url_filter.learn_words(none))
    assert list(model.score(["casino.org", ""], ["/", ""])) == pytest.approx([0, 0])


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(1).standard_normal((40, 40)), np.eye(12), np.zeros((3, 3)), np.array([[2.0]]),
    np.diag(1 + 1e-9 * np.arange(20.0)), np.diag([5.0] * 6 + [3.0] * 9)[::-1], np.outer(np.arange(1.0, 9), np.arange(2.0, 10)),
], ids=["random", "identity", "zero", "single", "close", "repeated", "rank one"])
def test_directions_are_singular_vectors(matrix):
    values, directions = whitening.principal_directions(matrix, 5)
    scale = max(np.linalg.norm(matrix, 2) ** 2, 1e-300)
    assert values == pytest.approx(np.linalg.svd(matrix, compute_uv=False) ** 2, abs=1e-13 * scale)
    assert directions.T @ directions == pytest.approx(np.eye(directions.shape[1]), abs=1e-12)
    assert np.abs(matrix.T @ (matrix @ directions) - directions * values[:5]).max() <= 1e-13 * scale


def test_small_singular_values_keep_their_digits():
    size = 12
    lower = np.full(size - 1, 0.5)
    graded = 10.0 ** -np.arange(size)
    values = whitening.squared_singular_values(graded, lower * graded[1:])
    # Nearly diagonal and strongly graded, so each value is known from its product with the others.
    assert math.prod(map(math.sqrt, values)) == pytest.approx(math.prod(graded), rel=1e-12)


def test_whitening_equals_the_covariance_eigenvectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MERGED_TRIANGLES", 2)
    rng = np.random.default_rng(3)
    x = (rng.standard_normal((300, 10)) @ np.diag(np.arange(1, 11) * 40)).astype(int) + 100_000
    rows = [(2**53 + i, v) for i, v in enumerate(x.tolist())]
    odd = [(5, None), (None, rows[0][1]), (6, [1, 2]), (7, [])]
    frame = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, vector array<long>").repartition(7)
    result = whitening.whiten(frame, 4)
    assert result.where("vec_id IS NULL").count() == 4
    found = result.where("vec_id IS NOT NULL").toPandas()
    whole = np.vstack([x, x[:1], x[:1]]).astype(object)
    n = len(whole)
    assert len(found) == 4 * (n - 1) and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    variances, vectors = np.linalg.eigh(np.cov(whole.astype(float).T, bias=True))
    for component, rows_of in found[found["vec_id"] > 2**53].groupby("component"):
        got = rows_of.sort_values("vec_id")
        want = (x[1:] - whole.astype(float).mean(axis=0)) @ vectors[:, -component] / np.sqrt(variances[-component])
        assert np.abs(got["whitened"].to_numpy()) == pytest.approx(np.abs(want), rel=1e-7, abs=1e-9)
        assert got["explained"].to_numpy() == pytest.approx(variances[-component] / variances.sum())
        sums = whole.sum(axis=0)
        assert [int(d) for d in got["deviation"]] == [sum((n * v - sums) ** 2) for v in x[1:].astype(object)]


def test_whitening_without_variance(spark):
    def rows(vectors):
        return whitening.whiten(spark.createDataFrame(vectors, "vec_id long, vector array<long>")).count()

    assert rows([]) == rows([(1, None)]) == rows([(1, [3, 4])]) == rows([(1, [3, 4])] * 5) == 0
    assert rows([(1, [3, 4]), (2, [5, 4])]) == 2


def test_scaled_vectors(spark):
    rows = [([0.5, -0.0004],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), (None,)]
    found = spark.createDataFrame(rows, "v array<float>").select(whitening.scaled(F.col("v"))).collect()
    assert [r[0] for r in found] == [[100512, 99999], None, None, None, None]
