"""URL filter: site rules first, then a classifier over the words of host and path.

Host names run words together, so a unigram model splits them at the likeliest
places (Viterbi).  Multinomial naive Bayes over these words and those of the
path then tells unwanted sites from others.  It learns from the addresses
themselves: hosts that hold a term of a short list are its unwanted examples,
and from the words around those terms it knows other such hosts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import stored, table

# (site and start of path, verdict)
SITE_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
# Words in the host names of advertising, gambling, adult, drug and spam sites.
UNWANTED_TERMS = (
    "ads", "adserver", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "loan", "loans",
    "lottery", "pharmacy", "pills", "poker", "porn", "replica", "sex", "slots", "spam", "torrent", "viagra", "warez", "xxx",
)
BUCKETS = 1 << 18
RARE_WORD = 1_000_000  # a word of the dictionary makes up at least one part in so many: it can't hold more words than that
LONGEST_WORD = 24
_PIECES = re.compile(r"[^\W\d_]+|\d+")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lowered, and path of an address; both empty if it is null or has no ``://``."""
    whole = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(whole, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(whole, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule whose site is the host or a parent of it and whose path starts the path, and its verdict; else nulls."""
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        site, _, start = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


class WordSplitter:
    """Splits names into words by a unigram model."""

    def __init__(self, counts: dict[str, int], total: int):
        self.cost = {word: math.log(total / n) for word, n in counts.items()}
        # An unknown word costs more than any known one, and more the longer it is.
        self.unknown = [math.log(total * 10.0 ** length) for length in range(LONGEST_WORD + 1)]

    def split(self, name: str) -> list[str]:
        """The likeliest words of ``name``, which holds letters only."""
        best, cut = [0.0], [0]
        for end in range(1, len(name) + 1):
            options = []
            for start in range(max(0, end - LONGEST_WORD), end):
                cost = self.cost.get(name[start:end], self.unknown[end - start])
                options.append((best[start] + cost, start))
            cost, start = min(options)
            best.append(cost)
            cut.append(start)
        words, end = [], len(name)
        while end:
            words.append(name[cut[end]:end])
            end = cut[end]
        return words[::-1]

    def host_words(self, host: str) -> list[str]:
        """The words of all parts of a host name; a number counts as ``#``."""
        return [word for piece in _PIECES.findall(host) for word in (["#"] if piece[0].isdigit() else self.split(piece))]


def _buckets(host_words: Iterable[str], path: str) -> list[int]:
    """Hash buckets of the words of an address; words of host and path are kept apart."""
    path_words = ("#" if piece[0].isdigit() else piece for piece in _PIECES.findall(path.lower()))
    return [zlib.crc32(word.encode()) % BUCKETS for word in (*(f"host {w}" for w in host_words), *(f"path {w}" for w in path_words))]


@dataclass(frozen=True)
class UrlModel:
    """How much each word bucket speaks for an unwanted address, as log odds, and the odds before any word."""

    splitter: WordSplitter
    prior: float
    log_odds: np.ndarray

    def score(self, hosts: Iterable[str | None], paths: Iterable[str]) -> Iterator[float | None]:
        """The probability that each address is unwanted; null for a null host."""
        words: dict[str, list[str]] = {}
        for host, path in zip(hosts, paths):
            if host is None:
                yield None
                continue
            if host not in words:
                words[host] = self.splitter.host_words(host)
            odds = self.prior + float(self.log_odds[_buckets(words[host], path)].sum())
            yield 1 / (1 + math.exp(-max(min(odds, 500.0), -500.0)))


def learn_words(texts: DataFrame, terms: Iterable[str] = UNWANTED_TERMS) -> WordSplitter:
    """A splitter whose dictionary has the words of all ``text``, without markup, but for the rarest, and ``terms``.

    A word must make up at least a millionth of all words, which bounds the
    dictionary whatever the size of the corpus.
    """
    words = F.split(F.lower(F.regexp_replace("text", "<[^>]*>", " ")), r"[^\p{L}]+")
    counts = stored(texts.select(F.explode(words).alias("word")).where("word != ''").groupBy("word").count(), "words")
    total = counts.agg(F.sum("count")).first()[0] or 0
    known = counts.where((F.col("count") * RARE_WORD >= total) & (F.char_length("word") <= LONGEST_WORD)).toPandas()
    found = defaultdict(int, zip(known["word"], known["count"].tolist()))
    for term in terms:
        found[term] += 1
    return WordSplitter(dict(found), total + len(found))


def train_url_model(urls: DataFrame, splitter: WordSplitter, terms: Iterable[str] = UNWANTED_TERMS) -> UrlModel:
    """Fit on all rows of ``(host, path)``; a host with one of ``terms`` among its words is an unwanted example.

    Without any such host the model finds no address unwanted.
    """
    unwanted = frozenset(terms)
    shared = urls.sparkSession.sparkContext.broadcast(splitter)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, BUCKETS + 1), dtype=np.int64)  # the last place counts the addresses
        for frame in frames:
            for host, rows in frame.groupby("host", sort=False):
                words = shared.value.host_words(host)
                kind = int(not unwanted.isdisjoint(words))
                for path in rows["path"]:
                    np.add.at(counts[kind], [*_buckets(words, path), BUCKETS], 1)
        kinds, places = np.nonzero(counts)
        yield pd.DataFrame({"kind": kinds, "bucket": places, "n": counts[kinds, places]})

    found = urls.select("host", "path").mapInPandas(count, "kind int, bucket int, n long").groupBy("kind", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((2, BUCKETS + 1))
    counts[found["kind"].to_numpy(dtype=int), found["bucket"].to_numpy(dtype=int)] = found["n"].to_numpy(dtype=float)
    rows, words = counts[:, -1], counts[:, :-1]
    if not rows[1]:
        return UrlModel(splitter, -500.0, np.zeros(BUCKETS))
    # Each class is smoothed in proportion to its size, so a word that neither has speaks for neither.
    sizes = words.sum(axis=1, keepdims=True) + 1
    log_probs = np.log(words / sizes + 1 / sizes.sum())
    return UrlModel(splitter, math.log(rows[1] / (rows[0] + 1)), log_probs[1] - log_probs[0])


def judge_urls(pages: DataFrame, model: UrlModel, rules: Sequence[tuple[str, str]] = SITE_RULES, id_column: str = "page_id") -> DataFrame:
    """``(id, host, path, rule, verdict, unwanted)`` for every row's ``url``.

    The longest fitting rule decides; without one, ``unwanted`` is the model's
    probability and blocks from one half on.  A null address, or one without
    ``://``, has an empty host and path, fits no rule and is judged by the model's
    prior.  Null ids stay null, repeated rows are judged alike.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def unwanted(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series(list(shared.value.score(hosts, paths)), dtype="float64")

    host, path = host_and_path(F.col("url"))
    parts = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = parts.withColumns({"rule": rule, "verdict": verdict})
    judged = judged.withColumn("unwanted", unwanted(F.when(F.col("rule").isNull(), F.col("host")), "path"))
    return judged.withColumn("verdict", F.coalesce("verdict", F.when(F.col("unwanted") >= 0.5, "block").otherwise("allow")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page by its address alone; words are learned from the pages' texts."""
    pages = table(spark, folder, "pages")
    host, path = host_and_path(F.col("url"))
    splitter = learn_words(pages.select(F.col("html").alias("text")))
    return judge_urls(pages, train_url_model(pages.select(host.alias("host"), path.alias("path")), splitter))
