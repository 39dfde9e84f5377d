"""Toxicity scores from a learned lexicon that also matches misspelled terms.

The lexicon's terms form a trie.  It is intersected with the Levenshtein
automaton of each term, so one run over a word finds the terms within the
allowed edits; states are made when a word first needs them.  Each match is
weighed by how its form and the words around it divide toxic from clean
documents, which keeps quoted terms apart from abuse.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.bpe import Known
from tidings.llm.common import crc_slot, labelled_texts, stored, table

TRAINING_ROWS = 50_000
MAX_TERMS = 2_000
EVIDENCE = 10.0  # log-likelihood that a term must gain over the base rate
MIN_FUZZY_LENGTH = 5
WINDOW = 4
TOKENS = re.compile(r"[^\W\d_]+|[\"“”„«»]")
#: Words and marks that introduce a quotation, with the weight they start from.
QUOTING = dict.fromkeys(['"', "“", "”", "„", "«", "»", "said", "says", "wrote", "called", "quote", "quoted"], -0.5)
MAX_STATES = 100_000


class FuzzyLexicon:
    """Finds the term closest to a word: one edit is allowed in terms of five letters or more."""

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.terms: dict[int, str] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            self.terms[node] = term
        self.start = self._skips({0: 0})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}

    @staticmethod
    def _better(state: dict[int, int], node: int, edits: int) -> None:
        if edits <= 1 and edits < state.get(node, 2):
            state[node] = edits

    def _skips(self, state: dict[int, int]) -> frozenset:
        """Add the nodes reached by leaving out one letter of a term."""
        for node, edits in list(state.items()):
            for child in self.children[node].values():
                self._better(state, child, edits + 1)
        return frozenset(state.items())

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after: dict[int, int] = {}
        for node, edits in state:
            self._better(after, node, edits + 1)
            for other, child in self.children[node].items():
                self._better(after, child, edits + (other != letter))
        return self._skips(after)

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term and its edits, the first in the alphabet among equals; None if there is none."""
        state = self.start
        for letter in word:
            key = state, letter
            after = self.steps.get(key)
            if after is None:
                if len(self.steps) >= MAX_STATES:
                    self.steps.clear()
                after = self.steps[key] = self._step(state, letter)
            state = after
            if not state:
                return None
        ends = [(edits, self.terms[node]) for node, edits in state if node in self.terms]
        ends = [(edits, term) for edits, term in ends if not edits or len(term) >= MIN_FUZZY_LENGTH]
        return min(ends)[::-1] if ends else None


@dataclass
class ToxicityModel:
    """Terms, weights of matched forms and of nearby words, and the logistic coefficients of the document score."""

    terms: list[str]
    forms: dict[str, float] = field(default_factory=dict)
    context: dict[str, float] = field(default_factory=dict)
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(3))

    @functools.cached_property
    def found(self) -> Known:
        """The matched form of a word: the term, marked if it is misspelled; empty without a match."""
        lexicon = FuzzyLexicon(self.terms)

        def form(word: str) -> str:
            match = lexicon.match(word)
            return "" if match is None else match[0] + "~" * match[1]
        return Known(form)

    def matches(self, text: str | None) -> Iterator[tuple[str, list[str]]]:
        """Each matched form in ``text`` with the words around it."""
        tokens = TOKENS.findall(text.lower()) if text else []
        for i, form in enumerate(map(self.found.__getitem__, tokens)):
            if form:
                yield form, tokens[max(0, i - WINDOW):i] + tokens[i + 1:i + 1 + WINDOW]

    def features(self, text: str | None) -> tuple[float, float, float]:
        """Constant, strongest match and (damped) sum of all matches."""
        scores = [self.forms.get(form, 0.0) + max(-2.0, min(2.0, sum(self.context.get(w, 0.0) for w in around)))
                  for form, around in self.matches(text)]
        return 1.0, max(scores, default=0.0), math.copysign(math.log1p(abs(total := sum(scores))), total) if scores else 0.0

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic."""
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.coefficients, self.features(text)), -30, 30))))


def _learn_terms(rows: DataFrame, toxic: int, clean: int) -> list[str]:
    """Words found in toxic rows far more often than the base rate explains, strongest first."""
    base = math.log((toxic + clean) / toxic)
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))))
    counted = rows.select("toxic", words.alias("word")).groupBy("word").agg(F.sum("toxic").alias("n"), F.count("*").alias("all"))
    evidence = F.col("n") * (F.log(F.col("n") / F.col("all")) + base)
    found = counted.where((F.col("n") >= 3) & (F.col("n") >= 0.6 * F.col("all"))).where(evidence >= EVIDENCE)
    return [r["word"] for r in found.orderBy(evidence.desc(), "word").limit(MAX_TERMS).collect()]


def _log_odds(pairs: pd.DataFrame, toxic: float, clean: float, smooth: float) -> dict[str, float]:
    table = pairs.pivot_table(index="key", columns="toxic", values="n", aggfunc="sum", fill_value=0).reindex(columns=[0, 1], fill_value=0)
    odds = np.log((table[1] + smooth * toxic / (toxic + clean)) / (toxic + 1)) - np.log((table[0] + smooth * clean / (toxic + clean)) / (clean + 1))
    return odds.to_dict()


def _weigh_matches(rows: DataFrame, model: ToxicityModel, toxic: int, clean: int) -> None:
    """Learn the weights of forms and of nearby words from the matches in labelled rows."""
    shared = rows.sparkSession.sparkContext.broadcast(ToxicityModel(model.terms))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for frame in frames:
            for text, label in zip(frame["text"], frame["toxic"]):
                matches = list(shared.value.matches(text))
                seen.update(("form", form, label) for form in {form for form, _ in matches})
                seen.update(("word", word, label) for word in {word for _, around in matches for word in around})
        yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["kind", "key", "toxic", "n"])

    counts = (rows.mapInPandas(count, "kind string, key string, toxic int, n long").groupBy("kind", "key", "toxic").agg(F.sum("n").alias("n"))
              .where("kind = 'form' OR n >= 20").toPandas())
    model.forms = _log_odds(counts[counts["kind"] == "form"], toxic, clean, 1.0)
    near = counts[counts["kind"] == "word"]
    totals = near.groupby("toxic")["n"].sum()
    learned = _log_odds(near, totals.get(1, 0), totals.get(0, 0), 50.0) if len(totals) == 2 else {}
    model.context = QUOTING | {word: max(-0.5, min(0.5, weight)) for word, weight in learned.items()}


def _fit(features: np.ndarray, labels: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps with a small penalty."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - chance) - 0.1 * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return weights


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on a bounded number of rows ``(text, toxic)``; unless both labels occur nothing is learned, and every text counts as clean."""
    rows = stored(labelled.where("toxic IN (0, 1)").select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")),
                  "toxicity_training")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel([], coefficients=np.array([-30.0, 0.0, 0.0]))
    model = ToxicityModel(_learn_terms(rows, sizes[1], sizes[0]))
    _weigh_matches(rows, model, sizes[1], sizes[0])
    shared = rows.sparkSession.sparkContext.broadcast(ToxicityModel(model.terms, model.forms, model.context))

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame([shared.value.features(text) for text in frame["text"]], columns=["one", "most", "all"]).assign(toxic=frame["toxic"].to_numpy())

    measured = rows.mapInPandas(measure, "one double, most double, all double, toxic int").toPandas()
    model.coefficients = _fit(measured[["one", "most", "all"]].to_numpy(), measured["toxic"].to_numpy(dtype=float))
    return model


def toxicity_of(spark: SparkSession, model: ToxicityModel) -> Callable[[str], Column]:
    """A column function: the score of a whole text, from 0 (clean) to 1 (toxic).

    Null and empty texts get the score of a text without matches.
    """
    shared = spark.sparkContext.broadcast(ToxicityModel(model.terms, model.forms, model.context, model.coefficients))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score)

    return lambda text: score(F.coalesce(F.col(text), F.lit("")))


def drop_toxic(documents: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """``documents`` whose score is under ``limit``, with all their columns; repeated rows are judged alike."""
    return documents.where(toxicity_of(documents.sparkSession, model)("text") < limit)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = train_toxicity(labelled_texts(documents, labels.where(crc_slot("doc_id", 5) != 0), "toxic", TRAINING_ROWS))
    score = toxicity_of(spark, model)("text")
    return (documents.select("doc_id", (crc_slot("doc_id", 5) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
