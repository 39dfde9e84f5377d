"""Quality verdicts by a decision list learned from labelled text statistics.

Sequential covering grows one rule at a time: a conjunction of thresholds that
picks low-quality texts among those no earlier rule covers, pruned on rows it
was not grown on.  The list becomes one ordered conditional expression.  All
of it runs as DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import labelled_texts, stored, table

TRAINING_ROWS = 50_000
WINDOW = 5
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MAX_RULES, MAX_TESTS = 12, 3
#: Quantiles where rules may cut: closer together at both ends, as bad texts are few.
LEVELS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.04, *[i / 16 for i in range(1, 16)], 0.96, 0.98, 0.99, 0.995, 0.998, 0.999)
MIN_COVERED = 5

#: What rules may test, from the statistics of a text.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "exclamation_share": "n_exclamations / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines",
    "words": "n_words",
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _covered_by_repeats(windows: Column) -> Column:
    """Words inside windows that occur at least twice, from the windows' hashes in order."""
    def places(ordered: Column) -> Column:
        same = lambda x, i, step: F.coalesce(F.get(ordered, i + step)["hash"] == x["hash"], F.lit(False))
        marked = F.transform(ordered, lambda x, i: F.when(F.when(i > 0, same(x, i, -1)).otherwise(False) | same(x, i, 1), x["at"]))
        return F.sort_array(F.filter(marked, lambda at: at.isNotNull()))

    def length(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    ordered = F.sort_array(F.transform(windows, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(_let(_let(ordered, places), length))


def text_statistics(rows: DataFrame) -> DataFrame:
    """``rows`` with a ``text`` column replaced by counts of words, symbols, repeated lines and repeated word windows.

    A null text counts as empty.  Words are runs without ASCII white space.
    """
    others = [F.col(c) for c in rows.columns if c != "text"]
    hashed = rows.select(*others, F.coalesce("text", F.lit("")).alias("text")).select(
        *others, "text", F.array_remove(F.split("text", BLANKS), "").alias("words")).select(
        *others, "text", F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0).alias("lines"))
    windows = F.transform(F.slice("words", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))),
                          lambda word, i: F.xxhash64(word, *[F.get("words", i + step) for step in range(1, WINDOW)]))
    gone = lambda pattern: (F.char_length("text") - F.char_length(F.regexp_replace("text", pattern, ""))).cast("long")
    return hashed.select(
        *others, F.size("words").cast("long").alias("n_words"), "word_chars", gone(f"[{SYMBOLS}]+").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), windows.alias("windows"),
        gone("!+").alias("n_exclamations"), gone(r"\p{Lu}+").alias("n_capitals"), F.size(F.array_distinct("words")).alias("n_distinct_words"),
    ).withColumn("n_repeat_words", _covered_by_repeats(F.col("windows"))).drop("windows")


def base_failed() -> Column:
    """Texts that no rule needs to judge: under ten words, or over a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Test:
    """``feature > threshold``, or ``<=`` if not ``above``."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature]).cast("double")
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Test, ...]


def _holds(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [test.column() for test in rule], F.lit(True))


def _counts(rows: DataFrame, thresholds: dict[str, list[float]]) -> dict[str, dict[int, tuple[int, int]]]:
    """Low-quality and other rows by feature and by the number of thresholds that the value exceeds."""
    def bin_of(name: str) -> Column:
        value = F.expr(FEATURES[name]).cast("double")
        return F.size(F.filter(F.array(*map(F.lit, thresholds[name])), lambda cut: cut < value))

    bins = F.array(*[F.struct(F.lit(name).alias("feature"), bin_of(name).alias("bin")) for name in thresholds])
    found: dict[str, dict[int, tuple[int, int]]] = {name: {} for name in thresholds}
    for r in rows.select("low", F.explode(bins).alias("b")).groupBy("b.feature", "b.bin").agg(F.sum("low").alias("low"), F.count("*").alias("all")).collect():
        found[r["feature"]][r["bin"]] = r["low"], r["all"] - r["low"]
    return found


def _best_test(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Test, int, int] | None:
    """The test with the highest information gain over picking all rows, with what it covers.

    Where several thresholds in a row do equally well, the middle one has the widest margin.
    """
    best: list[tuple[Test, int, int]] = []
    score = 1e-9
    for name, bins in _counts(rows, thresholds).items():
        low, other = (sum(b[i] for b in bins.values()) for i in (0, 1))
        if not low or not other:
            continue
        for above in (True, False):
            for i, cut in enumerate(thresholds[name]):
                p, n = (sum(b[k] for number, b in bins.items() if (number > i) == above) for k in (0, 1))
                gain = p * (math.log2(p / (p + n)) - math.log2(low / (low + other))) if p >= MIN_COVERED else 0
                found = Test(name, above, cut), p, n
                if gain > score:
                    best, score = [found], gain
                elif gain == score and (best[-1][0].feature, best[-1][0].above) == (name, above):
                    best.append(found)
    return best[len(best) // 2] if best else None


def learn_rules(statistics: DataFrame) -> list[Rule]:
    """Rules for low quality, in order, from rows of statistics with a ``quality`` of 0 (low) or 1.

    Without rows of both kinds the list is empty, which keeps every text.
    """
    fold = F.pmod(F.xxhash64("n_words", "word_chars", "n_capitals"), F.lit(3))
    rows = (stored(statistics, "quality_training").where("quality IN (0, 1)").where(~base_failed())
            .withColumns({"low": 1 - F.col("quality").cast("int"), "fold": fold}))
    if rows.isEmpty():
        return []
    cuts = rows.agg(*[F.percentile_approx(F.expr(value).cast("double"), list(LEVELS), 10_000).alias(name)
                      for name, value in FEATURES.items()]).first()
    thresholds = {name: _between(sorted(set(cuts[name]))) for name in FEATURES}
    rules: list[Rule] = []
    while len(rules) < MAX_RULES:
        left, rule = rows, []
        for _ in range(MAX_TESTS):
            found = _best_test(left.where("fold > 0"), thresholds)
            if found is None:
                break
            rule.append(found[0])
            left = left.where(found[0].column())
            if not found[2]:
                break
        rule = _pruned(rows.where("fold = 0"), tuple(rule))
        if not rule:
            return rules
        rules.append(rule)
        rows = rows.where(~_holds(rule))
    return rules


def _between(values: list[float]) -> list[float]:
    """The values and the middles between them, so a gap is split in the middle and not at its edge."""
    return sorted({*values, *[(a + b) / 2 for a, b in pairwise(values)]})


def _pruned(rows: DataFrame, rule: Rule) -> Rule:
    """The shortest best start of ``rule`` on fresh rows; empty if it picks no more low-quality texts than others."""
    if not rule:
        return rule
    starts = [rule[:n] for n in range(1, len(rule) + 1)]
    found = rows.agg(*[F.coalesce(F.sum(F.when(_holds(s), F.col("low") == k).cast("int")), F.lit(0)) for s in starts for k in (1, 0)]).first()
    worth = [(found[2 * i] - found[2 * i + 1]) / max(1, found[2 * i] + found[2 * i + 1]) for i in range(len(starts))]
    best = max(range(len(starts)), key=lambda i: worth[i])
    return starts[best] if worth[best] > 0 else ()


def verdict(rules: list[Rule]) -> Column:
    """True unless a rule picks the text: the rules in order as one conditional expression."""
    chosen = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        chosen = chosen.when(_holds(rule), F.lit(False))
    return chosen.otherwise(F.lit(True))


def judge_quality(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """``rows`` with statistics in place of ``text``, whether the base check failed, and whether the text is kept."""
    return (text_statistics(rows).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document, with rules learned from the quality labels."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    rules = learn_rules(text_statistics(labelled_texts(documents, table(spark, folder, "labels"), "quality", TRAINING_ROWS)))
    return judge_quality(documents, rules).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
