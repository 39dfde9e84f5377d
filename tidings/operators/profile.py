"""Profiling of the labelled corpus: class balance, text length, frequent words.

Every operator is a DataFrame-in, DataFrame-out plan.  Aggregates run as
partial (map-side) plus final aggregation, which also absorbs hot keys such
as very frequent words or one class holding most rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.operators.common import attach_row
from tidings.functions.text import ENGLISH_STOP_WORDS, text_length, without_stop_words, word_tokens
from tidings.session import checkpointed

HISTOGRAM_BINS = 30


def label_counts(corpus: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label, before any cleaning: a null label is its own group."""
    return corpus.groupBy(label).agg(F.count(F.lit(1)).alias("count"))


def drop_incomplete(corpus: DataFrame) -> DataFrame:
    """Rows with no null in any column; empty strings are kept."""
    return corpus.dropna(how="any")


def length_summary(corpus: DataFrame, text: str = "news") -> DataFrame:
    """Count, mean, sample standard deviation, min and max of text length.

    Null text has no length and is ignored; ``stddev`` is null below two
    lengths, the others below one.
    """
    n = text_length(F.col(text))
    return corpus.agg(
        F.count(n).alias("count"),
        F.avg(n).cast("double").alias("mean"),
        F.stddev_samp(n).cast("double").alias("stddev"),
        F.min(n).cast("int").alias("min"),
        F.max(n).cast("int").alias("max"),
    )


def length_histogram(corpus: DataFrame, text: str = "news", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of text length with ``bins`` bins, empty bins included.

    A length ``x`` falls in bin ``least(bins - 1, (x - min) * bins div (max - min))``,
    computed in exact integer arithmetic.  When every length is equal the range
    widens by 0.5 each way and all rows land in the middle bin.  The one-row
    min/max aggregate is joined back by broadcast, so the data is read with no
    driver round trip and no global sort.
    """
    return binned_lengths(corpus.select(text_length(F.col(text)).alias("x"), F.lit(1).alias("n")), bins)


def binned_lengths(lengths: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """The histogram of ``length_histogram`` from lengths ``x`` that ``n`` texts have."""
    lengths = lengths.where(F.col("x").isNotNull())
    stats = lengths.agg(F.min("x").alias("lo_x"), F.max("x").alias("hi_x")).where(F.col("lo_x").isNotNull())
    binned = (attach_row(lengths, stats)
              .select("n", F.when(F.col("lo_x") == F.col("hi_x"), F.lit(bins // 2))
                      .otherwise(F.expr(f"least({bins - 1}, (cast(x - lo_x as bigint) * {bins}) div (hi_x - lo_x))"))
                      .cast("int").alias("bin"))
              .groupBy("bin").agg(F.sum("n").alias("count")))
    grid = attach_row(lengths.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")), stats)
    lo = F.when(F.col("lo_x") == F.col("hi_x"), F.col("lo_x") - 0.5).otherwise(F.col("lo_x").cast("double"))
    width = F.when(F.col("lo_x") == F.col("hi_x"), F.lit(1.0) / bins) \
        .otherwise((F.col("hi_x") - F.col("lo_x")).cast("double") / bins)
    return (grid.join(F.broadcast(binned), "bin", "left")
            .select("bin",
                    (lo + F.col("bin") * width).alias("lo"),
                    (lo + (F.col("bin") + 1) * width).alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def word_rows(corpus: DataFrame, text: str = "news", label: str = "label",
              stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> DataFrame:
    """One row per profiling word occurrence: (label, word), stop words removed."""
    return (corpus.where(F.col(text).isNotNull())
            .select(label, F.explode(without_stop_words(word_tokens(F.col(text)), stop_words)).alias("word")))


def word_counts(corpus: DataFrame, text: str = "news", label: str = "label",
                stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Occurrences of each non-stop word per label (a word twice in a text counts 2)."""
    return (word_rows(corpus, text, label, stop_words)
            .groupBy(label, "word").agg(F.count(F.lit(1)).alias("count")))


def top_words(corpus: DataFrame, labels: tuple[str, ...] = ("positive", "negative"), k: int = 10,
              text: str = "news", label: str = "label") -> DataFrame:
    """The ``k`` most frequent non-stop words of each label, ties by word ascending.

    The label filter is applied before tokenising, so it reaches the scan.
    ``row_number() <= k`` lets Spark insert a per-partition group limit ahead
    of the window's shuffle, so only candidates travel.
    """
    counts = word_counts(corpus.where(F.col(label).isin(*labels)), text, label)
    w = Window.partitionBy(label).orderBy(F.col("count").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select(label, F.col("rank").cast("int").alias("rank"), "word", "count"))


def conflicting_labels(corpus: DataFrame, text: str = "news", label: str = "label") -> DataFrame:
    """Texts occurring more than once, with their distinct labels and null labels."""
    return (corpus.where(F.col(text).isNotNull())
            .groupBy(text)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.countDistinct(label).alias("labels"),
                 F.count(F.when(F.col(label).isNull(), 1)).alias("null_labels"))
            .where(F.col("rows") >= 2)
            .withColumn("conflicting", F.col("labels") > 1))


def _length_statistics(lengths: DataFrame) -> DataFrame:
    """``(item, value)`` rows with the figures of ``length_summary``, from lengths ``x`` that ``n`` texts have."""
    known = lengths.where(F.col("x").isNotNull())
    mean = known.agg((F.sum(F.col("n") * F.col("x")) / F.sum("n")).alias("mean"))
    total, mean_of_all = F.sum("n"), F.first("mean")
    spread = F.sqrt(F.sum(F.col("n") * (F.col("x") - F.col("mean")) ** 2) / (total - 1))
    figures = {"count": F.coalesce(total, F.lit(0)), "mean": mean_of_all, "stddev": F.when(total > 1, spread), "min": F.min("x"), "max": F.max("x")}
    one_row = attach_row(known, mean).agg(*[figure.cast("double").alias(name) for name, figure in figures.items()])
    return one_row.unpivot([], list(figures), "item", "value")


def profile_corpus(corpus: DataFrame, text: str = "news", label: str = "label") -> DataFrame:
    """Long-form union of class counts, length summary, histogram and top words.

    All but the words comes from one small table of texts per label and length,
    so the corpus is read twice: for that table and for the words.
    """
    lengths = checkpointed(corpus.groupBy(F.col(label).alias("label"), text_length(F.col(text)).alias("x")).agg(F.count(F.lit(1)).alias("n")))
    none = F.lit(None).cast("string")

    def report(name: str, rows: DataFrame, value: str, labels: Column = none, item: Column = none, rank: Column = F.lit(None)) -> DataFrame:
        return rows.select(F.lit(name).alias("report"), labels.alias("label"), item.cast("string").alias("item"),
                           F.col(value).cast("double").alias("value"), rank.cast("int").alias("rank"))

    counts = report("label_count", lengths.groupBy("label").agg(F.sum("n").alias("count")), "count", labels=F.col("label"))
    summary = report("length", _length_statistics(lengths), "value", item=F.col("item"))
    bins = report("length_bin", binned_lengths(lengths), "count", item=F.col("bin"))
    words = report("top_word", top_words(corpus, text=text, label=label), "count", labels=F.col(label), item=F.col("word"), rank=F.col("rank"))
    return counts.unionAll(summary).unionAll(bins).unionAll(words)
