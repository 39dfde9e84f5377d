"""Scored headlines: class counts and shares, class names, ordered listings.

Class indices come from the corpus' label indexing (most frequent label is
0).  Name lookups join against that index table, which has one row per class;
AQE sees its real size at run time and broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import checkpointed

RANK_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def prediction_counts(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Rows per predicted class; every row counts, labelled or not."""
    return scored.groupBy(prediction).agg(F.count(F.lit(1)).alias("count"))


def prediction_share(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Rows and unrounded percentage per predicted class (display rounding is the reader's)."""
    return with_share(prediction_counts(scored, prediction))


def with_share(counts: DataFrame) -> DataFrame:
    """Adds ``pct``, the percentage that each row's ``count`` is of them all; ``counts`` has one row per class."""
    return counts.withColumn("pct", 100.0 * F.col("count") / F.sum("count").over(Window.partitionBy()))


def distinct_labels(scored: DataFrame, label: str = "label") -> DataFrame:
    """The true classes present; a null label is not a class."""
    return scored.where(F.col(label).isNotNull()).select(label).distinct()


def with_names(scored: DataFrame, names: DataFrame, index: str, out: str) -> DataFrame:
    """Adds ``out``: the label whose index equals column ``index`` (null when none does)."""
    lookup = names.select(F.col("label_index").alias("_idx"), F.col("label").alias(out))
    return scored.join(lookup, F.col(index) == F.col("_idx"), "left").drop("_idx")


def sentiment_names(reviewed: DataFrame, names: DataFrame) -> DataFrame:
    """Per reviewed row: the label named by the prediction and by the reviewer's class."""
    named = with_names(reviewed.select("review_id", "prediction", "label"), names, "prediction", "sentiment")
    named = with_names(named, names, "label", "label_sentiment")
    return named.select("review_id", "prediction", "sentiment", "label_sentiment")


def global_rank(rows: DataFrame, order: list, rank: str = "rank") -> DataFrame:
    """1-based position of every row in a total order, without a single-task window.

    Rows are range-partitioned and sorted within partitions, then
    checkpointed so the partitioning is fixed.  Per-partition row counts (one
    row per partition) give each partition's offset; a row's rank is its
    partition offset plus its position, read from the low bits of
    ``monotonically_increasing_id``.  Work is spread over all partitions.
    """
    spark = rows.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    laid_out = checkpointed(rows.repartitionByRange(n, *order).sortWithinPartitions(*order))
    ids = laid_out.withColumn("_id", F.monotonically_increasing_id())
    ids = ids.withColumn("_part", F.shiftright(F.col("_id"), RANK_BITS))
    sizes = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", F.coalesce(
        F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    position = F.col("_id").bitwiseAND(F.lit((1 << RANK_BITS) - 1))
    return (ids.join(F.broadcast(offsets), "_part")
            .withColumn(rank, F.col("_offset") + position + 1)
            .drop("_id", "_part", "_offset"))


def sort_by_prediction(reviewed: DataFrame) -> DataFrame:
    """Labelled rows ranked by prediction, then review id."""
    rows = reviewed.where(F.col("label").isNotNull()).select("review_id", "label", "prediction")
    ranked = global_rank(rows, [F.col("prediction").asc(), F.col("review_id").asc()])
    return ranked.select(F.col("rank").cast("long").alias("rank"), "review_id", "label", "prediction")
