"""Threshold curves (ROC and precision-recall) without a single-task window.

Input is one row per (group, score) with the positive and negative rows at
that score, already aggregated.  Cumulative counts over descending scores are
computed in two levels: the rows are dealt to ranges of equal size in order of
their scores, a small window over the ranges' totals gives each range's offset,
and a window per (group, range) adds the running counts inside it.  Tasks
therefore hold a fair share of the rows however close together the scores
lie, and the areas are plain sums of per-threshold trapezoids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import checkpointed


def cumulative_counts(agg: DataFrame, groups: list[str], score: str = "score", pos: str = "pos", neg: str = "neg") -> DataFrame:
    """Adds ``tp``/``fp`` (rows scored at or above each threshold) and group totals ``P``/``N``.

    The ranges are written down once: their limits come from a sample, so a
    second computation could draw them elsewhere.
    """
    ranges = max(int(agg.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    order = [*map(F.col, groups), F.col(score).desc()]
    keyed = checkpointed(agg.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()))
    totals = keyed.groupBy(*groups, "_range").agg(F.sum(pos).alias("_pos"), F.sum(neg).alias("_neg"))
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *groups, "_range",
        F.coalesce(F.sum("_pos").over(before), F.lit(0)).alias("_before_pos"),
        F.coalesce(F.sum("_neg").over(before), F.lit(0)).alias("_before_neg"),
        F.sum("_pos").over(whole).alias("P"),
        F.sum("_neg").over(whole).alias("N"))
    inside = Window.partitionBy(*groups, "_range").orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (keyed.join(totals, [*groups, "_range"])
            .withColumn("tp", F.col("_before_pos") + F.sum(pos).over(inside))
            .withColumn("fp", F.col("_before_neg") + F.sum(neg).over(inside))
            .drop("_range", "_before_pos", "_before_neg"))


def curve_areas(agg: DataFrame, groups: list[str], score: str = "score",
                pos: str = "pos", neg: str = "neg") -> DataFrame:
    """Per group: ``roc_auc`` and ``pr_auc`` by trapezoids over distinct thresholds.

    ROC joins (0, 0), the threshold points and (1, 1); it is null without
    positives or negatives.  PR starts at (0, precision of the first
    threshold); it is null without positives.  Tied scores move together.
    """
    c = cumulative_counts(agg, groups, score, pos, neg)
    prev_tp = F.col("tp") - F.col(pos)
    prev_fp = F.col("fp") - F.col(neg)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    prev_precision = F.when(prev_tp + prev_fp > 0, prev_tp / (prev_tp + prev_fp)).otherwise(precision)
    roc_term = F.col(neg).cast("double") * (F.col("tp") + prev_tp)
    pr_term = F.col(pos).cast("double") * (precision + prev_precision)
    terms = c.select(*groups, "P", "N", roc_term.alias("_roc"), pr_term.alias("_pr"))
    out = terms.groupBy(*groups).agg(F.first("P").alias("P"), F.first("N").alias("N"),
                                     F.sum("_roc").alias("_roc"), F.sum("_pr").alias("_pr"))
    return out.select(
        *groups,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_roc") / (2.0 * F.col("P") * F.col("N")))
        .alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_pr") / (2.0 * F.col("P"))).alias("pr_auc"))
