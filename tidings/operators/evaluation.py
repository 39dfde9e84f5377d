"""Evaluation of class predictions against true labels.

Hard-prediction metrics (accuracy, confusion matrix, binary and per-class
ROC / PR areas) all derive from one ``(label, prediction, count)`` aggregate
of at most k x k rows, so the scored data is scanned and shuffled once and
every metric afterwards works on a handful of rows.  Probability-scored
curves aggregate per (class, score) and use the two-level cumulative counts
of :mod:`tidings.operators.curves`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.operators.common import attach_row
from tidings.operators.curves import curve_areas
from tidings.session import checkpointed


def counted_rows(scored: DataFrame, label: str = "label") -> DataFrame:
    """Rows that carry a true label; unlabelled rows are not evaluated."""
    return scored.where(F.col(label).isNotNull())


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Non-zero cells ``(label, prediction, count)`` of the labelled rows."""
    return (counted_rows(scored, label)
            .groupBy(F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("count")))


def settled_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """The confusion aggregate, computed once and checkpointed.

    Several metrics read it (the class list, the cells, the rates), and each
    read would otherwise re-scan the scored rows; the aggregate has at most
    k x k rows, so the checkpoint is tiny and cuts the lineage.
    """
    return checkpointed(confusion_counts(scored, label, prediction))


def accuracy_from_counts(counts: DataFrame) -> DataFrame:
    """One row: rows, correct, accuracy (null when there are no rows)."""
    return (counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows"),
                       F.coalesce(F.sum(F.when(F.col("label") == F.col("prediction"), F.col("count"))), F.lit(0))
                       .cast("long").alias("correct"))
            .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows"))))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of labelled rows predicted correctly."""
    return accuracy_from_counts(confusion_counts(scored, label, prediction))


def _class_list(counts: DataFrame, true_only: bool) -> DataFrame:
    """One row holding the sorted class array of the (tiny) counts table."""
    values = F.col("label") if true_only else F.array_union(F.array("label"), F.array("prediction"))
    agg = F.collect_set("label") if true_only else F.flatten(F.collect_set(values))
    return counts.agg(F.array_sort(F.array_distinct(agg)).alias("classes"))


def confusion_cells(counts: DataFrame) -> DataFrame:
    """Every (true, predicted) pair over the classes seen as label or prediction, zero cells included."""
    classes = _class_list(counts, true_only=False)
    grid = classes.select(F.explode("classes").alias("label"), "classes") \
        .select("label", F.explode("classes").alias("prediction"))
    return (grid.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts by true and predicted class; cells sum to the labelled row count."""
    return confusion_cells(settled_counts(scored, label, prediction))


def binary_areas_from_counts(counts: DataFrame, threshold: float = 0.5) -> DataFrame:
    """ROC and PR areas of 'label above threshold' scored by the predicted index."""
    agg = (counts.groupBy(F.col("prediction").alias("score"))
           .agg(F.sum(F.when(F.col("label") > threshold, F.col("count")).otherwise(0)).alias("pos"),
                F.sum(F.when(F.col("label") > threshold, 0).otherwise(F.col("count"))).alias("neg")))
    return curve_areas(agg, [], "score")


def binary_areas(scored: DataFrame, score: str = "prediction", label: str = "label",
                 threshold: float = 0.5) -> DataFrame:
    """ROC and PR areas of 'label above threshold' against any score column."""
    agg = (counted_rows(scored, label).where(F.col(score).isNotNull())
           .groupBy(F.col(score).cast("double").alias("score"))
           .agg(F.count(F.when(F.col(label) > threshold, 1)).alias("pos"),
                F.count(F.when(F.col(label) <= threshold, 1)).alias("neg")))
    return curve_areas(agg, [], "score")


def class_rates(counts: DataFrame) -> DataFrame:
    """Per true class c: positives, flagged (predicted c), tp and total labelled rows."""
    classes = _class_list(counts, true_only=True)
    per = attach_row(counts, classes) \
        .select("*", F.explode("classes").alias("class"))
    return (per.groupBy("class")
            .agg(F.sum(F.when(F.col("label") == F.col("class"), F.col("count")).otherwise(0)).alias("positives"),
                 F.sum(F.when(F.col("prediction") == F.col("class"), F.col("count")).otherwise(0)).alias("flagged"),
                 F.sum(F.when((F.col("label") == F.col("class")) & (F.col("prediction") == F.col("class")),
                              F.col("count")).otherwise(0)).alias("tp"),
                 F.sum("count").alias("total")))


def _rates(rates: DataFrame) -> DataFrame:
    negatives = F.col("total") - F.col("positives")
    fp = F.col("flagged") - F.col("tp")
    return rates.select(
        "class", "positives", "flagged", "tp", "total",
        F.try_divide(F.col("tp").cast("double"), F.col("positives")).alias("tpr"),
        F.when(negatives > 0, fp.cast("double") / negatives).alias("fpr"),
        F.try_divide(F.col("tp").cast("double"), F.col("flagged")).alias("precision"),
        (F.col("positives").cast("double") / F.col("total")).alias("prevalence"),
        ((F.col("flagged") > 0) & (F.col("flagged") < F.col("total"))).alias("has_middle"))


def class_roc_points(counts: DataFrame) -> DataFrame:
    """One-vs-rest ROC points per true class: (0, 0), (FPR, TPR) when informative, (1, 1)."""
    r = _rates(class_rates(counts))
    pts = F.array(
        F.struct(F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")),
        F.when(F.col("has_middle"), F.struct(F.col("fpr"), F.col("tpr"))),
        F.struct(F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr")))
    return (r.select("class", F.filter(pts, lambda p: p.isNotNull()).alias("pts"))
            .select("class", F.posexplode("pts").alias("point", "p"))
            .select("class", F.col("point").cast("int").alias("point"), "p.fpr", "p.tpr"))


def class_roc_areas(counts: DataFrame) -> DataFrame:
    """Per true class ``(1 + TPR - FPR) / 2``; null when the class has no negatives."""
    r = _rates(class_rates(counts))
    return r.select("class", ((1 + F.col("tpr") - F.col("fpr")) / 2).alias("auc"))


def class_pr_points(counts: DataFrame) -> DataFrame:
    """One-vs-rest PR points per true class: (0, 1), (R, P) when informative, (1, prevalence)."""
    r = _rates(class_rates(counts))
    pts = F.array(
        F.struct(F.lit(0.0).alias("recall"), F.lit(1.0).alias("precision")),
        F.when(F.col("has_middle"), F.struct(F.col("tpr").alias("recall"), F.col("precision"))),
        F.struct(F.lit(1.0).alias("recall"), F.col("prevalence").alias("precision")))
    return (r.select("class", F.filter(pts, lambda p: p.isNotNull()).alias("pts"))
            .select("class", F.posexplode("pts").alias("point", "p"))
            .select("class", F.col("point").cast("int").alias("point"), "p.recall", "p.precision"))


def class_pr_areas(counts: DataFrame) -> DataFrame:
    """Per true class the trapezoid area under (0, 1), (R, P), (1, p); (1 + p) / 2 without a middle point."""
    r = _rates(class_rates(counts))
    R, P, p = F.col("tpr"), F.col("precision"), F.col("prevalence")
    middle = R * (1 + P) / 2 + (1 - R) * (P + p) / 2
    return r.select("class", F.when(F.col("has_middle"), middle).otherwise((1 + p) / 2).alias("auc"))


def one_vs_rest(scored: DataFrame, key: str = "review_id", label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """Per labelled row and true class: 0/1 indicators for being and for being predicted that class.

    The class list is one row with an array of at most k classes, joined to
    every row by broadcast and exploded.
    """
    rows = counted_rows(scored, label)
    classes = checkpointed(rows.agg(F.array_sort(F.collect_set(F.col(label).cast("double"))).alias("classes")))
    return (attach_row(rows, classes)
            .select(key, label, prediction, F.explode("classes").alias("class"))
            .select(key, "class",
                    (F.col(label) == F.col("class")).cast("int").alias("y_true"),
                    (F.col(prediction) == F.col("class")).cast("int").alias("y_score")))


def probability_areas(scored: DataFrame, label: str = "label", probability: str = "probability",
                      decimals: int | None = None) -> DataFrame:
    """Per true class c, ROC and PR areas of 'label is c' scored by ``probability[c]``.

    Rows without a label or a probability array are skipped, as are rows
    whose array has no element c.  Counts are aggregated per (class, score)
    before any window; ``decimals`` optionally rounds scores first, which
    bounds the distinct thresholds per class.
    """
    rows = scored.where(F.col(label).isNotNull() & F.col(probability).isNotNull())
    classes = checkpointed(rows.agg(F.array_sort(F.collect_set(F.col(label).cast("double"))).alias("classes")))
    per = (attach_row(rows, classes)
           .select(F.col(label).cast("double").alias("label"), probability, F.explode("classes").alias("class")))
    score = F.get(F.col(probability), F.col("class").cast("int"))
    if decimals is not None:
        score = F.round(score, decimals)
    scored_rows = per.select("class", "label", score.alias("score")).where(F.col("score").isNotNull())
    agg = (scored_rows.groupBy("class", "score")
           .agg(F.count(F.when(F.col("label") == F.col("class"), 1)).alias("pos"),
                F.count(F.when(F.col("label") != F.col("class"), 1)).alias("neg")))
    areas = curve_areas(agg, ["class"], "score")
    return classes.select(F.explode("classes").alias("class")).join(areas, "class", "left")


def by_model_version(scored: DataFrame, version: str = "model_version", label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Per version and class: support, predicted, correct, recall, precision and the version's accuracy."""
    counts = (counted_rows(scored, label)
              .groupBy(version, F.col(label).cast("double").alias("label"),
                       F.col(prediction).cast("double").alias("prediction"))
              .agg(F.count(F.lit(1)).alias("count")))
    sides = counts.select(version, F.explode(F.array(
        F.struct(F.col("label").alias("class"), F.col("count").alias("support"), F.lit(0).cast("long").alias("predicted"),
                 F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0).alias("correct"),
                 F.col("count").alias("rows")),
        F.struct(F.col("prediction").alias("class"), F.lit(0).cast("long").alias("support"),
                 F.col("count").alias("predicted"), F.lit(0).cast("long").alias("correct"),
                 F.lit(0).cast("long").alias("rows")))).alias("s"))
    per = (sides.groupBy(version, F.col("s.class").alias("class"))
           .agg(F.sum("s.support").cast("long").alias("support"), F.sum("s.predicted").cast("long").alias("predicted"),
                F.sum("s.correct").cast("long").alias("correct"), F.sum("s.rows").alias("_rows")))
    w = Window.partitionBy(version)
    return per.select(
        version, "class", "support", "predicted", "correct",
        F.try_divide(F.col("correct").cast("double"), F.col("support")).alias("recall"),
        F.try_divide(F.col("correct").cast("double"), F.col("predicted")).alias("precision"),
        (F.sum("correct").over(w).cast("double") / F.sum("_rows").over(w)).alias("accuracy"))


def evaluation_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Long form (metric, class, predicted, value): accuracy, confusion, binary and per-class areas.

    All parts are derived from one checkpointed confusion aggregate, so the
    scored rows are scanned once however many metrics the union holds.
    """
    counts = settled_counts(scored, label, prediction)
    null_d = F.lit(None).cast("double")
    acc = accuracy_from_counts(counts).select(F.lit("accuracy").alias("metric"), null_d.alias("class"),
                                              null_d.alias("predicted"), F.col("accuracy").alias("value"))
    cells = confusion_cells(counts).select(F.lit("confusion").alias("metric"), F.col("label").alias("class"),
                                           F.col("prediction").alias("predicted"),
                                           F.col("count").cast("double").alias("value"))
    binary = binary_areas_from_counts(counts)
    roc = binary.select(F.lit("binary_roc_auc").alias("metric"), null_d.alias("class"), null_d.alias("predicted"),
                        F.col("roc_auc").alias("value"))
    pr = binary.select(F.lit("binary_pr_auc").alias("metric"), null_d.alias("class"), null_d.alias("predicted"),
                       F.col("pr_auc").alias("value"))
    croc = class_roc_areas(counts).select(F.lit("class_roc_auc").alias("metric"), "class",
                                          null_d.alias("predicted"), F.col("auc").alias("value"))
    cpr = class_pr_areas(counts).select(F.lit("class_pr_auc").alias("metric"), "class",
                                        null_d.alias("predicted"), F.col("auc").alias("value"))
    return acc.unionByName(cells).unionByName(roc).unionByName(pr).unionByName(croc).unionByName(cpr)
