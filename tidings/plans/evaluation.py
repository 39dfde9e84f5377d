"""Jobs over logged predictions with reviewer labels: metrics, curves and listings.

Class indices follow the corpus' label indexing.  Rows without a reviewer
label are not evaluated; counts of predictions use every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.operators import evaluation as ev
from tidings.operators import calibration, features, predictions
from tidings.plans.corpus import INDEX_LABELS_SQL
from tidings.sources.tables import read_table


def reviewed(spark: SparkSession, folder: str) -> DataFrame:
    """The reviewed predictions table."""
    return read_table(spark, folder, "reviewed_predictions")


def accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows, correct rows and their ratio."""
    return ev.accuracy(reviewed(spark, folder))


_LABELLED_SQL = "SELECT * FROM reviewed_predictions WHERE label IS NOT NULL"

ACCURACY_SQL = f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE prediction = label) AS correct,
       CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE prediction = label) AS DOUBLE) / count(*) END
         AS accuracy
FROM ({_LABELLED_SQL})
"""


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Counts for every (true, predicted) pair of classes, zero cells included."""
    return ev.confusion_matrix(reviewed(spark, folder))


CONFUSION_MATRIX_SQL = f"""
WITH r AS ({_LABELLED_SQL}),
cls AS (SELECT label AS c FROM r UNION SELECT prediction FROM r),
cnt AS (SELECT label, prediction, count(*) AS count FROM r GROUP BY 1, 2)
SELECT a.c AS label, b.c AS prediction, coalesce(cnt.count, 0) AS count
FROM cls a CROSS JOIN cls b LEFT JOIN cnt ON cnt.label = a.c AND cnt.prediction = b.c
"""


def binary_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of 'class index above 0.5' scored by the predicted index."""
    return ev.binary_areas_from_counts(ev.settled_counts(reviewed(spark, folder))) \
        .select(F.col("roc_auc").alias("area_under_roc"))


_BINARY_CURVE_SQL = f"""
WITH a AS (SELECT prediction AS score, count(*) FILTER (WHERE label > 0.5) AS pos,
                  count(*) FILTER (WHERE label <= 0.5) AS neg
           FROM ({_LABELLED_SQL}) GROUP BY 1),
c AS (SELECT *, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
             sum(pos) OVER () AS p_all, sum(neg) OVER () AS n_all FROM a)
SELECT *, CAST(tp AS DOUBLE) / (tp + fp) AS prec,
       CASE WHEN tp - pos + fp - neg > 0 THEN CAST(tp - pos AS DOUBLE) / (tp - pos + fp - neg)
            ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS prev_prec
FROM c
"""

BINARY_ROC_AUC_SQL = f"""
SELECT CASE WHEN max(p_all) > 0 AND max(n_all) > 0
            THEN sum(neg * (2 * tp - pos)) / (2.0 * max(p_all) * max(n_all)) END AS area_under_roc
FROM ({_BINARY_CURVE_SQL})
"""


def binary_pr_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall area on the same basis as the binary ROC area."""
    return ev.binary_areas_from_counts(ev.settled_counts(reviewed(spark, folder))) \
        .select(F.col("pr_auc").alias("area_under_pr"))


BINARY_PR_AUC_SQL = f"""
SELECT CASE WHEN max(p_all) > 0 THEN sum(pos * (prec + prev_prec)) / (2.0 * max(p_all)) END AS area_under_pr
FROM ({_BINARY_CURVE_SQL})
"""

_CLASS_RATES_SQL = f"""
WITH r AS ({_LABELLED_SQL}),
cls AS (SELECT DISTINCT label AS class FROM r),
s AS (SELECT class, count(*) FILTER (WHERE label = class) AS positives,
             count(*) FILTER (WHERE prediction = class) AS flagged,
             count(*) FILTER (WHERE label = class AND prediction = class) AS tp, count(*) AS total
      FROM cls, r GROUP BY class)
SELECT class, CAST(tp AS DOUBLE) / positives AS tpr,
       CASE WHEN total > positives THEN CAST(flagged - tp AS DOUBLE) / (total - positives) END AS fpr,
       CASE WHEN flagged > 0 THEN CAST(tp AS DOUBLE) / flagged END AS precision,
       CAST(positives AS DOUBLE) / total AS prevalence,
       flagged > 0 AND flagged < total AS has_middle
FROM s
"""


def class_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """One-vs-rest ROC points per true class from hard predictions."""
    return ev.class_roc_points(ev.settled_counts(reviewed(spark, folder)))


CLASS_ROC_CURVE_SQL = f"""
WITH m AS ({_CLASS_RATES_SQL})
SELECT class, 0 AS point, 0.0 AS fpr, 0.0 AS tpr FROM m
UNION ALL SELECT class, 1, fpr, tpr FROM m WHERE has_middle
UNION ALL SELECT class, CASE WHEN has_middle THEN 2 ELSE 1 END, 1.0, 1.0 FROM m
"""


def class_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Area under each class's one-vs-rest ROC curve from hard predictions."""
    return ev.class_roc_areas(ev.settled_counts(reviewed(spark, folder)))


CLASS_ROC_AUC_SQL = f"SELECT class, (1 + tpr - fpr) / 2 AS auc FROM ({_CLASS_RATES_SQL})"


def class_pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    """One-vs-rest precision-recall points per true class from hard predictions."""
    return ev.class_pr_points(ev.settled_counts(reviewed(spark, folder)))


CLASS_PR_CURVE_SQL = f"""
WITH m AS ({_CLASS_RATES_SQL})
SELECT class, 0 AS point, 0.0 AS recall, 1.0 AS precision FROM m
UNION ALL SELECT class, 1, tpr, precision FROM m WHERE has_middle
UNION ALL SELECT class, CASE WHEN has_middle THEN 2 ELSE 1 END, 1.0, prevalence FROM m
"""


def class_pr_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Trapezoid area under each class's one-vs-rest precision-recall points."""
    return ev.class_pr_areas(ev.settled_counts(reviewed(spark, folder)))


CLASS_PR_AUC_SQL = f"""
SELECT class, CASE WHEN has_middle THEN tpr * (1 + precision) / 2 + (1 - tpr) * (precision + prevalence) / 2
                   ELSE (1 + prevalence) / 2 END AS auc
FROM ({_CLASS_RATES_SQL})
"""


def one_vs_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Per labelled row and true class, 0/1 indicators of being and being predicted that class."""
    return ev.one_vs_rest(reviewed(spark, folder))


ONE_VS_REST_SQL = f"""
WITH r AS ({_LABELLED_SQL}), cls AS (SELECT DISTINCT label AS class FROM r)
SELECT review_id, class, CAST(label = class AS INTEGER) AS y_true, CAST(prediction = class AS INTEGER) AS y_score
FROM r, cls
"""


def sort_by_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows ranked by predicted class, then review id."""
    return predictions.sort_by_prediction(reviewed(spark, folder))


SORT_BY_PREDICTION_SQL = f"""
SELECT row_number() OVER (ORDER BY prediction, review_id) AS rank, review_id, label, prediction
FROM ({_LABELLED_SQL})
"""


def distinct_labels(spark: SparkSession, folder: str) -> DataFrame:
    """True classes present among reviewed rows."""
    return predictions.distinct_labels(reviewed(spark, folder))


DISTINCT_LABELS_SQL = "SELECT DISTINCT label FROM reviewed_predictions WHERE label IS NOT NULL"


def prediction_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per predicted class, labelled or not."""
    return predictions.prediction_counts(reviewed(spark, folder))


PREDICTION_COUNTS_SQL = "SELECT prediction, count(*) AS count FROM reviewed_predictions GROUP BY prediction"


def prediction_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and percentage per predicted class."""
    return predictions.prediction_share(reviewed(spark, folder))


PREDICTION_SHARE_SQL = """
SELECT prediction, count(*) AS count, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM reviewed_predictions GROUP BY prediction
"""


def sentiment_names(spark: SparkSession, folder: str) -> DataFrame:
    """Label names of the predicted and of the reviewer's class of every reviewed row."""
    names = features.label_index(read_table(spark, folder, "labelled_news"))
    return predictions.sentiment_names(reviewed(spark, folder), names)


SENTIMENT_NAMES_SQL = f"""
WITH idx AS ({INDEX_LABELS_SQL})
SELECT r.review_id, r.prediction, a.label AS sentiment, b.label AS label_sentiment
FROM reviewed_predictions r LEFT JOIN idx a ON a.label_index = r.prediction LEFT JOIN idx b ON b.label_index = r.label
"""


def evaluate_by_model_version(spark: SparkSession, folder: str) -> DataFrame:
    """Per model version and class: support, predictions, recall, precision and accuracy."""
    return ev.by_model_version(reviewed(spark, folder))


EVALUATE_BY_MODEL_VERSION_SQL = f"""
WITH r AS ({_LABELLED_SQL}),
cls AS (SELECT model_version, label AS class FROM r UNION SELECT model_version, prediction FROM r),
s AS (SELECT c.model_version, c.class, count(*) FILTER (WHERE r.label = c.class) AS support,
             count(*) FILTER (WHERE r.prediction = c.class) AS predicted,
             count(*) FILTER (WHERE r.label = c.class AND r.prediction = c.class) AS correct
      FROM cls c JOIN r ON r.model_version = c.model_version GROUP BY 1, 2),
acc AS (SELECT model_version, CAST(count(*) FILTER (WHERE label = prediction) AS DOUBLE) / count(*) AS accuracy
        FROM r GROUP BY 1)
SELECT s.model_version, s.class, support, predicted, correct,
       CASE WHEN support > 0 THEN CAST(correct AS DOUBLE) / support END AS recall,
       CASE WHEN predicted > 0 THEN CAST(correct AS DOUBLE) / predicted END AS precision, acc.accuracy
FROM s JOIN acc ON acc.model_version = s.model_version
"""


def class_probability_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Per true class, one-vs-rest ROC area scored by that class's probability."""
    return ev.probability_areas(reviewed(spark, folder)).select("class", F.col("roc_auc").alias("auc"))


_PROBABILITY_CURVE_SQL = """
WITH r AS (SELECT label, probability FROM reviewed_predictions WHERE label IS NOT NULL AND probability IS NOT NULL),
cls AS (SELECT DISTINCT label AS class FROM r),
x AS (SELECT class, label, probability[CAST(class AS INTEGER) + 1] AS score FROM cls, r),
a AS (SELECT class, score, count(*) FILTER (WHERE label = class) AS pos, count(*) FILTER (WHERE label <> class) AS neg
      FROM x WHERE score IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, sum(pos) OVER (PARTITION BY class ORDER BY score DESC) AS tp,
             sum(neg) OVER (PARTITION BY class ORDER BY score DESC) AS fp,
             sum(pos) OVER (PARTITION BY class) AS p_all, sum(neg) OVER (PARTITION BY class) AS n_all FROM a),
t AS (SELECT *, CAST(tp AS DOUBLE) / (tp + fp) AS prec,
             CASE WHEN tp - pos + fp - neg > 0 THEN CAST(tp - pos AS DOUBLE) / (tp - pos + fp - neg)
                  ELSE CAST(tp AS DOUBLE) / (tp + fp) END AS prev_prec FROM c),
areas AS (SELECT class,
                 CASE WHEN max(p_all) > 0 AND max(n_all) > 0
                      THEN sum(neg * (2 * tp - pos)) / (2.0 * max(p_all) * max(n_all)) END AS roc_auc,
                 CASE WHEN max(p_all) > 0 THEN sum(pos * (prec + prev_prec)) / (2.0 * max(p_all)) END AS pr_auc
          FROM t GROUP BY class)
SELECT cls.class, roc_auc, pr_auc FROM cls LEFT JOIN areas ON areas.class = cls.class
"""

CLASS_PROBABILITY_ROC_AUC_SQL = f"SELECT class, roc_auc AS auc FROM ({_PROBABILITY_CURVE_SQL})"


def class_probability_pr_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Per true class, one-vs-rest precision-recall area scored by that class's probability."""
    return ev.probability_areas(reviewed(spark, folder)).select("class", F.col("pr_auc").alias("auc"))


CLASS_PROBABILITY_PR_AUC_SQL = f"SELECT class, pr_auc AS auc FROM ({_PROBABILITY_CURVE_SQL})"


def evaluate_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form evaluation: accuracy, confusion cells, binary and per-class areas."""
    return ev.evaluation_report(reviewed(spark, folder))


EVALUATE_HOLDOUT_SQL = f"""
SELECT 'accuracy' AS metric, CAST(NULL AS DOUBLE) AS class, CAST(NULL AS DOUBLE) AS predicted,
       accuracy AS value FROM ({ACCURACY_SQL})
UNION ALL SELECT 'confusion', label, prediction, CAST(count AS DOUBLE) FROM ({CONFUSION_MATRIX_SQL})
UNION ALL SELECT 'binary_roc_auc', NULL, NULL, area_under_roc FROM ({BINARY_ROC_AUC_SQL})
UNION ALL SELECT 'binary_pr_auc', NULL, NULL, area_under_pr FROM ({BINARY_PR_AUC_SQL})
UNION ALL SELECT 'class_roc_auc', class, NULL, auc FROM ({CLASS_ROC_AUC_SQL})
UNION ALL SELECT 'class_pr_auc', class, NULL, auc FROM ({CLASS_PR_AUC_SQL})
"""


def calibrate_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Per model version, how often predictions are really right at each stated confidence."""
    return calibration.calibrate_confidence(reviewed(spark, folder))
