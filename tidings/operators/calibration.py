"""How often predictions are right at each stated confidence.

The curve is the rising step function closest to the outcomes (isotonic
regression).  It is found by pooling neighbours whose share of right rows
doesn't rise.  Pooling may start anywhere, so sorted partitions pool their own
stretch first, and only the few steps left of each meet in one task a version.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEP = ["from_confidence", "to_confidence", "rows", "correct", "total"]
STEPS = "model_version string, from_confidence double, to_confidence double, rows long, correct long, total double"


def pool(steps: list[list], more: Iterable[tuple]) -> list[list]:
    """Adds steps, rising in confidence, to ``steps`` and pools those whose share of right rows doesn't rise; compares whole numbers."""
    for low, high, rows, correct, total in more:
        while steps and steps[-1][3] * rows >= correct * steps[-1][2]:
            low, _, rows_before, correct_before, total_before = steps.pop()
            rows, correct, total = rows + rows_before, correct + correct_before, total + total_before
        steps.append([low, high, rows, correct, total])
    return steps


def _pool_sorted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    version, steps = None, []
    for frame in frames:
        for name, part in frame.groupby("model_version", sort=False):
            if name != version:
                yield _table(version, steps)
                version, steps = name, []
            pool(steps, part[STEP].itertuples(index=False, name=None))
    yield _table(version, steps)


def _table(version: str | None, steps: list[list]) -> pd.DataFrame:
    return pd.DataFrame(steps, columns=STEP).assign(model_version=version)[["model_version", *STEP]]


def _pool_version(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
    return _table(key[0], pool([], parts.sort_values("from_confidence")[STEP].itertuples(index=False, name=None)))


def calibrate_confidence(reviewed: DataFrame) -> DataFrame:
    """Per model version, the steps of the rising curve from stated confidence to the share of right predictions.

    Confidence is the probability of the predicted class.  Rows without a
    reviewer's label or without a confidence are left out.
    """
    confidence = F.get("probability", F.col("prediction").cast("int"))
    rows = (reviewed.where(F.col("label").isNotNull()).select("model_version", confidence.alias("confidence"), (F.col("prediction") == F.col("label")).alias("right"))
            .where(F.col("confidence").isNotNull() & ~F.isnan("confidence")))
    points = rows.groupBy("model_version", "confidence").agg(F.count("*").alias("rows"), F.count_if("right").alias("correct"))
    points = points.select("model_version", F.col("confidence").alias("from_confidence"), F.col("confidence").alias("to_confidence"), "rows", "correct",
                           (F.col("confidence") * F.col("rows")).alias("total"))
    order = ["model_version", "from_confidence"]
    pooled = points.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_pool_sorted, STEPS)
    steps = pooled.groupBy("model_version").applyInPandas(_pool_version, STEPS)
    place = F.row_number().over(Window.partitionBy("model_version").orderBy("from_confidence"))
    return steps.select("model_version", place.cast("int").alias("step"), "from_confidence", "to_confidence", "rows", "correct",
                        (F.col("total") / F.col("rows")).alias("stated"), (F.col("correct") / F.col("rows")).alias("actual"))
