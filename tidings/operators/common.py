"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Adds the columns of a one-row aggregate to every row of ``df``.

    The one-row side is an aggregate without grouping, so its size is fixed;
    it is joined by broadcast on a constant key, which keeps the big side in
    place (no shuffle) and keeps the plan lazy (no driver round trip).
    """
    key = "_attach_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key)
            .drop(key))
