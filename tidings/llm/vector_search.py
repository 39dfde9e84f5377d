"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt to blocks.  Each block keeps, per dimension, its vectors
sorted by component.  A query reads these lists from its best end in step and
scores what it meets; the components at the present depth bound the score of
everything unseen, so the search stops once the kth score is above that bound.
The best of all blocks are merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.common import table

BLOCK_ROWS = 4096
QUERY_STRIDE = 50


def quantised(vector: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if the vector is null or holds a null or non-finite component."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


class SortedLists:
    """A block of integer vectors with its rows in order of every component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.vectors, self.order, axis=0)

    def best(self, query: np.ndarray, k: int, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` highest inner products; ties go to the smaller id, the id ``without`` takes no part."""
        rows, dimensions = self.vectors.shape
        seen, depth = np.zeros(rows, dtype=bool), max(k, 16)
        ids = scores = np.zeros(0, dtype=np.int64)
        while True:
            depth = min(depth, rows)
            met = np.full(rows, depth == rows)
            met[self.order[-depth:, query > 0]] = True
            met[self.order[:depth, query < 0]] = True
            met &= ~seen
            seen |= met
            if without is not None:
                met &= self.ids != without
            ids, scores = np.append(ids, self.ids[met]), np.append(scores, self.vectors[met] @ query)
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
            bound = np.maximum(query * self.sorted[-depth], query * self.sorted[depth - 1]).sum()
            if depth == rows or len(ids) == k and scores[-1] > bound:
                return ids, scores
            depth *= 2


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best rows of ``vectors`` but for its own id.

    Both tables have ``(vec_id, vector)`` with integer components.  Null
    vectors and ids take no part; vectors are compared with queries of the same
    length.  Of rows that repeat an id each can be found, and the smallest
    vector asks.  With fewer rows than ``k`` all are returned, with no other row none.
    """
    usable = "vec_id IS NOT NULL AND size(vector) > 0"
    queries, vectors = queries.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector")), vectors.where(usable).select("vec_id", "vector")
    blocks = max(1, math.ceil(vectors.count() / block_rows))
    groups = max(1, math.ceil(queries.count() / block_rows))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    slot = lambda n, *key: F.pmod(F.xxhash64("vec_id", *key), F.lit(n)).cast("int")
    held = vectors.select("vec_id", "vector", slot(blocks, F.monotonically_increasing_id()).alias("block"), spread(groups).alias("group"))
    asked = queries.select("vec_id", "vector", slot(groups).alias("group"), spread(blocks).alias("block"))

    def search(key: tuple, rows: pd.DataFrame, questions: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(questions):
            lists = SortedLists(rows["vec_id"].to_numpy(), np.stack(rows["vector"].to_numpy()))
            for query, vector in zip(questions["vec_id"], questions["vector"]):
                ids, scores = lists.best(np.asarray(vector), k, query)
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    size = F.size("vector").alias("size")
    best = (held.withColumn("size", size).groupBy("block", "group", "size")
            .cogroup(asked.withColumn("size", size).groupBy("block", "group", "size"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` best matches of every fiftieth embedding among all others."""
    vectors = table(spark, folder, "embeddings").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_inner_products(vectors.where(F.col("vec_id") % QUERY_STRIDE == 0), vectors, k)
