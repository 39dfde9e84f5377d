"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import checkpointed


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_smallest(neighbours: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node (and the node itself) to the smallest of them all."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    moved = neighbours.join(smallest, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    own = smallest.where("a <> m").select("a", F.col("m").alias("b"))
    return moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(own).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; a component is named by its smallest node.

    Links to a node itself and repeated links are ignored.  Each round links
    nodes to the smallest one seen nearby, which halves long chains, until
    nothing changes; no group of nodes is gathered in one task.
    """
    links = checkpointed(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        links = checkpointed(_to_smallest(_to_smallest(_both_ways(links), True), False))
