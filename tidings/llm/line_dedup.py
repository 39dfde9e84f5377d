"""Removal of lines that many documents share.

Line keys are hashed and counted in levelled sorted runs: documents come in
batches from the largest id down, each batch adds one run of its keys, and the
runs of a level are compacted into one of the next level when there are enough.
A key that has reached the document limit is settled, because its keeper (the
largest document) came first; later batches leave it out by an anti-join with
the settled keys, so frequent lines don't pile up.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidings.llm.common import stored, table, with_places, with_text

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BATCHES = 4
FANOUT = 3
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without ASCII white space at its ends, with only A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def _fingerprint(key: Column) -> Column:
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


class LineRuns:
    """Runs of ``(a, b, documents, keeper)`` sorted by key, by level; ``add`` takes batches in descending order of ids."""

    def __init__(self, min_documents: int = MIN_DOCUMENTS, fanout: int = FANOUT):
        self.min_documents, self.fanout = min_documents, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def add(self, keys: DataFrame) -> None:
        """Count the batch's ``(a, b, doc)`` rows and keep them as a new run, but for settled keys."""
        counted = keys.groupBy("a", "b").agg(F.count_distinct("doc").alias("documents"), F.max("doc").alias("keeper"))
        if runs := self._runs():
            settled = reduce(DataFrame.unionAll, runs).where(F.col("documents") >= self.min_documents)
            counted = counted.join(settled, ["a", "b"], "left_anti")
        self._keep(counted, 0)

    def frequent(self) -> DataFrame:
        """``(a, b, keeper)`` of the keys found in at least ``min_documents`` documents."""
        return self._merged(self._runs()).where(F.col("documents") >= self.min_documents).select("a", "b", "keeper")

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionAll, runs).groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.max("keeper").alias("keeper"))

    def _keep(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("a", "b"), "line_runs"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._keep(self._merged(full), level + 1)


def repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS, batches: int = BATCHES) -> DataFrame:
    """``(doc, version, positions)``: the lines to drop from each document, counted from 0.

    ``documents`` has ``doc``, ``version`` and ``text``; the version tells rows
    of one id with different texts apart.
    """
    lines = F.posexplode(F.transform(F.split("text", "\n"), lambda line: _long_key(line, min_chars))).alias("position", "key")
    bounds = documents.agg(F.percentile_approx("doc", [i / batches for i in range(1, batches)])).first()[0] or []
    batch = reduce(lambda number, bound: number + (F.col("doc") <= bound).cast("int"), bounds, F.lit(0))
    keys = stored(documents.select("doc", "version", lines).where("key IS NOT NULL")
                  .select("doc", "version", "position", "key.*", batch.alias("batch")), "line_keys")
    runs = LineRuns(min_documents)
    for number in range(batches):
        runs.add(keys.where(F.col("batch") == number).select("a", "b", "doc"))
    return (keys.join(runs.frequent(), ["a", "b"]).where("doc <> keeper")
            .groupBy("doc", "version").agg(F.collect_set("position").alias("positions")))


def _long_key(line: Column, min_chars: int) -> Column:
    return F.when(F.char_length(line) >= min_chars, F.when(F.char_length(F.btrim(line, F.lit(BLANKS))) >= min_chars, _fingerprint(line_key(line))))


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, positions: pd.Series) -> pd.Series:
    def cut(text: str, gone: set[int]) -> str:
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
    return pd.Series([text if gone is None else cut(text, set(gone)) for text, gone in zip(texts, positions)], dtype=object)


def drop_repeated_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    r"""``documents`` without the lines that many of them share; all other columns stay.

    Texts are split at ``\n``.  A line counts by its key: without ASCII white
    space at both ends, A-Z lower-cased.  Keys of at least ``min_chars``
    characters in at least ``min_documents`` documents lose all their lines,
    except in the document with the largest id.  Null and empty texts have
    nothing to drop.  Rows that share an id count as one document; rows without
    an id count together as the smallest one.
    """
    frame, positions = with_places(documents, lambda texts: repeated_lines(texts, min_chars, min_documents), "positions")
    return with_text(documents, frame, _without_lines("text", positions))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its lines, how many are dropped as repeated, and a digest of the text that stays.

    A null or empty text is one empty line.
    """
    frame, positions = with_places(table(spark, folder, "documents").select("doc_id", "text"), repeated_lines, "positions")
    text = F.coalesce("text", F.lit(""))
    return frame.select("doc_id", F.size(F.split(text, "\n")).cast("long").alias("n_lines"),
                        F.coalesce(F.size(positions), F.lit(0)).cast("long").alias("n_dropped"),
                        F.sha2(F.coalesce(_without_lines("text", positions), F.lit("")).cast("binary"), 256).alias("kept_sha256"))
