"""What the text operators share: table access, stored intermediate results and free column names."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.session import run_folder
from tidings.sources.tables import table_path

NO_ID = -(2 ** 63)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of a data folder."""
    return spark.read.parquet(table_path(folder, name))


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written once to the shared work folder and read back.

    The copy survives lost executors and is compressed, unlike a cached frame
    or a checkpoint of rows.
    """
    path = run_folder(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def free_name(frame: DataFrame, wish: str) -> str:
    """A column name that ``frame`` does not have, in any spelling of its letters."""
    taken = {c.lower() for c in frame.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish


def with_text(documents: DataFrame, frame: DataFrame, text: Column) -> DataFrame:
    """The columns of ``documents`` from ``frame``, with ``text`` as their text and its length in ``n_chars``, if they have that."""
    changed = frame.withColumn("text", text)
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return changed.select(*[f"`{name}`" for name in documents.columns])


def with_places(documents: DataFrame, found: Callable[[DataFrame], DataFrame], places: str,
                text_version: Column | None = None) -> tuple[DataFrame, str]:
    """``documents`` with what ``found`` returns for ``(doc, version, text)``, and that column's name.

    ``doc`` is the id, or ``NO_ID`` without one; the version, a hash of the
    text unless ``text_version`` is given, tells rows of one id with different texts apart.
    """
    doc, version, name = (free_name(documents, wish) for wish in ("place_doc", "place_version", places))
    keyed = documents.withColumns({doc: F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)), version: F.xxhash64("text") if text_version is None else text_version})
    result = found(keyed.select(F.col(doc).alias("doc"), F.col(version).alias("version"), "text"))
    return keyed.join(result.toDF(doc, version, name), [doc, version], "left"), name


def map_keyed(rows: DataFrame, key: str, work: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]], columns: str) -> DataFrame:
    """``rows`` through ``mapInPandas``, with ``key`` and ``columns`` as the result.

    The key travels as text: pandas would turn whole numbers beside a null into
    floating-point ones, which can't hold every id.
    """
    kind = rows.schema[key].dataType
    result = rows.withColumn(key, F.col(key).cast("string")).mapInPandas(work, f"`{key}` string, {columns}")
    return result.withColumn(key, F.col(key).cast(kind))


def crc_slot(key: str, slots: int) -> Column:
    """A stable slot of a row: the CRC-32 of its key as text, modulo ``slots``; null keys fall in slot 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(slots)), F.lit(0)).cast("int")


def slices(frames: Iterator[pd.DataFrame], column: str, chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Batches cut so that each holds about ``chars`` characters of ``column``: memory follows the longest text only."""
    for frame in frames:
        sizes = frame[column].str.len().fillna(0).cumsum()
        for _, part in frame.groupby((sizes // chars).astype("int64"), sort=False):
            yield part


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``(text, <label>)`` of at most ``max_rows`` labelled documents, picked by a hash of their ids.

    The picked labels are so few that they are sent to every executor, and no
    text is shuffled.  Of several labels for one id the largest counts; null
    ids and labels are left out.
    """
    picked = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", label)
