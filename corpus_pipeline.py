"""Prepare a corpus for training: five stages from raw documents to packed sequences.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is
written and read again as the next stage's ``docs``.  All but the last return
the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidings.llm import line_dedup, near_dedup, packing, span_dedup, toxicity
from tidings.llm.common import labelled_texts, stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't score as toxic; the model learns from all labels."""
    labelled = labelled_texts(table(spark, folder, "documents"), table(spark, folder, "labels"), "toxic", toxicity.TRAINING_ROWS)
    return toxicity.drop_toxic(docs, toxicity.train_toxicity(labelled))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return near_dedup.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return span_dedup.drop_repeated_spans(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens placed in training sequences."""
    return packing.pack_texts(docs, packing.tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of a data folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
