"""Spark ML vector columns as plain SQL values.

A vector's SQL form is ``struct<type, size, indices, values>``.  Going through
``to_json``/``from_json`` exposes that struct on the JVM, so sparse entries can
be exploded without densifying 4,000-wide vectors or calling Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VECTOR_STRUCT = "v struct<type:tinyint, size:int, indices:array<int>, values:array<double>>"


def vector_struct(vec: Column | str) -> Column:
    """The vector as ``struct<type, size, indices, values>`` (type 0 sparse, 1 dense)."""
    col = F.col(vec) if isinstance(vec, str) else vec
    return F.from_json(F.to_json(F.struct(col.alias("v"))), VECTOR_STRUCT)["v"]


def sparse_entries(vec: Column | str) -> Column:
    """Array of ``struct<index int, value double>`` for the non-zero entries.

    Dense vectors are handled too: their positions become the indices and
    zero entries are dropped.
    """
    s = vector_struct(vec)
    dense = F.filter(
        F.transform(s["values"], lambda x, i: F.struct(i.cast("int").alias("index"), x.alias("value"))),
        lambda e: e["value"] != 0)
    sparse = F.transform(F.arrays_zip(s["indices"], s["values"]),
                         lambda e: F.struct(e["indices"].alias("index"), e["values"].alias("value")))
    return F.when(s["type"] == 1, dense).otherwise(sparse)
