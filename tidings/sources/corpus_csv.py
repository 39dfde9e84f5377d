"""The labelled corpus as headerless CSV.

Sentences hold commas, quotes, line breaks and leading or trailing spaces, so
fields are quoted with doubled inner quotes, records may span lines
(``multiLine``), white space is kept, and an unquoted empty field is null
while a quoted empty field is the empty string.  The schema is declared, so
no inference pass reads the data twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMA = "label string, news string"

_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# Reading: an unquoted empty field arrives as missing and becomes null, while a
# quoted empty field arrives as "".  Spark would also turn "" into null when
# it equals the null marker, so the marker is a NUL character, absent from text.
_NULL_MARKER = "\u0000"


def read_labelled_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads (label, news) records; a malformed record fails the read instead of being dropped."""
    return spark.read.schema(CORPUS_SCHEMA).options(**_OPTIONS).option("nullValue", _NULL_MARKER).csv(path)


def write_labelled_csv(corpus: DataFrame, path: str) -> None:
    """Writes (label, news) as headerless CSV that :func:`read_labelled_csv` reads back exactly.

    ``path`` must not exist yet.
    """
    opts = {k: v for k, v in _OPTIONS.items() if k not in ("multiLine", "mode")}
    corpus.select("label", "news").write.mode("errorifexists").options(**opts).csv(path)
