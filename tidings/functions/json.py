"""JSON decoding of feed bodies and broker messages.

Bodies and messages are parsed once into Spark's VARIANT type with
``try_parse_json``: invalid or truncated JSON gives null instead of failing
the task, and the variant keeps the difference between a missing member, a
JSON null and a value of another type, which the quarantine reasons need.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "end of value"


def utf8_text(value: Column | str) -> Column:
    """Binary payload as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_json(text: Column | str) -> Column:
    """VARIANT of the text, or null when it is null, empty or not exactly one JSON value.

    The parser ignores what follows a value, so the text is parsed as the first
    of two array elements: only one whole value leaves the second in its place.
    """
    def first_of(pair: Column) -> Column:
        whole = (F.try_variant_get(pair, "$[1]", "string") == END) & F.variant_get(pair, "$[2]", "variant").isNull()
        return F.when(whole, F.variant_get(pair, "$[0]", "variant"))

    pair = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{END}"]')))
    return F.element_at(F.transform(F.array(pair), first_of), 1)  # the lambda keeps Spark from parsing once per use


def accept_repeated_names(rows: DataFrame) -> DataFrame:
    """``rows``, in a session that takes the last member of an object that repeats a name, as JSON readers do."""
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return rows


def with_parsed(rows: DataFrame, text: Column, **members: Callable[[Column], Column]) -> DataFrame:
    """``rows`` with a column for each of ``members``, which read it from the parsed ``text``.

    The columns come out of a generator, which the optimizer doesn't copy into
    filters and later columns, so every text is parsed once.
    """
    value = F.transform(F.array(parse_json(text)), lambda v: F.struct(*[read(v).alias(name) for name, read in members.items()]))
    return accept_repeated_names(rows).select("*", F.inline(value))


def json_kind(v: Column) -> Column:
    """Top-level JSON kind of a variant: OBJECT, ARRAY, STRING, BIGINT, VOID (JSON null), ..."""
    return F.regexp_extract(F.schema_of_variant(v), r"^([A-Z_]+)", 1)


def member_kind(v: Column, path: str) -> Column:
    """JSON kind of a member; ``NULL`` when the member is missing, ``VOID`` when it is JSON null."""
    return F.when(v.isNull(), F.lit(None)).otherwise(
        F.coalesce(json_kind(F.variant_get(v, path, "variant")), F.lit("NULL")))


def string_member(v: Column, path: str) -> Column:
    """The member at ``path`` when it is a JSON string, else null (numbers are not cast)."""
    member = F.variant_get(v, path, "variant")
    return F.when(json_kind(member) == "STRING", F.variant_get(member, "$", "string"))


def is_object(v: Column) -> Column:
    """True when the variant holds a JSON object; false for other values and null input."""
    return F.coalesce(json_kind(v) == "OBJECT", F.lit(False))


def array_member(v: Column, path: str) -> Column:
    """The member at ``path`` as ``array<variant>`` when it is a JSON array, else null."""
    return F.when(member_kind(v, path) == "ARRAY", F.try_variant_get(v, path, "array<variant>"))


def article_fields(v: Column) -> dict[str, Column]:
    """The article members the product reads, each a string or null."""
    return {
        "title": string_member(v, "$.title"),
        "source_name": string_member(v, "$.source.name"),
        "author": string_member(v, "$.author"),
        "url": string_member(v, "$.url"),
        "published_at": string_member(v, "$.publishedAt"),
    }


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
