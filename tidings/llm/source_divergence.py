"""Audit of how the sources of a language differ in wording.

Each document becomes bytes once: a translate table lowers A-Z and blanks every
separator, so one split gives the terms and a counter their frequencies.  Tasks
sum these counts per language, source and term before anything is shuffled.
Terms are rated by their smoothed share of a source in billionths, in whole
numbers throughout, and a source is compared with each other source of its
language and with the language itself.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.common import slices, stored, table

UNIT = 1_000_000_000
FLUSH_TERMS = 400_000
NO_TERM = b""
# A-Z lowered; a-z and the bytes of non-ASCII letters kept; all others blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_frequencies(text: bytes) -> Counter[bytes]:
    """How often each term occurs in one UTF-8 text."""
    return Counter(text.translate(LETTERS).split())


def _sum_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    groups: dict[tuple[str, str], dict[bytes, list[int]]] = {}
    held = 0

    def flush() -> Iterator[pd.DataFrame]:
        for (lang, source), terms in groups.items():
            counts = list(terms.values())
            yield pd.DataFrame({"lang": lang, "source": source, "term": list(terms), "n": [c[0] for c in counts], "docs": [c[1] for c in counts]})
        groups.clear()

    for frame in frames:
        for part in slices(iter([frame]), "text"):
            for lang, source, text in zip(part["lang"], part["source"], part["text"]):
                terms = groups.setdefault((lang, source), {NO_TERM: [0, 0]})
                before = len(terms)
                for term, n in term_frequencies(text).items():
                    if term in terms:
                        sums = terms[term]
                        sums[0] += n
                        sums[1] += 1
                    else:
                        terms[term] = [n, 1]
                held += len(terms) - before
                if held > FLUSH_TERMS:
                    yield from flush()
                    held = 0
    yield from flush()


def group_terms(documents: DataFrame, min_documents: int) -> DataFrame:
    """``(lang, source, term, n, lang_n)``: uses of each kept term in a source and in its whole language.

    A term is kept if at least ``min_documents`` documents of the language have
    it.  Every source also has one row with an empty term and no uses, so one
    without kept terms is not lost.
    """
    text = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("text", "lang", "source")]
    counts = (documents.select(*text).withColumn("text", F.col("text").cast("binary"))
              .mapInPandas(_sum_terms, "lang string, source string, term binary, n long, docs long")
              .withColumn("term", F.col("term").cast("string"))
              .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    same_term = Window.partitionBy("lang", "term")
    return (counts.withColumns({"lang_n": F.sum("n").over(same_term), "lang_docs": F.sum("docs").over(same_term)})
            .where((F.col("term") == "") | (F.col("lang_docs") >= min_documents)).select("lang", "source", "term", "n", "lang_n"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of ``count`` in billionths, one at least."""
    return F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)"), (total + terms).cast("decimal(20,0)")) + 1


def _divergence(share: Column, other: Column) -> Column:
    """The squared difference of two shares over the second one, rounded down."""
    return F.call_function("div", (share - other) * (share - other), other)


def _source_pairs(rated: DataFrame, sources: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the divergence of every source from each other one of its language.

    The sum runs over all kept terms, but only terms that occur are visited.
    With p and q the shares in the two sources, and p0 and q0 those of a term
    with no use, f(p,q) is f(p0,q0), plus f(p,q0)-f(p0,q0) if the first source
    has the term, plus f(p0,q)-f(p0,q0) if the second one has it, plus what is
    left if both do.
    """
    f = _divergence
    left = sources.select("lang", "source", "terms", F.col("unused").alias("p0"))
    right = sources.select("lang", F.col("source").alias("item"), F.col("unused").alias("q0"))
    other = F.col("source") != F.col("item")
    base = left.join(right, "lang").where(other).select("lang", "source", "item", (F.col("terms") * f(F.col("p0"), F.col("q0"))).alias("value"))
    # Terms of equal share count once, times their number.
    p, p0, q, q0, n = (F.col(name) for name in ("share", "unused", "other_share", "q0", "equal"))
    alone = (rated.groupBy("lang", "source", "share", "unused").agg(F.count("*").alias("equal")).join(right, "lang").where(other)
             .select("lang", F.inline(F.array(
                 F.struct(F.col("source"), F.col("item"), (n * (f(p, q0) - f(p0, q0))).alias("value")),
                 F.struct(F.col("item").alias("source"), F.col("source").alias("item"), (n * (f(q0, p) - f(q0, p0))).alias("value"))))))
    uses = rated.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "share", "unused")).alias("uses")).where(F.size("uses") > 1)
    both = (uses.select("lang", "uses", F.inline("uses"))
            .select("lang", "source", "share", "unused", F.inline("uses").alias("item", "other_share", "q0")).where(other)
            .select("lang", "source", "item", (f(p, q) - f(p, q0) - f(p0, q) + f(p0, q0)).alias("value"))
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    return base.unionByName(alone).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for the columns ``text``, ``lang`` and ``source``.

    Part ``pair`` ranks all other sources of the language by divergence, part
    ``term`` the ``top_terms`` terms that a source uses most above its
    language's share.  Ties go to the item first in UTF-8 order.  Nulls count
    as empty strings, repeated rows count each time, other columns are ignored,
    and an empty table gives no rows.  A source without kept terms has pairs
    only, and so does a language without any, with value 0.
    """
    kept = stored(group_terms(documents, min_documents), "source_terms")
    used = F.col("term") != ""
    languages = (kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n")).groupBy("lang")
                 .agg(F.count_if(used).alias("terms"), F.sum("lang_n").alias("lang_total")))
    sources = stored(kept.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(languages, "lang")
                     .withColumn("unused", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)), "sources")
    rated = kept.where(used).join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    lang_share = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = (rated.withColumn("lang_share", lang_share).where("share > lang_share")
             .select("lang", "source", F.col("term").alias("item"), _divergence(F.col("share"), F.col("lang_share")).alias("value")))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(ranked)
    top = terms.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    pairs = _source_pairs(rated, sources).withColumn("rank", rank).withColumn("part", F.lit("pair"))
    return pairs.unionByName(top).select("lang", "source", "part", "item", "value", "rank")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the documents differ, by language."""
    return audit_sources(table(spark, folder, "documents"))
