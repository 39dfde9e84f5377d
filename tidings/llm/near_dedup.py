"""Near-duplicate documents: consistent weighted sampling over TF-IDF shingles.

A document is the weighted set of its runs of five words.  Improved consistent
weighted sampling (ICWS) draws samples that two documents share with a chance
equal to their weighted Jaccard similarity.  Bands of samples bring candidates
together.  The whole texts of a bucket are compared with each other as matrix
products in blocks, which return the groups they find instead of all pairs.
Texts that a crowded bucket has already grouped aren't compared again.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import free_name, map_keyed, slices, stored, table
from tidings.llm.components import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 12, 4
SAMPLES = BANDS * BAND_SAMPLES
BLOCK_TEXTS, BLOCK_CHARS = 1024, 16_000_000  # a larger bucket is compared block by block
IDF_BITS = 15
IDF_SHARE = 0.2
WORDS = re.compile(r"[^\W_]+")
_SEEDS = np.random.default_rng(20_111_207).integers(1, 1 << 32, size=(5, SAMPLES, 1), dtype=np.uint32) | np.uint32(1)


def shingles(text: str | None) -> np.ndarray:
    """Hashes of all runs of five words, in order; a shorter text is one run, a text without words has none.

    Case, punctuation and symbols don't count.
    """
    codes = [zlib.crc32(word.encode("utf-8", "replace")) for word in WORDS.findall(text.lower())] if text else []
    words = np.array(codes, dtype=np.uint64)
    size = min(SHINGLE_WORDS, len(words))
    mixed = np.zeros(len(words) - size + 1 if size else 0, dtype=np.uint64)
    for i in range(size):
        mixed = (mixed ^ words[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - IDF_BITS)).astype(np.intp)


def weigh(hashes: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles in order and their TF-IDF weights, with the logarithm of the term frequency."""
    distinct, counts = np.unique(hashes, return_counts=True)
    return distinct, (1 + np.log(counts)) * idf[_buckets(distinct)]


def sample(distinct: np.ndarray, weights: np.ndarray, block: int = 8192) -> np.ndarray:
    """ICWS samples of a weighted set, as 32-bit codes of (shingle, quantised weight)."""
    best, codes = np.full(SAMPLES, np.inf, dtype=np.float32), np.zeros(SAMPLES, dtype=np.uint32)
    for start in range(0, len(distinct), block):
        items = (distinct[start:start + block] >> np.uint64(16)).astype(np.uint32)
        drawn = []
        for seeds in _SEEDS:
            mixed = (items ^ (seeds >> np.uint32(7))) * seeds
            mixed ^= mixed >> np.uint32(15)
            mixed *= np.uint32(0x2C1B3C6D)
            mixed ^= mixed >> np.uint32(13)
            drawn.append(((mixed >> np.uint32(8)).astype(np.float32) + np.float32(0.5)) * np.float32(2 ** -24))
        r, c, b = -np.log(drawn[0] * drawn[1]), -np.log(drawn[2] * drawn[3]), drawn[4]
        level = np.floor(np.log(weights[start:start + block]).astype(np.float32) / r + b)
        height = np.log(c) - r * (level - b) - r
        at = np.argmin(height, axis=1)
        lowest = height[np.arange(SAMPLES), at]
        better = lowest < best
        best = np.where(better, lowest, best)
        found = (items[at] * np.uint32(0x85EBCA6B)) ^ level[np.arange(SAMPLES), at].astype(np.int32).view(np.uint32)
        codes = np.where(better, found, codes)
    return codes


def _count_buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts, documents = np.zeros(1 << IDF_BITS, dtype=np.int64), 0
    for frame in frames:
        for text in frame["text"]:
            counts[np.unique(_buckets(shingles(text)))] += 1
            documents += 1
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"bucket": np.append(used, -1).astype("int32"), "n": np.append(counts[used], documents)})


def inverse_frequencies(documents: DataFrame) -> np.ndarray:
    """IDF factor by hash bucket of shingles, counted over all documents.

    Shingles share a fixed number of buckets, so the table's size is fixed too.
    The factor lies between 1 - ``IDF_SHARE`` (in every document) and 1 (rare):
    boilerplate weighs less, and copies of one text stay similar however many
    there are.
    """
    counts = documents.select("text").mapInPandas(_count_buckets, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    n = counts.set_index("bucket")["n"]
    total = int(n.pop(-1)) if -1 in n.index else 0
    idf = np.ones(1 << IDF_BITS)
    if total:
        idf[n.index.to_numpy()] = np.log((1 + total) / (1 + n.to_numpy())) / math.log(1 + total)
    return 1 - IDF_SHARE + IDF_SHARE * np.clip(idf, 0, 1)


def sign(documents: DataFrame, idf: np.ndarray) -> DataFrame:
    """``(doc_id, version, size, node, samples)``: the version is a hash of the text, the node one of its words, null without any."""
    shared = documents.sparkSession.sparkContext.broadcast(idf)

    def signed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            nodes, samples = [], []
            for text in frame["text"]:
                hashes = shingles(text)
                nodes.append(_node(hashes))
                samples.append(sample(*weigh(hashes, shared.value)).view(np.int32) if len(hashes) else None)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "version": frame["version"], "size": frame["size"], "node": pd.array(nodes, dtype="Int64"), "samples": samples})

    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("version"), F.coalesce(F.char_length("text"), F.lit(0)).alias("size"))
    return map_keyed(rows, "doc_id", signed, "version long, size int, node long, samples array<int>")


def _node(hashes: np.ndarray) -> int | None:
    if not len(hashes):
        return None
    powers = np.cumprod(np.full(len(hashes), 0xD6E8FEB86659FD93, dtype=np.uint64))
    return int((hashes * powers).sum(dtype=np.uint64).view(np.int64))


def shared_buckets(nodes: DataFrame) -> DataFrame:
    """``(node, size, bucket, blocks, own)``: where ``nodes (node, size, samples)`` that share a band meet.

    Bands that bring the same nodes together count once.  A crowded bucket is
    dealt into ``blocks``, of which each node has its ``own``, so no task holds
    the whole bucket.
    """
    samples = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.slice("samples", i * BAND_SAMPLES + 1, BAND_SAMPLES)))
    members = nodes.select("node", "size", F.explode(samples).alias("bucket"))
    buckets = (members.groupBy("bucket").agg(_block_count().alias("blocks"), F.count("*").alias("n"), F.sum("size").alias("chars"), F.bit_xor(F.xxhash64("node")).alias("content"))
               .where("n > 1").groupBy("n", "chars", "content").agg(F.min(F.struct("bucket", "blocks")).alias("kept")).select("kept.*"))
    return members.join(buckets, "bucket").select("node", "size", "bucket", "blocks", _block("blocks").alias("own"))


def _block_count() -> Column:
    return F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_CHARS)).cast("int")


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.greatest(blocks, F.lit(1))).cast("int")


def first_meetings(members: DataFrame) -> DataFrame:
    """``(node, bucket, low, high)``: each block of a bucket with its first block, so the work grows with the bucket only."""
    others = F.when((F.col("own") == 0) & (F.col("blocks") > 1), F.sequence(F.lit(1), F.greatest("blocks", F.lit(2)) - 1)).otherwise(F.array("own"))
    return members.select("node", "bucket", F.lit(0).alias("low"), F.explode(others).alias("high"))


def later_meetings(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``(node, bucket, low, high)``: what the first meetings left open in buckets of three or more blocks.

    Members of a bucket's largest group are linked already.  All others, in
    blocks of their own, meet every block, so no link is lost.
    """
    crowded = members.where("blocks > 2").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = crowded.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("largest"))
    open_members = crowded.join(largest, "bucket").where("component <> largest")
    open_blocks = open_members.groupBy("bucket").agg(_block_count().alias("open_blocks"))
    upto = lambda blocks: F.explode(F.sequence(F.lit(0), F.greatest(blocks, F.lit(1)) - 1))
    asking = open_members.join(open_blocks, "bucket").select("node", "bucket", _block("open_blocks").alias("low"), upto("blocks").alias("high"))
    asked = crowded.join(open_blocks, "bucket").select("node", "bucket", upto("open_blocks").alias("low"), F.col("own").alias("high"))
    return asking.unionAll(asked).distinct()


def similar_groups(weighted: list[tuple[np.ndarray, np.ndarray]], similarity: float, columns: int = 4096) -> np.ndarray:
    """For each weighted set the first one that it is linked to, directly or through others, by weighted Jaccard similarity.

    The smaller of two weights is a sum over the steps that both reach, so all
    pairs are compared by products of matrices with one column per step.
    """
    sizes = [len(items) for items, _ in weighted]
    items, weights = np.concatenate([i for i, _ in weighted]), np.concatenate([w for _, w in weighted])
    rows = np.repeat(np.arange(len(weighted)), sizes)
    totals = np.bincount(rows, weights, len(weighted))
    order = np.lexsort((weights, items))
    items, weights, rows = items[order], weights[order], rows[order]
    first = np.append(True, items[1:] != items[:-1])
    step = first | np.append(True, weights[1:] != weights[:-1])
    rise = weights - np.where(first, 0, np.append(0, weights[:-1]))
    item, level = np.cumsum(first) - 1, np.cumsum(step) - 1
    lowest, rise = level[first][item], rise[step]
    # A set reaches every step of its item up to its own weight.
    reached = level - lowest + 1
    row = np.repeat(rows, reached)
    column = np.repeat(lowest, reached) + np.arange(len(row)) - np.repeat(np.cumsum(reached) - reached, reached)
    common = np.flatnonzero(np.bincount(column, minlength=len(rise)) > 1)
    place = np.full(len(rise), -1)
    place[common] = np.arange(len(common))
    column, row = place[column], row[place[column] >= 0]
    column = column[column >= 0]
    by_column = np.argsort(column, kind="stable")
    column, row = column[by_column], row[by_column]
    shared = np.zeros((len(weighted), len(weighted)))
    for start in range(0, len(common), columns):
        part = slice(*np.searchsorted(column, [start, start + columns]))
        reach = np.zeros((len(weighted), min(columns, len(common) - start)))
        reach[row[part], column[part] - start] = np.sqrt(rise[common[column[part]]])
        shared += reach @ reach.T
    near = shared >= similarity * (totals[:, None] + totals - shared) - 1e-9
    np.fill_diagonal(near, True)
    group = np.arange(len(weighted))
    while True:
        lower = np.where(near, group, len(group)).min(axis=1)
        lower = lower[lower]
        if (lower == group).all():
            return group
        group = lower


def verified_links(met: DataFrame, texts: DataFrame, idf: np.ndarray, similarity: float) -> DataFrame:
    """Links ``(a, b)`` that join all nodes whose whole ``texts (node, text)`` meet in a block and reach ``similarity``."""
    shared = met.sparkSession.sparkContext.broadcast(idf)

    def link(block: pd.DataFrame) -> pd.DataFrame:
        nodes = block["node"].to_numpy()
        group = similar_groups([weigh(shingles(text), shared.value) for text in block["text"]], similarity)
        linked = group != np.arange(len(group))
        return pd.DataFrame({"a": nodes[linked], "b": nodes[group[linked]]})

    return met.join(texts, "node").groupBy("bucket", "low", "high").applyInPandas(link, "a long, b long")


def grouped_rows(documents: DataFrame, similarity: float) -> DataFrame:
    """``(doc_id, version, node)`` of every row: rows of one class have one node, rows without a word have none."""
    idf = inverse_frequencies(documents)
    signed = stored(sign(documents, idf), "near_samples")
    nodes = signed.where("node IS NOT NULL").groupBy("node").agg(F.first("samples").alias("samples"), F.min(F.struct("doc_id", "version", "size")).alias("place"))
    nodes = stored(nodes, "near_nodes")
    members = stored(shared_buckets(nodes.select("node", "place.size", "samples")), "near_buckets")
    wanted = nodes.join(members, "node", "left_semi").select("node", "place.version", F.col("place.doc_id").alias("id"))
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("version")).join(wanted, "version").where(F.col("doc_id").eqNullSafe(F.col("id")))
    texts = stored(texts.select("node", "text").dropDuplicates(["node"]), "near_texts")
    groups = components(verified_links(first_meetings(members), texts, idf, similarity))
    if not members.where("blocks > 2").isEmpty():
        links = verified_links(later_meetings(members, groups), texts, idf, similarity)
        groups = components(links.unionAll(groups.toDF("a", "b")))
    return signed.select("doc_id", "version", "node").join(groups, "node", "left").select("doc_id", "version", F.coalesce("component", "node").alias("node"))


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, class_id)``: documents linked by near-duplicates share the smallest id of their class.

    Documents with the same words in the same order are one node, so groups of
    copies of any size cost one comparison.  Null texts and texts without a
    word are in no class but their own.  Repeated rows repeat; a null id stays
    null, and a class whose ids are all null has a null class.  Other columns
    are ignored.
    """
    grouped = grouped_rows(documents, similarity)
    names = grouped.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("class_id"))
    return grouped.join(names, "node", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of every class, with all its columns.

    It is the row with the smallest id, and of several texts with that id the
    one with the smallest hash.  Rows without an id come after all others.  Of
    repeated rows the one with the smallest hash of all columns stays.  Rows
    whose text has no word all stay.
    """
    doc, version, kept = (free_name(documents, wish) for wish in ("class_doc", "class_version", "class_kept"))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "version")
    rows = grouped_rows(documents, similarity).where("node IS NOT NULL").groupBy("node", "doc_id", "version").agg(F.count("*").alias("n"))
    rows = stored(rows, "near_rows")
    first = rows.groupBy("node").agg(F.min(place).alias("first"), F.sum("n").alias("all")).where(F.col("all") > 1)
    marked = rows.join(first, "node").withColumn("kept", place == F.col("first")).where("NOT kept OR n > 1")
    marked = stored(marked.select(F.col("doc_id").alias(doc), F.col("version").alias(version), F.col("kept").alias(kept)), "near_others")
    same = documents["doc_id"].eqNullSafe(marked[doc]) & (F.xxhash64(documents["text"]) == marked[version])
    single = documents.join(marked, same, "left_anti")
    repeated = marked.where(kept)
    if repeated.isEmpty():
        return single
    row = F.struct(*[documents[name] for name in documents.columns])
    chosen = documents.join(repeated, same).groupBy(doc, version).agg(F.min_by(row, F.xxhash64(F.to_json(row))).alias(kept))
    return single.unionAll(chosen.select(f"{kept}.*"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(table(spark, folder, "documents"))
