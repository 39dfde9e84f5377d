"""Removal of passages that repeat across documents, by sliding spans of text parts.

Texts are cut at sentence ends and after words picked by their content, so a
passage is cut alike wherever it lies.  From every part on, the shortest run of
consecutive parts that is long enough is hashed, and also the shortest one back
from every sentence end, so the runs inside a passage cover its sentences.
Hashes are compared over the whole corpus; parts covered by a run that occurred
before are removed.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tidings.llm.common import slices, table, with_places, with_text

MIN_WORDS = 25
MIN_PARTS = 2
PICKED = 3  # one word in so many ends a part
WORD = re.compile(r"[^\s.!?]*[.!?]*\s*")
SENTENCE_END = re.compile(r"[.!?]\s*\Z|\n\s*\Z")


@functools.lru_cache(1 << 17)
def _ends_part(word: str) -> bool:
    bare = word.strip().lower()
    return SENTENCE_END.search(word) is not None or bare != "" and zlib.crc32(bare.encode("utf-8", "replace")) % PICKED == 0


def text_parts(text: str) -> list[str]:
    """``text`` cut after sentence marks, line ends and words picked by their checksum; joined, the parts give the text again."""
    parts, start, at = [], 0, 0
    for word in WORD.findall(text):
        at += len(word)
        if _ends_part(word):
            parts.append(text[start:at])
            start = at
    return [*parts, text[start:]] if start < len(text) else parts


def closes(part: str) -> bool:
    """Whether a sentence or line ends with this part."""
    return part[-1:] == "\n" or part.rstrip()[-1:] in (".", "!", "?")


def forward_ends(words: np.ndarray, min_words: int, min_parts: int) -> np.ndarray:
    """Where the shortest run from each part on has enough words and parts; beyond the last part if none has."""
    totals = np.concatenate([[0], np.cumsum(words)])
    return np.maximum(np.searchsorted(totals, totals[:-1] + min_words), np.arange(len(words)) + min_parts)


def spans(words: np.ndarray, closing: np.ndarray, text_of: np.ndarray, min_words: int = MIN_WORDS,
          min_parts: int = MIN_PARTS) -> tuple[np.ndarray, np.ndarray, int]:
    """First and last (exclusive) parts of the runs of several texts, given one after the other, and how many run forwards.

    ``words`` counts each part's words, ``closing`` tells which parts end a
    sentence, and ``text_of`` numbers their text.  A run is the shortest with
    enough words and parts, forwards from a part or, after all of these, back
    from one that ends a sentence; it stays within one text.  A run that holds
    the next part's whole run finds nothing more than that one, so it is left
    out unless a sentence starts with it.
    """
    here = np.arange(len(words))
    totals = np.concatenate([[0], np.cumsum(words)])
    ends = forward_ends(words, min_words, min_parts)
    starts = np.minimum(np.searchsorted(totals, totals[1:] - min_words, side="right") - 1, here + 1 - min_parts)
    forward = ends <= len(words)
    forward[forward] = text_of[ends[forward] - 1] == text_of[forward]
    opening = np.append(True, closing[:-1] | (text_of[1:] != text_of[:-1]))[:len(words)]
    forward &= opening | (ends != np.append(ends[1:], 0)[:len(words)])
    back = closing & (starts >= 0)
    back[back] = (text_of[starts[back]] == text_of[back]) & ~(forward[starts[back]] & (ends[starts[back]] == here[back] + 1))
    return np.concatenate([here[forward], starts[back]]), np.concatenate([ends[forward], here[back] + 1]), int(forward.sum())


def span_hashes(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every run from its parts' hashes: their polynomial, the same wherever the run lies."""
    factor = 0x9E3779B97F4A7C15
    powers = np.cumprod(np.full(len(hashes), factor, dtype=np.uint64))
    inverse = np.cumprod(np.full(len(hashes), pow(factor, -1, 1 << 64), dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
    return ((sums[last] - sums[first]) * inverse[first]).view(np.int64)


def first_places(spans_: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct run has its smallest place, and where runs lie that have a smaller one."""
    order = np.lexsort((places, spans_))
    head = np.append(True, spans_[order][1:] != spans_[order][:-1])[:len(order)]
    smallest = places[order][head][np.cumsum(head) - 1]
    return order[head], order[places[order] != smallest]


def joined(first: np.ndarray, last: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest ranges of parts that cover the given ones; none crosses into another text."""
    depth = np.bincount(first, minlength=len(text_of) + 1) - np.bincount(last, minlength=len(text_of) + 1)
    covered = np.cumsum(depth)[:-1] > 0
    same = np.append(False, covered[:-1] & (text_of[1:] == text_of[:-1]))
    starts = np.flatnonzero(covered & ~same)
    ends = np.flatnonzero(covered & ~np.append((same & covered)[1:], False)) + 1
    return starts, ends


def part_facts(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each part of a text: its number of words, their hash, and whether a sentence ends there."""
    parts = text_parts(text)
    words = [part.lower().split() for part in parts]
    return (np.array([len(part) for part in words], dtype=np.int64),
            np.array([xxhash.xxh3_64_intdigest(" ".join(part)) for part in words], dtype=np.uint64),
            np.array([closes(part) for part in parts], dtype=bool))


def _hash_spans(min_words: int, min_parts: int):
    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            # The words of one text at a time are held, of the others only what describes their parts.
            facts = [part_facts(text) for text in frame["text"]]
            sizes = [len(counts) for counts, _, _ in facts]
            words, hashes, closing = map(np.concatenate, zip(*facts))
            text_of = np.repeat(np.arange(len(sizes)), sizes)
            begin = np.repeat(np.cumsum(sizes) - sizes, sizes)
            first, last, forwards = spans(words, closing, text_of, min_words, min_parts)
            if not len(first):
                continue
            found = span_hashes(hashes, first, last)
            doc, version = frame["doc"].to_numpy(), frame["version"].to_numpy()
            rank = pd.MultiIndex.from_arrays([doc, version]).factorize(sort=True)[0]
            kept, repeats = first_places(found, (rank[text_of[first]] << 32) + first - begin[first])
            kept.sort()  # rows of one text side by side compress better
            row, start = text_of[first[kept]], first[kept] - begin[first[kept]]
            end = np.where(kept < forwards, 0, start + last[kept] - first[kept])
            yield pd.DataFrame({"span": found[kept], "doc": doc[row], "version": version[row], "first": start, "last": end})
            start, end = joined(first[repeats], last[repeats], text_of)
            row = text_of[start]
            yield pd.DataFrame({"span": doc[row], "doc": doc[row], "version": version[row], "first": -1 - start + begin[start], "last": end - begin[start]})
    return hashed


def repeated_spans(documents: DataFrame, min_words: int = MIN_WORDS, min_parts: int = MIN_PARTS) -> DataFrame:
    """``(doc, version, ranges)``: ranges of parts that occurred before, in a smaller id or earlier in the text.

    A range that ends at 0 is the run forwards from its start.  A task compares the
    runs of some thousand texts itself: of equal ones only the first goes on to
    the comparison with all others, so a passage that a third of the texts
    share is no larger a group than there are such batches.  The others are
    repeats already and only pass through, joined to ranges and with a negative start.  All runs are
    hashed and shuffled once, and hold what can't be found again in the text.
    """
    found = (documents.where("length(text) > 0")
             .mapInPandas(_hash_spans(min_words, min_parts), "span long, doc long, version long, first int, last int"))
    place = F.struct("doc", "version", "first")
    origin = F.min(F.when(F.col("first") >= 0, place)).over(Window.partitionBy("span"))
    return (found.withColumn("origin", origin).where((F.col("first") < 0) | (place != F.col("origin")))
            .groupBy("doc", "version").agg(F.collect_list(F.array(F.greatest("first", -1 - F.col("first")), "last")).alias("ranges")))


def _without_spans(min_words: int = MIN_WORDS, min_parts: int = MIN_PARTS):
    @F.pandas_udf(StructType().add("text", StringType()).add("removed_sentences", LongType()).add("removed_words", LongType()))
    def without(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, spans_of in zip(texts, ranges):
            if spans_of is None:
                rows.append((text, 0, 0))
                continue
            parts = text_parts(text)
            words = np.array([len(part.split()) for part in parts])
            ends = forward_ends(words, min_words, min_parts)
            depth = np.zeros(len(parts) + 1, dtype=np.int64)
            for first, last in spans_of:
                depth[first] += 1
                depth[last or ends[first]] -= 1
            gone = np.cumsum(depth)[:-1] > 0
            sentence = np.cumsum([0, *(SENTENCE_END.search(part) is not None for part in parts[:-1])])
            rows.append(("".join(part for part, out in zip(parts, gone) if not out), len(np.unique(sentence[gone])), words[gone].sum()))
        return pd.DataFrame(rows, columns=["text", "removed_sentences", "removed_words"])
    return without


def _with_ranges(documents: DataFrame, min_words: int = MIN_WORDS, min_parts: int = MIN_PARTS) -> tuple[DataFrame, str]:
    """``documents`` with their :func:`repeated_spans`; texts need telling apart only if an id repeats."""
    unique = documents.groupBy("doc_id").count().where("count > 1").isEmpty()
    return with_places(documents, lambda texts: repeated_spans(texts, min_words, min_parts), "ranges", F.lit(0).cast("long") if unique else None)


def drop_repeated_spans(documents: DataFrame, min_words: int = MIN_WORDS, min_parts: int = MIN_PARTS) -> DataFrame:
    """``documents`` without the passages that occurred before; all other columns stay.

    A passage counts as repeated when a run of at least ``min_parts`` parts
    and ``min_words`` words is equal but for case and white space.
    Its first place stays: the smallest id, then the earliest in the text.
    Null, empty and shorter texts stay as they are.  Rows without an id come
    before all others; of repeated rows with one id and text all are cut alike.
    """
    frame, ranges = _with_ranges(documents, min_words, min_parts)
    return with_text(documents, frame, _without_spans(min_words, min_parts)("text", ranges)["text"])


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document already has, and how much that removes."""
    frame, ranges = _with_ranges(table(spark, folder, "documents").select("doc_id", "text"))
    return frame.select("doc_id", _without_spans()("text", ranges).alias("cut")).select("doc_id", "cut.*")
