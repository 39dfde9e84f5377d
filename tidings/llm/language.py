"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams on Spark and leaves a matrix of log-probabilities with
one row per hash bucket and one column per language.  Its size is fixed by the
bucket count, so it is broadcast; each text is scored by summing the rows of
its n-grams in numpy.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import crc_slot, map_keyed, slices, table

BUCKET_BITS = 16
ORDERS = (1, 2, 3, 4)
TRAINING_ROWS = 50_000
UNDETERMINED = "und"
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their log prior, and log-probabilities by (bucket, language)."""

    languages: tuple[str, ...]
    prior: np.ndarray
    log_probs: np.ndarray


@functools.cache
def _letter_codes() -> np.ndarray:
    """For every code point its lower-case letter's code point, or that of a space."""
    points = map(chr, range(sys.maxunicode + 1))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in points], dtype=np.uint32)


def gram_buckets(text: str | None, block: int = 1 << 16) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams of ``text``, in blocks of characters.

    Letters are lower-cased; every run of other characters counts as one space,
    so digits, markup and symbols carry no weight.  A text without a letter has
    no n-grams.
    """
    points = np.frombuffer(f" {text or ''} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = _letter_codes().take(points.astype(np.intp))
    letter = codes != 32
    if not letter.any():
        return
    codes = codes[letter | np.append(True, letter[:-1])]
    for start in range(0, len(codes), block):
        part = codes[start:start + block + ORDERS[-1] - 1]
        keep = min(block, len(codes) - start)
        state = np.zeros(len(part), dtype=np.uint32)
        for order in ORDERS:
            state = state[:len(part) - order + 1] * _MULTIPLIER + part[order - 1:] + np.uint32(order)
            mixed = (state ^ (state >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            yield (mixed[:keep] >> np.uint32(32 - BUCKET_BITS)).astype(np.intp)


def _count_grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for frame in frames:
        for text, lang in zip(frame["text"], frame["lang"]):
            total = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
            for buckets in gram_buckets(text):
                total += np.bincount(buckets, minlength=1 << BUCKET_BITS)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "bucket": used.astype("int32"), "n": total[used]})


def language_shares(sizes: dict[str, int], max_rows: int) -> dict[str, float]:
    """The part of each language's texts to learn from: all of a rare language, and of the others equally many texts."""
    shares, left = {}, max_rows
    for i, lang in enumerate(sorted(sizes, key=lambda lang: (sizes[lang], lang))):
        shares[lang] = min(1.0, left / (len(sizes) - i) / max(sizes[lang], 1))
        left -= shares[lang] * sizes[lang]
    return shares


def train_language_model(labelled: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on rows of ``(text, lang)``; rows with a null in either are left out.

    At most about ``max_rows`` rows are used, shared among the languages so that
    a rare one is learned from all its texts.  Of a frequent language each text
    takes part by its hash, so the choice is stable and equal texts go together.
    Without a labelled row the model knows no language, and every text is undetermined.
    """
    rows = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    found = labelled.where("lang IS NOT NULL").groupBy("lang").agg(F.count("*").alias("rows"), F.count("text").alias("texts")).collect()
    sizes = {r["lang"]: r["rows"] for r in found}
    if not sizes:
        return LanguageModel((), np.zeros(0), np.zeros((1 << BUCKET_BITS, 0), dtype=np.float32))
    shares = language_shares({r["lang"]: r["texts"] for r in found}, max_rows)
    limits = [F.lit(x) for lang, share in shares.items() if share < 1 for x in (lang, int(share * (1 << 53)))]
    if limits:
        limit = F.coalesce(F.try_element_at(F.create_map(*limits), F.col("lang")), F.lit(1 << 53))
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 53)) < limit)
    grams = (rows.mapInPandas(_count_grams, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(sizes))
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.1)
    row = grams["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(dtype=np.int64)
    counts[row, grams["bucket"].to_numpy(dtype=np.int64)] += grams["n"].to_numpy(dtype=np.float64)
    totals = np.array([sizes[lang] for lang in languages], dtype=np.float64)
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32, order="C")
    return LanguageModel(languages, np.log(totals / totals.sum()), log_probs)


def score_text(model: LanguageModel, text: str | None) -> tuple[str, float]:
    """The likeliest language of ``text`` and its posterior probability; ``und`` and 0 without a letter or a known language."""
    logits, seen = model.prior.copy(), False
    for buckets in gram_buckets(text):
        logits += np.ones(len(buckets), dtype=np.float32) @ model.log_probs.take(buckets, axis=0)
        seen = True
    if not seen or not model.languages:
        return UNDETERMINED, 0.0
    best = int(np.argmax(logits))
    return model.languages[best], float(1 / np.exp(logits - logits[best]).sum())


def identify_languages(rows: DataFrame, model: LanguageModel, id_column: str = "doc_id") -> DataFrame:
    """``(id, lang_pred, score)`` for every row's whole ``text``.

    Null, empty and letterless texts give ``und`` with score 0.  Repeated rows
    are scored alike, ties go to the language first in the alphabet, null ids
    stay null, and other columns are ignored.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            found = [score_text(shared.value, text) for text in frame["text"]]
            yield pd.DataFrame({"id": frame["id"], "lang_pred": [f[0] for f in found], "score": [f[1] for f in found]})

    keyed = rows.select(F.col(id_column).alias("id"), "text")
    return map_keyed(keyed, "id", score, "lang_pred string, score double").withColumnRenamed("id", id_column)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = crc_slot("doc_id", 4) == 2
    model = train_language_model(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
