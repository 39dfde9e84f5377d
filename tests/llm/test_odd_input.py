"""Null ids beside ids that floating-point numbers can't hold, empty tables, and documents without labels."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidings.llm import bpe, html_text, language, near_dedup, packing, toxicity

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
LARGE = 2 ** 53 + 1
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="needs TOKENIZER_DIR")
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars int"
LABELS = "doc_id long, quality int, toxic int"


def _one_batch(spark, schema, text="one two three four five six"):
    return spark.createDataFrame([(LARGE, text), (None, text), (3, None)], schema).coalesce(1)


def _ids(frame, name="doc_id"):
    return {r[name] for r in frame.select(name).collect()}


def test_ids_stay_exact_beside_null_ids(spark):
    rows = _one_batch(spark, "doc_id long, text string")
    model = language.train_language_model(rows.withColumn("lang", F.lit("en")))
    assert _ids(language.identify_languages(rows, model)) == {LARGE, None, 3}
    assert _ids(near_dedup.near_duplicate_classes(rows)) == {LARGE, None, 3}
    assert _ids(near_dedup.near_duplicate_classes(rows), "class_id") == {LARGE, 3}
    pages = _one_batch(spark, "page_id long, html string", "<p>Text.</p>").withColumn("url", F.lit("https://a.example/1"))
    assert _ids(html_text.extract_text(pages), "page_id") == {LARGE, None, 3}


@needs_tokenizers
def test_token_ids_stay_with_exact_document_ids(spark):
    rows = _one_batch(spark, "doc_id long, text string")
    assert _ids(bpe.encode_texts(rows, os.path.join(TOKENIZERS, "word_bpe_49k.json"))) == {LARGE, None, 3}
    assert _ids(packing.pack_texts(rows, packing.tokenizer_file(TOKENIZERS))) == {LARGE, None, 3}


@needs_tokenizers
def test_separator_controls_are_no_white_space():
    from tokenizers import Tokenizer
    path = packing.tokenizer_file(TOKENIZERS)
    library, encoder = Tokenizer.from_file(path), packing.byte_encoder(path)
    for text in ["a  b\x1c's", "a \x1f b", "\x1d  x", "a\x1e\n b  ", " \x1c ", "x\u2003 y\x85 z"]:
        assert encoder.encode(text) == b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids), repr(text)


def test_nothing_is_known_without_labels(spark):
    rows = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    model = language.train_language_model(rows)
    assert {(r["lang_pred"], r["score"]) for r in language.identify_languages(rows, model).collect()} == {("und", 0.0)}
    for labels in [[], [("bad words", 1)], [("kind words", 0)]]:
        clean = toxicity.train_toxicity(spark.createDataFrame(labels, "text string, toxic int"))
        assert toxicity.drop_toxic(rows, clean).count() == 2


@needs_tokenizers
@pytest.mark.parametrize("texts", [[], [None, "", "a short text", "a short text"]])
def test_pipeline_without_labels(spark, tmp_path, texts):
    documents = [(i, text, "en", None, len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(documents, DOCUMENT).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], LABELS).write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert _ids(packed) == ({0, 1, 2} if texts else set())
    assert _ids(language.document_languages(spark, str(tmp_path))) == set(range(len(texts)))
    assert _ids(toxicity.document_toxicity(spark, str(tmp_path))) == set(range(len(texts)))
