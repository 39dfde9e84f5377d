"""The text operators on small rows made for the tests, against brute force, round trips and held-out labels."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidings.llm import bpe, html_text, language, line_dedup, near_dedup, packing, quality_rules, span_dedup, toxicity, vector_search
from tidings.llm.components import components

DOCUMENT = "doc_id long, text string, lang string, n_chars long, positions string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


def _documents(spark, texts):
    """Rows with a column whose name clashes with one that operators use inside."""
    return spark.createDataFrame([(i, text, "en", len(text or ""), "kept") for i, text in texts], DOCUMENT)


def _sentences(seed: int, count: int) -> list[str]:
    """Made-up sentences of nine random words."""
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices("aeioubcdfglmnprst", k=rng.randint(3, 8))) for _ in range(9)).capitalize() + "." for _ in range(count)]


def _weighted_jaccard(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over sum of the larger ones."""
    _, i, j = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = np.minimum(left[1][i], right[1][j]).sum()
    total = left[1].sum() + right[1].sum() - shared
    return float(shared / total) if total else 0.0


def test_language_is_learned_from_labels(spark):
    rng = random.Random(1)
    words = {"xx": ["ola", "lumo", "samo", "tilo"], "yy": ["krst", "vrgh", "zdrk", "prtn"]}  # two made-up languages
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i, lang in enumerate(["xx", "yy"] * 30)]
    model = language.train_language_model(spark.createDataFrame(rows[:40], "doc_id long, text string, lang string"))
    odd = [(100, None, None), (101, "", None), (102, "12 %", None), (None, "olalumo", None)]
    found = language.identify_languages(spark.createDataFrame(rows[40:] + odd, "doc_id long, text string, lang string"), model).collect()
    got = {r["doc_id"]: r["lang_pred"] for r in found}
    assert all(got[i] == lang for i, _, lang in rows[40:])
    assert got[100] == got[101] == got[102] == "und" and got[None] == "xx"


def test_rare_language_is_learned_from_a_bounded_sample(spark):
    rng = random.Random(2)
    words = {"xx": ["ola", "lumo", "samo", "tilo"], "yy": ["krst", "vrgh", "zdrk", "prtn"], "zz": ["qeewu", "wuqee", "eequw"]}  # made-up languages
    rows = [(" ".join(rng.choices(words[lang], k=12)), lang) for lang in ["xx", "yy"] * 2000 + ["zz"] * 8]
    model = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"), max_rows=60)
    assert [language.score_text(model, " ".join(words[lang]))[0] for lang in words] == list(words)
    whole = language.train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert np.array_equal(model.log_probs[:, 2], whole.log_probs[:, 2])
    assert language.language_shares({"xx": 2000, "yy": 2000, "zz": 8, "none": 0}, 60) == {"none": 1, "zz": 1, "xx": 0.013, "yy": 0.013}
    assert language.language_shares({"xx": 20, "yy": 30}, 60) == {"xx": 1, "yy": 1}


def test_shared_lines_stay_in_the_largest_document(spark):
    shared = "This line is shared and it has more than forty characters"
    texts = [(i, f"own {i}\n  {shared.upper() if i % 2 else shared}\t\nshort") for i in range(6)] + [(6, None), (7, ""), (None, "alone")]
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(_documents(spark, texts)).collect()}
    assert [shared.lower() in got[i]["text"].lower() for i in range(6)] == [False] * 5 + [True]
    assert got[0]["text"] == "own 0\nshort" and got[0]["n_chars"] == 11 and got[0]["positions"] == "kept"
    assert got[6]["text"] is None and got[7]["text"] == "" and got[None]["text"] == "alone"
    assert line_dedup.drop_repeated_lines(_documents(spark, [])).count() == 0


def test_repeated_passage_stays_once(spark):
    passage = " ".join(_sentences(0, 7))
    texts = [(i, " ".join([*_sentences(10 + i, 5), passage, *_sentences(50 + i, 5)])) for i in range(4)] + [(8, None), (9, "")]
    got = {r["doc_id"]: r["text"] for r in span_dedup.drop_repeated_spans(_documents(spark, texts)).collect()}
    assert got[0] == texts[0][1] and got[8] is None and got[9] == ""
    for i in range(1, 4):
        assert got[i].split() == texts[i][1].replace(passage, "").split()


@pytest.mark.parametrize("sentence_words", [0, 22])
def test_passage_of_51_words_is_found_wherever_it_starts(spark, sentence_words):
    def words(seed):  # made-up words, with a mark after each sentence if there are sentences
        found = " ".join(_sentences(seed, 20)).lower().replace(".", "").split()
        return [word + "." if sentence_words and i % sentence_words == 0 else word for i, word in enumerate(found, seed)]

    passages = {i: words(i)[60:111] for i in range(100, 160)}
    texts = [(i + copy, " ".join([*words(i + copy + 1000)[:70], *passage, *words(i + copy + 3000)[:70]])) for i, passage in passages.items() for copy in (0, 500)]
    got = {r["doc_id"]: r["text"] for r in span_dedup.drop_repeated_spans(_documents(spark, texts)).collect()}
    for i in passages:
        assert len(got[i].split()) == 191 and 140 <= len(got[i + 500].split()) <= 166


@pytest.mark.skipif(not TOKENIZERS, reason="no vocabulary files")
def test_encoding_equals_merging_by_rank():
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library, encoder, rng = Tokenizer.from_file(path), bpe.word_encoder(path), random.Random(3)
    texts = ["", " ", "It's 3.14, <|endoftext|> ΑΣ İ é\x1c!", "a" * 300, *["".join(rng.choices("aeinotrsh' é1.", k=50)) for _ in range(500)]]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text).tolist() == ids
        assert encoder.decode(encoder.encode(text)) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.skipif(not TOKENIZERS, reason="no vocabulary files")
def test_packed_pieces_give_the_documents_back(spark):
    path = packing.tokenizer_file(TOKENIZERS)
    library = Tokenizer.from_file(path)
    texts = [(i, " ".join(_sentences(i, 1 + i * 3)) + "  \n x") for i in range(40)] + [(50, None), (51, ""), (None, "alone")]
    ids, used = defaultdict(dict), defaultdict(int)
    for r in packing.pack_texts(_documents(spark, texts), path).orderBy("sequence_id", "offset").collect():
        ids[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], dtype="<u4").tolist()
        assert used[r["sequence_id"], r["context"]] == r["offset"]
        used[r["sequence_id"], r["context"]] += len(r["ids"]) // 4
    assert all(size == context for (_, context), size in used.items())
    for i, text in texts:
        assert [n for _, part in sorted(ids[i].items()) for n in part] == [*library.encode(text or "", add_special_tokens=False).ids, 0]


def test_toxic_terms_are_found_when_misspelled(spark):
    rng = random.Random(4)  # "blorgard" is a made-up insult
    rows = [(" ".join([*_sentences(i, 2), rng.choice(["blorgard", "grubnik"]) if i % 4 == 0 else ""]), int(i % 4 == 0)) for i in range(200)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(model.terms) == {"blorgard", "grubnik"}
    assert toxicity.FuzzyLexicon(model.terms).match("blorgrd") == ("blorgard", 1)
    kept = toxicity.drop_toxic(_documents(spark, [(1, "you blorgard"), (2, "a fine day"), (3, None), (4, "")]), model)
    assert sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 4]


def test_statistics_count_repeated_windows(spark):
    texts = [(1, "a b c d e x a b c d e"), (2, None), (3, "a a a a a a\n\na a a a a a"), (4, "# one | two")]
    got = {r["doc_id"]: r for r in quality_rules.text_statistics(_documents(spark, texts)).collect()}
    assert [got[i]["n_repeat_words"] for i in (1, 2, 3, 4)] == [10, 0, 12, 0]
    assert got[2]["n_words"] == 0 and got[3]["n_dup_lines"] == 1 and got[4]["n_symbols"] == 2


def test_top_k_equals_scoring_everything(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-20, 20, size=(300, 3))
    vectors[10:20] = vectors[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(999, None)], "vec_id long, vector array<long>")
    got = defaultdict(list)
    for r in vector_search.top_inner_products(rows.where("vec_id % 50 = 0"), rows, 5, block_rows=64).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    for q in range(0, 300, 50):
        assert got[q] == sorted(((i, int(v @ vectors[q])) for i, v in enumerate(vectors) if i != q), key=lambda x: (-x[1], x[0]))[:5]


def test_near_copies_share_a_class(spark):
    base = " ".join(_sentences(6, 20)).split()
    near = base.copy()
    near[90] = "changed"
    texts = [(5, " ".join(base)), (3, " ".join(near)), (4, " ".join(base)), (1, " ".join(_sentences(7, 20))), (7, None), (8, ""), (9, "")]
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(_documents(spark, texts)).collect()}
    assert got == {5: 3, 3: 3, 4: 3, 1: 1, 7: 7, 8: 8, 9: 9}


def test_one_row_of_each_class_stays(spark):
    one, two, three, four = (" ".join(_sentences(seed, 20)) for seed in (20, 21, 22, 23))
    texts = [(1, one), (2, one), (2, two), (3, three), (3, three), (4, three), (None, four), (None, four), (None, one), (5, None), (5, ""), (5, "")]
    got = near_dedup.drop_near_duplicates(_documents(spark, texts))
    assert got.columns == ["doc_id", "text", "lang", "n_chars", "positions"]
    want = [(1, one), (2, two), (3, three), (None, four), (5, None), (5, ""), (5, "")]
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=str) == sorted(want, key=str)


def test_large_group_of_near_copies_is_linked_as_by_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 50)
    rng, base = random.Random(8), " ".join(_sentences(8, 16)).split()
    texts = []
    for i in range(300):  # made-up copies of one text, each with some words changed
        words = base.copy()
        for at in rng.sample(range(len(words)), rng.randint(1, 4)):
            words[at] = f"changed{rng.randint(0, 2)}"
        texts.append((i, " ".join(words)))
    documents = _documents(spark, texts)
    idf = near_dedup.inverse_frequencies(documents)
    weighted = [near_dedup.weigh(near_dedup.shingles(text), idf) for _, text in texts]
    want = list(range(300))
    for a in range(300):
        for b in range(a):
            if want[a] != want[b] and _weighted_jaccard(weighted[a], weighted[b]) >= near_dedup.SIMILARITY:
                want = [min(want[a], want[b]) if group in (want[a], want[b]) else group for group in want]
    assert 1 < len(set(want)) < 150
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(documents).collect()}
    assert [got[i] for i in range(300)] == want


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(30, 31), (31, 30), (40, 40)], "a long, b long")
    assert {r["node"]: r["component"] for r in components(links).collect()} == dict.fromkeys(range(21), 0) | {30: 30, 31: 30}


def test_main_text_leaves_the_surroundings_out(spark):
    page = ("<html><body><nav><a>Menu</a></nav><div class='ad'>Buy</div><div><h1>Title {0}</h1><p>First &amp; {0}<br>line<p>Second {0}</div>"
            "<div>Same on every page</div><div id=comments>Nice</div><script>x('</p>')</script></body></html>")
    rows = spark.createDataFrame([(i, f"http://host.example/{i}", page.format(zlib.crc32(bytes([i])))) for i in range(4)]
                                 + [(8, None, "<p>alone"), (9, "http://host.example/9", None)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(rows).collect()}
    for i in range(4):
        n = zlib.crc32(bytes([i]))
        assert got[i] == f"Title {n}\nFirst & {n} line\nSecond {n}"
    assert got[8] == "alone" and got[9] == ""


def test_article_is_told_from_a_notice_in_a_like_container():
    page = "<body><div>Same notice everywhere</div><div><p>Article {0}</p><p>More {0}</p></div></body>"
    wrapper = html_text.induce_wrapper([page.format(i) for i in range(4)])
    assert html_text.main_text(page.format(9), wrapper) == "Article 9\nMore 9"
    assert html_text.main_text("<body><div><p>Without notice</p></div></body>", wrapper) == "Without notice"
    assert "Second" in html_text.main_text(page.format(9).replace("</body>", "<div>Second part</div></body>"), wrapper)


def test_article_part_that_the_first_example_lacks_is_kept():
    page = "<body><main><div class=a><p>Start {0}</p></div>{1}</main><div>Imprint</div></body>"
    pages = [page.format(i, f"<section><p>End {i}</p></section>" if i else "") for i in range(4)]
    wrapper = html_text.induce_wrapper(pages)
    assert [html_text.main_text(p, wrapper) for p in pages] == ["Start 0", *(f"Start {i}\nEnd {i}" for i in range(1, 4))]
