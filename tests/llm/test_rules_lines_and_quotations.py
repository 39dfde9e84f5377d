"""Learned quality rules, shared lines against a plain loop, and quotations beside abuse, on texts made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from tidings.llm import line_dedup, quality_rules, toxicity

BLANKS = " \t\n\x0b\x0c\r"
WORDS = ["report", "market", "river", "garden", "letter", "music", "window", "paper", "story", "morning", "doctor", "village"]


def _text(rng: random.Random, words: int) -> str:
    return " ".join(rng.choices(WORDS, k=words)) + f" {rng.random()}"


def test_rules_tell_low_quality_texts_apart(spark):
    rng = random.Random(11)
    rows = []
    for i in range(600):
        low = i % 3 == 0
        rows.append((i, _text(rng, rng.randint(20, 60)) + " " + "".join(rng.choices("#|$%", k=rng.randint(40, 90) if low else rng.randint(1, 4))), int(not low)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    rules = quality_rules.learn_rules(quality_rules.text_statistics(frame.where("doc_id < 400")))
    assert rules and rules[0][0].feature in ("symbol_share", "word_length")
    judged = quality_rules.judge_quality(frame.where("doc_id >= 400"), rules).where("NOT base_failed")
    assert judged.count() > 100 and judged.where("kept <> (quality = 1)").count() <= 2


def test_without_labels_of_both_kinds_every_text_is_kept(spark):
    frame = spark.createDataFrame([(1, "one text", 1), (2, None, None)], "doc_id long, text string, quality int")
    assert quality_rules.learn_rules(quality_rules.text_statistics(frame)) == []
    assert quality_rules.learn_rules(quality_rules.text_statistics(frame.where("false"))) == []


def test_shared_lines_go_as_by_a_plain_loop(spark):
    rng = random.Random(12)
    pool = [f"Notice {i} " + "that is shared by several texts "[:n] + "x" * 8 for i, n in enumerate([18, 20, 21, 22, 23, 24, 30, 31, 32, 32])]
    dress = lambda line: rng.choice(BLANKS.replace("\n", "")) * rng.randint(0, 2) + rng.choice([str, str.upper, str.lower])(line)
    texts = {i: "\n".join(rng.choice([dress(rng.choice(pool)), _text(rng, 3), "", "Été " + dress(pool[9])]) for _ in range(rng.randint(0, 9))) for i in range(60)}
    holders = defaultdict(set)
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    gone = lambda i, line: len(key(line)) >= 40 and len(holders[key(line)]) >= 5 and i != max(holders[key(line)])
    want = {i: "\n".join(line for line in text.split("\n") if not gone(i, line)) for i, text in texts.items()}
    assert want != texts
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(rows).collect()} == want


def test_quoted_terms_are_told_from_abuse(spark):
    rng = random.Random(13)  # "blorgard" is a made-up insult
    abuse = lambda: f"{_text(rng, 8)} you are such a stupid blorgard {_text(rng, 4)}"
    quoted = lambda: f'{_text(rng, 8)} the witness said "blorgard" was written there {_text(rng, 4)}'
    rows = [(abuse(), 1) for _ in range(120)] + [(quoted(), 0) for _ in range(60)] + [(_text(rng, 15), 0) for _ in range(400)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert "blorgard" in model.terms
    assert min(model.score(abuse()) for _ in range(20)) >= 0.5 > max(model.score(quoted()) for _ in range(20))
