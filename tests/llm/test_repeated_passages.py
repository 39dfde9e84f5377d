"""Removal of repeated passages against plain loops over all runs of all texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd

from tidings.llm import span_dedup
from tidings.llm.common import NO_ID


def _cut_by_loops(rows: list[tuple[int, str]]) -> set[tuple[int, str]]:
    """Every run in order of id and place; parts of runs that occurred before go."""
    texts = []
    first_at: dict[tuple, tuple[int, int]] = {}
    for doc, text in sorted({row for row in rows if row[1]}):
        parts = span_dedup.text_parts(text)
        words = [part.lower().split() for part in parts]
        closing = np.array([span_dedup.closes(part) for part in parts])
        first, last, _ = span_dedup.spans(np.array([len(w) for w in words]), closing, np.zeros(len(parts), dtype=int), 8, 2)
        runs = [(a, b, tuple(word for part in words[a:b] for word in part)) for a, b in zip(first.tolist(), last.tolist())]
        texts.append((doc, parts, runs))
        for a, _, run in runs:
            first_at[run] = min(first_at.get(run, (doc, a)), (doc, a))
    result = set()
    for doc, parts, runs in texts:
        gone = {i for a, b, run in runs if first_at[run] != (doc, a) for i in range(a, b)}
        result.add((doc, "".join(part for i, part in enumerate(parts) if i not in gone)))
    return result


def test_every_later_run_goes(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioubdlmnrst", k=rng.randint(2, 7))) for _ in range(400)]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 40))) + rng.choice([".", "", "!\n"]) for _ in range(25)]
    rows = [(i, " ".join(rng.choice([rng.choice(passages), *rng.choices(words, k=4)]) for _ in range(rng.randint(0, 12)))) for i in range(200)]
    rows += rows[:5] + [(500, rows[7][1]), (None, rows[8][1]), (501, None), (502, ""), (503, (passages[0] + " ") * 400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    got = {(r["doc_id"], r["text"]) for r in span_dedup.drop_repeated_spans(frame, 8, 2).collect()}
    want = _cut_by_loops([(NO_ID if doc is None else doc, text) for doc, text in rows])
    assert got == {(None if doc == NO_ID else doc, text) for doc, text in want} | {(doc, text) for doc, text in rows if not text}


def test_hashing_holds_the_words_of_one_text_at_a_time():
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(5000)}" for _ in range(400)) for _ in range(400)]
    frame = pd.DataFrame({"doc": range(len(texts)), "version": 0, "text": texts})
    tracemalloc.start()
    try:
        runs = sum(map(len, span_dedup._hash_spans(25, 2)(iter([frame]))))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert runs > 30_000
    assert peak < 12 * sum(map(len, texts))
