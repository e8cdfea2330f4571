import random
import re

import numpy as np

from lendhouse.llm import decontaminate
from lendhouse.llm.fmindex import FMIndex

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_words(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in re.findall(WORD, text or "")]


def plain_hits(text, items, window):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        held = plain_words(item)
        for i in range(max(1, len(held) - window + 1) if held else 0):
            phrase = held[i:i + window]
            for at in range(len(words) - len(phrase) + 1):
                if words[at:at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.update(() if item_id is None else (item_id,))
    return len(words), hit, sorted(found)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(0)
    symbols = np.append(rng.integers(0, 4, 400), 0).astype(np.int32)
    index = FMIndex(symbols, 4)
    phrases = rng.integers(1, 4, (60, 3)).astype(np.int32)
    for phrase, low, high in zip(phrases, *index.search(phrases), strict=True):
        expected = [i for i in range(len(symbols) - 2) if (symbols[i:i + 3] == phrase).all()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == expected


def test_hits_match_plain_search(spark, monkeypatch):
    rng = random.Random(2)
    items = [(f"q{i}", " ".join(rng.choices("a b c d".split(), k=rng.randint(0, 8)))) for i in range(12)]
    items += [("q1", "a a b, a C"), (None, "d d d d"), ("none", None), ("other", "words. that never occur here"), ("é", "É b é")]
    texts = [" ".join(rng.choices("a b c d x é".split(), k=rng.randint(0, 60))) for _ in range(60)]
    texts += [None, "", "?!", "A-a_B a\nc", "É b é", "x " * 50_000 + "d d d d"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string").selectExpr("*", "1 found", "2 rest")
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for part_bytes in (1 << 24, 60):  # one part, and several
        monkeypatch.setattr(decontaminate, "PART_BYTES", part_bytes)
        found = decontaminate.benchmark_hits(docs, benchmark, window=4).collect()
        assert len(found) == len(texts) + 1
        for r in found:
            hit = {w for a, b in r.found.spans for w in range(a, b + 1)}
            assert (r.found.n_words, hit, r.found["items"]) == plain_hits(texts[r.doc_id], items, 4), texts[r.doc_id]
            assert r.rest == 2


def test_passages_are_cut_and_the_rest_stays(spark):
    docs = spark.createDataFrame([(1, "Before: one two, THREE four! After."), (2, "one two three"), (3, None), (4, "one two three four")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([("q", "one two three four")], "item_id string, text string")
    found = {r.doc_id: r.text for r in decontaminate.decontaminated(docs, benchmark, 4).collect()}
    assert found == {1: "Before: ! After.", 2: "one two three", 3: None, 4: ""}
    assert decontaminate.decontaminated(docs.limit(0), benchmark).count() == 0
    assert {r.text for r in decontaminate.decontaminated(docs, benchmark.limit(0)).collect()} == {r.text for r in docs.collect()}
