import math
import random
import re
from collections import Counter

import pytest

from lendhouse.llm import perplexity


def plain_losses(rows, halves, min_count, mix=0.7):
    """Both losses of every text, from dictionaries of the other half's counts."""
    words = [re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (t or "").lower()) for t, _ in rows]
    counts = Counter(w for ws in words for w in ws)
    known = {w for w, n in counts.items() if n >= min_count}
    pairs = [list(zip(["^", *ids], ids)) for ws in words for ids in [[w if w in known else "?" for w in ws]]]
    symbols = [*known, "?"]
    losses = []
    for chosen in (lambda good: good, lambda good: True):
        by_half = []
        for other in (1, 0):
            held = Counter(p for ps, (_, good), h in zip(pairs, rows, halves) if chosen(good) and h == other for p in ps)
            alone = {s: 1 + sum(n for (_, b), n in held.items() if b == s) for s in symbols}
            after = Counter()
            for (a, b), n in held.items():
                after[b] += n
                after["^"] += n * (a == "^")
            by_half.append((held, alone, sum(alone.values()), after))

        def loss(p, held, alone, total, after):
            if "?" in p:
                return -math.log(alone[p[1]] / total)
            return -math.log(mix * held[p] / max(after[p[0]], 1) + (1 - mix) * alone[p[1]] / total)

        losses.append([sum(loss(p, *by_half[h]) for p in ps) / len(ps) if ps else None for ps, h in zip(pairs, halves)])
    return list(zip(*losses))


def test_losses_match_plain_counts(spark):
    rng = random.Random(0)
    rows = [(" ".join(rng.choices("abcdef" if good else "defghi", k=rng.randint(1, 40))), good) for good in [True, None] * 30]
    rows += [(None, True), ("", None), ("?!", True), ("É new Words", None), ("a b " * 20_000, None)]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, good boolean")
    found = {r.doc_id: r for r in perplexity.scored(docs, docs.where("good"), min_count=3).collect()}
    halves = [r.half for r in docs.select("doc_id", perplexity.half("text")).orderBy("doc_id").collect()]
    for i, (target, background) in enumerate(plain_losses([(t and t.replace("É", "é"), g) for t, g in rows], halves, 3)):
        if target is None:
            assert found[i].score is None and found[i].n_words == 0
        else:
            assert (found[i].target_loss, found[i].background_loss) == pytest.approx((target, background), rel=1e-4)
            assert found[i].score == pytest.approx(target - background, abs=1e-4)
    mean = lambda good: sum(found[i].score for i in range(60) if rows[i][1] == good) / 30
    assert mean(True) < mean(None)


def test_words_outside_the_most_frequent_thousands_still_count(spark):
    common = " ".join(f"w{i}" for i in range(3000))
    rows = [(i, common, None) for i in range(9)] + [
        # Texts differ, so that both halves of the corpus have some.
        (10 + i + more, f"{words} {i}", good) for words, good, more in (("rare gem", True, 0), ("odd pebble", None, 30)) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    score = {r.doc_id: r.score for r in perplexity.scored(docs, docs.where("good")).collect()}
    assert all(score[10 + i] < score[40 + i] - 1 for i in range(30))


def test_random_labels_say_nothing(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=60)), i % 4 == 0) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    found = {r.doc_id: r.score for r in perplexity.scored(docs, docs.where("good")).collect()}
    mean = lambda good: sum(found[i] for i, _, g in rows if g == good) / sum(g == good for _, _, g in rows)
    spread = max(found.values()) - min(found.values())
    assert abs(mean(True) - mean(False)) < 0.1 * spread


def test_without_target_rows_or_without_any_rows(spark):
    docs = spark.createDataFrame([(1, "a b c", None, 1.0), (1, "a b c", None, 1.0)], "doc_id long, text string, good boolean, score double")
    found = perplexity.scored(docs, docs.where("good")).collect()
    assert len(found) == 2 and len({r.score for r in found}) == 1
    empty = docs.limit(0)
    assert perplexity.scored(empty, empty).count() == 0
