import hashlib
import math
import random
import re
import zlib
from collections import Counter

from lendhouse.llm import resample


def plain_draw(docs, target, percent, min_words, seed):
    """Features, weights, scores and ranks from dictionaries and one sort."""
    def features(text):
        words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = words + [" ".join(p) for p in zip(words, words[1:])]
        return len(words), [zlib.crc32(r.encode()) % resample.BUCKETS for r in runs]

    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([x for _, x in docs], target))
    n_s, n_t = sum(s.values()) + resample.BUCKETS, sum(t.values()) + resample.BUCKETS
    rows, fit = [], []
    for i, text in docs:
        n, buckets = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
        fit += [rows[-1]] if n >= min_words else []
    ranks = {r[0]: k for k, r in enumerate(sorted(fit, key=lambda r: (-r[3], r[0]))[:percent * len(fit) // 100], 1)}
    return [(*r, ranks.get(r[0])) for r in rows]


def test_draw_matches_a_plain_sort(spark):
    rng = random.Random(0)
    docs = [(i, " ".join(rng.choices("red Blue green É7 x-ray".split() if i % 3 else "red loan bank".split(), k=rng.randint(1, 50))))
            for i in range(300)]
    docs += [(900, None), (901, ""), (902, "?!"), (903, "word " * 30_000)]
    target = ["loan bank red loan", None, "bank loan"]
    made = lambda rows, schema: spark.createDataFrame(rows, schema).repartition(5)
    found = resample.resampled(made(docs, "doc_id long, text string"), made([(t,) for t in target], "text string"), min_words=5)
    assert sorted(map(tuple, found.collect())) == sorted(plain_draw(docs, target, 25, 5, 7))
    drawn = [r for r in found.collect() if r["rank"]]
    # Those that use the target's words are a third of all.
    assert sum(r.doc_id % 3 == 0 for r in drawn) > len(drawn) * 0.4


def test_ties_repeated_and_missing_ids(spark, monkeypatch):
    monkeypatch.setattr(resample, "noise", lambda seed, doc_id: 0)
    rows = [(i, "same words here", 1) for i in (5, 3, 3, 3, None, None, 9, 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score int")
    ranks = lambda percent: sorted(((r.doc_id, r["rank"]) for r in resample.resampled(docs, docs, percent, min_words=1).collect()
                                    if r["rank"]), key=lambda r: r[1])
    assert ranks(38) == [(1, 1), (3, 2), (3, 3)]
    assert ranks(88) == [(1, 1), (3, 2), (3, 3), (3, 4), (5, 5), (9, 6), (None, 7)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d")], "doc_id long, text string")
    assert resample.resampled(docs.limit(0), docs).count() == 0
    only, = resample.resampled(docs, docs.limit(0), percent=100, min_words=4).collect()
    assert only["rank"] == 1
    only, = resample.resampled(docs, docs, percent=100, min_words=5).collect()
    assert only["rank"] is None
