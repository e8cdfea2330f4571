import random
import re
from collections import Counter, defaultdict

import numpy as np

from lendhouse.llm import phrases


def plain_collocations(docs, min_count, top):
    """All runs counted in dictionaries, every containing phrase looked at."""
    total, f = Counter(), defaultdict(Counter)
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            f[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        found, n = [], total[lang]
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
        for p, a in candidates.items():
            if not any(b >= a and inside(p, q) for q, b in candidates.items()):
                score, _, l, r = min((1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                     for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_phrases_match_plain_counts(spark):
    rng = random.Random(5)
    vocabulary = "new York city of the Bank é b-c 7% ok".split()
    prose = lambda: "".join(rng.choice([*vocabulary, "as soon as possible", "new York city"]) + rng.choices([" ", " \t", ". ", "\n", " "], [20, 1, 2, 1, 1])[0]
                            for _ in range(rng.randint(0, 60)))
    docs = [(rng.choice(["en", "en", "de", None]), prose()) for _ in range(300)]
    docs += [("en", None), ("en", ""), (None, "?! ..."), ("fr", "go on " * 20_000), ("xx", "rare words only")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, n int").repartition(3)
    for top in (15, 10_000):
        found = phrases.collocations(frame, min_count=12, top=top)
        assert sorted(map(tuple, found.collect())) == plain_collocations(docs, 12, top)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(empty).count() == 0


def test_stripes_travel_in_few_small_rows(spark):
    """Hardly any two pairs are equal here, so tasks cannot add them up before they send them."""
    rng = np.random.default_rng(3)
    words = rng.integers(1, 50_000, 400_000).astype(np.uint32)
    words[-1] = 0
    frame = spark.createDataFrame([(bytearray(words.tobytes()),)], "words binary")
    rows, entries, size = phrases.stripes(frame, 2).selectExpr("count(*)", "sum(size)", "sum(length(entries))").first()
    assert rows <= 1 << phrases.SHARE_BITS
    assert entries > 390_000 and size < 6 * entries
