import math
import random
import re

from lendhouse.llm import licenses


def plain_words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_scan(text, threshold=0.9):
    """All phrase places, and all statements found by looking at every block of every text."""
    words = plain_words(text)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    labels = {label for _, label in places}
    for s in licenses.STATEMENTS:
        wanted, width = set(s.text.split()), math.ceil(1.25 * len(s.text.split()))
        if any(len(wanted & set(words[i:i + width])) >= math.ceil(threshold * len(wanted) - 1e-9) for i in range(len(words))):
            labels.add(s.label)
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})), ",".join(sorted(labels)))


def test_matches_a_search_of_every_block(spark):
    rng = random.Random(3)
    texts = [None, "", "--- ...", "MIT License", "mit licenses", "the MIT-License and the Apache\nLicense, mit license",
             "General Public  License v3", "license mit", "cafémit license", "word " * 20_000 + "mit license"]
    for s in licenses.STATEMENTS:
        for drop in (0, 1, 2, 4):
            words = s.text.split()
            for _ in range(drop):
                words[rng.randrange(len(words))] = rng.choice(("foo", "bar", "the"))
            texts.append("some words before " * rng.randint(0, 3) + " ".join(words).title() + ", and after")
            texts.append(" ".join(words[: len(words) // 2] + ["gap"] * drop + words[len(words) // 2:]))
    rows = list(enumerate(texts)) + [(0, None)]
    found = licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert tuple(r[1:7]) == plain_scan(texts[r.doc_id]), texts[r.doc_id]
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "under the MIT license", ["x"])], "doc_id long, text string, words array<string>")
    assert licenses.license_scan(docs).first().labels == "mit"
    assert licenses.license_scan(docs.limit(0)).count() == 0


def test_plan_has_no_python(spark):
    docs = spark.createDataFrame([(1, "mit license")], "doc_id long, text string")
    plan = licenses.license_scan(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
