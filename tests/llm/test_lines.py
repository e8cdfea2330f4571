import random
import re
from collections import defaultdict

from lendhouse.llm import lines
from lendhouse.llm.cuckoo import CuckooFilter

SCHEMA = "doc_id long, text string, line string"


def plain_kept(docs):
    """What is left of each text, from one dictionary of lines."""
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\r\v\f"))
    held = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    out = []
    for i, text in docs:
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 10 or min(held[key(x)]) == i]
        out.append((i, len(every), len(every) - len(kept), "\n".join(kept)))
    return sorted(out)


def corpus():
    rng = random.Random(3)
    pool = [f"line number {i} of the pool" for i in range(60)] + ["short", "ÄÖÜ äöü éé", "ÄÖÜ äöüé", "", "the most common line"]
    texts = ["\n".join(rng.choice([x, x.upper(), f" \t{x}\r"]) for x in rng.choices(pool, k=rng.randint(1, 9))) for _ in range(150)]
    texts += [None, "", "\n", "the most common line\n" * 3, "one long line " * 50_000]
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


def rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_repeated_lines_match_a_plain_search_in_any_portions(spark):
    docs = corpus()
    frame = spark.createDataFrame([(*d, "clash") for d in docs], SCHEMA).repartition(4)
    for portions in (1, 3):
        assert rows(lines.without_repeated_lines(frame, portions)) == plain_kept(docs)


def test_removed_documents_leave_no_trace(spark, tmp_path):
    docs = corpus()
    frame = spark.createDataFrame([(*d, "clash") for d in docs], SCHEMA)
    first, second = frame.where("doc_id % 2 = 0"), frame.where("doc_id % 2 = 1")
    both = lines.LineIndex.empty(spark, shards=4).add(first).add(second)
    both.write(f"{tmp_path}/index")
    left = lines.LineIndex.read(spark, f"{tmp_path}/index", shards=4).remove(first.select("doc_id"))
    odd = [d for d in docs if d[0] % 2]
    assert rows(left.cleaned(second)) == plain_kept(odd)
    # Lines that only removed documents had are new again, also to the filters.
    assert rows(left.add(first).cleaned(frame)) == plain_kept(docs)


def test_rows_without_or_with_repeated_ids_and_no_rows(spark):
    text = "a line that all have\nother"
    frame = spark.createDataFrame([(None, text, ""), (None, text, ""), (4, text, ""), (4, text, ""), (5, text, "")], SCHEMA)
    found = lines.without_repeated_lines(frame).collect()
    assert sorted((r.doc_id or 0, r.n_dropped) for r in found) == [(0, 0), (0, 0), (4, 0), (4, 0), (5, 1)]
    assert lines.without_repeated_lines(frame.limit(0)).count() == 0


def test_filter_finds_what_it_holds_and_forgets_the_rest():
    rng = random.Random(1)
    held, gone = ([rng.getrandbits(64) for _ in range(6000)] for _ in range(2))
    made = CuckooFilter(buckets=256)
    for h in held + gone:
        made.add(h)
    for h in gone:
        made.discard(h)
    made = CuckooFilter.from_bytes(made.to_bytes())
    assert all(h in made for h in held)
    assert sum(h in made for h in gone) < 60
