import random

import pytest
import xxhash

from lendhouse.llm import simhash
from lendhouse.llm.components import connected_components

SCHEMA = "doc_id long, text string"


def plain_fingerprint(text, k=3):
    words = [w for w in "".join(c if c not in "\t\n\v\f\r" else " " for c in (text or "")).split(" ") if w]
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """Smallest index reachable from each fingerprint, by comparing all pairs."""
    root = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_matches_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choices("abcdefghij", k=400)) for _ in range(12)]
    texts = [*base, *[t + " tail" for t in base], *[t.upper() for t in base[:4]], base[0].replace(" ", "\n\t"),
             None, "", " \n", "one", "ONE", "two words", "café É x y", "no break here now", "long " * 50_000]
    rows = [(i + 5, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i].fingerprint for i, _ in rows] == [f"{p:016x}" for p in prints]
    assert [found[i].component_id for i, _ in rows] == [r + 5 for r in plain_groups(prints, 2)]


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_join_exactly_the_close_fingerprints(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, (1 << 64) - 1}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(6):
            prints.add(at)
            for bit in rng.sample(range(64), rng.randint(1, max_bits + 1)):
                at ^= 1 << bit
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), max_bits)
    assert all(((r.a ^ r.b) & (1 << 64) - 1).bit_count() <= max_bits for r in links.collect())
    roots = {r.node: r.root for r in connected_components(links).collect()}
    expected = plain_groups([p & (1 << 64) - 1 for p in signed], max_bits)
    assert [roots.get(p, p) for p in signed] == [signed[r] for r in expected]


def test_repeated_rows_null_ids_and_other_columns(spark):
    rows = [(None, "a b c d", 1), (7, "a b c d", 2), (7, "a b c d", 2), (3, None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fp int")
    found = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert found == [(0, 7), (3, 3), (7, 7), (7, 7)]
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_chains_end_at_the_smallest_node(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 501), (501, 501)], "a long, b long")
    assert {r.node: r.root for r in connected_components(links).collect()} == {**{i: 0 for i in range(101)}, 500: 500, 501: 500}
