import random
from collections import Counter, defaultdict
from itertools import combinations

from lendhouse.llm import packing


def padding(histogram, bounds):
    return sum(n * (min(b for b in bounds if b >= length) - length) for length, n in histogram.items())


def test_boundaries_are_the_best_of_all():
    rng = random.Random(0)
    for _ in range(60):
        histogram = {rng.randint(1, 60): rng.randint(1, 50) for _ in range(rng.randint(1, 9))}
        for buckets in (1, 2, 3, 12):
            found = packing.best_boundaries(histogram, buckets)
            lengths = sorted(histogram)
            best = min(padding(histogram, [*c, lengths[-1]]) for k in range(min(buckets, len(lengths)))
                       for c in combinations(lengths[:-1], k))
            assert len(found) <= buckets and found == sorted(set(found)) and padding(histogram, found) == best
    assert packing.best_boundaries({}, 4) == []


def test_every_token_is_placed_once_and_batches_keep_their_budget(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([3, 3, 3, rng.randint(1, 250)])) for i in range(700)]
    odd = [(900, None), (901, 0), (902, -4), (None, 7), (5, 9), (5, 9), (903, 100_000)]
    lengths = spark.createDataFrame([(*r, 1) for r in rows + odd], "doc_id long, n_tokens long, part int").repartition(7)
    placed = packing.packed(lengths, context=100, buckets=4, batch_tokens=300).collect()
    totals = Counter()
    slots, sizes = defaultdict(list), defaultdict(set)
    for r in placed:
        totals[r.doc_id] += r.n_tokens
        slots[r.bucket, r.batch].append(r.slot)
        sizes[r.bucket].add(r.batch)
        assert r.first_token == 100 * r.piece and 0 < r.n_tokens <= r.bucket <= 100
    expected = Counter()
    for doc_id, n in rows + odd:
        expected[doc_id] += max(n or 0, 0)
    assert totals == +expected and len(sizes) <= 4
    for (bucket, batch), held in slots.items():
        full = max(1, 300 // bucket)
        assert sorted(held) == list(range(len(held))) and len(held) <= full
        assert len(held) == full or batch == max(sizes[bucket])
    assert all(batches == set(range(len(batches))) for batches in sizes.values())


def test_empty_table(spark):
    assert packing.packed(spark.createDataFrame([], "doc_id long, n_tokens long")).count() == 0
