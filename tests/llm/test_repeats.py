import hashlib
import random

from lendhouse.llm import repeats

LENGTH = 100


def plain(rows):
    """Looks up every 100-byte string among all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - LENGTH + 1):
            piece = data[i:i + LENGTH]
            if piece in seen:
                gone[i:i + LENGTH] = b"\1" * LENGTH
            seen.add(piece)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_matches_a_look_up_of_every_string(spark):
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passages = [noise(n) for n in (99, 100, 101, 150, 400)]
    texts = [noise(50) + p + noise(rng.randint(0, 150)) for p in passages * 6]
    texts += [None, "", "x" * 99, "x" * 100, "x" * 101, "x" * 5000, "ab" * 300, texts[0], texts[4], "é" * 200, passages[4][7:],
              "".join(passages), "".join(passages[::-1]), "\x00" * 150]
    line = noise(60)  # common, but between other words each time
    texts += [noise(45) + line + noise(45) for _ in range(150)]
    rng.shuffle(texts)
    rows = [(i * 7 - 50, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, mark int").repartition(6)
    found = repeats.without_repeats(docs, keep_text=True).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == plain(rows)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in found) and len(found) == len(rows)


def test_texts_longer_than_a_segment(spark):
    rng = random.Random(6)
    long = "".join(rng.choices("abcdefghijklmnop", k=repeats.SEGMENT + 5000))
    at = repeats.SEGMENT - 150  # a copied passage across the cut
    docs = spark.createDataFrame([(1, long), (2, "#" + long[at:at + 300] + "#"), (3, long[-200:])], "doc_id long, text string")
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in repeats.without_repeats(docs).collect()}
    assert found == {1: (0, 0), 2: (300, 1), 3: (200, 1)}


def test_a_row_given_twice_and_null_ids(spark):
    text = "".join(random.Random(7).choices("abcdefgh", k=300))
    docs = spark.createDataFrame([(4, text), (4, text), (None, text[:200])], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in repeats.without_repeats(docs).collect())
    assert found == [(0, 0), (4, 200), (4, 200)]
    assert repeats.without_repeats(docs.limit(0)).count() == 0
