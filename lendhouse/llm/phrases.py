"""Phrase mining with stripes: which words follow each other far more often than chance.

A stripe belongs to a run of words and counts the words that come next. Tasks
count their own stripes, and stripes of the same run are added up element by
element where they meet. One pass makes the stripes of one length: of all frequent runs of
``k`` words, which are the frequent entries of the stripes for ``k - 1`` words. A longer run
is frequent only if both shorter runs in it are, so each pass works on what the
one before it left of the texts, and rare words never make stripes.

The stripes give all that scores need: how often a phrase occurs is an entry, how
often its parts occur are entries of shorter stripes, and a phrase that never
occurs without one more word shows in the largest entry of its own stripe or of one
that starts a word earlier.

While they are counted, frequent words stand for their numbers and longer runs for 64-bit hashes; the texts of
frequent runs are put together from those of their words. Stripes travel in shares, many in a row, packed.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.llm.texts import Batches, record_batch, saved, utf8

UNKNOWN = "und"
#: Words never cross these characters.
BREAKS = b".,;:!?\n\r\v\f"
TO_SPACES = bytes.maketrans(BREAKS, b" " * len(BREAKS))
#: Stands for a break between words; this byte occurs in no text.
BREAK = b"\xff"
TO_BREAKS = bytes.maketrans(BREAKS, BREAK * len(BREAKS))
#: A sieve has so many bits (2 MB) however many runs are frequent; more runs only let more rare ones through to the exact counts.
SIEVE_BITS = 1 << 24
#: A stripe is kept in so many parts, dealt by the next word, so that no task gets all that follows a common word.
PARTS = 16
#: All parts of stripes are dealt into 2 to this power shares; a task sends one row a share each time it passes its counts on.
SHARE_BITS = 11
#: Different words of all languages, and places of runs, that a task holds before it passes their counts on.
HELD_WORDS, HELD_RUNS = 250_000, 1_000_000
#: Numbered words of a stored row, about: rows are cut at gaps, so that readers, which take thousands of rows at once, hold little.
ROW_WORDS = 256
#: Rows that a task works on at once, and entries of stripes that it adds up at once.
ROWS, ENTRIES = 1000, 500_000


def word_hash(lang: str, word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, xxhash.xxh64_intdigest(lang))


def joined(run: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hashes of runs with one more word."""
    h = run * np.uint64(0x9E3779B97F4A7C15) + word
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(29)


def windows(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At every place: the hash of the run of ``length - 1`` words, the word after it, and whether no gap is in both."""
    n = max(0, len(words) - length + 1)
    run, whole = words[:n], words[:n] != 0
    for i in range(1, length):
        word = words[i:i + n]
        whole = whole & (word != 0)
        if i < length - 1:
            run = joined(run, word)
    return run, words[length - 1:length - 1 + n], whole


def few_rows(batches: Batches) -> Batches:
    """The same rows in batches of ``ROWS`` at most, as whole batches can take much memory once they are Python objects."""
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS):
            yield batch.slice(i, ROWS)


def frequent_words(texts: DataFrame, min_count: int) -> DataFrame:
    """``lang, phrase, n, hash``: words that occur ``min_count`` times or more in a language, with their hashes."""
    schema = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])

    def counted(batches: Batches) -> Batches:
        held: defaultdict[str, Counter] = defaultdict(Counter)

        def rows():
            for lang, words in held.items():
                text = pa.array(list(words), pa.binary()).cast(pa.string())
                yield record_batch(schema, pa.array([lang]).take(pa.array(np.zeros(len(words), np.int32))), text, list(words.values()))
            held.clear()

        for batch in few_rows(batches):
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                held[lang].update(text.lower().translate(TO_SPACES).split())
                if sum(map(len, held.values())) >= HELD_WORDS:
                    yield from rows()
        yield from rows()

    def hashed(batches: Batches) -> Batches:
        for batch in batches:
            keys = [word_hash(*k) for k in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.array(keys, np.uint64).view(np.int64))], names=[*schema.names, "hash"])

    return (texts.mapInArrow(counted, "lang string, phrase string, n bigint")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
            .mapInArrow(hashed, "lang string, phrase string, n bigint, hash bigint"))


def numbered(words: DataFrame) -> tuple[DataFrame, Broadcast]:
    """``lang, phrase, n, run`` with the number of each frequent word as its run, and all their hashes in order.

    A word's number is the place of its hash, from 1 on. Every task gets the hashes: 8 bytes a frequent word.
    """
    hashes = np.sort(words.select("hash").toArrow()["hash"].to_numpy().view(np.uint64))
    sent = words.sparkSession.sparkContext.broadcast(hashes)

    def places(batches: Batches) -> Batches:
        for batch in batches:
            run = np.searchsorted(sent.value, batch.column(3).to_numpy().view(np.uint64)) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(run.astype(np.int64))], names=["lang", "phrase", "n", "run"])

    return words.mapInArrow(places, "lang string, phrase string, n bigint, run bigint"), sent


def sieve_of(runs: DataFrame) -> np.ndarray:
    """Whether a frequent run may end in these bits: of fixed size, and never false for one that is frequent."""
    place = F.col("run").bitwiseAND(SIEVE_BITS - 1)
    found = (runs.select(F.shiftright(place, 3).alias("byte"), F.expr("shiftleft(1, cast(run & 7 as int))").alias("bit"))
             .groupBy("byte").agg(F.bit_or("bit").alias("bits")).toArrow())
    sieve = np.zeros(SIEVE_BITS // 8, np.uint8)
    sieve[found["byte"].to_numpy()] = found["bits"].to_numpy()
    return sieve


def passes(sieve: np.ndarray, runs: np.ndarray) -> np.ndarray:
    place = runs & np.uint64(SIEVE_BITS - 1)
    return (sieve[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def stretches(words: np.ndarray, passed: np.ndarray, length: int) -> np.ndarray:
    """What is left of ``words`` where two neighbouring runs of ``length`` words pass; all else shrinks to gaps."""
    beside = np.concatenate(([False], passed, [False]))
    inside = passed & (beside[:-2] | beside[2:])
    kept = np.zeros(len(words), bool)
    for i in range(length):
        kept[i:i + len(inside)] |= inside
    left = np.where(kept, words, np.uint64(0))
    return left[(left != 0) | np.concatenate(([True], left[:-1] != 0))] if len(left) else left


def in_rows(words: np.ndarray) -> pa.RecordBatch:
    """Numbered words, which end with a gap, in rows of about ``ROW_WORDS`` that end with gaps as well."""
    gaps = np.flatnonzero(words == 0)
    ends = gaps[np.searchsorted(gaps, np.arange(ROW_WORDS, len(words), ROW_WORDS))]
    offsets = np.unique(np.concatenate(([0], ends + 1, [len(words)]))).astype(np.int32) * 4
    column = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(words.astype(np.uint32))])
    return pa.RecordBatch.from_arrays([column], names=["words"])


def numbered_texts(texts: DataFrame, hashes: Broadcast) -> DataFrame:
    """``words``: the numbers of all texts' frequent words in order, with zeros for gaps. Every row ends with a gap."""

    class Numbers(dict):
        """The number of each word of a language, zero if the word is rare."""

        def __init__(self, lang: str):
            super().__init__({BREAK: 0})
            self.lang = lang

        def __missing__(self, word: bytes) -> int:
            if len(self) > HELD_WORDS:
                self.clear()
                self[BREAK] = 0
            h = np.uint64(word_hash(self.lang, word))
            place = int(hashes.value.searchsorted(h))
            self[word] = found = place + 1 if place < len(hashes.value) and hashes.value[place] == h else 0
            return found

    def coded(batches: Batches) -> Batches:
        known: dict[str, Numbers] = {}
        for batch in few_rows(batches):
            held, size = [], 0
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                found = text.lower().translate(TO_BREAKS).replace(BREAK, b" \xff ").split()
                if sum(map(len, known.values())) > HELD_WORDS:
                    known.clear()
                numbers = known.get(lang) or known.setdefault(lang, Numbers(lang))
                held += [np.fromiter(map(numbers.__getitem__, found), np.uint64, len(found)), np.zeros(1, np.uint64)]
                size += len(found)
                if size >= HELD_RUNS:
                    yield rows(held)
                    held, size = [], 0
            if held:
                yield rows(held)

    def rows(held: list[np.ndarray]) -> pa.RecordBatch:
        every = np.concatenate(held)
        return in_rows(stretches(every, every != 0, 1))

    return texts.mapInArrow(coded, "words binary")


def left_over(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """What longer frequent runs can lie in, in the form of :func:`numbered_texts`."""
    sent = texts.sparkSession.sparkContext.broadcast(sieve_of(runs))

    def cut(batches: Batches) -> Batches:
        for words in numbers_of(batches):
            run, word, whole = windows(words, length)
            yield in_rows(stretches(words, whole & passes(sent.value, joined(run, word)), length))

    return texts.mapInArrow(cut, "words binary")


def numbers_of(batches: Batches) -> Iterator[np.ndarray]:
    """The numbered words of some rows at a time."""
    for batch in few_rows(batches):
        yield np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint32).astype(np.uint64)


def summed(prefix: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Adds up the counts of equal entries; the result starts with their shares and is in order of share and prefix."""
    share = joined(prefix, word % np.uint64(PARTS)) >> np.uint64(64 - SHARE_BITS)
    order = np.lexsort((word, prefix, share))
    share, prefix, word, n = share[order], prefix[order], word[order], n[order]
    first = np.flatnonzero(np.concatenate(([True], (prefix[1:] != prefix[:-1]) | (word[1:] != word[:-1]))))
    return share[first], prefix[first], word[first], np.add.reduceat(n, first)


def packed(prefix: np.ndarray, word: np.ndarray, n: np.ndarray) -> bytes:
    """Entries of a share. Prefixes become differences; bytes of equal weight stand together, as most high ones are zero."""
    columns = np.stack([np.diff(prefix, prepend=np.uint64(0)), word, n])
    return pa.compress(columns.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def unpacked(row: bytes, size: int) -> np.ndarray:
    """The three columns of :func:`packed`, for ``size`` entries."""
    weights = np.frombuffer(pa.decompress(row, size * 24, "zstd", asbytes=True), np.uint8).reshape(3, 8, size)
    steps, word, n = np.ascontiguousarray(weights.transpose(0, 2, 1)).view(np.uint64)[..., 0]
    return np.stack([np.cumsum(steps, dtype=np.uint64), word, n])


def stripes(texts: DataFrame, length: int) -> DataFrame:
    """``share, size, entries``: what tasks count of the stripes for runs of ``length`` words, packed by share."""

    def counted(batches: Batches) -> Batches:
        held, size = [], 0

        def shares() -> pa.RecordBatch:
            prefix, word = (np.concatenate(a) for a in zip(*held))
            share, prefix, word, n = summed(prefix, word, np.ones(len(word), np.uint64))
            first = np.flatnonzero(np.concatenate(([True], share[1:] != share[:-1])))
            ends = np.append(first[1:], len(share))
            rows = [packed(prefix[i:j], word[i:j], n[i:j]) for i, j in zip(first, ends)]
            return pa.RecordBatch.from_arrays([pa.array(share[first].astype(np.int32)), pa.array((ends - first).astype(np.int32)),
                                               pa.array(rows, pa.binary())], names=["share", "size", "entries"])

        for words in numbers_of(batches):
            run, word, whole = windows(words, length)
            if whole.any():
                held.append((run[whole], word[whole]))
                size += len(held[-1][0])
            if size >= HELD_RUNS:
                yield shares()
                held, size = [], 0
        if held:
            yield shares()

    return texts.mapInArrow(counted, "share int, size int, entries binary")


def frequent_entries(texts: DataFrame, length: int, min_count: int) -> DataFrame:
    """``prefix, next, n, run``: the entries of merged stripes that reach ``min_count``, for runs of ``length`` words."""
    signed = lambda a: pa.array(np.ascontiguousarray(a).view(np.int64))

    def few_entries(batches: Batches) -> Iterator[np.ndarray]:
        """The entries of some rows at a time."""
        held, size = [], 0
        for batch in batches:
            for n, row in zip(batch.column(1).to_pylist(), batch.column(2)):
                held.append(unpacked(row.as_py(), n))
                size += n
                if size >= ENTRIES:
                    yield np.concatenate(held, axis=1)
                    held, size = [], 0
        if held:
            yield np.concatenate(held, axis=1)

    def added_up(batches: Batches) -> Batches:
        rest = np.zeros((3, 0), np.uint64)

        def frequent(prefix, word, n):
            often = n >= min_count
            prefix, word = prefix[often], word[often]
            return pa.RecordBatch.from_arrays([signed(prefix), signed(word), signed(n[often]), signed(joined(prefix, word))],
                                              names=["prefix", "next", "n", "run"])

        for entries in few_entries(batches):
            share, *columns = summed(*np.concatenate((rest, entries), axis=1))
            # The last share can go on in the next rows; they come in order of share.
            done = int(np.searchsorted(share, share[-1]))
            yield frequent(*(c[:done] for c in columns))
            rest = np.stack([c[done:] for c in columns])
        if rest.shape[1]:
            yield frequent(*rest)

    return (stripes(texts, length).repartition("share").sortWithinPartitions("share")
            .mapInArrow(added_up, "prefix bigint, next bigint, n bigint, run bigint"))


def frequent_phrases(texts: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """``lang, words, phrase, n`` for every run of up to ``max_words`` words that occurs ``min_count`` times or more."""
    words, hashes = numbered(saved(frequent_words(texts, min_count), "frequent-words"))
    found, left = [words], saved(numbered_texts(texts, hashes), "numbered-texts")
    for length in range(2, max_words + 1):
        shorter = found[-1].select("lang", F.col("phrase").alias("start"), F.col("run").alias("prefix"))
        last = words.select(F.col("phrase").alias("end"), F.col("run").alias("next"))
        found.append(saved(frequent_entries(left, length, min_count).join(shorter, "prefix").join(last, "next")
                           .select("lang", F.concat_ws(" ", "start", "end").alias("phrase"), "n", "run"), f"phrases-{length}"))
        if length < max_words:
            left = saved(left_over(left, found[-1], length), "stretches")
    return reduce(DataFrame.unionByName, [f.select("lang", F.lit(i).alias("words"), "phrase", "n") for i, f in enumerate(found, 1)])


def part(first: int | str, n: int | str):
    """``n`` words of ``phrase`` from the ``first`` on, which counts from 1."""
    return F.expr(f"array_join(slice(split(phrase, ' '), {first}, {n}), ' ')")


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, top: int = 2000, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    ``a`` counts the phrase, ``n`` all words of the language, ``l`` and ``r`` both sides of
    the phrase's weakest cut. The score is ``1000 * a * n / (l * r)``, rounded down: a thousand times how
    much more often the sides meet than they would by chance. A phrase that occurs only
    inside a longer one is left out. Equal scores rank by ``a``, then by phrase. A missing
    language is ``und``; null texts have no words. Rows that repeat count as often as they occur.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).cast("string").alias("text"))
    runs = frequent_phrases(texts, max_words, min_count)
    counts = runs.select("lang", "phrase", "n")
    candidates = runs.where("words > 1")

    # By one word longer on either side; a still longer phrase that is as frequent contains one of these.
    inner = F.explode(F.array(part(1, "words - 1"), part(2, "words - 1"))).alias("phrase")
    longer = candidates.where("words > 2").select("lang", inner, "n").groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    whole = candidates.join(longer, ["lang", "phrase"], "left").where("around is null or around < n")

    cuts = whole.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"), "words")
    sides = cuts.select("lang", "phrase", "a", "cut", part(1, "cut").alias("left"), part("cut + 1", "words - cut").alias("right"))
    side = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    scored = (sides.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
              .join(word_counts(texts), "lang")
              .withColumn("score", F.expr("(cast(1000 * cast(a as decimal(17,0)) as decimal(19,0)) * cast(n as decimal(19,0)))"
                                          " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase"))
    return (weakest.withColumn("rank", place).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l", "at.r", "n", "at.score"))


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, n``: all words of each language."""
    schema = pa.schema([("lang", pa.string()), ("n", pa.int64())])

    def counted(batches: Batches) -> Batches:
        n: Counter = Counter()
        for batch in few_rows(batches):
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                n[lang] += len(text.translate(TO_SPACES).split())
        yield record_batch(schema, list(n), list(n.values()))

    return texts.mapInArrow(counted, "lang string, n bigint").groupBy("lang").agg(F.sum("n").alias("n"))
