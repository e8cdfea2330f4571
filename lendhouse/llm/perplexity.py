"""Cross-entropy difference between a target and a background language model.

Both are word-pair models with one vocabulary, one smoothing and counts from
the whole corpus: the target model from documents marked as good, the
background from all. A document's score is its loss per word under the target
less that under the background, so low scores read like the target.

No document is scored by a model that has read it: the corpus is split in two
halves by the hash of the text, so that copies stay together, and each half is scored with the counts of the other.

Texts are dealt to chunks of bounded size. A chunk asks once for each distinct
word and pair it holds, however often it has them; questions meet by the hash of
what they ask for, are added up there, and the totals return to the chunk. So a
pair that every document has costs one question a chunk, and the vocabulary
grows with the corpus without ever being held in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendhouse.llm.texts import alnum_words, saved, utf8

#: Words seen less often than this in the whole corpus share one symbol.
MIN_COUNT = 3
#: The share of the pair's own frequency in a probability; the rest is that of the word alone.
MIX = 0.7
#: Stands before the first word, among the 64-bit hashes of words.
START = 0
#: Bits of a hash that tell the keys of a bucket apart. A bucket has a few million keys however large the corpus is.
KEY_BITS = 39
#: Mean size of the texts of a chunk.
CHUNK_BYTES = 8 << 20


def half(text_col: str) -> Column:
    """The half of the corpus that a text belongs to."""
    return F.pmod(F.xxhash64(F.col(text_col).cast("string")), F.lit(2)).cast("int").alias("half")


def packed(numbers: np.ndarray) -> bytes:
    """All first bytes of the numbers, then all second ones and so on: small numbers leave long runs of zeros, which compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


class WordNumbers(dict):
    """Numbers words in order of appearance; ``hashes`` has the 64-bit hash of each. Number 0 stands before the first word."""

    def __init__(self):
        super().__init__()
        self.hashes = [START]

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.hashes)
        self.hashes.append(xxhash.xxh64_intdigest(word))
        return number

    def pairs(self, text: bytes) -> np.ndarray:
        """Each word of a text with the one before it, as one number."""
        ids = np.array([0, *map(self.__getitem__, alnum_words(text))], np.int64)
        return ids[:-1] << 32 | ids[1:]


class Chunk:
    """The distinct words and word pairs of some texts.

    ``keys`` has even numbers for words and odd ones for pairs, which differ within a bucket. ``order``
    sorts them by bucket and key, whatever the order of the texts; ``slices`` has each bucket's part of it.
    """

    def __init__(self, texts: pa.ChunkedArray, n_buckets: int):
        words = WordNumbers()
        pairs = [words.pairs(text) for text in utf8(texts.combine_chunks())]
        self.lengths = np.array([len(p) for p in pairs], np.int64)
        distinct, self.places = np.unique(np.concatenate(pairs), return_inverse=True)
        self.first, self.second = distinct >> 32, distinct & 0xFFFFFFFF
        hashes = np.array(words.hashes, np.uint64)
        self.n_words = len(hashes)
        both = hashes[self.first] * np.uint64(0x9E3779B97F4A7C15) + hashes[self.second]
        rest, buckets = np.divmod(np.concatenate([hashes, both]), np.uint64(n_buckets))
        self.keys = (rest & np.uint64((1 << KEY_BITS) - 1)) << np.uint64(1)
        self.keys[self.n_words:] |= np.uint64(1)
        self.order = np.lexsort((self.keys, buckets))
        found, starts = np.unique(buckets[self.order], return_index=True)
        self.slices = {int(b): slice(s, e) for b, s, e in zip(found, starts, [*starts[1:], len(self.keys)])}

    def counts(self, weights: np.ndarray) -> np.ndarray:
        """How often each key occurs, with a weight for each text."""
        pairs = np.bincount(self.places, np.repeat(weights, self.lengths), len(self.first))
        words = np.bincount(self.second, pairs, self.n_words)
        words[0] = weights[self.lengths > 0].sum()
        return np.concatenate([words, pairs]).astype(np.int32)


def questions(texts: DataFrame, target: DataFrame, n_buckets: int) -> DataFrame:
    """``chunk, bucket, keys, target, every``: each chunk's keys and their counts in its target rows and all its rows.

    ``target`` has ``target_chunk, target_row`` of the target's rows. Keys are stored as differences to the one before.
    """
    def asked(table: pa.Table, chosen: pa.Table) -> pa.Table:
        chunk = Chunk(table["text"], n_buckets)
        good = np.isin(table["row"].to_numpy(), chosen["target_row"].to_numpy()).astype(float)
        columns = [a[chunk.order] for a in (chunk.keys, chunk.counts(good), chunk.counts(np.ones(len(good))))]
        for s in chunk.slices.values():
            columns[0][s] = np.diff(columns[0][s], prepend=np.uint64(0))
        return pa.table({"chunk": pa.array([table["chunk"][0].as_py()] * len(chunk.slices), pa.int64()),
                         "bucket": pa.array(list(chunk.slices), pa.int64()),
                         **{name: pa.array([packed(a[s]) for s in chunk.slices.values()], pa.binary())
                            for name, a in zip(("keys", "target", "every"), columns)}})

    return texts.groupBy("chunk").cogroup(target.groupBy("target_chunk")).applyInArrow(asked, "chunk bigint, bucket bigint, keys binary, target binary, every binary")


def answers(asked: DataFrame, min_count: int) -> DataFrame:
    """``chunk, bucket, counts, sums``: for each question, the counts in the half that the chunk is not in.

    Counts of rare words are -1. One more row of each bucket, without a chunk, has in ``sums``
    the number of its known words, the counts of all its words and those of the rare ones.
    """
    def added(table: pa.Table) -> pa.Table:
        read = lambda name, kind: [unpacked(data, kind) for data in table[name].to_pylist()]
        parts = read("keys", np.uint64)
        ends, keys = np.cumsum([len(k) for k in parts]), np.concatenate([np.cumsum(k, dtype=np.uint64) for k in parts])
        counts = [np.concatenate(read(name, np.int32)) for name in ("target", "every")]
        part = np.repeat(table["chunk"].to_numpy() & 1, np.diff(ends, prepend=0))
        distinct, places = np.unique(keys, return_inverse=True)
        totals = np.array([[np.bincount(places, c * (part == h), len(distinct)) for c in counts] for h in (0, 1)])
        is_word = distinct & np.uint64(1) == 0
        rare = is_word & (totals[:, 1].sum(0) < min_count)
        if table["bucket"][0].as_py() == START:
            is_word &= distinct != START
        sums = [float((is_word & ~rare).sum()), *totals[..., is_word].sum(-1).ravel(), *totals[..., is_word & rare].sum(-1).ravel()]
        found = np.where(rare, -1, totals).astype(np.float32)[1 - part, :, places]
        n = table.num_rows
        return pa.table({"chunk": pa.array([*table["chunk"].to_pylist(), None], pa.int64()),
                         "bucket": pa.array([table["bucket"][0].as_py()] * (n + 1), pa.int64()),
                         "counts": pa.array([*[packed(f.ravel()) for f in np.split(found, ends[:-1])], None], pa.binary()),
                         "sums": pa.array([None] * n + [sums], pa.list_(pa.float64()))})

    return asked.groupBy("bucket").applyInArrow(added, "chunk bigint, bucket bigint, counts binary, sums array<double>")


def scored(docs: DataFrame, target: DataFrame, min_count: int = MIN_COUNT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, target_loss, background_loss, score`` for every row.

    ``target`` has the ids of the target's rows; others in it are ignored. Losses are in nats
    per word; ``score`` is the first less the second. Texts without words have no
    losses and no score (null). A pair with a rare word is judged by its second word alone.
    """
    # Rows are dealt by a number of their own, written out first as it could differ when worked out again.
    source = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), half(text_col),
                               F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")), "numbered-texts")
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_chunks = 1 + size // CHUNK_BYTES
    texts = source.withColumn("chunk", F.pmod(F.xxhash64("row"), F.lit(n_chunks)) * 2 + F.col("half"))
    # Only ids and row numbers meet the target's ids; the texts stay where they are.
    chosen = (texts.select("id", F.col("chunk").alias("target_chunk"), F.col("row").alias("target_row"))
              .join(target.select(F.col(id_col).alias("id")), "id", "left_semi"))
    answered = saved(answers(questions(texts.select("chunk", "row", "text"), chosen, n_chunks), min_count), "pair-counts")
    sums = answered.where("chunk IS NULL").agg(*[F.sum(F.col("sums")[i]) for i in range(9)]).first()
    known, totals, rare_totals = sums[0] or 0, np.reshape(sums[1:5], (2, 2)), np.reshape(sums[5:], (2, 2))

    def judged(table: pa.Table, replies: pa.Table) -> pa.Table:
        chunk, other = Chunk(table["text"], n_chunks), 1 - (table["chunk"][0].as_py() & 1)
        counts = np.zeros((len(chunk.keys), 2))
        for bucket, found in zip(replies["bucket"].to_pylist(), replies["counts"].to_pylist()):
            counts[chunk.order[chunk.slices[bucket]]] = unpacked(found, np.float32).reshape(-1, 2)
        n, row = chunk.lengths, np.repeat(np.arange(len(chunk.lengths)), chunk.lengths)
        losses = []
        for m in (0, 1):
            words, pairs = np.split(counts[:, m], [chunk.n_words])
            alone = (np.where(words < 0, rare_totals[other, m], words) + 1) / (totals[other, m] + known + 1)
            chance = MIX * pairs / np.maximum(words[chunk.first], 1) + (1 - MIX) * alone[chunk.second]
            rare = (words[chunk.first] < 0) | (words[chunk.second] < 0)
            loss = -np.log(np.where(rare, alone[chunk.second], chance))
            losses.append(np.bincount(row, loss[chunk.places], len(n)) / np.maximum(n, 1))
        return pa.table({id_col: table["id"], "n_words": n, **{
            name: pa.array(values, mask=n == 0) for name, values in
            (("target_loss", losses[0]), ("background_loss", losses[1]), ("score", losses[0] - losses[1]))}})

    return (texts.select("chunk", "id", "text").groupBy("chunk").cogroup(answered.where("chunk IS NOT NULL").select("chunk", "bucket", "counts").groupBy("chunk"))
            .applyInArrow(judged, f"`{id_col}` {source.schema['id'].dataType.simpleString()}, n_words bigint, "
                                  "target_loss double, background_loss double, score double"))
