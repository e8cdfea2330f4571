"""Importance resampling: draws the documents that look most like a target collection.

Every run of one or two words falls into one of a fixed number of buckets. A
bucket gains what its share in the target exceeds its share in the corpus by,
and a document weighs the mean gain of its runs. Noise that depends only on the
seed and the document's id turns the largest weights into a random draw without
replacement in which heavier documents are likelier.

The draw sorts nothing as a whole: counts over the written scores close in on the
lowest drawn score, then on the last drawn id among equal scores, and only the
drawn rows are put in order.
"""

from __future__ import annotations

import hashlib
import math
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.llm.texts import Batches, alnum_words, record_batch, saved, utf8

BUCKETS = 10_000
#: Scores and gains are whole thousandths.
SCALE = 1000
LAST_ID = (1 << 63) - 1
#: Parts that one counting job splits an interval into.
STEPS = 16


def feature_buckets(text: bytes) -> np.ndarray:
    """The bucket of every run of one or two words of a text, repeats included."""
    words = alnum_words(text)
    runs = [*words, *map(b" ".join, zip(words, words[1:]))]
    return np.fromiter(map(crc32, runs), np.int64, len(runs)) % BUCKETS


def bucket_counts(texts: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many runs of all texts fall into each bucket. Tasks add up their own; one number a bucket is collected."""
    schema = pa.schema([("bucket", pa.int32()), ("n", pa.int64())])

    def counted(batches: Batches) -> Batches:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                total += np.bincount(feature_buckets(text), minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield record_batch(schema, held, total[held])

    found = np.zeros(BUCKETS, np.int64)
    rows = (texts.select(F.col(text_col).cast("string")).mapInArrow(counted, "bucket int, n bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n")))
    for bucket, n in rows.collect():
        found[bucket] = n
    return found


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in target and corpus, in thousandths, rounded down."""
    every, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(SCALE * math.log((t + 1) * every / ((s + 1) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def noise(seed: int, doc_id: str) -> int:
    """A Gumbel draw in thousandths that depends on the seed and the id alone."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-SCALE * math.log(-math.log((h + 0.5) / (1 << 32))))


def weights(docs: DataFrame, gains: np.ndarray, seed: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_words, n_features, weight, score`` for every row; a text without words weighs 0."""
    source = docs.select(F.col(id_col), F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col).cast("string"))
    schema = pa.schema([(c, pa.int64()) for c in ("n_words", "n_features", "weight", "score")])

    def weighed(batches: Batches) -> Batches:
        for batch in batches:
            runs = [(len(b), int(gains[b].sum())) for b in map(feature_buckets, utf8(batch.column(2)))]
            weight = [total // n if n else 0 for n, total in runs]
            score = [w + noise(seed, i) for w, i in zip(weight, batch.column(1).to_pylist(), strict=True)]
            out = record_batch(schema, [(n + 1) // 2 for n, _ in runs], [n for n, _ in runs], weight, score)
            yield pa.RecordBatch.from_arrays([batch.column(0), *out.columns], names=[id_col, *schema.names])

    id_type = source.schema[0].dataType.simpleString()
    return source.mapInArrow(weighed, f"`{id_col}` {id_type}, n_words bigint, n_features bigint, weight bigint, score bigint")


def least(rows: DataFrame, measure: Column, wanted: int) -> int:
    """The smallest whole number ``x`` such that ``wanted`` or more rows have ``measure <= x``, by bisection.

    Each step is one job of exact counts over ``rows``, which should be a written table.
    It halves the interval four times, as counts for all the middles that could come up cost one pass.
    """
    low, high = rows.agg(F.min(measure), F.max(measure)).first()
    while low < high:
        middles = sorted({low + (high - low) * i // STEPS for i in range(STEPS)})
        counts = rows.agg(*[F.count_if(measure <= m) for m in middles]).first()
        enough = [m for m, n in zip(middles, counts, strict=True) if n >= wanted]
        low = max([low, *(m + 1 for m in middles if m not in enough)])
        high = min([high, *enough])
    return low


def in_order(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Adds ``rank`` from 1. Rows are dealt by ranges of ``order``; only the ranges' sizes are collected."""
    ranged = saved(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "drawn-documents")
    sizes = dict(ranged.groupBy("range").count().collect())
    before = [(r, sum(n for other, n in sizes.items() if other < r)) for r in sizes]
    offsets = F.broadcast(rows.sparkSession.createDataFrame(before, "range int, before long"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranged.join(offsets, "range").withColumn("rank", F.col("before") + place).drop("range", "before")


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_features, weight, score, rank`` for every row of ``docs``.

    Of the rows with ``min_words`` or more words, ``percent`` in a hundred (rounded
    down) are drawn: those with the highest scores, equal scores in ascending order of
    id. ``rank`` is their place from 1, null for all others. Ids are whole numbers; a
    missing id comes last. Null texts have no words. Rows that repeat an id are drawn
    one by one. An empty target or corpus draws by noise alone.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    rows = saved(weights(docs, gains, seed, id_col, text_col), "document-scores")
    fit = F.col("n_words") >= min_words
    wanted = percent * rows.where(fit).count() // 100
    columns = [id_col, "n_features", "weight", "score"]
    if not wanted:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID))
    cut = -least(rows.where(fit), -F.col("score"), wanted)
    tied = rows.where(fit & (F.col("score") == cut))
    open_places = wanted - rows.where(fit & (F.col("score") > cut)).count()
    last_id = least(tied, key, open_places)
    drawn = fit & ((F.col("score") > cut) | ((F.col("score") == cut) & (key <= last_id)))
    ranked = in_order(rows.where(drawn), [F.col("score").desc(), key])
    # An id that is repeated at the cut can fill more places than are open.
    places = ranked.select(*columns, F.when(F.col("rank") <= wanted, F.col("rank")).cast("long").alias("rank"))
    return places.unionByName(rows.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
