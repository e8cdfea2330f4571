"""Near-duplicate documents by SimHash fingerprints and ball hashing.

A fingerprint is the bitwise majority of the XXH64 hashes of a text's word
shingles. Two fingerprints within ``max_bits`` differing bits have a midpoint
that lies within half that distance of both, so every fingerprint emits all
variants within half the radius and only fingerprints that meet on a variant
are compared. No bit blocks, bands or candidate caps are involved: no link is
lost.

Exact copies share one fingerprint and are folded before anything is
emitted, so a text copied a million times costs one set of variants.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.llm.components import connected_components
from lendhouse.llm.texts import Batches, record_batch, saved, spaced_words, utf8

SEED = 42
#: Row v holds the eight bits of the byte value v, highest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
BYTE_PLACES = np.arange(8, dtype=np.intp) * 256


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit fingerprint of one text; a text without words has fingerprint 0.

    A text with fewer words than a shingle is one shingle. A bit is set when it
    is set in more than half of the shingle hashes, repeated shingles included.
    """
    words = spaced_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), ends[k - 1:].tolist())])
    table = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    counts = np.bincount((table + BYTE_PLACES).ravel(), minlength=2048).reshape(8, 256)
    return int.from_bytes(np.packbits((counts @ BITS).ravel() * 2 > len(table)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, fp)`` for every row; ``fp`` is the fingerprint as a signed 64-bit integer. Null text has no words."""
    source = docs.select(F.col(id_col), F.col(text_col).cast("string"))
    schema = pa.schema([("fp", pa.int64())])

    def hashed(batches: Batches) -> Batches:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in utf8(batch.column(1))], np.uint64)
            out = record_batch(schema, pa.array(prints.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), out.column(0)], names=[id_col, "fp"])

    id_type = source.schema[0].dataType.simpleString()
    return source.mapInArrow(hashed, f"`{id_col}` {id_type}, fp bigint")


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect exactly the fingerprints reachable in steps of ``max_bits`` or fewer bits.

    For an odd distance one side of a pair is nearer the midpoint than the
    other. On each variant, every member is linked to the smallest *near* one:
    near members lie within the rounded-down half, so all their distances hold,
    and two far members are never linked by this variant alone. A variant
    therefore yields fewer links than it has members, never all pairs.
    """
    near, far = max_bits // 2, max_bits - max_bits // 2
    masks = [(sum(1 << b for b in bits), size <= near) for size in range(far + 1) for bits in combinations(range(64), size)]
    signed = [(m - (1 << 64) if m >> 63 else m, is_near) for m, is_near in masks]
    spark = distinct.sparkSession
    if len(signed) <= 4096:
        ball = F.array(*[F.struct(F.lit(m).cast("long").alias("mask"), F.lit(n).alias("near")) for m, n in signed])
        variants = distinct.select("fp", F.explode(ball).alias("v")).select("fp", "v.mask", "v.near")
    else:
        variants = distinct.crossJoin(F.broadcast(spark.createDataFrame(signed, "mask long, near boolean")))
    meeting = Window.partitionBy("variant")
    return (variants.select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"), "near")
            .withColumn("hub", F.min(F.when(F.col("near"), F.col("fp"))).over(meeting))
            .where("hub <> fp").select(F.col("fp").alias("a"), F.col("hub").alias("b")).distinct()
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Every row's fingerprint and group: ``id_col, fingerprint, component_id``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the smallest
    id in the group of rows linked, directly or through others, by fingerprints
    that differ in at most ``max_bits`` bits. Null and empty texts share
    fingerprint zero. A null id gets a group like any other row but never names
    one. Repeated rows are returned as often as they occur.
    """
    prints = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = saved(prints.groupBy("fp").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    roots = connected_components(fingerprint_links(distinct.select("fp"), max_bits))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
              .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(id_col, F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                                           "component_id")
