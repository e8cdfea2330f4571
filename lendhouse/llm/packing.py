"""Batches of similar length for training, with the least possible padding.

The lengths of all sequences form one histogram, no longer than the context
length. Dynamic programming over it finds the bucket boundaries that minimise
padding for a given number of buckets. Sequences are numbered inside their
bucket, and each run that fits the token budget is one batch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendhouse.llm.texts import saved


def best_boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """At most ``buckets`` upper bounds that minimise the padding of sequences with these lengths.

    ``histogram`` maps lengths to counts. The last bound is the greatest length.
    """
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    counts = np.concatenate(([0], np.cumsum([histogram[n] for n in lengths.tolist()])))
    # Padding is each sequence's bound less its length; the lengths' sum is fixed, so only the bounds count.
    cost = np.where(counts > 0, np.iinfo(np.int64).max // 4, 0)
    choices = []
    for _ in range(min(buckets, len(lengths))):
        new, choice = cost.copy(), np.arange(len(counts))
        for end in range(1, len(counts)):
            totals = cost[:end] + (counts[end] - counts[:end]) * lengths[end - 1]
            best = int(np.argmin(totals))
            if totals[best] < new[end]:
                new[end], choice[end] = totals[best], best
        choices.append(choice)
        cost = new
    bounds, end = [], len(counts) - 1
    for choice in reversed(choices):
        if choice[end] != end:
            bounds.append(int(lengths[end - 1]))
            end = int(choice[end])
    return bounds[::-1]


def packed(lengths: DataFrame, context: int = 2048, buckets: int = 16, batch_tokens: int = 1 << 17,
           id_col: str = "doc_id", length_col: str = "n_tokens") -> DataFrame:
    """Places every token of every document in a batch.

    ``lengths`` has an id and a number of tokens. Documents longer than ``context``
    are cut into consecutive pieces. Returns one row per piece: ``id_col, piece``
    (from 0), ``first_token, n_tokens, bucket`` (the padded length), ``batch`` (from 0 in
    each bucket) and ``slot`` (the row in the batch). A batch holds
    ``batch_tokens // bucket`` rows, at least one; only the last batch of a bucket may be
    short. Documents of null, zero or negative length have nothing to place and get no row. Repeated
    ids are separate documents.
    """
    pieces = saved(
        lengths.select(F.col(id_col), F.col(length_col).cast("long").alias("total")).where("total > 0")
        .select(id_col, "total", F.explode(F.sequence(F.lit(0), F.expr(f"(total - 1) div {context}"))).alias("piece"))
        .select(id_col, "piece", (F.col("piece") * context).alias("first_token"),
                F.least(F.lit(context), F.col("total") - F.col("piece") * context).alias("n_tokens"),
                F.spark_partition_id().alias("part")), "pieces")
    histogram = {r["n_tokens"]: r["n"] for r in pieces.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n")).collect()}
    bounds = best_boundaries(histogram, buckets) or [context]
    bucket = F.element_at(F.filter(F.array(*[F.lit(b).cast("long") for b in bounds]), lambda b: b >= F.col("n_tokens")), 1)
    placed = pieces.withColumn("bucket", bucket)
    # Rows are numbered inside small cells first; the cells' sizes then give each cell's first number.
    cell = ["bucket", "part"]
    sizes = placed.groupBy(*cell).agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.select(*cell, (F.sum("size").over(Window.partitionBy("bucket").orderBy("part")) - F.col("size")).alias("before"))
    numbered = (placed.withColumn("n", F.row_number().over(Window.partitionBy(*cell).orderBy(F.col(id_col), "piece")) - 1)
                .join(offsets, cell))
    rows = F.greatest(F.lit(1).cast("long"), F.expr(f"{batch_tokens} div bucket"))
    number = F.col("n") + F.col("before")
    return numbered.select(id_col, "piece", "first_token", "n_tokens", "bucket", F.floor(number / rows).alias("batch"),
                           (number % rows).cast("int").alias("slot"))
