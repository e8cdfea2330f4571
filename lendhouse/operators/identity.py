"""Connected components of borrowers that share an e-mail address or a phone number.

Clients and the values they share form a bipartite graph. Each value links
its clients through one star (every client to the value), never through all
pairs of clients, so a value shared by millions of rows costs one edge per
row. Components are found by iterated minimum-label propagation with pointer
jumping; each round is two aggregations and a join, its labels are
checkpointed to cut the lineage, and the loop stops when no label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_labels(edges: DataFrame) -> DataFrame:
    """Smallest member id per connected component of a bipartite (node, token) graph.

    ``edges`` has columns ``node`` (bigint) and ``token`` (string). Returns
    ``node, label`` for every node that has an edge.
    """
    edges = edges.select("node", "token").distinct().checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        token_min = (edges.join(labels, "node").groupBy("token").agg(F.min("label").alias("tl")))
        hop = (edges.join(token_min, "token").groupBy("node").agg(F.min("tl").alias("tl")))
        step = labels.join(hop, "node", "left").select(
            "node", F.least("label", F.coalesce("tl", F.col("label"))).alias("label"))
        # Pointer jumping: adopt the label of your label, halving chains each round.
        jump = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"),
            F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        jump = jump.checkpoint()
        changed = jump.alias("n").join(labels.alias("o"), "node").where(F.col("n.label") != F.col("o.label")) \
            .limit(1).count()
        labels = jump
        if changed == 0:
            return labels


def identity_clusters(borrowers: DataFrame) -> DataFrame:
    """Clients linked transitively by a shared normalised e-mail or an identical phone.

    One row per client in a component of two or more clients, with the
    component's smallest client id and its size.
    """
    from lendhouse.functions.text import normalized_email

    emails = borrowers.select(F.col("clientid").alias("node"),
                              F.concat(F.lit("e:"), normalized_email(F.col("email"))).alias("token"))
    phones = borrowers.select(F.col("clientid").alias("node"), F.concat(F.lit("p:"), F.col("phone")).alias("token"))
    tokens = emails.unionByName(phones).where(F.col("token").isNotNull() & F.col("node").isNotNull())
    # Only values held by two or more clients can link anyone.
    shared = tokens.distinct().groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("token")
    edges = tokens.join(shared, "token")
    labels = component_labels(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("cluster_size"))
    return (labels.join(sizes, "label").where(F.col("cluster_size") >= 2)
            .select(F.col("node").alias("clientid"), F.col("label").alias("cluster_id"), "cluster_size"))
