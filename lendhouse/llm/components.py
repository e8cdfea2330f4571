"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendhouse.llm.texts import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the component's smallest node.

    Each round every node takes the smallest label among its neighbours and then
    the label of that label, which shortens long chains by half or more. The
    loop ends when no label changes. Labels are written out every round, so
    the plan stays short; nothing but one count reaches the driver.
    """
    ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = saved(links.where("a <> b").select(F.explode(ways).alias("way")).select("way.a", "way.b").distinct(), "links")
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                   .select("node", F.least("node", "b").alias("root")), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "root"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        stepped = labels.join(near, "node").select("node", F.least("root", "near").alias("step"), "root")
        roots = labels.select(F.col("node").alias("step"), F.col("root").alias("jump"))
        moved = saved(stepped.join(roots, "step").select("node", F.least("step", "jump").alias("root"),
                                                         (F.least("step", "jump") < F.col("root")).alias("moved")),
                      "labels")
        labels = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return labels
