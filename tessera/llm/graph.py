"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpointed


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; nodes share a root when a path joins them.

    Every round sends each node to its smallest neighbour and rewrites the links between
    the nodes that remain, so the graph shrinks until no link is left.  A hub's links are
    reduced to one row by a partial aggregate and never meet in one list.  Each round is
    checkpointed: a lost executor repeats one round, not all.
    """
    links = links.where("a != b").distinct().transform(checkpointed)
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("next"))
        to = to.transform(checkpointed)
        a, b = (to.select(F.col("node").alias(c), F.col("next").alias(f"next_{c}")) for c in "ab")
        links = (
            links.join(a, "a").join(b, "b").where("next_a != next_b")
            .select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b"))
            .distinct().transform(checkpointed)
        )
        roots = (
            roots.join(to.withColumnRenamed("node", "root"), "root", "left")
            .select("node", F.coalesce("next", "root").alias("root")).transform(checkpointed)
        )
    return roots
