"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheaf.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every bigint node in the columns ``a`` and ``b`` of ``links``.

    The component is named by its smallest node. Alternates large-star and small-star
    steps until nothing changes: each step hangs a node's neighbours on its smallest
    neighbour, by a pre-aggregated minimum and a join, so a hub's links are never gathered
    in one place. Each round's links are written to the shared checkpoint folder. Null
    ends and links of a node with itself are ignored.
    """
    checkpoint_root(links.sparkSession)
    tree = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up"))
    tree = tree.where("a is not null and b is not null and a <> b").distinct().checkpoint()
    state = _state(tree)
    while True:
        both = tree.unionByName(tree.select(F.col("up").alias("node"), F.col("node").alias("up")))
        low = both.groupBy("node").agg(F.min("up").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(low, "node").where("up > node").select(F.col("up").alias("node"), F.col("low").alias("up"))
        large = large.distinct()
        low = large.groupBy("node").agg(F.min("up").alias("low"))
        small = large.join(low, "node").where("up > low").select(F.col("up").alias("node"), F.col("low").alias("up"))
        tree = small.unionByName(low.withColumnRenamed("low", "up")).distinct().checkpoint()
        before, state = state, _state(tree)
        if state == before:
            break
    roots = tree.select(F.col("up").alias("node"), F.col("up").alias("component")).distinct()
    return tree.select("node", F.col("up").alias("component")).unionByName(roots)


def _state(tree: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "up"))).first())
