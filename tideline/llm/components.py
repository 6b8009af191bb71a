"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.common import materialize


def _unsettled(links: DataFrame) -> DataFrame:
    """Nodes that keep ``links`` from being stars: linked to several smaller nodes, or to smaller and larger ones."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up")).unionByName(links.select(F.col("b").alias("id"), F.lit(0).alias("up")))
    return ends.groupBy("id").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > 1 or ups = 1 and least = 0")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every node in ``links`` (``a, b``, long); the component is its smallest node.

    Alternates two steps until only stars are left: each node links its larger neighbours, then its
    smaller ones, to its smallest neighbour. Links are rewritten, never added up, and a node with very many
    neighbours is reduced to its smallest before rows meet. These go through a table, so that Spark can split the join
    at such a node. No links, no rows.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, "links")
    while not _unsettled(links).isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")), "smallest")
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        large = materialize(large, "links")
        least = materialize(large.groupBy("a").agg(F.min("b").alias("root")), "smallest")
        small = large.join(least, "a").select("a", "b", "root")
        small = small.select("a", F.col("root").alias("b")).unionByName(small.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b")))
        links = materialize(small.distinct(), "links")
    roots = links.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
