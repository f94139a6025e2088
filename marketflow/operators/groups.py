"""Connected groups of a graph whose links stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.session import checkpoint_root


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, label) of every node of ``links`` (a, b): ``label`` is the smallest node that it can reach.

    Nodes of any type that can be ordered. Each turn links every node's larger neighbours to its smallest one, then its
    smaller neighbours likewise, which halves long chains. The links of each turn are kept in the shared checkpoint
    folder, so a lost executor repeats one turn at most. Links with a null end and links from a node to itself are ignored.
    """
    checkpoint_root(links.sparkSession)

    def lowest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("low"))

    def kept(edges: DataFrame) -> DataFrame:
        return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    pairs = kept(links.where("a is not null and b is not null")).checkpoint()
    before = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        near = lowest(both).select("a", F.least("a", "low").alias("low"))
        pairs = kept(both.where("b > a").join(near, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        near = lowest(pairs)
        pairs = kept(pairs.join(near, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(near)).checkpoint()
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("label")).union(pairs.select("b", "b").distinct())
        before = state
