"""Connected components of a link table by hooking and path compression."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionbars.sources.store import cut_lineage


def _hook(links: DataFrame) -> DataFrame:
    """Point every node's larger neighbours at the smallest node around it."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct())


def _compress(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of these neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    passed_on = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return passed_on.unionByName(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it reaches.

    links: two integral columns `a` and `b`; loops, repeats and nulls are ignored. Returns
    (node, component) for each node that isn't the smallest of its component. The links stay
    distributed as a forest that both steps flatten until nothing changes, in a number of
    rounds that grows with the logarithm of the longest path. Each round is written to the checkpoint folder.
    """
    links = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().transform(cut_lineage))
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = _compress(_hook(links)).transform(cut_lineage)
