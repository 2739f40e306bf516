"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menucast.session import cut_lineage


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b): root is the component's smallest node.

    Each round ties the neighbours of every node to the smallest of them, until
    only stars are left; the number of rounds grows with the logarithm of the
    longest chain. Minima are aggregated before the shuffle and stored, so both
    sides of the joins are exchanged and adaptive execution can split a node
    with very many links. An empty link table gives an empty result.
    """
    ends = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = cut_lineage(ends.distinct(), "links")
    before, now = None, _state(edges)
    while now != before and now[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = cut_lineage(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low")), "links")
        large = cut_lineage(
            both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct(), "links")
        low = cut_lineage(large.groupBy("u").agg(F.min("v").alias("low")), "links")
        moved = large.join(low, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = cut_lineage(low.select("u", F.col("low").alias("v")).unionByName(moved).distinct(), "links")
        before, now = now, _state(edges)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
