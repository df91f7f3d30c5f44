"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    around = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = around.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("root"))
    return around.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _to_root(links: DataFrame) -> DataFrame:
    """Link every node, and its smaller neighbours, to the smallest of these."""
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(smallest, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return smallest.select("a", F.col("root").alias("b")).unionAll(moved).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; a root is the smallest node of its component.

    ``links`` has two columns of one type.  Links of a node to itself are
    ignored.  Each round contracts the graph and is written to the shared
    checkpoint folder; the number of rounds grows with the logarithm of the
    longest chain, not with the size of a component.
    """
    first, second = links.columns
    links = (
        links.where(F.col(first) != F.col(second))
        .select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = _to_root(_to_smallest(links)).checkpoint()
