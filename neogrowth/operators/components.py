"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neogrowth.session import shared_folder


def _hang_larger(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the smallest node it knows."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _hang_smaller(links: DataFrame) -> DataFrame:
    """Every node hands its smaller neighbours, and itself, to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    handed = down.join(least, "a").filter("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return handed.union(least.select("a", "m")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links (a, b)`` other than the roots themselves.

    Nodes are numbers or texts, and the root is the smallest node of the component.  Every pass keeps the
    components and flattens them, so a few passes give stars; the loop ends when a pass changes nothing.  Links
    are grouped with partial aggregation and joined, never gathered per node, so a node with
    very many neighbours does not sit in one task.  Links of a node to itself are ignored.  Each pass
    is kept in the shared checkpoint folder.
    """
    shared_folder(links.sparkSession)
    links = links.select("a", "b").filter("a <> b").checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        links = _hang_smaller(_hang_larger(links)).checkpoint()
