"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorlens.session import cut_lineage


def _towards_smallest(links: DataFrame, smaller_side: bool) -> DataFrame:
    """Replace each node's links by links to its smallest neighbour.

    One call moves the larger neighbours of every node, the other the smaller
    ones and the node itself; alternating them keeps the components as they are
    and flattens them to stars in a number of steps that grows with the
    logarithm of the graph.
    """
    if smaller_side:
        around = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    else:
        around = links.select(F.col("a").alias("node"), F.col("b").alias("other")).unionAll(
            links.select(F.col("b").alias("node"), F.col("a").alias("other"))
        )
    smallest = around.groupBy("node").agg(F.min("other").alias("smallest"))
    smallest = smallest.withColumn("smallest", F.least("node", "smallest"))
    moved = around.join(smallest, "node")
    if smaller_side:
        moved = moved.select(F.col("other").alias("a"), F.col("smallest").alias("b")).unionAll(
            smallest.select(F.col("node").alias("a"), F.col("smallest").alias("b"))
        )
    else:
        moved = moved.where(F.col("other") > F.col("node")).select(F.col("other").alias("a"), F.col("smallest").alias("b"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every
    node of ``links`` (long columns ``a`` and ``b``) other than the roots.

    Links of a node to itself and repeated links change nothing.
    """
    links = cut_lineage(links.where("a <> b").distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
        links = cut_lineage(_towards_smallest(_towards_smallest(links, False), True))
