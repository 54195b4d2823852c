"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.tables import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) reaches, as (node, component).

    Every round links all larger neighbours of a node, and the node itself, to
    the smallest neighbour, then all smaller ones likewise.  Each round is
    written, and the number of rounds grows with the logarithm of the longest
    path.  Only edges are shuffled; no component meets in one task.
    """
    def stars(pairs: DataFrame, larger: bool) -> DataFrame:
        if larger:
            pairs = pairs.select("a", "b").union(pairs.select("b", "a"))
        least = pairs.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("node"), F.least("a", "m").alias("m"))
        moved = (pairs.join(least, pairs["a"] == least["node"]).where("b > a" if larger else "b != m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        if not larger:
            moved = moved.union(least.where("node != m").select("node", "m"))
        return moved.where("a != b").distinct()

    links = work.keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a != b").distinct(), "links")
    before = None
    while True:
        links = work.keep(stars(stars(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    smallest = links.select("b", "b").distinct()
    return links.groupBy("a").agg(F.min("b")).union(smallest).toDF("node", "component")
