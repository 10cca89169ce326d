"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.llm.stored import stored_in
from tripframe.session import remove_own_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges`` (a, b: longs) with the smallest node it can reach.

    Alternating stars: every node's larger neighbours, then its smaller ones, are tied to its
    smallest neighbour until only stars remain, which takes a number of passes that grows
    with the logarithm of the nodes. Returns node and component; nodes without an edge to
    another are absent. Each pass is stored, so a lost executor costs one pass at most, and the
    pass before it is removed.
    """
    greater, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links, folder = stored_in(edges.filter("a <> b").select(greater, smaller).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("x"))
        links, new_folder = stored_in(small.select("x.a", F.col("x.low").alias("b")).filter("a <> b").distinct(), "links")
        remove_own_folder(edges.sparkSession, folder)
        folder = new_folder
