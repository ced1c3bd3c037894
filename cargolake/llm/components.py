"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolake.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of the edges (a, b) that isn't its component's smallest: (node, root).

    Each round hangs the neighbours of every node on the smallest of them.  The
    number of rounds grows with the logarithm of the longest chain.  Nodes are
    handled by joins and group-bys, so a node with very many neighbours is split
    like any other skewed key.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hung = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        nearest = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = written(
            hung.join(nearest, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .filter("a != b")
            .distinct(),
            "components",
        )
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
