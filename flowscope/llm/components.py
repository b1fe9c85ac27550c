"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.sources.stage import Workspace


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label each node of ``edges`` (``a``, ``b``) with the smallest node it is connected to.

    Each round links every node's larger neighbours, and then its smaller
    ones, to its smallest neighbour, until all edges point at the smallest
    node of their component.  Edges never leave the executors; each round
    writes them, so a lost executor costs one round.  Returns ``node`` and
    ``component``; nodes that only have an edge to themselves are left out.
    """
    workspace = Workspace(edges.sparkSession)

    def relink(pairs: DataFrame, larger: bool) -> DataFrame:
        """Move each edge (node, other) to the smallest neighbour of ``node``."""
        least = pairs.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("least"))
        joined = pairs.join(least, "node")
        moved = joined.where(F.col("other") > F.col("node")) if larger else joined.unionAll(
            joined.select("node", F.col("node").alias("other"), "least").distinct())
        return moved.select(F.col("other").alias("node"), F.col("least").alias("other")).where("node != other").distinct()

    now = workspace.stage(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                          .where("node != other").distinct(), "edges")
    state = None
    for turn in range(max_rounds):
        both = now.unionAll(now.select(F.col("other").alias("node"), F.col("node").alias("other")))
        now = workspace.stage(relink(relink(both, True), False), f"round{turn}")
        before, state = state, now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select("node", F.col("other").alias("component")).unionAll(
                now.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")
