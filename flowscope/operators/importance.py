"""Standing of accounts in the whole peer network."""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.functions.joins import spread
from flowscope.sources.stage import Workspace


def account_importance(edges: DataFrame, workspace: Workspace, damping: float = 0.85, tolerance: float = 2e-7,
                       steps: int = 8) -> DataFrame:
    """PageRank of the accounts at either end of ``edges`` (``from_account``, ``to_account``), repeated edges counted.

    The score of accounts that send nothing is shared by all.  That only
    scales the solution, so the system to solve is x = 1 + M x, where M hands
    ``damping`` times a sender's score on along its edges, and the scores are x
    divided by its sum.

    Each round applies M ``steps`` times to what is still missing from that
    equation, and adds the combination of the results that leaves least
    missing.  One aggregation gives their inner products, so the driver solves
    a system of that small size.  All entries of the inverse of 1 - M are
    positive, hence no score is off by more than the largest part still
    missing, relative to its size; the rounds end when that is below
    ``tolerance``.  The links stay partitioned by sender all the while.

    Returns ``account``, ``score``, and ``sent`` and ``received``, its numbers
    of edges.  Edges without a sender or receiver are left out.
    """
    pairs = workspace.stage(
        edges.where("from_account is not null and to_account is not null")
        .groupBy("from_account", "to_account").agg(F.count(F.lit(1)).alias("edges")), "pairs")
    ends = pairs.select(F.explode(F.array(
        F.struct(F.col("from_account").alias("account"), F.col("edges").alias("sent"), F.lit(0).alias("received")),
        F.struct(F.col("to_account").alias("account"), F.lit(0).alias("sent"), F.col("edges").alias("received"))))
        .alias("end")).select("end.*")
    accounts = workspace.stage(ends.groupBy("account").agg(
        F.sum("sent").alias("sent"), F.sum("received").alias("received")), "accounts")
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = (pairs.join(spread(accounts), F.col("from_account") == F.col("account"))
             .select("account", "to_account", (damping * F.col("edges") / F.col("sent")).alias("share"))
             .repartition(partitions, "account").persist(StorageLevel.MEMORY_AND_DISK))
    state = accounts.select("account", F.lit(0.0).alias("x"), F.lit(1.0).alias("missing"))
    try:
        left, turn = float("inf") if accounts.head(1) else 0.0, 0
        while left > tolerance:
            state = workspace.stage(_round(state, links, workspace, steps, turn), f"state{turn}")
            left, turn = state.agg(F.max(F.abs("missing"))).first()[0], turn + 1
    finally:
        links.unpersist()
    total = state.agg(F.sum("x")).first()[0]
    return accounts.join(spread(state), "account").select("account", (F.col("x") / F.lit(total)).alias("score"), "sent", "received")


def _round(state: DataFrame, links: DataFrame, workspace: Workspace, steps: int, turn: int) -> DataFrame:
    """Add to ``x`` the best combination of what is missing and its images under ``links``."""
    images = [state.select("account", F.col("missing").alias("value"))]
    for step in range(steps):
        image = (links.join(spread(images[-1]), "account").groupBy(F.col("to_account").alias("account"))
                 .agg(F.sum(F.col("share") * F.col("value")).alias("value")))
        images.append(workspace.stage(image, f"image{turn}_{step}"))
    rows = state.select("account", "x", F.lit(0).alias("step"), F.col("missing").alias("value"))
    for step, image in enumerate(images[1:], 1):
        rows = rows.unionAll(image.select("account", F.lit(0.0).alias("x"), F.lit(step).alias("step"), "value"))
    names = [f"v{step}" for step in range(steps + 1)]
    wide = workspace.stage(rows.groupBy("account").agg(F.sum("x").alias("x"), *[
        F.sum(F.when(F.col("step") == step, F.col("value")).otherwise(0.0)).alias(name)
        for step, name in enumerate(names)]), f"images{turn}")
    products = wide.agg(*[F.sum(F.col(a) * F.col(b)) for i, a in enumerate(names) for b in names[i:]]).first()
    gram = np.zeros((steps + 1, steps + 1))
    gram[np.triu_indices(steps + 1)] = products
    gram += np.triu(gram, 1).T
    # Column j is what adding v_j takes from the missing part: v_j - v_(j+1).
    change = np.eye(steps + 1, steps) - np.eye(steps + 1, steps, -1)
    normal, target = change.T @ gram @ change, change.T @ gram[:, 0]
    scale = 1 / np.sqrt(np.maximum(np.diag(normal), 1e-300))
    weights = scale * np.linalg.lstsq(normal * np.outer(scale, scale), scale * target, rcond=1e-13)[0]

    def combine(factors: np.ndarray):
        return sum((F.lit(float(f)) * F.col(name) for f, name in zip(factors, names)), F.lit(0.0))

    missing = -(change @ weights)
    missing[0] += 1
    return wide.select("account", (F.col("x") + combine(weights)).alias("x"), combine(missing).alias("missing"))
