"""How far money can have travelled through a time-ordered network of transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.functions.joins import MAX_BROADCAST_ROWS, hot_keys, lookup_join
from flowscope.sources.stage import Workspace


def earliest_arrivals(links: DataFrame, starts: DataFrame, workspace: Workspace) -> DataFrame:
    """Every account that chains of ``links`` can reach from ``starts``, and when.

    ``links`` has ``from_account``, ``to_account`` and ``block``; ``starts`` has
    ``account``.  Blocks never fall along a chain, which starts at block 0.
    Returns ``account``, ``first_block`` (smallest block at which a chain
    arrives) and ``hops`` (fewest links of any chain that reaches it).

    Round k extends the accounts whose arrival improved in round k - 1 by one
    link, so an account is first reached in the round of its fewest links.
    It ends when nothing improves, after as many rounds as the longest chain
    that is needed.  Each round is written, so a lost executor costs one round.
    """
    links = workspace.stage(links.select("from_account", "to_account", "block").distinct(), "links")
    hot = hot_keys(links, "from_account")["from_account"]
    reached = workspace.stage(starts.select("account").distinct().select(
        "account", F.lit(0).cast("bigint").alias("first_block"), F.lit(0).alias("hops"), F.lit(True).alias("improved")),
        "reached0")
    turn = 0
    while improved := reached.where("improved").count():
        turn += 1
        senders = reached.where("improved").select("account", F.col("first_block").alias("_since"))
        arrivals = (lookup_join(links, senders, "from_account", "account", "inner", improved <= MAX_BROADCAST_ROWS, hot)
                    .where("block >= _since").groupBy(F.col("to_account").alias("account"))
                    .agg(F.min("block").alias("first_block")))
        both = reached.select("account", "first_block", "hops", F.col("first_block").alias("_before")).unionByName(
            arrivals.withColumn("hops", F.lit(turn)), allowMissingColumns=True)
        reached = workspace.stage(
            both.groupBy("account").agg(F.min("first_block").alias("first_block"), F.min("hops").alias("hops"),
                                        F.min("_before").alias("_before"))
            .select("account", "first_block", "hops",
                    F.coalesce(F.col("first_block") < F.col("_before"), F.lit(True)).alias("improved")),
            f"reached{turn}")
    return reached.drop("improved")
