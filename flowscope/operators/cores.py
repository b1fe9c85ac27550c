"""How deep in the peer network every account lies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.joins import spread
from flowscope.sources.stage import Workspace


def core_numbers(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Core number of the accounts at either end of ``edges`` (``from_account``, ``to_account``).

    The core number is the largest k for which some set of accounts contains
    the account and gives every member at least k partners inside the set.

    Every account starts with its number of partners as an estimate.  An
    estimate falls to the largest h for which h partners have an estimate of
    at least h, until none falls any more; what is left is the core number.
    A round looks only at the partners of accounts whose estimate fell in the
    round before.  A partner's estimates are counted by value before they are
    compared, so a hub costs as many rows as there are different values.
    Rounds grow with the longest chain of accounts that hold each other up.

    Returns ``account``, ``num_partners`` and ``core_number``.  Repeated edges
    and direction don't matter; edges without a sender or receiver are left
    out, and an account that only pays itself has 0 partners.
    """
    known = edges.where("from_account is not null and to_account is not null")
    pairs = workspace.stage(known.select(F.explode(F.array(
        F.struct(F.col("from_account").alias("account"), F.col("to_account").alias("partner")),
        F.struct(F.col("to_account").alias("account"), F.col("from_account").alias("partner")))).alias("pair"))
        .select("pair.*").distinct(), "partners")
    partners = F.count_if(F.col("account") != F.col("partner"))
    accounts = workspace.stage(pairs.groupBy("account").agg(partners.alias("num_partners")), "degrees")
    # An account with one partner has core number 1 and lifts nobody above 1, so its pairs are not needed.
    several = accounts.where("num_partners > 1").select("account")
    inner = workspace.stage(pairs.where("account != partner").join(spread(several), "account", "left_semi")
                            .join(spread(several.withColumnRenamed("account", "partner")), "partner", "left_semi"), "inner_partners")
    state = workspace.stage(inner.groupBy("account").agg(F.count(F.lit(1)).cast("int").alias("core"))
                            .withColumn("fell", F.lit(True)), "cores0")
    turn = 0
    while state.where("fell").head(1):
        turn += 1
        state = workspace.stage(_lower(state, inner, first=turn == 1), f"cores{turn}")
    least = F.least("num_partners", F.lit(1)).cast("int")
    return accounts.join(spread(state), "account", "left").select(
        "account", "num_partners", F.coalesce("core", least).alias("core_number"))


def _lower(state: DataFrame, inner: DataFrame, first: bool) -> DataFrame:
    """Lower the estimates of accounts with a partner whose estimate ``fell``."""
    asked = inner
    if not first:
        fell = state.where("fell").select(F.col("account").alias("partner"), F.col("core").alias("theirs"))
        # A partner that is still at least as deep as the account changes nothing for it.
        touched = (inner.join(spread(fell), "partner").groupBy("account").agg(F.min("theirs").alias("theirs"))
                   .join(spread(state), "account").where("theirs < core").select("account"))
        asked = inner.join(spread(touched), "account", "left_semi")
    theirs = state.select(F.col("account").alias("partner"), F.col("core").alias("theirs"))
    values = asked.join(spread(theirs), "partner").groupBy("account", "theirs").count()
    deepest_first = Window.partitionBy("account").orderBy(F.desc("theirs"))
    support = F.least(F.col("theirs"), F.sum("count").over(deepest_first)).cast("int")
    lowered = values.withColumn("support", support).groupBy("account").agg(F.max("support").alias("lowered"))
    return state.join(spread(lowered), "account", "left").select(
        "account", F.coalesce("lowered", "core").alias("core"), F.coalesce(F.col("lowered") < F.col("core"), F.lit(False)).alias("fell"))
