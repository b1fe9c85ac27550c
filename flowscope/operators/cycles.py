"""Money that comes back to its sender through two other accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.functions.joins import spread
from flowscope.sources.stage import Workspace

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def timed_edges(peer: DataFrame) -> DataFrame:
    """One edge per hash, as in ``merge_split_transactions``, with the earliest readable time of its rows as ``ts``."""
    return (peer.groupBy("tid").agg(
        F.min(F.struct("date", "from_account", "to_account")).alias("first"),
        F.min(F.when(F.col("ts") != F.expr(EPOCH), F.col("ts"))).alias("ts"))
        .select("tid", "first.from_account", "first.to_account", "ts"))


def _not_before(times: Column, start: Column) -> Column:
    """The first of ``times`` that is at least ``start``."""
    return F.array_min(F.filter(times, lambda t: t >= start))


def money_cycles(edges: DataFrame, workspace: Workspace, window_hours: int = 24) -> DataFrame:
    """Find accounts whose payment comes back through two others within ``window_hours``.

    Time is cut into frames of two windows that overlap by one, so every cycle
    lies within the frame in whose first half it begins.  In a frame the edges
    between two accounts are one row with all their times.  Triangles of
    accounts are found from the member with the fewest partners, so a hub with
    many payments is looked up but never paired with itself.  The times then
    decide which triangles are cycles, and in which order.  No side of a join
    passes through the driver.

    ``edges`` has ``from_account``, ``to_account`` and ``ts``; edges that lack
    one of them are left out.  Returns for each ordered cycle of accounts
    ``num_starts`` (edges that begin one), ``first_start`` (the earliest of
    these) and ``fastest_seconds``.
    """
    window = window_hours * 3600
    second = F.expr(f"cast(cast(ts - {EPOCH} as interval second) as bigint)")
    last = F.floor(F.col("second") / window)
    pairs = workspace.stage(
        edges.where("from_account != to_account and ts is not null")
        .select(F.col("from_account").alias("payer"), F.col("to_account").alias("payee"), second.alias("second"))
        .withColumn("frame", F.explode(F.array(last - 1, last)))
        .groupBy("frame", "payer", "payee").agg(F.array_sort(F.collect_list("second")).alias("times")), "pairs")
    sides = pairs.select("frame", F.least("payer", "payee").alias("one"), F.greatest("payer", "payee").alias("two")).distinct()
    partners = workspace.stage(
        sides.select("frame", F.explode(F.array("one", "two")).alias("account")).groupBy("frame", "account").count(), "partners")

    def rank(name: str) -> DataFrame:
        return partners.select("frame", F.col("account").alias(name), F.struct("count", "account").alias(f"{name}_rank"))

    ranked = workspace.stage(
        sides.join(spread(rank("one")), ["frame", "one"]).join(spread(rank("two")), ["frame", "two"])
        .select("frame", F.least("one_rank", "two_rank")["account"].alias("quiet"),
                F.greatest("one_rank", "two_rank").alias("busy")), "sides")
    # The third side of a triangle starts at the quieter of the two others.
    triangles = workspace.stage(
        ranked.withColumnRenamed("busy", "middle").join(spread(ranked), ["frame", "quiet"]).where("middle < busy")
        .select("frame", "quiet", F.col("middle.account").alias("middle"), F.col("busy.account").alias("busy"))
        .join(spread(ranked.select("frame", F.col("quiet").alias("middle"), F.col("busy.account").alias("busy"))),
              ["frame", "middle", "busy"]), "triangles")
    a, b, c = "first_account", "second_account", "third_account"
    turns = [("quiet", "middle", "busy"), ("middle", "busy", "quiet"), ("busy", "quiet", "middle"),
             ("quiet", "busy", "middle"), ("busy", "middle", "quiet"), ("middle", "quiet", "busy")]
    orders = triangles.select("frame", F.explode(F.array(*[
        F.struct(*[F.col(name).alias(place) for name, place in zip(turn, (a, b, c))]) for turn in turns])).alias("turn")
    ).select("frame", "turn.*")
    for leg, (payer, payee) in enumerate(((a, b), (b, c), (c, a))):
        orders = orders.join(spread(pairs.select("frame", F.col("payer").alias(payer), F.col("payee").alias(payee),
                                                 F.col("times").alias(f"times{leg}"))), ["frame", payer, payee])
    begins = F.filter("times0", lambda t: t < (F.col("frame") + 1) * window)
    closed = F.filter(F.transform(begins, lambda t: F.struct(
        t.alias("start"), (_not_before(F.col("times2"), _not_before(F.col("times1"), t)) - t).alias("seconds"))),
        lambda cycle: cycle["seconds"] <= window)
    return (orders.withColumn("cycles", closed).where(F.size("cycles") > 0).groupBy(a, b, c).agg(
        F.sum(F.size("cycles")).alias("num_starts"), F.min(F.array_min("cycles.start")).alias("start"),
        F.min(F.array_min("cycles.seconds")).alias("fastest_seconds"))
        .select(a, b, c, "num_starts", F.expr(f"{EPOCH} + make_dt_interval(0, 0, 0, start)").alias("first_start"),
                "fastest_seconds"))
