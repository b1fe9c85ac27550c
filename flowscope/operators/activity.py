"""Distinct active accounts of any span of days, from small saved summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.joins import broadcast_if_small

# A summary has 2 ** PRECISION registers of one byte: its standard error is below 1 %, in at most 16 kB.
PRECISION = 14
# Blocks of 1, 2, 4, ... days; the longest cover every date there is.
LEVELS = 22


def active_accounts(transfers: DataFrame) -> DataFrame:
    """``date`` and ``account`` of every sender and receiver; genesis and unreadable dates are left out."""
    date = F.to_date("ts")
    return transfers.where(date != F.lit("1970-01-01").cast("date")).select(
        date.alias("date"), F.explode(F.array("from_account", "to_account")).alias("account"))


def daily_summaries(active: DataFrame) -> DataFrame:
    """One small mergeable summary (``accounts``) of the distinct accounts of each ``date``."""
    return active.groupBy("date").agg(F.hll_sketch_agg("account", PRECISION).alias("accounts"))


def block_summaries(daily: DataFrame) -> DataFrame:
    """Merge daily summaries into those of aligned blocks of 2 ** ``level`` days, numbered by ``block``."""
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level")
    return (daily.select(levels, F.unix_date("date").alias("day"), "accounts")
            .groupBy("level", F.expr("shiftright(day, level)").alias("block"))
            .agg(F.hll_union_agg("accounts").alias("accounts")))


def _blocks(first: Column, last: Column) -> Column:
    """The fewest aligned blocks that together are the days from ``first`` to ``last``: at most two of each length."""
    start, end = F.unix_date(first), F.unix_date(last) + 1

    def of_level(level: int) -> list[Column]:
        left, right = -F.shiftright(-start, level), F.shiftright(end, level)
        return [F.when((left < right) & (edge.bitwiseAND(F.lit(1)) == 1),
                       F.struct(F.lit(level).alias("level"), block.alias("block")))
                for edge, block in ((left, left), (right, right - 1))]

    return F.array_compact(F.array(*[block for level in range(LEVELS) for block in of_level(level)]))


def accounts_in_ranges(blocks: DataFrame, ranges: DataFrame) -> DataFrame:
    """Estimate the distinct accounts of each range (``first_date``, ``last_date``, both inclusive) from ``blocks``.

    Only summaries are read (see :func:`block_summaries`), at most two of each
    length for a range.  Returns the distinct ranges with ``accounts``, which
    is 0 for days without activity and for a range that ends before it starts.
    """
    ranges = ranges.select("first_date", "last_date").distinct()
    parts = ranges.select("first_date", "last_date", F.explode_outer(
        _blocks(F.col("first_date"), F.col("last_date"))).alias("part")).select("first_date", "last_date", "part.*")
    estimate = F.hll_sketch_estimate(F.hll_union_agg("accounts")).cast("double")
    return (parts.join(blocks, ["level", "block"], "left").groupBy("first_date", "last_date")
            .agg(F.coalesce(estimate, F.lit(0.0)).alias("accounts")))


def trailing_ranges(dates: DataFrame, days: int = 30) -> DataFrame:
    """For each ``date`` the range of ``days`` days that ends on it."""
    return dates.select(F.date_sub("date", days - 1).alias("first_date"), F.col("date").alias("last_date"))


def exact_trailing_accounts(active: DataFrame, days: int = 30) -> DataFrame:
    """Exact number of distinct accounts in the ``days`` days that end on each active date (``last_date``, ``exact``).

    An account counts from a day of activity until ``days`` days later or its
    next active day, whichever comes first.  So each of its active days adds
    one start and one end, and running sums of these over the days give the numbers.
    """
    visits = active.where("account is not null").distinct()
    following = F.lead("date").over(Window.partitionBy("account").orderBy("date"))
    spells = visits.select("date", F.least(F.date_add("date", days), following).alias("until"))
    changes = (spells.select(F.explode(F.array(F.struct("date", F.lit(1).alias("change")), F.struct(
        F.col("until").alias("date"), F.lit(-1).alias("change")))).alias("c")).select("c.*")
        .groupBy("date").agg(F.sum("change").alias("change")))
    # One row for each day, so the running sum fits one task.
    totals = changes.select("date", F.sum("change").over(Window.orderBy("date")).alias("exact"))
    dates = active.select(F.col("date").alias("last_date")).distinct()
    return dates.join(broadcast_if_small(totals), F.col("last_date") == F.col("date"), "left").select(
        "last_date", F.coalesce("exact", F.lit(0)).alias("exact"))
