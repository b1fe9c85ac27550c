"""Types and balances of accounts as summaries that can be merged.

A summary has one row per account: ``account``, ``rank`` (lowest of its
evidence from 1 to 5), ``issues`` (whether it sent mining rewards), ``upper``
and ``lower`` (it holds ``upper * 10^20 + lower`` wei, so that no sum overflows
on the way) and ``last_date`` (of its latest transfer).  Summaries of different
exports merge, in any order, to what one pass over all of them would give.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.functions.parsing import hex_to_wei, ts_zone_suffix
from flowscope.operators import labels, ledger

WIDE = "decimal(38,0)"
UNIT = Decimal(10 ** 20)


def _evidence(addresses: DataFrame, rank: int) -> DataFrame:
    """Rows for ``addresses`` that have evidence of ``rank`` but no transfer."""
    return addresses.select(
        F.col("address").alias("account"), F.lit(rank).alias("rank"), F.lit(False).alias("issues"),
        F.lit(0).cast(WIDE).alias("upper"), F.lit(0).cast(WIDE).alias("lower"), F.lit(None).cast("date").alias("last_date"))


def _transfers(raw: DataFrame) -> DataFrame:
    """What each raw transfer says about its sender and its receiver; an unreadable amount counts as 0."""
    rows = raw.select(
        "from_address", "to_address", "depth", F.col("type").alias("transfer_type"),
        F.coalesce(hex_to_wei("value"), F.lit(0)).cast(WIDE).alias("wei"),
        F.to_date(ts_zone_suffix("timestamp")).alias("last_date"))
    rows = rows.withColumn("lower", F.col("wei") % UNIT).withColumn(
        "upper", ((F.col("wei") - F.col("lower")) / UNIT).cast(WIDE))

    def side(address: str, rank, issues, sign: int):
        return F.struct(F.col(address).alias("account"), rank.alias("rank"), issues.alias("issues"),
                        (F.lit(sign) * F.col("upper")).cast(WIDE).alias("upper"),
                        (F.lit(sign) * F.col("lower")).cast(WIDE).alias("lower"), "last_date")

    return rows.select(F.inline(F.array(
        side("from_address", labels.sender_rank(), F.col("transfer_type").eqNullSafe("MINED"), -1),
        side("to_address", labels.receiver_rank(), F.lit(False), 1))))


def merge(*summaries: DataFrame) -> DataFrame:
    """One row per account; hot accounts are merged inside each task before the shuffle."""
    return (reduce(DataFrame.unionByName, summaries).where("account is not null").groupBy("account")
            .agg(F.min("rank").alias("rank"), F.bool_or("issues").alias("issues"), F.sum("upper").cast(WIDE).alias("upper"),
                 F.sum("lower").cast(WIDE).alias("lower"), F.max("last_date").alias("last_date")))


def fund_summary(dao_accounts: DataFrame) -> DataFrame:
    """Summary of the list of fund accounts."""
    return merge(_evidence(ledger.dao_addresses(dao_accounts), labels.RANK_DAO))


# How each export becomes rows of a summary.
EXPORTS = {
    "ledger_transfers": _transfers,
    "ledger_blocks": lambda blocks: _evidence(ledger.block_miners(blocks), labels.RANK_MINER),
    "ledger_transactions": lambda transactions: _evidence(ledger.contract_addresses(transactions), labels.RANK_CONTRACT),
}


def types_and_balances(summary: DataFrame) -> DataFrame:
    """Type, exact balance in wei and date of the latest transfer of every account.

    The issuing account is the smallest that sent mining rewards, so a new
    export can pass that type on.  ``user_type`` is null without evidence,
    ``last_date`` without transfers, and a balance of more than 38 digits too.
    """
    issuer = summary.where("issues").agg(F.min("account").alias("_issuer"))
    rank = F.when(F.col("_issuer").isNotNull(), F.lit(labels.RANK_MINT)).otherwise(F.col("rank"))
    return summary.join(F.broadcast(issuer), F.col("account") == F.col("_issuer"), "left").select(
        "account", labels.rank_name(rank).alias("user_type"),
        F.try_add(F.try_multiply(F.col("upper"), F.lit(UNIT)), F.col("lower")).cast(WIDE).alias("balance"), "last_date")
