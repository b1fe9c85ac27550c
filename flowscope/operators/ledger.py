"""Ledger cleaning and profiling jobs.

``clean_transfers`` turns the raw transfer export into the typed transfers
table every other ledger job reads:

``block_num bigint, depth int, from_account string, ts timestamp_ntz,
to_account string, tid string, transfer_type string, value double``

Amounts are hex wei in the export and ether (wei / 10^18) after cleaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.parsing import hex_to_amount, hex_to_wei, ts_zone_suffix, trimmed

TRANSFER_COLUMNS = ["block_num", "depth", "from_account", "ts", "to_account", "tid",
                    "transfer_type", "value"]

# Transfer types that issue new currency.
ISSUING_TYPES = ("GENESIS", "MINED", "UNCLE")
# Transfer types that show a contract took part in a transaction.
CONTRACT_TYPES = ("TRANSFER", "SELFDESTRUCT", "CREATION")

# Transfer types that pass existing currency on.
MOVING_TYPES = ("TRANSACTION", "TRANSFER", "CREATION", "SELFDESTRUCT")

# Raw export field feeding each cleaned column; override for exports that
# name their fields differently.
TRANSFER_FIELDS = {
    "block_num": "block_number", "depth": "depth", "from_account": "from_address",
    "ts": "timestamp", "to_account": "to_address", "tid": "transaction_hash",
    "transfer_type": "type", "value": "value",
}


def clean_transfers(raw: DataFrame, fields: dict[str, str] | None = None,
                    float32: bool = False) -> DataFrame:
    """Type eight fields of the raw transfer export; one output row per input row.

    * ``block_num``: the block number, NULL becomes 0.
    * ``ts``: the first two tokens of the timestamp as wall-clock time; the zone
      token is ignored; bad or missing times give 1970-01-01 00:00:00.
    * ``value``: hex wei to ether (see :func:`hex_to_amount`).
    * addresses, hash and type are kept as they are, NULLs included.
    """
    f = dict(TRANSFER_FIELDS, **(fields or {}))
    return raw.select(
        F.coalesce(F.col(f["block_num"]).cast("bigint"), F.lit(0).cast("bigint")).alias("block_num"),
        F.col(f["depth"]).cast("int").alias("depth"),
        F.col(f["from_account"]).alias("from_account"),
        ts_zone_suffix(f["ts"]).alias("ts"),
        F.col(f["to_account"]).alias("to_account"),
        F.col(f["tid"]).alias("tid"),
        F.col(f["transfer_type"]).alias("transfer_type"),
        hex_to_amount(f["value"], float32=float32).alias("value"),
    )


def wei_values(raw: DataFrame) -> DataFrame:
    """Exact integer wei of every raw transfer value as ``decimal(38,0)``."""
    return raw.select("transaction_hash", "type", "value", hex_to_wei("value").alias("wei"))


def block_miners(blocks: DataFrame) -> DataFrame:
    """Distinct non-null miner addresses of the block export."""
    return blocks.select(F.col("miner").alias("address")).where(F.col("address").isNotNull()).distinct()


def contract_addresses(transactions: DataFrame) -> DataFrame:
    """One row per transaction row that records a created contract; repeats stay."""
    c = F.col("contract_address")
    return transactions.where(c.isNotNull() & (c != "")).select(c.alias("address"))


def dao_addresses(dao_accounts: DataFrame) -> DataFrame:
    """Distinct fund addresses from both columns of the fund list, trimmed.

    The header line (trimmed first field ``address``) and empty values are skipped.
    """
    rows = dao_accounts.where(trimmed(F.col("address")) != F.lit("address"))
    values = rows.select(F.explode(F.array(trimmed("address"), trimmed("extra_balance_account")))
                         .alias("address"))
    return values.where(F.col("address").isNotNull() & (F.col("address") != "")).distinct()


def ledger_date_range(transfers: DataFrame) -> DataFrame:
    """First and last calendar date over transfers with ``block_num > 0``."""
    d = F.to_date("ts")
    return (transfers.where(F.col("block_num") > 0)
            .agg(F.min(d).alias("first_date"), F.max(d).alias("last_date")))


def distinct_transactions(transfers: DataFrame) -> DataFrame:
    """Number of distinct non-null transaction hashes."""
    return transfers.agg(F.count_distinct("tid").alias("num_transactions"))


def account_set(transfers: DataFrame) -> DataFrame:
    """Distinct non-null addresses seen as sender or receiver: ``(address)``."""
    return (transfers.select(F.explode(F.array("from_account", "to_account")).alias("address"))
            .where(F.col("address").isNotNull()).distinct())


def distinct_accounts(transfers: DataFrame) -> DataFrame:
    """Number of distinct addresses at either end of any transfer."""
    return (transfers.select(F.explode(F.array("from_account", "to_account")).alias("address"))
            .agg(F.count_distinct("address").alias("num_accounts")))


def issued_supply(transfers: DataFrame) -> DataFrame:
    """Total value issued per sender by genesis, mining and uncle rows."""
    return (transfers.where(F.col("transfer_type").isin(*ISSUING_TYPES))
            .groupBy("from_account").agg(F.sum("value").alias("total_value")))


def transfer_type_profile(transfers: DataFrame) -> DataFrame:
    """Per transfer type: non-null values, distinct senders, largest and smallest value."""
    return (transfers.groupBy("transfer_type")
            .agg(F.count("value").alias("num_values"),
                 F.count_distinct("from_account").alias("num_senders"),
                 F.max("value").alias("max_value"), F.min("value").alias("min_value"))
            .orderBy(F.col("num_values").desc(), F.col("transfer_type")))


def creation_depth_profile(transfers: DataFrame) -> DataFrame:
    """Per call depth of CREATION rows: value range, value count, distinct senders and receivers."""
    return (transfers.where(F.col("transfer_type") == "CREATION")
            .groupBy("depth")
            .agg(F.max("value").alias("max_value"), F.min("value").alias("min_value"),
                 F.count("value").alias("num_values"),
                 F.count_distinct("from_account").alias("num_senders"),
                 F.count_distinct("to_account").alias("num_receivers"))
            .orderBy("depth"))


def nested_creation_targets(transfers: DataFrame) -> DataFrame:
    """Contracts created by contracts: nested CREATION rows counted per receiver."""
    return (transfers.where((F.col("transfer_type") == "CREATION") & (F.col("depth") > 0))
            .groupBy("to_account").agg(F.count(F.lit(1)).alias("num_rows")))


def account_history(transfers: DataFrame, address: str) -> DataFrame:
    """Every transfer sent or received by ``address`` (exact text), by block."""
    a = F.lit(address)
    return (transfers.where((F.col("from_account") == a) | (F.col("to_account") == a))
            .orderBy("block_num"))


def daily_supply(transfers: DataFrame) -> DataFrame:
    """Currency issued per calendar day (genesis, mining and uncle rows) and the running total.

    The running total is a window over the daily rows, at most one per
    calendar day, so the single ordered partition it needs stays small.
    """
    per_day = (transfers.where(F.col("transfer_type").isin(*ISSUING_TYPES))
               .groupBy(F.to_date("ts").alias("date"))
               .agg(F.count(F.lit(1)).alias("num_rewards"), F.sum("value").alias("issued")))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("date", "num_rewards", "issued",
                          F.sum("issued").over(running).alias("cumulative_supply"))


def account_balances(raw: DataFrame) -> DataFrame:
    """Exact wei received, sent and held per account and day with transfers, rewards and fees included.

    ``balance`` covers all transfers up to and including that day; the issuer's
    is negative.  An unreadable amount counts as 0, a null account gets no
    rows, and a sum of more than 38 digits is null.

    Transfers are summed per account and day inside each task before the
    shuffle.  The running sum then sees one row per day of an account.
    """
    wei, none = F.coalesce(hex_to_wei("value"), F.lit(0)).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)")
    sides = F.inline(F.array(
        F.struct(F.col("from_address").alias("account"), none.alias("received"), F.col("_wei").alias("sent")),
        F.struct(F.col("to_address").alias("account"), F.col("_wei").alias("received"), none.alias("sent"))))
    daily = (raw.select("from_address", "to_address", F.to_date(ts_zone_suffix("timestamp")).alias("date"), wei.alias("_wei"))
             .select("date", sides).where("account is not null")
             .groupBy("account", "date").agg(F.try_sum("received").alias("received"), F.try_sum("sent").alias("sent")))
    so_far = Window.partitionBy("account").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.try_subtract("received", "sent").cast("decimal(38,0)")
    return daily.select("account", "date", "received", "sent", F.when(
        F.bool_and(change.isNotNull()).over(so_far), F.try_sum(change).over(so_far)).alias("balance"))


def reconcile_blocks(blocks: DataFrame, transactions: DataFrame, transfers: DataFrame) -> DataFrame:
    """Whether the three exports agree on each block's transactions and on who was rewarded for it.

    Per block: the transactions its own row states, those listed and those
    that moved value, and whether the block's miner got a mining reward.  All
    exports become flagged rows of ``(block_number, key)``, where the key is a
    hash or an address.  Two aggregations then replace the joins, and repeated
    rows collapse in the first.
    """
    def flagged(df: DataFrame, key: str, flag: str, *more: str) -> DataFrame:
        return df.select("block_number", F.col(key).alias("key"), F.lit(True).alias(flag), *more)

    paid = F.col("type") == "MINED"
    moving = F.col("type").isin("TRANSACTION", "CREATION")
    rows = flagged(blocks, "miner", "mined", F.col("transaction_count").alias("stated"))
    for other in (flagged(transactions, "transaction_hash", "listed"),
                  flagged(transfers.where(paid), "to_address", "rewarded"),
                  flagged(transfers.where(moving), "transaction_hash", "moved"),
                  transfers.select("block_number")):
        rows = rows.unionByName(other, allowMissingColumns=True)
    flags = ["mined", "listed", "rewarded", "moved"]
    keys = (rows.where("block_number is not null").groupBy("block_number", "key")
            .agg(F.max("stated").alias("stated"), *[F.coalesce(F.bool_or(f), F.lit(False)).alias(f) for f in flags]))
    known = F.col("key").isNotNull()
    per_block = keys.groupBy("block_number").agg(
        F.max("stated").alias("stated_transactions"), F.count_if(known & F.col("listed")).alias("listed_transactions"),
        F.count_if(known & F.col("moved")).alias("moved_transactions"),
        F.when(F.bool_or("mined"), F.bool_or(known & F.col("mined") & F.col("rewarded"))).alias("miner_rewarded"))
    same = ((F.col("stated_transactions") == F.col("listed_transactions"))
            & (F.col("listed_transactions") == F.col("moved_transactions")) & F.col("miner_rewarded"))
    return per_block.withColumn("agrees", F.coalesce(same, F.lit(False)))
