"""The contract-free peer graph, its two cores and their daily edge counts.

Edges are ``(date, tid, from_account, to_account, value)``, one per
transaction hash.  A core is the subgraph induced by a member set: the
long-term core (``LT``: frequent senders active over a long span) and the
most-active core (``AU``: the top senders by transaction count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.indexing import dense_index
from flowscope.functions.joins import fits_broadcast, lookup_both
from flowscope.operators.common import attach_one_row, pct
from flowscope.operators.ledger import CONTRACT_TYPES

EDGE_COLUMNS = ["date", "tid", "from_account", "to_account", "value"]
# Receiver types that disqualify a transfer from the peer graph.
EXCLUDED_RECEIVERS = ("contract", "mint")
# Open value range of a peer transfer, in ether.
MIN_VALUE, MAX_VALUE = 1e-17, 1e17


def tainted_tids(transfers: DataFrame) -> DataFrame:
    """Distinct hashes with at least one internal transfer, creation or self-destruct row."""
    return (transfers.where(F.col("tid").isNotNull() & F.col("transfer_type").isin(*CONTRACT_TYPES))
            .select("tid").distinct())


def contract_free_tids(transfers: DataFrame) -> DataFrame:
    """Distinct non-null hashes none of whose rows involve a contract.

    Computed as an anti-join against the (much smaller) tainted set, which
    adaptive execution broadcasts when its runtime size is small.
    """
    return (transfers.where(F.col("tid").isNotNull()).select("tid").distinct()
            .join(tainted_tids(transfers), "tid", "left_anti"))


def peer_filter(typed: DataFrame, exclude_to: tuple[str, ...] = EXCLUDED_RECEIVERS) -> DataFrame:
    """Row-level peer conditions: a hash, not a fee, value in range, labelled allowed receiver.

    The sender's type is deliberately not tested.
    """
    return typed.where(
        F.col("tid").isNotNull()
        & (F.col("transfer_type") != "FEE")
        & (F.col("value") > MIN_VALUE) & (F.col("value") < MAX_VALUE)
        & F.col("to_type").isNotNull() & ~F.col("to_type").isin(*exclude_to))


def peer_transfers(typed: DataFrame, tainted: DataFrame,
                   exclude_to: tuple[str, ...] = EXCLUDED_RECEIVERS) -> DataFrame:
    """Typed transfer rows that survive the contract-free, fee, value and receiver filters.

    ``tainted`` is :func:`tainted_tids` of the full ledger; the row filters
    run first so the anti-join shuffles as little as possible.
    """
    return peer_filter(typed, exclude_to).join(tainted, "tid", "left_anti").select(*typed.columns)


def merge_split_transactions(peer: DataFrame) -> DataFrame:
    """One edge per hash: endpoints and date of its smallest (date, from, to) row, summed value."""
    first = F.min(F.struct("date", "from_account", "to_account")).alias("first")
    return (peer.groupBy("tid").agg(first, F.sum("value").alias("value"))
            .select("first.date", "tid", "first.from_account", "first.to_account", "value"))


def ambiguous_tids(rows: DataFrame) -> DataFrame:
    """Hashes whose rows name more than one distinct sender or receiver."""
    return (rows.where(F.col("tid").isNotNull()).groupBy("tid")
            .agg(F.count_distinct("from_account").alias("num_senders"),
                 F.count_distinct("to_account").alias("num_receivers"))
            .where((F.col("num_senders") > 1) | (F.col("num_receivers") > 1)))


def subgraph_retention(edges: DataFrame, transfers: DataFrame) -> DataFrame:
    """Percentage of ledger transactions and of ledger accounts kept in the peer graph."""
    kept = edges.agg(F.count(F.lit(1)).alias("_edges"))
    kept_accounts = (edges.select(F.explode(F.array("from_account", "to_account")).alias("a"))
                     .agg(F.count_distinct("a").alias("_edge_accounts")))
    ledger_tx = transfers.agg(F.count_distinct("tid").alias("_tx"))
    ledger_accounts = (transfers.select(F.explode(F.array("from_account", "to_account")).alias("a"))
                       .agg(F.count_distinct("a").alias("_accounts")))
    row = attach_one_row(attach_one_row(attach_one_row(kept, kept_accounts), ledger_tx), ledger_accounts)
    return row.select(pct(F.col("_edges"), F.col("_tx")).alias("pct_transactions"),
                      pct(F.col("_edge_accounts"), F.col("_accounts")).alias("pct_accounts"))


def sender_stats(edges: DataFrame) -> DataFrame:
    """Per sender: transactions sent, first and last date, span in days, value sent.

    Edges carry one row per hash, so the row count is the distinct hash count.
    """
    return (edges.groupBy(F.col("from_account").alias("account"))
            .agg(F.count(F.lit(1)).alias("num_transactions"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.sum("value").alias("value_sent"))
            .select("account", "num_transactions", "first_date", "last_date",
                    F.datediff("last_date", "first_date").alias("days_elapsed"), "value_sent"))


def long_term_members(stats: DataFrame, min_tx: int = 100, min_days: int = 250) -> DataFrame:
    """Senders strictly above both thresholds: members of the long-term core."""
    return (stats.where((F.col("num_transactions") > min_tx) & (F.col("days_elapsed") > min_days))
            .select("account", "num_transactions", "days_elapsed"))


def most_active_members(stats: DataFrame, k: int = 1000) -> DataFrame:
    """The ``k`` senders with most transactions, ties by smaller address, ranked 1..k.

    The limit is a distributed top-k (each task keeps its best ``k``), so the
    ranking window only ever sees ``k`` rows.
    """
    order = [F.col("num_transactions").desc(), F.col("account").asc()]
    top = stats.select("account", "num_transactions").orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def induced_core(edges: DataFrame, members: DataFrame, core: str,
                 members_bounded: bool = False) -> DataFrame:
    """Edges whose sender and receiver are both members, tagged with ``core``.

    A bounded member set (the top-k core) is broadcast; an unbounded one goes
    through :func:`lookup_both`, which splits off hot senders and receivers.
    """
    m = members.select("account")
    if members_bounded:
        m = F.broadcast(m)
        both = (edges.join(m.withColumnRenamed("account", "from_account"), "from_account", "left_semi")
                .join(m.withColumnRenamed("account", "to_account"), "to_account", "left_semi"))
    else:
        both = lookup_both(edges, (m, "from_account", "account"), (m, "to_account", "account"), "left_semi",
                           fits_broadcast(m))
    return both.select(F.lit(core).alias("core"), *EDGE_COLUMNS)


def core_size(core_edges: DataFrame) -> DataFrame:
    """Per core: transactions, distinct nodes and distinct directed pairs."""
    sizes = core_edges.groupBy("core").agg(
        F.count(F.lit(1)).alias("num_transactions"),
        F.count_distinct("from_account", "to_account").alias("num_pairs"))
    nodes = (core_edges.select("core", F.explode(F.array("from_account", "to_account")).alias("a"))
             .groupBy("core").agg(F.count_distinct("a").alias("num_nodes")))
    return sizes.join(nodes, "core").select("core", "num_transactions", "num_nodes", "num_pairs")


def node_index(core_edges: DataFrame) -> DataFrame:
    """Dense ids 0, 1, ... over all endpoints of all cores, by address descending."""
    ends = core_edges.select(F.explode(F.array("from_account", "to_account")).alias("address"))
    return dense_index(ends, "address", descending=True, index_name="idx")


def encode_edges(core_edges: DataFrame, index: DataFrame, index_bounded: bool = False) -> DataFrame:
    """Core edges with both addresses replaced by node ids.

    The index is broadcast when bounded or checked small; otherwise each
    lookup splits off hot addresses (see :func:`lookup_both`).
    """
    src = index.select(F.col("address").alias("_src"), F.col("idx").alias("from_id"))
    dst = index.select(F.col("address").alias("_dst"), F.col("idx").alias("to_id"))
    if index_bounded:
        out = (core_edges.join(F.broadcast(src), F.col("from_account") == F.col("_src"), "left")
               .join(F.broadcast(dst), F.col("to_account") == F.col("_dst"), "left"))
    else:
        out = lookup_both(core_edges, (src, "from_account", "_src"), (dst, "to_account", "_dst"), "left",
                          fits_broadcast(index))
    return out.select("core", "date", "tid", "from_id", "to_id", "value")


def daily_edges(encoded: DataFrame) -> DataFrame:
    """Transactions per core, date and directed pair of node ids."""
    return (encoded.groupBy("core", "date", "from_id", "to_id")
            .agg(F.count(F.lit(1)).alias("num_transactions")))


def daily_peer_activity(edges: DataFrame) -> DataFrame:
    """Per day of the peer graph: transactions, distinct senders and receivers, value moved."""
    return (edges.groupBy("date")
            .agg(F.count(F.lit(1)).alias("num_transactions"),
                 F.count_distinct("from_account").alias("num_senders"),
                 F.count_distinct("to_account").alias("num_receivers"),
                 F.sum("value").alias("value_moved")))
