"""Ledger jobs: raw transfer exports to account types, the peer graph, its cores,
daily snapshot matrices, their principal components and the price fit.

A :class:`LedgerRun` computes each intermediate table at most once and
writes the long-lived ones (cleaned transfers, account types, typed
transfers, edges, members, core edges, node index, daily edges, day and
column indexes, factors) as Parquet tables in its workspace.  Writing them
cuts the lineage a lost executor would otherwise recompute and lets every
later step read pruned columns from files.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.operators import (activity, communities, cores, cycles, forecast, graph, importance, labels, ledger,
                                 lots, market, matrix, reach, spectral)
from flowscope.sources.matrix_text import read_matrix_text, store_factors, write_matrix_text
from flowscope.sources.stage import Workspace
from flowscope.sources.tables import TableSet
from flowscope.sources.views import sql_over_views

LEDGER_TABLES = ("ledger_transfers", "ledger_blocks", "ledger_transactions", "dao_accounts")


class LedgerRun:
    """One run of the ledger jobs over the raw tables of ``folder``.

    ``transfers_table`` names a table that :func:`ledger_ingest` has written;
    the run then starts from it instead of cleaning the raw export again.
    """

    def __init__(self, spark: SparkSession, folder: str, workspace: Workspace | None = None,
                 min_tx: int = 100, min_days: int = 250, k_active: int = 1000,
                 price_start: dt.date | str | None = None, price_end: dt.date | str | None = None,
                 price_fill: float = 1.0, write_typed: bool = False, transfers_table: str | None = None):
        self.spark = spark
        self.write_typed = write_typed
        self.transfers_table = transfers_table
        self.raw = TableSet(spark, folder)
        self._workspace = workspace
        self.min_tx, self.min_days, self.k_active = min_tx, min_days, k_active
        self.price_start, self.price_end, self.price_fill = price_start, price_end, price_fill

    @property
    def workspace(self) -> Workspace:
        if self._workspace is None:
            self._workspace = Workspace(self.spark)
        return self._workspace

    # -- cleaning and labels -------------------------------------------------
    @cached_property
    def transfers_lazy(self) -> DataFrame:
        """Cleaned transfers as a plan over the ingested table or the raw export (for one-pass reports)."""
        if self.transfers_table:
            return self.spark.read.parquet(self.transfers_table)
        return ledger.clean_transfers(self.raw["ledger_transfers"])

    @cached_property
    def transfers(self) -> DataFrame:
        """Cleaned transfers, written once and read back unless they were ingested before."""
        if self.transfers_table:
            return self.transfers_lazy
        return self.workspace.stage(lambda: self.transfers_lazy, "transfers")

    @cached_property
    def evidence(self) -> DataFrame:
        return labels.all_evidence(self.transfers, self.raw["ledger_blocks"],
                                   self.raw["ledger_transactions"], self.raw["dao_accounts"])

    @cached_property
    def account_types(self) -> DataFrame:
        return self.workspace.stage(lambda: labels.account_types(self.evidence), "account_types")

    @cached_property
    def typed(self) -> DataFrame:
        """Transfers with both account types; written only when asked for (it is a full
        copy of the ledger, read once by the peer filter)."""
        typed = labels.typed_transfers(self.transfers, self.account_types)
        return self.workspace.stage(typed, "typed_transfers") if self.write_typed else typed

    # -- peer graph and cores ------------------------------------------------
    @cached_property
    def peer(self) -> DataFrame:
        return graph.peer_transfers(self.typed, graph.tainted_tids(self.transfers))

    @cached_property
    def edges(self) -> DataFrame:
        """One edge per peer transaction, written once.

        Unless the typed table is written anyway, the edges are built from
        receiver types only: the peer filter never looks at the sender type.
        """
        return self.workspace.stage(
            lambda: graph.merge_split_transactions(self.peer if self.write_typed else self.peer_by_receiver), "edges")

    @property
    def peer_by_receiver(self) -> DataFrame:
        """Peer transfers with their times, without the type of the sender."""
        typed = labels.typed_transfers(self.transfers, self.account_types, sender_types=False, times=True)
        return graph.peer_transfers(typed, graph.tainted_tids(self.transfers))

    @cached_property
    def stats(self) -> DataFrame:
        return graph.sender_stats(self.edges)

    @cached_property
    def long_term(self) -> DataFrame:
        return graph.long_term_members(self.stats, self.min_tx, self.min_days)

    @cached_property
    def most_active(self) -> DataFrame:
        return graph.most_active_members(self.stats, self.k_active)

    @cached_property
    def members(self) -> DataFrame:
        both = (self.long_term.select(F.lit("LT").alias("core"), "account")
                .unionByName(self.most_active.select(F.lit("AU").alias("core"), "account")))
        return self.workspace.stage(both, "members")

    @cached_property
    def core_edges(self) -> DataFrame:
        lt = graph.induced_core(self.edges, self.members.where(F.col("core") == "LT"), "LT")
        au = graph.induced_core(self.edges, self.members.where(F.col("core") == "AU"), "AU",
                                members_bounded=True)
        return self.workspace.stage(lt.unionByName(au), "core_edges")

    @cached_property
    def node_index(self) -> DataFrame:
        return self.workspace.stage(lambda: graph.node_index(self.core_edges), "node_index")

    @cached_property
    def encoded(self) -> DataFrame:
        return graph.encode_edges(self.core_edges, self.node_index)

    @cached_property
    def daily(self) -> DataFrame:
        return self.workspace.stage(lambda: graph.daily_edges(self.encoded), "daily_edges")

    # -- snapshot matrices ---------------------------------------------------
    @cached_property
    def extent(self) -> DataFrame:
        return matrix.snapshot_extent(self.daily)

    @cached_property
    def extent_row(self):
        return self.extent.first()

    @property
    def num_days(self) -> int:
        return int(self.extent_row["num_days"] or 0)

    @cached_property
    def spine(self) -> DataFrame:
        return self.workspace.stage(lambda: matrix.day_spine(self.extent), "days")

    @property
    def num_nodes(self) -> int:
        return int(self.extent_row["num_nodes"] or 0)

    @cached_property
    def cells(self) -> DataFrame:
        return matrix.snapshot_matrix(self.daily, self.extent, self.num_nodes)

    @cached_property
    def columns(self) -> DataFrame:
        return self.workspace.stage(lambda: matrix.prune_empty_columns(self.cells, self.extent, self.num_nodes),
                                    "columns")

    @cached_property
    def num_columns(self) -> int:
        return self.columns.count()

    @cached_property
    def normalized(self) -> DataFrame:
        return matrix.row_normalize(self.cells)

    @cached_property
    def cells_idx(self) -> DataFrame:
        return self.workspace.stage(lambda: matrix.indexed_cells(self.normalized, self.spine, self.columns),
                                    "cells")

    # -- decomposition -------------------------------------------------------
    @cached_property
    def decomposition(self) -> DataFrame:
        return self.workspace.stage(
            lambda: spectral.snapshot_decomposition(self.cells_idx, self.num_days), "decomposition")

    @property
    def u(self) -> DataFrame:
        """Compact U (see :func:`spectral.expand_u`)."""
        return spectral.compact_u(self.decomposition)

    @property
    def s(self) -> DataFrame:
        return spectral.singular_values(self.decomposition)

    @cached_property
    def v(self) -> DataFrame:
        """V by column index and node pair, written once (it has L x r rows per core)."""
        return self.workspace.stage(
            lambda: spectral.right_vectors(self.decomposition, self.cells_idx, self.columns), "v")

    def leading_v(self, k: int) -> DataFrame:
        """V of the first ``k`` components, which are all that a rank-k result needs."""
        return self.workspace.stage(lambda: spectral.right_vectors(
            self.decomposition.where(F.col("component") <= k), self.cells_idx, self.columns), f"v_first{k}")

    def write_factors(self) -> dict[str, DataFrame]:
        """Write U by date, V by node pair and the singular values as tables, and return these."""
        u_by_date = spectral.expand_u(self.u, self.spine).join(F.broadcast(self.spine), "day_idx").select(
            "core", "date", "component", "weight")
        return {"u": self.workspace.stage(u_by_date, "u"), "v": self.v,
                "singular_values": self.workspace.stage(self.s, "singular_values")}

    # -- price ---------------------------------------------------------------
    @cached_property
    def price(self) -> DataFrame:
        return market.daily_price(self.raw["price_candles"], self.price_start, self.price_end)

    @cached_property
    def aligned(self) -> DataFrame:
        """Price of each day, written once for all fits; in a folder of its own, as it depends on the run's settings."""
        return Workspace(self.spark).stage(market.align_price(self.spine, self.price, self.price_fill), "aligned")

    @cached_property
    def coefs(self) -> DataFrame:
        return Workspace(self.spark).stage(market.price_projection(self.u, self.aligned), "coefs")

    @cached_property
    def ranked(self) -> DataFrame:
        return market.rank_components(self.coefs)


# --- registered jobs ---------------------------------------------------------
# Each function below runs one report or step over the raw exports in
# ``folder`` with the default thresholds.

def ledger_ingest(spark: SparkSession, folder: str, target: str | None = None,
                  checkpoint: str | None = None, file_format: str = "parquet",
                  rejected: str | None = None) -> DataFrame:
    """Clean the raw transfer export into the transfers table (written, then read back).

    The export may be JSON lines (``file_format="json"``); unreadable ones go
    to the table ``rejected`` if it is given.  With the same ``target`` and ``checkpoint`` as an earlier run, only files
    that are new since then are added.  Without them, each run writes a table
    of its own.
    """
    from flowscope.streaming.ingest import ingest_transfers
    ws = Workspace(spark)
    return ingest_transfers(spark, folder, target or ws.path("transfers"),
                            checkpoint or ws.path("transfers_checkpoint"), file_format, rejected)


def wei_values(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.wei_values(TableSet(spark, folder)["ledger_transfers"])


def block_miners(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.block_miners(TableSet(spark, folder)["ledger_blocks"])


def contract_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.contract_addresses(TableSet(spark, folder)["ledger_transactions"])


def ledger_date_range(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.ledger_date_range(LedgerRun(spark, folder).transfers_lazy)


def distinct_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.distinct_transactions(LedgerRun(spark, folder).transfers_lazy)


def distinct_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.distinct_accounts(LedgerRun(spark, folder).transfers_lazy)


def issued_supply(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.issued_supply(LedgerRun(spark, folder).transfers_lazy)


def transfer_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.transfer_type_profile(LedgerRun(spark, folder).transfers_lazy)


def creation_depth_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.creation_depth_profile(LedgerRun(spark, folder).transfers_lazy)


def nested_creation_targets(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.nested_creation_targets(LedgerRun(spark, folder).transfers_lazy)


def daily_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Currency issued per day by genesis, mining and uncle rewards, with the running supply."""
    return ledger.daily_supply(LedgerRun(spark, folder).transfers_lazy)


def daily_peer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of the peer graph: transactions, distinct senders and receivers, value moved."""
    return graph.daily_peer_activity(LedgerRun(spark, folder).edges)


def busiest_account(transfers: DataFrame) -> DataFrame:
    """The address at either end of the most transfer rows (ties: smaller address)."""
    ends = transfers.select(F.explode(F.array("from_account", "to_account")).alias("address"))
    counts = ends.where(F.col("address").isNotNull()).groupBy("address").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("address")).limit(1).select("address")


def account_history(spark: SparkSession, folder: str, address: str | None = None) -> DataFrame:
    """Every transfer of ``address``; by default the busiest account of the ledger."""
    transfers = LedgerRun(spark, folder).transfers_lazy
    if address is not None:
        return ledger.account_history(transfers, address)
    target = busiest_account(transfers).select(F.col("address").alias("_a"))
    hit = (F.col("from_account") == F.col("_a")) | (F.col("to_account") == F.col("_a"))
    return (transfers.join(F.broadcast(target), hit, "left_semi").orderBy("block_num"))


def label_mint(spark: SparkSession, folder: str) -> DataFrame:
    return labels.label_mint(LedgerRun(spark, folder).transfers_lazy)


def label_dao(spark: SparkSession, folder: str) -> DataFrame:
    return labels.label_dao(TableSet(spark, folder)["dao_accounts"])


def label_contracts(spark: SparkSession, folder: str) -> DataFrame:
    run = LedgerRun(spark, folder)
    return labels.label_contracts(run.transfers_lazy, run.raw["ledger_transactions"])


def label_miners(spark: SparkSession, folder: str) -> DataFrame:
    run = LedgerRun(spark, folder)
    return labels.label_miners(run.transfers_lazy, run.raw["ledger_blocks"])


def label_uncles(spark: SparkSession, folder: str) -> DataFrame:
    return labels.label_uncles(LedgerRun(spark, folder).transfers_lazy)


def label_users(spark: SparkSession, folder: str) -> DataFrame:
    return labels.label_users(LedgerRun(spark, folder).transfers_lazy)


def account_types(spark: SparkSession, folder: str) -> DataFrame:
    """Label every ledger account; the account type table is written and read back."""
    return LedgerRun(spark, folder).account_types


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    return labels.label_counts(LedgerRun(spark, folder).account_types)


def label_coverage(spark: SparkSession, folder: str) -> DataFrame:
    run = LedgerRun(spark, folder)
    return labels.label_coverage(run.account_types, run.transfers)


def typed_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Every transfer with both account types and its date; the table is written."""
    return LedgerRun(spark, folder, write_typed=True).typed


def contract_free_tids(spark: SparkSession, folder: str) -> DataFrame:
    return graph.contract_free_tids(LedgerRun(spark, folder).transfers_lazy)


def peer_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return LedgerRun(spark, folder).peer


def ambiguous_tids(spark: SparkSession, folder: str) -> DataFrame:
    return graph.ambiguous_tids(LedgerRun(spark, folder).transfers_lazy)


def peer_edges(spark: SparkSession, folder: str, transfers_table: str | None = None) -> DataFrame:
    """One edge per contract-free transaction; typed transfers and edges are written."""
    return LedgerRun(spark, folder, write_typed=True, transfers_table=transfers_table).edges


def subgraph_retention(spark: SparkSession, folder: str) -> DataFrame:
    run = LedgerRun(spark, folder)
    return graph.subgraph_retention(run.edges, run.transfers)


def sender_stats(spark: SparkSession, folder: str) -> DataFrame:
    return LedgerRun(spark, folder).stats


def long_term_members(spark: SparkSession, folder: str, min_tx: int = 100, min_days: int = 250) -> DataFrame:
    """Senders with more than ``min_tx`` transactions over more than ``min_days`` days."""
    return LedgerRun(spark, folder, min_tx=min_tx, min_days=min_days).long_term


def most_active_members(spark: SparkSession, folder: str, k: int = 1000) -> DataFrame:
    """The ``k`` senders with most peer transactions, ranked."""
    return LedgerRun(spark, folder, k_active=k).most_active


def core_edges(spark: SparkSession, folder: str) -> DataFrame:
    return LedgerRun(spark, folder).core_edges


def core_size(spark: SparkSession, folder: str) -> DataFrame:
    return graph.core_size(LedgerRun(spark, folder).core_edges)


def node_index(spark: SparkSession, folder: str) -> DataFrame:
    return LedgerRun(spark, folder).node_index


def encode_edges(spark: SparkSession, folder: str) -> DataFrame:
    return LedgerRun(spark, folder).encoded


def core_daily_edges(spark: SparkSession, folder: str, transfers_table: str | None = None) -> DataFrame:
    """Raw ledger to daily transaction counts between core accounts, with node ids.

    Writes account types, edges, members, both cores, the node index and the
    daily edge table on the way.  ``transfers_table`` names a table that
    :func:`ledger_ingest` has written, to start from.
    """
    run = LedgerRun(spark, folder, transfers_table=transfers_table)
    return run.daily.select("core", "date", "from_id", "to_id", "num_transactions")


def snapshot_extent(spark: SparkSession, folder: str) -> DataFrame:
    return LedgerRun(spark, folder).extent


def day_spine(spark: SparkSession, folder: str) -> DataFrame:
    return LedgerRun(spark, folder).spine


def snapshot_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return LedgerRun(spark, folder).cells


def prune_empty_columns(spark: SparkSession, folder: str) -> DataFrame:
    return LedgerRun(spark, folder).columns


def row_normalize(spark: SparkSession, folder: str) -> DataFrame:
    return LedgerRun(spark, folder).normalized


def center_columns(spark: SparkSession, folder: str) -> DataFrame:
    run = LedgerRun(spark, folder)
    return matrix.center_columns(run.cells_idx, run.spine, run.columns, run.num_days)


def snapshot_pca(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Singular values of each core's normalized, centred snapshot matrix.

    Writes the day and column indexes (``days``, ``columns``), U by date
    (``u``), V by node pair (``v``) and ``singular_values`` as tables in the
    folder ``output``, by default a new one under the checkpoint folder.
    """
    run = LedgerRun(spark, folder, Workspace(spark, output))
    return run.write_factors()["singular_values"].select("core", "component", "sigma")


def factor_shapes(spark: SparkSession, folder: str) -> DataFrame:
    run = LedgerRun(spark, folder)
    return spectral.factor_shapes(run.s, run.num_days, run.num_columns)


def low_rank_reconstruction(spark: SparkSession, folder: str, k: int = 6) -> DataFrame:
    run = LedgerRun(spark, folder)
    return spectral.low_rank_reconstruction(run.u, run.s, run.leading_v(k), run.columns, run.spine, k)


def reconstruction_error_curve(spark: SparkSession, folder: str) -> DataFrame:
    return spectral.reconstruction_error_curve(LedgerRun(spark, folder).s)


def singular_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    return spectral.singular_spectrum(LedgerRun(spark, folder).s)


def component_weights(spark: SparkSession, folder: str) -> DataFrame:
    run = LedgerRun(spark, folder)
    return spectral.component_weights(run.u, run.spine)


def daily_price(spark: SparkSession, folder: str, start: dt.date | str | None = None,
                end: dt.date | str | None = None) -> DataFrame:
    """Daily mean high, mean low and midpoint from the candles, within inclusive dates."""
    return market.daily_price(TableSet(spark, folder)["price_candles"], start, end)


def weights_vs_price(spark: SparkSession, folder: str, scale: float = 100.0) -> DataFrame:
    """Component weight series beside the daily price divided by ``scale``."""
    run = LedgerRun(spark, folder)
    return market.weights_vs_price(spectral.component_weights(run.u, run.spine), run.price, scale)


def align_price(spark: SparkSession, folder: str, fill: float = 1.0) -> DataFrame:
    """A price for every matrix day; days without candles get ``fill``."""
    return LedgerRun(spark, folder, price_fill=fill).aligned


def demean_price(spark: SparkSession, folder: str, fill: float = 1.0) -> DataFrame:
    """Aligned price minus its mean over the matrix days."""
    return market.demean_price(LedgerRun(spark, folder, price_fill=fill).aligned)


def price_projection(spark: SparkSession, folder: str) -> DataFrame:
    return LedgerRun(spark, folder).coefs


def rank_components(spark: SparkSession, folder: str, by: str = "abs") -> DataFrame:
    """Components ranked by the size (``by="abs"``) or signed value of their price projection."""
    return market.rank_components(LedgerRun(spark, folder).coefs, by)


def price_fit_svd_order(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    run = LedgerRun(spark, folder)
    return market.price_fit_svd_order(run.u, run.coefs, run.aligned, run.spine, k)


def price_fit_ranked(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    run = LedgerRun(spark, folder)
    return market.price_fit_ranked(run.u, run.ranked, run.aligned, run.spine, k)


def price_fit_as_written(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """The literal price-fit variant for both component orders, for comparison
    with the projection fits: ``(core, date, order, fit)``."""
    run = LedgerRun(spark, folder)
    fits = [market.price_fit_as_written(run.u, run.coefs, run.aligned, run.spine, k, order)
            .select("core", "date", F.lit(order).alias("order"), "fit") for order in ("svd", "ranked")]
    return fits[0].unionByName(fits[1])


def price_fit_report(spark: SparkSession, folder: str, before: dt.date | str | None = None,
                     k: int = 4, output: str | None = None) -> DataFrame:
    """Daily price, demeaned price and four component fits; the report table is written.

    With the ``output`` folder of an earlier :func:`snapshot_pca`, the report
    starts from the tables there.
    """
    run = LedgerRun(spark, folder, Workspace(spark, output))
    svd_fit = market.price_fit_svd_order(run.u, run.coefs, run.aligned, run.spine, k)
    ranked_fit = market.price_fit_ranked(run.u, run.ranked, run.aligned, run.spine, k)
    report = market.price_fit_report(svd_fit, ranked_fit, run.aligned, before)
    return run.workspace.stage(report, "price_fit_report")


def basis_networks(spark: SparkSession, folder: str, k: int = 6, output: str | None = None) -> DataFrame:
    """The account pairs behind each core's ``k`` leading components, with their loadings.

    With the ``output`` folder of an earlier :func:`snapshot_pca`, the job
    only reads the right singular vectors and the node index there.
    """
    run = LedgerRun(spark, folder, Workspace(spark, output))
    return spectral.basis_networks(run.v if run.workspace.has("v") else run.leading_v(k), run.node_index, k)


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """What every account received, sent and held, for each day on which it took part in a transfer."""
    return ledger.account_balances(TableSet(spark, folder)["ledger_transfers"])


def ledger_reconciliation(spark: SparkSession, folder: str, file_format: str = "parquet",
                          rejected: str | None = None) -> DataFrame:
    """Compare the block, transaction and transfer exports block by block.

    The exports may be JSON lines (``file_format="json"``).  Unreadable lines
    are then written as tables in the folder ``rejected``, by default a new
    one under the checkpoint folder.
    """
    if file_format == "json" and rejected is None:
        rejected = Workspace(spark).path("unreadable")
    raw = TableSet(spark, folder, file_format, rejected)
    return ledger.reconcile_blocks(raw["ledger_blocks"], raw["ledger_transactions"], raw["ledger_transfers"])


def genesis_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Every account that money issued at genesis could have reached, and when at the earliest."""
    raw = TableSet(spark, folder)["ledger_transfers"]
    moved = "value > 0 and from_account is not null and to_account is not null"
    starts = ledger.clean_transfers(raw.where("type = 'GENESIS'")).where(moved)
    links = ledger.clean_transfers(raw.where(F.col("type").isin(*ledger.MOVING_TYPES) & F.col("block_number").isNotNull()))
    return reach.earliest_arrivals(links.where(moved).withColumnRenamed("block_num", "block"),
                                   starts.select(F.col("to_account").alias("account")), Workspace(spark))


def price_forecast(spark: SparkSession, folder: str, cutoff: str = "2021-12-01", k: int = 4,
                   output: str | None = None) -> DataFrame:
    """Fit the price on network structure before ``cutoff`` and forecast the days after it.

    Writes the forecast and its errors on training and held-out days as tables
    ``price_forecast`` and ``price_forecast_errors`` in ``output``, by default
    a new folder under the checkpoint folder.
    """
    run, target = LedgerRun(spark, folder), Workspace(spark, output)
    days = target.stage(lambda: forecast.price_forecast(run.edges, run.price, cutoff, run.workspace, k), "price_forecast")
    target.stage(lambda: forecast.forecast_errors(days), "price_forecast_errors")
    return days


def account_importance(spark: SparkSession, folder: str, transfers_table: str | None = None) -> DataFrame:
    """Standing of every account in the peer network, by whom it receives from and how these stand."""
    run = LedgerRun(spark, folder, transfers_table=transfers_table)
    return importance.account_importance(run.edges, run.workspace)


def money_cycles(spark: SparkSession, folder: str, window_hours: int = 24, transfers_table: str | None = None) -> DataFrame:
    """Accounts whose payment comes back through two others within ``window_hours``."""
    run = LedgerRun(spark, folder, transfers_table=transfers_table)
    return cycles.money_cycles(cycles.timed_edges(run.peer_by_receiver), run.workspace, window_hours)


def transfer_prices(spark: SparkSession, folder: str, transfers_table: str | None = None) -> DataFrame:
    """Every ledger transfer valued at the market price of its time."""
    run = LedgerRun(spark, folder, transfers_table=transfers_table)
    return market.transfer_prices(run.transfers_lazy.select(
        "ts", "tid", "transfer_type", "from_account", "to_account", "value"), run.raw["price_candles"])


def spent_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Which earlier receipts each payment spends, first in, first out, in exact wei."""
    return lots.spent_lots(TableSet(spark, folder)["ledger_transfers"], Workspace(spark))


def dense_cores(spark: SparkSession, folder: str, transfers_table: str | None = None) -> DataFrame:
    """Number of partners and core number of every account in the peer network."""
    run = LedgerRun(spark, folder, transfers_table=transfers_table)
    return cores.core_numbers(run.edges, run.workspace)


def account_communities(spark: SparkSession, folder: str, transfers_table: str | None = None,
                        output: str | None = None) -> DataFrame:
    """Groups of accounts in the peer network that deal mostly with each other.

    Writes the groups and the modularity they reach as tables
    ``account_communities`` and ``communities_modularity`` in ``output``, by
    default a new folder under the checkpoint folder.
    """
    run, target = LedgerRun(spark, folder, transfers_table=transfers_table), Workspace(spark, output)
    found = target.stage(lambda: communities.account_communities(run.edges, run.workspace), "account_communities")
    target.stage(lambda: communities.modularity(run.edges, found), "communities_modularity")
    return found


def accounts_in_range(spark: SparkSession, folder: str, ranges: list[tuple[dt.date, dt.date]] | None = None,
                      output: str | None = None) -> DataFrame:
    """Estimate the distinct active accounts of each range of dates, by default the 30 days up to each active date.

    ``output`` names a folder for the summaries.  If they are there already,
    the ledger is not read again.
    """
    workspace = Workspace(spark, output)
    daily = workspace.stage(lambda: activity.daily_summaries(
        activity.active_accounts(LedgerRun(spark, folder).transfers_lazy)), "daily_accounts")
    blocks = workspace.stage(lambda: activity.block_summaries(daily), "block_accounts")
    wanted = activity.trailing_ranges(daily) if ranges is None else spark.createDataFrame(
        ranges, "first_date date, last_date date")
    return activity.accounts_in_ranges(blocks, wanted)


def accounts_in_range_error(spark: SparkSession, folder: str) -> DataFrame:
    """Measured error of :func:`accounts_in_range`: estimate and exact number for the 30 days up to each active date."""
    exact = activity.exact_trailing_accounts(activity.active_accounts(LedgerRun(spark, folder).transfers_lazy))
    error = F.when(F.col("exact") > 0, F.abs(F.col("accounts") / F.col("exact") - 1)).otherwise(F.col("accounts"))
    return accounts_in_range(spark, folder).join(exact, "last_date").select(
        "first_date", "last_date", "accounts", "exact", error.alias("error"))


TYPE_ACTIVITY = """
SELECT user_type, rank, coalesce(num_sent, 0) AS num_sent, coalesce(value_sent, 0) AS value_sent,
       coalesce(num_received, 0) AS num_received, coalesce(value_received, 0) AS value_received
FROM type_hierarchy LEFT JOIN (
  SELECT user_type, sum(sent) AS num_sent, sum(sent * value) AS value_sent,
         sum(received) AS num_received, sum(received * value) AS value_received
  FROM (SELECT stack(2, from_type, 1, 0, to_type, 0, 1) AS (user_type, sent, received), value FROM typed_transfers)
  GROUP BY user_type) USING (user_type)"""


def type_activity(spark: SparkSession, folder: str, transfers_table: str | None = None) -> DataFrame:
    """What accounts of each type sent and received: transfers and value, with a row for every type."""
    run = LedgerRun(spark, folder, transfers_table=transfers_table)
    tables = {"type_hierarchy": labels.type_hierarchy(spark), "typed_transfers": run.typed}
    return sql_over_views(spark, tables, TYPE_ACTIVITY)


def snapshot_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write each core's normalized matrix and its factors as text, for tools that read plain files.

    ``target`` gets the new folders ``matrix``, ``u``, ``s`` and ``v``; by
    default they are written under the checkpoint folder.  In ``u`` the rows
    without a date stand for every day without edges.  Returns what the files
    hold when they are read back: ``part``, ``core``, ``num_rows`` and
    ``norm``, the root of the sum of squares.
    """
    run = LedgerRun(spark, folder)
    target = (target or run.workspace.path("text")).rstrip("/")
    write_matrix_text(run.cells_idx, f"{target}/matrix", ["core", "day_idx"])
    u = run.u.join(F.broadcast(run.spine), "day_idx", "left")
    stored = store_factors(spark, {"u": u, "s": run.s, "v": run.v}, target)
    values = {"matrix": read_matrix_text(spark, f"{target}/matrix", {"core": "string", "day_idx": "int"}).select("core", "value"),
              "u": stored["u"].select("core", "weight"), "s": stored["s"].select("core", "sigma"),
              "v": stored["v"].select("core", "loading")}
    parts = [df.toDF("core", "value").groupBy(F.lit(name).alias("part"), "core").agg(
        F.count(F.lit(1)).alias("num_rows"), F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
        for name, df in values.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
