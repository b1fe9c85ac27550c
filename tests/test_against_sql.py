"""Compare jobs with their reference SQL (run in DuckDB) on the sf0.01 tables, and on the
small table set with nulls, repeated rows and repeated keys when it is present.

Report jobs run through their public ``(spark, folder)`` functions.  The
ledger chain is compared step by step from one shared run, so the expensive
prefix (cleaning, labels, edges, cores) is computed once.
"""

import os

import pytest

from compare import compare, data_dir, duck_frame, spark_frame
from flowscope.operators import graph, labels, ledger, matrix
from flowscope.plans import crashes, crashes_sql, repositories, repositories_sql, trips, trips_sql
from flowscope.plans import ledger as ledger_jobs
from flowscope.plans import ledger_sql
from flowscope.plans.ledger import LedgerRun

SCALES = ["sf0.01"] + (["odd"] if os.path.isdir(data_dir("odd")) else [])

REPORT_JOBS = [(mod, sql, name.lower())
               for mod, sql in ((repositories, repositories_sql), (trips, trips_sql), (crashes, crashes_sql))
               for name in dir(sql) if name.isupper() and not name.startswith("_")]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("mod,sql,name", REPORT_JOBS, ids=[n for _, _, n in REPORT_JOBS])
def test_report_job(spark, mod, sql, name, scale):
    folder = data_dir(scale)
    got = spark_frame(getattr(mod, name)(spark, folder))
    assert compare(got, duck_frame(folder, getattr(sql, name.upper()))) == []


@pytest.fixture(scope="module", params=SCALES)
def run(spark, request):
    return LedgerRun(spark, data_dir(request.param))


LEDGER_STEPS = {
    "ledger_ingest": lambda r: r.transfers,
    "wei_values": lambda r: ledger.wei_values(r.raw["ledger_transfers"]),
    "block_miners": lambda r: ledger.block_miners(r.raw["ledger_blocks"]),
    "contract_addresses": lambda r: ledger.contract_addresses(r.raw["ledger_transactions"]),
    "ledger_date_range": lambda r: ledger.ledger_date_range(r.transfers),
    "distinct_transactions": lambda r: ledger.distinct_transactions(r.transfers),
    "distinct_accounts": lambda r: ledger.distinct_accounts(r.transfers),
    "issued_supply": lambda r: ledger.issued_supply(r.transfers),
    "transfer_type_profile": lambda r: ledger.transfer_type_profile(r.transfers),
    "creation_depth_profile": lambda r: ledger.creation_depth_profile(r.transfers),
    "nested_creation_targets": lambda r: ledger.nested_creation_targets(r.transfers),
    "label_mint": lambda r: labels.label_mint(r.transfers),
    "label_dao": lambda r: labels.label_dao(r.raw["dao_accounts"]),
    "label_contracts": lambda r: labels.label_contracts(r.transfers, r.raw["ledger_transactions"]),
    "label_miners": lambda r: labels.label_miners(r.transfers, r.raw["ledger_blocks"]),
    "label_uncles": lambda r: labels.label_uncles(r.transfers),
    "label_users": lambda r: labels.label_users(r.transfers),
    "account_types": lambda r: r.account_types,
    "label_counts": lambda r: labels.label_counts(r.account_types),
    "label_coverage": lambda r: labels.label_coverage(r.account_types, r.transfers),
    "typed_transfers": lambda r: r.typed,
    "contract_free_tids": lambda r: graph.contract_free_tids(r.transfers),
    "peer_transfers": lambda r: r.peer,
    "ambiguous_tids": lambda r: graph.ambiguous_tids(r.typed),
    "peer_edges": lambda r: r.edges,
    "subgraph_retention": lambda r: graph.subgraph_retention(r.edges, r.transfers),
    "sender_stats": lambda r: r.stats,
    "long_term_members": lambda r: r.long_term,
    "most_active_members": lambda r: r.most_active,
    "core_edges": lambda r: r.core_edges,
    "core_size": lambda r: graph.core_size(r.core_edges),
    "node_index": lambda r: r.node_index,
    "encode_edges": lambda r: r.encoded,
    "core_daily_edges": lambda r: r.daily,
    "snapshot_extent": lambda r: r.extent,
    "day_spine": lambda r: r.spine,
    "snapshot_matrix": lambda r: r.cells,
    "prune_empty_columns": lambda r: r.columns,
    "row_normalize": lambda r: r.normalized,
    "daily_price": lambda r: r.price,
    "align_price": lambda r: r.aligned,
    "demean_price": lambda r: ledger_jobs.market.demean_price(r.aligned),
    "daily_supply": lambda r: ledger.daily_supply(r.transfers),
    "daily_peer_activity": lambda r: graph.daily_peer_activity(r.edges),
}


@pytest.mark.parametrize("name", sorted(LEDGER_STEPS))
def test_ledger_step(run, name):
    got = spark_frame(LEDGER_STEPS[name](run))
    assert compare(got, duck_frame(run.raw.folder, getattr(ledger_sql, name.upper()))) == []


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", ["account_balances", "ledger_reconciliation"])
def test_raw_ledger_job(spark, name, scale):
    folder = data_dir(scale)
    got = spark_frame(getattr(ledger_jobs, name)(spark, folder))
    assert compare(got, duck_frame(folder, getattr(ledger_sql, name.upper()))) == []


def test_account_history_job(spark):
    folder = data_dir("sf0.01")
    got = spark_frame(ledger_jobs.account_history(spark, folder))
    assert compare(got, duck_frame(folder, ledger_sql.ACCOUNT_HISTORY)) == []


def test_center_columns_small(spark):
    folder = data_dir("sf0.001")
    r = LedgerRun(spark, folder)
    got = spark_frame(matrix.center_columns(r.cells_idx, r.spine, r.columns, r.num_days))
    assert compare(got, duck_frame(folder, ledger_sql.CENTER_COLUMNS)) == []


def test_parameters_reach_the_jobs(spark):
    folder = data_dir("sf0.01")
    window = spark_frame(ledger_jobs.daily_price(spark, folder, start="2021-03-01", end="2021-03-31"))
    expected = duck_frame(folder, "WITH " + ledger_sql._PRICE[1:] +
                          " SELECT * FROM price WHERE date BETWEEN DATE '2021-03-01' AND DATE '2021-03-31'")
    assert len(window) == 31 and compare(window, expected) == []
    loose = ledger_jobs.long_term_members(spark, folder, min_tx=10, min_days=30).count()
    strict = ledger_jobs.long_term_members(spark, folder).count()
    assert loose > strict
