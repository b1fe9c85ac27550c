"""A hand-made ledger with known labels and peer edges (addresses are made up for the test)."""

import datetime as dt

import pytest

from flowscope.operators import graph, labels
from flowscope.operators.ledger import TRANSFER_COLUMNS

SCHEMA = ("block_num bigint, depth int, from_account string, ts timestamp_ntz, to_account string, "
          "tid string, transfer_type string, value double")


def _t(day, tid, kind, src, dst, value):
    return (day, 0, src, dt.datetime(2016, 1, day, 12), dst, tid, kind, value)


ROWS = [
    _t(1, None, "MINED", "mint", "m", 5.0),
    _t(1, "t1", "TRANSACTION", "u1", "u2", 2.0),
    _t(2, "t1", "TRANSACTION", "u1", "u2", 3.0),
    _t(1, "t1", "FEE", "u1", "m", 0.25),
    _t(1, "t2", "TRANSACTION", "u2", "x", 1.0),
    _t(1, "t2", "FEE", "u2", "m", 0.25),
    _t(2, "t3", "TRANSACTION", "u1", "d", 4.0),
    _t(2, "t4", "CREATION", "u1", "c", 1.0),
    _t(2, "t4", "TRANSACTION", "u1", "u2", 1.0),
    _t(2, "t5", "TRANSACTION", "u2", "c", 1.0),
    _t(2, "t6", "TRANSACTION", "u2", "u1", 0.0),
    _t(2, "t7", "TRANSACTION", "c", "u1", 6.0),
]


@pytest.fixture(scope="module")
def ledger(spark):
    transfers = spark.createDataFrame(ROWS, SCHEMA).select(*TRANSFER_COLUMNS)
    blocks = spark.createDataFrame([("m",)], "miner string")
    transactions = spark.createDataFrame([(None,), ("",)], "contract_address string")
    dao = spark.createDataFrame([("address", "balance", "extra_balance_account"), (" d ", "1", "")],
                                "address string, balance string, extra_balance_account string")
    types = labels.account_types(labels.all_evidence(transfers, blocks, transactions, dao))
    return transfers, types


def test_account_types(ledger):
    _, types = ledger
    got = {r.address: r.user_type for r in types.collect()}
    assert got == {"mint": "mint", "d": "dao", "c": "contract", "m": "miner", "u1": "user", "u2": "user"}


def test_peer_edges(ledger):
    transfers, types = ledger
    typed = labels.typed_transfers(transfers, types)
    edges = graph.merge_split_transactions(graph.peer_transfers(typed, graph.tainted_tids(transfers)))
    got = sorted((r.tid, r.date.day, r.from_account, r.to_account, r.value) for r in edges.collect())
    assert got == [("t1", 1, "u1", "u2", 5.0), ("t3", 2, "u1", "d", 4.0), ("t7", 2, "c", "u1", 6.0)]


def test_ambiguous_tids_finds_fee_receivers(ledger):
    transfers, types = ledger
    got = {r.tid for r in graph.ambiguous_tids(labels.typed_transfers(transfers, types)).collect()}
    assert got == {"t1", "t2", "t4"}


def test_cores_and_dense_ids(ledger, spark):
    transfers, types = ledger
    typed = labels.typed_transfers(transfers, types)
    edges = graph.merge_split_transactions(graph.peer_transfers(typed, graph.tainted_tids(transfers)))
    stats = graph.sender_stats(edges)
    top = graph.most_active_members(stats, k=2).collect()
    assert [(r.account, r.rank) for r in top] == [("u1", 1), ("c", 2)]
    core = graph.induced_core(edges, graph.most_active_members(stats, k=2), "AU")
    assert sorted(r.tid for r in core.collect()) == ["t7"]
    index = {r.address: r.idx for r in graph.node_index(core).collect()}
    assert index == {"u1": 0, "c": 1}
