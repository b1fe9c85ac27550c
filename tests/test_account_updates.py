"""Accounts kept up to date in parts equal a full recomputation."""
import datetime as dt
import json
import os

from compare import compare, data_dir, duck_frame, spark_frame
from flowscope.plans import ledger_sql
from flowscope.sources.tables import read_table
from flowscope.streaming.updates import AccountTable

EXPORTS = ("ledger_transfers", "ledger_blocks", "ledger_transactions")


def transfer(sender, receiver, wei, kind="TRANSACTION", day="2021-05-01", depth=0):
    return {"from_address": sender, "to_address": receiver, "value": hex(wei), "type": kind, "depth": depth,
            "timestamp": f"{day} 10:00:00 UTC"}


def deliver(inbox, export, part, rows):
    folder = os.path.join(inbox, export, part)
    os.makedirs(folder)
    with open(os.path.join(folder, "rows.json"), "w") as out:
        out.write("\n".join(r if isinstance(r, str) else json.dumps(r) for r in rows))


def state(table):
    return {r["account"]: (r["user_type"], None if r["balance"] is None else int(r["balance"]), r["last_date"])
            for r in table.read().collect()}


def test_parts_change_types_and_balances_once(spark, tmp_path):
    first, again = str(tmp_path / "first"), str(tmp_path / "again")
    table = AccountTable(spark, str(tmp_path / "accounts"))
    table.start(spark.createDataFrame([("address", "", "extra_balance_account"), (" fund ", "1", "")],
                                      "address string, balance string, extra_balance_account string"))
    assert state(table) == {"fund": ("dao", 0, None)}

    day = dt.date(2021, 5, 1)
    deliver(first, "ledger_transfers", "b", [
        transfer("n", "pool", 5, "MINED"), transfer("pool", "x", 3), transfer("pool", "x", 3), "{broken", transfer(None, "x", 1)])
    assert table.update(first) == ["ledger_transfers/b"]
    assert state(table) == {"fund": ("dao", 0, None), "n": ("mint", -5, day), "pool": (None, -1, day), "x": (None, 7, day)}

    # A late part names a smaller issuer and a block's miner; the first part comes again under the same name.
    deliver(again, "ledger_transfers", "b", [transfer("pool", "x", 1000)])
    deliver(again, "ledger_transfers", "a", [transfer("m", "pool", 10 ** 30, "MINED", "2021-04-01"), transfer("x", "x", 2, "FEE")])
    deliver(again, "ledger_blocks", "a", [{"miner": "pool"}, {"miner": None}])
    deliver(again, "ledger_transactions", "a", [{"contract_address": "x"}, {"contract_address": ""}])
    assert table.update(again) == ["ledger_transfers/a", "ledger_blocks/a", "ledger_transactions/a"]
    want = {"fund": ("dao", 0, None), "n": (None, -5, day), "m": ("mint", -10 ** 30, dt.date(2021, 4, 1)),
            "pool": ("miner", 10 ** 30 - 1, day), "x": ("contract", 7, day)}
    assert state(table) == want
    assert table.update(first) == table.update(again) == table.update(str(tmp_path / "none")) == []
    assert state(table) == want


def test_failed_update_leaves_the_last_version(spark, tmp_path):
    table = AccountTable(spark, str(tmp_path / "accounts"))
    deliver(str(tmp_path / "in"), "ledger_transfers", "a", [transfer("a", "b", 1)])
    table.update(str(tmp_path / "in"))
    before = state(table)
    # An update that stopped before it was complete.
    table.read().write.parquet(str(tmp_path / "accounts" / "version-00000002" / "accounts"))
    assert state(table) == before
    deliver(str(tmp_path / "in"), "ledger_transfers", "b", [transfer("a", "b", 1)])
    assert table.update(str(tmp_path / "in")) == ["ledger_transfers/b"]
    assert state(table)["b"][1] == 2


def test_monthly_parts_equal_one_pass(spark, tmp_path):
    folder = data_dir("sf0.001")
    for name in EXPORTS:
        rows = read_table(spark, folder, name).selectExpr("*", "date_format(exported_at, 'yyyy-MM') AS month")
        rows.write.partitionBy("month").json(str(tmp_path / "in" / name))
    table = AccountTable(spark, str(tmp_path / "accounts"))
    table.start(read_table(spark, folder, "dao_accounts"))
    table.update(str(tmp_path / "in"))
    assert compare(spark_frame(table.read()), duck_frame(folder, ledger_sql.ACCOUNTS_AT_THE_END)) == []
