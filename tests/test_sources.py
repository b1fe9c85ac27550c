import json
import os
import tempfile

from flowscope.functions.parsing import cast_or_default
from flowscope.sources.stage import Workspace
from flowscope.sources.text import scan_csv_headerless, scan_json
from flowscope.sources.views import sql_over_views


def test_sql_over_views_cleans_up(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, name string")
    b = spark.createDataFrame([(1, 10.0), (1, 5.0), (3, 1.0)], "id int, amount double")
    out = sql_over_views(spark, {"accounts_t": a, "moves_t": b},
                         "SELECT a.name, sum(m.amount) AS total FROM accounts_t a JOIN moves_t m USING (id) GROUP BY a.name",
                         cache=["accounts_t"])
    assert [tuple(r) for r in out.collect()] == [("x", 15.0)]
    assert not spark.catalog.tableExists("accounts_t") and not spark.catalog.tableExists("moves_t")
    out.unpersist()


def test_json_and_headerless_scans(spark):
    folder = tempfile.mkdtemp(prefix="scans-")
    with open(os.path.join(folder, "a.json"), "w") as f:
        for row in ({"block": 1, "miner": "m1"}, {"block": 2, "miner": None}):
            f.write(json.dumps(row) + "\n")
    rows = scan_json(spark, folder).orderBy("block").collect()
    assert [(r.block, r.miner) for r in rows] == [(1, "m1"), (2, None)]
    csv_dir = os.path.join(folder, "csv")
    os.makedirs(csv_dir)
    with open(os.path.join(csv_dir, "r.csv"), "w") as f:
        f.write(" repo , alice , 12 \nrepo2,bob,n/a\n")
    raw = scan_csv_headerless(spark, csv_dir, ["repository", "login", "contributions"])
    typed = raw.select("repository", "login", cast_or_default("contributions", "int").alias("n"))
    assert sorted(tuple(r) for r in typed.collect()) == [("repo", "alice", 12), ("repo2", "bob", 0)]


def test_named_workspace_continues_from_complete_tables(spark, tmp_path):
    first = Workspace(spark, str(tmp_path / "run")).stage(spark.range(3), "ids")
    again = Workspace(spark, str(tmp_path / "run"))
    assert again.has("ids") and not again.has("other")
    assert again.stage(spark.range(5), "ids").count() == first.count() == 3
    assert not Workspace(spark).has("ids")
