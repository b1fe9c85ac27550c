"""Jobs over comma text and JSON lines give what they give over Parquet."""

import pytest

from compare import compare, data_dir, duck_frame, spark_frame
from flowscope.functions.geo import register_distance
from flowscope.plans import ledger, ledger_sql, trips
from flowscope.plans.exports import query_exports
from flowscope.sources.tables import read_table


def test_trip_jobs_over_comma_text(spark, tmp_path):
    folder = data_dir("sf0.001")
    for name in ("bike_trips", "bike_stations"):
        read_table(spark, folder, name).write.option("escape", '"').csv(
            str(tmp_path / f"{name}.csv"), ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    for job in (trips.trip_load, trips.relocation_flows):
        text = spark_frame(job(spark, str(tmp_path), file_format="csv"))
        assert len(text) > 0 and compare(text, spark_frame(job(spark, folder))) == []


def test_reconciliation_over_json_lines(spark, tmp_path):
    folder, rejected = data_dir("sf0.001"), str(tmp_path / "rejected")
    for name in ("ledger_blocks", "ledger_transactions", "ledger_transfers"):
        read_table(spark, folder, name).write.json(str(tmp_path / f"{name}.json"))
    # Made-up damage: a cut line, a line that is no object and an empty one.
    (tmp_path / "ledger_blocks.json" / "part-damaged.json").write_text('{"block_number": 12, "mi\nnothing\n\n')
    text = spark_frame(ledger.ledger_reconciliation(spark, str(tmp_path), "json", rejected))
    assert compare(text, spark_frame(ledger.ledger_reconciliation(spark, folder))) == []
    lines = {r.line for r in spark.read.parquet(f"{rejected}/ledger_blocks").collect()}
    assert lines == {'{"block_number": 12, "mi', "nothing"}
    assert spark.read.parquet(f"{rejected}/ledger_transfers").count() == 0


def test_distance_in_sql(spark):
    register_distance(spark)
    row = spark.sql("SELECT distance_km(0, 0, 0, 1) AS a, distance_km(0, 0, 0, 180) AS b, distance_km(1, NULL, 2, 3) AS c").first()
    assert row.a == pytest.approx(111.194927) and row.b == pytest.approx(20015.0868) and row.c is None


def test_plain_text_keeps_quotes(spark, tmp_path):
    (tmp_path / "bike_trips.txt").write_text(
        'Trip ID,Duration\n 7 , 60,3/1/2021 8:05, 5" Pier ,2,3/1/2021 8:06,"B",3,11,Customer,94107\nTrip ID,Duration\n8\n')
    rows = {r.trip_id: r for r in trips.trip_load(spark, str(tmp_path), file_format="txt").collect()}
    assert set(rows) == {7, 8}
    assert (rows[7].start_station, rows[7].end_station, rows[7].bike_id) == ('5" Pier', '"B"', 11)
    assert (rows[8].start_station, rows[8].bike_id) == ("", 0)


def test_sql_over_exports_with_inferred_types(spark, tmp_path):
    (tmp_path / "cities.csv").write_text('name,people\n"A, upper",3\nB,4\n')
    (tmp_path / "cities.json").write_text('{"name": "A, upper", "people": 3}\n{"name": "B", "people": 4}\n')
    for file_format in ("csv", "json"):
        got = query_exports(spark, str(tmp_path), ["cities"], "SELECT max(name) AS name, sum(people) AS people FROM cities", file_format)
        assert [tuple(r) for r in got.collect()] == [("B", 7)]


def test_activity_of_account_types(spark):
    folder = data_dir("sf0.01")
    assert compare(spark_frame(ledger.type_activity(spark, folder)), duck_frame(folder, ledger_sql.TYPE_ACTIVITY)) == []


def test_exported_snapshot_holds_the_decomposition(spark, tmp_path):
    folder, target = data_dir("sf0.001"), str(tmp_path / "text")
    parts = {(r.part, r.core): r for r in ledger.snapshot_export(spark, folder, target).collect()}
    run = ledger.LedgerRun(spark, folder)
    sigmas = {}
    for r in run.s.collect():
        sigmas.setdefault(r.core, []).append(r.sigma)
    assert sigmas and {core for part, core in parts if part == "s"} == set(sigmas)
    for core, values in sigmas.items():
        assert parts["s", core].num_rows == len(values)
        assert parts["s", core].norm == pytest.approx(sum(v * v for v in values) ** 0.5)
        assert parts["v", core].norm == pytest.approx(len(values) ** 0.5)
        assert parts["matrix", core].num_rows == run.cells_idx.where(run.cells_idx.core == core).count()
