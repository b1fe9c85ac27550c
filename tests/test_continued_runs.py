"""Ledger jobs that continue from tables of earlier jobs."""

from compare import data_dir
from flowscope.plans import ledger


def test_report_continues_from_written_factors(spark, tmp_path):
    folder, output = data_dir("sf0.001"), str(tmp_path / "factors")
    sigma = ledger.snapshot_pca(spark, folder, output)
    v = spark.read.parquet(f"{output}/v")
    assert sigma.count() == spark.read.parquet(f"{output}/singular_values").count()
    assert {"core", "from_id", "to_id", "component", "loading"} <= set(v.columns)
    report = ledger.price_fit_report(spark, folder, output=output)
    assert report.count() == spark.read.parquet(f"{output}/days").count()


def test_jobs_start_from_the_ingested_table(spark, tmp_path):
    folder, table = data_dir("sf0.001"), str(tmp_path / "transfers")
    ledger.ledger_ingest(spark, folder, table, str(tmp_path / "progress"))
    ingested = ledger.LedgerRun(spark, folder, transfers_table=table)
    raw = ledger.LedgerRun(spark, folder)
    assert sorted(map(tuple, ingested.account_types.collect())) == sorted(map(tuple, raw.account_types.collect()))
