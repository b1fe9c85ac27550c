import os
import shutil
import tempfile

from flowscope.sources.tables import table_path
from flowscope.streaming.ingest import run_transfer_ingest


def test_ingest_resumes_and_lands_each_row_once(spark, tables_dir):
    raw = table_path(os.path.join(tables_dir, "sf0.001"), "ledger_transfers")
    work = tempfile.mkdtemp(prefix="ingest-")
    source = os.path.join(work, "exports")
    os.makedirs(source)
    shutil.copy(raw, os.path.join(source, "part-1.parquet"))
    target, checkpoint = os.path.join(work, "transfers"), os.path.join(work, "checkpoint")
    run_transfer_ingest(spark, source, target, checkpoint)
    first = spark.read.parquet(target).count()
    run_transfer_ingest(spark, source, target, checkpoint)
    assert spark.read.parquet(target).count() == first
    shutil.copy(raw, os.path.join(source, "part-2.parquet"))
    run_transfer_ingest(spark, source, target, checkpoint)
    assert spark.read.parquet(target).count() == 2 * first
    assert first == spark.read.parquet(raw).count()


def test_folder_tables_and_old_files_land_and_runs_resume(spark, tables_dir, tmp_path):
    from flowscope.plans.ledger import ledger_ingest
    table = tmp_path / "export" / "ledger_transfers.parquet"
    table.mkdir(parents=True)
    first = os.path.join(tables_dir, "sf0.001", "ledger_transfers.parquet")
    rows = spark.read.parquet(first).count()
    shutil.copy(first, table / "part-0.parquet")
    target, checkpoint = str(tmp_path / "transfers"), str(tmp_path / "checkpoint")
    assert ledger_ingest(spark, str(tmp_path / "export"), target, checkpoint).count() == rows
    shutil.copy(first, table / "part-1.parquet")
    os.utime(table / "part-1.parquet", (1.5e9, 1.5e9))  # years older than the first file
    assert ledger_ingest(spark, str(tmp_path / "export"), target, checkpoint).count() == 2 * rows
    assert ledger_ingest(spark, str(tmp_path / "export"), target, checkpoint).count() == 2 * rows


def test_single_file_export(spark, tables_dir):
    from flowscope.plans.ledger import ledger_ingest
    folder = os.path.join(tables_dir, "sf0.001")
    assert ledger_ingest(spark, folder).count() == spark.read.parquet(table_path(folder, "ledger_transfers")).count()


def test_json_lines_are_ingested_like_parquet(spark, tables_dir, tmp_path):
    """The same export as JSON lines, with two made-up broken ones, arrives in two runs."""
    from flowscope.plans.ledger import ledger_ingest
    source = os.path.join(tables_dir, "sf0.001")
    want = ledger_ingest(spark, source).collect()
    folder = tmp_path / "ledger_transfers.json"
    spark.read.parquet(f"{source}/ledger_transfers.parquet").repartition(2).write.json(str(folder))
    target, checkpoint, rejected = (str(tmp_path / name) for name in ("table", "checkpoint", "rejected"))
    first = ledger_ingest(spark, str(tmp_path), target, checkpoint, "json", rejected)
    assert sorted(map(str, first.collect())) == sorted(map(str, want))
    (folder / "late.json").write_text('{"block_number": 7, "type": "FEE", "value": "0x1"}\n{"block_number": \nnot json\n\n')
    second = ledger_ingest(spark, str(tmp_path), target, checkpoint, "json", rejected)
    assert second.count() == len(want) + 1
    assert sorted(r.line for r in spark.read.parquet(rejected).collect()) == ["not json", '{"block_number": ']
