"""Exactly-once, resumable ingestion of raw transfer exports.

The raw export folder is read as a file stream with a declared schema,
cleaned with the same expressions as the batch job and written by the file
sink.  The checkpoint records which input files were committed, so a
restarted run picks up where it stopped and every input row lands in the
transfers table exactly once.  ``availableNow`` processes everything present
and stops, which suits scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators.ledger import clean_transfers
from flowscope.sources.tables import RAW_SCHEMAS, parse_json_lines, table_path

# Bounds a batch, whatever the size of the export.
FILES_PER_BATCH = 1000


def export_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                  max_files_per_trigger: int = FILES_PER_BATCH, lines: bool = False,
                  table: str = "ledger_transfers") -> DataFrame:
    """A folder of exports as a stream of typed rows of ``table``, or of text ``lines``.

    ``file_glob`` restricts the folder's files by name (for folders that
    also hold other tables); new matching files are picked up as they land.
    """
    reader = spark.readStream
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    # Files are taken however old they are; by default, one a week older than the newest would be skipped.
    reader = reader.option("maxFileAge", "36500d").option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(source) if lines else reader.schema(RAW_SCHEMAS[table]).parquet(source)


def export_place(spark: SparkSession, folder: str, table: str, file_format: str = "parquet") -> tuple[str, str | None]:
    """Folder and file name pattern of an export, which is a folder of files or a single one."""
    export = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path(folder, table).removesuffix('.parquet')}.{file_format}")
    files = export.getFileSystem(spark._jsc.hadoopConfiguration())
    # A stream reads folders, so one file is picked out of its folder.
    return (export.toString(), None) if files.getFileStatus(export).isDirectory() else (folder, export.getName())


def transfer_stream(spark: SparkSession, source: str, file_glob: str | None = None,
                    max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Cleaned transfers as a streaming DataFrame over a folder of Parquet exports."""
    return clean_transfers(export_stream(spark, source, file_glob, max_files_per_trigger))


def append_new(stream: DataFrame, target: str, checkpoint: str) -> None:
    """Append every row of ``stream`` that ``checkpoint`` does not know yet to the table at ``target``."""
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("path", target).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def run_transfer_ingest(spark: SparkSession, source: str, target: str, checkpoint: str,
                        file_glob: str | None = None, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
    """Append every not-yet-ingested export file of ``source`` to the table at ``target``."""
    append_new(transfer_stream(spark, source, file_glob, max_files_per_trigger), target, checkpoint)


def ingest_transfers(spark: SparkSession, folder: str, target: str, checkpoint: str, file_format: str = "parquet",
                     rejected: str | None = None) -> DataFrame:
    """Ingest ``<folder>/ledger_transfers.<file_format>`` into ``target`` and read the table back.

    The format is ``parquet`` or ``json`` (one object per line).  Lines that
    cannot be read are left out; with ``rejected`` they are appended to the
    table of that path.
    """
    if file_format not in ("parquet", "json"):
        raise ValueError("file_format must be 'parquet' or 'json'")
    place = export_place(spark, folder, "ledger_transfers", file_format)
    if file_format == "parquet":
        run_transfer_ingest(spark, place[0], target, checkpoint, file_glob=place[1])
    else:
        good, bad = parse_json_lines(export_stream(spark, *place, lines=True), RAW_SCHEMAS["ledger_transfers"])
        append_new(clean_transfers(good), target, checkpoint)
        if rejected is not None:
            append_new(bad, rejected, f"{checkpoint.rstrip('/')}-rejected")
    return spark.read.parquet(target)
