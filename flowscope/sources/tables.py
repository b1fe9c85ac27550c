"""Declared schemas for the raw exports and a reader for a folder of tables.

Declaring the schema skips inference and lets Spark read only the columns a
job uses (the scan's ``ReadSchema`` shows the pruned set).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope.sources.text import scan_csv_headerless, scan_csv_inferred, scan_csv_trimmed, scan_json

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "ledger_transfers": _schema(
        ("block_hash", S), ("block_number", L), ("depth", I), ("from_address", S),
        ("transfer_index", I), ("timestamp", S), ("to_address", S), ("transaction_index", I),
        ("transaction_hash", S), ("trace_id", S), ("type", S), ("value", S),
        ("exported_at", T.TimestampNTZType())),
    "ledger_blocks": _schema(
        ("block_number", L), ("block_hash", S), ("parent_hash", S), ("difficulty", S),
        ("extra_data", S), ("gas_limit", L), ("miner", S), ("gas_used", L), ("size", I),
        ("timestamp", S), ("transaction_count", I), ("uncle_count", I),
        ("exported_at", T.TimestampNTZType())),
    "ledger_transactions": _schema(
        ("transaction_hash", S), ("block_number", L), ("contract_address", S),
        ("from_address", S), ("gas", L), ("gas_price", S), ("input", S), ("nonce", L),
        ("timestamp", S), ("to_address", S), ("transaction_index", I), ("value", S),
        ("exported_at", T.TimestampNTZType())),
    "dao_accounts": _schema(("address", S), ("balance", S), ("extra_balance_account", S)),
    "price_candles": _schema(
        ("close", D), ("date", L), ("high", D), ("low", D), ("open", D),
        ("quote_volume", D), ("volume", D), ("weighted_average", D)),
    "repositories": _schema(
        ("repository_name", S), ("owner_login", S), ("created_at", S), ("updated_at", S),
        ("stargazers_count", S), ("forks_count", S), ("language", S), ("description", S)),
    "contributions": _schema(("repository", S), ("login", S), ("contributions", S)),
    "bike_trips": _schema(
        ("trip_id", S), ("duration", S), ("start_date", S), ("start_station", S),
        ("start_terminal", S), ("end_date", S), ("end_station", S), ("end_terminal", S),
        ("bike_no", S), ("subscriber_type", S), ("zip_code", S)),
    "bike_stations": _schema(
        ("station_id", S), ("name", S), ("lat", S), ("long", S), ("dockcount", S),
        ("landmark", S), ("installation", S)),
    "daily_weather": _schema(*[(name, S) for name in (
        "pdt", "max_temp_f", "mean_temp_f", "min_temp_f", "max_dew_f", "mean_dew_f",
        "min_dew_f", "max_humidity", "mean_humidity", "min_humidity", "max_pressure_in",
        "mean_pressure_in", "min_pressure_in", "max_visibility_mi", "mean_visibility_mi",
        "min_visibility_mi", "max_wind_mph", "mean_wind_mph", "max_gust_mph",
        "precipitation_in", "cloud_cover", "events", "wind_dir_deg", "zip")]),
    "crashes": _schema(
        ("case_id", L), ("state", I), ("crash_ts", T.TimestampNTZType()), ("fatalities", I),
        ("drunk_drivers", I), ("light_condition", S),
        ("vehicles", T.ArrayType(_schema(
            ("vehicle_no", I), ("maker", S), ("model_year", I), ("travel_speed", I),
            ("speed_limit", I))))),
    "crash_persons": _schema(
        ("case_id", L), ("vehicle_no", I), ("person_no", I), ("person_type", S),
        ("age", I), ("sex", S), ("injury_severity", S)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, file_format: str = "parquet",
               rejected: str | None = None) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema.

    ``file_format`` is ``parquet``, ``csv`` (``<name>.csv``: comma text with
    double quotes and without a header line; header lines inside the data are
    left to the cleaning step), ``txt`` (``<name>.txt``: the same, but quotes
    have no meaning and missing fields are empty) or ``json`` (``<name>.json``:
    one object per line).  JSON lines that cannot be read are left out; with
    ``rejected`` they are written as a new table of that path.

    A table without a declared schema gets the types that Spark infers; its
    comma text starts with a header line.
    """
    if file_format not in ("parquet", "csv", "txt", "json"):
        raise ValueError("file_format must be 'parquet', 'csv', 'txt' or 'json'")
    path = table_path(folder, name)
    if file_format != "parquet":
        path = f"{path.removesuffix('.parquet')}.{file_format}"
    if name not in RAW_SCHEMAS and file_format != "parquet":
        return scan_json(spark, path) if file_format == "json" else scan_csv_inferred(spark, path)
    if file_format == "json":
        good, bad = parse_json_lines(spark.read.text(path), RAW_SCHEMAS[name])
        if rejected is not None:
            bad.write.mode("errorifexists").parquet(rejected)
        return good
    if file_format != "parquet":
        schema = RAW_SCHEMAS[name]
        scan = scan_csv_headerless if file_format == "csv" else scan_csv_trimmed
        return scan(spark, path, schema.names).select(*[F.col(f.name).cast(f.dataType) for f in schema])
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(path)


def parse_json_lines(lines: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Split text ``lines`` (column ``value``) into typed rows and a table of unreadable lines (``line``)."""
    with_error = T.StructType([*schema.fields, T.StructField("_unreadable", S)])
    parsed = (lines.where(F.trim("value") != "")
              .withColumn("_row", F.from_json("value", with_error, {"columnNameOfCorruptRecord": "_unreadable"})))
    bad = F.col("_row").isNull() | F.col("_row._unreadable").isNotNull()
    return (parsed.where(~bad).select(*[F.col("_row")[name].alias(name) for name in schema.names]),
            parsed.where(bad).select(F.col("value").alias("line")))


class TableSet:
    """Lazily read raw tables of one folder, each at most once per job.

    With ``rejected``, unreadable JSON lines go to ``<rejected>/<name>``.
    """

    def __init__(self, spark: SparkSession, folder: str, file_format: str = "parquet", rejected: str | None = None):
        self.spark = spark
        self.folder = folder
        self.file_format, self.rejected = file_format, rejected
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            rejected = f"{self.rejected.rstrip('/')}/{name}" if self.rejected else None
            self._cache[name] = read_table(self.spark, self.folder, name, self.file_format, rejected)
        return self._cache[name]
