"""Scans of delimited and JSON text into all-string or typed DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions.parsing import trimmed
from pyspark.sql import types as T


def scan_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines from a file or a directory; the schema is inferred when not given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def _string_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def scan_csv_trimmed(spark: SparkSession, path: str, columns: list[str],
                     header_token: str | None = None) -> DataFrame:
    """Comma-split text with no quoting: every field trimmed, missing trailing fields ``''``.

    Every row whose trimmed first field equals ``header_token`` is dropped,
    wherever it occurs (exports that were concatenated repeat their header).
    """
    raw = (spark.read.schema(_string_schema(columns))
           .option("quote", "").option("escape", "").option("mode", "PERMISSIVE")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .csv(path))
    return trim_fields(raw, columns, header_token)


def trim_fields(raw: DataFrame, columns: list[str], header_token: str | None = None) -> DataFrame:
    """Trim every text field, turn NULL into ``''`` and drop header rows."""
    out = raw.select([trimmed(F.coalesce(F.col(c), F.lit(""))).alias(c) for c in columns])
    if header_token is not None:
        out = out.where(F.col(columns[0]) != F.lit(header_token))
    return out


def scan_csv_headerless(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Headerless comma text, in which quotes are doubled, with every field trimmed (NULLs stay NULL)."""
    raw = spark.read.schema(_string_schema(columns)).option("escape", '"').csv(path)
    return raw.select([trimmed(F.col(c)).alias(c) for c in columns])


def scan_csv_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Multi-part CSV with type inference (small side files only)."""
    return spark.read.option("header", str(header).lower()).option("inferSchema", "true").csv(path)
