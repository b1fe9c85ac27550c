"""Matrices and factors as delimited text, for exchange with tools that read plain files.

A matrix row is written as text lines ``key1,key2,...,c:v c:v ...`` holding
its non-zero cells in column order.  A wide row is split into blocks of at
most ``block_size`` columns, so no line (and no task) has to hold a whole
row of an arbitrarily wide matrix.  Doubles are written in their shortest
exact decimal form, so a round trip returns identical values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_SIZE = 4096


def write_matrix_text(cells: DataFrame, path: str, keys: list[str], col: str = "col_idx",
                      value: str = "value", block_size: int = BLOCK_SIZE) -> None:
    """Write sparse cells ``(keys..., col, value)`` as row-block text lines at a new ``path``."""
    entry = F.concat(F.col(col).cast("string"), F.lit(":"), F.col(value).cast("double").cast("string"))
    blocks = (cells.withColumn("_block", F.floor(F.col(col) / F.lit(block_size)))
              .groupBy(*keys, "_block")
              .agg(F.array_sort(F.collect_list(F.struct(F.col(col).alias("c"), entry.alias("e")))).alias("_es")))
    line = F.concat_ws(",", *[F.col(k).cast("string") for k in keys],
                       F.array_join(F.transform("_es", lambda x: x["e"]), " "))
    blocks.select(line.alias("value")).write.mode("errorifexists").text(path)


def read_matrix_text(spark: SparkSession, path: str, key_types: dict[str, str], col: str = "col_idx",
                     value: str = "value") -> DataFrame:
    """Read lines written by :func:`write_matrix_text` back into sparse cells."""
    parts = F.split(F.col("value"), ",")
    n = len(key_types)
    keyed = spark.read.text(path).select(
        *[parts[i].cast(t).alias(k) for i, (k, t) in enumerate(key_types.items())],
        F.explode(F.split(parts[n], " ")).alias("_e"))
    pair = F.split(F.col("_e"), ":")
    return keyed.where(F.col("_e") != "").select(
        *key_types, pair[0].cast("bigint").alias(col), pair[1].cast("double").alias(value))


FACTOR_SCHEMAS = {
    "u": T.StructType([T.StructField("core", T.StringType()), T.StructField("date", T.DateType()),
                       T.StructField("component", T.IntegerType()), T.StructField("weight", T.DoubleType())]),
    "s": T.StructType([T.StructField("core", T.StringType()), T.StructField("component", T.IntegerType()),
                       T.StructField("sigma", T.DoubleType())]),
    "v": T.StructType([T.StructField("core", T.StringType()), T.StructField("from_id", T.LongType()),
                       T.StructField("to_id", T.LongType()), T.StructField("component", T.IntegerType()),
                       T.StructField("loading", T.DoubleType())]),
}


def store_factors(spark: SparkSession, factors: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Write the factor tables ``u``, ``s`` and ``v`` as CSV under a new ``path`` and read them back.

    Each table is keyed (core and date, component or node pair), so row
    order carries no meaning and the tables can be written in parallel parts.
    """
    out = {}
    for name, df in factors.items():
        schema = FACTOR_SCHEMAS[name]
        target = f"{path.rstrip('/')}/{name}"
        df.select(*schema.fieldNames()).write.mode("errorifexists").option("header", "true").csv(target)
        out[name] = spark.read.schema(schema).option("header", "true").csv(target)
    return out
