"""SQL over exports as they are, before any job has cleaned them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.sources.tables import TableSet
from flowscope.sources.views import sql_over_views


def query_exports(spark: SparkSession, folder: str, tables: list[str], sql: str, file_format: str = "parquet") -> DataFrame:
    """Run ``sql`` over ``tables`` of ``folder``, each a view of its name.

    Exports may be Parquet, comma text or JSON lines (see
    :func:`flowscope.sources.tables.read_table`); types of tables that are not
    declared there are inferred.
    """
    exports = TableSet(spark, folder, file_format)
    return sql_over_views(spark, {name: exports[name] for name in tables}, sql)
