"""SQL over temporary views, with explicit cache and clean-up."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str,
                   cache: Iterable[str] = (), keep: bool = False) -> DataFrame:
    """Register ``tables`` as temp views, run ``sql`` and return its result.

    Views named in ``cache`` are cached first.  Unless ``keep`` is set the
    result is materialised (cached and counted), then the inputs are uncached
    and their views dropped, so the returned DataFrame does not depend on
    them; call ``unpersist()`` on it when done.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    for name in cache:
        spark.catalog.cacheTable(name)
    result = spark.sql(sql)
    if keep:
        return result
    result = result.cache()
    result.count()
    for name in tables:
        if spark.catalog.isCached(name):
            spark.catalog.uncacheTable(name)
        spark.catalog.dropTempView(name)
    return result
