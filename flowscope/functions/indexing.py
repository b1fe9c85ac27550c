"""Dense numbering of keys without funnelling all rows through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.session import ensure_checkpoint_dir


def dense_index(keys: DataFrame, key: str, descending: bool = False,
                index_name: str = "idx", buckets: int | None = None) -> DataFrame:
    """Number the distinct non-null values of ``key`` 0, 1, 2, ... in key order.

    A global ``row_number()`` would sort every key in a single task.  Instead
    the keys are range-partitioned into ``buckets`` ordered buckets and the
    bucket ids are made durable with a reliable checkpoint (so a lost
    executor cannot reshuffle keys between buckets).  Each bucket numbers its
    own keys, and a tiny table of bucket sizes, one row per bucket, supplies
    the running offset that is added back.

    Returns ``(key, index_name)`` with ``index_name`` as ``bigint``.
    """
    spark = keys.sparkSession
    ensure_checkpoint_dir(spark)
    order = F.col(key).desc() if descending else F.col(key).asc()
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    bucketed = (distinct.repartitionByRange(max(1, n), order)
                .withColumn("_bucket", F.spark_partition_id())
                .checkpoint(eager=True))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = bucketed.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy(order)) - 1)
    return (local.join(F.broadcast(offsets), "_bucket")
            .select(key, (F.col("_offset") + F.col("_pos")).cast("bigint").alias(index_name)))
