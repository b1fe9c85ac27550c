"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.common import running_totals
from flowscope.sources.stage import Workspace

# Bytes that a record takes besides its text.
RECORD_OVERHEAD = 8


def assign_shards(docs: DataFrame, shards: int = 24, slack: float = 0.01) -> DataFrame:
    """Cut all documents into ``shards`` contiguous runs of nearly equal size.

    Documents are put in the order of a text hash, so equal texts are
    neighbours.  Global prefix sums of their sizes come from per-partition
    totals, and the order is cut at equal targets.  Where a target falls among
    copies of one text that together take at most twice ``slack`` of a shard,
    the copies stay together on the side that holds their middle; larger
    groups are cut at the target.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes plus 8),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (gapless from 0 within the
    shard).  A null text counts as empty.  Repeated rows each get a slot, an
    empty table gives no rows, and other columns are not used.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_text"))
    workspace = Workspace(docs.sparkSession)
    placed = workspace.stage(
        running_totals(sized, [F.col("_text"), F.col("doc_id")], ["size"], workspace, "sized"), "placed")
    total = placed.agg(F.sum("size")).first()[0] or 1

    def shard_at(offset):
        return F.least(F.floor(offset * F.lit(shards) / F.lit(total)), F.lit(shards - 1)).cast("int")

    spans = placed.groupBy("_text").agg(F.min("size_before").alias("_start"),
                                        F.max(F.col("size_before") + F.col("size")).alias("_end"))
    # Each of these groups holds a boundary between two shards, so there are fewer groups than shards.
    together = spans.where((shard_at(F.col("_start")) != shard_at(F.col("_end") - 1))
                           & ((F.col("_end") - F.col("_start")) <= 2 * slack * total / shards))
    middle = together.select("_text", ((F.col("_start") + F.col("_end")) / 2).alias("_middle"))
    sharded = (placed.join(F.broadcast(middle), "_text", "left")
               .withColumn("shard", shard_at(F.coalesce("_middle", "size_before"))))
    first = sharded.groupBy("shard").agg(F.min("row_before").alias("_first"))
    return (sharded.join(F.broadcast(first), "shard")
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("row_before") - F.col("_first")).alias("slot")))


def write_shards(docs: DataFrame, path: str, shards: int = 24) -> DataFrame:
    """Write ``docs`` (one row per ``doc_id``) as one folder per shard and return the assignment."""
    assigned = Workspace(docs.sparkSession).stage(assign_shards(docs, shards), "shards")
    (docs.join(assigned.select("doc_id", "shard"), "doc_id")
     .write.mode("errorifexists").partitionBy("shard").parquet(path))
    return assigned
