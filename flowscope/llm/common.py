"""Helpers shared by the corpus operators."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowscope.sources.stage import Workspace
from flowscope.sources.tables import table_path

# ASCII white space (space, tab, line feed, vertical tab, form feed, carriage return) and the words between it.
SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"

DOCUMENT = ("doc_id", "text", "lang", "source")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a row belongs to the quarter of documents that models never learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def running_totals(df: DataFrame, order: list[Column], values: list[str], workspace: Workspace,
                   name: str) -> DataFrame:
    """Put rows in one global order and add what precedes each of them.

    Adds ``row_before`` (number of preceding rows) and ``<value>_before`` (sum
    of each of ``values`` over them).  Rows are range-partitioned in ``order``
    and written, so that a lost executor cannot move rows between partitions.
    Each partition then sums its own rows, and one small row per partition
    supplies the offset.  ``order`` should end in an identifier, which lets
    the splitters cut through a key that holds a large share of all rows.
    """
    ordered = workspace.stage(df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()), name)
    sums = {"row": F.count(F.lit(1)), **{v: F.sum(v) for v in values}}
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("_part").agg(*[total.alias(v) for v, total in sums.items()])
    offsets = totals.select("_part", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in sums])
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.select("*", *[F.coalesce(total.over(inside), F.lit(0)).alias(f"{v}_before")
                                  for v, total in sums.items()])
    # One row per partition, so this side stays small at any input size.
    return (local.join(F.broadcast(offsets), "_part")
            .withColumns({f"{v}_before": F.col(f"{v}_before") + F.col(f"_{v}") for v in sums})
            .drop("_part", *[f"_{v}" for v in sums]))


def likely_in(df: DataFrame, key: Column, others: DataFrame, other_key: Column, buckets: int = 2048,
              inside: bool = True) -> DataFrame:
    """Drop most rows of ``df`` whose ``key`` does not occur in ``others``, without a shuffle.

    With ``inside`` false, return the dropped rows instead.

    The keys of ``others`` become a bitmap of fixed size (32,768 bits for each
    of ``buckets`` rows), which is small enough to broadcast.  All rows with a
    match stay.  Some others stay too, more of them the fuller the bitmap is,
    so a join must follow; this only spares it the shuffle of wide rows.
    """
    packed = df.select(F.struct("*").alias("row"), key.alias("key"))
    marked = mark_likely(packed, F.col("key"), others, other_key, "found", buckets)
    return marked.where("found" if inside else "not found").select("row.*")


def mark_likely(df: DataFrame, key: Column, others: DataFrame, other_key: Column, name: str,
                buckets: int = 2048) -> DataFrame:
    """Add a column ``name`` that is true for all rows whose ``key`` occurs in ``others``, and for some others."""
    bits = buckets * 32768

    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(bits))

    bitmap = (others.select(place(other_key).alias("bit")).distinct()
              .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap")))
    # The caller's columns travel as one, so that none has the name of a helper.
    placed = df.select(F.struct("*").alias("row"), place(key).alias("bit")).withColumn(
        "position", F.bitmap_bit_position("bit"))
    byte = F.conv(F.hex(F.substr("bitmap", (F.col("position") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (F.col("position") % 8).cast("int")) == 1, F.lit(False))
    return (placed.join(F.broadcast(bitmap), F.bitmap_bucket_number("bit") == F.col("bucket"), "left")
            .select("row.*", found.alias(name)))


def packs_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``stage``, which returns rows of a table of documents, add columns without meeting the caller's.

    It gets the columns in ``DOCUMENT`` by name and all others packed in one.
    """
    @functools.wraps(stage)
    def packed(docs: DataFrame, *args, **kwargs) -> DataFrame:
        own = [c for c in docs.columns if c in DOCUMENT]
        others = [c for c in docs.columns if c not in DOCUMENT]
        rows = docs.select(*own, F.struct(*others).alias("others")) if others else docs
        return stage(rows, *args, **kwargs).select(
            *[F.col(c) if c in own else F.col("others")[c].alias(c) for c in docs.columns])
    return packed


def text_slices(batches: Iterator, column: str = "text", size: int = 4_000_000) -> Iterator:
    """Cut Arrow record batches so that each holds about ``size`` bytes of text, or one longer text."""
    import numpy as np
    import pyarrow.compute as pc

    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(lengths, dtype=np.int64) - lengths) // size
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.slice(int(start), int(end - start))


def with_text_key(docs: DataFrame) -> DataFrame:
    """Identify every text by two numbers that are never null: ``_doc`` and ``_digest``.

    ``_doc`` is ``doc_id``, the largest number for null.  Texts that may share
    it are told apart by a digest; elsewhere that is zero, which takes no room
    in tables with many rows for each text.  Returns ``doc_id``, ``_doc``,
    ``_digest`` and ``text``.
    """
    ids = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("_doc"), "text")
    repeats = ids.groupBy("_doc").count().where("count > 1")
    return mark_likely(ids, F.col("_doc"), repeats, F.col("_doc"), "_repeats").select(
        "doc_id", "_doc", F.when(F.col("_repeats"), F.xxhash64("text")).otherwise(F.lit(0)).alias("_digest"), "text")
