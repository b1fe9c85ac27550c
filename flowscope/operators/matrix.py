"""Daily snapshot matrices as sparse cell tables.

For each core, row t of the matrix is day t's weighted adjacency matrix
flattened row-wise: cell ``col = from_id * n + to_id`` holds the number of
transactions between that ordered pair that day.  Zero cells are never
stored.  ``P`` divides every row by its total (an empty day stays a zero
row) and ``X`` subtracts from each column its mean over all T days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.functions.indexing import dense_index
from flowscope.operators.common import attach_one_row

CORES = ("LT", "AU")
# Days whose cells are marked in one number.
DAY_BLOCK = 64


def snapshot_extent(daily: DataFrame) -> DataFrame:
    """Over all cores: node count, first and last date, day count, squared node count."""
    agg = daily.agg(
        (F.max(F.greatest("from_id", "to_id")) + 1).cast("bigint").alias("num_nodes"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    return agg.select(
        "num_nodes", "first_date", "last_date",
        (F.datediff("last_date", "first_date") + 1).alias("num_days"),
        (F.col("num_nodes") * F.col("num_nodes")).cast("bigint").alias("num_cells"))


def day_spine(extent: DataFrame) -> DataFrame:
    """Every calendar day from first to last date, with a 0-based ``day_idx``."""
    days = extent.select(F.posexplode(F.sequence("first_date", "last_date")).alias("day_idx", "date"))
    return days.select(F.col("day_idx").cast("int").alias("day_idx"), "date")


def _with_num_nodes(df: DataFrame, extent: DataFrame, num_nodes: int | None) -> DataFrame:
    """Add ``_n``: the node count as a literal when known, else from the one-row extent."""
    if num_nodes is not None:
        return df.withColumn("_n", F.lit(int(num_nodes)).cast("bigint"))
    return attach_one_row(df, extent.select(F.col("num_nodes").alias("_n")))


def snapshot_matrix(daily: DataFrame, extent: DataFrame, num_nodes: int | None = None) -> DataFrame:
    """Sparse matrix cells ``(core, date, col, value)``: ``col = from_id * n + to_id``.

    ``num_nodes`` may pass n directly when the caller already read the extent.
    """
    return (_with_num_nodes(daily, extent, num_nodes)
            .select("core", "date", (F.col("from_id") * F.col("_n") + F.col("to_id")).alias("col"),
                    F.col("num_transactions").cast("bigint").alias("value")))


def prune_empty_columns(cells: DataFrame, extent: DataFrame, num_nodes: int | None = None) -> DataFrame:
    """The shared column space: every ``col`` with a count in any core, numbered in col order."""
    cols = cells.groupBy("col").agg(F.sum("value").alias("_total")).where(F.col("_total") != 0)
    numbered = dense_index(cols, "col", descending=False, index_name="col_idx")
    return (_with_num_nodes(numbered, extent, num_nodes)
            .select("col_idx", "col", F.floor(F.col("col") / F.col("_n")).cast("bigint").alias("from_id"),
                    (F.col("col") % F.col("_n")).cast("bigint").alias("to_id")))


def row_normalize(cells: DataFrame) -> DataFrame:
    """Each cell divided by its core and day total; days without cells have no rows.

    Day totals (at most two rows per day) are computed with partial
    aggregation and broadcast back, so no task has to hold a whole day.
    """
    totals = cells.groupBy("core", "date").agg(F.sum("value").alias("_total"))
    return (cells.join(F.broadcast(totals), ["core", "date"])
            .select("core", "date", "col", (F.col("value") / F.col("_total")).alias("value")))


def indexed_cells(normalized: DataFrame, spine: DataFrame, columns: DataFrame) -> DataFrame:
    """Normalized cells keyed by ``day_idx`` and ``col_idx`` instead of date and col.

    The spine has one row per day and is broadcast; the column index is
    joined by key (it grows with the graph).
    """
    return (normalized.join(F.broadcast(spine), "date")
            .join(columns.select("col", "col_idx"), "col")
            .select("core", "day_idx", "col_idx", "value"))


def _core_columns(columns: DataFrame, cores: tuple[str, ...]) -> DataFrame:
    """Every pruned column once per core: ``(core, col_idx)``."""
    return columns.select(F.explode(F.array(*[F.lit(c) for c in cores])).alias("core"), "col_idx")


def center_columns(cells_idx: DataFrame, spine: DataFrame, columns: DataFrame,
                   num_days: int, cores: tuple[str, ...] = CORES) -> DataFrame:
    """Dense X: each normalized column minus its mean over all T days, zeros included.

    Output ``(core, date, col_idx, value)`` has T x L rows per core by
    definition.  Only the sparse cells are shuffled, to their column.  The
    calendar is cut into blocks of ``DAY_BLOCK`` days, and every column marks
    its days with cells as bits of one number per block.  The other days come
    from a join of the blocks with the broadcast calendar, so a dense row costs
    no more than testing a bit.
    """
    n = int(cells_idx.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block = (F.col("day_idx") / DAY_BLOCK).cast("int")
    bit = F.expr(f"shiftleft(1L, day_idx % {DAY_BLOCK})")
    filled = (cells_idx.groupBy("core", "col_idx", block.alias("_block"))
              .agg(F.sum("value").alias("_sum"), F.bit_or(bit).alias("_days"))
              .groupBy("core", "col_idx").agg(
                  (F.sum("_sum") / F.lit(float(num_days))).alias("_mean"),
                  F.map_from_entries(F.collect_list(F.struct("_block", "_days"))).alias("_filled")))
    blocks = F.explode(F.sequence(F.lit(0), F.lit(max(0, num_days - 1) // DAY_BLOCK))).alias("_block")
    cols = (_core_columns(columns, cores).join(filled, ["core", "col_idx"], "left").repartition(n, "core", "col_idx")
            .select("core", "col_idx", (-F.coalesce("_mean", F.lit(0.0))).alias("value"), "_filled", blocks)
            .select("core", "col_idx", "value", "_block",
                    F.coalesce(F.try_element_at("_filled", F.col("_block")), F.lit(0).cast("bigint")).alias("_days")))
    days = spine.select("date", block.alias("_block"), bit.alias("_day"))
    empty = (cols.join(F.broadcast(days), "_block").where(F.col("_days").bitwiseAND(F.col("_day")) == 0)
             .select("core", "date", "col_idx", "value"))
    cells = (cells_idx.join(filled.select("core", "col_idx", "_mean"), ["core", "col_idx"])
             .join(F.broadcast(spine), "day_idx")
             .select("core", "date", "col_idx", (F.col("value") - F.col("_mean")).alias("value")))
    return cells.unionByName(empty)
