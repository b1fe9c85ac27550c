"""Mixing sources to target weights over output shards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.common import WORDS, packs_columns, running_totals
from flowscope.sources.stage import Workspace

# No source, and so no document, is repeated more often than this.
MAX_REPEATS = 3


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Share the size of all sources among them by weight, at most ``MAX_REPEATS`` times their own size.

    ``sources`` has ``source`` and ``source_size``.  Sources in code-point
    order, null last, take the weights in turn.  Sources above their limit
    stop there and the rest share the excess by weight, until none is above.
    That end state is one water level: in order of limit per weight, a source
    is full if the level that the sources before it leave reaches its limit.

    The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_rank") % len(weights) + 1).cast("int"))
    ranked = (sources.withColumn("source_rank", F.row_number().over(by_name) - 1)
              .withColumn("_weight", weight)
              .withColumn("_limit", F.col("source_size") * MAX_REPEATS)
              .withColumn("source_start", F.sum("source_size").over(by_name) - F.col("source_size")))
    earlier = Window.orderBy(F.col("_limit") / F.col("_weight"), "source_rank").rowsBetween(
        Window.unboundedPreceding, -1)

    def level(full_size: Column, full_weight: Column) -> Column:
        return (F.sum("source_size").over(everything) - F.coalesce(full_size, F.lit(0))) / (
            F.sum("_weight").over(everything) - F.coalesce(full_weight, F.lit(0)))

    full = F.col("_limit") <= F.col("_weight") * level(F.sum("_limit").over(earlier), F.sum("_weight").over(earlier))
    marked = ranked.withColumn("_full", full)
    rest = level(F.sum(F.when(F.col("_full"), F.col("_limit"))).over(everything),
                 F.sum(F.when(F.col("_full"), F.col("_weight"))).over(everything))
    return marked.withColumn("target", F.when(F.col("_full"), F.col("_limit")).otherwise(F.col("_weight") * rest)
                             .cast("double")).drop("_weight", "_limit", "_full")


def split_quotas(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """Divide the blocks of all sources among ``shards`` down a binary tree.

    At each node the blocks are permuted and the left half of the shards gets
    its exact share, so the number from each source is a multivariate
    hypergeometric draw.  There is a fixed number of blocks per shard, plus
    one per source, whatever the size of the data.
    """
    nodes = blocks.withColumns({"shard": F.lit(0), "_width": F.lit(shards)})
    for depth in range((shards - 1).bit_length()):
        node = Window.partitionBy("shard")
        drawn = F.row_number().over(node.orderBy(
            F.xxhash64(F.lit(seed), F.lit(depth), "source_rank", "block"), "source_rank", "block"))
        left = F.floor(F.col("_width") / 2).cast("int")
        nodes = (nodes.withColumn("_left", left)
                 .withColumn("_goes_left", drawn <= F.round(F.count(F.lit(1)).over(node) * left / F.col("_width")))
                 .withColumn("shard", F.when(F.col("_goes_left"), F.col("shard")).otherwise(
                     F.col("shard") + F.col("_left")))
                 .withColumn("_width", F.when(F.col("_goes_left"), F.col("_left")).otherwise(
                     F.col("_width") - F.col("_left"))))
    return nodes.select("source_rank", "block", "shard")


def _fill_gaps(line: DataFrame, candidates: int, seed: int) -> DataFrame:
    """Choose documents that close the gap between what is taken of each source and its target.

    Out of up to ``candidates`` documents of a source, the longest that still
    fits is taken, again and again, and at last the shortest other one if that
    comes nearer to the target.  Returns ``row_before`` of those taken.
    """
    gaps = line.groupBy("source_rank").agg(
        (F.max("target") - F.sum(F.col("size") * F.size("starts"))).alias("gap"))
    order = F.row_number().over(Window.partitionBy("source_rank").orderBy(F.xxhash64(F.lit(seed), "row_before")))
    fitting = (line.select("source_rank", "row_before", "size", "starts").join(gaps, "source_rank")
               .where((F.col("size") > 0) & (F.col("size") < 2 * F.col("gap")) & (F.size("starts") < MAX_REPEATS))
               .withColumn("order", order).where(F.col("order") <= candidates))
    document = F.struct("size", "row_before")
    sorted_ = fitting.groupBy("source_rank", "gap").agg(F.sort_array(F.collect_list(document), asc=False).alias("documents"))
    chosen = F.aggregate(
        "documents", F.struct(F.col("gap").alias("gap"), F.array().cast("array<bigint>").alias("rows")),
        lambda state, d: F.when(d["size"] <= state["gap"], F.struct(
            (state["gap"] - d["size"]).alias("gap"), F.concat(state["rows"], F.array(d["row_before"])).alias("rows")))
        .otherwise(state))
    shortest = F.array_min(F.filter("documents", lambda d: ~F.array_contains(F.col("chosen.rows"), d["row_before"])))
    return sorted_.withColumn("chosen", chosen).withColumn("next", shortest).select(F.explode(F.when(
        F.col("next.size") < 2 * F.col("chosen.gap"), F.concat("chosen.rows", F.array("next.row_before")))
        .otherwise(F.col("chosen.rows"))).alias("row_before"))


def plan_mix(docs: DataFrame, shards: int = 24, blocks_per_shard: int = 64, seed: int = 17,
             candidates: int = 1000) -> DataFrame:
    """Decide how often each document enters the mix, and into which shards.

    The documents of a source are permuted and laid end to end, three times.
    That line is cut into blocks of equal size, and a source's quota is the
    blocks up to its target.  A splitting tree draws for every shard its exact
    share of each quota.  A document is taken as often as it starts in a drawn
    block, and goes to the shard that has drawn it.  One that would reach
    beyond the target is left out, and shorter ones fill its place.

    Returns one row per input row: ``doc_id``, ``digest`` (of the text),
    ``source``, ``size`` (words of the text), ``source_size``, ``target`` and
    ``shards`` (one entry per copy, at most three).  Null texts and texts
    without words have size 0 and enter once while their source has words to
    take.  A null source is a source of its own.  Repeated rows are placed
    separately, an empty table gives no rows, and the result is the same on
    every run.
    """
    workspace = Workspace(docs.sparkSession)
    sized = docs.select("doc_id", F.xxhash64("text").alias("digest"), "source", F.coalesce(
        F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
    order = [F.col("source").asc_nulls_last(), F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("digest")]
    line = running_totals(sized, order, ["size"], workspace, "sized").withColumnRenamed("source", "_source")
    sources = workspace.stage(source_targets(
        workspace.stage(line, "line").groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size"))),
        "sources")
    line = workspace.spark.read.parquet(workspace.path("line"))
    total = sources.agg(F.sum("source_size")).first()[0] or 1
    block = max(1.0, total / (shards * blocks_per_shard))
    quotas = sources.select("source_rank", F.explode(F.sequence(
        F.lit(0), F.floor(F.col("target") / block).cast("int"))).alias("block"))
    homes = workspace.stage(split_quotas(quotas, shards, seed), "quotas")

    starts = F.transform(F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), lambda i: (
        F.col("size_before") - F.col("source_start") + i * F.col("source_size")))
    fits = F.filter(starts, lambda start: (start < F.col("target")) & (start + F.col("size") <= F.col("target")))
    fitting = line.join(sources, F.col("_source").eqNullSafe(F.col("source"))).withColumn("starts", fits)
    filling = workspace.stage(_fill_gaps(fitting, candidates, seed), "filling").withColumn("fills", F.lit(True))
    # A document that fills a gap goes where the gap is: to the last block of the quota.
    everywhere = F.when(F.col("fills"), F.concat("starts", F.array(F.floor("target")))).otherwise(F.col("starts"))
    placed = (fitting.join(filling, "row_before", "left").withColumn("start", F.explode_outer(everywhere))
              .withColumn("block", F.floor(F.col("start") / block).cast("int")))
    return (placed.join(homes, ["source_rank", "block"], "left")
            .groupBy("row_before", "doc_id", "digest", "source", "size", "source_size", "target")
            .agg(F.sort_array(F.collect_list("shard")).alias("shards")).drop("row_before"))


@packs_columns
def mix(docs: DataFrame, shards: int = 24, seed: int = 17) -> DataFrame:
    """Return the mixed corpus: the columns of ``docs``, one row for each copy taken.

    Every task writes whole shards, shuffled locally.  Rows that share their
    identifier, text and source each get the copies planned for one of them.
    """
    plans = plan_mix(docs, shards, seed=seed).groupBy(
        F.col("doc_id").alias("id"), "digest", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key")
    ).agg(F.collect_list("shards").alias("plans")).where(F.size(F.flatten("plans")) > 0)
    keyed = docs.withColumns({"text_digest": F.xxhash64("text"), "key": F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))})
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_digest") == F.col("digest")) & (
        F.col("key") == F.col("source_key"))
    turn = F.row_number().over(Window.partitionBy("doc_id", "text_digest", "key").orderBy(F.lit(0)))
    copies = (keyed.join(plans, same).withColumn("turn", turn)
              .select(*docs.columns, F.posexplode(F.element_at("plans", F.col("turn"))).alias("copy", "shard")))
    return (copies.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "copy"))
            .repartitionByRange("shard", "draw").sortWithinPartitions("shard", "draw").select(*docs.columns))
