"""Exact deduplication of whole texts by sorting their content."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.common import SPACES, likely_in, packs_columns
from flowscope.sources.stage import Workspace


def exact_duplicates(docs: DataFrame, part_bytes: int = 64_000_000) -> DataFrame:
    """Find the documents whose texts are equal once white space is normalised.

    The normalised texts are range-partitioned by sampled splitters and sorted
    externally, which puts equal texts side by side.  Each text is compared
    with its neighbour in full, and a run of equal ones is a group.  The
    splitters are the start of the text and its digest, which are short,
    however long the texts are.  Where the copies of one text take more than
    ``part_bytes``, further splitters cut through them, and the runs on both
    sides of a cut are compared and combined in the same way.

    Returns one row per input row: ``doc_id``, ``keep_id`` (smallest ``doc_id``
    among equal texts), ``group_size``, ``kept`` and ``text_sha256`` (of the
    normalised text).  A null text counts as empty.  Null identifiers come
    last.  Of repeated rows with the smallest identifier only one is kept.
    Other columns are not used; an empty table gives no rows.
    """
    workspace = Workspace(docs.sparkSession)
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    keyed = docs.select("doc_id", text.alias("text")).select(
        "*", F.left("text", F.lit(16)).alias("head"), F.sha2("text", 256).alias("text_sha256"))
    sizes = keyed.groupBy("text_sha256").agg(F.sum(F.octet_length("text") + 64).alias("bytes"))
    large = workspace.stage(sizes.where(F.col("bytes") > part_bytes), "large")
    # At most one row for each part_bytes of the input.
    split = keyed.join(F.broadcast(large), "text_sha256", "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("bytes") / part_bytes)), F.lit(-1)))
    splitters = ["head", "text_sha256", "part"]
    in_order = Window.partitionBy(*splitters).orderBy("text", F.col("doc_id").asc_nulls_last())
    rows = (split.repartitionByRange(*splitters)
            .withColumn("first", F.coalesce(F.lag("text").over(in_order) != F.col("text"), F.lit(True)))
            .withColumn("run", F.count_if("first").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .select("doc_id", *splitters, "run", "first", F.when(F.col("first") & (F.col("part") >= 0), F.col("text"))
                    .alias("sample")))
    run = Window.partitionBy(*splitters, "run")
    runs = workspace.stage(rows.select("*", F.min("doc_id").over(run).alias("keep_id"),
                                       F.count(F.lit(1)).over(run).alias("group_size")), "runs")

    # The runs of large groups: one row with its text for each part.
    neighbours = Window.partitionBy("text_sha256").orderBy("sample", "part")
    cut = runs.where(F.col("sample").isNotNull()).withColumn(
        "new", F.coalesce(F.lag("sample").over(neighbours) != F.col("sample"), F.lit(True))).withColumn(
        "group", F.count_if("new").over(neighbours.rowsBetween(Window.unboundedPreceding, 0)))
    group = Window.partitionBy("text_sha256", "group")
    combined = cut.select("text_sha256", "part", "run", F.min("keep_id").over(group).alias("keep_id"),
                          F.sum("group_size").over(group).alias("group_size"))
    whole = runs.where("part < 0").select("doc_id", "keep_id", "group_size", "first", "text_sha256")
    parts = runs.where("part >= 0").drop("keep_id", "group_size").join(combined, ["text_sha256", "part", "run"]).select(
        whole.columns)
    return whole.unionByName(parts).select(
        "doc_id", "keep_id", "group_size",
        (F.col("first") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256")


@packs_columns
def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the first document of each group of equal texts, with all columns of ``docs``.

    Rows that repeat both the identifier and the text are reduced to one.
    """
    dropped = exact_duplicates(docs).where("not kept").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("_repeat")).distinct()
    gone = Workspace(docs.sparkSession).stage(dropped, "dropped")
    digest = F.sha2(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "), 256)
    keyed = likely_in(docs, F.col("doc_id"), gone, F.col("_id")).withColumn("_digest", digest)
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_sha"))
    once = keyed.join(gone.where("_repeat"), same, "left_semi").dropDuplicates(["doc_id", "_digest"])
    others = likely_in(docs, F.col("doc_id"), gone, F.col("_id"), inside=False)
    return others.unionByName(keyed.join(gone, same, "left_anti").unionByName(once).drop("_digest"))
