"""A Merkle manifest of a dataset: a digest of every document, a proof for each, and one root for them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowscope.llm.common import running_totals
from flowscope.sources.stage import Workspace

# So many neighbouring nodes are hashed into one parent.
FAN_OUT = 3
# Hexadecimal digits of a SHA-256 digest.
DIGEST = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(fields: list[Column]) -> Column:
    """SHA-256 of ``fields`` in a form that no other values share: ``-`` for null, else byte count, colon, value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _parents(level: Column) -> Column:
    """The level above ``level``, both as digests in one string; substrings of fixed width are the runs of children."""
    width = FAN_OUT * DIGEST
    runs = F.sequence(F.lit(0), ((F.octet_length(level) - 1) / width).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * width + 1, F.lit(width)), 256)),
                        "").cast("binary")


def node_paths(nodes: DataFrame, workspace: Workspace, name: str, depth: int = 6) -> DataFrame:
    """Siblings of every node on its way to the root of its tree.

    ``nodes`` has ``tree``, ``place`` (from 0 without gaps), ``digest`` and
    ``nodes`` (the number in the tree), and further columns, which are kept.
    Each aligned block of ``FAN_OUT ** depth`` nodes is hashed in one row, a
    string for each level, and the roots of the blocks are the nodes of the
    next call.  So a tree of any size is spread over many tasks.

    Adds ``path`` (``left`` and ``right`` siblings of each level, from the
    bottom) and ``root``.
    """
    powers = [FAN_OUT ** level for level in range(depth)]
    size = FAN_OUT ** depth
    kept = [c for c in nodes.columns if c not in ("tree", "nodes")]
    levels = F.filter(F.array(*map(F.lit, powers)), lambda power: power < F.col("nodes"))
    blocks = (nodes.groupBy("tree", "nodes", F.floor(F.col("place") / size).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", *[c for c in kept if c != "place"]))).alias("members"))
              .withColumn("bottom", F.array_join("members.digest", "").cast("binary"))
              .withColumn("strings", F.aggregate(levels, F.array("bottom"), lambda done, _: F.concat(
                  done, F.array(_parents(F.element_at(done, -1)))))).drop("bottom"))
    blocks = workspace.stage(blocks, f"{name}_blocks")
    roots = blocks.select("tree", F.col("block").alias("place"), F.element_at("strings", -1).cast("string").alias("digest"),
                          F.ceil(F.col("nodes") / size).alias("nodes"))
    if roots.where("nodes > 1").isEmpty():
        above = roots.select("tree", F.col("place").alias("block"), F.col("digest").alias("root"))
        upper = F.array().cast("array<struct<left:string,right:string>>")
    else:
        above = workspace.stage(node_paths(roots, workspace, f"{name}_upper", depth), f"{name}_above").select(
            "tree", F.col("place").alias("block"), "root", F.col("path").alias("upper"))
        upper = F.col("upper")

    def siblings(place: Column, level: Column) -> Column:
        at = F.floor(place % size / F.element_at(F.array(*map(F.lit, powers)), level + 1)).cast("int")
        run = F.substring(F.element_at("strings", level + 1), F.floor(at / FAN_OUT).cast("int") * FAN_OUT * DIGEST + 1,
                          F.lit(FAN_OUT * DIGEST))
        own = at % FAN_OUT * DIGEST
        return F.struct(F.substring(run, F.lit(1), own).cast("string").alias("left"),
                        F.substring(run, own + DIGEST + 1, F.lit(FAN_OUT * DIGEST)).cast("string").alias("right"))

    steps = F.when(F.size("strings") > 1, F.sequence(F.lit(0), F.size("strings") - 2)).otherwise(
        F.array().cast("array<int>"))
    local = F.transform("members", lambda member: F.struct(
        member.alias("member"), F.transform(steps, lambda level: siblings(member["place"], level)).alias("path")))
    return (blocks.join(above, ["tree", "block"]).select("tree", "root", upper.alias("upper"), F.explode(local).alias("node"))
            .select("tree", *[F.col("node.member")[c].alias(c) for c in kept],
                    F.concat("node.path", "upper").alias("path"), "root"))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings of ``path``."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from ``leaf`` and its siblings."""
    return F.aggregate(path, leaf, lambda below, s: F.sha2(F.concat(s["left"], below, s["right"]), 256))


def build_manifest(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Hash all documents into one tree per source, and the roots of those into one root.

    The leaves of a source are in the order of ``doc_id``, the sources in the
    order of their names in UTF-8 with null first.  While there are several
    nodes, every three neighbours become one; the last ones of a level may be
    fewer.

    Returns one row per input row: ``doc_id``, ``leaf`` (see
    :func:`record_digest`, over ``FIELDS``), ``subroot`` of the source,
    ``root``, ``path`` (the siblings, see :func:`node_paths`) and
    ``received_leaf``: the digest with ``received`` in place of the text, for
    checking a copy against the manifest.  Null identifiers come first, rows
    that repeat one are ordered by their digests.  An empty table gives no
    rows; other columns are not used.
    """
    workspace = Workspace(docs.sparkSession)
    columns = [F.col(c) for c in FIELDS]
    digests = docs.select("doc_id", "source", record_digest(columns).alias("digest"), record_digest(
        [*columns[:-1], F.col("text") if received is None else received]).alias("received_leaf"))
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest"),
             F.col("received_leaf")]
    line = workspace.stage(running_totals(digests, order, [], workspace, "digests"), "line")
    # A tree is known by the position of its first leaf, which also puts the trees in order.
    trees = line.groupBy(F.col("source").alias("_source")).agg(
        F.min("row_before").alias("tree"), F.count(F.lit(1)).alias("nodes"))
    leaves = line.join(trees, F.col("source").eqNullSafe(F.col("_source"))).select(
        "tree", "nodes", (F.col("row_before") - F.col("tree")).alias("place"), "digest", "doc_id", "received_leaf")
    in_source = node_paths(leaves, workspace, "leaves")
    subroots = workspace.stage(running_totals(
        in_source.where("place = 0").select("tree", F.col("root").alias("digest")), [F.col("tree")], [], workspace,
        "trees"), "subroots")
    tops = subroots.select(F.lit(0).alias("tree"), F.col("row_before").alias("place"), "digest",
                           F.lit(subroots.count()).alias("nodes"), F.col("tree").alias("of"))
    across = workspace.stage(node_paths(tops, workspace, "sources"), "across").select(
        F.col("of").alias("tree"), F.col("root").alias("_root"), F.col("path").alias("_above"))
    return in_source.join(across, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("_root").alias("root"),
        F.concat("path", "_above").alias("path"), "received_leaf")
