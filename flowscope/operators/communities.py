"""Groups of accounts that deal mostly with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.indexing import dense_index
from flowscope.functions.joins import MAX_BROADCAST_ROWS
from flowscope.sources.stage import Workspace

# Turns in which the accounts or groups of one level may move, and the share of them that must move for another turn.
MAX_TURNS = 12
LEAST_MOVES = 0.01
# A network of at most this many links (a few MB) is one partition, so that its many short turns need no shuffles.
ONE_PARTITION_LINKS = 250_000


def account_communities(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Divide the accounts at either end of ``edges`` (``from_account``, ``to_account``) into groups of high modularity.

    Each edge counts, whatever its direction; edges to oneself and those
    without a sender or receiver are left out.

    1. Every account starts as a group of its own and moves to the neighbouring
       group that gains the most modularity.  In each half of a turn, only
       accounts picked by a hash may move, so that two of them don't swap places.
    2. Groups become the nodes of a smaller network, with the edges between
       them summed, and move in the same way until none joins another.
       Two groups that swap places are not picked together for ever.
    3. The accounts get a last chance to move on their own.
    4. A group that isn't connected inside is split into its parts.

    Gains are compared in whole numbers and ties go to the group that has the
    larger first account, so reruns agree.  Each half of a turn is written, as
    the next one reads it more than once, and hubs are summed per neighbouring
    group inside each task.

    Returns ``account``, ``community`` (smallest account of the group) and
    ``num_members``.
    """
    known = edges.where("from_account != to_account").select("from_account", "to_account")
    ends = known.select(F.explode(F.array("from_account", "to_account")).alias("account"))
    accounts = workspace.stage(dense_index(ends, "account", index_name="node"), "numbered")
    small = accounts.count() <= MAX_BROADCAST_ROWS
    first = accounts.toDF("from_account", "a")
    second = accounts.toDF("to_account", "b")
    numbered = _look_up(_look_up(known, first, "from_account", small), second, "to_account", small)
    links = workspace.stage(_both_ways(numbered.groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight"))), "links0")
    num_ends = links.agg(F.sum("weight")).first()[0] or 0

    single = workspace.stage(links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("ends"))
                             .withColumn("label", F.col("node")), "single")
    first_options = workspace.stage(_options(single, links, small), "options0")
    count = single.count()
    nodes, level_links, options, groups, level, draw = single, links, first_options, None, 0, 0
    while True:
        moved = _move(nodes, options, num_ends, workspace, f"level{level}", draw)
        named = moved.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        groups = workspace.stage(moved.select("node", "label") if groups is None else _look_up(
            groups, named, "label", small).select("node", F.col("_next").alias("label")), f"groups{level}")
        if not moved.where("node != label").head(1) or draw == MAX_TURNS:
            break
        level += 1
        nodes = workspace.stage(moved.groupBy(F.col("label").alias("node")).agg(F.sum("ends").alias("ends"))
                                .withColumn("label", F.col("node")), f"nodes{level}")
        # Groups that only swapped places would do so again and again if the same ones were picked to move.
        count, before = nodes.count(), count
        draw += count == before
        level_links = workspace.stage(_between(level_links, moved, small), f"links{level}")
        options = workspace.stage(_options(nodes, level_links, small), f"options{level}")
    settled = _move(single.drop("label").join(groups, "node"), first_options, num_ends, workspace, "last")
    parts = _connected_parts(settled, links, workspace, small)
    sizes = parts.groupBy("part").agg(F.count(F.lit(1)).alias("num_members"))
    named = sizes.join(accounts.toDF("community", "part"), "part")
    return _look_up(_look_up(accounts, parts, "node", small), named, "part", small).select(
        "account", "community", "num_members")


def modularity(edges: DataFrame, communities: DataFrame) -> DataFrame:
    """Modularity of ``communities`` over ``edges``, with the number of groups and of edges, as one row."""
    group = communities.select("account", "community")
    known = (edges.where("from_account != to_account").select("from_account", "to_account")
             .join(group.toDF("from_account", "_from"), "from_account").join(group.toDF("to_account", "_to"), "to_account"))
    inside = F.when(F.col("_from") == F.col("_to"), 1).otherwise(0)
    per_group = known.select(F.inline(F.array(
        F.struct(F.col("_from").alias("community"), inside.alias("inside")),
        F.struct(F.col("_to").alias("community"), inside.alias("inside"))))).groupBy("community").agg(
            F.count(F.lit(1)).alias("ends"), F.sum("inside").alias("inside"))
    # Each edge has two ends, so both sums are shares of all ends.
    return per_group.agg(F.sum("ends").alias("_ends"), F.sum("inside").alias("_inside"), F.count(F.lit(1)).alias("num_groups"),
                         F.sum(F.col("ends").cast("double") * F.col("ends")).alias("_squares")).select(
        (F.col("_inside") / F.col("_ends") - F.col("_squares") / F.col("_ends") / F.col("_ends")).alias("modularity"),
        "num_groups", (F.coalesce("_ends", F.lit(0)) / 2).cast("bigint").alias("num_edges"))


def _look_up(rows: DataFrame, lookup: DataFrame, key: str, small: bool) -> DataFrame:
    """Join a table with one row per ``key``; beyond the checked size, adaptive execution splits hot keys."""
    return rows.join(F.broadcast(lookup) if small else lookup, key)


def _both_ways(links: DataFrame) -> DataFrame:
    """Links from either node to the other, with the weights of both directions summed."""
    return links.select(F.inline(F.array(F.struct("a", "b", "weight"), F.struct(
        F.col("b").alias("a"), F.col("a").alias("b"), "weight")))).groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def _between(links: DataFrame, nodes: DataFrame, small: bool) -> DataFrame:
    """Links between the groups of ``nodes``, without those inside a group."""
    labels = nodes.select("node", "label")
    named = _look_up(_look_up(links, labels.toDF("a", "_a"), "a", small), labels.toDF("b", "_b"), "b", small)
    return named.where("_a != _b").groupBy(F.col("_a").alias("a"), F.col("_b").alias("b")).agg(F.sum("weight").alias("weight"))


def _options(nodes: DataFrame, links: DataFrame, small: bool) -> DataFrame:
    """Links (``node``, ``b``, ``weight``) with the ``ends`` of their node, and one of weight 0 from each node to itself.

    Through the latter, a node's own group is always an option.
    """
    itself = nodes.select("node", F.col("node").alias("b"), F.lit(0).cast("bigint").alias("weight"), "ends")
    return _look_up(links.withColumnRenamed("a", "node"), nodes.select("node", "ends"), "node", small).unionByName(itself)


def _move(nodes: DataFrame, options: DataFrame, num_ends: int, workspace: Workspace, name: str, draw: int = 0) -> DataFrame:
    """Let the ``nodes`` (``node``, ``ends``, ``label``) move between groups until hardly any does.

    Another ``draw`` picks other nodes to move in each half of a turn.
    """
    count = nodes.count()
    small = count <= MAX_BROADCAST_ROWS
    together = options.count() <= ONE_PARTITION_LINKS
    if together:
        nodes, options = nodes.coalesce(1), options.coalesce(1)
    for turn in range(MAX_TURNS):
        nodes = nodes.withColumn("before", F.col("label"))
        for half in (0, 1):
            may_move = F.pmod(F.xxhash64("node", F.lit(turn + draw * MAX_TURNS)), F.lit(2)) == half
            nodes = _half_turn(nodes, options, num_ends, may_move, small, together)
            if half or not together:
                nodes = workspace.stage(nodes, f"{name}turn{turn}half{half}")
        nodes = nodes.coalesce(1) if together else nodes
        if nodes.where("label != before").count() <= LEAST_MOVES * count:
            break
    return nodes.drop("before")


def _half_turn(nodes: DataFrame, options: DataFrame, num_ends: int, may_move: Column, small: bool, together: bool) -> DataFrame:
    """Move each node that may to the group where it gains the most."""
    if together:
        groups = nodes.withColumn("total", F.sum("ends").over(Window.partitionBy("label")))
    else:
        groups = _look_up(nodes, nodes.groupBy("label").agg(F.sum("ends").alias("total")), "label", small)
    groups = groups.select(F.col("node").alias("b"), "label", "total", "before")
    itself = F.col("node") == F.col("b")
    # Nodes that may not move have their own group as the only option.
    rows = options.where(may_move | itself)
    around = rows.join(groups.hint("shuffle_hash"), "b") if together else _look_up(rows, groups, "b", small)
    stays = F.col("stays")
    others = F.col("total") - F.when(stays, F.col("ends")).otherwise(0)
    gain = (F.col("weight").cast("decimal(19,0)") * F.lit(num_ends).cast("decimal(18,0)")
            - F.col("ends").cast("decimal(19,0)") * others.cast("decimal(18,0)"))
    return (around.groupBy("node", "label").agg(
                F.sum("weight").alias("weight"), F.max("ends").alias("ends"), F.max("total").alias("total"),
                F.max(itself).alias("stays"), F.max(F.when(itself, F.col("before"))).alias("before"))
            .groupBy("node").agg(F.max("ends").alias("ends"), F.max("before").alias("before"),
                                 F.max(F.struct(gain.alias("gain"), stays, "label")).alias("best"))
            .select("node", "ends", "best.label", "before"))


def _connected_parts(nodes: DataFrame, links: DataFrame, workspace: Workspace, small: bool) -> DataFrame:
    """Name each node's ``part``: the smallest node that links inside its group lead to."""
    labels = nodes.select("node", "label")
    inner = workspace.stage(
        _look_up(_look_up(links, labels.toDF("a", "_a"), "a", small), labels.toDF("b", "_b"), "b", small)
        .where("_a = _b").select(F.col("a").alias("node"), "b"), "inner_links")
    parts, turn = nodes.select("node", F.col("node").alias("part")), 0
    while True:
        least = _look_up(inner, parts.toDF("b", "_part"), "b", small).groupBy("node").agg(F.min("_part").alias("_least"))
        nearer = parts.join(least, "node", "left").select(
            "node", F.least("part", "_least").alias("_near"), "part")
        # Follow the nearest node to its own part, which shortens long chains.
        leaps = nearer.select(F.col("node").alias("_near"), F.least("_near", "part").alias("_leap"))
        now = workspace.stage(_look_up(nearer, leaps, "_near", small).select(
            "node", F.least("_near", "_leap").alias("part"), (F.least("_near", "_leap") < F.col("part")).alias("fell")), f"parts{turn}")
        parts, turn = now.drop("fell"), turn + 1
        if not now.where("fell").head(1):
            return parts
