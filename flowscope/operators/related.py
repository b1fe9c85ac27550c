"""Repositories that are alike because the same people contribute to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.indexing import dense_index
from flowscope.sources.stage import Workspace

# Logins with more repositories than this are busy.
BUSY = 200
# Repositories with more busy logins than this are wide; the others list every combination of theirs.
WIDE = 16


def related_repositories(contributions: DataFrame, workspace: Workspace, k: int = 10, busy: int = BUSY,
                         wide: int = WIDE) -> DataFrame:
    """The ``k`` repositories most similar to each, by the share of logins that contribute to both.

    ``contributions`` has ``repository``, ``login`` and ``contributions``.
    Only counts of at least 1 matter, and repeats don't.

    A login pairs all its repositories, so the busy ones would make pairs by
    the square of the input.  Pairs are made only through the other logins,
    and for the few repositories with more than ``wide`` busy logins.

    What remains are pairs that share busy logins alone.  Of the repositories
    that have a certain combination of busy logins, the smallest are the most
    similar to any that shares just this combination with them.  So the first
    ``k + 1`` of each combination are enough, and the result is exact.  A
    wide repository costs a row for each contribution its busy logins made.

    Returns ``repository``, ``position``, ``related``, ``num_shared`` and
    ``similarity``; ties go to more shared logins, then to the smaller name.
    """
    people = workspace.stage(contributions.where("contributions >= 1 and repository is not null and login is not null")
                             .select("repository", "login").distinct(), "contributors")
    often = people.groupBy("login").count().where(F.col("count") > busy)
    numbers = workspace.stage(dense_index(often, "login", index_name="number"), "busy")
    marked = people.join(numbers, "login", "left")
    # The team of a repository is its busy logins; wide ones have none.
    repositories = workspace.stage(
        marked.groupBy("repository").agg(F.count(F.lit(1)).alias("size"), F.sort_array(F.collect_list("number")).alias("team"))
        .withColumn("team", F.when(F.size("team") <= wide, F.col("team"))), "repositories")
    members = workspace.stage(marked.join(repositories, "repository"), "members")

    direct = _best(_direct_pairs(members), ["repository"], k)
    through_busy = repositories.join(_offers(repositories, workspace, k + 1), ["team", "size"]).where("repository != related")
    # A pair found both ways has its full number of shared logins in the direct row.
    columns = ["repository", "related", "num_shared", "sizes"]
    found = direct.select(columns).unionByName(through_busy.select(columns)).groupBy("repository", "related").agg(
        F.max("num_shared").alias("num_shared"), F.max("sizes").alias("sizes"))
    return _best(found, ["repository"], k).select("repository", "position", "related", "num_shared", "similarity")


def _best(rows: DataFrame, group: list[str], most: int) -> DataFrame:
    """Number the closest rows of each group; tasks drop the others before the shuffle."""
    similarity = F.col("num_shared") / (F.col("sizes") - F.col("num_shared"))
    order = Window.partitionBy(*group).orderBy(F.desc("similarity"), F.desc("num_shared"), "related")
    return rows.withColumn("similarity", similarity).withColumn("position", F.row_number().over(order)).where(
        F.col("position") <= most)


def _direct_pairs(members: DataFrame) -> DataFrame:
    """Pairs that share a login that isn't busy, or of which one is wide, in both directions."""
    other = members.select("login", "number", F.col("repository").alias("related"), F.col("size").alias("_size"),
                           F.col("team").alias("_team"))
    sizes = (F.col("size") + F.col("_size")).alias("sizes")
    both = F.size(F.array_intersect("team", "_team"))
    in_both = F.when(F.expr("team is null or _team is null"), 0).otherwise(both).alias("in_both")
    rare = (members.where("number is null").drop("number").join(other.where("number is null"), "login")
            .where("repository < related")
            .select("repository", "related", sizes, in_both))
    through_wide = (members.where("number is not null and team is null").drop("number")
                    .join(other.where("number is not null"), "login")
                    .where("repository < related or (repository != related and _team is not null)")
                    .select(F.least("repository", "related").alias("repository"),
                            F.greatest("repository", "related").alias("related"), sizes, F.lit(0).alias("in_both")))
    pairs = rare.unionByName(through_wide).groupBy("repository", "related").agg(
        (F.count(F.lit(1)) + F.max("in_both")).alias("num_shared"), F.max("sizes").alias("sizes"))
    return pairs.select("num_shared", "sizes", F.inline(F.array(
        F.struct("repository", "related"), F.struct(F.col("related").alias("repository"), F.col("repository").alias("related")))))


def _offers(repositories: DataFrame, workspace: Workspace, most: int) -> DataFrame:
    """For each ``team`` and ``size``, the ``most`` closest repositories by busy logins alone."""
    same = Window.partitionBy("team", "size").orderBy("repository")
    first_names = workspace.stage(repositories.where("size(team) > 0").withColumn("_n", F.row_number().over(same))
                                  .where(F.col("_n") <= most), "first_names")
    parts = (first_names.withColumn("_bits", F.explode(F.expr("sequence(1, shiftleft(1, size(team)) - 1)")))
             .withColumn("part", F.expr("filter(team, (x, i) -> (shiftright(_bits, i) & 1) = 1)")).drop("_bits"))
    smallest = Window.partitionBy("part").orderBy("size", "repository")
    listed = (parts.withColumn("_place", F.row_number().over(smallest)).where(F.col("_place") <= most)
              .select("part", F.col("repository").alias("related"), F.col("size").alias("_size"), F.col("team").alias("_team")))
    shared = F.size("part")
    return _best(parts.where("_n = 1").join(listed, "part").where(F.size(F.array_intersect("team", "_team")) == shared)
                 .select("team", "size", "related", shared.cast("bigint").alias("num_shared"),
                         (F.col("size") + F.col("_size")).alias("sizes")), ["team", "size"], most).select(
        "team", "size", "related", "num_shared", "sizes")
