"""Repository and contribution reports over a code-hosting export.

Repositories are joined to contributions on the repository name alone, and
names repeat across owners, so the join multiplies rows.  Every joined
report here is computed from per-name aggregates of both sides instead of
the multiplied rows: the result is the same, but nothing is multiplied or
shuffled beyond one row per name (or per name and login).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.parsing import int_or_zero, require, ts_iso_strict, whole_int, trimmed

REPOSITORY_FIELDS = ["repository_name", "owner_login", "created_at", "updated_at",
                     "stargazers_count", "forks_count"]
CONTRIBUTION_FIELDS = ["repository", "login", "contributions"]


def clean_repositories(raw: DataFrame) -> DataFrame:
    """Type six repository fields strictly: any NULL or unparsable value fails the job.

    Times are ``YYYY-MM-DDTHH:MM:SSZ`` read as wall-clock time; counts are
    whole 32-bit integers.  The check is a filter, so it holds even when a
    later step reads only some of the columns.
    """
    t = raw.select([trimmed(F.col(c)).alias(c) for c in REPOSITORY_FIELDS])
    typed = t.select(
        "repository_name", "owner_login",
        ts_iso_strict("created_at").alias("created_at"),
        ts_iso_strict("updated_at").alias("updated_at"),
        whole_int("stargazers_count").alias("stargazers_count"),
        whole_int("forks_count").alias("forks_count"))
    ok = F.lit(True)
    for c in REPOSITORY_FIELDS:
        ok = ok & F.col(c).isNotNull()
    return typed.where(require(ok, "repository record with a missing or unparsable field"))


def clean_contributions(raw: DataFrame) -> DataFrame:
    """Trim every field; counts that are not whole 32-bit integers become 0."""
    t = raw.select([trimmed(F.col(c)).alias(c) for c in CONTRIBUTION_FIELDS])
    return t.select("repository", "login", int_or_zero("contributions").alias("contributions"))


def table_profile(repos: DataFrame, columns: tuple[str, ...] = ("stargazers_count", "forks_count")) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each numeric column, in one pass."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__sd"), F.min(c).alias(f"{c}__min"),
                 F.max(c).alias(f"{c}__max")]
    one = repos.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("num_values"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                 F.col(f"{c}__min").cast("int").alias("min_value"),
                 F.col(f"{c}__max").cast("int").alias("max_value"))
        for c in columns])).alias("r")
    return one.select(rows).select("r.*")


def newest_repositories(repos: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest-created repositories, ranked 1..k (ties: name, then owner)."""
    order = [F.col("created_at").desc(), F.col("repository_name"), F.col("owner_login")]
    top = repos.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *REPOSITORY_FIELDS)


def distinct_owners(repos: DataFrame) -> DataFrame:
    return repos.select("owner_login").distinct()


def multi_repo_owners(repos: DataFrame, more_than: int = 1) -> DataFrame:
    """Owners with more than ``more_than`` repositories, largest count first."""
    return (repos.groupBy("owner_login").agg(F.count(F.lit(1)).alias("num_repositories"))
            .where(F.col("num_repositories") > more_than)
            .orderBy(F.col("num_repositories").desc(), "owner_login"))


def repositories_per_year(repos: DataFrame) -> DataFrame:
    return (repos.groupBy(F.year("created_at").alias("year"))
            .agg(F.count(F.lit(1)).alias("num_repositories")).orderBy("year"))


def distinct_contributors(contribs: DataFrame) -> DataFrame:
    return contribs.select("login").distinct().orderBy(F.col("login").desc())


def prolific_contributors(contribs: DataFrame, more_than: int = 20) -> DataFrame:
    """Logins with more than ``more_than`` contribution rows (the count is not returned)."""
    return (contribs.groupBy("login").agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > more_than).select("login"))


def repository_contribution_stats(contribs: DataFrame) -> DataFrame:
    """Per repository named in contributions: rows and mean contribution count."""
    return contribs.groupBy("repository").agg(F.count(F.lit(1)).alias("num_contributors"),
                                              F.avg("contributions").alias("mean_contributions"))


def _per_name_contributions(contribs: DataFrame) -> DataFrame:
    return (contribs.groupBy(F.col("repository").alias("repository_name"))
            .agg(F.sum("contributions").alias("_sum_c"), F.count(F.lit(1)).alias("_rows_c")))


def stars_over_contributions(repos: DataFrame, contribs: DataFrame) -> DataFrame:
    """Names whose largest star count exceeds the contributions summed over joined rows."""
    r = repos.groupBy("repository_name").agg(F.max("stargazers_count").alias("max_stars"),
                                             F.count(F.lit(1)).alias("_n"))
    j = r.join(_per_name_contributions(contribs), "repository_name")
    total = (F.col("_sum_c") * F.col("_n")).cast("bigint")
    return (j.select("repository_name", "max_stars", total.alias("total_contributions"))
            .where(F.col("max_stars") > F.col("total_contributions"))
            .select("repository_name", "max_stars", "total_contributions",
                    (F.col("max_stars") - F.col("total_contributions")).cast("bigint").alias("gap"))
            .orderBy(F.col("gap").desc(), "repository_name"))


def forks_over_contributions(repos: DataFrame, contribs: DataFrame) -> DataFrame:
    """(name, forks) groups whose forks exceed the contributions summed over joined rows."""
    r = repos.groupBy("repository_name", "forks_count").agg(F.count(F.lit(1)).alias("_n"))
    j = r.join(_per_name_contributions(contribs), "repository_name")
    total = (F.col("_sum_c") * F.col("_n")).cast("bigint")
    return (j.select("repository_name", "forks_count", total.alias("total_contributions"))
            .where(F.col("forks_count") > F.col("total_contributions")))


def contributor_star_reach(repos: DataFrame, contribs: DataFrame, more_than: int = 50000) -> DataFrame:
    """Logins whose joined repositories carry more than ``more_than`` stars in total."""
    stars = repos.groupBy("repository_name").agg(F.sum("stargazers_count").alias("_stars"))
    rows = contribs.groupBy("login", "repository").agg(F.count(F.lit(1)).alias("_m"))
    return (rows.join(stars, F.col("repository") == F.col("repository_name"))
            .groupBy("login").agg(F.sum(F.col("_m") * F.col("_stars")).cast("bigint").alias("total_stars"))
            .where(F.col("total_stars") > more_than)
            .orderBy(F.col("total_stars").desc(), "login"))


def repository_summary(repos: DataFrame, contribs: DataFrame) -> DataFrame:
    """Joined rows per (name, stars, forks): the number of contributors."""
    r = repos.groupBy("repository_name", "stargazers_count", "forks_count").agg(
        F.count(F.lit(1)).alias("_n"))
    return (r.join(_per_name_contributions(contribs), "repository_name")
            .select("repository_name", "stargazers_count", "forks_count",
                    (F.col("_n") * F.col("_rows_c")).cast("bigint").alias("num_contributors")))


def contributions_by_creation_year(repos: DataFrame, contribs: DataFrame) -> DataFrame:
    """Contributions summed over joined rows, by the repository's creation year."""
    r = repos.groupBy("repository_name", F.year("created_at").alias("year")).agg(F.count(F.lit(1)).alias("_n"))
    return (r.join(_per_name_contributions(contribs), "repository_name")
            .groupBy("year").agg(F.sum(F.col("_sum_c") * F.col("_n")).cast("bigint").alias("total_contributions"))
            .orderBy("year"))


def repository_bus_factor(contributions: DataFrame) -> DataFrame:
    """The fewest contributors who together made at least half of each repository's contributions.

    Contributors of a repository who made equally many are counted as one
    row before they are ranked.  Few different totals fit into one sum, so
    the ranking stays small even for a repository with most contributors.
    """
    shares = (contributions.where("contributions >= 1").groupBy("repository", "login")
              .agg(F.sum("contributions").alias("share"))
              .groupBy("repository", "share").agg(F.count(F.lit(1)).alias("logins")))
    whole = Window.partitionBy("repository")
    larger = whole.orderBy(F.desc("share")).rowsBetween(Window.unboundedPreceding, -1)
    made = F.col("share") * F.col("logins")
    ranked = (shares.withColumn("total", F.sum(made).over(whole))
              .withColumn("made_before", F.coalesce(F.sum(made).over(larger), F.lit(0))))
    missing = F.col("total") - 2 * F.col("made_before")
    needed = F.when(missing > 0, F.least(F.expr("(total - 2 * made_before + 2 * share - 1) div (2 * share)"), F.col("logins")))
    return ranked.groupBy("repository").agg(
        F.sum("logins").alias("num_contributors"), F.max("total").alias("total_contributions"),
        F.sum(needed).alias("bus_factor"), (F.max("share") / F.max("total")).alias("top_share"))
