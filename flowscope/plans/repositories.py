"""Repository and contribution report jobs over a code-hosting export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import related
from flowscope.operators import repositories as R
from flowscope.sources.stage import Workspace
from flowscope.sources.tables import TableSet


def _repos(spark: SparkSession, folder: str) -> DataFrame:
    return R.clean_repositories(TableSet(spark, folder)["repositories"])


def _contribs(spark: SparkSession, folder: str) -> DataFrame:
    return R.clean_contributions(TableSet(spark, folder)["contributions"])


def repository_load(spark: SparkSession, folder: str) -> DataFrame:
    """Type the repository export strictly and write it; a bad value fails the job."""
    return Workspace(spark).stage(_repos(spark, folder), "repositories")


def contribution_load(spark: SparkSession, folder: str) -> DataFrame:
    """Type the contribution export leniently (bad counts become 0) and write it."""
    return Workspace(spark).stage(_contribs(spark, folder), "contributions")


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return R.table_profile(_repos(spark, folder))


def newest_repositories(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return R.newest_repositories(_repos(spark, folder), k)


def distinct_owners(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_owners(_repos(spark, folder))


def multi_repo_owners(spark: SparkSession, folder: str, more_than: int = 1) -> DataFrame:
    return R.multi_repo_owners(_repos(spark, folder), more_than)


def repositories_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return R.repositories_per_year(_repos(spark, folder))


def distinct_contributors(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_contributors(_contribs(spark, folder))


def prolific_contributors(spark: SparkSession, folder: str, more_than: int = 20) -> DataFrame:
    return R.prolific_contributors(_contribs(spark, folder), more_than)


def repository_contribution_stats(spark: SparkSession, folder: str) -> DataFrame:
    return R.repository_contribution_stats(_contribs(spark, folder))


def stars_over_contributions(spark: SparkSession, folder: str) -> DataFrame:
    return R.stars_over_contributions(_repos(spark, folder), _contribs(spark, folder))


def forks_over_contributions(spark: SparkSession, folder: str) -> DataFrame:
    return R.forks_over_contributions(_repos(spark, folder), _contribs(spark, folder))


def contributor_star_reach(spark: SparkSession, folder: str, more_than: int = 50000) -> DataFrame:
    return R.contributor_star_reach(_repos(spark, folder), _contribs(spark, folder), more_than)


def repository_summary(spark: SparkSession, folder: str) -> DataFrame:
    return R.repository_summary(_repos(spark, folder), _contribs(spark, folder))


def contributions_by_creation_year(spark: SparkSession, folder: str) -> DataFrame:
    return R.contributions_by_creation_year(_repos(spark, folder), _contribs(spark, folder))


def repository_bus_factor(spark: SparkSession, folder: str) -> DataFrame:
    """How few people made half of all contributions to each repository."""
    return R.repository_bus_factor(_contribs(spark, folder))


def related_repositories(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every repository the ``k`` most like it, judged by the people who contribute to both."""
    return related.related_repositories(_contribs(spark, folder), Workspace(spark), k)
