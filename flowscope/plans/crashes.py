"""Road-crash report jobs over the crash register and its persons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import crashes as X
from flowscope.sources.tables import TableSet


def _crashes(spark: SparkSession, folder: str) -> DataFrame:
    return TableSet(spark, folder)["crashes"]


def _persons(spark: SparkSession, folder: str) -> DataFrame:
    return TableSet(spark, folder)["crash_persons"]


def monthly_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return X.monthly_ratio(_crashes(spark, folder))


def dates_over_ratio(spark: SparkSession, folder: str, threshold: float = 1.3) -> DataFrame:
    return X.dates_over_ratio(_crashes(spark, folder), threshold)


def ratio_by_drunk_flag(spark: SparkSession, folder: str) -> DataFrame:
    return X.ratio_by_drunk_flag(_crashes(spark, folder))


def monthly_dark_share(spark: SparkSession, folder: str) -> DataFrame:
    return X.monthly_dark_share(_crashes(spark, folder))


def speeding_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return X.speeding_ratio(_crashes(spark, folder))


def speeding_by_maker(spark: SparkSession, folder: str, min_rows: int = 100) -> DataFrame:
    return X.speeding_by_maker(_crashes(spark, folder), min_rows)


def top_per_person_type(spark: SparkSession, folder: str, below: int = 5) -> DataFrame:
    return X.top_per_person_type(_persons(spark, folder), below)


def persons_by_maker(spark: SparkSession, folder: str) -> DataFrame:
    return X.persons_by_maker(_persons(spark, folder), _crashes(spark, folder))


def age_histogram(spark: SparkSession, folder: str, width: int = 10) -> DataFrame:
    return X.age_histogram(_persons(spark, folder), width)


def age_histogram_by_type(spark: SparkSession, folder: str, width: int = 10,
                          types: tuple[str, ...] = X.HISTOGRAM_TYPES) -> DataFrame:
    return X.age_histogram_by_type(_persons(spark, folder), width, types)


def ratio_by_age_bin(spark: SparkSession, folder: str, person_type: str = "Driver",
                     width: int = 10) -> DataFrame:
    return X.ratio_by_age_bin(_persons(spark, folder), _crashes(spark, folder), person_type, width)


def ratio_by_year_group(spark: SparkSession, folder: str, width: int = 5) -> DataFrame:
    return X.ratio_by_year_group(_crashes(spark, folder), _persons(spark, folder), width)
