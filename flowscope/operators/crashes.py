"""Road-crash statistics: ratios, shares and histograms over crashes, vehicles and persons.

A crash row carries its vehicles as a list; vehicles are flattened with
``explode`` (a NULL list or element gives no vehicle).  Unknown values are
coded: ages 998/999, model years 9998/9999, travel speeds 998/999 and
speed limits 98/99.  "Ratio" means total fatalities per crash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.operators.common import ratio

# Light conditions that count as darkness.
DARK_CONDITIONS = ("Dark - Not Lighted", "Dark - Lighted", "Dark - Unknown Lighting")
# Person types of the per-type age histogram.
HISTOGRAM_TYPES = ("Driver", "Passenger", "Pedestrian", "Bicyclist")


def valid_age() -> Column:
    return F.col("age").isNotNull() & ~F.col("age").isin(998, 999)


def valid_speeds() -> Column:
    return (F.col("travel_speed").isNotNull() & ~F.col("travel_speed").isin(998, 999)
            & F.col("speed_limit").isNotNull() & ~F.col("speed_limit").isin(98, 99))


def valid_model_year() -> Column:
    return F.col("model_year").isNotNull() & ~F.col("model_year").isin(9998, 9999)


def vehicles(crashes: DataFrame) -> DataFrame:
    """One row per vehicle: ``case_id`` plus the vehicle fields."""
    return (crashes.select("case_id", F.explode("vehicles").alias("v"))
            .where(F.col("v").isNotNull())
            .select("case_id", "v.vehicle_no", "v.maker", "v.model_year", "v.travel_speed",
                    "v.speed_limit"))


def _fatality_ratio() -> list[Column]:
    return [F.count(F.lit(1)).alias("num_crashes"),
            ratio(F.sum("fatalities"), F.count(F.lit(1))).alias("ratio")]


def monthly_ratio(crashes: DataFrame) -> DataFrame:
    return crashes.groupBy(F.month("crash_ts").alias("month")).agg(*_fatality_ratio()).orderBy("month")


def dates_over_ratio(crashes: DataFrame, threshold: float = 1.3) -> DataFrame:
    """Calendar dates whose fatalities per crash are strictly above ``threshold``."""
    per_day = crashes.groupBy(F.to_date("crash_ts").alias("date")).agg(*_fatality_ratio())
    return per_day.where(F.col("ratio") > threshold).select("date")


def ratio_by_drunk_flag(crashes: DataFrame) -> DataFrame:
    drunk = F.coalesce(F.col("drunk_drivers") > 0, F.lit(False))
    return crashes.groupBy(drunk.alias("drunk")).agg(*_fatality_ratio())


def monthly_dark_share(crashes: DataFrame) -> DataFrame:
    dark = F.count_if(F.col("light_condition").isin(*DARK_CONDITIONS))
    return (crashes.groupBy(F.month("crash_ts").alias("month"))
            .agg((F.lit(100.0) * dark / F.count(F.lit(1))).alias("pct_dark")).orderBy("month"))


def _speeding(v: DataFrame) -> list[Column]:
    return [F.count(F.lit(1)).alias("num_valid"),
            ratio(F.count_if(F.col("travel_speed") > F.col("speed_limit")), F.count(F.lit(1))).alias("ratio")]


def speeding_ratio(crashes: DataFrame) -> DataFrame:
    """Share of vehicles above the limit among those with both values known."""
    return vehicles(crashes).where(valid_speeds()).agg(*_speeding(None))


def speeding_by_maker(crashes: DataFrame, min_rows: int = 100) -> DataFrame:
    """Speeding share per maker with at least ``min_rows`` valid vehicles, highest first."""
    v = vehicles(crashes).where(valid_speeds() & F.col("maker").isNotNull())
    return (v.groupBy("maker").agg(*_speeding(None)).where(F.col("num_valid") >= min_rows)
            .orderBy(F.col("ratio").desc(), "maker"))


def top_per_person_type(persons: DataFrame, below: int = 5) -> DataFrame:
    """Per person type, the valid ages ranked by frequency (ties: smaller age), ranks < ``below``."""
    counts = persons.where(valid_age()).groupBy("person_type", "age").agg(
        F.count(F.lit(1)).alias("num_persons"))
    w = Window.partitionBy("person_type").orderBy(F.col("num_persons").desc(), F.col("age"))
    ranked = counts.select("person_type", F.row_number().over(w).alias("rank"), "age", "num_persons")
    return ranked.where(F.col("rank") < below)


def persons_by_maker(persons: DataFrame, crashes: DataFrame) -> DataFrame:
    """People per vehicle maker and person type (persons outside vehicles drop)."""
    v = vehicles(crashes).select("case_id", "vehicle_no", "maker")
    return (persons.select("case_id", "vehicle_no", "person_type").join(v, ["case_id", "vehicle_no"])
            .groupBy("maker", "person_type").agg(F.count(F.lit(1)).alias("num_persons")))


def _bin(c: str, width: int) -> Column:
    return (F.floor(F.col(c) / F.lit(width)) * F.lit(width)).cast("int")


def age_histogram(persons: DataFrame, width: int = 10) -> DataFrame:
    return (persons.where(valid_age()).groupBy(_bin("age", width).alias("bin"))
            .agg(F.count(F.lit(1)).alias("num_persons")).orderBy("bin"))


def age_histogram_by_type(persons: DataFrame, width: int = 10,
                          types: tuple[str, ...] = HISTOGRAM_TYPES) -> DataFrame:
    return (persons.where(valid_age() & F.col("person_type").isin(*types))
            .groupBy("person_type", _bin("age", width).alias("bin"))
            .agg(F.count(F.lit(1)).alias("num_persons")).orderBy("person_type", "bin"))


def ratio_by_age_bin(persons: DataFrame, crashes: DataFrame, person_type: str = "Driver",
                     width: int = 10) -> DataFrame:
    """Fatalities per crash by age bin of the crash's persons of ``person_type``.

    A crash counts once per bin in which it has such a person.
    """
    bins = (persons.where(valid_age() & (F.col("person_type") == person_type))
            .select("case_id", _bin("age", width).alias("bin")).distinct())
    return (bins.join(crashes.select("case_id", "fatalities"), "case_id")
            .groupBy("bin").agg(*_fatality_ratio()).orderBy("bin"))


def ratio_by_year_group(crashes: DataFrame, persons: DataFrame, width: int = 5) -> DataFrame:
    """People per vehicle by model-year group; persons are counted per vehicle before the join."""
    per_vehicle = persons.groupBy("case_id", "vehicle_no").agg(F.count(F.lit(1)).alias("_persons"))
    v = vehicles(crashes).where(valid_model_year()).select("case_id", "vehicle_no", "model_year")
    return (v.join(per_vehicle, ["case_id", "vehicle_no"])
            .groupBy(_bin("model_year", width).alias("year_group"))
            .agg(F.count(F.lit(1)).alias("num_vehicles"),
                 ratio(F.sum("_persons"), F.count(F.lit(1))).alias("ratio"))
            .orderBy("year_group"))
