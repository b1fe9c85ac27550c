"""Bike-share jobs: trip sequences, relocations, distances and weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import trips as T
from flowscope.sources.stage import Workspace
from flowscope.sources.tables import TableSet
from flowscope.streaming.ingest import export_place, export_stream
from flowscope.streaming.sessions import follow_sessions


def _trips(spark: SparkSession, folder: str, file_format: str = "parquet") -> DataFrame:
    return T.clean_trips(TableSet(spark, folder, file_format)["bike_trips"])


def _located(spark: SparkSession, folder: str) -> DataFrame:
    stations = T.clean_stations(TableSet(spark, folder)["bike_stations"])
    return T.trips_with_stations(_trips(spark, folder), stations)


def trip_load(spark: SparkSession, folder: str, file_format: str = "parquet") -> DataFrame:
    """Clean the raw trip lines (``parquet``, ``csv``, ``txt`` or ``json``) and write the trips table."""
    return Workspace(spark).stage(_trips(spark, folder, file_format), "trips")


def clean_stations(spark: SparkSession, folder: str) -> DataFrame:
    return T.clean_stations(TableSet(spark, folder)["bike_stations"])


def clean_weather(spark: SparkSession, folder: str) -> DataFrame:
    return T.clean_weather(TableSet(spark, folder)["daily_weather"])


def hourly_trip_profile(spark: SparkSession, folder: str) -> DataFrame:
    return T.hourly_trip_profile(_trips(spark, folder))


def consecutive_trips(spark: SparkSession, folder: str) -> DataFrame:
    return T.consecutive_trips(_trips(spark, folder))


def relocation_rate_per_trip(spark: SparkSession, folder: str) -> DataFrame:
    return T.relocation_rate_per_trip(_trips(spark, folder))


def relocation_rate_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    return T.relocation_rate_per_pair(_trips(spark, folder))


def relocation_by_start_hour(spark: SparkSession, folder: str) -> DataFrame:
    return T.relocation_by_start_hour(_trips(spark, folder))


def relocation_by_end_hour(spark: SparkSession, folder: str) -> DataFrame:
    return T.relocation_by_end_hour(_trips(spark, folder))


def relocations_per_bike(spark: SparkSession, folder: str) -> DataFrame:
    return T.relocations_per_bike(_trips(spark, folder))


def trips_with_stations(spark: SparkSession, folder: str) -> DataFrame:
    return _located(spark, folder)


def trip_distances(spark: SparkSession, folder: str) -> DataFrame:
    return T.trip_distances(_located(spark, folder))


def mean_distance_per_bike(spark: SparkSession, folder: str) -> DataFrame:
    return T.mean_distance_per_bike(_located(spark, folder))


def longest_trips_per_origin(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return T.longest_trips_per_origin(_located(spark, folder), k)


def station_activity(spark: SparkSession, folder: str, distinct: bool = True) -> DataFrame:
    return T.station_activity(_located(spark, folder), distinct)


def longest_trip_per_station(spark: SparkSession, folder: str) -> DataFrame:
    return T.longest_trip_per_station(_located(spark, folder))


def trips_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    weather = T.clean_weather(TableSet(spark, folder)["daily_weather"])
    return T.trips_by_weather(_located(spark, folder), weather)


def relocation_flows(spark: SparkSession, folder: str, file_format: str = "parquet") -> DataFrame:
    """Between which stations bikes are carried without a ride, how often and how far."""
    stations = T.clean_stations(TableSet(spark, folder, file_format)["bike_stations"])
    return T.relocation_flows(_trips(spark, folder, file_format), stations)


def station_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Bikes standing at each station at every full hour."""
    return T.station_occupancy(_trips(spark, folder))


def live_bike_sessions(spark: SparkSession, folder: str, pause_minutes: int = 60,
                       files_per_batch: int = 1000) -> DataFrame:
    """Spells of use of every bike, followed over a stream of trips that may come late and in any order."""
    exports = export_stream(spark, *export_place(spark, folder, "bike_trips"), files_per_batch, table="bike_trips")
    return follow_sessions(T.clean_trips(exports), Workspace(spark), pause_minutes)
