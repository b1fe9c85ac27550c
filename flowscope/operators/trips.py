"""Bike-share trips: cleaning, trip sequences per bike, distances and weather.

A *pair* is a trip and the same bike's next trip (by start time, then trip
id).  A pair is *moved* when the first trip ends at a station other than
the one the next trip starts from (exact text), i.e. the bike was
relocated in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions.geo import haversine_km
from flowscope.functions.joins import fits_broadcast, lookup_both
from flowscope.functions.parsing import date_us, double_or_zero, int_or_zero, ts_us_minute, trimmed
from flowscope.operators.common import attach_one_row, ratio

TRIP_FIELDS = ["trip_id", "duration", "start_date", "start_station", "start_terminal", "end_date",
               "end_station", "end_terminal", "bike_no", "subscriber_type", "zip_code"]
TRIP_COLUMNS = ["trip_id", "trip_duration", "start_time", "start_station", "start_terminal",
                "end_time", "end_station", "end_terminal", "bike_id", "subscriber_type", "zip_code"]
STATION_FIELDS = ["station_id", "name", "lat", "long", "dockcount", "landmark"]
# Weather fields in table order; the first is the day.
WEATHER_FIELDS = ["pdt", "max_temp_f", "mean_temp_f", "min_temp_f", "max_dew_f", "mean_dew_f",
                  "min_dew_f", "max_humidity", "mean_humidity", "min_humidity", "max_pressure_in",
                  "mean_pressure_in", "min_pressure_in", "max_visibility_mi", "mean_visibility_mi",
                  "min_visibility_mi", "max_wind_mph", "mean_wind_mph", "max_gust_mph",
                  "precipitation_in", "cloud_cover", "events", "wind_dir_deg", "zip"]
# Positions of the decimal fields (pressures) and the text field (events).
WEATHER_DOUBLE_POSITIONS = (10, 11, 12)
WEATHER_TEXT_POSITIONS = (21,)


def _trimmed(raw: DataFrame, fields: list[str]) -> DataFrame:
    return raw.select([trimmed(F.col(c)).alias(c) for c in fields])


def clean_trips(raw: DataFrame) -> DataFrame:
    """Drop header lines (trimmed ``trip_id`` = ``Trip ID``) and type eleven fields leniently.

    Integers that are not whole 32-bit numbers become 0; times are unpadded
    ``M/d/yyyy H:mm`` and fall back to the epoch.
    """
    t = _trimmed(raw, TRIP_FIELDS)
    t = t.where(F.col("trip_id").isNull() | (F.col("trip_id") != "Trip ID"))
    return t.select(
        int_or_zero("trip_id").alias("trip_id"), int_or_zero("duration").alias("trip_duration"),
        ts_us_minute("start_date").alias("start_time"), F.col("start_station"),
        int_or_zero("start_terminal").alias("start_terminal"),
        ts_us_minute("end_date").alias("end_time"), F.col("end_station"),
        int_or_zero("end_terminal").alias("end_terminal"), int_or_zero("bike_no").alias("bike_id"),
        F.col("subscriber_type"), int_or_zero("zip_code").alias("zip_code"))


def clean_stations(raw: DataFrame) -> DataFrame:
    """Drop the header line and type six station fields; bad numbers become 0 or 0.0."""
    t = _trimmed(raw, STATION_FIELDS)
    t = t.where(F.col("station_id").isNull() | (F.col("station_id") != "station_id"))
    return t.select(int_or_zero("station_id").alias("station_id"), F.col("name").alias("station_name"),
                    double_or_zero("lat").alias("latitude"), double_or_zero("long").alias("longitude"),
                    int_or_zero("dockcount").alias("dock_count"), F.col("landmark"))


def clean_weather(raw: DataFrame) -> DataFrame:
    """Drop the header line and type the 24 weather fields by position.

    Field 0 is the day (``M/d/yyyy`` to midnight, epoch on failure); the
    pressures are doubles; ``events`` stays text; all others are whole
    integers, so a decimal or ``T`` (trace) precipitation gives 0.
    """
    t = _trimmed(raw, WEATHER_FIELDS)
    t = t.where(F.col("pdt").isNull() | (F.col("pdt") != "PDT"))
    cols = [date_us("pdt").alias("date")]
    for pos, name in enumerate(WEATHER_FIELDS[1:], start=1):
        if pos in WEATHER_DOUBLE_POSITIONS:
            cols.append(double_or_zero(name).alias(name))
        elif pos in WEATHER_TEXT_POSITIONS:
            cols.append(F.col(name))
        else:
            cols.append(int_or_zero(name).alias(name))
    return t.select(*cols)


def journeys(trips: DataFrame) -> DataFrame:
    """Trips that can be followed: repeats once, without those whose bike number or times were unreadable."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return trips.where((F.col("bike_id") != 0) & (F.col("start_time") != epoch) & (F.col("end_time") != epoch)).distinct()


# Which trip comes first where several of one bike start together.
PAIR_ORDER = ("start_time", "trip_id", "start_station")
JOURNEY_ORDER = ("start_time", "trip_id", "end_time", "start_station", "end_station")


def trip_pairs(trips: DataFrame, order: tuple[str, ...] = PAIR_ORDER, keep_last: bool = False) -> DataFrame:
    """Each trip beside the same bike's next trip: ``(bike_id, trip_id, start_time, end_time,
    end_station, next_start_station, next_start_time)``; the last trip of a bike has no pair and is
    omitted, or with ``keep_last`` has nulls there.

    The ordering window is partitioned by bike *and* start day, so even a
    bike with a large share of all trips is spread over many tasks.  The
    last trip of each bike-day takes its successor from a one-row-per-bike-
    day table of first trips, itself ordered per bike.  ``order`` starts with
    the start time.
    """
    t = trips.select("bike_id", "trip_id", "start_time", "end_time", "start_station", "end_station",
                     F.to_date("start_time").alias("_day"))
    within = Window.partitionBy("bike_id", "_day").orderBy(*order)
    t = t.withColumn("_next", F.lead(F.struct("start_time", "start_station")).over(within))
    firsts = t.groupBy("bike_id", "_day").agg(F.min(F.struct(*order)).alias("_first"))
    by_day = Window.partitionBy("bike_id").orderBy("_day")
    following = firsts.select("bike_id", "_day", F.lead(
        F.struct("_first.start_time", "_first.start_station")).over(by_day).alias("_next_day"))
    joined = t.join(following, ["bike_id", "_day"], "left").withColumn("_then", F.coalesce("_next", "_next_day"))
    return ((joined if keep_last else joined.where("_then is not null"))
            .select("bike_id", "trip_id", "start_time", "end_time", "end_station",
                    F.col("_then.start_station").alias("next_start_station"),
                    F.col("_then.start_time").alias("next_start_time")))


def _moved() -> F.Column:
    return F.col("end_station") != F.col("next_start_station")


def consecutive_trips(trips: DataFrame) -> DataFrame:
    """Every pair: bike, first trip id, its end station and the next start station."""
    return trip_pairs(trips).select("bike_id", "trip_id", "end_station", "next_start_station")


def hourly_trip_profile(trips: DataFrame) -> DataFrame:
    return (trips.groupBy(F.hour("start_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("num_trips"), F.avg("trip_duration").alias("mean_duration"))
            .orderBy("hour"))


def relocation_rate_per_trip(trips: DataFrame) -> DataFrame:
    """Moved pairs divided by all trips."""
    moved = trip_pairs(trips).agg(F.count_if(_moved()).alias("_moved"))
    total = trips.agg(F.count(F.lit(1)).alias("_trips"))
    return attach_one_row(moved, total).select(ratio(F.col("_moved"), F.col("_trips")).alias("rate"))


def relocation_rate_per_pair(trips: DataFrame) -> DataFrame:
    """Moved pairs divided by pairs."""
    return (trip_pairs(trips).agg(F.count_if(_moved()).alias("_m"), F.count(F.lit(1)).alias("_p"))
            .select(ratio(F.col("_m"), F.col("_p")).alias("rate")))


def relocation_by_start_hour(trips: DataFrame) -> DataFrame:
    """Per start hour of the earlier trip: moved pairs / all trips starting that hour."""
    moved = (trip_pairs(trips).where(_moved()).groupBy(F.hour("start_time").alias("hour"))
             .agg(F.count(F.lit(1)).alias("_m")))
    starts = trips.groupBy(F.hour("start_time").alias("hour")).agg(F.count(F.lit(1)).alias("_n"))
    return moved.join(starts, "hour").select("hour", ratio(F.col("_m"), F.col("_n")).alias("rate"))


def relocation_by_end_hour(trips: DataFrame) -> DataFrame:
    """Per end hour of the earlier trip: moved pairs / pairs (NULL when none moved)."""
    return (trip_pairs(trips).groupBy(F.hour("end_time").alias("hour"))
            .agg((F.sum(F.when(_moved(), 1)) / F.count(F.lit(1))).alias("rate")))


def relocations_per_bike(trips: DataFrame) -> DataFrame:
    """Moved pairs per bike, for bikes moved at least once, most moves first."""
    return (trip_pairs(trips).where(_moved()).groupBy("bike_id")
            .agg(F.count(F.lit(1)).alias("num_moves"))
            .orderBy(F.col("num_moves").desc(), "bike_id"))


def relocation_flows(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """How often bikes were carried from one station to another without a ride, and how far apart these are.

    A bike was carried when a trip ends at a station other than the one where
    its next trip starts.  The distance is null unless both stations have one
    known position (a coordinate of 0 is an unreadable one).
    """
    flows = (trip_pairs(journeys(trips), JOURNEY_ORDER).where(_moved())
             .groupBy(F.col("end_station").alias("from_station"), F.col("next_start_station").alias("to_station"))
             .agg(F.count(F.lit(1)).alias("num_moves")))
    one_place = ((F.min("latitude") == F.max("latitude")) & (F.min("longitude") == F.max("longitude"))
                 & (F.min("latitude") != 0) & (F.min("longitude") != 0))
    places = stations.groupBy("station_name").agg(
        F.when(one_place, F.struct(F.min("latitude").alias("lat"), F.min("longitude").alias("lon"))).alias("_at"))
    for end in ("from", "to"):
        flows = flows.join(places.select(F.col("station_name").alias(f"{end}_station"), F.col("_at").alias(f"_{end}")),
                           f"{end}_station", "left")
    return flows.select("from_station", "to_station", "num_moves",
                        haversine_km("_from.lat", "_from.lon", "_to.lat", "_to.lon").alias("distance_km"))


def station_occupancy(trips: DataFrame) -> DataFrame:
    """Number of bikes standing at each station at every full hour.

    A bike stands where its trip ended until its next trip starts there, or
    after its last trip until the latest end of all trips.  If the next trip
    starts elsewhere, nobody knows when the bike was carried, and it counts
    nowhere in between.

    Each stay becomes one set of hours (24 bits) per calendar day.  These are
    merged per bike, station and day, so overlapping stays count a bike once,
    and no task has to hold all trips of one bike or station.
    """
    rides = journeys(trips)

    def hours(time):
        """Full hours since 1970 up to ``time``, and whether it lies past the last of them."""
        return (F.unix_date(F.to_date(time)) * 24 + F.hour(time),
                ((F.minute(time) != 0) | (F.second(time) != 0)).cast("int"))

    end, past_end = hours(F.col("end_time"))
    start, past_start = hours(F.col("next_start_time"))
    last, _ = hours(F.col("_latest"))
    stays = (attach_one_row(trip_pairs(rides, JOURNEY_ORDER, keep_last=True), rides.agg(F.max("end_time").alias("_latest")))
             .where("next_start_time is null or next_start_station = end_station")
             .select("bike_id", F.col("end_station").alias("station"), (end + past_end).alias("_from"),
                     F.coalesce(start + past_start - 1, last).alias("_to"))
             .where("_from <= _to"))
    day = F.col("_day")
    first, final = F.greatest(F.col("_from") - day * 24, F.lit(0)), F.least(F.col("_to") - day * 24, F.lit(23))
    daily = (stays.withColumn("_day", F.explode(F.sequence(F.floor(F.col("_from") / 24).cast("int"),
                                                          F.floor(F.col("_to") / 24).cast("int"))))
             .select("bike_id", "station", "_day",
                     (F.pow(F.lit(2), final + 1) - F.pow(F.lit(2), first)).cast("int").alias("_hours"))
             .groupBy("bike_id", "station", "_day").agg(F.bit_or("_hours").alias("_hours")))
    standing = F.filter(F.sequence(F.lit(0), F.lit(23)), lambda h: F.getbit("_hours", h) == 1)
    return (daily.select("station", "_day", F.explode(standing).alias("_hour"))
            .groupBy("station", "_day", "_hour").agg(F.count(F.lit(1)).alias("bikes"))
            .select("station", (F.date_from_unix_date("_day").cast("timestamp_ntz")
                                + F.make_dt_interval(hours=F.col("_hour"))).alias("hour"), "bikes"))


def trips_with_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips with start and end coordinates; trips at unknown stations drop.

    The station list is broadcast after a size check; a list too large for
    that is joined with hot stations (a hub with a large share of all trip
    ends) split off, see :func:`lookup_both`.  Repeated station names
    multiply rows.
    """
    st = stations.select("station_name", "latitude", "longitude")
    start = st.select(F.col("station_name").alias("_start"), F.col("latitude").alias("start_lat"),
                      F.col("longitude").alias("start_lon"))
    end = st.select(F.col("station_name").alias("_end"), F.col("latitude").alias("end_lat"),
                    F.col("longitude").alias("end_lon"))
    located = lookup_both(trips, (start, "start_station", "_start"), (end, "end_station", "_end"), "inner",
                          fits_broadcast(st))
    return located.select(*TRIP_COLUMNS, "start_lat", "start_lon", "end_lat", "end_lon")


def with_distance(located: DataFrame) -> DataFrame:
    return located.withColumn("distance_km", haversine_km("start_lat", "start_lon", "end_lat", "end_lon"))


def trip_distances(located: DataFrame) -> DataFrame:
    return with_distance(located).select("trip_id", "bike_id", "distance_km")


def mean_distance_per_bike(located: DataFrame) -> DataFrame:
    return (with_distance(located).groupBy("bike_id").agg(F.avg("distance_km").alias("mean_distance_km"))
            .orderBy(F.col("mean_distance_km").desc(), "bike_id"))


def longest_trips_per_origin(located: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` longest trips from each start station (ties: smaller trip id), ranked.

    A rank filter over ``row_number`` lets Spark keep only the top ``k`` per
    station inside each task before the shuffle, so a hub station stays cheap.
    """
    w = Window.partitionBy("start_station").orderBy(F.col("distance_km").desc(), F.col("trip_id"))
    ranked = with_distance(located).select("start_station", F.row_number().over(w).alias("rank"),
                                           "trip_id", "distance_km")
    return ranked.where(F.col("rank") <= k)


def _station_rows(located: DataFrame, value: str) -> DataFrame:
    return located.select(F.col(value), F.explode(F.array("start_station", "end_station")).alias("station"))


def station_activity(located: DataFrame, distinct: bool = True) -> DataFrame:
    """Summed duration of trips starting or ending at each station.

    With ``distinct`` (the default) each distinct (duration, station) pair
    counts once, so equal durations at one station are summed once.
    """
    rows = _station_rows(located, "trip_duration")
    if distinct:
        rows = rows.distinct()
    return (rows.groupBy("station").agg(F.sum("trip_duration").cast("bigint").alias("total_duration"))
            .orderBy(F.col("total_duration").desc(), "station"))


def longest_trip_per_station(located: DataFrame) -> DataFrame:
    """Greatest distance of a trip starting or ending at each station."""
    return (_station_rows(with_distance(located), "distance_km").groupBy("station")
            .agg(F.max("distance_km").alias("max_distance_km"))
            .orderBy(F.col("max_distance_km").desc(), "station"))


def weather_days(weather: DataFrame) -> DataFrame:
    """One row per date: ``bad`` when any row of that date reports a weather event."""
    return (weather.groupBy(F.to_date("date").alias("_date"))
            .agg(F.bool_or(trimmed(F.coalesce("events", F.lit(""))) != "").alias("_bad")))


def trips_by_weather(located: DataFrame, weather: DataFrame) -> DataFrame:
    """Trip count, mean duration and mean distance on good and bad weather days.

    The day table is bounded by the calendar and broadcast; trips on days
    without weather rows drop.
    """
    days = F.broadcast(weather_days(weather))
    t = with_distance(located).select(F.to_date("start_time").alias("_date"), "trip_duration", "distance_km")
    return (t.join(days, "_date")
            .groupBy(F.when(F.col("_bad"), F.lit("bad")).otherwise(F.lit("good")).alias("weather"))
            .agg(F.count(F.lit(1)).alias("num_trips"), F.avg("trip_duration").alias("mean_duration"),
                 F.avg("distance_km").alias("mean_distance_km")))
