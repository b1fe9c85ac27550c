"""Reference SQL (DuckDB dialect) for the bike-share jobs, used to test them.

The Spark jobs find each bike's next trip with a window split by bike and
day; this SQL uses one plain ``lead`` per bike.
"""


def _int0(c: str) -> str:
    """Whole 32-bit integer of a trimmed text field, else 0."""
    return (f"CASE WHEN regexp_full_match(coalesce({c}, ''), '[+-]?[0-9]+') "
            f"THEN coalesce(try_cast({c} AS INTEGER), 0) ELSE 0 END")


def _dbl0(c: str) -> str:
    return f"coalesce(try_cast({c} AS DOUBLE), 0.0)"


def _us_time(c: str, with_time: bool) -> str:
    """Unpadded month/day/year (and hour:minute) to a timestamp, else the epoch."""
    if with_time:
        p = "'([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})'"
        iso = (f"regexp_extract({c}, {p}, 3) || '-' || lpad(regexp_extract({c}, {p}, 1), 2, '0') || '-' || "
               f"lpad(regexp_extract({c}, {p}, 2), 2, '0') || ' ' || lpad(regexp_extract({c}, {p}, 4), 2, '0') "
               f"|| ':' || lpad(regexp_extract({c}, {p}, 5), 2, '0') || ':00'")
    else:
        p = "'([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})'"
        iso = (f"regexp_extract({c}, {p}, 3) || '-' || lpad(regexp_extract({c}, {p}, 1), 2, '0') || '-' || "
               f"lpad(regexp_extract({c}, {p}, 2), 2, '0') || ' 00:00:00'")
    return (f"coalesce(CASE WHEN regexp_full_match(coalesce({c}, ''), {p}) THEN try_cast({iso} AS TIMESTAMP) END, "
            f"TIMESTAMP '1970-01-01 00:00:00')")


_TRIPS = f"""
t0 AS (
  SELECT trim(trip_id) AS trip_id, trim(duration) AS duration, trim(start_date) AS start_date,
         trim(start_station) AS start_station, trim(start_terminal) AS start_terminal,
         trim(end_date) AS end_date, trim(end_station) AS end_station, trim(end_terminal) AS end_terminal,
         trim(bike_no) AS bike_no, trim(subscriber_type) AS subscriber_type, trim(zip_code) AS zip_code
  FROM bike_trips),
trips AS (
  SELECT {_int0('trip_id')} AS trip_id, {_int0('duration')} AS trip_duration,
         {_us_time('start_date', True)} AS start_time, start_station, {_int0('start_terminal')} AS start_terminal,
         {_us_time('end_date', True)} AS end_time, end_station, {_int0('end_terminal')} AS end_terminal,
         {_int0('bike_no')} AS bike_id, subscriber_type, {_int0('zip_code')} AS zip_code
  FROM t0 WHERE trip_id IS NULL OR trip_id <> 'Trip ID'),
pairs AS (
  SELECT * FROM (
    SELECT bike_id, trip_id, start_time, end_time, end_station,
           lead(start_station) OVER w AS next_start_station, lead(1) OVER w AS has_next
    FROM trips WINDOW w AS (PARTITION BY bike_id ORDER BY start_time, trip_id))
  WHERE has_next IS NOT NULL)"""

_STATIONS = f"""
s0 AS (
  SELECT trim(station_id) AS station_id, trim(name) AS name, trim(lat) AS lat, trim(long) AS long,
         trim(dockcount) AS dockcount, trim(landmark) AS landmark
  FROM bike_stations),
stations AS (
  SELECT {_int0('station_id')} AS station_id, name AS station_name, {_dbl0('lat')} AS latitude,
         {_dbl0('long')} AS longitude, {_int0('dockcount')} AS dock_count, landmark
  FROM s0 WHERE station_id IS NULL OR station_id <> 'station_id')"""

_WEATHER_INTS = ["max_temp_f", "mean_temp_f", "min_temp_f", "max_dew_f", "mean_dew_f", "min_dew_f",
                 "max_humidity", "mean_humidity", "min_humidity"]
_WEATHER_DOUBLES = ["max_pressure_in", "mean_pressure_in", "min_pressure_in"]
_WEATHER_INTS2 = ["max_visibility_mi", "mean_visibility_mi", "min_visibility_mi", "max_wind_mph",
                  "mean_wind_mph", "max_gust_mph", "precipitation_in", "cloud_cover"]

_WEATHER = "\nweather AS (\n  SELECT " + ", ".join(
    [f"{_us_time('trim(pdt)', False)} AS date"]
    + [f"{_int0(f'trim({c})')} AS {c}" for c in _WEATHER_INTS]
    + [f"{_dbl0(f'trim({c})')} AS {c}" for c in _WEATHER_DOUBLES]
    + [f"{_int0(f'trim({c})')} AS {c}" for c in _WEATHER_INTS2]
    + ["trim(events) AS events", f"{_int0('trim(wind_dir_deg)')} AS wind_dir_deg", f"{_int0('trim(zip)')} AS zip"]
) + "\n  FROM daily_weather WHERE pdt IS NULL OR trim(pdt) <> 'PDT')"

_LOCATED = "WITH " + _TRIPS + "," + _STATIONS + """,
located AS (
  SELECT t.*, s.latitude AS start_lat, s.longitude AS start_lon, e.latitude AS end_lat, e.longitude AS end_lon
  FROM trips t JOIN stations s ON t.start_station = s.station_name JOIN stations e ON t.end_station = e.station_name),
dist AS (
  SELECT *, 2 * 6371 * asin(least(1.0, sqrt(
           pow(sin((radians(end_lat) - radians(start_lat)) / 2), 2)
           + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin((radians(end_lon) - radians(start_lon)) / 2), 2)
         ))) AS distance_km
  FROM located)"""

TRIP_LOAD = "WITH " + _TRIPS + "\nSELECT * FROM trips"

CLEAN_STATIONS = "WITH " + _STATIONS + "\nSELECT * FROM stations"

CLEAN_WEATHER = "WITH " + _WEATHER + "\nSELECT * FROM weather"

HOURLY_TRIP_PROFILE = "WITH " + _TRIPS + """
SELECT CAST(hour(start_time) AS INTEGER) AS hour, count(*) AS num_trips, avg(trip_duration) AS mean_duration
FROM trips GROUP BY 1"""

CONSECUTIVE_TRIPS = "WITH " + _TRIPS + "\nSELECT bike_id, trip_id, end_station, next_start_station FROM pairs"

RELOCATION_RATE_PER_TRIP = "WITH " + _TRIPS + """
SELECT CASE WHEN (SELECT count(*) FROM trips) > 0 THEN
  (SELECT count(*) FROM pairs WHERE end_station <> next_start_station) / (SELECT count(*) FROM trips)::DOUBLE END AS rate"""

RELOCATION_RATE_PER_PAIR = "WITH " + _TRIPS + """
SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE end_station <> next_start_station) / count(*)::DOUBLE END
  AS rate FROM pairs"""

RELOCATION_BY_START_HOUR = "WITH " + _TRIPS + """,
m AS (SELECT hour(start_time) AS hour, count(*) AS moved FROM pairs WHERE end_station <> next_start_station GROUP BY 1),
n AS (SELECT hour(start_time) AS hour, count(*) AS trips FROM trips GROUP BY 1)
SELECT CAST(m.hour AS INTEGER) AS hour, m.moved / n.trips::DOUBLE AS rate FROM m JOIN n ON m.hour = n.hour"""

RELOCATION_BY_END_HOUR = "WITH " + _TRIPS + """
SELECT CAST(hour(end_time) AS INTEGER) AS hour,
       sum(CASE WHEN end_station <> next_start_station THEN 1 END) / count(*)::DOUBLE AS rate
FROM pairs GROUP BY 1"""

RELOCATIONS_PER_BIKE = "WITH " + _TRIPS + """
SELECT bike_id, count(*) AS num_moves FROM pairs WHERE end_station <> next_start_station GROUP BY bike_id"""

TRIPS_WITH_STATIONS = _LOCATED + "\nSELECT * FROM located"

TRIP_DISTANCES = _LOCATED + "\nSELECT trip_id, bike_id, distance_km FROM dist"

MEAN_DISTANCE_PER_BIKE = _LOCATED + "\nSELECT bike_id, avg(distance_km) AS mean_distance_km FROM dist GROUP BY bike_id"

LONGEST_TRIPS_PER_ORIGIN = _LOCATED + """
SELECT * FROM (
  SELECT start_station, CAST(row_number() OVER (PARTITION BY start_station ORDER BY distance_km DESC, trip_id)
         AS INTEGER) AS rank, trip_id, distance_km
  FROM dist) WHERE rank <= 5"""

STATION_ACTIVITY = _LOCATED + """
SELECT station, CAST(sum(trip_duration) AS BIGINT) AS total_duration FROM (
  SELECT trip_duration, start_station AS station FROM located
  UNION SELECT trip_duration, end_station FROM located) GROUP BY station"""

LONGEST_TRIP_PER_STATION = _LOCATED + """
SELECT station, max(distance_km) AS max_distance_km FROM (
  SELECT distance_km, start_station AS station FROM dist
  UNION ALL SELECT distance_km, end_station FROM dist) GROUP BY station"""

TRIPS_BY_WEATHER = _LOCATED + "," + _WEATHER + """,
days AS (SELECT CAST(date AS DATE) AS d, bool_or(coalesce(events, '') <> '') AS bad FROM weather GROUP BY 1)
SELECT CASE WHEN bad THEN 'bad' ELSE 'good' END AS weather, count(*) AS num_trips,
       avg(trip_duration) AS mean_duration, avg(distance_km) AS mean_distance_km
FROM dist JOIN days ON CAST(dist.start_time AS DATE) = days.d GROUP BY 1"""

_JOURNEYS = _TRIPS[1:] + r""",
journeys AS (
  SELECT DISTINCT * FROM trips WHERE bike_id <> 0 AND start_time <> TIMESTAMP '1970-01-01' AND end_time <> TIMESTAMP '1970-01-01'),
followed AS (
  SELECT *, lead(start_station) OVER w AS next_station, lead(start_time) OVER w AS next_time
  FROM journeys
  WINDOW w AS (PARTITION BY bike_id ORDER BY start_time, trip_id, end_time, start_station, end_station))"""

STATION_OCCUPANCY = "WITH " + _JOURNEYS + r""",
hours AS (
  SELECT unnest(generate_series((SELECT date_trunc('hour', min(end_time)) FROM journeys),
                                (SELECT max(end_time) FROM journeys), INTERVAL 1 HOUR)) AS hour)
SELECT end_station AS station, hour, count(DISTINCT bike_id) AS bikes
FROM followed JOIN hours
  ON hour >= end_time AND ((next_time IS NULL AND hour <= (SELECT max(end_time) FROM journeys))
                           OR (next_station = end_station AND hour < next_time))
GROUP BY ALL"""

RELOCATION_FLOWS = "WITH " + _JOURNEYS + "," + _STATIONS[1:] + r""",
places AS (
  SELECT station_name, min(latitude) AS lat, min(longitude) AS lon FROM stations GROUP BY station_name
  HAVING count(DISTINCT (latitude, longitude)) = 1 AND min(latitude) <> 0 AND min(longitude) <> 0)
SELECT end_station AS from_station, next_station AS to_station, count(*) AS num_moves,
       any_value(2 * 6371 * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
FROM followed LEFT JOIN places a ON a.station_name = end_station LEFT JOIN places b ON b.station_name = next_station
WHERE next_station <> end_station
GROUP BY ALL"""

LIVE_BIKE_SESSIONS = "WITH " + _TRIPS + r""",
used AS (
  SELECT DISTINCT * FROM trips
  WHERE bike_id <> 0 AND start_time <> TIMESTAMP '1970-01-01' AND end_time <> TIMESTAMP '1970-01-01' AND end_time >= start_time),
placed AS (
  SELECT *, max(end_time) OVER (PARTITION BY bike_id ORDER BY start_time, end_time, trip_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM used),
numbered AS (
  SELECT *, sum(CASE WHEN start_time <= reached + INTERVAL 60 MINUTE THEN 0 ELSE 1 END)
              OVER (PARTITION BY bike_id ORDER BY start_time, end_time, trip_id ROWS UNBOUNDED PRECEDING) AS session
  FROM placed)
SELECT bike_id, min(start_time) AS session_start, max(end_time) AS session_end, count(*) AS num_trips
FROM numbered GROUP BY bike_id, session"""
