import datetime as dt

import pytest

from flowscope.operators import trips as T


def _trips(spark):
    """Bike 1 rides A->B, B->C, A->B (60 s each); bike 2 rides C->A in 120 s."""
    t0 = dt.datetime(2015, 8, 3, 8, 0)
    rows = [
        (1, 60, t0, "A", 1, t0 + dt.timedelta(minutes=1), "B", 2, 1, "Subscriber", 0),
        (2, 60, t0 + dt.timedelta(hours=1), "B", 2, t0 + dt.timedelta(hours=1, minutes=1), "C", 3, 1, "Customer", 0),
        (3, 60, t0 + dt.timedelta(days=1), "A", 1, t0 + dt.timedelta(days=1, minutes=1), "B", 2, 1, "Customer", 0),
        (4, 120, t0, "C", 3, t0 + dt.timedelta(minutes=2), "A", 1, 2, "Customer", 0),
    ]
    schema = ("trip_id int, trip_duration int, start_time timestamp_ntz, start_station string, "
              "start_terminal int, end_time timestamp_ntz, end_station string, end_terminal int, bike_id int, "
              "subscriber_type string, zip_code int")
    return spark.createDataFrame(rows, schema)


def test_relocation_rates(spark):
    trips = _trips(spark)
    assert T.relocation_rate_per_trip(trips).first().rate == pytest.approx(0.25)
    assert T.relocation_rate_per_pair(trips).first().rate == pytest.approx(0.5)
    pairs = sorted((r.trip_id, r.end_station, r.next_start_station) for r in T.consecutive_trips(trips).collect())
    assert pairs == [(1, "B", "B"), (2, "C", "A")]
    assert [(r.bike_id, r.num_moves) for r in T.relocations_per_bike(trips).collect()] == [(1, 1)]


def test_station_activity_distinct_and_full(spark):
    trips = _trips(spark)
    stations = spark.createDataFrame([(1, "A", 0.0, 0.0, 1, "x"), (2, "B", 0.0, 1.0, 1, "x"),
                                      (3, "C", 1.0, 1.0, 1, "x")],
                                     "station_id int, station_name string, latitude double, longitude double, "
                                     "dock_count int, landmark string")
    located = T.trips_with_stations(trips, stations)
    assert {r.station: r.total_duration for r in T.station_activity(located).collect()} == \
        {"A": 180, "B": 60, "C": 180}
    assert {r.station: r.total_duration for r in T.station_activity(located, distinct=False).collect()} == \
        {"A": 240, "B": 180, "C": 180}
