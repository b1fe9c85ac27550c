"""Bike sessions followed over a stream, against SQL and plain Python."""

import datetime as dt
import random

import pytest

from compare import compare, data_dir, duck_frame, spark_frame
from flowscope.plans import trips as jobs
from flowscope.plans import trips_sql
from flowscope.sources.tables import RAW_SCHEMAS


def test_matches_its_sql(spark):
    folder = data_dir("sf0.01")
    assert compare(spark_frame(jobs.live_bike_sessions(spark, folder)), duck_frame(folder, trips_sql.LIVE_BIKE_SESSIONS)) == []


def sessions_of(trips, pause):
    found = []
    for bike, start, end in sorted(trips):
        if found and found[-1][0] == bike and start <= found[-1][2] + pause:
            found[-1][2], found[-1][3] = max(found[-1][2], end), found[-1][3] + 1
        else:
            found.append([bike, start, end, 1])
    return {tuple(f) for f in found}


@pytest.mark.parametrize("order", [1, 2])
def test_late_trips_end_up_in_their_sessions(spark, tmp_path, order):
    """Made-up trips over five files read one by one; pauses of exactly the limit, repeats, and trips that can't be placed."""
    draw, first, trips = random.Random(5), dt.datetime(2021, 3, 1), []
    for bike in range(1, 7):
        for _ in range(40):
            start = first + dt.timedelta(minutes=5 * draw.randint(0, 1500))
            trips.append((bike, start, start + dt.timedelta(minutes=5 * draw.choice([0, 1, 2, 5, 30]))))
    names = RAW_SCHEMAS["bike_trips"].fieldNames()

    def text(moment):
        return f"{moment.month}/{moment.day}/{moment.year} {moment.hour}:{moment:%M}"

    rows = [{"trip_id": str(i), "bike_no": str(b), "start_date": text(s), "end_date": text(e)} for i, (b, s, e) in enumerate(trips)]
    rows += rows[:20] + [{"trip_id": "900", "bike_no": "0", "start_date": text(first), "end_date": text(first)},
                         {"trip_id": "901", "bike_no": "1", "start_date": "soon", "end_date": text(first)},
                         {"trip_id": "902", "bike_no": "1", "start_date": text(first + dt.timedelta(9)), "end_date": text(first)}]
    random.Random(order).shuffle(rows)
    for part in range(5):
        values = [tuple(row.get(n) for n in names) for row in rows[part::5]]
        spark.createDataFrame(values, RAW_SCHEMAS["bike_trips"]).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "bike_trips.parquet"))
    got = jobs.live_bike_sessions(spark, str(tmp_path), pause_minutes=45, files_per_batch=1).collect()
    want = sessions_of(trips, dt.timedelta(minutes=45))
    assert {tuple(r) for r in got} == want and len(got) == len(want)
