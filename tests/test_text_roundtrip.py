import os
import tempfile

from flowscope.sources.matrix_text import read_matrix_text, store_factors, write_matrix_text
from flowscope.sources.text import scan_csv_trimmed


def test_matrix_text_round_trip_is_exact(spark):
    rows = [("LT", d, c, (d + 1) / (c + 3.0)) for d in range(5) for c in range(0, 10000, 7) if (d + c) % 3]
    rows.append(("AU", 2, 12345678901, 1e-300))
    cells = spark.createDataFrame(rows, "core string, day_idx int, col_idx long, value double")
    path = os.path.join(tempfile.mkdtemp(prefix="matrix-"), "rows")
    write_matrix_text(cells, path, ["core", "day_idx"], block_size=1000)
    back = read_matrix_text(spark, path, {"core": "string", "day_idx": "int"})
    assert sorted(back.collect()) == sorted(cells.collect())


def test_factor_store_round_trip(spark):
    import datetime as dt
    u = spark.createDataFrame([("LT", dt.date(2021, 3, 1), 1, -0.1234567890123)],
                              "core string, date date, component int, weight double")
    s = spark.createDataFrame([("LT", 1, 2.5)], "core string, component int, sigma double")
    v = spark.createDataFrame([("LT", 3, 4, 1, 0.75)],
                              "core string, from_id long, to_id long, component int, loading double")
    back = store_factors(spark, {"u": u, "s": s, "v": v}, tempfile.mkdtemp(prefix="factors-"))
    assert back["u"].collect() == u.collect()
    assert back["s"].collect() == s.collect()
    assert back["v"].collect() == v.collect()


def test_trimmed_csv_drops_every_header_line(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("Trip ID,duration\n 1 , 60\nTrip ID,duration\n2,\n")
    got = scan_csv_trimmed(spark, folder, ["trip_id", "duration"], header_token="Trip ID").collect()
    assert sorted((r.trip_id, r.duration) for r in got) == [("1", "60"), ("2", "")]
