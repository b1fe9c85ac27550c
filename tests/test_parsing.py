import datetime as dt
import math

from pyspark.sql import functions as F

from flowscope.functions.geo import haversine_km
from flowscope.functions.parsing import (date_us, hex_to_amount, hex_to_wei, int_or_zero, ts_iso_strict,
                                         ts_us_minute, ts_zone_suffix)

EPOCH = dt.datetime(1970, 1, 1)


def _one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_whole_integers(spark):
    got = _one_column(spark, ["12", "1.5", "94107-1", "", None, "+7", "-3", "99999999999", "3.0", "1,024", "NaN"],
                      int_or_zero)
    assert got == [12, 0, 0, 0, 0, 7, -3, 0, 0, 0, 0]


def test_zone_suffix_timestamps(spark):
    got = _one_column(spark, ["2016-02-03 04:05:06 UTC", "2016-02-03 04:05:06", "pending", "", None, "0",
                              "2016-02-30 00:00:00 UTC", "2016-02-03T04:05:06"], ts_zone_suffix)
    assert got == [dt.datetime(2016, 2, 3, 4, 5, 6), dt.datetime(2016, 2, 3, 4, 5, 6), EPOCH, EPOCH, EPOCH,
                   EPOCH, EPOCH, EPOCH]


def test_iso_and_us_times(spark):
    assert _one_column(spark, ["2014-05-06T07:08:09Z", "junk"], ts_iso_strict) == \
        [dt.datetime(2014, 5, 6, 7, 8, 9), None]
    assert _one_column(spark, ["8/3/2015 3:07", "junk", "12/31/2015 23:59", "13/1/2015 1:00"], ts_us_minute) == \
        [dt.datetime(2015, 8, 3, 3, 7), EPOCH, dt.datetime(2015, 12, 31, 23, 59), EPOCH]
    assert _one_column(spark, ["8/3/2015", "PDT"], date_us) == [dt.datetime(2015, 8, 3), EPOCH]


def test_hex_to_wei_exact(spark):
    got = _one_column(spark, ["0xff", "ff", "0XFF", "0x10000000000000000", "0x", "0x1z", None, "0x000",
                              "0x" + "f" * 32, "0x" + "1" + "0" * 31], hex_to_wei)
    assert [None if v is None else int(v) for v in got] == [
        255, 0, 0, 18446744073709551616, None, None, 0, 0, None, 16 ** 31]


def test_hex_to_amount(spark):
    got = _one_column(spark, ["0xde0b6b3a7640000", "0x56bc75e2d63100000", "0x", "0x1z", "0X5", None,
                              "0x" + "f" * 40], hex_to_amount)
    assert got[0] == 1.0 and got[1] == 100.0
    assert got[2] is None and got[3] is None
    assert got[4] == 0.0 and got[5] == 0.0
    assert math.isclose(got[6], (16 ** 40 - 1) / 1e18, rel_tol=1e-12)


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (37.5, -122.0, 37.5, -122.0), (None, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert round(got[0], 6) == 111.194927
    assert got[1] == 0.0
    assert got[2] is None


def test_single_precision_rounding_option(spark):
    got = _one_column(spark, ["0xde0b6b3a7640000"], lambda c: hex_to_amount(c, float32=True))
    assert math.isclose(got[0], 0.9999999843067494, rel_tol=1e-15)


def test_white_space_around_fields_and_after_digits(spark):
    from pyspark.sql import functions as F

    from flowscope.functions.parsing import trimmed
    from flowscope.operators.ledger import dao_addresses
    rows = spark.createDataFrame([("\tabc\r\n", " "), ("address\t", "balance")], "address string, extra_balance_account string")
    assert spark.range(1).select(trimmed(F.lit("\t a b\r\n"))).first()[0] == "a b"
    assert [r[0] for r in dao_addresses(rows).collect()] == ["abc"]
