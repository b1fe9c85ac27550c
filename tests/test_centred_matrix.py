"""The dense centred matrix, made from sparse cells and the calendar."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flowscope.operators.matrix import center_columns


def test_centred_days_cost_no_list_per_column(spark):
    days, first = 150, dt.date(2021, 3, 1)
    spine = spark.createDataFrame([(i, first + dt.timedelta(days=i)) for i in range(days)], "day_idx int, date date")
    columns = spark.range(3).select(F.col("id").alias("col_idx"))
    # Cells at both ends of a block of 64 days and on the last day; column 2 is empty, and so is the second core's column 0.
    cells = {("LT", 0, 0): 1.0, ("LT", 63, 0): 0.5, ("LT", 63, 1): 0.5, ("LT", 64, 0): 1.0, ("AU", 149, 1): 1.0}
    cells_idx = spark.createDataFrame([(*at, v) for at, v in cells.items()], "core string, day_idx int, col_idx long, value double")
    dense = center_columns(cells_idx, spine, columns, days)
    assert "array_except" not in dense._jdf.queryExecution().executedPlan().toString()
    rows = dense.collect()
    assert len(rows) == 2 * days * 3 == len({(r.core, r.date, r.col_idx) for r in rows})
    for r in rows:
        mean = sum(v for (core, _, col), v in cells.items() if (core, col) == (r.core, r.col_idx)) / days
        assert r.value == pytest.approx(cells.get((r.core, (r.date - first).days, r.col_idx), 0.0) - mean, abs=1e-15)
