import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowscope.operators import market, matrix, spectral


def test_reduced_gram_matches_direct_svd():
    rng = np.random.default_rng(7)
    for num_days, active, width in [(40, 12, 30), (10, 10, 25), (300, 6, 9)]:
        days = np.sort(rng.choice(num_days, active, replace=False))
        a = np.zeros((num_days, width))
        for d in days:
            a[d, rng.choice(width, 3)] = rng.integers(1, 5, 3)
        p = a / np.where(a.sum(1, keepdims=True) > 0, a.sum(1, keepdims=True), 1)
        x = p - p.mean(0)
        u, s, _ = np.linalg.svd(x, full_matrices=False)
        r = int((s >= 1e-6 * s[0]).sum())
        u = spectral.sign_fix(u[:, :r])
        sigma, u_days, u_empty = spectral.decompose_gram(days, p[days] @ p[days].T, num_days)
        full = np.zeros((num_days, sigma.size))
        if u_empty is not None:
            full[:] = u_empty
        full[days] = u_days
        assert sigma.size == r
        assert np.allclose(sigma, s[:r], atol=1e-12)
        assert np.allclose(full, u, atol=1e-9)


def _example(spark):
    """Three days, two edges: counts (3, 1), (1, 1), (1, 3); prices 1, 2, 3."""
    day = [dt.date(2016, 1, 1), dt.date(2016, 1, 2), dt.date(2016, 1, 3)]
    counts = [(0, 3, 1), (1, 1, 1), (2, 1, 3)]
    rows = []
    for t, a, b in counts:
        rows += [("AU", day[t], 0, 1, a), ("AU", day[t], 1, 0, b)]
    daily = spark.createDataFrame(rows, "core string, date date, from_id long, to_id long, num_transactions long")
    candles = spark.createDataFrame([(1451606400 + 86400 * t, float(t + 1), float(t + 1)) for t in range(3)],
                                    "date long, high double, low double")
    return daily, candles


def test_worked_matrix_example(spark):
    daily, candles = _example(spark)
    extent = matrix.snapshot_extent(daily)
    spine = matrix.day_spine(extent)
    cells = matrix.snapshot_matrix(daily, extent)
    columns = matrix.prune_empty_columns(cells, extent)
    cells_idx = matrix.indexed_cells(matrix.row_normalize(cells), spine, columns)
    x = {(r.core, r.date.day, r.col_idx): r.value
         for r in matrix.center_columns(cells_idx, spine, columns, 3, cores=("AU",)).collect()}
    assert x[("AU", 1, 0)] == pytest.approx(0.25) and x[("AU", 1, 1)] == pytest.approx(-0.25)
    assert x[("AU", 2, 0)] == pytest.approx(0.0) and x[("AU", 3, 0)] == pytest.approx(-0.25)

    eig = spectral.snapshot_decomposition(cells_idx, 3).cache()
    u, s, v = spectral.factors(eig, cells_idx)
    assert [(r.component, round(r.sigma, 9)) for r in s.collect()] == [(1, 0.5)]
    weights = {r.day_idx: r.weight for r in u.collect()}
    assert weights[0] == pytest.approx(0.707107, abs=1e-6) and weights[2] == pytest.approx(-0.707107, abs=1e-6)
    errors = sorted((r.k, r.error) for r in spectral.reconstruction_error_curve(s, cores=("AU",)).collect())
    assert errors[0] == (0, pytest.approx(0.5)) and errors[1] == (1, 0.0)
    recon = {(r.date.day, r.col_idx): r.value for r in spectral.low_rank_reconstruction(
        u, s, v, columns, spine, k=1, cores=("AU",)).collect()}
    for key, value in x.items():
        assert recon[(key[1], key[2])] == pytest.approx(value, abs=1e-12)

    aligned = market.align_price(spine, market.daily_price(candles))
    coefs = market.price_projection(u, aligned)
    assert [round(r.coef, 6) for r in coefs.collect()] == [-1.414214]
    fit = market.price_fit_svd_order(u, coefs, aligned, spine, k=4, cores=("AU",))
    assert sorted((r.date.day, round(r.fit, 9)) for r in fit.collect()) == [(1, 1.0), (2, 2.0), (3, 3.0)]
    literal = market.price_fit_as_written(u, coefs, aligned, spine, k=1, reference_core="AU", cores=("AU",))
    assert sorted((r.date.day, round(r.fit, 9)) for r in literal.collect()) == [(1, -2.0), (2, 0.0), (3, 2.0)]


def test_empty_days_in_spark_decomposition(spark):
    """A long spine with few active days gives the same spectrum as the dense matrix."""
    rng = np.random.default_rng(3)
    num_days, width = 60, 6
    active = [2, 5, 11, 40, 41]
    rows, dense = [], np.zeros((num_days, width))
    for d in active:
        for c in rng.choice(width, 3, replace=False):
            n = int(rng.integers(1, 4))
            rows.append(("LT", d, int(c), n))
            dense[d, c] = n
    cells = spark.createDataFrame(rows, "core string, day_idx int, col_idx long, value long")
    totals = cells.groupBy("day_idx").agg(F.sum("value").alias("t"))
    p_cells = cells.join(totals, "day_idx").select("core", "day_idx", "col_idx",
                                                    (F.col("value") / F.col("t")).alias("value"))
    p = dense / np.where(dense.sum(1, keepdims=True) > 0, dense.sum(1, keepdims=True), 1)
    s_np = np.linalg.svd(p - p.mean(0), compute_uv=False)
    s_np = s_np[s_np >= 1e-6 * s_np[0]]
    eig = spectral.snapshot_decomposition(p_cells, num_days)
    _, s, _ = spectral.factors(eig, p_cells)
    got = [r.sigma for r in s.orderBy("component").collect()]
    assert np.allclose(got, s_np, atol=1e-12)
