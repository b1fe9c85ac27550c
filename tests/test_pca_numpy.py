"""The decomposition jobs against a dense NumPy computation on the sf0.01 tables.

NumPy builds the full centred matrix from the reference SQL's normalized
cells and decomposes it through the column Gram matrix X^T X, a different
route from the Spark job's row Gram over active days.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir, duck_frame
from flowscope.operators import market, spectral
from flowscope.plans import ledger_sql
from flowscope.plans.ledger import LedgerRun


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def dense(folder):
    spine = duck_frame(folder, ledger_sql.DAY_SPINE)
    columns = duck_frame(folder, ledger_sql.PRUNE_EMPTY_COLUMNS)
    cells = duck_frame(folder, ledger_sql.ROW_NORMALIZE)
    price = duck_frame(folder, ledger_sql.ALIGN_PRICE).sort_values("day_idx")["price"].to_numpy()
    day_of = {d.date(): i for d, i in zip(spine["date"], spine["day_idx"])}
    col_of = dict(zip(columns["col"], columns["col_idx"]))
    out = {}
    for core in ("LT", "AU"):
        c = cells[cells["core"] == core]
        p = np.zeros((len(spine), len(columns)))
        p[[day_of[d.date()] for d in c["date"]], [col_of[x] for x in c["col"]]] = c["value"].to_numpy()
        x = p - p.mean(axis=0)
        evals, v = np.linalg.eigh(x.T @ x)
        order = np.argsort(evals)[::-1]
        sigma = np.sqrt(np.clip(evals[order], 0, None))
        r = int((sigma >= 1e-6 * sigma[0]).sum())
        sigma, v = sigma[:r], v[:, order[:r]]
        u = spectral.sign_fix(x @ v / sigma)
        out[core] = (sigma, u)
    return out, price


@pytest.fixture(scope="module")
def run(spark, folder):
    return LedgerRun(spark, folder)


def test_singular_values(run, dense):
    expected, _ = dense
    for core, (sigma, _) in expected.items():
        got = [r.sigma for r in run.s.where(F.col("core") == core).orderBy("component").collect()]
        assert len(got) == len(sigma)
        assert np.allclose(got, sigma, rtol=1e-7, atol=1e-9)


def test_component_weights_and_price_fits(run, dense):
    expected, price = dense
    weights = spectral.component_weights(run.u, run.spine).join(run.spine, "date").collect()
    fits = market.price_fit_svd_order(run.u, run.coefs, run.aligned, run.spine, k=4)
    fits = {(r.core, r.date): r.fit for r in fits.collect()}
    days = {r.date: r.day_idx for r in run.spine.collect()}
    for core, (sigma, u) in expected.items():
        rows = sorted((r.day_idx, [r[f"u{i}"] for i in range(1, 7)]) for r in weights if r.core == core)
        got = np.array([[np.nan if v is None else v for v in vals] for _, vals in rows])
        k = min(6, u.shape[1])
        # Only compare components whose singular value is separated from its neighbours.
        for i in range(k):
            gap = min(abs(sigma[i] - sigma[j]) for j in range(len(sigma)) if j != i) if len(sigma) > 1 else 1
            if gap > 1e-6 * sigma[0]:
                assert np.allclose(got[:, i], u[:, i], atol=1e-7)
        coef = price @ u
        fit = price.mean() + u[:, :4] @ coef[:4]
        got_fit = np.array([fits[(core, d)] for d, _ in sorted(days.items(), key=lambda x: x[1])])
        assert np.allclose(got_fit, fit, rtol=1e-7, atol=1e-6)


def test_right_vectors_are_complete_and_orthonormal(run, dense):
    columns = run.columns.count()
    for core, (sigma, _) in dense[0].items():
        rows = run.v.where(F.col("core") == core).toPandas()
        v = np.zeros((columns, len(sigma)))
        v[rows["col_idx"], rows["component"] - 1] = rows["loading"]
        assert len(rows) == v.size and not rows.duplicated(["from_id", "to_id", "component"]).any()
        assert np.allclose(v.T @ v, np.eye(len(sigma)), atol=1e-6)


def test_factor_shapes_and_spectrum(run, dense):
    expected, price = dense
    sigma = {core: s for core, (s, _) in expected.items()}
    shapes = spectral.factor_shapes(run.s, run.num_days, run.num_columns).collect()
    assert {tuple(r) for r in shapes} == {
        (core, len(price), len(s), len(s), run.columns.count(), len(s)) for core, s in sigma.items()}
    spectrum = spectral.singular_spectrum(run.s).collect()
    assert [r.component for r in spectrum] == list(range(1, max(map(len, sigma.values())) + 1))
    for core, name in (("LT", "sigma_lt"), ("AU", "sigma_au")):
        got = [r[name] for r in spectrum]
        assert np.allclose(got[:len(sigma[core])], sigma[core], rtol=1e-7, atol=1e-9)
        assert all(v is None for v in got[len(sigma[core]):])


def test_ranked_fit_report_and_price_series(run, dense):
    expected, price = dense
    report = market.price_fit_report(
        market.price_fit_svd_order(run.u, run.coefs, run.aligned, run.spine, k=4),
        market.price_fit_ranked(run.u, run.ranked, run.aligned, run.spine, k=4), run.aligned).toPandas().sort_values("date")
    assert np.allclose(report["price"], price) and np.allclose(report["demeaned"], price - price.mean())
    for core, (sigma, reference) in expected.items():
        # Components of (nearly) equal singular values may be mixed, so rank the run's own.
        parts = run.u.where(F.col("core") == core).toPandas()
        u = np.zeros((len(price), len(sigma)))
        shared = parts[parts["day_idx"] < 0]
        u[:, shared["component"] - 1] = shared["weight"].to_numpy()
        active = parts[parts["day_idx"] >= 0]
        u[active["day_idx"].unique()] = 0
        u[active["day_idx"], active["component"] - 1] = active["weight"]
        coef = price @ u
        apart = [i for i in range(len(sigma)) if np.abs(np.delete(sigma, i) - sigma[i]).min() > 1e-3 * sigma[0]]
        assert len(apart) > 4 and np.allclose(coef[apart], (price @ reference)[apart], rtol=1e-6, atol=1e-4)
        best = np.argsort(-np.abs(coef), kind="stable")
        ranked = run.ranked.where(F.col("core") == core).orderBy("rank").collect()
        assert [r.component - 1 for r in ranked] == best.tolist()
        assert np.allclose([r.coef for r in ranked], coef[best], rtol=1e-9, atol=1e-6)
        for order, chosen in (("svd", np.arange(min(4, len(coef)))), ("ranked", best[:4])):
            fit = price.mean() + u[:, chosen] @ coef[chosen]
            assert np.allclose(report[f"fit_{core.lower()}_{order}"], fit, rtol=1e-7, atol=1e-6)
    weights = spectral.component_weights(run.u, run.spine)
    beside = market.weights_vs_price(weights, run.price, scale=100.0)
    known = {r.date: r.average for r in run.price.collect()}
    days = {r.date for r in run.spine.collect()}
    rows = beside.collect()
    assert len(rows) == 2 * len(days & set(known))
    assert all(np.isclose(r.price, known[r.date] / 100) for r in rows)
