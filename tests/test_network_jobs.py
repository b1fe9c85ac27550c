"""Reachability, price forecasts and component networks against plain Python and NumPy versions."""

import random

import numpy as np

from compare import data_dir
from flowscope.operators.forecast import forecast_errors, price_forecast
from flowscope.operators.reach import earliest_arrivals
from flowscope.plans import ledger
from flowscope.sources.stage import Workspace


def _arrivals_by_hand(links, starts):
    """Relax all links, one more hop at a time, until nothing changes."""
    first, hops = {a: 0 for a in starts}, {a: 0 for a in starts}
    turn, changed = 0, True
    while changed:
        turn, changed, before = turn + 1, False, dict(first)
        for a, b, block in links:
            if a in before and block >= before[a] and block < first.get(b, 1 << 60):
                first[b], changed = block, True
                hops.setdefault(b, turn)
    return {a: (first[a], hops[a]) for a in first}


def test_earliest_arrivals(spark):
    draw = random.Random(5)
    links = [(f"n{draw.randrange(60)}", f"n{draw.randrange(60)}", draw.randrange(40)) for _ in range(150)]
    # The late direct link takes one hop; three early ones arrive first.  Equal blocks are allowed.
    links += [("s", "x", 9), ("s", "p", 1), ("p", "q", 1), ("q", "x", 2), ("x", "late", 1), ("s", "s", 3)] + links[:20]
    table = spark.createDataFrame(links, "from_account string, to_account string, block bigint")
    starts = spark.createDataFrame([("s",), ("n1",), ("n2",), ("n2",), ("alone",)], "account string")
    got = {r.account: (r.first_block, r.hops) for r in earliest_arrivals(table, starts, Workspace(spark)).collect()}
    assert got == _arrivals_by_hand(links, {"s", "n1", "n2", "alone"})
    assert got["x"] == (2, 1) and "late" not in got and got["alone"] == (0, 0)


def _forecast_by_hand(edges, price, cutoff, k, members):
    """The same forecast from a dense matrix and its SVD."""
    shared = sorted(set(edges["date"]) & set(price["date"]))
    days = sorted(d for d in price["date"] if shared[0] <= d <= shared[-1])
    target = price.set_index("date")["average"].loc[days].to_numpy()
    train = np.array([str(d) < cutoff for d in days])
    edges = edges[edges["date"].isin(days)].dropna(subset=["from_account", "to_account"])
    early = edges[edges["date"].astype(str) < cutoff]
    counts = early.groupby("from_account").size()
    chosen = set(sorted(counts.index, key=lambda a: (-counts[a], a))[:members])
    pairs = {p: i for i, p in enumerate(sorted({p for p in zip(early.from_account, early.to_account) if chosen >= set(p)}))}
    shares = np.zeros((len(days), len(pairs)))
    for date, *pair in edges[["date", "from_account", "to_account"]].itertuples(index=False):
        if tuple(pair) in pairs:
            shares[days.index(date), pairs[tuple(pair)]] += 1
    shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1)
    centred = shares - shares[train].mean(axis=0)
    _, sigma, v = np.linalg.svd(centred[train], full_matrices=False)
    scores = centred @ v[:k][sigma[:k] >= 1e-6 * sigma[0]].T
    design = np.column_stack([np.ones(len(days)), scores])
    return days, design @ np.linalg.lstsq(design[train], target[train], rcond=None)[0]


def test_price_forecast(spark):
    run = ledger.LedgerRun(spark, data_dir("sf0.01"))
    result = price_forecast(run.edges, run.price, "2021-12-01", run.workspace, members=40)
    got = result.orderBy("date").toPandas()
    days, expected = _forecast_by_hand(run.edges.toPandas(), run.price.toPandas(), "2021-12-01", 4, 40)
    assert list(got["date"]) == days
    np.testing.assert_allclose(got["forecast"], expected, rtol=1e-7)
    errors = {r.held_out: r.rmse for r in forecast_errors(result).collect()}
    late = got[got["held_out"]]
    assert np.isclose(errors[True], np.sqrt(((late["forecast"] - late["price"]) ** 2).mean()))


def test_forecast_without_training_days_is_null(spark):
    run = ledger.LedgerRun(spark, data_dir("sf0.001"))
    result = price_forecast(run.edges, run.price, "2000-01-01", run.workspace)
    assert result.count() > 0 and result.where("forecast is not null or not held_out").count() == 0


def test_component_networks_continue_from_saved_factors(spark, tmp_path):
    folder, output = data_dir("sf0.001"), str(tmp_path / "factors")
    ledger.snapshot_pca(spark, folder, output)
    saved = ledger.basis_networks(spark, str(tmp_path / "no-raw-tables-here"), output=output).toPandas()
    lengths = (saved["loading"] ** 2).groupby([saved["core"], saved["component"]]).sum()
    np.testing.assert_allclose(lengths, 1.0, rtol=1e-9)
    assert saved["component"].max() <= 6 and saved["from_account"].str.startswith("0x").all()
