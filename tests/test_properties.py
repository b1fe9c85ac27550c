"""Properties of the snapshot matrices and plan checks on the smallest tables."""

import math

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from flowscope.operators import matrix, spectral
from flowscope.plans import crashes, repositories, trips
from flowscope.plans.ledger import LedgerRun


@pytest.fixture(scope="module")
def run(spark):
    return LedgerRun(spark, data_dir("sf0.001"))


def test_rows_of_p_sum_to_one(run):
    sums = run.normalized.groupBy("core", "date").agg(F.sum("value").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-12 for r in sums)


def test_columns_of_x_sum_to_zero_and_error_curve_matches_residual(run):
    x = matrix.center_columns(run.cells_idx, run.spine, run.columns, run.num_days).cache()
    worst = x.groupBy("core", "col_idx").agg(F.abs(F.sum("value")).alias("s")).agg(F.max("s")).first()[0]
    assert worst < 1e-12
    curve = {(r.core, r.k): r.error for r in spectral.reconstruction_error_curve(run.s).collect()}
    for k in (0, 2, 6):
        approx = spectral.low_rank_reconstruction(run.u, run.s, run.v, run.columns, run.spine, k=k)
        resid = (x.join(approx.withColumnRenamed("value", "a"), ["core", "date", "col_idx"])
                 .groupBy("core").agg(F.sqrt(F.sum(F.pow(F.col("value") - F.col("a"), 2))).alias("e"))
                 .collect())
        for r in resid:
            rank = max([kk for (c, kk) in curve if c == r.core], default=0)
            assert math.isclose(r.e, curve[(r.core, min(k, rank))], rel_tol=1e-6, abs_tol=1e-9)
    x.unpersist()


def test_singular_values_descend_and_u_is_orthonormal(run):
    s = [r.sigma for r in run.s.where(F.col("core") == "AU").orderBy("component").collect()]
    assert s == sorted(s, reverse=True)
    dense = spectral.expand_u(run.u.where(F.col("component") <= 3), run.spine)
    gram = (dense.alias("a").join(dense.alias("b"), ["core", "day_idx"])
            .groupBy("core", F.col("a.component").alias("i"), F.col("b.component").alias("j"))
            .agg(F.sum(F.col("a.weight") * F.col("b.weight")).alias("g")).collect())
    for r in gram:
        assert abs(r.g - (1.0 if r.i == r.j else 0.0)) < 1e-9


REPORT_MODULES = (repositories, trips, crashes)


@pytest.mark.parametrize("mod", REPORT_MODULES, ids=lambda m: m.__name__.rsplit(".", 1)[1])
def test_report_plans_have_no_row_at_a_time_python(spark, mod):
    folder = data_dir("sf0.001")
    for name in dir(mod):
        fn = getattr(mod, name)
        if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != mod.__name__:
            continue
        plan = fn(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scans_read_only_needed_columns_and_push_filters(spark):
    from flowscope.plans import ledger as jobs
    folder = data_dir("sf0.001")
    plan = jobs.distinct_transactions(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<transaction_hash:string>" in plan
    run = LedgerRun(spark, folder)
    edges_plan = run.peer._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(transfer_type), IsNotNull(value), IsNotNull(tid)" in edges_plan


def test_ledger_plans_have_no_row_at_a_time_python(run):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    for df in (run.edges, run.daily, run.cells_idx, run.coefs, run.aligned):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    decomposition = plan(spectral.snapshot_decomposition(run.cells_idx, run.num_days))
    assert "FlatMapGroupsInPandas" in decomposition and "BatchEvalPython" not in decomposition
