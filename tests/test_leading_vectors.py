"""Right singular vectors of the leading components alone."""

from flowscope.plans.ledger import LedgerRun


def test_rank_k_results_need_k_right_vectors(spark):
    run = LedgerRun(spark, "unused")
    run.decomposition = spark.createDataFrame(
        [("LT", c, 4.0 / c, day, 0.5 * (-1) ** (c * day)) for c in (1, 2, 3) for day in range(4)],
        "core string, component int, sigma double, day_idx int, weight double")
    run.cells_idx = spark.createDataFrame([("LT", d, d % 2, 1.0 + d) for d in range(4)],
                                          "core string, day_idx int, col_idx long, value double")
    run.columns = spark.createDataFrame([(0, 0, 0, 1), (1, 1, 1, 0)], "col_idx long, col long, from_id long, to_id long")
    every, leading = run.v, run.leading_v(2)
    assert {r.component for r in leading.collect()} == {1, 2}
    assert sorted(leading.collect()) == sorted(every.where("component <= 2").collect())
