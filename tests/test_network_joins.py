"""The network jobs join on the executors, without sending tables through the driver."""

import datetime as dt

import pytest

from flowscope.operators.cores import core_numbers
from flowscope.operators.cycles import money_cycles
from flowscope.operators.importance import account_importance
from flowscope.sources.stage import Workspace


class Watched(Workspace):
    """Keeps the plan of every table that it writes."""

    def __init__(self, spark):
        super().__init__(spark)
        self.plans = []

    def stage(self, df, name, partition_by=None):
        self.plans.append(plan_of(df))
        return super().stage(df, name, partition_by)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [money_cycles, core_numbers, account_importance])
def test_network_joins_do_not_broadcast(spark, job):
    start = dt.datetime(2021, 5, 1)
    ring = [(a, b, start + dt.timedelta(hours=i)) for i, (a, b) in enumerate(["ab", "bc", "ca", "ad", "db"])]
    edges = spark.createDataFrame(ring, "from_account string, to_account string, ts timestamp_ntz")
    workspace = Watched(spark)
    found = job(edges, workspace)
    assert found.count() > 0
    plans = [*workspace.plans, plan_of(found)]
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)
