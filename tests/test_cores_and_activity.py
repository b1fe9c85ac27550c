"""Core numbers and accounts active in a range of dates, against plain Python."""

import datetime as dt
import random
from collections import defaultdict

from compare import data_dir
from flowscope.operators.activity import (accounts_in_ranges, block_summaries, daily_summaries, exact_trailing_accounts,
                                          trailing_ranges)
from flowscope.operators.cores import core_numbers
from flowscope.plans import ledger as jobs
from flowscope.sources.stage import Workspace


def peel(edges):
    """Core numbers by taking away the account with the fewest partners left, again and again."""
    partners = defaultdict(set)
    for a, b in edges:
        if a is not None and b is not None:
            partners[a] |= {b} - {a}
            partners[b] |= {a} - {b}
    left, depth, cores = {a: set(p) for a, p in partners.items()}, 0, {}
    while left:
        account = min(left, key=lambda a: len(left[a]))
        depth = max(depth, len(left[account]))
        cores[account] = depth
        for other in left.pop(account):
            left[other].discard(account)
    return {a: (len(partners[a]), cores[a]) for a in partners}


def test_core_numbers_match_peeling(spark):
    """Made-up network: a dense group, a hub, a ring with a tail, single pairs, self-transfers and missing ends."""
    draw = random.Random(4)
    edges = [(f"d{draw.randint(0, 15)}", f"d{draw.randint(0, 15)}") for _ in range(90)]
    edges += [(f"s{draw.randint(0, 60)}", f"d{draw.randint(0, 60)}") for _ in range(150)]
    edges += [("hub", f"s{i}") for i in range(60)] + [(f"r{i}", f"r{(i + 1) % 6}") for i in range(6)]
    edges += [("r0", "t0"), ("t0", "t1"), ("t1", "t2"), ("t2", "t3"), ("one", "two"), ("two", "one"), ("self", "self"),
              (None, "d1"), ("d2", None)]
    got = core_numbers(spark.createDataFrame(edges, "from_account string, to_account string"), Workspace(spark)).collect()
    assert {r.account: (r.num_partners, r.core_number) for r in got} == peel(edges) and len(got) == len(peel(edges))


def test_core_numbers_of_an_empty_network(spark):
    assert core_numbers(spark.createDataFrame([], "from_account string, to_account string"), Workspace(spark)).count() == 0


def test_core_numbers_of_the_ledger(spark):
    folder = data_dir("sf0.01")
    edges = [tuple(r) for r in jobs.peer_edges(spark, folder).select("from_account", "to_account").collect()]
    got = {r.account: (r.num_partners, r.core_number) for r in jobs.dense_cores(spark, folder).collect()}
    assert got == peel(edges)


def test_accounts_of_any_range(spark):
    """Made-up activity with gaps, a day without accounts, and ranges that are long, empty, repeated or reversed."""
    draw, start = random.Random(6), dt.date(1969, 11, 20)
    rows = [(start + dt.timedelta(draw.choice([0, 1, 2, 3, 40, 41, 77, 300]) + draw.randint(0, 9)), f"a{draw.randint(0, 3000)}")
            for _ in range(9000)] + [(dt.date(1975, 1, 1), None)]
    active = spark.createDataFrame(rows, "date date, account string")
    ranges = [(a, a + dt.timedelta(draw.randint(0, 400))) for a in (start + dt.timedelta(draw.randint(-50, 350)) for _ in range(60))]
    ranges += [(dt.date(1, 1, 1), dt.date(9999, 12, 31)), (start, start), (start, start), (start, start - dt.timedelta(1)),
               (dt.date(1975, 1, 1), dt.date(1975, 1, 1)), (dt.date(1980, 1, 1), dt.date(1990, 1, 1))]
    blocks = block_summaries(daily_summaries(active))
    got = accounts_in_ranges(blocks, spark.createDataFrame(ranges, "first_date date, last_date date")).collect()
    assert sorted((r.first_date, r.last_date) for r in got) == sorted(set(ranges))
    for r in got:
        exact = len({a for d, a in rows if a and r.first_date <= d <= r.last_date})
        assert abs(r.accounts - exact) <= 0.05 * exact
    exact = {r.last_date: r.exact for r in exact_trailing_accounts(active).collect()}
    assert exact == {last: len({a for d, a in rows if a and last - dt.timedelta(30) < d <= last}) for last in {d for d, _ in rows}}
    assert trailing_ranges(active).where("datediff(last_date, first_date) != 29").count() == 0


def test_measured_error_and_saved_summaries(spark, tmp_path):
    rows = jobs.accounts_in_range_error(spark, data_dir("sf0.01")).collect()
    assert rows and max(r.error for r in rows) < 0.05
    saved = str(tmp_path / "summaries")
    first = jobs.accounts_in_range(spark, data_dir("sf0.01"), output=saved).count()
    # The second call has no ledger to read.
    assert jobs.accounts_in_range(spark, str(tmp_path), output=saved).count() == first == len(rows)
