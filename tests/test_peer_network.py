"""Importance, cycles and prices of transfers against SQL and plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from compare import compare, data_dir, duck_frame, spark_frame
from flowscope.operators.cycles import money_cycles
from flowscope.operators.importance import account_importance
from flowscope.plans import ledger as jobs
from flowscope.plans import ledger_sql
from flowscope.sources.stage import Workspace


@pytest.mark.parametrize("name", ["transfer_prices", "money_cycles"])
def test_matches_its_sql(spark, name):
    folder = data_dir("sf0.01")
    got = spark_frame(getattr(jobs, name)(spark, folder))
    assert compare(got, duck_frame(folder, getattr(ledger_sql, name.upper()))) == []


def test_importance_matches_a_dense_solution(spark):
    """Made-up network with a hub, a closed group, accounts that only send or receive, and self-transfers."""
    draw = random.Random(1)
    edges = [(f"a{draw.randint(0, 60)}", f"a{draw.randint(30, 90)}") for _ in range(300)]
    edges += [(f"a{i}", "hub") for i in range(60)] + [("hub", "a1"), ("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("a5", "c1"),
                                                      ("a7", "a7"), (None, "a3"), ("only", "sink")]
    got = account_importance(spark.createDataFrame(edges, "from_account string, to_account string"), Workspace(spark))
    got = {r.account: r for r in got.collect()}
    edges = [e for e in edges if e[0]]
    names = sorted({a for e in edges for a in e})
    place, sent, received = {a: i for i, a in enumerate(names)}, Counter(e[0] for e in edges), Counter(e[1] for e in edges)
    matrix = np.zeros((len(names), len(names)))
    for a, b in edges:
        matrix[place[b], place[a]] += 1 / sent[a]
    matrix[:, [i for i, a in enumerate(names) if not sent[a]]] = 1 / len(names)
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * matrix, np.full(len(names), 0.15 / len(names)))
    assert set(got) == set(names)
    for name, score in zip(names, exact):
        assert abs(got[name].score / score - 1) < 1e-6
        assert (got[name].sent, got[name].received) == (sent[name], received[name])


def test_importance_of_an_empty_network(spark):
    edges = spark.createDataFrame([], "from_account string, to_account string")
    assert account_importance(edges, Workspace(spark)).count() == 0


def test_cycles_match_trying_all_triples(spark):
    """Made-up payments around a hub, with equal times, long gaps and cycles across the borders of days."""
    draw, start = random.Random(3), dt.datetime(2021, 5, 1)
    rows = [(draw.choice("abcdefgh"), draw.choice("aabcdefgh"), start + dt.timedelta(hours=draw.randint(0, 400)))
            for _ in range(220)] + [("a", "b", None), (None, "b", start)]
    got = money_cycles(spark.createDataFrame(rows, "from_account string, to_account string, ts timestamp_ntz"),
                       Workspace(spark), 12).collect()
    edges = [r for r in rows if r[0] and r[2] and r[0] != r[1]]
    starting, want = defaultdict(list), defaultdict(list)
    for edge in edges:
        starting[edge[0]].append(edge)
    for a, b, t1 in edges:
        fastest = {}
        for _, c, t2 in starting[b]:
            for _, back, t3 in starting[c]:
                if back == a and c != a and t1 <= t2 <= t3 <= t1 + dt.timedelta(hours=12):
                    fastest[c] = min(fastest.get(c, t3), t3)
        for c, t3 in fastest.items():
            want[a, b, c].append((t1, int((t3 - t1).total_seconds())))
    assert want and {tuple(r) for r in got} == {
        (*key, len(found), min(t for t, _ in found), min(s for _, s in found)) for key, found in want.items()}
