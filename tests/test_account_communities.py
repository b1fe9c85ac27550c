"""Groups of accounts, with edges made up for the test."""
import random
from collections import Counter, defaultdict

import pytest

from flowscope.operators.communities import account_communities, modularity
from flowscope.sources.stage import Workspace


def groups(spark, edges):
    table = spark.createDataFrame(edges, "from_account string, to_account string")
    found = account_communities(table, Workspace(spark))
    return table, found, {r["account"]: (r["community"], r["num_members"]) for r in found.collect()}


def by_hand(edges, labels):
    """Modularity as its formula states it."""
    m, inside, ends = len(edges), Counter(), Counter()
    for a, b in edges:
        ends.update([labels[a], labels[b]])
        inside[labels[a]] += labels[a] == labels[b]
    return sum(inside[g] / m - (ends[g] / (2 * m)) ** 2 for g in ends)


def test_planted_groups_are_found_in_any_row_order(spark):
    draw = random.Random(3)
    members = {f"{g}{i:02d}": g for g in "abcd" for i in range(12)}
    edges = [(x, y) for x in members for y in members
             if x != y and draw.random() < (0.5 if members[x] == members[y] else 0.02)]
    odd = [("a00", "a00"), (None, "a01"), ("z", "z"), ("a01", None)]
    table, found, got = groups(spark, edges + odd)
    assert got == {account: (f"{g}00", 12) for account, g in members.items()}
    row = modularity(table, found).first()
    assert row["modularity"] == pytest.approx(by_hand(edges, members)) and (row["num_groups"], row["num_edges"]) == (4, len(edges))
    draw.shuffle(edges)
    assert groups(spark, [(b, a) for a, b in edges])[2] == got


def test_groups_are_connected_and_hubs_do_not_swallow_them(spark):
    draw = random.Random(5)
    # A random network has no clear groups, and one account deals with everyone.
    edges = [("hub", f"n{i:02d}") for i in range(60)] + [
        (f"n{draw.randrange(60):02d}", f"n{draw.randrange(60):02d}") for _ in range(90)]
    edges = [e for e in edges if e[0] != e[1]] + [("far1", "far2")] * 3
    _, _, got = groups(spark, edges)
    members, partners = defaultdict(set), defaultdict(set)
    for account, (community, _) in got.items():
        members[community].add(account)
    for a, b in edges:
        partners[a].add(b)
        partners[b].add(a)
    for community, inside in members.items():
        reached, todo = {community}, [community]
        while todo:
            new = (partners[todo.pop()] & inside) - reached
            reached |= new
            todo += new
        assert reached == inside and min(inside) == community and {got[a][1] for a in inside} == {len(inside)}
    assert members["far1"] == {"far1", "far2"}
    assert by_hand(edges, {a: c for a, (c, _) in got.items()}) > 0.25


def test_groups_that_swap_places_join_in_the_end(spark):
    # Among so many pairs, some are still picked to move at the same time when hardly any account moves.
    _, _, got = groups(spark, [(f"a{i:03d}", f"b{i:03d}") for i in range(600)])
    assert got == {f"{side}{i:03d}": (f"a{i:03d}", 2) for i in range(600) for side in "ab"}


def test_network_without_edges(spark):
    table, found, got = groups(spark, [("a", "a"), (None, "b")])
    assert got == {} and modularity(table, found).first().asDict() == {"modularity": None, "num_groups": 0, "num_edges": 0}
