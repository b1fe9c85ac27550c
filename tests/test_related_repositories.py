"""Related repositories against a comparison of all pairs."""
import random
from collections import defaultdict

import pytest
from compare import compare, data_dir, duck_frame, spark_frame

from flowscope.operators import related
from flowscope.operators.related import related_repositories
from flowscope.plans import repositories, repositories_sql
from flowscope.sources.stage import Workspace


def all_pairs(rows, k):
    people = defaultdict(set)
    for repository, login, count in rows:
        if repository is not None and login is not None and count >= 1:
            people[repository].add(login)
    want = set()
    for a in people:
        near = sorted((-len(people[a] & people[b]) / len(people[a] | people[b]), -len(people[a] & people[b]), b)
                      for b in people if a != b and people[a] & people[b])
        want |= {(a, i + 1, b, -shared, -share) for i, (share, shared, b) in enumerate(near[:k])}
    return want


@pytest.mark.parametrize("busy", [3, 1000])
def test_busy_logins_change_the_plan_only(spark, busy):
    # Made-up contributions: two bots nearly everywhere, some people in several places, repeats and nulls.
    draw = random.Random(busy)
    names = [f"r{i:02d}" for i in range(50)]
    rows = [(r, bot, 1) for r in names for bot in ("bot1", "bot2") if draw.random() < 0.8]
    rows += [(draw.choice(names), f"p{draw.randrange(40)}", draw.randrange(3)) for _ in range(120)]
    rows += rows[:5] + [(None, "bot1", 1), ("r00", None, 1), ("alone", "nobody else", 9)]
    table = spark.createDataFrame(rows, "repository string, login string, contributions int")
    got = [tuple(r) for r in related_repositories(table, Workspace(spark), 4, busy).collect()]
    assert len(got) == len(set(got)) and set(got) == all_pairs(rows, 4)


@pytest.mark.parametrize("wide", [0, 1, 3])
def test_wide_repositories_change_the_plan_only(spark, wide):
    # Made-up contributions: repositories of one to eight people, some of whom are nearly everywhere.
    draw = random.Random(wide)
    rows = [(f"r{i:02d}", f"p{int(40 * draw.random() ** 3)}", 1) for i in range(60) for _ in range(draw.randint(1, 8))]
    table = spark.createDataFrame(rows, "repository string, login string, contributions int")
    got = [tuple(r) for r in related_repositories(table, Workspace(spark), 4, 5, wide).collect()]
    assert len(got) == len(set(got)) and set(got) == all_pairs(rows, 4)


def test_no_busy_login_pairs_all_its_repositories(spark, monkeypatch):
    # Made-up contributions: 80 people, each with 20 repositories of their own and 2 shared with the next.
    rows = [(f"r{p}-{i}", f"p{p}", 1) for p in range(80) for i in range(22)]
    rows += [(f"r{p}-{i}", f"p{(p + 1) % 80}", 1) for p in range(80) for i in range(2)]
    table = spark.createDataFrame(rows, "repository string, login string, contributions int")
    made, pairs = [], related._direct_pairs
    monkeypatch.setattr(related, "_direct_pairs", lambda members: made.append(pairs(members)) or made[0])
    got = {tuple(r) for r in related_repositories(table, Workspace(spark), 4, 10).collect()}
    assert got == all_pairs(rows, 4)
    assert made[0].count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_against_sql(spark, scale):
    folder = data_dir(scale)
    assert compare(spark_frame(repositories.related_repositories(spark, folder)),
                   duck_frame(folder, repositories_sql.RELATED_REPOSITORIES)) == []
