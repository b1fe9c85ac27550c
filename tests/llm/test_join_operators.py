"""Substring deduplication, similarity join and vector search against brute force on made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest

from flowscope.llm import similarity_join, vector_search
from flowscope.llm.components import connected_components
from flowscope.llm.similarity_join import keep_one_of_each, near_duplicates
from flowscope.llm.substring_dedup import remove_repeated_passages
from flowscope.llm.vector_search import top_products, whole_vectors

ODD = [(901, None), (902, ""), (903, " \n\t "), (904, "one"), (905, "ONE"), (906, "One two\x85three"), (907, "w " * 3000),
       (908, "w " * 2990), (908, "w " * 2990), (None, "one")]


@pytest.fixture(scope="module")
def texts():
    """Families of edited copies, passages that many texts share, and odd rows."""
    draw = random.Random(11)
    words = [f"w{i}" for i in range(400)] + ["the", "of", "and"] * 40
    passages = [[draw.choice(words) for _ in range(n)] for n in (49, 50, 51, 90)]
    bases = [[draw.choice(words) for _ in range(draw.randint(4, 160))] for _ in range(40)]
    rows = []
    for i in range(420):
        text = list(draw.choice(bases)) if i % 3 else [draw.choice(words) for _ in range(draw.randint(1, 200))]
        for _ in range(draw.randint(0, 6)):
            text[draw.randrange(len(text))] = f"e{draw.randrange(10**6)}"
        if i % 4 == 0:
            at = draw.randint(0, len(text))
            text[at:at] = draw.choice(passages)
        rows.append((i, draw.choice([" ", "\n", "  "]).join(text)))
    return rows + ODD


def test_repeated_passages(documents, texts):
    got = compare_passages(documents, texts)
    assert sum(r.n_removed for r in got) > 5000
    assert remove_repeated_passages(documents([])).count() == 0


def test_passages_of_texts_that_share_an_identifier(documents):
    passage, other = (" ".join(f"{c}{i}" for i in range(60)) for c in "pq")
    rows = [(1, passage), (2, other), (None, f"{other} a b {passage}"), (None, "short"), (None, None), (None, f"c {other} " * 2),
            (3, passage), (3, f"{other} d"), (3, "e " + " ".join(f"r{i}" for i in range(90))), (3, None)]
    got = compare_passages(documents, rows)
    assert sum(r.n_removed for r in got) == 60 * 6


def compare_passages(documents, texts):
    first, want = {}, Counter()
    split = [(i, (t or "").encode().split()) for i, t in texts]
    last = float("inf")
    for i, w in split:
        for s in range(len(w) - 49):
            run = tuple(w[s:s + 50])
            first[run] = min(first.get(run, last), last if i is None else i)
    for i, w in split:
        gone = set()
        for s in range(len(w) - 49):
            if first[tuple(w[s:s + 50])] < (last if i is None else i):
                gone.update(range(s, s + 50))
        want[i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    got = remove_repeated_passages(documents(texts)).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in got) == want
    return got


def groups_by_brute_force(rows):
    low = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text in rows:
        w = (text or "").translate(low).encode().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    near = [[j for j, b in enumerate(sets) if i != j and a and b and 100 * len(a & b) >= 80 * len(a | b)]
            for i, a in enumerate(sets)]
    group = list(range(len(rows)))
    while True:
        new = [min([group[i], *(group[j] for j in near[i])]) for i in range(len(rows))]
        if new == group:
            break
        group = new
    name = {g: min((rows[i][0] for i, x in enumerate(group) if x == g and rows[i][0] is not None), default=None) for g in group}
    return Counter((rows[i][0], len(sets[i]), name[group[i]], len(near[i])) for i in range(len(rows)))


@pytest.mark.parametrize(("block", "meeting", "whole"), [(500, 2000, 800), (7, 3, 800), (500, 2000, 20)])
def test_near_duplicates(documents, texts, monkeypatch, block, meeting, whole):
    monkeypatch.setattr(similarity_join, "WHOLE", whole)
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    monkeypatch.setattr(similarity_join, "MEETING", meeting)
    got = near_duplicates(documents(texts)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in got) == groups_by_brute_force(texts)


def test_similar_texts_with_null_or_repeated_identifiers(documents):
    a, b, c = ([f"{x}{i}" for i in range(60)] for x in "abc")
    near = [" ".join([*t, "end"]) for t in (a, b, c)]
    rows = [(1, " ".join(a)), (None, near[0]), (2, " ".join(b)), (7, near[1]), (7, near[2]), (8, " ".join(c)), (None, "alone")]
    got = near_duplicates(documents(rows)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in got) == groups_by_brute_force(rows)
    kept = {(r.doc_id, r.text) for r in keep_one_of_each(documents(rows)).collect()}
    assert kept == {rows[i] for i in (0, 2, 4, 6)}


def test_one_large_group_of_near_copies(documents):
    draw = random.Random(4)
    base = [f"b{i}" for i in range(80)]
    rows = []
    for i in range(700):
        text = list(base)
        for _ in range(draw.randint(0, 3)):
            text[draw.randrange(80)] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(text)))
    got = near_duplicates(documents(rows)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in got) == groups_by_brute_force(rows)
    kept = keep_one_of_each(documents(rows))
    assert kept.columns == documents([]).columns
    assert kept.count() == len({r.component_id for r in got})
    assert near_duplicates(documents([])).count() == 0


def test_a_common_phrase_does_not_gather_unrelated_texts(documents, monkeypatch):
    # Long words put the phrase at the start of each set, as if it were rare.
    phrase = " ".join(f"acommonphrase{i}" for i in range(5))
    rows = [(i, f"{phrase} " + " ".join(f"u{i}x{j}" for j in range(40))) for i in range(60)]
    rows.append((60, f"{rows[7][1]} end"))
    gathered = {}

    class Spy(similarity_join.Workspace):
        def stage(self, df, name, partition_by=None):
            gathered[name] = super().stage(df, name, partition_by)
            return gathered[name]

    monkeypatch.setattr(similarity_join, "Workspace", Spy)
    monkeypatch.setattr(similarity_join, "_frequent_shingles", lambda texts, count: np.zeros(0, dtype=np.int64))
    monkeypatch.setattr(similarity_join, "MEETING", 10)
    got = near_duplicates(documents(rows)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in got) == groups_by_brute_force(rows)
    assert gathered["members"].count() == 2


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert Counter((r.node, r.component) for r in got) == Counter(
        [(i, 100) for i in range(100, 161)] + [(7, 7)] + [(i, 7) for i in range(200, 260)])


def test_highest_products(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(1500, 8)).round(3).tolist() + [[0.5] * 8] * 700
    rows = list(enumerate(vectors)) + [(5000, None), (5001, [None] * 8), (5002, [float("nan")] * 8), (5020, [float("inf")] * 8)]
    table = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = top_products(table, table.where("vec_id % 20 = 0")).collect()
    whole = np.floor(64 * np.array(vectors, dtype=np.float32).astype(float)).astype(int)
    scores, want = whole @ whole.T, set()
    for q in range(0, len(vectors), 20):
        best = [i for i in np.lexsort((np.arange(len(vectors)), -scores[q])) if i != q][:20]
        want |= {(q, rank + 1, int(i), int(scores[q, i])) for rank, i in enumerate(best)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    few = table.where("vec_id < 3")
    assert [(r.rank, r.query_id) for r in top_products(few, few.where("vec_id = 0")).collect()] == [(1, 0), (2, 0)]
    assert top_products(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("block", [150, 20_000])
def test_highest_products_of_odd_vectors(spark, monkeypatch, block):
    """Very large components, several lengths, repeated identifiers and products beyond a long, in one tree or several."""
    monkeypatch.setattr(vector_search, "BLOCK", block)
    draw = random.Random(8)
    rows = [(i, [draw.randint(-99, 99) for _ in range(draw.choice([3, 4, 4, 4]))]) for i in range(900)]
    rows += [(i, [draw.randint(-10**15, 10**15) for _ in range(4)]) for i in range(890, 925)]
    rows += [(i % 300, [draw.randint(-99, 99) for _ in range(4)]) for i in range(600, 800)]
    rows += [(940, [2**62] * 4), (941, [2**62] * 4), (960, [-(2**62)] * 4), (961, []), (980, []), (981, [7] * 9)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = top_products(table, table.where("vec_id % 20 = 0")).collect()
    best = {}
    for q, query in rows:
        for i, vector in rows if q % 20 == 0 else ():
            if i != q and len(vector) == len(query):
                product = min(max(sum(a * b for a, b in zip(query, vector)), 1 - 2**63), 2**63 - 1)
                best.setdefault(q, {})[i] = max(product, best.get(q, {}).get(i, -2**63))
    want = {(q, rank, i, score) for q, found in best.items()
            for rank, (i, score) in enumerate(sorted(found.items(), key=lambda f: (-f[1], f[0]))[:20], 1)}
    assert {tuple(r) for r in got} == want and len(got) == len(want)
