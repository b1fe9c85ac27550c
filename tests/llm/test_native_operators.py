"""Sharding, exact deduplication and mixing against plain Python on small made-up rows."""

import random
import re
import zlib
from collections import Counter, defaultdict

from flowscope.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from flowscope.llm.mixing import mix, plan_mix, source_targets
from flowscope.llm.sharding import assign_shards

ODD = [(1, None), (2, ""), (3, " \t\n"), (4, " "), (5, "a b"), (6, "a b"), (7, "a  \r\nb"), (7, "a  \r\nb"),
       (8, "ü" * 5000), (9, "word " * 20000), (None, "a b"), (10, "A b")]


def test_shards_are_contiguous_balanced_and_gapless(documents):
    draw = random.Random(3)
    rows = [(i, "x" * draw.randint(0, 400)) for i in range(3000)] + [(i, "copy " * 20) for i in range(3000, 4500)] + ODD
    got = assign_shards(documents(rows), 24).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    texts = defaultdict(list)
    for doc_id, text in rows:
        texts[doc_id].append((len((text or "").encode()) + 8, zlib.crc32((text or "").encode())))
    assert all((r.size, r.text_crc32) in texts[r.doc_id] for r in got)
    slots, sizes = defaultdict(list), Counter()
    for r in got:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    target = sum(sizes.values()) / 24
    longest = max(r.size for r in got)
    assert all(abs(sizes[k] - target) <= longest + 0.02 * target for k in range(24))


def test_empty_tables(documents):
    assert assign_shards(documents([])).count() == 0
    assert exact_duplicates(documents([])).count() == 0
    assert plan_mix(documents([])).count() == 0


def test_exact_duplicates_match_grouping_by_normalised_text(documents):
    rows = ODD + [(100 + i, f"text {i % 7}\n") for i in range(300)] + [(1000 + i, "hot copy") for i in range(500)]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = Counter((i, min((x for x in ids if x is not None), default=None), len(ids))
                   for ids in groups.values() for i in ids)
    got = exact_duplicates(documents(rows)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups) and all(r.doc_id == r.keep_id for r in got if r.kept)
    left = drop_exact_duplicates(documents(rows))
    assert left.columns == documents([]).columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(r.doc_id for r in got if r.kept)


def test_targets_stop_at_three_times_the_source(spark):
    sizes = {"a": 10, "b": 1000, "c": 5, "d": 400, None: 50}
    left, full, weights = sum(sizes.values()), {}, {s: i % 3 + 1 for i, s in enumerate(sizes)}
    while True:  # reshare the excess until no source is above its limit
        open_ = [s for s in sizes if s not in full]
        share = {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
        above = {s: 3 * sizes[s] for s in open_ if share[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
        left -= sum(above.values())
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: round(r.target, 6) for r in got} == {s: round(v, 6) for s, v in (full | share).items()}


def test_mix_reaches_its_targets_and_repeats(documents):
    draw = random.Random(5)
    rows = [(i, "w " * draw.randint(0, 60), None, draw.choice(["a", "a", "a", "b", "c", None])) for i in range(4000)]
    rows += [(i + 5000, t) for i, t in enumerate([None, "", " \n"])]
    docs = documents(rows)
    got = plan_mix(docs, 8).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    taken, target, shards = Counter(), {}, Counter()
    for r in got:
        assert r.size == len((rows[r.doc_id][1] if r.doc_id < 4000 else "").split()) and len(r.shards) <= 3
        taken[r.source] += r.size * len(r.shards)
        target[r.source] = r.target
        shards.update({s: r.size for s in r.shards})
    assert all(abs(taken[s] - t) <= 60 for s, t in target.items())
    assert set(shards) == set(range(8))
    assert sorted(map(str, got)) == sorted(map(str, plan_mix(docs, 8).collect()))
    mixed = mix(docs, 8)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: len(r.shards) for r in got if r.shards})
