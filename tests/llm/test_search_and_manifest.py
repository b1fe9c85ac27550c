"""Byte deduplication, lexical search and the manifest against plain Python on small made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from flowscope.llm import lexical_search, merkle_manifest, suffix_dedup
from flowscope.llm.lexical_search import search_documents
from flowscope.llm.merkle_manifest import build_manifest, folded_root
from flowscope.llm.suffix_dedup import remove_repeated_bytes, sort_suffixes


def expected_bytes(rows):
    """Bytes of every text outside 50-byte strings that also start in a smaller document."""
    least, last = {}, 1 << 63
    for doc, text in rows:
        data, doc = (text or "").encode(), last if doc is None else doc
        for i in range(len(data) - 49):
            least[data[i:i + 50]] = min(doc, least.get(data[i:i + 50], last))
    for doc, text in rows:
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - 49):
            if least[data[i:i + 50]] < (last if doc is None else doc):
                gone.update(range(i, i + 50))
        spans = sum(i - 1 not in gone for i in gone)
        yield doc, len(data), len(gone), spans, bytes(b for i, b in enumerate(data) if i not in gone)


def odd_texts():
    """Invented texts: copies, shared passages at odd places, repeated letters, one very long word, nulls."""
    draw = random.Random(11)

    def words(n):
        return " ".join(draw.choice(["alpha", "beta", "gamma", "delta", "ß", "语言", "x"]) + str(draw.randint(0, 99))
                        for _ in range(n))

    passage, long = words(30), words(3000)
    rows = [(i, words(draw.randint(0, 60)) + passage[draw.randint(0, 40):draw.randint(60, 200)] + words(3))
            for i in range(80)]
    rows += [(100 + i, long[:5000] + str(i) + long[5000:]) for i in range(6)]
    rows += [(200, "a" * 500), (201, "b" + "a" * 120 + "c"), (202, "a" * 49), (203, "a" * 50), (204, "z" * 40000),
             (205, None), (206, ""), (207, "语" * 60), (208, "语" * 60), (300, passage), (300, passage + "!"),
             (300, passage), (None, passage), (None, "new " + words(20)), (None, None)]
    draw.shuffle(rows)
    return rows


def test_repeated_bytes_are_removed_exactly(documents):
    rows = odd_texts()
    want = Counter(expected_bytes(rows))
    # Small buckets make one token span several of them.
    for size in (8_000_000, 300):
        got = remove_repeated_bytes(documents(rows), bucket_bytes=size).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == want
    assert remove_repeated_bytes(documents([])).count() == 0


def test_buckets_carry_a_token_over_their_boundary():
    """One token in many batches: each later copy is found, and each content is kept once."""
    import pyarrow as pa
    draw = random.Random(2)
    texts = [bytes(draw.choice(b"ab") for _ in range(60)) for _ in range(5)]
    rows = [(7, doc, 0, 10, draw.choice(texts)) for doc in range(400)]
    names = ["token", "_doc", "_digest", "start", "bytes"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    batches = [pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[i:i + 20]), kinds)], names)
               for i in range(0, 400, 20)]
    found = [d for b in suffix_dedup._compare(1000)(iter(batches)) for d in b.column("_doc").to_pylist()]
    seen, want = set(), []
    for _, doc, _, _, text in rows:
        if text in seen:
            want.append(doc)
        seen.add(text)
    assert sorted(found) == want


def test_suffixes_are_sorted_by_their_bytes():
    draw = random.Random(4)
    data = np.frombuffer(bytes(draw.choice(b"\x00a\xff") for _ in range(3000)) + b"\x00a" * 300, dtype=np.uint8)
    starts = np.arange(len(data) - 49)
    order, new = sort_suffixes(data, starts)
    found = [data[i:i + 50].tobytes() for i in starts[order]]
    assert found == sorted(found)
    assert new.tolist() == [i == 0 or a != found[i - 1] for i, a in enumerate(found)]


def expected_matches(rows, items, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return term.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    docs = [(doc, Counter(terms(text))) for doc, text in rows]
    some, total = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    holding = Counter(t for _, c in docs for t in c)
    for item, text in items:
        scores = []
        for doc, counts in docs:
            norm = 50 + 50 * sum(counts.values()) * some // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * some + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 20 * norm)) for t in set(terms(text)) if t in counts)
            if score > 0:
                scores.append((-score, doc is None, doc))
        for rank, (score, _, doc) in enumerate(sorted(scores)[:k], 1):
            yield item, rank, doc, -score


def test_search_matches_scoring_every_document(spark, documents, monkeypatch):
    draw = random.Random(7)
    vocabulary = ["the", "The", "of", "Ärger", "ärger", "语言", "a1", "b-c", "d_e", "x\x00y", *map(str, range(80))]

    def text(n):
        return " ".join(draw.choice(vocabulary[:draw.randint(1, len(vocabulary))]) for _ in range(n))

    rows = [(i, text(draw.randint(1, 40))) for i in range(900)] + [(1000 + i, "the copy of 5") for i in range(80)]
    rows += [(2000, None), (2001, ""), (2002, "- _ !"), (None, "语言 the"), (2003, "long " * 30000 + "of")]
    draw.shuffle(rows)
    items = [(i, text(draw.randint(1, 12))) for i in range(12)] + [(5, "the 5"), (None, "of"), (20, None), (21, "unseen")]
    table = spark.createDataFrame(items, "item_id long, text string")
    want = Counter(expected_matches(rows, items, 50))
    # Small blocks of documents and of queries give the same answers.
    for arguments in ({}, {"postings": 600, "block_bytes": 60}):
        got = search_documents(documents(rows), table, **arguments)
        assert Counter((r.item_id, r["rank"], r.doc_id, r.score) for r in got.collect()) == want
    assert search_documents(documents([]), table).count() == 0
    assert search_documents(documents(rows), table.limit(0)).count() == 0


def test_long_texts_are_cut_between_terms():
    text = "alpha BETA, gamma語 " * 50
    assert [t for piece in lexical_search.terms(text, 7) for t in piece] == next(lexical_search.terms(text))


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_manifest_matches_hashing_level_by_level(documents):
    draw = random.Random(9)
    rows = [(i, f"text {i}\n", draw.choice([None, "de"]), draw.choice(["hot", "hot", "hot", "b", None, "é"]))
            for i in range(900)]
    rows += [(1000, None, None, "single"), (1001, "", "x", "pair"), (1001, "", "x", "pair"), (None, "t", None, "pair")]
    copy = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"))).otherwise(F.col("text"))
    docs = documents(rows).withColumn("n_chars", F.length("text"))
    manifest = build_manifest(docs, copy)
    got = manifest.withColumn("folded", folded_root(F.col("received_leaf"), F.col("path"))).collect()

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    def top(nodes):
        while len(nodes) > 1:
            nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        return nodes[0]

    sources = defaultdict(list)
    for doc, text, lang, source in rows:
        leaf = digest(*map(field, (doc, source, lang, None if text is None else len(text), text)))
        sources[source].append((doc is not None, doc or 0, leaf))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    subroots = {name: top([leaf for *_, leaf in sorted(sources[name])]) for name in names}
    root = top([subroots[name] for name in names])
    assert {r.root for r in got} == {root}
    assert Counter((r.leaf, r.subroot) for r in got) == Counter(
        (leaf, subroots[name]) for name in names for *_, leaf in sources[name])
    for r in got:
        at = r.leaf
        for step in r.path:
            at = digest(step.left, at, step.right)
        assert at == root
        assert (r.folded == root) == (r.leaf == r.received_leaf)
        assert (r.leaf != r.received_leaf) == (r.doc_id is not None and r.doc_id < 900 and r.doc_id % 2 == 0)
    assert build_manifest(documents([]).withColumn("n_chars", F.lit(1))).count() == 0


def test_manifest_of_one_document(documents):
    row = build_manifest(documents([(1, "a", None, "s")]).withColumn("n_chars", F.lit(1))).first()
    assert row.leaf == row.subroot == row.root and row.path == []


def test_blocks_of_any_depth_give_the_same_root(spark, tmp_path):
    from flowscope.sources.stage import Workspace
    nodes = spark.range(200).select(F.lit(0).alias("tree"), F.col("id").alias("place"),
                                    F.sha2(F.col("id").cast("string"), 256).alias("digest"), F.lit(200).alias("nodes"))
    found = [sorted((r.place, r.root, tuple(r.path)) for r in merkle_manifest.node_paths(
        nodes, Workspace(spark), "nodes", depth).collect()) for depth in (1, 2, 6)]
    assert found[0] == found[1] == found[2] and len(found[0]) == 200
