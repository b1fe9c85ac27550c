"""The corpus jobs over a folder of small made-up tables, compared column by column with plain Python."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken

import corpus_pipeline
from flowscope.llm import queries
from flowscope.llm.bpe import SPLIT, TreeEncoder, read_ranks


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents in two invented languages with copies, shared passages and odd texts; some carry a label."""
    draw, folder = random.Random(21), str(tmp_path_factory.mktemp("tables"))
    tongues = {"aa": "lorem ipsum dolor sit amet elit sed".split(), "bb": "zug wurst über straße grün käse".split()}

    def text(lang, n):
        return " ".join(draw.choice(tongues[lang]) + draw.choice(["", "", ".", "s"]) for _ in range(n))

    passage, rows = text("aa", 70), []
    for i in range(400):
        lang = draw.choice(["aa", "bb"])
        body = text(lang, draw.randint(5, 90)) if i % 4 else "$$ 404 !! " * draw.randint(2, 20)
        rows.append((i, body + (" " + passage if i % 9 == 0 else ""), lang, draw.choice(["s1", "s2", None]), i % 4 != 0))
    rows += [(500 + i, rows[i][1].replace(" ", "  "), rows[i][2], "s1", None) for i in range(0, 60, 2)]
    rows += [(600, None, None, "s1", None), (601, "", "aa", None, None), (602, " \n", None, "s2", None),
             (603, "语言。" * 400, None, "s2", None)]
    docs = spark.createDataFrame([(*r[:4], len(r[1] or "")) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[4]), 0) for r in rows if r[4] is not None],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, {r[0]: r for r in rows}


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_tokens(spark, tables):
    folder, rows = tables
    table = {token: rank for token, rank in TreeEncoder(read_ranks(spark)).library._mergeable_ranks.items()}
    library = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
    for r in queries.tokenized_documents(spark, folder).collect():
        text = rows[r.doc_id][1] or ""
        ids = library.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(text))


def test_equal_texts(spark, tables):
    folder, rows = tables
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", r[1] or "") for i, r in rows.items()}
    groups = defaultdict(list)
    for i, text in plain.items():
        groups[text].append(i)
    got = queries.exact_duplicate_groups(spark, folder).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == {
        (i, min(groups[t]), len(groups[t]), i == min(groups[t]), sha(t)) for i, t in plain.items()}


def test_passages(spark, tables):
    folder, rows = tables
    split, first = {i: words(r[1]) for i, r in rows.items()}, {}
    for i in sorted(split):
        for at in range(len(split[i]) - 49):
            first.setdefault(tuple(split[i][at:at + 50]), i)
    removed = 0
    for r in queries.documents_without_repeats(spark, folder).collect():
        own, gone = split[r.doc_id], set()
        for at in range(len(own) - 49):
            if first[tuple(own[at:at + 50])] < r.doc_id:
                gone.update(range(at, at + 50))
        removed += len(gone)
        kept = " ".join(w for at, w in enumerate(own) if at not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (len(own), len(gone), sha(kept))
    assert removed


def test_scores_and_languages(spark, tables):
    folder, rows = tables
    scored = queries.scored_documents(spark, folder).collect()
    assert {r.doc_id for r in scored} == set(rows) and all(r.held_out == held_out(r.doc_id) for r in scored)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored)
    unseen = [r for r in scored if r.held_out and rows[r.doc_id][4] is not None]
    assert sum(r.predicted == rows[r.doc_id][4] for r in unseen) > 0.9 * len(unseen)
    spoken = queries.document_languages(spark, folder).collect()
    assert {r.doc_id for r in spoken} == set(rows) and all(r.held_out == held_out(r.doc_id) for r in spoken)
    assert all(r.lang_pred == "und" for r in spoken if r.doc_id in (600, 601, 602))
    prose = [r for r in spoken if r.held_out and rows[r.doc_id][4]]
    assert sum(r.lang_pred == rows[r.doc_id][2] for r in prose) > 0.95 * len(prose)


def test_mix_and_shards(spark, tables):
    folder, rows = tables
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows.values():
        sizes[r[3]] += len(words(r[1]))
    for r in queries.mixed_documents(spark, folder).collect():
        source = rows[r.doc_id][3]
        assert r.size == len(words(rows[r.doc_id][1])) and r.source_size == sizes[source] and r.taken <= 3 * r.size
        taken[source] += r.taken
        target[source] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in sizes)
    slots = defaultdict(list)
    for r in queries.sharded_documents(spark, folder).collect():
        data = (rows[r.doc_id][1] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pipeline_run(spark, tables):
    folder, rows = tables
    got = corpus_pipeline.run(spark, folder).collect()
    assert got and all(r.text == (rows[r.doc_id][1] or "") and r.n_tokens == len(r.ids) for r in got)


def test_stages_keep_columns_that_have_the_names_of_helpers(spark, tables):
    from pyspark.sql import functions as F
    folder, rows = tables
    names = ["found", "bit", "row", "key", "others", "digest", "shard", "_found", "_other", "_digest", "copy"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        assert all(r[n] == f"{n}{r.doc_id}" for r in result.collect() for n in names)


def test_mix_gives_rows_without_identifier_their_own_copies(spark):
    from flowscope.llm.mixing import mix, plan_mix
    draw = random.Random(8)
    rows = [(None, f"{i} " + "w " * draw.randint(1, 40), None, draw.choice("ab")) for i in range(300)]
    rows += [(5, "same text", None, "a")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    planned = Counter()
    for r in plan_mix(docs, 4).collect():
        planned[r.source] += r.size * len(r.shards)
    mixed = Counter()
    for r in mix(docs, 4).collect():
        mixed[r.source] += len(r.text.split())
    assert mixed == planned


def test_long_runs_get_the_tokens_of_the_library(spark):
    encoder = TreeEncoder(read_ranks(spark))
    for text in ("ab\U00016EA7c" * 16000, "x" * 70000, "a " + " " * 60000 + "b", "\n" * 60001, "語" * 60000):
        assert encoder.encode(text).tolist() == encoder.library.encode_ordinary(text)
    # The library itself fails on white space of this length.
    text = "a" + " " * 1_500_000 + "b"
    assert encoder.decode(encoder.encode(text)) == text.encode()


def test_large_groups_are_cut_and_combined(spark):
    from flowscope.llm.exact_dedup import exact_duplicates
    rows = [(i, ["hot  copy", "hot copy", "other"][i % 3]) for i in range(900)] + [(1000, "alone"), (None, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for part_bytes in (64_000_000, 2000):
        got = exact_duplicates(docs, part_bytes).collect()
        assert Counter((r.keep_id, r.group_size) for r in got) == {(0, 600): 600, (2, 301): 301, (1000, 1): 1}
        assert sorted(r.doc_id for r in got if r.kept) == [0, 2, 1000]
