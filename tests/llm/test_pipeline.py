"""The whole pipeline on a table set, stage by stage."""

import os

import corpus_pipeline
from flowscope.llm.common import read_documents


def test_stages_keep_the_columns_and_only_ever_drop_or_repeat(spark, tables_dir):
    folder = os.path.join(tables_dir, "sf0.001")
    docs = source = read_documents(spark, folder).cache()
    known = {r.doc_id: r.text for r in source.collect()}
    counts = [len(known)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == source.columns, name
        rows = docs.collect()
        assert all(known[r.doc_id] == r.text for r in rows)
        counts.append(len({r.doc_id for r in rows}))
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert sorted((r.doc_id, r.text) for r in last) == sorted((r.doc_id, r.text) for r in docs.collect())
    assert all(len(r.ids) == r.n_tokens for r in last)
