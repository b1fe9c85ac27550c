"""Removal of long word sequences that an earlier document already has."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.common import mark_likely, text_slices
from flowscope.llm.words import BASES, run_hashes, word_hashes, word_spans

WINDOW = 50
# Every difference modulo 31 occurs between two of these positions.  So if two documents share 50 words, there is an
# offset below 31 at which both have an anchor, and the 20 words from there lie within the shared ones.
PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)
ANCHOR = WINDOW - PERIOD + 1
WHOLE_TEXT = -1
LAST_ID = (1 << 63) - 1


def _first_per_group(keys: list[np.ndarray], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the smallest and the largest of ``docs`` among rows with equal ``keys``."""
    order = np.lexsort(keys)
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[order][1:] != key[order][:-1]
    at, group = np.flatnonzero(new), np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(new) - 1
    return np.minimum.reduceat(docs[order], at)[group], np.maximum.reduceat(docs[order], at)[group]


def _anchors(batches):
    """Anchor hashes of each document, and one hash of its whole text.

    Rows that meet an equal hash of another document within the slice are
    ``known`` to be shared.  Only one row per hash then has to meet those of
    other tasks, so a passage that most documents have never floods one task.
    """
    positions = np.isin(np.arange(PERIOD), COVER)
    for part in text_slices(batches):
        keys, docs, digests, spots = [], [], [], []
        for doc, digest, text in zip(*(part.column(c).to_pylist() for c in ("_doc", "_digest", "text"))):
            hashes = word_hashes(*word_spans((text or "").encode()))
            if len(hashes) < WINDOW:
                continue
            runs = run_hashes(hashes, ANCHOR)
            at = np.flatnonzero(np.resize(positions, len(runs)))
            keys += [runs[at], run_hashes(hashes, len(hashes), BASES[0])]
            spots += [at, [WHOLE_TEXT]]
            docs.append(np.full(len(at) + 1, doc))
            digests.append(np.full(len(at) + 1, digest))
        if not keys:
            continue
        key, doc, spot = np.concatenate(keys), np.concatenate(docs), np.concatenate(spots).astype(np.int32)
        least, most = _first_per_group([key], doc)
        known = np.where(spot == WHOLE_TEXT, least < doc, least < most)
        open_ = doc == least
        rows = np.concatenate([np.flatnonzero(open_), np.flatnonzero(known)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(np.arange(len(rows)) < open_.sum(), key[rows], doc[rows].astype(np.uint64)).view(np.int64)),
             pa.array(doc[rows]), pa.array(np.concatenate(digests)[rows]), pa.array(spot[rows]),
             pa.array(np.arange(len(rows)) >= open_.sum())],
            ["key", "_doc", "_digest", "spot", "known"])


def _windows(batches):
    """Hashes of the full windows around shared anchors, combined within the slice like anchors.

    A copy of a whole earlier text needs none: each of its windows is there.
    """
    for part in text_slices(batches):
        firsts, seconds, docs, digests, spots, copies = [], [], [], [], [], []
        for doc, digest, text, marks in zip(*(part.column(c).to_pylist() for c in ("_doc", "_digest", "text")),
                                            part.column("spots")):
            marks = marks.values.to_numpy()
            if marks.min() == WHOLE_TEXT:
                copies.append((doc, digest))
                continue
            spans = word_spans(text.encode())
            hashes = word_hashes(*spans)
            near = np.zeros(len(hashes) + 1, dtype=np.int64)
            np.add.at(near, np.maximum(marks - PERIOD + 1, 0), 1)
            np.add.at(near, marks + 1, -1)
            at = np.flatnonzero(np.cumsum(near)[:len(hashes) - WINDOW + 1])
            firsts.append(run_hashes(hashes, WINDOW)[at])
            seconds.append(run_hashes(word_hashes(*spans, BASES[1]), WINDOW, BASES[0])[at])
            spots.append(at)
            docs.append(np.full(len(at), doc))
            digests.append(np.full(len(at), digest))
        none = np.zeros(0, dtype=np.int64)
        first, second = (np.concatenate([none.view(np.uint64), *x]) for x in (firsts, seconds))
        doc, spot = np.concatenate([none, *docs]), np.concatenate([none, *spots])
        known = _first_per_group([first, second], doc)[0] < doc if len(doc) else none.astype(bool)
        copy, copy_digest = np.array(copies, dtype=np.int64).reshape(-1, 2).T
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([np.where(known, doc.view(np.uint64), first).view(np.int64), copy])),
             pa.array(np.concatenate([np.where(known, 0, second).view(np.int64), copy])),
             pa.array(np.concatenate([doc, copy])),
             pa.array(np.concatenate([none, *digests, copy_digest])),
             pa.array(np.concatenate([spot, np.full(len(copy), WHOLE_TEXT)]).astype(np.int32)),
             pa.array(np.concatenate([known, np.ones(len(copy), dtype=bool)]))],
            ["key", "key2", "_doc", "_digest", "spot", "known"])


def _keep(batches):
    """Drop the words that the windows at ``spots`` cover."""
    for part in text_slices(batches):
        counts, removed, kept = [], [], []
        for text, spots in zip(part.column("text").to_pylist(), part.column("spots")):
            words = (text or "").encode().split()
            gone = np.zeros(len(words), dtype=bool)
            if spots.is_valid:
                at = spots.values.to_numpy()
                if at.min() == WHOLE_TEXT:
                    gone[:] = True
                else:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(change, at, 1)
                    np.add.at(change, at + WINDOW, -1)
                    gone = np.cumsum(change)[:-1] > 0
            counts.append(len(words))
            removed.append(int(gone.sum()))
            kept.append(b" ".join(words[i] for i in np.flatnonzero(~gone)) if removed[-1] else b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word that lies in 50 consecutive words which a document with a smaller ``doc_id`` also has.

    Words are hashed in runs of 20 at the positions of a difference cover,
    a fifth of all positions.  Documents that share 50 words share such an
    anchor.  Around shared anchors the match is then extended to full windows,
    compared by 128-bit hashes.  Windows are judged on the input, not on what
    is left.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept`` (the other words, joined by one space).  ``doc_id`` is an integer
    and says which document is earlier: rows that repeat it do not remove each
    other's words, whether or not their texts differ.  A null ``doc_id`` comes
    after all others.  Null and empty texts have no words.  Other columns are
    not used.
    """
    # The identifier for joins is never null, so both joins can read one shuffle of the texts.  Texts that may share it
    # are told apart by a digest; elsewhere that is zero, which takes no room in the many rows of anchors.
    ids = docs.select("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)).alias("_doc"), "text")
    repeats = ids.groupBy("_doc").count().where("count > 1")
    texts = mark_likely(ids, F.col("_doc"), repeats, F.col("_doc"), "_repeats").select(
        "doc_id", "_doc", F.when(F.col("_repeats"), F.xxhash64("text")).otherwise(F.lit(0)).alias("_digest"), "text")
    anchors = texts.select("_doc", "_digest", "text").mapInArrow(
        _anchors, "key long, _doc long, _digest long, spot int, known boolean")
    same = Window.partitionBy("key")
    shared = anchors.withColumns({"_least": F.min("_doc").over(same), "_most": F.max("_doc").over(same)}).where(
        F.col("known") | F.when(F.col("spot") == WHOLE_TEXT, F.col("_least") < F.col("_doc"))
        .otherwise(F.col("_least") < F.col("_most")))

    def by_document(found: DataFrame) -> DataFrame:
        return found.groupBy(F.col("_doc").alias("_found"), F.col("_digest").alias("_found_digest")).agg(
            F.collect_list("spot").alias("spots"))

    same_text = (F.col("_doc") == F.col("_found")) & (F.col("_digest") == F.col("_found_digest"))
    windows = (texts.join(by_document(shared), same_text)
               .select("_doc", "_digest", "text", "spots", "doc_id")  # the same columns as below, for the same shuffle
               .mapInArrow(_windows, "key long, key2 long, _doc long, _digest long, spot int, known boolean"))
    earlier = F.min("_doc").over(Window.partitionBy("key", "key2"))
    repeated = windows.withColumn("_least", earlier).where(F.col("known") | (F.col("_least") < F.col("_doc")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(by_document(repeated), same_text, "left")
            .select("doc_id", "text", "spots")
            .mapInArrow(_keep, f"doc_id {kind}, n_words long, n_removed long, kept string"))
