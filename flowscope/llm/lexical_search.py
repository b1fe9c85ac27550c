"""Ranked full-text search: the best documents for each of a set of queries, by exact integer scores."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.common import text_slices
from flowscope.sources.stage import Workspace

# ASCII letters and digits, and every byte of other characters.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BREAK = re.compile(rb"[^0-9A-Za-z\x80-\xff]")
LAST_ID = (1 << 63) - 1
# Low bits of a packed impact hold the document's place in its block.
PLACE = 16


def terms(text: str | None, piece: int = 1 << 20) -> Iterator[list[bytes]]:
    """Lists of the terms of ``text`` in lower case; long texts come in pieces that end between terms."""
    data, start = (text or "").encode(), 0
    while start < len(data):
        cut = BREAK.search(data, start + piece)
        end = cut.end() if cut else len(data)
        yield TERM.findall(data[start:end].lower())
        start = end


def _counts(vocabulary: dict[bytes, int]):
    """For each document, the number of its terms, and which of ``vocabulary`` it has, how often."""
    def count(batches):
        for part in text_slices(batches):
            lengths, found, times = [], [], []
            for text in part.column("text").to_pylist():
                length, known = 0, Counter()
                for piece in terms(text):
                    length += len(piece)
                    known.update(filter(None, map(vocabulary.get, piece)))
                lengths.append(length)
                found.append(list(known))
                times.append(list(known.values()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                 pa.array(times, pa.list_(pa.int64()))], ["doc_id", "length", "terms", "times"])
    return count


class ImpactIndex:
    """Posting lists of one block of documents, each with a sparse table for range maxima.

    Documents are known by their place in the block.  All posting lists lie end
    to end, so one array per power of two holds the tables of all of them; a
    question never crosses the end of a list.
    """

    def __init__(self, term: np.ndarray, place: np.ndarray, impact: np.ndarray, size: int):
        order = np.lexsort((place, term))
        self.size = size
        self.spots = term[order] * size + place[order]
        self.impacts = impact[order]
        self.tables = [self.impacts << PLACE | place[order]]
        longest = int(np.bincount(term).max(initial=0))
        while 2 << len(self.tables) - 1 <= longest:
            below, half = self.tables[-1], 1 << len(self.tables) - 1
            self.tables.append(np.maximum(below[:-half], below[half:]) if len(below) > half else below[:0])
        self.flat = np.concatenate(self.tables)
        self.first = np.cumsum([0, *map(len, self.tables)])

    def bounds(self, query: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each range of places, the sum of the terms' largest impacts, and where the largest of all is."""
        start = np.searchsorted(self.spots, query[:, None] * self.size + low)
        end = np.searchsorted(self.spots, query[:, None] * self.size + high)
        width = end - start
        level = np.maximum(np.frexp(width)[1] - 1, 0)
        at = self.first[level] + start
        other = self.first[level] + end - (1 << level)
        some = width > 0
        best = np.where(some, np.maximum(self.flat[np.where(some, at, 0)], self.flat[np.where(some, other, 0)]), 0)
        return (best >> PLACE).sum(axis=0), best.max(axis=0, initial=0) & (1 << PLACE) - 1

    def scores(self, query: np.ndarray, places: np.ndarray) -> np.ndarray:
        wanted = query[:, None] * self.size + places
        at = np.minimum(np.searchsorted(self.spots, wanted), len(self.spots) - 1)
        return np.where(self.spots[at] == wanted, self.impacts[at], 0).sum(axis=0)

    def search(self, query: np.ndarray, ids: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int,
               step: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Improve ``best`` (scores and ids, best first) by the documents of this block; ``ids`` ascend.

        Ranges with the highest bounds are opened first, ``step`` at a time.
        The document with the largest impact is scored and splits its range.
        Ranges that cannot reach the best ``k`` any more are dropped.
        """
        low, high = np.zeros(1, np.int64), np.full(1, self.size)
        bound, split = self.bounds(query, low, high)
        while True:
            open_ = bound > 0
            if len(best[0]) == k:
                open_ &= (bound > best[0][-1]) | ((bound == best[0][-1]) & (ids[low] < best[1][-1]))
            low, high, bound, split = low[open_], high[open_], bound[open_], split[open_]
            if not len(low):
                return best
            first = np.argpartition(-bound, step)[:step] if len(bound) > step else np.arange(len(bound))
            places = split[first]
            score, doc = np.concatenate([best[0], self.scores(query, places)]), np.concatenate([best[1], ids[places]])
            order = np.lexsort((doc, -score))[:k]
            best = score[order], doc[order]
            lows, highs = np.concatenate([low[first], places + 1]), np.concatenate([places, high[first]])
            some = lows < highs
            lows, highs = lows[some], highs[some]
            bounds, splits = self.bounds(query, lows, highs)
            rest = np.ones(len(low), dtype=bool)
            rest[first] = False
            low, high = np.concatenate([low[rest], lows]), np.concatenate([high[rest], highs])
            bound, split = np.concatenate([bound[rest], bounds]), np.concatenate([split[rest], splits])


def _search(queries: list[np.ndarray], weights: np.ndarray, k: int, postings: int):
    """The best ``k`` documents of the task's rows for each query, block by block."""
    def search(batches):
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(queries)

        def improve(parts):
            table = pa.Table.from_batches(parts).combine_chunks()
            ids = table["doc_id"].fill_null(LAST_ID).to_numpy()
            order = np.argsort(ids, kind="stable")
            place = np.empty(len(ids), dtype=np.int64)
            place[order] = np.arange(len(ids))
            found = table["terms"].combine_chunks()
            sizes = np.diff(found.offsets.to_numpy())
            term = found.flatten().to_numpy().astype(np.int64)
            times = table["times"].combine_chunks().flatten().to_numpy()
            share = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(table["norm"].to_numpy(), sizes))
            index = ImpactIndex(term, np.repeat(place, sizes), weights[term] * share, len(ids))
            for number, query in enumerate(queries):
                best[number] = index.search(query, ids[order], best[number], k)

        held, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                held.append(part)
                size += len(part.column("terms").flatten())
                if size >= postings or len(held) == (1 << PLACE) // 1000:
                    improve(held)
                    held, size = [], 0
        if size:
            improve(held)
        for number, (scores, ids) in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), number, np.int32)), pa.array(ids, pa.int64(), mask=ids == LAST_ID),
                 pa.array(scores)], ["query", "doc_id", "score"])
    return search


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = 4_000_000,
                     postings: int = 500_000) -> DataFrame:
    """Find the ``k`` documents of ``docs`` that match the text of each of ``items`` best.

    Terms are runs of letters, digits and non-ASCII characters; only A to Z are
    lower-cased.  A term weighs ``floor(1000 * ln((2N + 2) / (2df + 1)))``,
    with N documents that have terms and df that have this one.  A document's
    length norm m is ``50 + 50 * its terms * N div all terms``, and a term that
    occurs tf times in it adds ``weight * (10**9 * tf div (1000 * tf + 20 * m))``.

    One pass over the texts keeps how often each document has the terms of the
    queries.  Tasks then search blocks of documents: every posting list has a
    sparse table for range maxima, and the sum of the maxima bounds the score
    of all documents in a range.  Queries go to the tasks in blocks of at most
    ``block_bytes`` of text (one longer text is a block), so their number is
    not limited.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` for scores
    above 0, equal ones by ascending ``doc_id``, null last.  Items without text
    or known terms have no rows; rows that repeat an ``item_id`` are answered
    separately.  Null and empty texts are never found.  Other columns are not
    used.
    """
    blocks, size = [[]], 0
    for row in items.select("item_id", "text").toLocalIterator():
        if blocks[-1] and size + len(row["text"] or "") > block_bytes:
            blocks.append([])
            size = 0
        blocks[-1].append(row)
        size += len(row["text"] or "")
    answers = [_answer(docs, block, items.schema["item_id"].dataType, k, postings) for block in blocks]
    return answers[0] if len(answers) == 1 else answers[0].unionAll(_union(answers[1:]))


def _union(tables: list[DataFrame]) -> DataFrame:
    """All rows of ``tables``, in a plan whose depth grows with the logarithm of their number."""
    half = len(tables) // 2
    return _union(tables[:half]).unionAll(_union(tables[half:])) if half else tables[0]


def _answer(docs: DataFrame, items: list, kind, k: int, postings: int) -> DataFrame:
    spark, workspace = docs.sparkSession, Workspace(docs.sparkSession)
    wanted = [set().union(*terms(row["text"])) for row in items]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*wanted)), 1)}  # 0 is no term
    counted = workspace.stage(docs.select("doc_id", "text").mapInArrow(
        _counts(vocabulary), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, length long, "
                             "terms array<int>, times array<long>"), "counts")
    some, total = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary) + 1, dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[row["term"]] = math.floor(1000 * math.log((2 * some + 2) / (2 * row["count"] + 1)))
    queries = [np.array(sorted(map(vocabulary.get, words)), dtype=np.int64) for words in wanted]
    norm = F.expr(f"50 + cast((cast(50 as decimal(38, 0)) * length * {some}) div {max(total, 1)} as bigint)")
    best = (counted.where(F.size("terms") > 0).select(F.col("doc_id").cast("long"), "terms", "times", norm.alias("norm"))
            .mapInArrow(_search(queries, weights, k, postings), "query int, doc_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    names = spark.createDataFrame([(number, row["item_id"]) for number, row in enumerate(items)],
                                  f"query int, item_id {kind.simpleString()}")
    # The names are no larger than one block of queries.
    return (best.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "query")
            .select("item_id", "rank", "doc_id", "score"))
