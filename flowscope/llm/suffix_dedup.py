"""Removal of long byte sequences that an earlier document already has, by sorting suffixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.common import text_slices, with_text_key
from flowscope.sources.stage import Workspace

WINDOW = 50
TOKEN = 16
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def suffix_runs(data: np.ndarray, ends: np.ndarray, block: int = 1 << 18) -> tuple[np.ndarray, ...]:
    """Group the suffixes of texts that lie end to end in ``data`` by their leading token.

    A token is 16 bytes.  The one that leads a suffix is the token of least
    hash among those in its first 50 bytes.  It depends on these bytes alone,
    so suffixes that agree in 50 bytes have the same one, and about 17
    neighbouring suffixes share theirs.  Such a run needs one row instead of 17.

    Returns, for each run, where it starts, its number of suffixes, the hash
    of the token and a hash of all its bytes.  Suffixes under 50 bytes are
    left out.
    """
    count = len(data) - WINDOW + 1
    if count <= 0:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64))
    short = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(short, np.maximum(ends - WINDOW + 1, np.concatenate([[0], ends[:-1]])), 1)
    np.add.at(short, ends, -1)
    whole = np.cumsum(short, dtype=np.int32)[:count] == 0
    powers = np.cumprod(np.full(min(block, count) + WINDOW, MIX[1], dtype=np.uint64))
    back = np.cumprod(np.full(len(powers), pow(MIX[1], -1, 1 << 64), dtype=np.uint64))
    found = []
    for at in range(0, count, block):
        hashes = data[at:at + block + WINDOW - 1].astype(np.uint64) + np.uint64(1)
        size = 1
        while size < TOKEN:
            hashes *= np.uint64(MIX[0])
            hashes ^= hashes >> np.uint64(29)
            hashes = hashes[:-size] + (hashes[size:] >> np.uint64(7)) * np.uint64(MIX[1])
            size *= 2
        hashes *= np.uint64(MIX[0])
        hashes ^= hashes >> np.uint64(32)
        leading, inside = _least(hashes, WINDOW - TOKEN + 1), whole[at:at + block]
        edges = np.flatnonzero((leading[1:] != leading[:-1]) | (inside[1:] != inside[:-1])) + 1
        starts, stops = np.concatenate([[0], edges]), np.concatenate([edges, [len(leading)]])
        kept = inside[starts]
        starts, stops = starts[kept], stops[kept]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes * powers[:len(hashes)])])
        content = (sums[stops + WINDOW - TOKEN] - sums[starts]) * back[starts]
        found.append((starts + at, stops - starts, leading[starts], content ^ content >> np.uint64(32)))
    return tuple(map(np.concatenate, zip(*found)))


def _end_to_end(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``values``, and where each begins in them and the last ends."""
    values = values.cast(pa.large_binary())
    edges = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset:][:len(values) + 1]
    return np.frombuffer(values.buffers()[2] or b"", dtype=np.uint8)[edges[0]:edges[-1]], edges - edges[0]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of suffixes of each text.

    Runs whose bytes a smaller document of the slice has too are ``known`` to
    be repeated and get a random token, so only one document per slice and
    content has to meet those of other tasks.
    """
    for part in text_slices(batches):
        data, edges = _end_to_end(part.column("text").fill_null(""))
        starts, counts, tokens, contents = suffix_runs(data, edges[1:])
        text = np.searchsorted(edges[1:], starts, side="right")
        docs, digests = (part.column(c).to_numpy()[text] for c in ("_doc", "_digest"))
        order = np.lexsort((docs, contents, tokens))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (tokens[order][1:] != tokens[order][:-1]) | (contents[order][1:] != contents[order][:-1])
        known = np.empty(len(order), dtype=bool)
        known[order] = docs[order] != docs[order][np.flatnonzero(new)][np.cumsum(new) - 1]
        spread = (docs.view(np.uint64) + starts.view(np.uint64)) * np.uint64(MIX[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(known, spread, tokens).view(np.int64)), pa.array((contents >> np.uint64(16)).view(np.int64)),
             pa.array(docs), pa.array(digests), pa.array((starts - edges[text]).astype(np.int32)), pa.array(counts.astype(np.int32)),
             pa.array(known)], ["token", "content", "_doc", "_digest", "start", "suffixes", "known"])


def _bytes_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut out the bytes of the runs of each text, for comparison."""
    for part in text_slices(batches):
        rows = []
        for doc, digest, text, runs in zip(*(part.column(c).to_pylist() for c in ("_doc", "_digest", "text", "runs"))):
            data = text.encode()
            rows += [(r["token"], doc, digest, r["start"], data[r["start"]:r["start"] + r["suffixes"] + WINDOW - 1])
                     for r in runs]
        columns = zip(*rows) if rows else [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         ["token", "_doc", "_digest", "start", "bytes"])


def sort_suffixes(data: np.ndarray, starts: np.ndarray, length: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``length`` bytes, which must exist.

    This is a multikey quicksort whose characters are 8 bytes each: suffixes
    are sorted by one character, and only those still tied go on to the next.
    Returns the order, and for each suffix in it whether it differs from the
    one before.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    characters = np.zeros(len(data), dtype=np.uint64)
    for place in range(8):
        characters = characters << np.uint64(8) | padded[place:place + len(data)]
    order, new = np.arange(len(starts)), np.zeros(len(starts) + 1, dtype=bool)
    new[:1] = new[-1:] = True
    tied = np.arange(len(starts))
    for depth in range(0, length, 8):
        character = characters[starts[order[tied]] + depth] >> np.uint64(8 * max(0, depth + 8 - length))
        group = np.cumsum(new[tied])
        ranks = np.lexsort((character, group))
        order[tied], character = order[tied][ranks], character[ranks]
        new[tied[1:]] |= character[1:] != character[:-1]
        tied = tied[~(new[tied] & new[tied + 1])]
    return order, new[:-1]


def _repeated(rows: pa.Table, done: int) -> tuple[pa.RecordBatch, np.ndarray]:
    """Ranges of bytes that a smaller document among ``rows`` also has, and the first row of each content.

    ``rows`` are sorted by token and document; the first ``done`` have been
    reported before.
    """
    docs, digests, begins = (rows[c].to_numpy() for c in ("_doc", "_digest", "start"))
    contents = rows["bytes"].combine_chunks()
    codes = contents.dictionary_encode().indices.to_numpy()
    _, first = np.unique(codes, return_index=True)
    data, edges = _end_to_end(contents)
    lengths = np.diff(edges)
    copies = np.flatnonzero(docs[first[codes]] < docs)
    # All suffixes of the different contents.
    sizes = lengths[first] - WINDOW + 1
    owner = np.repeat(first, sizes)
    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order, new = sort_suffixes(data, edges[owner] + inner)
    found = np.zeros(len(order), dtype=bool)
    if len(order):
        earliest = np.minimum.reduceat(docs[owner[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
        found[order] = earliest < docs[owner[order]]
    # Neighbouring suffixes that are repeated form one range.
    joined = found[1:] & found[:-1] & (owner[1:] == owner[:-1])
    heads, tails = np.flatnonzero(found & ~np.r_[False, joined][:len(found)]), np.flatnonzero(
        found & ~np.r_[joined, False][:len(found)])
    # They hold for every row with these bytes: a document can have them several times.
    other = np.flatnonzero(docs[first[codes]] == docs)
    counts = np.bincount(codes[owner[heads]], minlength=len(first))
    each = counts[codes[other]]
    ranges = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each - (np.cumsum(counts) - counts)[codes[other]], each)
    row = np.concatenate([copies, np.repeat(other, each)])
    start = np.concatenate([np.zeros(len(copies), np.int64), inner[heads][ranges]])
    stop = np.concatenate([lengths[copies], inner[tails][ranges] + WINDOW])
    row, start, stop = (x[row >= done] for x in (row, start, stop))
    return pa.RecordBatch.from_arrays(
        [pa.array(docs[row]), pa.array(digests[row]), pa.array((begins[row] + start).astype(np.int32)),
         pa.array((begins[row] + stop).astype(np.int32))], ["_doc", "_digest", "start", "stop"]), np.sort(first)


def _compare(size: int):
    """Compare runs that share a token, about ``size`` bytes at a time.

    Where a token goes on beyond such a bucket, the different contents so far
    are carried over the boundary, and compared with the next rows.
    """
    def compare(batches):
        held, total, done = [], 0, 0
        for batch in batches:
            held.append(batch)
            total += batch.nbytes
            if total < size:
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            tokens = rows["token"].to_numpy()
            cut = int(np.argmax(tokens == tokens[-1]))
            ranges, first = _repeated(rows.slice(0, cut or len(rows)).combine_chunks(), done)
            yield ranges
            rest = rows.slice(cut) if cut else rows.take(first)
            held, done = rest.combine_chunks().to_batches(), 0 if cut else len(first)
            total = 0 if done else rest.nbytes
        if held:
            yield _repeated(pa.Table.from_batches(held).combine_chunks(), done)[0]
    return compare


def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the bytes within the ranges of each text."""
    for part in text_slices(batches):
        sizes, removed, spans, kept = [], [], [], []
        for text, ranges in zip(part.column("text").to_pylist(), part.column("ranges")):
            data = np.frombuffer((text or "").encode(), dtype=np.uint8)
            change = np.zeros(len(data) + 1, dtype=np.int32)
            if ranges.is_valid:
                start, stop = ranges.values.flatten()
                np.add.at(change, start.to_numpy(), 1)
                np.add.at(change, stop.to_numpy(), -1)
            gone = np.cumsum(change, dtype=np.int32)[:-1] > 0
            sizes.append(len(data))
            removed.append(int(gone.sum()))
            spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, bucket_bytes: int = 8_000_000) -> DataFrame:
    """Remove every byte that lies in 50 consecutive bytes which a document with a smaller ``doc_id`` also has.

    Suffixes of all texts are grouped by their leading token (see
    :func:`suffix_runs`).  Hashes settle the runs that are equal as a whole or
    whose token no other content has.  The bytes of the others are
    range-partitioned by token with sampled splitters, and every bucket sorts
    its suffixes and compares neighbours.  Matches never cross documents, and
    are judged on the input, not on what is left.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (of the text in
    UTF-8), ``n_removed``, ``n_spans`` (removed ranges that do not touch) and
    ``kept`` (the other bytes, which need not be valid UTF-8).  ``doc_id`` is
    an integer and says which document is earlier: rows that repeat it do not
    remove each other's bytes.  A null ``doc_id`` comes after all others.  Null
    and empty texts have no bytes.  Other columns are not used.
    """
    workspace = Workspace(docs.sparkSession)
    texts = with_text_key(docs)
    runs = texts.select("_doc", "_digest", "text").mapInArrow(
        _runs, "token long, content long, _doc long, _digest long, start int, suffixes int, known boolean")
    same_token, same_bytes = Window.partitionBy("token"), Window.partitionBy("token", "content")
    earlier = F.col("known") | (F.min("_doc").over(same_bytes) < F.col("_doc"))
    marks = workspace.stage(
        runs.withColumns({"repeated": earlier,
                          "compare": F.min("content").over(same_token) < F.max("content").over(same_token)})
        .where("repeated or compare")
        .select(F.when(~F.col("repeated"), F.col("token")).alias("token"), "_doc", "_digest", "start", "suffixes"), "marks")

    def by_text(rows: DataFrame, name: str, *columns: str) -> DataFrame:
        return rows.groupBy(F.col("_doc").alias("_found"), F.col("_digest").alias("_found_digest")).agg(
            F.collect_list(F.struct(*columns)).alias(name))

    same_text = (F.col("_doc") == F.col("_found")) & (F.col("_digest") == F.col("_found_digest"))
    open_runs = by_text(marks.where("token is not null"), "runs", "token", "start", "suffixes")
    compared = (texts.join(open_runs, same_text).select("_doc", "_digest", "text", "runs", "doc_id")
                .mapInArrow(_bytes_of_runs, "token long, _doc long, _digest long, start int, bytes binary")
                .repartitionByRange("token").sortWithinPartitions("token", "_doc")
                .mapInArrow(_compare(bucket_bytes), "_doc long, _digest long, start int, stop int"))
    whole = marks.where("token is null").select(
        "_doc", "_digest", "start", (F.col("start") + F.col("suffixes") + WINDOW - 1).alias("stop"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (texts.join(by_text(whole.unionAll(compared), "ranges", "start", "stop"), same_text, "left")
            .select("doc_id", "text", "ranges")
            .mapInArrow(_keep, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"))
