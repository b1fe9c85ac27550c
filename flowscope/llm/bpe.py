"""Byte-level BPE encoding and decoding by tree reduction."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from flowscope.llm.common import text_slices

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Punctuation that is common between words, in and outside ASCII.
MARKS = r"!-/:-@\[-`{-~\u2013\u2014\u2018-\u201f\u2026\u3001\u3002\u3008-\u3011\uff01\uff08\uff09\uff0c\uff1a\uff1b\uff1f"
# Places where every match of SPLIT that reaches them ends, whatever stands further left or right: no match goes
# on from a character that is not white space into white space, or from a letter or digit into punctuation.
STABLE = regex.compile(rf"(?<=[^\s\x1c-\x1f\x85])(?=[ \t\n\r])|(?<=[\p{{L}}\p{{N}}])(?=[{MARKS}])")
# The library's splitter fails on white space of about a million characters.  In such a run, SPLIT matches all but the
# last character, or all of them at the end of the text.
LONG_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}+")


def read_ranks(spark: SparkSession, path: str | None = None) -> bytes:
    """Content of a rank file (token in base64 and rank on each line), by default from ``$TOKENIZER_DIR``.

    The driver reads the file once and the encoder ships it to the tasks, so
    executors need no copy.  Paths with a scheme are read by Spark.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    if "://" in path:
        return spark.read.format("binaryFile").load(path).first()["content"]
    with open(path, "rb") as file:
        return file.read()


class TreeEncoder:
    """Encode a text as the BPE library does, by joining the encodings of its halves."""

    def __init__(self, ranks: bytes, leaf: int = 2048, window: int = 32):
        import base64
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        self.leaf, self.window = max(2, leaf), max(1, window)
        self.lengths = np.zeros(max(table.values()) + 1, dtype=np.int64)
        self.lengths[list(table.values())] = list(map(len, table))

    def encode(self, text: str) -> np.ndarray:
        return self._encode(text, 0, len(text))

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of ``ids``: those of the first half followed by those of the second."""
        if len(ids) <= self.leaf:
            return self.library.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self.leaf:
            return self._whole(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _whole(self, text: str) -> np.ndarray:
        parts, done = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            parts += [self.library.encode_to_numpy(text[done:run.start()], disallowed_special=()),
                      self.library._encode_single_piece(text[run.start():end])]
            done = end
        parts.append(self.library.encode_to_numpy(text[done:], disallowed_special=()))
        return np.concatenate(parts).astype(np.int32)

    def _join(self, text: str, start: int, middle: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Encode anew what lies between the stable places nearest to ``middle``, and keep the tokens beyond them."""
        reach = self.window
        while True:
            # Look at one character beyond each side, as a place is stable by its two neighbours.
            low, high = max(start, middle - reach), min(end, middle + reach)
            places = [m.start() for m in STABLE.finditer(text, max(start, low - 1), min(end, high + 1))
                      if start < m.start() < end]
            before = max((p for p in places if p <= middle), default=start if low == start else None)
            after = min((p for p in places if p >= middle), default=end if high == end else None)
            if before is not None and after is not None:
                break
            reach *= 2
        if before == after:
            return np.concatenate([left, right])
        return np.concatenate([
            left[:len(left) - self._count(left[::-1], text[before:middle])], self._whole(text[before:after]),
            right[self._count(right, text[middle:after]):]])

    def _count(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ``ids`` spell ``text``."""
        size = len(text.encode())
        return int(np.searchsorted(np.cumsum(self.lengths[ids[:size]]), size)) + 1 if size else 0


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays) if arrays else np.zeros(0, np.int32))


def _encoded(encoder: TreeEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches, size=1_000_000):
        ids = _lists([encoder.encode(text or "") for text in part.column("text").to_pylist()])
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])


def _decoded(encoder: TreeEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches:
        column = part.column("ids")
        ids, ends = column.values.to_numpy(), column.offsets.to_numpy()
        decoded = pa.array([encoder.decode(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), column, decoded], ["doc_id", "ids", "decoded"])


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every whole text: returns ``doc_id`` and ``ids``, one row per input row.

    A null text counts as empty and has no ids.  Other columns are not used.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _encoded(TreeEncoder(ranks), batches), f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Decode ``ids``: returns ``doc_id``, ``ids`` and the bytes they spell as ``decoded``."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        lambda batches: _decoded(TreeEncoder(ranks), batches), f"doc_id {kind}, ids array<int>, decoded binary")


def round_trip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode every text and decode its ids, like the two functions above but with one encoder for each task."""
    def both(batches):
        encoder = TreeEncoder(ranks)
        return _decoded(encoder, _encoded(encoder, batches))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(both, f"doc_id {kind}, ids array<int>, decoded binary")
