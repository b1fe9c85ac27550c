"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.llm.common import text_slices

PROFILE_SIZE = 400
UNKNOWN = "und"


# For every code point up to the last letter that Unicode assigns, whether it is a letter.
LAST_LETTER = 0x33479
LETTERS = np.fromiter((chr(c).isalpha() for c in range(LAST_LETTER + 2)), dtype=bool, count=LAST_LETTER + 2)


def ngrams(text: str | None) -> np.ndarray:
    """All n-grams of one to three letters in the words of ``text``, as numbers.

    Letters are lower-cased, and each gap between words counts as one blank.
    An n-gram's number holds its characters at 21 bits each.
    """
    points = np.frombuffer((" " + (text or "").lower() + " ").encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    letter = LETTERS[np.minimum(points, LAST_LETTER + 1)]
    if not letter.any():
        return np.zeros(0, dtype=np.int64)
    points = np.where(letter, points, 0)[letter | np.concatenate([[True], letter[:-1]])]
    pairs = (points[:-1] << 21) | points[1:]
    triples = (pairs[:-1] << 21) | points[2:]
    # The mark in the top bits keeps n-grams of different length apart; blanks alone tell nothing.
    return np.concatenate([points[points > 0], pairs | (1 << 42), triples])


def ranked(grams: np.ndarray, size: int = PROFILE_SIZE) -> np.ndarray:
    """The ``size`` most frequent n-grams in order; the smaller number wins ties."""
    values, counts = np.unique(grams, return_counts=True)
    if len(values) > size:
        least = np.partition(counts, -size)[-size]
        values, counts = values[counts >= least], counts[counts >= least]
    return values[np.argsort(-counts, kind="stable")][:size]


class Profiles:
    """The ranked n-grams of each language."""

    def __init__(self, ranks: dict[str, np.ndarray]):
        self.languages = sorted(ranks)
        self.order = {name: np.argsort(ranks[name], kind="stable") for name in self.languages}
        self.values = {name: ranks[name][self.order[name]] for name in self.languages}

    def distance(self, grams: np.ndarray, language: str) -> float:
        """Mean out-of-place distance: how far each n-gram is from its rank in the profile, at most the profile's size."""
        values, order = self.values[language], self.order[language]
        at = np.minimum(np.searchsorted(values, grams), len(values) - 1)
        away = np.abs(order[at] - np.arange(len(grams)))
        return float(np.where(values[at] == grams, np.minimum(away, PROFILE_SIZE), PROFILE_SIZE).mean())

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its closeness from 0 to 1; the first by name wins ties."""
        grams = ranked(ngrams(text))
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        nearest, name = min((self.distance(grams, name), name) for name in self.languages)
        return name, 1 - nearest / PROFILE_SIZE


def _add(total: tuple[np.ndarray, np.ndarray] | None, values: np.ndarray, counts: np.ndarray):
    """Add counts of sorted ``values`` to those counted before."""
    if total is None:
        return values, counts
    merged, place = np.unique(np.concatenate([total[0], values]), return_inverse=True)
    return merged, np.bincount(place, np.concatenate([total[1], counts])).astype(np.int64)


def _rows(item: tuple[str, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    lang, (values, counts) = item
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(values), pa.string()), pa.array(values), pa.array(counts)], ["lang", "gram", "n"])


def train_profiles(docs: DataFrame) -> Profiles:
    """Build a profile of each ``lang`` from all texts in ``docs``; null texts and languages teach nothing.

    Tasks count the n-grams of many texts together before the shuffle.  One
    profile per language comes back, of fixed size.
    """
    def count(batches):
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for part in text_slices(batches, size=1_000_000):
            texts: dict[str, list[np.ndarray]] = {}
            for text, lang in zip(part.column("text").to_pylist(), part.column("lang").to_pylist()):
                texts.setdefault(lang, []).append(ngrams(text))
            for lang, grams in texts.items():
                totals[lang] = _add(totals.get(lang), *np.unique(np.concatenate(grams), return_counts=True))
            if sum(len(values) for values, _ in totals.values()) > 1_000_000:
                yield from map(_rows, totals.items())
                totals = {}
        yield from map(_rows, totals.items())

    counts = (docs.where("text is not null and lang is not null").select("text", "lang")
              .mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("place", place).where(F.col("place") <= PROFILE_SIZE).orderBy("lang", "place").collect()
    ranks: dict[str, list[int]] = {}
    for row in top:
        ranks.setdefault(row.lang, []).append(row.gram)
    return Profiles({lang: np.array(grams) for lang, grams in ranks.items()})


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Predict the language of every whole text: ``doc_id``, ``lang_pred`` and ``score``, one row per input row.

    Texts that are null or have no letter are ``und`` with score 0.
    """
    def predict(batches):
        for batch in batches:
            found = [profiles.predict(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
