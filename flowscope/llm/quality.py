"""Text quality classifier: naive Bayes weights under a linear support vector machine."""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.llm.common import held_out

# Hashed byte n-grams, then 16 patterns of repeated words and 48 magnitudes.
FEATURES = 1 << 16
MARKS = 64
LENGTHS = (1, 2, 3, 4)


def ngram_indicators(text: str | None) -> np.ndarray:
    """Sorted hashed indices of the n-grams that occur in ``text``.

    These are byte n-grams, one to four bytes long, n-grams of the marks that
    say whether a word repeats the one before it, and the magnitude of the
    number of words.
    """
    whole = (text or "").encode()
    data = np.frombuffer(whole, dtype=np.uint8).astype(np.uint32)
    seen = np.zeros(FEATURES + MARKS, dtype=bool)
    code = np.zeros(len(data), dtype=np.uint32)
    for n in LENGTHS:
        if len(data) < n:
            break
        code = code[:len(data) - n + 1] * np.uint32(257) + data[n - 1:] + np.uint32(1)
        seen[(code * np.uint32(2654435761)) >> np.uint32(16)] = True
    words = whole.split()
    seen[FEATURES + 16 + len(words).bit_length()] = True
    same = np.fromiter(map(operator.eq, words, words[1:]), dtype=np.int64)
    if len(same) > 3:
        seen[FEATURES + (8 * same[:-3] + 4 * same[1:-2] + 2 * same[2:-1] + same[3:])] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class QualityModel:
    """Weight of each n-gram, and the sigmoid that turns a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.sqrt(max(1, len(features)))) + self.bias

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(ngram_indicators(text)) + self.offset, -30, 30))))


def fit(features: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 20, seed: int = 7) -> QualityModel:
    """Fit on hashed n-gram indicators and labels 0 or 1.

    Each indicator is scaled by the log ratio of its smoothed shares in the two
    classes.  The hinge loss is then minimised by dual coordinate descent: one
    example's multiplier at a time moves to its best value within the box.
    Every fifth example is kept aside to fit the sigmoid.  With only one class
    every score is that class.
    """
    if len(set(labels.tolist())) < 2:
        sure = 30.0 if len(labels) and labels[0] else -30.0
        return QualityModel(np.zeros(FEATURES + MARKS), 0.0, 1.0, sure if len(labels) else 0.0)
    aside = np.arange(len(labels)) % 5 == 4
    if len(set(labels[aside].tolist())) < 2 or len(set(labels[~aside].tolist())) < 2:
        aside = np.zeros(len(labels), dtype=bool)
    fitted = np.flatnonzero(~aside)
    counts = np.ones((2, FEATURES + MARKS))
    for i in fitted:
        counts[int(labels[i]), features[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    signs = np.where(labels > 0, 1.0, -1.0)
    # Both classes carry the same total cost, however rare one of them is.
    limit = {s: cost * len(fitted) / (2 * (signs[fitted] == s).sum()) for s in (1.0, -1.0)}
    scaled = {i: ratio[features[i]] / np.sqrt(max(1, len(features[i]))) for i in fitted}
    square = {i: scaled[i] @ scaled[i] + 1.0 for i in fitted}
    weights, bias, multiplier = np.zeros(FEATURES + MARKS), 0.0, np.zeros(len(labels))
    draw = np.random.default_rng(seed)
    for _ in range(epochs):
        moved = 0.0
        for i in draw.permutation(fitted):
            gradient = signs[i] * (weights[features[i]] @ scaled[i] + bias) - 1
            new = min(max(multiplier[i] - gradient / square[i], 0.0), limit[signs[i]])
            step = (new - multiplier[i]) * signs[i]
            if step:
                weights[features[i]] += step * scaled[i]
                bias += step
                multiplier[i] = new
                moved = max(moved, abs(step))
        if moved < 1e-3:
            break
    model = QualityModel(weights * ratio, bias, 1.0, 0.0)
    kept = np.flatnonzero(aside) if aside.any() else fitted
    margins = np.array([model.margin(features[i]) for i in kept])
    model.slope, model.offset = fit_sigmoid(margins, labels[kept])
    return model


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and offset of the logistic curve of ``labels`` over ``margins``, by damped Newton steps."""
    positive, negative = (labels > 0).sum(), (labels <= 0).sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x = np.stack([margins, np.ones_like(margins)])
    at = np.zeros(2)

    def loss(p):
        z = p @ x
        return (np.logaddexp(0, z) - target * z).sum()

    for _ in range(steps):
        share = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        slope = x @ (share - target)
        step = np.linalg.solve((x * (share * (1 - share))) @ x.T + 1e-6 * np.eye(2), slope)
        size = 1.0
        while loss(at - size * step) > loss(at) and size > 1e-6:
            size /= 2
        at = at - size * step
        if np.abs(size * step).max() < 1e-6:
            break
    return float(at[0]), float(at[1])


def train_quality(docs: DataFrame, labels: DataFrame, rows_per_class: int = 3000) -> QualityModel:
    """Learn ``labels.quality`` from the texts of labelled documents outside the held-out quarter.

    At most ``rows_per_class`` documents of each class are used, taken in the
    order of a hash of their id.  That bounds the fit, which runs in one task.
    Where it takes a smaller share of one class than of the other, the sigmoid
    is moved back to the shares that the classes have among all labels.
    Null labels and null ids are not used.  A document labelled twice counts
    with its lower label.
    """
    known = (labels.where("doc_id is not null and quality is not null").where(~held_out())
             .groupBy(F.col("doc_id").alias("_id")).agg((F.min("quality") > 0).cast("int").alias("_label")))
    good, poor = (known.where(F.col("_label") == label).orderBy(F.xxhash64("_id"), "_id").limit(rows_per_class)
                  for label in (1, 0))
    sample = good.unionAll(poor)
    taken = {r["_label"]: min(1.0, rows_per_class / r["count"]) for r in known.groupBy("_label").count().collect()}

    def indicators(batches):
        for batch in batches:
            lists = pa.array([ngram_indicators(t) for t in batch.column("text").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), batch.column("_label"), lists],
                                             ["id", "label", "features"])

    def fit_all(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id", kind="stable")
        model = fit([np.asarray(f) for f in pdf["features"]], pdf["label"].to_numpy())
        return pd.DataFrame({"weights": [model.weights.astype("float32").tobytes()], "bias": [model.bias],
                             "slope": [model.slope], "offset": [model.offset]})

    # At most two times rows_per_class narrow rows, so this side can be broadcast.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = (rows.select("_id", "_label", "text").mapInArrow(indicators, f"id {kind}, label int, features array<int>")
             .groupBy().applyInPandas(fit_all, "weights binary, bias double, slope double, offset double").first())
    if found is None:
        return fit([], np.zeros(0))
    shift = float(np.log(taken.get(0, 1.0) / taken.get(1, 1.0)))
    return QualityModel(np.frombuffer(found.weights, dtype=np.float32).astype(float), found.bias, found.slope,
                        found.offset + shift)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text: returns ``doc_id`` and ``score`` (0 to 1, higher is better), one row per input row.

    Null and empty texts have no n-grams and get the score of the bias alone.
    """
    def score(batches):
        for batch in batches:
            scores = [model.score(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """Rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(text) for text in texts], dtype="float64")

    return docs.where(score("text") >= threshold)
