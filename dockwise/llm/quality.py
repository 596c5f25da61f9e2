"""A quality classifier for documents: a linear SVM on Naive Bayes features.

A document is the set of its n-grams, of the words themselves and of their
shapes, which tell junk in words never seen before. Each n-gram is weighted by how much more
often good documents hold it than bad ones (the log-count ratio), and a linear
hinge-loss model is fitted to these vectors by dual coordinate descent. The
model is fitted on a bounded sample of the labelled documents; every document
is then scored where it lies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, count
from operator import eq
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dockwise.llm.common import small_batches, texts

BITS = 21
SAMPLE_ROWS = 12_000
_SHAPE = bytes(65 if 65 <= i <= 90 else 97 if 97 <= i <= 122 or i > 127 else 48 if 48 <= i <= 57 else i
               for i in range(256))
_RUN = re.compile(rb"([Aa0])\1+")
_PUNCTUATION = punctuation.encode()


class _Shapes(dict):
    """Shapes of translated words, worked out on first use; at most 100,000 are held."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= 100_000:
            self.clear()
        shape = self[word] = _RUN.sub(rb"\1", word)
        return shape


_shapes = _Shapes()


class _Hashes(dict):
    """64-bit hashes of words without the punctuation around them, worked out on first use; at most 500,000 are held."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 500_000:
            self.clear()
        code = self[word] = xxh64_intdigest(word.strip(_PUNCTUATION) or word)
        return code


_hashes = _Hashes()
_NEXT, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@dataclass
class QualityModel:
    """``weights`` and ``scales`` by n-gram slot; ``slope`` and ``base`` turn a margin into a probability."""

    weights: np.ndarray
    scales: np.ndarray
    slope: float
    base: float

    def score(self, text: str) -> float:
        """Probability that the text is good."""
        reach = self.slope * margin(self, ngram_slots(text)) + self.base
        return float(1 / (1 + np.exp(-np.clip(reach, -30, 30))))


def ngram_slots(text: str) -> np.ndarray:
    """The distinct n-grams of a text as numbers below ``2 ** BITS``.

    They are one to three consecutive words, lower-cased, in the upper half of the
    numbers, and one to three consecutive word shapes in the lower half. A shape
    keeps punctuation and turns runs of capitals, other letters and digits into one
    sign each. A word that repeats the one before it has a shape of its own.
    """
    return np.concatenate([shape_slots(text), word_slots(text)])


def word_slots(text: str) -> np.ndarray:
    """The distinct n-grams of lower-cased words, as numbers in the upper half."""
    words = text.lower().encode().split()
    one = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    two = one[:-1] * _NEXT + one[1:]
    three = two[:-1] * _NEXT + one[2:]
    mixed = np.concatenate([one, two, three]) * _MIX
    slots = np.sort((mixed >> np.uint64(65 - BITS)).astype(np.int32))
    return slots[np.diff(slots, prepend=-1) > 0] + np.int32(1 << BITS - 1)


def shape_slots(text: str) -> np.ndarray:
    """The distinct n-grams of word shapes, as numbers in the lower half."""
    data = text.encode()
    words = data.split()
    shapes = list(map(_shapes.__getitem__, data.translate(_SHAPE).split()))
    for i in compress(count(1), map(eq, words, words[1:])):
        shapes[i] = b"="
    grams = set(shapes)
    grams.update(map(b" ".join, set(zip(shapes, shapes[1:]))))
    grams.update(map(b" ".join, set(zip(shapes, shapes[1:], shapes[2:]))))
    return np.unique(np.fromiter(map(crc32, grams), np.int64, len(grams)) & ((1 << BITS - 1) - 1)).astype(np.int32)


def fit(slots: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 30,
        smoothing: float = 1.0) -> QualityModel:
    """Fit weights on four fifths of the documents and the probabilities on the rest.

    With labels of one kind only, every text scores the smoothed share of good ones.
    """
    good = labels.astype(bool)
    base = np.log((good.sum() + 0.5) / ((~good).sum() + 0.5))
    size = 1 << BITS
    if good.all() or not good.any():
        return QualityModel(np.zeros(size), np.zeros(size), 0.0, float(base))
    held = np.arange(len(slots)) % 5 == 0
    rows = [x for x, h in zip(slots, held) if not h]
    signs = np.where(good, 1.0, -1.0)
    scales = log_count_ratio(rows, good[~held], smoothing)
    weights = coordinate_descent([(x, scales[x]) for x in rows], signs[~held], cost, rounds).astype(np.float32) * scales
    model = QualityModel(weights, scales, 1.0, 0.0)
    margins = np.array([margin(model, x) for x, h in zip(slots, held) if h])
    model.slope, model.base = sigmoid_fit(margins, good[held].astype(float))
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model on the labelled documents, or on ``sample_rows`` of them if there are more.

    One task of an executor holds the sample's n-grams, for documents of 500 words
    about 1,400 each, in four bytes. Only the weights come to the driver. Without
    any labelled document every text scores one half.
    """
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, good = [], []
        for batch in batches:
            slots += [np.frombuffer(x.as_py(), "<i4") for x in batch.column(2)]
            good += batch.column(1).to_pylist()
        model = fit(slots, np.array(good, bool))
        yield pa.RecordBatch.from_pylist([{"weights": model.weights.astype("<f4").tobytes(), "slope": model.slope,
                                           "scales": model.scales.astype("<f4").tobytes(), "base": model.base}])

    sample = labelled_sample(docs, labels, id_col, text_col, label_col, sample_rows)
    model = sample.coalesce(1).mapInArrow(learn, "weights binary, slope double, scales binary, base double").first()
    if model is None:
        return fit([], np.zeros(0))
    return QualityModel(np.frombuffer(model.weights, "<f4"), np.frombuffer(model.scales, "<f4"), model.slope, model.base)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    sample_rows: int) -> DataFrame:
    """``dice``, ``good`` and ``slots`` (n-grams) of at most ``sample_rows`` labelled documents, by a hash of their ids.

    Null labels and labels without a document are left out. Ids that repeat don't
    lift the bound, which holds for the documents found.
    """
    small_batches(docs.sparkSession)
    marked = (labels.select(labels[f"`{id_col}`"].alias("labelled"), (labels[f"`{label_col}`"] == 1).alias("good"))
              .where("labelled is not null and good is not null")
              .orderBy(F.xxhash64("labelled"), "labelled", "good").limit(sample_rows))
    rows = texts(docs, id_col, text_col).join(F.broadcast(marked), F.col("doc_id") == F.col("labelled"))

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [ngram_slots(text.as_py()).astype("<i4").tobytes() for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             ["dice", "good", "slots"])

    return (rows.select(F.xxhash64("doc_id").alias("dice"), "good", "text")
            .mapInArrow(grams, "dice long, good boolean, slots binary").orderBy("dice", "good", "slots").limit(sample_rows))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that the text is good, one row per input row.

    Null and empty texts score what no evidence gives. Other columns are not read.
    """
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    rows = texts(docs, id_col, text_col)
    return rows.mapInArrow(judge, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores at least ``threshold``."""
    small_batches(docs.sparkSession)
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(text.as_py() or "") >= threshold
                                         for text in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def margin(model: QualityModel, slots: np.ndarray) -> float:
    length = np.sqrt((model.scales[slots] ** 2).sum())
    return float(model.weights[slots].sum() / length) if length else 0.0


def log_count_ratio(rows: list[np.ndarray], good: np.ndarray, smoothing: float) -> np.ndarray:
    """log(p / |p|) - log(q / |q|) with p and q the smoothed counts of good and bad documents."""
    counts = np.full((2, 1 << BITS), smoothing)
    for x, is_good in zip(rows, good):
        counts[int(is_good), x] += 1
    bad_share, good_share = counts / counts.sum(axis=1, keepdims=True)
    return np.log(good_share / bad_share).astype(np.float32)


def coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, cost: float,
                       rounds: int) -> np.ndarray:
    """Weights of the L2-regularized hinge-loss SVM over rows scaled to unit length."""
    weights, duals = np.zeros(1 << BITS), np.zeros(len(rows))
    rows = [(x, v / (np.sqrt((v ** 2).sum()) or 1.0)) for x, v in rows]
    squares = [float(v @ v) for _, v in rows]
    order = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            x, v = rows[i]
            if squares[i] == 0:
                continue
            slope = signs[i] * (weights[x] @ v) - 1
            new = min(max(duals[i] - slope / squares[i], 0.0), cost)
            if new != duals[i]:
                weights[x] += (new - duals[i]) * signs[i] * v
                moved, duals[i] = max(moved, abs(new - duals[i])), new
        if moved < 1e-3 * cost:
            break
    return weights


def sigmoid_fit(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and base of the logistic curve over held-out margins, by Newton steps with a weak prior."""
    x = np.column_stack([margins, np.ones_like(margins)])
    theta, prior = np.array([1.0, 0.0]), np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + prior, x.T @ (p - good) + prior @ theta)
        theta = theta - np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return float(theta[0]), float(theta[1])
