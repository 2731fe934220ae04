"""Linear text classifiers over hashed word and character n-grams.

A model learns where the job is started, from a sample of labelled texts whose
size is a parameter, and scores whole texts in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm import words

#: Rows of each label, and rows without one, that a model learns from at most, about.
SAMPLE_ROWS = 3000
#: An n-gram counts in full from this share of a text's n-grams, and else in proportion.
FULL_SHARE = 0.01
#: Log-likelihood ratio from which an n-gram is typical of a label, high enough for the many n-grams that are tried.
MIN_EVIDENCE = 15.0


def remainder(doc_id: Column | str, parts: int) -> Column:
    """Deals documents into ``parts`` folds by the CRC-32 of their id as text; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % parts


def training_texts(documents: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS, others: int = 0) -> pa.Table:
    """``text`` and ``label`` of about ``rows`` documents of each label at most, and of ``others`` whose label is null.

    Hashes of the ids choose the rows, so reruns choose the same.  Rows with a
    null id or label are not used as labelled ones.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    share = {r[0]: rows / r[1] for r in known.groupBy("label").count().collect() if r[1] > rows}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    for value, part in share.items():
        known = known.where((F.col("label") != value) | (draw < part))
    # A few times ``rows`` ids at most, so that they can go to every task.
    texts = documents.select("doc_id", "text").join(F.broadcast(known.dropDuplicates(["doc_id"])), "doc_id", "left")
    wanted = F.col("label").isNotNull()
    if others:
        wanted |= draw < others / max(1, documents.count())
    return texts.where(wanted).select("text", "label").toArrow()


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``word_run`` lower-cased words and of ``letters`` bytes, each kind hashed to ``bits`` bits.

    ``cased`` keeps the bytes' case.  An n-gram counts by its share of all of
    its kind in the text, so long and short texts are alike.
    """

    word_run: int = 1
    letters: int = 0
    cased: bool = False
    bits: int = 18

    @property
    def size(self) -> int:
        return (self.word_run + bool(self.letters)) << self.bits

    def find(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each kind the feature numbers of all n-grams and, for each row (n+1 values), how many stand before it."""
        data, offsets = words.text_bytes(texts)
        lower, shift = words.LOWER[data], np.uint64(64 - self.bits)
        starts, ends, first = words.spans(lower, offsets, words.ALPHANUMERIC)
        keys = run = words.keys(lower, starts, ends)
        for kind in range(self.word_run):
            if kind:
                run = words.mix(run[:-1] * np.uint64(3) + keys[kind:])
            yield self._numbered(run >> shift, first, kind + 1, kind)
        if self.letters:
            data = data if self.cased else lower
            gram = np.zeros(max(0, len(data) - self.letters + 1), np.uint64)
            for k in range(self.letters):
                gram = gram * np.uint64(257) + data[k:k + len(gram)]
            yield self._numbered((gram + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) >> shift, offsets, self.letters, self.word_run)

    def _numbered(self, grams: np.ndarray, first: np.ndarray, length: int, kind: int) -> tuple[np.ndarray, np.ndarray]:
        """Leaves out n-grams that reach into the next row."""
        counts = np.diff(first)
        if length > 1:
            row_end = np.repeat(first[1:], counts)[:len(grams)]
            grams = grams[np.arange(len(grams)) + length <= row_end]
            counts = np.maximum(counts - length + 1, 0)
        return grams.astype(np.int64) + (kind << self.bits), np.concatenate(([0], np.cumsum(counts)))


def values(features: Features, texts: pa.Array, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of every distinct n-gram among the ``used`` features."""
    parts = []
    for found, first in features.find(texts):
        counts = np.diff(first)
        own = np.flatnonzero(used[found])
        row = np.searchsorted(first, own, "right") - 1
        pair, times = np.unique(row * features.size + found[own], return_counts=True)
        row = pair // features.size
        parts.append((row, pair % features.size, np.minimum(1.0, times / counts[row] / FULL_SHARE)))
    return tuple(np.concatenate([p[k] for p in parts]) for k in range(3))


def shares(features: Features, texts: pa.Array) -> np.ndarray:
    """For each feature the share of texts that have it."""
    every, count = np.ones(features.size, bool), np.zeros(features.size)
    for at in range(0, len(texts), 200):
        count += np.bincount(values(features, texts[at:at + 200], every)[1], minlength=features.size)
    return count / max(1, len(texts))


class Examples:
    """The used features of texts as a sparse matrix."""

    def __init__(self, features: Features, texts: pa.Array, used: np.ndarray) -> None:
        parts = [(row + at, feature, value) for at in range(0, max(1, len(texts)), 200)
                 for row, feature, value in [values(features, texts[at:at + 200], used)]]
        self.rows, self.size = len(texts), features.size
        self.row, self.feature, self.value = (np.concatenate([p[k] for p in parts]) for k in range(3))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return weights[-1] + np.bincount(self.row, weights[self.feature] * self.value, self.rows)

    def gradient(self, each: np.ndarray) -> np.ndarray:
        """Of the weights and, last, of the intercept, from the gradient of each row's score."""
        return np.append(np.bincount(self.feature, each[self.row] * self.value, self.size), each.sum())


def typical(features: Features, of: pa.Array, others: pa.Array) -> np.ndarray:
    """Features that are several times as frequent in the first texts as in the others, beyond chance.

    Without this choice the many n-grams that happen to stand in a few
    examples would outweigh those that matter.
    """
    share, other = shares(features, of), shares(features, others) + 1 / max(1, len(others))
    evidence = share * len(of) * np.log(np.maximum(share, 1e-12) / other)
    return (share > 3 * other) & (evidence >= MIN_EVIDENCE) & (share >= 0.01)


def descend(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int = 150, rate: float = 0.1) -> np.ndarray:
    """Weights after ``steps`` steps of Adam from 0."""
    weights, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        g = gradient(weights)
        mean += 0.1 * (g - mean)
        square += 0.01 * (g * g - square)
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass(frozen=True)
class Model:
    """Weights of the features, then the intercept."""

    features: Features
    weights: np.ndarray

    def probability(self, texts: pa.Array) -> np.ndarray:
        row, feature, value = values(self.features, texts, self.weights[:-1] != 0)
        return sigmoid(self.weights[-1] + np.bincount(row, self.weights[feature] * value, len(texts)))

    def score(self, documents: DataFrame, name: str) -> DataFrame:
        """``documents`` with the probability of the positive label, replacing any column of that name."""
        model = documents.sparkSession.sparkContext.broadcast(self)  # a few MB, set by the number of features

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], dict]]:
            for piece in words.pieces(batches):
                yield [piece], {name: model.value.probability(piece["text"])}

        return words.with_columns(documents, f"{name} double", work)
