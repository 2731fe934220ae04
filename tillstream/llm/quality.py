"""Keeps documents that pass fixed rules and that a calibrated classifier takes for good text.

The rules reject texts that are very short or mostly repeat themselves.  The
classifier is a logistic regression over hashed word and character n-grams of
labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import words
from tillstream.llm.linear import SAMPLE_ROWS, Examples, Features, Model, descend, sigmoid, training_texts, typical

FEATURES = Features(word_run=2, letters=3, cased=True, bits=16)
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
#: Texts with at least this probability of good quality are kept.
MIN_PROBABILITY = 0.5
_DECAY = 1e-4
_SYMBOLS = np.isin(np.arange(256), [*b"#*$%&|<>"])

_RULES = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint")


def fit(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Model:
    """Learns from about ``rows`` documents of either value of ``labels.quality``, at most.

    Of these, every fourth only serves to turn scores into probabilities.
    With labels of one kind alone, every text gets that kind.
    """
    sample = training_texts(documents, labels, "quality", rows)
    good, bad = (sample.filter(pc.equal(sample["label"], k))["text"].combine_chunks() for k in (1, 0))
    if not len(good) or not len(bad):
        return Model(FEATURES, np.append(np.zeros(FEATURES.size), 20.0 if len(good) or not len(bad) else -20.0))
    part = lambda texts, held: texts.filter(pa.array((np.arange(len(texts)) % 4 == 3) == held))
    used = typical(FEATURES, part(good, False), part(bad, False)) | typical(FEATURES, part(bad, False), part(good, False))
    a, b = Examples(FEATURES, part(good, False), used), Examples(FEATURES, part(bad, False), used)
    n = a.rows + b.rows

    def gradient(w: np.ndarray) -> np.ndarray:
        return (a.gradient((sigmoid(a.scores(w)) - 1) / n) + b.gradient(sigmoid(b.scores(w)) / n) + _DECAY * np.append(w[:-1], 0))

    weights = descend(gradient, FEATURES.size)
    # Calibration: a slope and a shift of the scores, fitted to texts that the weights never saw.
    score = np.concatenate([Examples(FEATURES, part(x, True), used).scores(weights) for x in (good, bad)])
    is_good = np.arange(len(score)) < len(part(good, True))
    slope, shift = 1.0, 0.0
    for _ in range(25 if is_good.any() and not is_good.all() else 0):
        p = sigmoid(slope * score + shift)
        v, r = p * (1 - p) + 1e-6, p - is_good
        # A short Newton step; a weak penalty holds a slope of 1 and no shift.
        h = np.array([[(v * score * score).sum() + 1, (v * score).sum()], [(v * score).sum(), v.sum() + 1]])
        step = np.clip(np.linalg.solve(h, [(r * score).sum() + slope - 1, r.sum() + shift]), -0.5, 0.5)
        slope, shift = max(0.05, slope - step[0]), shift - step[1]
    return Model(FEATURES, np.append(weights[:-1] * slope, weights[-1] * slope + shift))


def _windows(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Marks the words inside any run of ``WINDOW_WORDS`` words that its text has at least twice."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n = max(0, len(keys) - WINDOW_WORDS + 1)
    run = words.mix(row[:n].astype(np.uint64) + np.uint64(1))
    for k in range(WINDOW_WORDS):
        run = words.mix(run + keys[k:k + n])
    at = np.flatnonzero(row[:n] == row[len(row) - n:]) if n else np.zeros(0, np.int64)
    order = at[np.argsort(run[at])]
    same = np.diff(run[order]) == 0
    twice = order[np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(order) else order
    change = np.zeros(len(keys) + 1, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + WINDOW_WORDS, -1)
    return np.cumsum(change[:-1]) > 0


def _repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    if not text or "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\n\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def measure(documents: DataFrame) -> DataFrame:
    """``documents`` with the figures that the rules use, for each whole text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_dup_lines`` and ``n_repeat_words`` (words in runs of 5
    that occur twice).  All are 0 for null and empty texts.  Columns of these
    names are replaced.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], dict]]:
        for piece in words.pieces(batches):
            data, offsets = words.text_bytes(piece["text"])
            starts, ends, first = words.spans(data, offsets, words.SPACED)
            count = lambda marked: words.per_row(marked[data], offsets)
            begins = words.SPACED & (np.arange(256) & 0xC0 != 0x80)  # a character's first byte
            yield [piece], {
                "n_words": np.diff(first), "word_chars": count(begins), "n_symbols": count(_SYMBOLS),
                "n_dup_lines": [*map(_repeated_lines, piece["text"].to_pylist())],
                "n_repeat_words": words.per_row(_windows(words.keys(data, starts, ends), first), first)}

    return words.with_columns(documents, _RULES, work)


def judge(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with the figures of :func:`measure`, ``base_failed``, ``quality`` (a probability) and ``kept``.

    Null and empty texts fail the rules.  Repeated rows each get their
    verdict.  Columns of these names are replaced.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (model.score(measure(documents), "quality").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= MIN_PROBABILITY)))


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The verdict on every document, with the figures behind it."""
    return judge(documents.select("doc_id", "text"), fit(documents, labels)).drop("text")
