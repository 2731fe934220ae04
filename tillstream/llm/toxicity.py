"""Scores toxicity with a classifier that learns from toxic examples and unlabelled text.

Texts without a label are mostly harmless, but not all.  Their risk as harmless
texts is therefore corrected by the share of toxic ones among them, and kept
from falling below zero, where it would only reward overfitting.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.linear import (
    SAMPLE_ROWS, Examples, Features, Model, descend, remainder, sigmoid, training_texts, typical,
)
from tillstream.llm.words import unused

FEATURES = Features(word_run=1, letters=6)
FOLDS = 5
THRESHOLD = 0.5
#: Texts of unknown class for each confirmed toxic one, at most, about.
UNLABELLED = 2 * SAMPLE_ROWS
_DECAY = 1e-4


def fit(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, unlabelled: int = UNLABELLED) -> Model:
    """Learns from about ``rows`` documents that ``labels.toxic`` marks with 1 and ``unlabelled`` others, at most.

    The share of toxic texts comes from the labels.  Without any toxic
    example every text gets a score of about 0.
    """
    shares = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    share = min(max(shares or 0.0, 1e-3), 0.5)
    sample = training_texts(documents, labels.where("toxic = 1"), "toxic", rows, unlabelled)
    known = pc.is_valid(sample["label"])
    confirmed, rest_of_all = (sample.filter(x)["text"].combine_chunks() for x in (known, pc.invert(known)))
    if not len(confirmed):
        return Model(FEATURES, np.append(np.zeros(FEATURES.size), -20.0))
    used = typical(FEATURES, confirmed, rest_of_all)
    toxic, other = Examples(FEATURES, confirmed, used), Examples(FEATURES, rest_of_all, used)

    def gradient(weights: np.ndarray) -> np.ndarray:
        p, u = toxic.scores(weights), other.scores(weights)
        hit = toxic.gradient((sigmoid(p) - 1) * share / toxic.rows)
        # Risk of the harmless: all unlabelled texts as harmless, without the toxic ones among them.
        harmless = np.logaddexp(0, u).mean() - share * np.logaddexp(0, p).mean() if other.rows else 0.0
        rest = other.gradient(sigmoid(u) / max(1, other.rows)) - toxic.gradient(sigmoid(p) * share / toxic.rows)
        return (hit + rest if harmless >= 0 else -rest) + _DECAY * np.append(weights[:-1], 0)

    return Model(FEATURES, descend(gradient, FEATURES.size))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with the toxicity ``score`` (0 to 1) of each whole text and ``predicted`` (1 from 0.5 up).

    Null and empty texts get the score of a text without words.  Repeated
    rows each get theirs.  Columns of these names are replaced.
    """
    return model.score(documents, "score").withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_harmless(documents: DataFrame, model: Model) -> DataFrame:
    """The rows that are not predicted toxic, with all their columns."""
    name = unused(documents, "toxicity")
    return model.score(documents, name).where(F.col(name) < THRESHOLD).drop(name)


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every document with a model that never saw the labels of one fold in five, which is marked ``held_out``."""
    model = fit(documents.where(remainder("doc_id", FOLDS) != 0), labels.where(remainder("doc_id", FOLDS) != 0))
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id", (remainder("doc_id", FOLDS) == 0).alias("held_out"), "score", "predicted")
