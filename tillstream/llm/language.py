"""Identifies languages by Bloom filters that answer for all languages at once.

Slot by slot the filters of 64 languages lie side by side in one integer, a bit
for each.  Two look-ups and an AND tell which of them have an n-gram.
For each language the n-grams it has are counted, less those that its filter
claims by chance, and the largest count decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import words
from tillstream.llm.linear import remainder, training_texts

#: Lengths of the n-grams in bytes.
GRAMS = (3, 5)
#: Texts of each language that the filters learn from at most, about.
SAMPLE_ROWS = 1000
FILTER_BITS = 22
_WIDTH = 64  # languages in one integer
FOLDS, HELD_OUT = 3, 1
UNDETERMINED = "und"
#: Texts with a clearly lower score are not of any language.
MIN_SCORE = 0.3
#: An n-gram belongs to a language if it is at least this frequent there, relative to the language with most of it.
_PART = 0.2


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length the hashes of all n-grams and, for each row (n+1 values), how many stand before it."""
    data, offsets = words.text_bytes(texts)
    data = words.LOWER[data]
    for length in GRAMS:
        gram = np.full(max(0, len(data) - length + 1), length, np.uint64)
        for k in range(length):
            gram = (gram << np.uint64(8)) | data[k:k + len(gram)]
        row_end = np.repeat(offsets[1:], np.diff(offsets))[:len(gram)]
        gram = gram[np.arange(len(gram)) + length <= row_end]
        gram *= np.uint64(0x9E3779B97F4A7C15)
        yield gram ^ (gram >> np.uint64(32)), np.concatenate(([0], np.cumsum(np.maximum(np.diff(offsets) - length + 1, 0))))


def _slots(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return gram >> np.uint64(64 - FILTER_BITS), gram & np.uint64((1 << FILTER_BITS) - 1)


@dataclass(frozen=True)
class Filters:
    """Languages, the most frequent first, the filters of every 64 of them and each filter's share of chance hits."""

    languages: list[str]
    slots: list[np.ndarray]
    chance: np.ndarray

    def identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text, and the share of its n-grams that this language explains."""
        counts, total = np.zeros((len(self.languages), len(texts))), np.zeros(len(texts))
        for gram, first in _grams(texts):
            a, b = _slots(gram)
            total += np.diff(first)
            for at, slots in enumerate(self.slots):
                found = slots[a] & slots[b]
                for k, count in enumerate(counts[at * _WIDTH:(at + 1) * _WIDTH]):
                    count += words.per_row((found >> k & 1).astype(np.int32), first)
        chance = self.chance[:, None]
        true = np.clip((counts - total * chance) / (1 - chance), 0, None)
        best = true.argmax(axis=0) if self.languages else np.zeros(len(texts), int)
        score = true.max(axis=0, initial=0) / np.maximum(total, 1)
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        known = lettered & bool(self.languages)
        return [self.languages[k] if ok else UNDETERMINED for k, ok in zip(best, known, strict=True)], np.where(known, np.minimum(score, 1), 0.0)


def fit(documents: DataFrame, rows: int = SAMPLE_ROWS) -> Filters:
    """Learns from ``text`` and ``lang`` of about ``rows`` documents of each language, at most.

    Rows with a null language, id or text teach nothing.
    """
    sample = training_texts(documents, documents, "lang", rows)
    sample = sample.filter(pc.is_valid(sample["text"]))
    sizes = pc.value_counts(sample["label"]).to_pylist()
    languages = [x["values"] for x in sorted(sizes, key=lambda x: (-x["counts"], x["values"]))]
    slots = [np.zeros(1 << FILTER_BITS, np.min_scalar_type((1 << min(_WIDTH, len(languages) - at)) - 1))
             for at in range(0, len(languages), _WIDTH)]
    for length in range(len(GRAMS)):
        seen = []
        for language in languages:
            texts = sample.filter(pc.equal(sample["label"], language))["text"].combine_chunks()
            grams, times = np.unique([*_grams(texts)][length][0], return_counts=True)
            often = times >= min(3, len(texts))
            seen.append((grams[often], times[often] / max(1, times.sum())))
        every, at = np.unique(np.concatenate([g for g, _ in seen]) if seen else np.zeros(0, np.uint64), return_inverse=True)
        most = np.zeros(len(every))
        np.maximum.at(most, at, np.concatenate([s for _, s in seen]) if seen else np.zeros(0))
        for k, (grams, share) in enumerate(seen):
            own = slots[k // _WIDTH]
            for slot in _slots(grams[share >= _PART * most[np.searchsorted(every, grams)]]):
                own[slot] |= own.dtype.type(1 << k % _WIDTH)
    filled = np.array([(slots[k // _WIDTH] >> k % _WIDTH & 1).mean() for k in range(len(languages))])
    return Filters(languages, slots, filled**2)


def identify(documents: DataFrame, filters: Filters, name: str = "lang_pred", score_name: str = "score") -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1) of each whole text.

    A null text or one without any letter is ``und`` with score 0.  On ties
    the language with more training texts wins.  Repeated rows each get their
    result.  Columns of these names are replaced.
    """
    sent = documents.sparkSession.sparkContext.broadcast(filters)  # up to 32 MB for every 64 languages

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], dict]]:
        for piece in words.pieces(batches):
            language, score = sent.value.identify(piece["text"])
            yield [piece], {name: language, score_name: score}

    return words.with_columns(documents, f"{name} string, {score_name} double", work)


def keep_identified(documents: DataFrame, filters: Filters) -> DataFrame:
    """The rows with a letter whose language is not clearly none of those learned, with all their columns.

    The fewer characters a text has, the less its score tells.  So one over the root of their number is added to it
    before it is compared with ``MIN_SCORE``.  Where no language was learned, every text with a letter stays.
    """
    if not filters.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    language, share = words.unused(documents, "language"), words.unused(documents, "share")
    clear = (F.col(language) != UNDETERMINED) & (F.col(share) + 1 / F.sqrt(F.length("text")) >= MIN_SCORE)
    return identify(documents, filters, language, share).where(clear).drop(language, share)


def language_report(documents: DataFrame) -> DataFrame:
    """Identifies every document with filters that never saw one fold in three, which is marked ``held_out``."""
    held_out = remainder("doc_id", FOLDS) == HELD_OUT
    return identify(documents.select("doc_id", "text"), fit(documents.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
