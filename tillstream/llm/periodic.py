"""Finds stretches of text that repeat the same few words over and over, and cuts them down to one round.

A word of such a run occurs in it once for each round.  So a word that is too
rare within its text cannot be part of any run and splits the text there.  In
the shorter segments more words are too rare, and splitting goes on until it
changes nothing.  Only the segments that are left are compared with themselves
at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm import words

#: A run holds its period at least this many times, and this many words.
LEAST_ROUNDS, LEAST_WORDS = 4, 6


def _stretches(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place inside the stretches, the number of its stretch and the place itself."""
    size = end - start
    return np.repeat(np.arange(len(start)), size), np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def segments(word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the stretches in which every word occurs at least ``LEAST_ROUNDS`` times.

    ``word`` numbers the words from 0, and ``first`` counts those before each text.
    """
    start, end, done = first[:-1], first[1:], []
    kinds = int(word.max(initial=0)) + 1
    while True:
        long = end - start >= LEAST_WORDS
        start, end = start[long], end[long]
        if not len(start):
            return tuple(map(np.concatenate, zip(*done))) if done else (start, end)
        segment, at = _stretches(start, end)
        _, group, times = np.unique(segment * kinds + word[at], return_inverse=True, return_counts=True)
        rare = times[group] < LEAST_ROUNDS
        stable = np.bincount(segment, rare, len(start)) == 0
        done.append((start[stable], end[stable]))
        left = ~(rare | stable[segment])
        segment, at = segment[left], at[left]
        cut = np.flatnonzero((np.diff(at) != 1) | (np.diff(segment) != 0)) + 1 if len(at) else at
        start, end = at[np.append(0, cut)] if len(at) else at, at[np.append(cut, len(at)) - 1] + 1 if len(at) else at


def _same(text: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, going right (``step`` 1) or left (-1), equal the word ``lag`` after them."""
    count, reach = 0, 64
    while True:
        a, b = (at + count, min(at + count + reach, len(text) - lag)) if step > 0 else (max(0, at - count - reach + 1), at - count + 1)
        differs = np.flatnonzero(text[a:b] != text[a + lag:b + lag])
        if len(differs):
            return count + int(differs[0] if step > 0 else b - a - 1 - differs[-1])
        if b - a < reach:
            return count + max(0, b - a)
        count, reach = count + reach, 2 * reach


def scan(word: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run inside the segments.

    A run of 4 periods holds 3 neighbouring blocks of one period each that
    begin at multiples of it.  So for each lag it is enough to compare the
    hashes of such blocks, which takes n/lag steps, and to measure the
    stretches around those that agree.
    """
    order = np.argsort(start - end, kind="stable")  # the longest first, so that a lag concerns the first of them only
    start, end = start[order], end[order]
    size = end - start
    after = np.cumsum(size + 1)  # a word that is found nowhere else follows each segment
    text = np.full(after[-1] if len(after) else 0, -1)
    text[after - 1] = -1 - np.arange(len(after))
    segment, at = _stretches(start, end)
    text[np.arange(len(at)) + segment] = word[at]
    hashes = words.PrefixHash(words.mix(text.astype(np.uint64)))

    runs: dict[tuple[int, int], int] = {}
    cover = np.zeros((3, len(text)), np.int64)  # start, end and period of the first run found at each place
    for lag in range(1, int(size.max(initial=0)) // LEAST_ROUNDS + 1):
        block = hashes.blocks(lag, after[np.searchsorted(-size, -LEAST_ROUNDS * lag, "right") - 1])
        same = block[1:] == block[:-1]
        hits = np.flatnonzero(same[1:] & same[:-1])
        for group in np.split(hits, np.flatnonzero(np.diff(hits) != 1) + 1) if len(hits) else ():
            p = int(group[len(group) // 2]) * lag
            s, e, period = cover[:, p]
            if period and lag % period == 0 and p + 3 * lag <= e:
                continue  # the same stretch, seen at a multiple of its period
            s, e = p + 1 - _same(text, p, lag, -1), p + _same(text, p, lag, 1) + lag
            if e - s >= max(LEAST_WORDS, LEAST_ROUNDS * lag) and (s, e) not in runs:
                runs[s, e] = lag
                free = cover[2, s:e] == 0
                cover[:, s:e][:, free] = np.array([[s], [e], [lag]])
    found = np.array([(s, e - s, lag) for (s, e), lag in runs.items()], np.int64).reshape(-1, 3)
    of = np.searchsorted(after, found[:, 0], "right")
    found[:, 0] += (start - after + size + 1)[of] if len(found) else 0
    return sorted(map(tuple, found.tolist()), key=lambda run: (run[0], run[2]))


def find_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_words``, ``runs`` and ``collapsed``, for each whole text.

    A run is a stretch of words that repeats with a smallest period, at least
    4 times and over 6 words, and that cannot be extended.  ``runs`` holds
    ``start`` (a word's number from 0), ``length`` and ``period``, by start and
    period.  ``collapsed`` is the text with each run cut down to its first
    period and one space between words.  Words lie between ASCII white space
    and are compared as they are, by 64-bit hashes.  Null and empty texts have
    no words, no runs and an empty ``collapsed``.  Repeated rows stay.  Columns
    of these names are replaced.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], dict]]:
        for piece in words.pieces(batches):
            data, offsets = words.text_bytes(piece["text"])
            starts, ends, first = words.spans(data, offsets, words.SPACED)
            word = np.unique(words.keys(data, starts, ends), return_inverse=True)[1]
            of_row, change = [[] for _ in range(piece.num_rows)], np.zeros(len(word) + 1, np.int64)
            for start, length, period in scan(word, *segments(word, first)):
                row = int(np.searchsorted(first, start, "right")) - 1
                of_row[row].append({"start": start - int(first[row]), "length": length, "period": period})
                change[start + period] += 1
                change[start + length] -= 1
            kept = np.cumsum(change[:-1]) == 0
            before = np.concatenate(([0], np.cumsum(kept)))
            yield [piece], {"n_words": np.diff(first), "runs": of_row,
                            "collapsed": words.joined(data, starts[kept], ends[kept], before[first])}

    return words.with_columns(
        documents, "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string", work)


def _strongest(runs: str) -> Column:
    """The run with the most rounds, by exact fractions; the first of equal ones."""
    more = lambda a, b: b["length"] * a["period"] > a["length"] * b["period"]
    return F.aggregate(runs, F.get(F.col(runs), F.lit(0)), lambda a, b: F.when(more(a, b), b).otherwise(a))


def run_report(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` its number of runs, the strongest of them, and digests of all runs and of the collapsed text."""
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    found = find_runs(documents.select("doc_id", "text")).withColumn("best", _strongest("runs"))
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
