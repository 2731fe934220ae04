"""Finds the phrases of each language whose words belong together most closely.

Phrases grow word by word from frequent pairs.  How often a phrase's beginning
occurs bounds how often the phrase can, and so its score.  The best go first:
only phrases grow that may reach the score of a language's best pairs, and
those that may replace a phrase that does.  If too few phrases with that score
are left in the end, the language goes on with a lower one.  As soon as its list
is full, no other phrase can enter it, and the rest are never counted.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm import words
from tillstream.llm.blocks import Blocks, texts
from tillstream.session import new_work_path

#: A phrase occurs this often at least, and has so many words at most.
LEAST_TIMES, MAX_WORDS = 30, 4
#: Phrases in the list of each language.
TOP = 2000
#: A phrase goes if a longer one around it occurs in so many of 100 cases.
REPLACED_PERCENT = 80
UNKNOWN = "und"
#: Pairs, as a multiple of the list, whose score a language starts from, and how many times more it goes on with.
FIRST_PAIRS, MORE_PAIRS = 2, 8
_NO_SCORE = 1 << 40  # that no phrase reaches
_STORED = "single", "pair"  # columns with the counts of the words and pairs of a text

_BREAK = np.isin(np.arange(256), [*b".,;:!?\n\x0b\x0c\r"])
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False


def score(a: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """``floor(2000000 * a / parts)`` in two steps, so that no product passes 64 bits below some 10**15 words."""
    parts = np.maximum(parts, 1)
    whole, rest = np.divmod(1000 * a, parts)
    return 2000 * whole + 2000 * rest // parts


def _ahead(values: np.ndarray, places: int) -> np.ndarray:
    """The values ``places`` words further on (or back, if negative), 0 beyond the end."""
    out = np.zeros_like(values)
    if abs(places) < len(values):
        out[max(0, -places):len(values) - max(0, places)] = values[max(0, places):len(values) - max(0, -places)]
    return out


class _Counted:
    """The words of a block with the counts, over all blocks, of the phrases that begin at each.

    The rows may carry counts for the first sizes of phrases, and ``known`` has
    those for further ones.  ``floor`` is the score that matters in each
    language; others are left out.
    """

    def __init__(self, rows: pa.Table, known: tuple, floor: dict[str, int]) -> None:
        self.data, offsets = words.text_bytes(texts(rows))
        self.data = words.LOWER[self.data]
        self.starts, self.ends, first = words.spans(self.data, offsets, _WORD)
        self.row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        self.lang = texts(rows, "lang").cast(pa.string()).fill_null(UNKNOWN)
        of_lang, cuts = words.text_bytes(self.lang)
        lang_key = words.mix(words.keys(of_lang, cuts[:-1], cuts[1:]))
        breaks = np.concatenate(([0], np.cumsum(_BREAK[self.data])))[self.starts]
        self.piece = breaks + self.row  # grows from one piece of text to the next
        self.hashes = words.PrefixHash(words.mix(words.keys(self.data, self.starts, self.ends) ^ lang_key[self.row]))
        floors = np.array([floor.get(name, _NO_SCORE) for name in self.lang.to_pylist()], np.int64)
        self.floor = floors[self.row]
        self.owned = np.zeros(len(self.row), bool)  # the longest phrases counted, where no other block answers for them
        self.opened: dict[int, np.ndarray] = {}
        # For 1 word, 2 words, ...; 0 if too rare or not counted.
        self.times = [np.frombuffer(b"".join(pc.struct_field(rows["row"], name).to_pylist()), np.int64)
                      for name in _STORED if rows["row"].type.get_field_index(name) >= 0]
        for size, (keys, counts) in enumerate(known, len(self.times) + 1):
            asked, at = self.open(size), np.argsort(keys)
            keys, counts = np.append(keys[at], np.uint64(0)), np.append(counts[at], 0)
            runs = self.runs(size)[asked]
            place = np.searchsorted(keys[:-1], runs)
            found = np.zeros(len(self.row), np.int64)
            found[asked] = np.where(keys[place] == runs, counts[place], 0)
            self.owned = found < 0
            self.times.append(np.abs(found))

    def runs(self, size: int) -> np.ndarray:
        """A key for the ``size`` words from each word on; the last ones are 0."""
        return np.append(self.hashes.runs(size), np.zeros(min(size - 1, len(self.row)), np.uint64))

    def score(self, size: int, a: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score of each phrase of ``size`` words, at its weakest cut, and the counts of the two parts there."""
        a = self.times[size - 1] if a is None else a
        left = np.stack([self.times[k - 1] for k in range(1, size)])
        right = np.stack([_ahead(self.times[size - k - 1], k) for k in range(1, size)])
        scores = np.where((left > 0) & (right > 0), score(a, left + right), -1)
        weakest = scores.argmin(axis=0)[None]
        return tuple(np.take_along_axis(x, weakest, axis=0)[0] for x in (scores, left, right))

    def most(self, size: int) -> np.ndarray:
        """The most times that each phrase of ``size`` words can occur, by those of its beginning and its end."""
        part = self.times[size - 2]
        if size > 3:  # phrases that were not worth counting are bounded in turn
            part = np.where(self.open(size - 1), part, self.most(size - 1))
        return np.minimum(part, _ahead(part, 1))

    def open(self, size: int) -> np.ndarray:
        """Marks where a phrase of ``size`` words has to be counted."""
        if size not in self.opened:
            self.opened[size] = self._open(size)
        return self.opened[size]

    def _open(self, size: int) -> np.ndarray:
        if size == 1:
            return np.ones(len(self.row), bool)
        most = self.most(size)
        if size == 2:
            return (most > 0) & (self.piece == _ahead(self.piece, 1))
        frequent = most > 0
        # It may replace its beginning or its end, if their scores matter ...
        short = self.score(size - 1)[0]
        replaces = lambda places: ((_ahead(short, places) >= self.floor) & (_ahead(self.times[size - 2], places) > 0)
                                   & (100 * most >= REPLACED_PERCENT * _ahead(self.times[size - 2], places)))
        if size == MAX_WORDS:
            return frequent & ((self.score(size, most)[0] >= self.floor) | replaces(0) | replaces(1))
        # ... or it, or a longer phrase that begins or ends with it, may reach the score itself.
        begins = np.minimum(score(most, most + self.times[0]), score(most, most + self.times[1]))
        ends = np.minimum(score(most, most + _ahead(self.times[0], size - 1)), score(most, most + _ahead(self.times[1], size - 2)))
        return frequent & ((np.maximum(begins, ends) >= self.floor) | replaces(0) | replaces(1))

    def replaced(self, size: int, longer: np.ndarray) -> np.ndarray:
        """Marks phrases that lie inside a phrase of one more word that occurs nearly as often."""
        return 100 * np.maximum(longer, _ahead(longer, -1)) >= REPLACED_PERCENT * self.times[size - 1]


def _distinct(keys: np.ndarray, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each key, and whether any of its places is marked."""
    _, at, group = np.unique(keys, return_index=True, return_inverse=True)
    return at, np.bincount(group, marked, len(at)) > 0


def collocations(documents: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase has 2 to 4 words of one piece of text and occurs ``a`` times, at
    least 30.  Pieces end at punctuation and line breaks, and A-Z are
    lower-cased.  Cut in two, its parts occur ``l`` and ``r`` times on their
    own or elsewhere, and its score is 2,000,000 a / (l + r), rounded down, for
    the cut that makes it lowest.  A phrase is left out if a longer one around
    it occurs at least 80% as often.  ``n`` counts all words of the language.
    Equal scores go by ``a``, then by the phrase's bytes.  Documents without a
    language share ``und``; null and empty texts have no words, and repeated
    rows count again.
    """
    spark = documents.sparkSession
    blocks = Blocks(documents.select("doc_id", "text", "lang"))

    def count(size: int, floor: dict[str, int], *known: DataFrame) -> DataFrame:
        def items(rows: pa.Table, *counts: tuple) -> tuple[np.ndarray, np.ndarray]:
            own = _Counted(rows, counts, floor)
            return np.unique(own.runs(size)[own.open(size)], return_counts=True)

        return blocks.totals(items, LEAST_TIMES, *known)

    def pairs(block: int, rows: pa.Table, *counts: tuple) -> pa.Table:
        own = _Counted(rows, counts, {})
        single, pair = own.times
        at = np.flatnonzero(own.owned)
        at = at[np.unique(own.runs(2)[at], return_index=True)[1]]
        scores = pa.table({"lang": own.lang.take(pa.array(own.row[at])), "score": own.score(2)[0][at]})
        used = (pair > 0) | (_ahead(pair, -1) > 0)
        first = np.searchsorted(own.row[used], np.arange(len(own.lang) + 1))
        cut = lambda a: pa.array([x.tobytes() for x in np.split(a[used], first[1:-1])], pa.binary())
        left = pa.table({"lang": own.lang, "block": np.full(len(own.lang), block), "n": np.bincount(own.row, minlength=len(own.lang)),
                         "text": words.joined(own.data, own.starts[used], own.ends[used], first).cast(pa.string()),
                         "single": cut(single), "pair": cut(pair)})
        return pa.concat_tables([scores, left], promote_options="default")

    # Longer phrases consist of frequent pairs, so only the words of these are kept, with their counts.  A pair's
    # count of 0 parts words that were not neighbours.
    single = count(1, {})
    path = new_work_path(spark, "phrases")
    blocks.each(pairs, "lang string, score long, block long, n long, text string, single binary, pair binary",
                single, count(2, {}, single)).write.parquet(path)
    stored = spark.read.parquet(path)
    above = F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("score")))
    scores = stored.where("score is not null").groupBy("lang", "score").count().withColumn("above", above)
    total = stored.where("score is null").groupBy("lang").agg(F.sum("n").alias("n"))
    blocks = blocks.holding(stored.where("text <> ''").select(F.struct("lang", "text", *_STORED).alias("row"), "block"))

    def candidates(floor: dict[str, int], rows: pa.Table, *counts: tuple) -> pa.Table:
        own = _Counted(rows, counts, floor)
        parts = []
        for size in range(2, MAX_WORDS + 1):
            (scores, left, right), a = own.score(size), own.times[size - 1]
            at = np.flatnonzero((a > 0) & (scores >= own.floor))
            longer = own.times[size] if size < MAX_WORDS else np.zeros_like(a)
            first, replaced = _distinct(own.runs(size)[at], own.replaced(size, longer)[at])
            at = at[first]
            phrases = [b" ".join(own.data[s:e].tobytes() for s, e in zip(own.starts[i:i + size], own.ends[i:i + size])).decode()
                       for i in at.tolist()]
            parts.append(pa.table({"lang": own.lang.take(pa.array(own.row[at])), "phrase": pa.array(phrases, pa.string()), "a": a[at], "l": left[at],
                                   "r": right[at], "score": scores[at], "replaced": replaced}))
        return pa.concat_tables(parts)

    def best(floor: dict[str, int]) -> DataFrame:
        """The lists of all languages, from the phrases that reach their ``floor``."""
        known: list[DataFrame] = []
        for size in range(3, MAX_WORDS + 1):
            known.append(count(size, floor, *known))
        found = blocks.each(lambda _, *told: candidates(floor, *told),
                            "lang string, phrase string, a long, l long, r long, score long, replaced boolean", *known)
        found = found.groupBy("lang", "phrase").agg(*(F.max(c).alias(c) for c in ("a", "l", "r", "score", "replaced"))).where("not replaced")
        rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase")))
        return found.withColumn("rank", rank.cast("bigint")).where(F.col("rank") <= top).checkpoint()

    lists, pairs_used = [], FIRST_PAIRS * top
    going_on = {r[0] for r in total.select("lang").collect()}  # one row for each language, here and below
    while going_on or not lists:
        reached = {r[0]: r[1] for r in scores.where(F.col("above") >= pairs_used).groupBy("lang").agg(F.max("score")).collect()}
        floor = {lang: reached.get(lang, 0) for lang in going_on}
        lists.append(best(floor))
        full = {r[0] for r in lists[-1].groupBy("lang").count().where(F.col("count") >= top).collect()}
        settled = {lang for lang in going_on if lang in full or not floor[lang]}
        lists[-1] = lists[-1].where(F.col("lang").isin(*settled))
        going_on, pairs_used = going_on - settled, pairs_used * MORE_PAIRS
    return reduce(DataFrame.unionByName, lists).join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
