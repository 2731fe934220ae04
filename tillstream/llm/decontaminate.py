"""Finds and removes benchmark passages in training documents.

Every task indexes its documents as one or more shards.  A shard's FM-index
holds the words that occur in some benchmark phrase; any other word ends a
stretch, because no phrase can run across it.  All phrases are searched
backwards at once through the ranks of a wavelet tree, and their places follow
from sampled suffix positions.  Overlapping places merge into removal spans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import words

#: A phrase is this many consecutive words of an item; a shorter item is one phrase.
PHRASE_WORDS = 10
#: Benchmark text that is sent to the tasks at once; more goes in several passes over the documents.
PASS_BYTES = 16 << 20
#: Indexed words and all words of one shard, which bound a task's memory.
SHARD_INDEXED, SHARD_WORDS = 1 << 20, 6 << 20
#: Every suffix position that this divides is stored.
SAMPLE = 16


class _Bits:
    """A bit vector with constant-time rank."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self.blocks = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.blocks.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64)))

    def rank(self, i: np.ndarray) -> np.ndarray:
        """Ones among the first ``i`` bits."""
        low = (np.uint64(1) << (i & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[i >> 6] + np.bitwise_count(self.blocks[i >> 6] & low)

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self.blocks[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) == 1


class _WaveletTree:
    """Ranks of symbols in a sequence; level by level, zeros of a bit stand before its ones."""

    def __init__(self, symbols: np.ndarray, depth: int) -> None:
        self.shifts = range(depth - 1, -1, -1)
        self.levels = []
        for shift in self.shifts:
            ones = (symbols >> shift & 1).astype(bool)
            self.levels.append((_Bits(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """Occurrences of each symbol among the first ``i`` places."""
        low = np.zeros_like(i)
        for shift, (bits, zeros) in zip(self.shifts, self.levels, strict=True):
            one, up, down = symbol >> shift & 1 == 1, bits.rank(i), bits.rank(low)
            i, low = np.where(one, zeros + up, i - up), np.where(one, zeros + down, low - down)
        return i - low

    def get(self, i: np.ndarray) -> np.ndarray:
        symbol = np.zeros_like(i)
        for bits, zeros in self.levels:
            one, up = bits.get(i), bits.rank(i)
            symbol, i = symbol * 2 + one, np.where(one, zeros + up, i - up)
        return symbol


class FMIndex:
    """Word codes from 1 up, in stretches that each end with a 0."""

    def __init__(self, text: np.ndarray, codes: int) -> None:
        order = _suffixes(text)
        last = text[order - 1]  # the word before each suffix
        self.tree = _WaveletTree(last, max(1, int(codes).bit_length()))
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=codes + 1))))
        # A stretch's first suffix is stored too, so that no walk leaves its stretch.
        stored = (order % SAMPLE == 0) | (last == 0)
        self.stored, self.places, self.size = _Bits(stored), order[stored], len(text)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places where phrases (rows of equally many codes) start: their row numbers and positions."""
        row = np.arange(len(phrases))
        low, high = np.zeros(len(row), np.int64), np.full(len(row), self.size)
        for word in phrases.T[::-1]:
            word = word[row]
            low, high = (self.smaller[word] + self.tree.rank(word, x) for x in (low, high))
            found = low < high
            row, low, high = row[found], low[found], high[found]
        times = high - low
        ends = np.cumsum(times)
        at = np.arange(times.sum()) - np.repeat(ends - times, times) + np.repeat(low, times)
        return np.repeat(row, times), self._locate(at)

    def _locate(self, at: np.ndarray) -> np.ndarray:
        places, steps = np.zeros(len(at), np.int64), 0
        open_ = np.arange(len(at))
        while len(open_):
            known = self.stored.get(at)
            places[open_[known]] = self.places[self.stored.rank(at[known])] + steps
            open_, at, steps = open_[~known], at[~known], steps + 1
            word = self.tree.get(at)
            at = self.smaller[word] + self.tree.rank(word, at)
        return places


def _suffixes(text: np.ndarray) -> np.ndarray:
    """The suffix array by prefix doubling.  Each 0 counts as a symbol of its own, so a comparison ends with its stretch."""
    end = text == 0
    rank = np.where(end, np.cumsum(end), text.astype(np.int64) + end.sum())
    n, step = len(text), 1
    while True:
        # A 0 is unique already, so what follows it never matters.
        follow = np.zeros(n, np.int64)
        follow[:-step] = rank[step:]
        pair = rank * (int(rank.max()) + 1) + follow
        order = np.argsort(pair)
        new = np.concatenate(([True], np.diff(pair[order]) != 0))
        rank[order] = np.cumsum(new)
        if new.all():
            return order
        step *= 2


class _Phrases:
    """The distinct phrases of some items, by length, as codes into their sorted word keys."""

    def __init__(self, ids: list, texts: list) -> None:
        data, offsets = words.text_bytes(pa.array(texts, pa.string()))
        data = words.LOWER[data]
        starts, ends, first = words.spans(data, offsets, words.ALPHANUMERIC)
        self.vocabulary, codes = np.unique(words.keys(data, starts, ends), return_inverse=True)
        codes = codes.astype(np.int64) + 1
        by_length: dict[int, list] = {}
        for item, a, b in zip(ids, first[:-1], first[1:], strict=True):
            n = min(PHRASE_WORDS, b - a)
            if n:
                by_length.setdefault(int(n), []).extend((codes[i:i + n], item) for i in range(a, b - n + 1))
        self.groups = []
        for n, found in sorted(by_length.items()):
            distinct, which = np.unique(np.array([p for p, _ in found]), axis=0, return_inverse=True)
            items: list[set] = [set() for _ in distinct]
            for k, (_, item) in zip(which.ravel(), found, strict=True):
                items[k].add(item)
            self.groups.append((n, distinct, items))
        self.shortest = min(by_length, default=0)

    def code(self, keys: np.ndarray) -> np.ndarray:
        """Codes of words, 0 for those in no phrase."""
        at = np.minimum(np.searchsorted(self.vocabulary, keys), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == keys, at + 1, 0)


class _Shard:
    """Documents that share one index."""

    def __init__(self, phrases: _Phrases) -> None:
        self.phrases, self.rows, self.texts = phrases, [], []
        self.codes, self.places, self.first = [], [], [np.zeros(1, np.int64)]
        self.starts, self.ends = [], []
        self.words = self.indexed = 0

    def add(self, batch: pa.RecordBatch) -> None:
        data, offsets = words.text_bytes(batch["text"])
        lower = words.LOWER[data]
        starts, ends, first = words.spans(lower, offsets, words.ALPHANUMERIC)
        if self.phrases.shortest and len(starts):
            code = self.phrases.code(words.keys(lower, starts, ends))
            # Stretches of known words, none across two documents, without those shorter than any phrase.
            cut = np.union1d(np.flatnonzero(code == 0), first)
            begin = np.concatenate(([0], cut))
            begin = begin + (code[np.minimum(begin, len(code) - 1)] == 0)
            length = np.concatenate((cut, [len(code)])) - begin
            keep = length >= self.phrases.shortest
            begin, length = begin[keep], length[keep]
            size = length + 1
            before = np.cumsum(size) - size
            place = np.arange(size.sum()) - np.repeat(before - begin, size)
            text = np.where(np.arange(size.sum()) == np.repeat(before + length, size), 0,
                            code[np.minimum(place, len(code) - 1)])
            self.codes.append(text)
            self.places.append(place + self.words)
            self.indexed += len(text)
        row = np.searchsorted(offsets, starts, "right") - 1
        self.starts.append((starts - offsets[row]).astype(np.int32))
        self.ends.append((ends - offsets[row]).astype(np.int32))
        self.first.append(first[1:] + self.words)
        self.words += len(starts)
        self.rows.append(batch)

    def results(self) -> tuple[list[pa.RecordBatch], dict]:
        first = np.concatenate(self.first)
        change, items = np.zeros(self.words + 1, np.int32), [set() for _ in first[1:]]
        if self.indexed:
            text, places = np.concatenate(self.codes), np.concatenate(self.places)
            index = FMIndex(text, len(self.phrases.vocabulary))
            for n, distinct, of in self.phrases.groups:
                which, at = index.search(distinct)
                at = places[at]
                np.add.at(change, at, 1)
                np.add.at(change, at + n, -1)
                documents = np.searchsorted(first, at, "right") - 1
                for pair in np.unique(documents * len(distinct) + which):
                    items[pair // len(distinct)] |= of[pair % len(distinct)]
        hit = np.cumsum(change[:-1]) > 0
        counts = words.per_row(hit, first)
        starts, ends = np.concatenate(self.starts), np.concatenate(self.ends)
        spans: list[list] = [[] for _ in items]
        for d in np.flatnonzero(counts):
            own = hit[first[d]:first[d + 1]]
            edges = np.flatnonzero(np.diff(np.concatenate(([0], own, [0]))))
            spans[d] = [{"first_word": int(a), "end_word": int(b), "start": int(starts[first[d] + a]),
                         "end": int(ends[first[d] + b - 1])} for a, b in edges.reshape(-1, 2)]
        return self.rows, {"found_words": np.diff(first), "found_spans": spans, "found_items": [sorted(x - {None}) for x in items]}


_FOUND = ("found_words bigint, found_spans array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>, "
          "found_items array<string>")


def _search(documents: DataFrame, phrases: _Phrases) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], dict]]:
        shard = _Shard(phrases)
        for piece in words.pieces(batches):
            shard.add(piece)
            if shard.indexed >= SHARD_INDEXED or shard.words >= SHARD_WORDS:
                yield shard.results()
                shard = _Shard(phrases)
        if shard.rows:
            yield shard.results()

    return words.with_columns(documents, _FOUND, work)


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` with the places where phrases of ``benchmark`` occur in their texts.

    Adds ``found_words`` (words of the text), ``found_spans`` (merged places,
    in words and in UTF-8 bytes, ends excluded) and ``found_items`` (distinct
    ids of the items found, as sorted strings).  Columns of these names are
    replaced.  A null or empty text has no words; a null item text has no
    phrase; the passages of an item without id are found, but it is not
    listed.  Repeated rows each get their result.  An empty benchmark finds
    nothing.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = math.ceil(size / PASS_BYTES) or 1
    found = documents
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else items
        rows = part.collect()  # about PASS_BYTES
        phrases = _Phrases([r.item_id for r in rows], [r.text for r in rows])
        if k == 0:
            found = _search(found, phrases)
            continue
        old = {n: f"_{n}" for n in ("found_spans", "found_items")}
        found = _search(found.withColumnsRenamed(old), phrases)
        found = found.withColumns({"found_spans": F.array_sort(F.concat("_found_spans", "found_spans")),
                                   "found_items": F.array_sort(F.array_union("_found_items", "found_items"))}).drop(*old.values())
    if passes > 1:
        found = found.withColumn("found_spans", _merged("found_spans"))
    return found


def _merged(spans: str):
    """Sorted spans with overlapping ones joined."""
    def add(done, x):
        last = F.element_at(done, -1)
        wider = F.struct(last["first_word"].alias("first_word"), F.greatest(last["end_word"], x["end_word"]).alias("end_word"),
                         last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"))
        return (F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end_word"] >= x["first_word"]),
                       F.concat(F.slice(done, 1, F.size(done) - 1), F.array(wider)))
                .otherwise(F.concat(done, F.array(x))))
    return F.aggregate(spans, F.slice(spans, 1, 0), add)


def remove_passages(found: DataFrame) -> DataFrame:
    """Cuts the found spans out of ``text`` and drops the columns of :func:`find_passages`.

    Texts without a span stay as they are, null included.
    """
    data = F.encode("text", "utf-8")
    # The stretches between the spans, joined by a space where a passage was.
    last = F.element_at("found_spans", -1)["end"]
    parts = F.transform("found_spans", lambda x, i: F.substring(
        data, F.when(i == 0, 0).otherwise(F.get("found_spans", i - 1)["end"]).cast("int") + 1,
        (x["start"] - F.when(i == 0, 0).otherwise(F.get("found_spans", i - 1)["end"])).cast("int")).cast("string"))
    tail = F.substring(data, last.cast("int") + 1, F.octet_length("text")).cast("string")
    text = F.when(F.size("found_spans") > 0, F.concat(F.array_join(parts, " "), F.lit(" "), tail)).otherwise(F.col("text"))
    return found.withColumn("text", text).drop("found_words", "found_spans", "found_items")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: its words, those inside benchmark passages, and the items they come from."""
    found = find_passages(documents.select("doc_id", "text"), benchmark)
    hit = F.aggregate("found_spans", F.lit(0).cast("bigint"), lambda s, x: s + x["end_word"] - x["first_word"])
    return found.select(
        "doc_id", F.col("found_words").alias("n_words"), hit.alias("n_hit"), F.size("found_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "found_spans")
