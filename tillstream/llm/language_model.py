"""Scores texts with an n-gram language model kept as a trie of Elias-Fano levels.

Words are counted first and numbered, frequent ones with small numbers.  A
part of the trie then holds three levels: words, the successors of each, and
the successors of each such pair.  A level is one increasing sequence, since a
successor's number is put behind the place of what it follows.  Counts take a
byte each, and the few larger ones are listed apart.

All successors of a word lie in one part, unless the word is so frequent that
they would fill it.  They are then dealt out over as many parts as its count
calls for, and so are those of a pair of two such words.

A word is scored after the two before it.  What the discount takes from a
pair's successors goes to the score after one word, and from there to the
score of the single word.  A text's start counts as the end of another.

The parts are files in the shared work folder.  Tasks map them into memory and
read only what they look up, so the model may exceed any machine's memory.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import words
from tillstream.llm.elias_fano import EliasFano, load, save
from tillstream.llm.linear import remainder
from tillstream.session import local_path, new_work_path

FOLDS = 10
#: Taken from the count of each pair and triple and given to words not seen after the same words.
DISCOUNT = 0.75
#: Added to each word's count, also for one unknown word.
ADDED = 0.1
#: Text behind one part of the model, about, and tokens that are counted together before they are sent there.
PART_BYTES, BLOCK_TOKENS = 16 << 20, 1 << 20
#: Text that is scored at once, about; what repeats in it is looked up once.
SCORED_BYTES = 2 << 20
_END = np.uint64(2)  # stands for the end of a text
_DONE = "done"  # a file that every task must see
_LARGE = 255  # marks counts that are listed apart


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens, and for each row (n+1 values) how many stand before it."""
    data, offsets = words.text_bytes(texts)
    data = words.LOWER[data]
    starts, ends, first = words.spans(data, offsets, words.SPACED)
    first = first + np.arange(len(first))  # each text has an end token
    token = np.full(first[-1], _END)
    own = np.ones(len(token), bool)
    own[first[1:] - 1] = False
    token[own] = words.keys(data, starts, ends)
    return token, first


def _summed(keys: tuple[np.ndarray, ...], *numbers: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, the first being the most significant, with the sums of their numbers."""
    order = np.lexsort(keys[::-1])
    keys = tuple(k[order] for k in keys)
    new = np.concatenate(([True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys]))) if len(order) else np.zeros(0, bool)
    at = np.flatnonzero(new)
    return *(k[at] for k in keys), *(np.add.reduceat(n[order], at) if len(at) else n for n in numbers)


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the sorted keys begins."""
    return np.flatnonzero(np.concatenate(([True], np.logical_or.reduce([k[1:] != k[:-1] for k in keys]))))


def _pack(bits: int, *keys: np.ndarray) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """A level for each key of the sorted rows, and the row where each entry of a level begins.

    Numbers of a level have ``bits`` bits and stand behind the places in the one before.
    """
    arrays, starts, place = {}, [], np.zeros(len(keys[0]), np.uint64)
    for k, key in enumerate(keys):
        first = _firsts(*keys[:k + 1])
        arrays |= {f"{k}_{name}": a for name, a in EliasFano.pack(place[first] << np.uint64(bits) | key[first]).items()}
        place = np.repeat(np.arange(len(first), dtype=np.uint64), np.diff(np.append(first, len(key))))
        starts.append(first)
    return arrays, starts


def _short(name: str, n: np.ndarray) -> dict[str, np.ndarray]:
    """Counts in a byte each, with the larger ones apart."""
    large = np.flatnonzero(n >= _LARGE)
    return {name: np.minimum(n, _LARGE).astype(np.uint8), f"{name}_at": large, f"{name}_large": n[large]}


def _count(arrays: dict[str, np.ndarray], name: str, at: np.ndarray) -> np.ndarray:
    n = arrays[name][at].astype(np.int64)
    large = np.flatnonzero(n == _LARGE)
    n[large] = arrays[f"{name}_large"][np.searchsorted(arrays[f"{name}_at"], at[large].astype(np.int64))]
    return n


def _squeeze(numbers: np.ndarray) -> bytes:
    """Numbers with their first bytes side by side, then their second ones and so on, compressed."""
    small = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    planes = small.view(np.uint8).reshape(-1, small.itemsize).T
    return bytes([small.itemsize]) + zlib.compress(np.ascontiguousarray(planes), 1)


def _expand(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(memoryview(data)[1:]), np.uint8).reshape(data[0], -1)
    return np.ascontiguousarray(planes.T).view(f"u{data[0]}").ravel().astype(np.uint64)


def _send(part: np.ndarray, **arrays: np.ndarray) -> Iterator[pd.DataFrame]:
    """One row for each part with its stretches of the arrays."""
    order = np.argsort(part, kind="stable")
    found, at = np.unique(part[order], return_index=True)
    cut = {k: [*map(_squeeze, np.split(v[order], at[1:]))] for k, v in arrays.items()}
    if len(found):
        yield pd.DataFrame({"part": found.astype(np.int64)} | cut)


def _received(rows: pd.DataFrame, *names: str) -> list[np.ndarray]:
    return [np.concatenate([*map(_expand, rows[name])]) for name in names]


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Tokens of many whole texts together."""
    found, size = [], 0
    for piece in words.pieces(batches):
        found.append(_tokens(piece["text"])[0])
        size += len(found[-1])
        if size >= BLOCK_TOKENS:
            yield np.concatenate(found)
            found, size = [], 0
    if size:
        yield np.concatenate(found)


def fit(documents: DataFrame) -> dict:
    """Counts all words, pairs and triples of adjacent words of the whole texts and stores the model.

    Returns where its parts are and the totals, which is all that the driver
    holds.  Null and empty texts consist of an end only.
    """
    path = local_path(new_work_path(documents.sparkSession, "ngrams"))
    if "://" in path:
        raise ValueError("the shared work folder must be mounted, since the model's files are mapped into memory")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 12

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for token in _joined(batches):
            key, n = np.unique(token, return_counts=True)
            for frame in _send(_word_part(key, parts), key=key, n=n):
                yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    def store_words(rows: pd.DataFrame) -> pd.DataFrame:
        part = int(rows["part"].iloc[0])
        key, n = _received(rows, "key", "n")
        key, n = _summed((key,), n.astype(np.int64))
        rank = np.empty(len(key), np.uint64)
        rank[np.argsort(-n, kind="stable")] = np.arange(len(key))
        save(f"{path}/words-{part}", _pack(0, key)[0] | _short("n", n) | {"rank": rank.astype(np.min_scalar_type(len(key)))})
        return pd.DataFrame({"words": [len(key)], "tokens": [int(n.sum())]})

    documents = documents.select("text")
    found = documents.mapInArrow(count_words, "part bigint, key binary, n binary").groupBy("part").applyInPandas(
        store_words, "words bigint, tokens bigint").agg(F.sum("words"), F.sum("tokens"), F.max("words")).first()
    distinct, tokens, most = (x or 0 for x in found)
    save(f"{path}/{_DONE}", {})
    model = {"path": path, "parts": parts, "tokens": tokens, "distinct": distinct, "bits": (most * parts).bit_length()}

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = _Trie(model)
        for token in _joined(batches):
            key, at = np.unique(token, return_inverse=True)
            number, n = trie.words(key)
            before, after = np.roll(at, 1), np.where(token == _END, at, np.roll(at, -1))
            a, b, c = number[before], number[at], number[after]
            home, spread, part = trie.parts_of(a, n[before], b, n[at], c)
            # A pair whose successors are spread has an entry of its own, without them.
            a, b, c = (np.concatenate(x) for x in ((a | spread * trie.flag, a[spread]), (b, b[spread]), (c, 0 * c[spread])))
            part, a, b, c, n = _summed((np.concatenate((part, home[spread])), a, b, c), np.ones(len(a), np.int64))
            step = np.diff(a, prepend=np.uint64(0))
            new = _firsts(part)
            step[new] = a[new]
            for frame in _send(part, step=step, b=b, c=c, n=n):
                yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    def store_triples(rows: pd.DataFrame) -> pd.DataFrame:
        trie = _Trie(model)
        a = np.concatenate([np.cumsum(_expand(x), dtype=np.uint64) for x in rows["step"]])
        b, c, n = _received(rows, "b", "c", "n")
        a, b, c, n = _summed((a, b, c), n.astype(np.int64))
        arrays, (first, second, _) = _pack(model["bits"], a, b, c)
        save(f"{path}/successors-{rows['part'].iloc[0]}", arrays | _short("pairs", np.add.reduceat(n, second)) | _short("triples", n)
             | _short("following", np.diff(np.append(second, len(n)))))
        successors = np.diff(np.append(np.searchsorted(second, first), len(second)))
        a, successors = a[first][a[first] < trie.flag], successors[a[first] < trie.flag]
        return pd.concat([pd.DataFrame({"part": [], "rank": [], "n": []}), *_send(a % trie.parts, rank=a // trie.parts, n=successors)])

    def store_successors(rows: pd.DataFrame) -> pd.DataFrame:
        rank, n = _received(rows, "rank", "n")
        rank, n = _summed((rank,), n.astype(np.int64))
        save(f"{path}/contexts-{rows['part'].iloc[0]}", _short("n", n))  # every word has successors, so ranks have no gaps
        return pd.DataFrame({"words": [len(rank)]})

    contexts = documents.mapInArrow(count_triples, "part bigint, step binary, b binary, c binary, n binary").groupBy("part").applyInPandas(
        store_triples, "part bigint, rank binary, n binary")
    stored = contexts.groupBy("part").applyInPandas(store_successors, "words bigint").agg(F.sum("words")).first()[0] or 0
    if stored != distinct:
        raise ValueError("the documents changed while they were counted")
    return model


@lru_cache(maxsize=1 << 14)
def _open(path: str) -> tuple[dict[str, np.ndarray], list[EliasFano]] | None:
    """The arrays and levels of one part, which stay mapped while the worker lives; None if nothing fell into it."""
    try:
        arrays = load(path)
    except FileNotFoundError:
        if not os.path.exists(os.path.join(os.path.dirname(path), _DONE)):
            raise FileNotFoundError(f"the model's folder is not mounted here, or a part of it was removed: {path}") from None
        return None
    names = sorted(x.removesuffix("shape") for x in arrays if x.endswith("shape"))
    return arrays, [EliasFano({x.removeprefix(n): a for x, a in arrays.items() if x.startswith(n)}) for n in names]


def _word_part(key: np.ndarray, parts: int) -> np.ndarray:
    return words.mix(key ^ np.uint64(5)) % np.uint64(parts)


class _Trie:
    """Finds words, pairs and triples in the parts of the model that hold them."""

    def __init__(self, model: dict) -> None:
        self.path, self.parts, self.bits = model["path"], np.uint64(model["parts"]), np.uint64(model["bits"])
        self.share = model["tokens"] // model["parts"] + 1
        self.flag = np.uint64(1) << self.bits  # marks words whose pairs have their successors spread

    def words(self, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and counts of words; both are 0 for unknown ones."""
        number, n = np.zeros(len(key), np.uint64), np.zeros(len(key), np.int64)
        for k, own in _groups(_word_part(key, int(self.parts))):
            if part := _open(f"{self.path}/words-{k}"):
                arrays, (level,) = part
                at = level.find(key[own])
                own, at = own[at >= 0], at[at >= 0]
                number[own] = arrays["rank"][at].astype(np.uint64) * self.parts + np.uint64(k)
                n[own] = _count(arrays, "n", at)
        return number, n

    def successors(self, number: np.ndarray) -> np.ndarray:
        """How many different words follow each known word."""
        out = np.zeros(len(number), np.int64)
        for k, own in _groups(number % self.parts):
            out[own] = _count(_open(f"{self.path}/contexts-{k}")[0], "n", number[own] // self.parts)
        return out

    def _wide(self, n: np.ndarray) -> np.ndarray:
        return (n // self.share + 1).astype(np.uint64)

    def parts_of(self, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, ...]:
        """The part of each pair, whether its successors are spread, and the part that holds ``c`` among them."""
        home = (words.mix(a) % self.parts + words.mix(b) % self._wide(n_a)) % self.parts
        wide = self._wide(np.minimum(n_a, n_b))
        return home, wide > 1, (home + words.mix(c) % wide) % self.parts

    def pairs(self, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Counts, numbers of successors, and places in the level of pairs; 0 for unknown pairs."""
        n, following = np.zeros((2, len(a)), np.int64)
        place = np.zeros(len(a), np.uint64)
        home, spread, _ = self.parts_of(a, n_a, b, n_b, b)
        for own, at, arrays in self._find(home, a, b):
            n[own], following[own], place[own] = _count(arrays, "pairs", at), _count(arrays, "following", at), at
        following[spread] = 0
        wide = np.where(spread & (n > 0), self._wide(np.minimum(n_a, n_b)), np.uint64(0))
        for k in range(int(wide.max(initial=0))):
            rows = np.flatnonzero(wide > k)
            for own, at, arrays in self._find((home[rows] + np.uint64(k)) % self.parts, a[rows] | self.flag, b[rows]):
                following[rows[own]] += _count(arrays, "following", at)
        return n, following, place

    def triples(self, a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray, c: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Counts of known pairs, given with their places, before ``c``; 0 for unknown triples."""
        n = np.zeros(len(a), np.int64)
        _, spread, part = self.parts_of(a, n_a, b, n_b, c)
        rows = np.flatnonzero(~spread)
        for own, at, arrays in self._find(part[rows], c[rows], place=place[rows]):
            n[rows[own]] = _count(arrays, "triples", at)
        rows = np.flatnonzero(spread)
        for own, at, arrays in self._find(part[rows], a[rows] | self.flag, b[rows], c[rows]):
            n[rows[own]] = _count(arrays, "triples", at)
        return n

    def _find(self, part: np.ndarray, *keys: np.ndarray, place: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, dict]]:
        """For each part the rows that it knows, their places in the level of the last key, and its arrays.

        With the ``place`` of a pair, the search starts below it.
        """
        for k, own in _groups(part):
            if stored := _open(f"{self.path}/successors-{k}"):
                arrays, levels = stored
                at = np.zeros(len(own), np.uint64) if place is None else place[own]
                for level, key in zip(levels if place is None else levels[2:], keys, strict=False):
                    number = at << self.bits | key[own]
                    first = _firsts(number)  # neighbours often ask for the same
                    at = np.repeat(level.find(number[first]), np.diff(np.append(first, len(number))))
                    own, at = own[at >= 0], at[at >= 0].astype(np.uint64)
                    if not len(own):
                        break
                yield own, at, arrays


def _groups(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(part, kind="stable")
    found, at = np.unique(part[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, at[1:]), strict=True) if len(found) else ()


def score(documents: DataFrame, model: dict) -> DataFrame:
    """``documents`` with the model's log10 probability (``lm_score``) of each whole text, and figures beside it.

    ``n_tokens`` counts words and the end, ``n_known`` those that the model
    has seen, and ``base_score`` is the log10 probability by single words.
    Null and empty texts consist of an end.  Repeated rows each get theirs.
    Columns of these names are replaced.
    """
    total = model["tokens"] + ADDED * (model["distinct"] + 1)

    def measure(texts: pa.Array) -> dict[str, np.ndarray]:
        trie = _Trie(model)
        token, first = _tokens(texts)
        key, own = np.unique(token, return_inverse=True)
        last = np.roll(own, 1)
        number, n = trie.words(key)
        successors = np.zeros(len(key), np.int64)
        successors[n > 0] = trie.successors(number[n > 0])
        single = (n[own] + ADDED) / total
        # Each pair of known words is looked up once.
        pair, each = np.unique(last * len(key) + own, return_inverse=True)
        a, b = pair // max(1, len(key)), pair % max(1, len(key))
        found, following = np.zeros((2, len(pair)), np.int64)
        place = np.zeros(len(pair), np.uint64)
        known = np.flatnonzero((n[a] > 0) & (n[b] > 0))
        a, b = a[known], b[known]
        found[known], following[known], place[known] = trie.pairs(number[a], n[a], number[b], n[b])
        found, following = found[each], following[each]
        after = _smoothed(found, successors[last], n[last], single)
        # The first token of a text has only its start before it.
        inner = np.ones(len(token), bool)
        inner[first[:-1]] = False
        inner = np.flatnonzero(inner)
        triple, maybe = np.zeros(len(token), np.int64), inner[(found[inner - 1] > 0) & (found[inner] > 0)]
        a, b, c = last[maybe - 1], last[maybe], own[maybe]
        triple[maybe] = trie.triples(number[a], n[a], number[b], n[b], number[c], place[each[maybe - 1]])
        after[inner] = _smoothed(triple[inner], following[inner - 1], found[inner - 1], after[inner])
        return {"n_tokens": np.diff(first), "n_known": words.per_row(n[own] > 0, first),
                "base_score": words.per_row(np.log10(single), first), "lm_score": words.per_row(np.log10(after), first)}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], dict]]:
        for piece in words.pieces(batches, size=SCORED_BYTES):
            yield [piece], measure(piece["text"])

    return words.with_columns(documents, "n_tokens bigint, n_known bigint, base_score double, lm_score double", work)


def _smoothed(n: np.ndarray, successors: np.ndarray, context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities after a context seen ``context`` times, or those after the shorter one where it is unknown."""
    return np.where(context > 0, (np.maximum(n - DISCOUNT, 0) + DISCOUNT * successors * shorter) / np.maximum(context, 1), shorter)


def scoring_report(documents: DataFrame) -> DataFrame:
    """Scores every document with a model of nine tenths of them; the others are marked ``held_out``."""
    held_out = remainder("doc_id", FOLDS) == 0
    model = fit(documents.where(~held_out))
    return score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model["tokens"]).cast("bigint").alias("train_tokens"),
        "base_score", F.col("lm_score").alias("score"))
