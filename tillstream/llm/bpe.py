"""Encodes texts with a byte-pair vocabulary that marks word ends, and decodes ids.

Instead of replaying merges, a word is read once from left to right.  For
each of its prefixes exactly one vocabulary entry can be the last token of the
prefix's encoding: one that ends there and stays apart from the last token of
the prefix before it.  An automaton over the vocabulary names the entries that
end at each character.  Following the stored tokens back from the word's end
gives its ids.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import words

#: Words whose ids a task remembers; when there are more, it starts anew.
REMEMBERED_WORDS = 300_000
REMEMBERED_PAIRS = 1_000_000
_NEVER, _PAIR = 1 << 40, 1 << 24
_SEPARATORS = re.compile(r"[\x1c-\x1f]")
_NORMAL = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]


def _byte_letters() -> list[str]:
    """The printable letter for each byte: itself if printable in Latin-1, else the next one from U+0100 up."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {b: chr(b) for b in shown} | {b: chr(0x100 + k) for k, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]


class _Remembered(dict):
    """Calls ``make`` for what is not known yet.

    When full it forgets the newer half: what was met first is met most.
    """

    def __init__(self, make, most: int) -> None:
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        if len(self) >= self.most:
            for old in [*islice(self, self.most // 2, None)]:
                del self[old]
        self[key] = value = self.make(key)
        return value


class Vocabulary:
    """A tokenizer file (JSON) with a BPE model whose words end in a suffix such as ``</w>``."""

    def __init__(self, file: str) -> None:
        told = json.loads(file)
        model = told["model"]
        split, byte_level = told["pre_tokenizer"]["pretokenizers"]
        if (model["type"] != "BPE" or not model["end_of_word_suffix"] or told["normalizer"]["normalizers"] != _NORMAL
                or not (split["invert"] and split["behavior"] == "Removed") or byte_level["use_regex"]
                or byte_level["add_prefix_space"] or told["decoder"] or model["ignore_merges"]):
            raise ValueError("not a lower-casing byte-pair vocabulary with word ends")
        self.suffix, ids = model["end_of_word_suffix"], model["vocab"]
        self.added = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.letters = _byte_letters()
        # How each token is made, and when; single letters are there from the start.
        self.rank, self.made = {}, {}
        for k, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            self.rank[ids[a], ids[b]] = k
            self.made.setdefault(ids[a + b], (k, ids[a], ids[b]))
        self.automaton = ahocorasick.Automaton()
        self.apart = _Remembered(self._stay_apart, REMEMBERED_PAIRS)
        for token, i in ids.items():
            if token not in self.added and self._whole(i):
                # A word's end is one more letter.
                ends = token.endswith(self.suffix) and token != self.suffix
                key = token.removesuffix(self.suffix) + "\n" if ends else token
                self.automaton.add_word(key, (len(key), i))
        self.automaton.make_automaton()
        self.ids = _Remembered(self._encode_word, REMEMBERED_WORDS)
        self.chunk_ids = _Remembered(lambda chunk: b"".join(map(self.ids.__getitem__, self.words.findall(chunk))), REMEMBERED_WORDS)

    def _whole(self, token: int) -> bool:
        """Whether the token's own letters are encoded as this token."""
        while token in self.made:
            _, a, b = self.made[token]
            if not self._merge_first(a, b) or not self._whole(a):
                return False
            token = b
        return True

    def _merge_first(self, a: int, b: int) -> bool:
        """Whether nothing across the border of two tokens merges before they do."""
        return self._stay_apart(a * _PAIR + b, self.rank[a, b])

    def _stay_apart(self, pair: int, before: int = _NEVER) -> bool:
        """Whether two adjacent tokens, given as one number, have no merge across their border until ``before``.

        Goes back in time: the token made last is undone first, and each pair
        that then meets at the border must not merge while both parts exist.
        """
        (a, b), a_until, b_until = divmod(pair, _PAIR), before, before - 1
        while True:
            merge = self.rank.get((a, b), _NEVER)
            # Of equal merges the one further left comes first.
            if merge < a_until and merge <= b_until:
                return False
            a_made, b_made = self.made.get(a, (-1,)), self.made.get(b, (-1,))
            if a_made[0] > b_made[0]:
                a_until, _, a = a_made
            elif b_made[0] >= 0:
                b_until, b, _ = b_made
            else:
                return True

    def _encode_word(self, word: str) -> bytes:
        letters = "".join([self.letters[b] for b in word.encode()]) + "\n"
        # For each prefix its last token and where that starts; a prefix without one has -1.
        last, starts, apart = [-1] * (len(letters) + 1), [0] * (len(letters) + 1), self.apart
        last[0] = 0
        for end, (length, token) in self.automaton.iter(letters):
            end += 1
            if last[end] < 0:
                start = end - length
                if not start or (before := last[start]) >= 0 and apart[before * _PAIR + token]:
                    last[end], starts[end] = token, start
        ids, at = [], len(letters)
        while at:
            ids.append(last[at])
            at = starts[at]
        return array("i", ids[::-1]).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids as 32-bit integers."""
        parts, out = self.special.split(text) if self.special and "<" in text else [text], []
        for part in parts:
            if part in self.added:
                out.append(array("i", [self.added[part]]).tobytes())
                continue
            # Each letter is lower-cased by itself, so a sigma at a word's end is like any other.
            low = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            # No word holds white space.  split() takes four control characters for it that are not.
            chunks = re.split(r"[^\S\x1c-\x1f]+", low) if _SEPARATORS.search(low) else low.split()
            out += map(self.chunk_ids.__getitem__, chunks)
        return b"".join(out)


@lru_cache(maxsize=2)
def _vocabulary(file: str) -> Vocabulary:
    return Vocabulary(file)


@lru_cache(maxsize=2)
def _names(file: str) -> dict[int, str]:
    """The text of each token, all that decoding needs."""
    told = json.loads(file)
    return {i: t for t, i in told["model"]["vocab"].items()} | {t["id"]: t["content"] for t in told["added_tokens"]}


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    ids = [vocabulary.encode(t or "") for t in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(offsets.astype(np.int32), np.frombuffer(b"".join(ids), np.int32))


def _decode(names: dict[int, str], token_ids: pa.Array) -> list[str]:
    return [" ".join(map(names.__getitem__, ids or ())) for ids in token_ids.to_pylist()]


def encode(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """``documents`` with the ``token_ids`` of each whole text.

    The vocabulary file is read where the job is started and sent to the
    tasks.  A null or empty text has no ids.  A column of this name is
    replaced.
    """
    file = _read(vocabulary_path)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], dict]]:
        for piece in words.pieces(batches):
            yield [piece], {"token_ids": _encode(_vocabulary(file), piece["text"])}

    return words.with_columns(documents, "token_ids array<int>", work)


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """``encoded`` with the ``decoded`` text of its ``token_ids``: the tokens' names, joined by spaces.

    Null ids and an empty list give an empty text.  A column of this name is
    replaced.
    """
    file = _read(vocabulary_path)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], dict]]:
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                yield [part], {"decoded": _decode(_names(file), part["token_ids"])}

    return words.with_columns(encoded, "decoded string", work)


def encode_and_decode(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """``documents`` with both ``token_ids`` and the text ``decoded`` from them, as :func:`encode` and :func:`decode` give them.

    One Python process does both for a task, where two calls in a row keep two busy.
    """
    file = _read(vocabulary_path)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], dict]]:
        for piece in words.pieces(batches):
            ids = _encode(_vocabulary(file), piece["text"])
            yield [piece], {"token_ids": ids, "decoded": _decode(_names(file), ids)}

    return words.with_columns(documents, "token_ids array<int>, decoded string", work)


def encoding_report(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document the number of ids, and digests of the ids and of the text decoded from them."""
    both = encode_and_decode(documents.select("doc_id", "text"), vocabulary_path)
    return both.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                       F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
