"""Cuts long passages that occur more than once in a corpus out of its documents.

Every block of documents is indexed by its runs of 35 words, and each document
is factored from left to right against the indexes of all blocks: a factor
begins where the next 35 words occur anywhere else, and takes in further words
as long as the 35 words that end there do too.  The words behind a factor may
continue another source that begins within it, so every run of words across
its end is looked up before the next factor begins.

Most runs occur once.  To send only a few of them around, blocks first compare
anchors: of each 35 words, the 8 neighbouring ones with the smallest hash.
Equal runs have equal anchors, so a run whose anchor is unique needs no further
look.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillstream.llm import words
from tillstream.llm.blocks import Blocks, texts

WINDOW_WORDS = 35
_ANCHOR_WORDS = 8
_ADDED = "n_words bigint, spans array<struct<start:bigint,end:bigint>>, kept_text string"


def _over(best: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``best`` (minimum or maximum) of each ``size`` neighbouring values."""
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        values = best(values[:-step], values[step:])
        reach += step
    return values


class _Windows:
    """The runs of ``size`` words of a block's texts."""

    def __init__(self, rows: pa.Table, size: int) -> None:
        self.data, offsets = words.text_bytes(texts(rows))
        self.starts, self.ends, self.first = words.spans(self.data, offsets, words.SPACED)
        self.size, self.reach = size, size - min(size, _ANCHOR_WORDS) + 1
        self.hashes = words.PrefixHash(words.keys(self.data, self.starts, self.ends))
        row = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        self.whole = row[:max(0, len(row) - size + 1)] == row[size - 1:]  # lies in one text

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """For each window the hash of its anchor, 0 where it runs over a text's end, and those of all anchors by place."""
        if not self.whole.any():
            return np.zeros(len(self.whole), np.uint64), np.zeros(0, np.uint64)
        runs = self.hashes.runs(self.size - self.reach + 1)
        least = np.where(self.whole, _over(np.minimum, runs, self.reach), np.uint64(0))
        edge = np.zeros(self.reach - 1, np.uint64)
        return least, runs[_over(np.maximum, np.concatenate((edge, least, edge)), self.reach) == runs]


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    known = np.append(np.sort(known), np.uint64(0))
    return known[np.searchsorted(known[:-1], values)] == values


def _factors(found: np.ndarray, size: int, n: int) -> np.ndarray:
    """Marks the words of all factors, where ``found`` tells which windows occur elsewhere."""
    change = np.zeros(n + 1, np.int64)
    at = np.flatnonzero(found)
    change[at] += 1
    change[at + size] -= 1
    return np.cumsum(change[:-1]) > 0


def find_repeats(documents: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with ``n_words``, ``spans`` and ``kept_text``, for each whole text.

    ``spans`` are the stretches (numbers of the first word and of the one
    after the last) covered by runs of ``window_words`` words that start
    anywhere else in the corpus too, in the same text included.
    ``kept_text`` holds all other words with one space between them.  Every
    copy of a passage is cut, also the first.  Words lie between ASCII white
    space and are compared as they are, by 64-bit hashes of whole runs.  Null
    and empty texts have no words and an empty ``kept_text``.  Repeated rows
    are copies of each other.  Columns of these names are replaced.
    """
    added = StructType.fromDDL(_ADDED)
    kept = [name for name in documents.columns if name.lower() not in {n.lower() for n in added.names}]
    blocks = Blocks(documents.select(kept))

    def anchors(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(_Windows(rows, window_words).anchors()[1], return_counts=True)

    def windows(rows: pa.Table, known: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        own = _Windows(rows, window_words)
        asked = own.whole & _among(own.anchors()[0], known[0])
        return np.unique(own.hashes.runs(window_words)[asked], return_counts=True)

    def factor(block: int, rows: pa.Table, known: tuple[np.ndarray, np.ndarray]) -> pa.Table:
        own = _Windows(rows, window_words)
        covered = _factors(own.whole & _among(own.hashes.runs(window_words), known[0]), window_words, len(own.starts))
        edge = np.diff(np.concatenate(([0], covered, [0])))
        # Two factors may touch where one text ends and the next begins.
        inner = own.first[1:-1]
        inner = np.unique(inner[(inner > 0) & (inner < len(covered))])
        inner = inner[covered[inner - 1] & covered[inner]]
        start, end = (np.sort(np.concatenate((np.flatnonzero(edge == k), inner))) for k in (1, -1))
        row = np.searchsorted(own.first, start, "right") - 1
        spans = pa.StructArray.from_arrays([pa.array(start - own.first[row]), pa.array(end - own.first[row])], ["start", "end"])
        spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(own.first))).astype(np.int32)), spans)
        before = np.concatenate(([0], np.cumsum(~covered)))
        left = words.joined(own.data, own.starts[~covered], own.ends[~covered], before[own.first])
        return pa.table({"row": rows["row"], "n_words": np.diff(own.first), "spans": spans, "kept_text": left.cast(pa.string())})

    repeated = blocks.totals(windows, 2, blocks.totals(anchors, 2))
    out = blocks.each(factor, StructType([StructField("row", blocks.rows.schema["row"].dataType), *added.fields]), repeated)
    return out.select("row.*", *added.names)


def repeat_report(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` its number of words, how many of them repeated passages cover, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return find_repeats(documents.select("doc_id", "text")).select(
        "doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))
