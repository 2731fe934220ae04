"""Words of whole Arrow text columns, found and hashed with numpy instead of row by row.

A text column reaches a Python task as one UTF-8 buffer and row offsets.
Working on that buffer keeps the cost per word at a few nanoseconds and needs
no Python object for any word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes that are worked on at once; a longer text is a piece of its own.
PIECE_BYTES = 512 << 10
#: Rows that Spark hands to a Python task at once.  Its own default fits short rows, not whole texts.
BATCH_ROWS = 500

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
#: Words between ASCII white space.
SPACED = ~WHITE
#: Words of ASCII digits, letters and every character beyond ASCII.
ALPHANUMERIC = np.ones(256, bool)
ALPHANUMERIC[:0x30] = ALPHANUMERIC[0x3A:0x41] = ALPHANUMERIC[0x5B:0x61] = ALPHANUMERIC[0x7B:0x80] = False

#: Lower-cases A-Z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first ``n`` powers, modulo 2**64, of the hash base ("up") or of its inverse ("down")."""
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its n+1 row offsets; null counts as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of whole rows with at most ``size`` bytes of text, or one longer row."""
    for batch in batches:
        ends = np.cumsum(np.diff(text_bytes(batch[column])[1]))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def spans(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and for each row (n+1 values) the number of words before it."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = np.concatenate(([False], letters[data], [False]))
    full = offsets[:-1] < offsets[1:]
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task.

    Two given words share one with a chance of about 2**-64.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _power("up", len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", len(data) + 1)[starts])


class PrefixHash:
    """64-bit hashes of runs of consecutive words, from the words' own keys."""

    def __init__(self, keys: np.ndarray) -> None:
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(keys * _power("up", len(keys)))))

    def runs(self, size: int) -> np.ndarray:
        """The hash of ``size`` words from each word on."""
        n = len(self.sums) - size
        return mix((self.sums[size:] - self.sums[:n]) * _power("down", n)) if n > 0 else np.zeros(0, np.uint64)

    def blocks(self, size: int, end: int) -> np.ndarray:
        """The hashes of the neighbouring blocks of ``size`` words that lie before word ``end``."""
        cuts = self.sums[:end + 1:size]
        return np.diff(cuts) * _power("down", end + 1)[::size][:len(cuts) - 1]


def joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> pa.Array:
    """Each row's words with one space between them.  ``first`` counts the words before each row, as in :func:`spans`."""
    width = ends - starts + 1
    last = np.zeros(len(starts), bool)
    last[first[1:][first[:-1] < first[1:]] - 1] = True
    width[last] -= 1
    to = np.concatenate(([0], np.cumsum(width)))
    out = data[np.repeat(starts - to[:-1], width) + np.arange(to[-1])]
    out[to[1:][~last] - 1] = 0x20
    kind = np.int32 if to[-1] < 2**31 else np.int64
    array = pa.StringArray if kind is np.int32 else pa.LargeStringArray
    return array.from_buffers(len(first) - 1, pa.py_buffer(to[first].astype(kind)), pa.py_buffer(out))


def per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each row's words; ``first`` is the third result of :func:`spans`."""
    sums = np.concatenate(([0], np.cumsum(values)))
    return sums[first[1:]] - sums[first[:-1]]


def unused(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``_name``, ``__name`` and so on that is no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def _column(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def with_columns(df: DataFrame, added: str,
                 work: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[list[pa.RecordBatch], dict]]]) -> DataFrame:
    """``df`` with columns that ``work`` computes in Arrow batches, one row for each input row.

    ``added`` declares the new columns as DDL.  ``work`` gets the batches of a
    partition and yields input rows with their new columns.  A column of
    ``df`` with the name of a new one is replaced.  The session's Arrow
    batches are limited to ``BATCH_ROWS`` rows if they were larger.
    """
    conf, rows_setting = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(rows_setting)) <= BATCH_ROWS:
        conf.set(rows_setting, str(BATCH_ROWS))
    new = StructType.fromDDL(added)
    kept = [f for f in df.schema.fields if f.name.lower() not in {n.lower() for n in new.names}]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = {f.name: to_arrow_type(f.dataType) for f in new.fields}
        for rows, columns in work(batches):
            at = 0
            for batch in rows:
                own = [_column(columns[n][at:at + batch.num_rows], kinds[n]) for n in kinds]
                at += batch.num_rows
                yield pa.RecordBatch.from_arrays([batch[n] for n in names] + own, names + list(kinds))

    return df.mapInArrow(run, StructType(kept + new.fields))
