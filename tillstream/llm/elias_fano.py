"""Sorted numbers in little more than the space of their gaps, searched without unpacking them."""

from __future__ import annotations

import json
import mmap
import os
import uuid

import numpy as np

_ONE = np.uint64(1)


class EliasFano:
    """A sorted sequence of distinct 64-bit numbers.

    The low bits of each are packed side by side.  The high bits are counted
    in unary: one 0 for each value they can take, after a 1 for each number
    that has it.
    """

    def __init__(self, arrays: dict[str, np.ndarray]) -> None:
        self.low, self.high, self.zeros = arrays["low"], arrays["high"], arrays["zeros"]
        self.size, self.bits = map(int, arrays["shape"])

    @staticmethod
    def pack(numbers: np.ndarray) -> dict[str, np.ndarray]:
        """The arrays that the constructor takes."""
        n, most = len(numbers), int(numbers[-1]) if len(numbers) else 0
        bits = max(0, (most // max(1, n)).bit_length() - 1)
        at = np.arange(n, dtype=np.uint64) * np.uint64(bits)
        value = numbers & np.uint64((1 << bits) - 1)
        low = np.zeros(n * bits // 64 + 2, np.uint64)
        shift = at & np.uint64(63)
        word = (at >> np.uint64(6)).astype(np.int64)
        np.bitwise_or.at(low, word, value << shift)
        np.bitwise_or.at(low, word + 1, (value >> _ONE) >> (np.uint64(63) - shift))
        ones = (numbers >> np.uint64(bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(((most >> bits) + n + 1) // 64 + 1, np.uint64)
        np.bitwise_or.at(high, ones >> 6, _ONE << (ones & 63).astype(np.uint64))
        zeros = np.concatenate(([0], np.cumsum(64 - np.bitwise_count(high).astype(np.int64))))[:-1]
        return {"low": low, "high": high, "zeros": zeros, "shape": np.array([n, bits])}

    def _start(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have smaller high bits, found behind the zero before them."""
        word = np.searchsorted(self.zeros, high - 1, "right") - 1
        left, bits, place = high - 1 - self.zeros[word], ~self.high[word], word * 64
        for half in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(bits & np.uint64((1 << half) - 1))
            beyond = left >= count
            left = left - count * beyond
            bits = np.where(beyond, bits >> np.uint64(half), bits)
            place = place + half * beyond
        return np.where(high > 0, place + 1 - high, 0)

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i.astype(np.uint64) * np.uint64(self.bits)
        word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
        value = (self.low[word] >> shift) | ((self.low[word + 1] << _ONE) << (np.uint64(63) - shift))
        return value & np.uint64((1 << self.bits) - 1)

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each number, or -1 where the sequence lacks it."""
        found = np.full(len(numbers), -1)
        if not self.size:
            return found
        high, low = (numbers >> np.uint64(self.bits)).astype(np.int64), numbers & np.uint64((1 << self.bits) - 1)
        own = np.flatnonzero(high < self.high.size * 64 - self.size)  # values that have a zero of their own
        a, end = self._start(high[own]), np.minimum(self._start(high[own] + 1), self.size)
        b = end.copy()
        while len(open_ := np.flatnonzero(a < b)):  # to the first that is not smaller
            middle = (a[open_] + b[open_]) // 2
            less = self._low(middle) < low[own[open_]]
            a[open_], b[open_] = np.where(less, middle + 1, a[open_]), np.where(less, b[open_], middle)
        hit = np.flatnonzero(a < end)
        hit = hit[self._low(a[hit]) == low[own[hit]]]
        found[own[hit]] = a[hit]
        return found


def save(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Writes arrays into one file that :func:`load` maps.  A repeated task replaces the file with an equal one."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    arrays = {k: np.ascontiguousarray(v) for k, v in arrays.items()}
    at, table = 0, {}
    for name, a in arrays.items():
        table[name] = (a.dtype.str, len(a), at)
        at += -(-a.nbytes // 8) * 8
    head = json.dumps(table).encode()
    part = f"{path}.{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        f.write(len(head).to_bytes(8, "little") + head + b" " * (-len(head) % 8))
        for a in arrays.values():
            f.write(a.tobytes() + b"\0" * (-a.nbytes % 8))
    os.replace(part, path)


def load(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, mapped into memory: only what is used is read."""
    with open(path, "rb") as f:
        data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False)
    n = int.from_bytes(data[:8], "little")
    start = 8 + n + -n % 8
    return {name: np.frombuffer(data, kind, count, start + at) for name, (kind, count, at) in json.loads(data[8:8 + n]).items()}
