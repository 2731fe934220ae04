"""Groups near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Distinct fingerprints are spread over shards by vantage-point trees: a node
parts them by their distance to one of them, and a search enters both sides
only where the triangle inequality leaves a match possible on either.

Distances between unrelated 64-bit fingerprints crowd around 32, where a
search with a reach of 3 would enter most branches.  Two fingerprints with at
most 3 differing bits differ in at most one bit of some half, though, so one
tree over each half, searched with a reach of 1, finds every pair and enters
few branches.  Whole fingerprints decide in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm import words
from tillstream.operators.components import connected_components
from tillstream.session import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_ALL = (1 << 64) - 1
_HALVES = (_ALL >> 32, _ALL ^ _ALL >> 32)

#: Fingerprints that shape the trees over the shards; all are searched.
TREE_SAMPLE = 50_000
#: Fingerprints of a shard, about, and of a leaf inside it.
SHARD_SIZE, LEAF_SIZE = 1 << 14, 128
_COMPARED_AT_ONCE = 1 << 20
#: Fingerprints that one task takes through the trees.
_ROUTED_AT_ONCE = 1 << 14


def _shingle_hashes(text: bytes, size: int) -> list[int]:
    found = text.lower().split()  # of bytes: only A-Z, and only at ASCII white space
    runs = zip(*(found[k:] for k in range(size))) if len(found) > size else [found] if found else []
    return [*map(partial(xxhash.xxh64_intdigest, seed=_SEED), map(b" ".join, runs))]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each group of ``counts`` consecutive 64-bit hashes, the bits that are set in over half of them."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    # Eight bits are summed at once, in the bytes of a word, over at most 255 hashes.
    parts = -(-counts[full] // 255)
    first = np.cumsum(parts) - parts
    starts = np.cumsum(counts[full]) - counts[full]
    cuts = np.repeat(starts, parts) + 255 * (np.arange(parts.sum()) - np.repeat(first, parts))
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, cuts).view(np.uint8).reshape(-1, 8)
        ones = np.add.reduceat(sums, first, axis=0, dtype=np.int64)
        for byte in range(8):
            out[full] |= (2 * ones[:, byte] > counts[full]).astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def with_fingerprint(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with the SimHash ``fingerprint`` of each whole text, as a signed 64-bit number.

    A text of fewer words is one shingle; a null text or one without words
    has fingerprint 0.  A column of this name is replaced.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.RecordBatch], dict]]:
        for piece in words.pieces(batches):
            hashes = [np.array(_shingle_hashes(t.encode(), shingle_words), np.uint64) if t else np.zeros(0, np.uint64)
                      for t in piece["text"].to_pylist()]
            counts = np.array([*map(len, hashes)], np.int64)
            yield [piece], {"fingerprint": majority_bits(np.concatenate(hashes), counts).view(np.int64)}

    return words.with_columns(documents, "fingerprint bigint", work)


class VantageTree:
    """Splits fingerprints by their distance, within the bits of ``mask``, to vantage points among them."""

    def __init__(self, points: np.ndarray, mask: int, reach: int, leaf: int) -> None:
        self.nodes: list[tuple] = []  # vantage point, mask, reach, radius, inner node, outer node; leaves are numbered below 0
        self.leaves = 0
        self.root = self._grow(points, mask, reach, leaf, 0)

    def _grow(self, points: np.ndarray, mask: int, reach: int, leaf: int, depth: int) -> int:
        if len(points) > leaf and depth < 48:
            far = np.bitwise_count((points ^ points[0]) & np.uint64(mask))
            if not far.any() and mask != _ALL:  # all are equal here, so the other bits must tell
                return self._grow(points, _ALL, MAX_BITS, leaf, depth + 1)
            if far.any():
                radius = int(min(np.median(far), far.max() - 1))
                self.nodes.append(())
                node = len(self.nodes) - 1
                sides = [self._grow(x, mask, reach, leaf, depth + 1) for x in (points[far <= radius], points[far > radius])]
                self.nodes[node] = (points[0], np.uint64(mask), reach, radius, *sides)
                return node
        self.leaves += 1
        return -self.leaves

    def route(self, points: np.ndarray, search: bool) -> Iterator[tuple[int, np.ndarray]]:
        """Leaves with the numbers of the points that belong there or, for a search, that may have matches there."""
        todo = [(self.root, np.arange(len(points)))]
        while todo:
            node, own = todo.pop()
            if node < 0:
                yield -1 - node, own
            elif len(own):
                vantage, mask, reach, radius, inner, outer = self.nodes[node]
                far = np.bitwise_count((points[own] ^ vantage) & mask).astype(np.int64)
                slack = reach if search else 0
                todo += [(inner, own[far - slack <= radius]), (outer, own[far + slack > radius])]


def _links(points: np.ndarray, queries: np.ndarray, mask: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest over all pairs of a point and a query that differ in at most ``MAX_BITS`` bits."""
    both, codes = np.unique(np.concatenate((points, queries)), return_inverse=True)
    p, q = codes[:len(points)], codes[len(points):]
    label = np.arange(len(both))
    tree = VantageTree(points, mask, 1, LEAF_SIZE)
    homes = dict(tree.route(points, search=False))
    for leaf, own in tree.route(queries, search=True):
        home = homes.get(leaf, own[:0])
        rows = max(1, _COMPARED_AT_ONCE // max(1, len(home)))
        for k in range(0, len(own) if len(home) else 0, rows):
            i, j = np.nonzero(np.bitwise_count(queries[own[k:k + rows], None] ^ points[home]) <= MAX_BITS)
            _join(label, q[own[k + i]], p[home[j]])
    linked = np.flatnonzero(label != np.arange(len(both)))
    return both[linked], both[label[linked]]


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Makes ``label``, the smallest member of each group, hold for groups joined by the pairs too."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def _near(fingerprints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect whatever differs in at most ``MAX_BITS`` bits."""
    count = fingerprints.count()
    part = F.pmod(F.xxhash64("fingerprint"), F.lit(count // TREE_SAMPLE + 1)) == 0
    sample = np.array([r[0] for r in fingerprints.where(part).select("fingerprint").collect()], np.int64).view(np.uint64)
    size = max(2, SHARD_SIZE * len(sample) // max(1, count))
    trees = [VantageTree(sample, mask, 1, size) for mask in _HALVES]

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            for half, tree in enumerate(trees):
                for search in (False, True):
                    for leaf, own in tree.route(points, search):
                        yield pd.DataFrame({"shard": 2 * leaf + half, "search": search, "fingerprint": points[own].view(np.int64)})

    def links(shard: pd.DataFrame) -> pd.DataFrame:
        points, search = shard["fingerprint"].to_numpy(np.int64).view(np.uint64), shard["search"].to_numpy(bool)
        a, b = _links(points[~search], points[search], _HALVES[shard["shard"].iloc[0] % 2])
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (fingerprints.select("fingerprint").repartition(count // _ROUTED_AT_ONCE + 1).mapInPandas(spread, "shard int, search boolean, fingerprint bigint")
            .groupBy("shard").applyInPandas(links, "a bigint, b bigint"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` without the texts, but with ``fingerprint``, ``component`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most 3 bits.
    ``component`` names the group that links connect, and ``component_id`` is
    its smallest ``doc_id``.  Null texts and texts without words share
    fingerprint 0 and are linked like any others.  Repeated rows stay.  A
    null ``doc_id`` counts as the largest.  Columns of these names are
    replaced.
    """
    shared_dir(documents.sparkSession)
    rows = with_fingerprint(documents.drop("component", "component_id"), shingle_words).drop("text").checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")).checkpoint()
    groups = connected_components(_near(distinct))
    of = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("component")).checkpoint()
    least = of.groupBy("component").agg(F.min("_first").alias("component_id"))
    return rows.join(of.drop("_first").join(least, "component"), "fingerprint")


def near_duplicate_report(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` as 16 hexadecimal digits, and ``component_id`` of every row."""
    return near_duplicates(documents.select("doc_id", "text")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that with the smallest ``doc_id``.

    Where several different texts of a group share that id, their hashes
    decide; of rows with equal id and text, any one stays.
    """
    row = words.unused(documents, "row")
    marked = documents.withColumn(row, F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.xxhash64("text")))
    groups = near_duplicates(marked.select("doc_id", "text", F.col(row).alias("row")), shingle_words)
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias(row))
    return marked.join(first.select(row), row).dropDuplicates([row]).select(documents.columns)
