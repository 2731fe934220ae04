"""Finds what documents have in common without bringing equal items of all documents together.

Documents are dealt into blocks of about equal size, so copies of one text end
up in many blocks.  Each block lists its distinct items once, with the number
of times it holds them.  The lists are cut up by item, added up over all blocks
and sent back to the blocks that hold the items.  However common an item is,
it is sent once for each block.
"""

from __future__ import annotations

from collections.abc import Callable
from copy import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a block, about.  A longer text makes its block as much larger.
BLOCK_BYTES = 4 << 20
_SENT = "part long, block long, keys binary, counts binary"
_BACK = "block long, keys binary, counts binary"


class Blocks:
    """The rows of ``documents``, each as a struct ``row``, dealt into blocks by ``doc_id`` and text."""

    def __init__(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        size = documents.select(F.sum(F.octet_length("text"))).first()[0] or 0
        self.count = size // block_bytes + 1
        self.rows = documents.select(F.struct(*documents.columns).alias("row"),
                                     F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count)).alias("block"))

    def holding(self, rows: DataFrame) -> Blocks:
        """The same blocks with other ``rows``, which have the columns ``row`` and ``block``."""
        other = copy(self)
        other.rows = rows
        return other

    def totals(self, items: Callable[..., tuple[np.ndarray, np.ndarray]], least: int, *known: DataFrame) -> DataFrame:
        """Those of the items of each block that all blocks together hold at least ``least`` times, with their totals.

        An item's total is negative in one of its blocks, which can answer for it.

        ``items`` gets the rows of a block and, for each table of ``known``
        (results of this method), the keys and totals that concern the block.
        It returns distinct 64-bit keys and their counts in the block.
        """
        parts = self.count

        def send(block: int, rows: pa.Table, *found: tuple[np.ndarray, np.ndarray]) -> pa.Table:
            keys, counts = items(rows, *found)
            part = (keys >> np.uint64(20)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            at = np.flatnonzero(np.diff(part[order], prepend=parts))
            cut = lambda a: [x.tobytes() for x in np.split(a[order], at[1:])] if len(at) else []
            return pa.table({"part": part[order][at].astype(np.int64), "block": np.full(len(at), block),
                             "keys": pa.array(cut(keys), pa.binary()), "counts": pa.array(cut(counts.astype(np.int64)), pa.binary())})

        def add_up(sent: pa.Table) -> pa.Table:
            keys, counts = received(sent)
            order = np.argsort(keys, kind="stable")
            first = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
            total = np.zeros(len(keys), np.int64)
            total[order] = np.add.reduceat(counts[order], np.flatnonzero(first))[np.cumsum(first) - 1]
            common = total >= least
            total[order[first]] *= -1
            ends = np.cumsum([len(k) // 8 for k in sent["keys"].to_pylist()])[:-1]
            back = [(b, k[c].tobytes(), t[c].tobytes()) for b, k, t, c in zip(
                sent["block"].to_pylist(), *(np.split(a, ends) for a in (keys, total, common))) if c.any()]
            return pa.table([pa.array(x, kind) for x, kind in zip(zip(*back) if back else ((), (), ()), (pa.int64(), pa.binary(), pa.binary()))],
                            names=["block", "keys", "counts"])

        return self.each(send, _SENT, *known).groupBy("part").applyInArrow(add_up, _BACK)

    def each(self, work: Callable[..., pa.Table], schema: str, *known: DataFrame) -> DataFrame:
        """``work`` on every block: it gets its number, its rows and what each table of ``known`` holds for it."""
        if not known:
            return self.rows.groupBy("block").applyInArrow(lambda key, rows: work(key[0].as_py(), rows), schema)
        told, depth = known[0].withColumn("level", F.lit(0)), len(known)
        for level, more in enumerate(known[1:], 1):
            told = told.unionByName(more.withColumn("level", F.lit(level)))

        def run(key: tuple, rows: pa.Table, told: pa.Table) -> pa.Table:
            levels = told["level"].to_numpy()
            return work(key[0].as_py(), rows, *(received(told.filter(pa.array(levels == k))) for k in range(depth)))

        return self.rows.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(run, schema)


def received(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All keys and counts of the rows."""
    return tuple(np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in (("keys", np.uint64), ("counts", np.int64)))


def texts(rows: pa.Table, column: str = "text") -> pa.Array:
    """The texts in a column of a block's rows."""
    text = pc.struct_field(rows["row"], column).combine_chunks()
    return text if isinstance(text, pa.Array) else pa.concat_arrays(text.chunks)
