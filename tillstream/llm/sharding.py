"""Deals documents into shards of equally many rows and keeps linked documents together.

Documents with equal texts are linked.  Starting from a random shard, the
members of each group gather in rounds in the shard that holds most of them,
or in another if that one is full, until no shard has room for a group that is
still apart.  Documents without links then fill every shard to its exact size.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.session import shared_dir

SHARDS = 40
#: Bytes of a document besides its text.
ROW_BYTES = 16
#: Low bits of a group's turn that are first left out when turns are added up, and then looked at where a shard gets full.
_TURN_BITS = (20, 10, 0)
_HASH_BITS = 30
#: Groups of more than this part of a shard are placed first, one by one.
_LARGE = 16
_BLOCK_ROWS = 2000


def _draw(parts: int, *columns: str, seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(parts)).cast("int")


def _pick(values: list[int], at: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), at)


def _place(sizes: list[tuple[int, int]], free: list[int]) -> dict[int, list[tuple[int, int]]]:
    """Shards and numbers of rows for each group, the largest first.  Groups that fit nowhere take as few shards as they can."""
    placed = {}
    for group, n in sorted(sizes, key=lambda x: (-x[1], x[0])):
        placed[group] = []
        while n:
            fits = [k for k, places in enumerate(free) if places >= n]
            to = min(fits, key=free.__getitem__) if fits else free.index(max(free))
            part = min(n, free[to])
            placed[group].append((to, part))
            free[to] -= part
            n -= part
    return placed


def _fill(asking: DataFrame, free: list[int]) -> list[int]:
    """The turn before which the groups that ask for each shard fit into it.  ``free`` is updated."""
    end, begin, width = [1 << 62] * len(free), [0] * len(free), 1 << 62
    for bits in _TURN_BITS:
        near = asking.where((F.col("turn") >= _pick(begin, F.col("lot"))) & (F.col("turn") - _pick(begin, F.col("lot")) < width))
        wishes: dict[int, list] = {}
        for r in near.groupBy("lot", F.shiftright("turn", bits).alias("turns")).agg(F.sum("total").alias("n")).collect():
            wishes.setdefault(r["lot"], []).append((r["turns"], r["n"]))  # about 1,000 rows for each shard and size
        begin, width = [1 << 62] * len(free), 1 << bits
        for to, turns in wishes.items():
            for turn, n in sorted(turns):
                if n > free[to]:
                    end[to] = begin[to] = turn << bits
                    break
                free[to] -= n
        if min(begin) == 1 << 62:
            break
    return end


def _gather(groups: DataFrame, free: list[int]) -> list[DataFrame]:
    """Groups with the shard (``lot``) that each gathers in, without those that no shard has room for.

    Members that have not gathered yet take no places.  ``free`` is updated.
    Every round fills shards up to the first group that no longer fits, so
    only smaller ones ask for them again.
    """
    gathered = []
    for k in count(1):
        fits = lambda shard: _pick(free, shard) >= F.col("total")
        holding = F.array_max(F.filter("held", lambda x: fits(x["origin"])))["origin"]
        open_ = F.filter(F.array(*map(F.lit, range(len(free)))), fits)
        drawn = F.get(open_, F.pmod(F.xxhash64(F.lit(-k), "group"), F.greatest(F.size(open_), F.lit(1))).cast("int"))
        # Larger groups go first, those of about one size in an order drawn for each round.
        turn = F.shiftleft((64 - F.floor(F.log2("total"))).cast("long"), _HASH_BITS) + _draw(1 << _HASH_BITS, "group", seed=k)
        asking = groups.select("group", "total", "held", F.coalesce(holding, drawn).alias("lot"), turn.alias("turn")).where(
            "lot is not null").checkpoint()
        places = sum(free)
        goes = F.col("turn") < _pick(_fill(asking, free), F.col("lot"))
        if sum(free) == places:  # no group is left that fits
            return gathered
        gathered.append(asking.where(goes).select("group", "held", "lot"))
        groups = asking.where(~goes)


def _rank(rows: DataFrame, key: str, count: int) -> DataFrame:
    """``rows`` with their ``rank`` from 0 within ``key``.  No task sees more than a block of a key."""
    rows = rows.withColumn("_block", _draw(count // _BLOCK_ROWS + 1, "_row", seed=-1))
    sizes = rows.groupBy(key, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(key, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(key, "_block").orderBy("_row"))
    return rows.withColumn("_inside", inside).join(sizes, [key, "_block"]).withColumn(
        "rank", F.col("_before") + F.col("_inside") - 1).drop("_block", "_inside", "_before")


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per row ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0, without gaps).

    Shards differ by one row at most.  Texts are equal if their 64-bit hashes
    are; a null text counts as empty.  Repeated rows and rows without id are
    rows like others.  A group is spread over several shards only if none has
    room for it.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
                            F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"))
    rows = rows.withColumn("_row", F.monotonically_increasing_id()).withColumn("origin", _draw(shards, "_row")).checkpoint()
    every = rows.count()
    size = [every // shards + (k < every % shards) for k in range(shards)]
    cells = rows.groupBy("group", "origin").agg(F.count(F.lit(1)).alias("n"))
    member = F.struct("n", F.xxhash64("group", "origin").alias("tie"), "origin")
    groups = cells.groupBy("group").agg(F.sum("n").alias("total"), F.collect_list(member).alias("held")).where("total > 1").checkpoint()

    free, large = [*size], F.col("total") * _LARGE > every // shards
    placed = _place([tuple(r) for r in groups.where(large).select("group", "total").collect()], free)  # about _LARGE rows for each shard
    # Rows are ranked in lots: one for each shard, one for each group that is spread, and last the rows that go where places are left.
    spread = {shards + k: group for k, group in enumerate(g for g, parts in placed.items() if len(parts) > 1)}
    lot_of = {g: parts[0][0] for g, parts in placed.items()} | {g: lot for lot, g in spread.items()}
    rest = shards + len(spread)
    lots = groups.join(F.broadcast(spark.createDataFrame([*lot_of.items()], "group bigint, lot int")), "group").select("group", "held", "lot")
    for gathered in _gather(groups.where(~large), free):
        lots = lots.union(gathered)
    lots = lots.select("group", "lot", F.explode("held.origin").alias("origin"))
    ranked = _rank(rows.join(lots, ["group", "origin"], "left").withColumn("lot", F.coalesce("lot", F.lit(rest))).checkpoint(), "lot", every)

    parts = {lot: placed[group] for lot, group in spread.items()}
    apart = [sum(n for p in parts.values() for to, n in p if to == k) for k in range(shards)]
    parts |= {k: [(k, size[k] - free[k] - apart[k])] for k in range(shards)} | {rest: [*enumerate(free)]}
    pieces, filled = [], [0] * shards
    for lot, of_lot in parts.items():
        start = 0
        for to, n in of_lot:
            pieces.append((lot, start, start + n, to, filled[to] - start))
            start, filled[to] = start + n, filled[to] + n
    pieces = F.broadcast(spark.createDataFrame(pieces, "of bigint, start bigint, end bigint, shard int, shift bigint"))
    return ranked.join(pieces, (F.col("lot") == F.col("of")) & (F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("end"))).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") + F.col("shift")).alias("slot"))


def sharding_report(documents: DataFrame) -> DataFrame:
    """:func:`assign_shards` over 40 shards, with the law that their sizes keep."""
    return assign_shards(documents).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                           F.lit(None).cast("int").alias("grown_shard"))
