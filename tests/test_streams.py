"""Streams over small made-up rows: replays, batches that run again, and merged sinks."""

import datetime as dt
import os
import random
from decimal import Decimal

from tillstream.sources import schemas
from tillstream.operators.baskets import replay_baskets
from tillstream.streaming import carts, hourly, sink

AT = dt.datetime(2024, 5, 1, 12, tzinfo=dt.timezone.utc)


def request(k: int, minutes: int = 0, quantity: int = 1) -> tuple:
    at = AT + dt.timedelta(minutes=k)
    return k, at, at + dt.timedelta(minutes=minutes), True, None, [("product", 7, quantity, Decimal("2.50")), ("deal", 1, 1, Decimal("9.00"))]


def empty(spark, *names):
    return [spark.createDataFrame([], schemas.ALL[name]) for name in names]


def arrive(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_merged_batches_give_the_same_sums_from_few_folders(spark, scratch_dir):
    hour = dt.datetime(2024, 5, 1, 12)
    path = f"{scratch_dir}/sink"
    for n in range(23):
        for _ in range(2 if n in (10, 20, 22) else 1):  # some batches run twice
            sink.merge_batches(spark, path, n, hourly.SINK_SCHEMA, hourly._added_up)
            rows = spark.createDataFrame([(hour, 1, Decimal(n)), (hour + dt.timedelta(hours=n), 2, Decimal(1))],
                                         "hour_start timestamp_ntz, order_count bigint, sales decimal(18,2)")
            sink.write_batch(rows, path, n)
    out = {r.hour_start: r for r in hourly.current_hourly_sales(spark, path).collect()}
    assert out[hour].order_count == 25 and out[hour].sales == sum(range(23)) + 1 and len(out) == 23
    folders = {os.path.dirname(f) for f in sink.read_batches(spark, path, hourly.SINK_SCHEMA).inputFiles()}
    assert len(folders) == 5  # two of ten batches each, and three single ones


def test_carts_are_replayed_where_their_state_lies(spark, scratch_dir, monkeypatch):
    """Each batch is written as it leaves the state, without another shuffle, and ends as the batch replay does."""
    plans, write = [], carts.write_batch

    def watched(df, *where):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *where)

    monkeypatch.setattr(carts, "write_batch", watched)
    pick, at = random.Random(3), dt.datetime(2024, 5, 1, 12)
    rows = []
    for seq in range(1, 1500):
        action = pick.choice(["add", " ADD", "add", "add", "decrement", "decrement", "remove", "clear", "checkout", None])
        item = (None, None) if action == "clear" else (pick.choice(["product", "deal"]), pick.randint(1, 3))
        rows += [(pick.randint(1, 90), seq, at, action, *item)] * pick.choice([1, 1, 1, 2])
    pick.shuffle(rows)
    menu = [spark.createDataFrame([(k, "x", Decimal(k), True) for k in (1, 2, 3)], "id long, name string, price decimal(18,2), is_active boolean")] * 2
    for k in range(3):
        arrive(spark, f"{scratch_dir}/in", rows[k::3], schemas.CART_EVENTS)
    carts.cart_baskets_stream(carts.read_cart_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/sink", f"{scratch_dir}/checkpoint").awaitTermination()
    found = carts.current_baskets(spark, f"{scratch_dir}/sink", *menu).collect()
    assert len(found) > 100 and found == replay_baskets(spark.createDataFrame(rows, schemas.CART_EVENTS), *menu).collect()
    assert len(plans) == 3 and not any("Exchange" in plan for plan in plans)
