"""Live cart contents maintained from a stream of till events.

The stream's state holds each cart's distinct events (a cart has a few dozen),
so events may arrive in any order and in any batch, and a copy delivered
twice counts once.  With each batch the carts it touched are replayed where
their state lies, and their whole content is written as a new version.
Events are ordered by seq whatever their time or arrival, so there is no
watermark that could drop them.  Nothing says when a cart is final, so state
stays; closed carts can be cleared by starting from a new checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators.baskets import active_menu, known_actions
from tillstream.sources import schemas
from tillstream.streaming.sink import merge_batches, read_batches, state_on_disk, write_batch

SINK_SCHEMA = "cart_id bigint, item_type string, item_id bigint, quantity bigint, batch_id int"


def read_cart_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Till events arriving as Parquet files in ``source``, with the declared schema."""
    return (spark.readStream.schema(schemas.CART_EVENTS)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))


def _latest(versions: DataFrame) -> DataFrame:
    """The rows of each cart's last version."""
    last = versions.groupBy("cart_id").agg(F.max("batch_id").alias("batch_id"))
    return versions.join(last, ["cart_id", "batch_id"])


def _lines(events: Column) -> Column:
    """What a cart's events after its last clear leave in it: an array of (item_type, item_id, quantity) with quantities above 0.

    The events are sorted by item and then seq and walked through once.  A
    remove empties the line, and a decrement on an empty line does nothing.
    """
    line = lambda at: F.struct(at["item_type"].alias("item_type"), at["item_id"].alias("item_id"), at["quantity"].alias("quantity"))
    filled = lambda at: F.filter(F.array(line(at)), lambda x: x["quantity"] > 0)

    def step(at: Column, event: Column) -> Column:
        same = at["item_type"].eqNullSafe(event["item_type"]) & at["item_id"].eqNullSafe(event["item_id"])
        before, action = F.when(same, at["quantity"]).otherwise(F.lit(0).cast("bigint")), event["action"]
        after = F.when(action == "add", before + 1).when(action == "decrement", F.greatest(before - 1, F.lit(0))).otherwise(F.lit(0))
        return F.struct(event["item_type"].alias("item_type"), event["item_id"].alias("item_id"), after.cast("bigint").alias("quantity"),
                        F.when(same, at["lines"]).otherwise(F.concat(at["lines"], filled(at))).alias("lines"))

    start = F.expr("""named_struct('item_type', CAST(NULL AS STRING), 'item_id', CAST(NULL AS BIGINT), 'quantity', 0L, 'lines',
        CAST(array() AS ARRAY<STRUCT<item_type: STRING, item_id: BIGINT, quantity: BIGINT>>))""")
    return F.aggregate(F.array_sort(events), start, step, lambda at: F.concat(at["lines"], filled(at)))


def cart_baskets_stream(events: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None):
    """Start maintaining cart contents from the streaming DataFrame ``events``."""
    carts = known_actions(events).groupBy("cart_id").agg(
        F.collect_set(F.struct("item_type", "item_id", "seq", "action")).alias("events"),
        F.max(F.when(F.col("action") == "clear", F.col("seq"))).alias("cleared"))
    valid = F.filter("events", lambda e: F.col("cleared").isNull() | (e["seq"] > F.col("cleared")))
    contents = carts.select("cart_id", _lines(valid).alias("lines"))

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batches(batch.sparkSession, sink, batch_id, SINK_SCHEMA, _latest)
        # An emptied cart gets a version too: one row without an item.
        write_batch(batch.select("cart_id", F.inline_outer("lines")), sink, batch_id)

    with state_on_disk(events.sparkSession):
        return (contents.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
                .trigger(**(trigger or {"availableNow": True})).start())


def current_baskets(spark: SparkSession, sink: str, products: DataFrame, deals: DataFrame) -> DataFrame:
    """Every cart's latest content with quantity above 0 and the current price of each item."""
    latest = _latest(read_batches(spark, sink, SINK_SCHEMA))
    return (latest.join(active_menu(products, deals), ["item_type", "item_id"])
            .select("cart_id", "item_type", "item_id", "quantity", "unit_price")
            .orderBy("cart_id", "item_type", "item_id"))
