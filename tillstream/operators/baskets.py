"""Cart contents rebuilt from till events, and products bought together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.operators.dealing import tasks_for
from tillstream.session import shared_dir


def active_menu(products: DataFrame, deals: DataFrame) -> DataFrame:
    """(item_type, item_id, unit_price) of every active product and deal."""
    def part(df, kind):
        return df.where(F.col("is_active") == F.lit(True)).select(
            F.lit(kind).alias("item_type"), F.col("id").alias("item_id"), F.col("price").alias("unit_price"))
    return part(products, "product").unionByName(part(deals, "deal"))


def normalized_events(events: DataFrame) -> DataFrame:
    """Events as :func:`known_events` makes them, dealt out by cart, so that the replay needs no further shuffle."""
    return known_events(events.repartition(tasks_for(events), "cart_id"))


def known_events(events: DataFrame) -> DataFrame:
    """Events with copies removed and the action trimmed and lower-cased; unknown actions dropped."""
    return known_actions(events.dropDuplicates(["cart_id", "seq"]))


def known_actions(events: DataFrame) -> DataFrame:
    """Events with the action trimmed and lower-cased; unknown actions dropped."""
    e = events.withColumn("action", F.lower(F.trim(F.regexp_replace("action", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))))
    return e.where(F.col("action").isin("add", "decrement", "remove", "clear"))


def final_lines(events: DataFrame) -> DataFrame:
    """(cart_id, item_type, item_id, quantity) after replaying normalized events in seq order.

    A clear empties the cart and a remove empties one line, so only the adds
    and decrements after the last of those count.  A decrement on an empty
    line does nothing, so a line is a walk floored at zero, whose end value is
    ``total - least(0, lowest running total)``.
    """
    line_key = ["cart_id", "item_type", "item_id"]
    line = Window.partitionBy(*line_key)
    so_far = line.orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    action, seq = F.col("action"), F.col("seq")
    cleared = F.max(F.when(action == "clear", seq)).over(Window.partitionBy("cart_id"))
    removed = F.max(F.when(action == "remove", seq)).over(line)
    moves = (events.withColumn("_clear", cleared).withColumn("_remove", removed)
             .where(action.isin("add", "decrement"))
             .where(F.col("_clear").isNull() | (seq > F.col("_clear")))
             .where(F.col("_remove").isNull() | (seq > F.col("_remove")))
             .withColumn("_step", F.when(action == "add", F.lit(1)).otherwise(F.lit(-1)))
             .withColumn("_total", F.sum("_step").over(so_far)))
    return moves.groupBy(*line_key).agg(
        (F.sum("_step") - F.least(F.lit(0), F.min("_total"))).cast("bigint").alias("quantity"))


def replay_baskets(events: DataFrame, products: DataFrame, deals: DataFrame) -> DataFrame:
    """Every cart's final lines with quantity above 0 and the item's current price.

    Adds of unknown or inactive items are ignored; because the catalogue does
    not change during a replay, such items never hold a line, so lines are
    joined to the active menu at the end.
    """
    lines = final_lines(normalized_events(events)).where(F.col("quantity") > 0)
    return (lines.join(active_menu(products, deals), ["item_type", "item_id"])
            .select("cart_id", "item_type", "item_id", "quantity", "unit_price")
            .orderBy("cart_id", "item_type", "item_id"))


def voided_items(events: DataFrame, products: DataFrame, deals: DataFrame) -> DataFrame:
    """Per menu item the units added to carts, and how many were taken off again and by what.

    A remove ends a stretch of its line and a clear one of every line.  In a
    stretch the quantity is a walk floored at zero, as in :func:`final_lines`;
    what it ends with went by the remove or the clear, or is still there.
    """
    line_key = ["cart_id", "item_type", "item_id"]
    ahead = lambda *keys: Window.partitionBy(*keys).orderBy("seq").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    action, seq = F.col("action"), F.col("seq")
    moves = (normalized_events(events)
             .withColumn("_clear", F.min(F.when(action == "clear", seq)).over(ahead("cart_id")))
             .withColumn("_remove", F.min(F.when(action == "remove", seq)).over(ahead(*line_key)))
             .where(action.isin("add", "decrement")).withColumn("_end", F.least("_clear", "_remove"))
             .withColumn("_step", F.when(action == "add", F.lit(1)).otherwise(F.lit(-1))))
    so_far = Window.partitionBy(*line_key, "_end").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stretches = moves.withColumn("_total", F.sum("_step").over(so_far)).groupBy(*line_key, "_end").agg(
        F.count_if(action == "add").alias("added"), (F.sum("_step") - F.least(F.lit(0), F.min("_total"))).alias("left"),
        F.first("_remove").alias("_remove"))
    left = lambda by: F.coalesce(F.sum(F.when(by, F.col("left"))), F.lit(0)).cast("bigint")
    removed = F.col("_end") == F.col("_remove")
    carts = stretches.groupBy(*line_key).agg(
        F.sum("added").alias("added"), left(removed).alias("removed"), left(F.col("_end").isNotNull() & ~F.coalesce(removed, F.lit(False))).alias("cleared"),
        left(F.col("_end").isNull()).alias("kept")).where("added > 0")
    units = ["added", "removed", "cleared", "kept"]
    per_item = carts.groupBy("item_type", "item_id").agg(
        *[F.sum(c).alias(c) for c in units], F.count(F.lit(1)).alias("carts"), F.count_if(F.col("kept") == 0).alias("voided_carts"))
    menu = reduce(DataFrame.unionByName, [
        t.where(F.col("is_active") == F.lit(True)).select(F.lit(kind).alias("item_type"), F.col("id").alias("item_id"), "name")
        for kind, t in (("product", products), ("deal", deals))])
    taken_off = F.col("added") - F.col("removed") - F.col("cleared") - F.col("kept")
    return per_item.join(menu, ["item_type", "item_id"]).select(
        "item_type", "item_id", "name", "added", taken_off.alias("decremented"), "removed", "cleared", "kept", "carts", "voided_carts",
        ((F.col("added") - F.col("kept")) / F.col("added").cast("double")).alias("void_share")).orderBy("item_type", "item_id")


def _pair_counts(basket: DataFrame, block: int) -> DataFrame:
    """(product_a, product_b, together) over baskets of (order_id, product_id) rows.

    Baskets pair up through a self-join.  A basket is cut into blocks of about
    ``block`` products, and every two blocks meet under a join key of their
    own, so a very large basket is spread over many tasks while an ordinary
    one is a single block.
    """
    blocks = basket.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("_blocks"))
    rows = basket.join(blocks, "order_id").withColumn("_own", F.pmod(F.xxhash64("product_id"), "_blocks").cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    left = rows.select("order_id", F.col("product_id").alias("product_a"), F.col("_own").alias("_a"), every.alias("_b"))
    right = rows.select("order_id", F.col("product_id").alias("product_b"), every.alias("_a"), F.col("_own").alias("_b"))
    return (left.join(right, ["order_id", "_a", "_b"]).where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together")))


def product_pairs(items: DataFrame, products: DataFrame, min_orders: int = 10, block: int = 1000) -> DataFrame:
    """Pairs of known products on at least ``min_orders`` common orders, with lift.

    Baskets are the distinct (order, product) pairs, checkpointed once in the
    shared checkpoint folder because four steps read them.  A pair can only reach
    ``min_orders`` if both products do, so products below it are dropped
    before pairing.
    """
    shared_dir(items.sparkSession)
    known = products.select(F.col("id").alias("product_id")).distinct()
    basket = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct() \
        .join(known, "product_id").checkpoint()
    n = basket.select("order_id").distinct().count()
    per_product = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    frequent = per_product.where(F.col("orders") >= F.lit(min_orders))
    fb = basket.join(frequent.select("product_id"), "product_id")
    pairs = _pair_counts(fb, block).where(F.col("together") >= F.lit(min_orders))
    oa = frequent.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a"))
    ob = frequent.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b"))
    out = pairs.join(oa, "product_a").join(ob, "product_b")
    lift = (F.col("together").cast("double") * F.lit(float(n))) / (
        F.col("orders_a").cast("double") * F.col("orders_b").cast("double"))
    return out.select("product_a", "product_b", "together", "orders_a", "orders_b",
                      lift.alias("lift")).orderBy("product_a", "product_b")
