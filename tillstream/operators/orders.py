"""Order lists and order detail."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import business_date, in_days, prune_months
from tillstream.functions.money import money, money_sum
from tillstream.operators.lookup import left_lookup
from tillstream.session import shared_dir

ORDER_COLUMNS = ["id", "customer_id", "total_amount", "order_date", "is_walk_in"]
WALK_IN = "Walk-in"


def _with_customer_name(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return left_lookup(orders.select(*ORDER_COLUMNS), "customer_id", customers, "id",
                       {"name": "customer_name"})


def _newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc_nulls_last("order_date"), F.desc("id"))


def _between(orders: DataFrame, first, last) -> DataFrame:
    return prune_months(orders, first, last).where(in_days("order_date", first, last))


def orders_by_date(orders: DataFrame, customers: DataFrame, day) -> DataFrame:
    """The orders of one day with the customer's name, newest first."""
    return _newest_first(_with_customer_name(_between(orders, day, day), customers))


def orders_today(orders: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """The orders of the outlet's business date at the UTC instant ``as_of``."""
    return orders_by_date(orders, customers, business_date(as_of))


def orders_by_range(orders: DataFrame, customers: DataFrame, first, last) -> DataFrame:
    """The orders of a range of days with the customer's name, newest first."""
    return _newest_first(_with_customer_name(_between(orders, first, last), customers))


def range_orders(orders: DataFrame, customers: DataFrame, first, last, ordered: bool = True) -> DataFrame:
    """The range report's order list: the name follows the customer row, 'Walk-in' when missing."""
    named = _with_customer_name(_between(orders, first, last), customers)
    out = named.select("id", "order_date", "total_amount",
                       F.coalesce("customer_name", F.lit(WALK_IN)).alias("customer_name"))
    return _newest_first(out) if ordered else out


def orders_recent(orders: DataFrame, customers: DataFrame, k: int = 100) -> DataFrame:
    """The k most recent orders with customer names.

    The top-k cut runs first (a bounded TakeOrderedAndProject) and its k rows
    are kept; only their customers are then looked up, through a semi-join.
    """
    if k < 0:
        raise ValueError("k must be zero or more")
    shared_dir(orders.sparkSession)
    top = _newest_first(orders.select(*ORDER_COLUMNS)).limit(k).checkpoint()
    wanted = customers.join(top.select(F.col("customer_id").alias("id")), "id", "left_semi")
    return _newest_first(_with_customer_name(top, wanted))


def order_details(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame,
                  deals: DataFrame) -> DataFrame:
    """Every order with its customer contact and lines, one row per line (position 0 when none)."""
    lines = items.select(F.col("order_id").alias("id"), F.col("id").alias("line_id"), "product_id",
                         "deal_id", "quantity", "unit_price", "total_price")
    named = left_lookup(orders.select(*ORDER_COLUMNS), "customer_id", customers, "id",
                        {"name": "customer_name", "phone": "customer_phone", "address": "customer_address"})
    joined = named.join(lines, "id", "left")
    w = Window.partitionBy("id").orderBy("line_id")
    pos = F.when(F.col("line_id").isNull(), F.lit(0)).otherwise(F.row_number().over(w))
    joined = joined.withColumn("position", pos.cast("int"))
    joined = left_lookup(joined, "product_id", products, "id",
                         {"name": "product_name", "category": "product_category"})
    joined = left_lookup(joined, "deal_id", deals, "id",
                         {"name": "deal_name", "description": "deal_description"})
    return joined.select(F.col("id").alias("order_id"), "order_date", "total_amount", "is_walk_in",
                         "customer_id", "customer_name", "customer_phone", "customer_address",
                         "position", "line_id", "product_id", "deal_id", "quantity", "unit_price",
                         "total_price", "product_name", "product_category", "deal_name",
                         "deal_description")


def basket_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each order's total recomputed from its lines (price x quantity) beside the stored total."""
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        money_sum(F.col("unit_price") * F.col("quantity")).alias("line_sum"))
    out = orders.select(F.col("id").alias("order_id"), F.col("total_amount").alias("stored_total")) \
        .join(per_order, "order_id", "left")
    line_sum = money(F.coalesce("line_sum", F.lit(0)))
    return out.select("order_id", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                      line_sum.alias("line_sum"), "stored_total",
                      (line_sum == F.col("stored_total")).alias("matches"))
