"""Further sales and cost views: product demand including deal components,
lines charged at other than the current menu price, and expenses by category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import month_of
from tillstream.functions.money import money_sum
from tillstream.functions.text import category_key
from tillstream.operators.reports import line_items


def _line_days(orders: DataFrame, items: DataFrame) -> DataFrame:
    days = orders.where(F.col("order_date").isNotNull()).select(
        F.col("id").alias("order_id"), F.to_date("order_date").alias("day"))
    return items.join(days, "order_id")


def product_demand(orders: DataFrame, items: DataFrame, deal_items: DataFrame, products: DataFrame) -> DataFrame:
    """Units of each known product needed per day: sold on their own and inside deals
    (deal quantity times the component's quantity, 1 when not given).

    Lines are summed per day and item in one pass, before deals are spread
    over their components.
    """
    sold = (_line_days(orders, items).select("day", "quantity", F.inline(line_items()))
            .groupBy("day", "kind", "id").agg(F.sum("quantity").alias("units")))
    single = products.select(F.lit("product").alias("kind"), "id", F.col("id").alias("product_id"), F.lit(1).alias("each"))
    parts = deal_items.select(F.lit("deal").alias("kind"), F.col("deal_id").alias("id"), "product_id", F.coalesce("quantity", F.lit(1)).alias("each"))
    units = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("units") * F.col("each"))), F.lit(0)).cast("bigint")
    both = (sold.join(single.unionByName(parts), ["kind", "id"]).groupBy("day", "product_id")
            .agg(units("product").alias("direct_quantity"), units("deal").alias("deal_quantity")))
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    return (both.join(names, "product_id")
            .select("day", "product_id", "product_name", "direct_quantity", "deal_quantity",
                    (F.col("direct_quantity") + F.col("deal_quantity")).alias("total_quantity"))
            .orderBy("day", "product_id"))


def price_drift(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per month and known product: lines charged at a unit price other than the
    product's current price, what they brought in, and what the current price
    would have brought."""
    months = orders.select(F.col("id").alias("order_id"), month_of("order_date").alias("month"))
    cat = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                          F.col("price").alias("menu_price"))
    # Lines are added up per month, product and price first, so a best seller joins the menu as a few rows.
    charged = (items.where(F.col("product_id").isNotNull()).join(months, "order_id").groupBy("month", "product_id", "unit_price")
               .agg(F.count(F.lit(1)).alias("n"), money_sum("total_price").alias("paid"), F.sum("quantity").alias("units")))
    g = (charged.join(cat, "product_id").where(F.col("unit_price") != F.col("menu_price"))
         .groupBy("month", "product_id", "product_name", "menu_price")
         .agg(F.sum("n").alias("lines"), money_sum("paid").alias("charged"),
              money_sum(F.col("menu_price") * F.col("units")).alias("at_menu_price")))
    return (g.withColumn("difference", (F.col("charged") - F.col("at_menu_price")).cast("decimal(18,2)"))
            .orderBy("month", "product_id"))


def expense_categories_by_month(expenses: DataFrame) -> DataFrame:
    """Expense total and entries per month and folded category ('uncategorized' when missing)."""
    return (expenses.where(F.col("date").isNotNull())
            .groupBy(month_of("date").alias("month"), category_key("category").alias("category_key"))
            .agg(money_sum("amount").alias("total"), F.count(F.lit(1)).alias("entries"))
            .orderBy("month", "category_key"))


def deal_uptake(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per weekday (1 = Sunday .. 7 = Saturday) and hour of the wall clock: orders, orders
    holding at least one deal line, and their share.

    Deal lines are reduced to one row per order first (a partial aggregate), so
    the join with the headers is one row per order on both sides.
    """
    with_deal = (items.where(F.col("deal_id").isNotNull()).groupBy("order_id")
                 .agg(F.lit(True).alias("has_deal")))
    o = orders.where(F.col("order_date").isNotNull()).select(F.col("id").alias("order_id"), "order_date")
    j = o.join(with_deal, "order_id", "left")
    g = (j.groupBy(F.dayofweek("order_date").alias("weekday"), F.hour("order_date").alias("hour"))
         .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("has_deal")).alias("orders_with_deal")))
    return (g.withColumn("deal_share", F.round(F.col("orders_with_deal") / F.col("orders"), 4))
            .orderBy("weekday", "hour"))


def basket_size_trend(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per month: orders with lines, average lines per order and average distinct items
    (a product or deal id) per order, rounded to 3 decimals.

    Lines are reduced to one row per order first (line count and distinct items,
    a two-level aggregate), then joined to the order headers for the month.
    """
    item = F.when(F.col("product_id").isNotNull(), F.concat(F.lit("p"), F.col("product_id").cast("string"))) \
        .when(F.col("deal_id").isNotNull(), F.concat(F.lit("d"), F.col("deal_id").cast("string")))
    per_item = items.select("order_id", item.alias("item")).groupBy("order_id", "item").agg(
        F.count(F.lit(1)).alias("n"))
    per_order = per_item.groupBy("order_id").agg(
        F.sum("n").alias("lines"), F.count("item").alias("items"))
    months = orders.where(F.col("order_date").isNotNull()).select(
        F.col("id").alias("order_id"), month_of("order_date").alias("month"))
    j = per_order.join(months, "order_id")
    return (j.groupBy("month").agg(F.count(F.lit(1)).alias("orders"),
                                   F.round(F.avg("lines"), 3).alias("avg_lines"),
                                   F.round(F.avg("items"), 3).alias("avg_items"))
            .orderBy("month"))


def peak_hours_staffing(orders: DataFrame, weeks: int = 8) -> DataFrame:
    """Orders per weekday (1 = Monday) and quarter hour, over the whole history and over the last ``weeks`` weeks.

    Averages count every date of that weekday from the first to the last
    order, dates without orders too.  ``busiest`` is the most orders in that
    quarter hour on one date.
    """
    day = F.to_date("order_date")
    dated = orders.where(F.col("order_date").isNotNull())
    first, last = (F.lit(d).cast("date") for d in dated.agg(F.min(day), F.max(day)).first())
    quarter = F.format_string("%02d:%02d", F.hour("order_date"), (F.floor(F.minute("order_date") / 15) * 15).cast("int"))
    per_day = dated.groupBy(day.alias("day"), quarter.alias("quarter_start")).agg(F.count(F.lit(1)).alias("n"))
    recent = F.when(F.col("day") > F.date_sub(last, 7 * weeks), F.col("n")).otherwise(0)
    found = per_day.groupBy((F.weekday("day") + 1).alias("weekday"), "quarter_start").agg(
        F.sum("n").alias("orders"), F.max("n").alias("busiest"), F.sum(recent).alias("recent_orders"))
    before_first = F.pmod(F.col("weekday") - 1 - F.weekday(first), F.lit(7))
    dates = F.floor((F.datediff(last, first) - before_first) / 7) + 1
    return found.select("weekday", "quarter_start", "orders", (F.col("orders") / dates).alias("avg_orders"), "busiest",
                        "recent_orders", (F.col("recent_orders") / weeks).alias("recent_avg")).orderBy("weekday", "quarter_start")


def missed_deals(items: DataFrame, deals: DataFrame, deal_items: DataFrame) -> DataFrame:
    """Orders that bought everything in an active deal singly, and what the deal would have saved.

    Each product counts at the lowest price the order paid for it.  Lines are
    first added up per order and product, then matched to the menu's needs.
    """
    need = (deal_items.groupBy("deal_id", "product_id").agg(F.sum(F.coalesce("quantity", F.lit(1))).alias("needed"))
            .where("needed > 0 AND product_id IS NOT NULL"))
    parts = need.groupBy("deal_id").agg(F.count(F.lit(1)).alias("parts"))
    active = deals.where("is_active").select(F.col("id").alias("deal_id"), F.col("price").alias("deal_price"))
    need = need.join(parts, "deal_id").join(active, "deal_id")
    bought = (items.where("order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0").groupBy("order_id", "product_id")
              .agg(F.sum("quantity").alias("bought"), F.min("unit_price").alias("lowest")))
    met = bought.join(need, "product_id").where("bought >= needed")
    found = met.groupBy("order_id", "deal_id", "deal_price", "parts").agg(
        F.count(F.lit(1)).alias("met"), money_sum(F.col("needed") * F.col("lowest")).alias("separate_price"))
    return found.where("met = parts").select("order_id", "deal_id", "separate_price", "deal_price",
                                             (F.col("separate_price") - F.col("deal_price")).cast("decimal(18,2)").alias("saving"))
