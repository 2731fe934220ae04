"""Sales reports: day and range summaries, product and deal breakdowns,
hourly figures, top sellers and per-day or per-month overviews.

Header sums (order_headers.total_amount) and line sums (order_items) are
kept apart on purpose: summaries add up headers, breakdowns add up lines.
Line breakdowns are aggregated by id before the catalogue is joined, so the
join sees one row per product or deal; the partial (map-side) aggregate also
absorbs a best seller that sits on a large share of all lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import as_date, date_lit, hour_label, in_days, month_of, month_so_far, prune_months
from tillstream.functions.money import average, money, money_sum, whole
from tillstream.functions.text import category_key, or_default, quantity_with_unit

UNKNOWN_PRODUCT = "Unknown Product"
UNKNOWN_DEAL = "Unknown Deal"
UNCATEGORIZED = "Uncategorized"


def orders_between(orders: DataFrame, first, last) -> DataFrame:
    """Orders whose wall-clock order_date falls on a day from ``first`` to ``last``."""
    return prune_months(orders, first, last).where(in_days("order_date", first, last))


def orders_on(orders: DataFrame, day) -> DataFrame:
    return orders_between(orders, day, day)


def _summary(orders: DataFrame) -> DataFrame:
    # A global aggregate always yields exactly one row, also for no input.
    return orders.agg(F.count(F.lit(1)).alias("total_orders"),
                      money_sum("total_amount").alias("total_sales"))


def day_summary(orders: DataFrame, day) -> DataFrame:
    """Order count and header sales of one day; an empty day gives (0, 0.00)."""
    return _summary(orders_on(orders, day))


def range_summary(orders: DataFrame, first, last) -> DataFrame:
    """Order count and header sales over a range of days, both ends included."""
    return _summary(orders_between(orders, first, last))


def _lines_of(items: DataFrame, orders: DataFrame, key: str, first=None, last=None) -> DataFrame:
    """Lines with ``key`` set whose order is among ``orders`` (placed from ``first`` to
    ``last``, which prunes month-split lines)."""
    if first is not None:
        items = prune_months(items, first, last)
    return (items.where(F.col(key).isNotNull())
            .join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi"))


def _by_item(lines: DataFrame, key: str) -> DataFrame:
    return lines.groupBy(key).agg(F.sum("quantity").cast("bigint").alias("quantity_sold"),
                                  money_sum("total_price").alias("total_sales"))


def _day_products(orders, items, products, day):
    sold = _by_item(_lines_of(items, orders_on(orders, day), "product_id", day, day), "product_id")
    cat = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                          "category")
    return (sold.join(cat, "product_id")
            .select("product_id", "product_name", "category", "quantity_sold", "total_sales"))


def day_products(orders: DataFrame, items: DataFrame, products: DataFrame, day) -> DataFrame:
    """Quantity and sales per known product for one day; unknown products are dropped."""
    return _day_products(orders, items, products, day).orderBy(F.desc("total_sales"), "product_id")


def _day_deals(orders, items, deals, day):
    sold = _by_item(_lines_of(items, orders_on(orders, day), "deal_id", day, day), "deal_id")
    cat = deals.select(F.col("id").alias("deal_id"), F.col("name").alias("deal_name"))
    return sold.join(cat, "deal_id").select("deal_id", "deal_name", "quantity_sold", "total_sales")


def day_deals(orders: DataFrame, items: DataFrame, deals: DataFrame, day) -> DataFrame:
    """Quantity and sales per known deal for one day."""
    return _day_deals(orders, items, deals, day).orderBy(F.desc("total_sales"), "deal_id")


def _day_hourly(orders, day):
    return (orders_on(orders, day)
            .groupBy(hour_label("order_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("order_count"), money_sum("total_amount").alias("sales")))


def day_hourly(orders: DataFrame, day) -> DataFrame:
    """Order count and sales per 'HH:00' hour of one day; empty hours are absent."""
    return _day_hourly(orders, day).orderBy("hour")


def _fold_unknown(sold: DataFrame, catalogue: DataFrame, key: str, name_col: str,
                  unknown: str, with_category: bool) -> DataFrame:
    """Join pre-aggregated sales to the catalogue and regroup on the matched id,
    so every id without a catalogue row lands in one NULL-id row."""
    cols = [F.col("id").alias("_matched"), F.col("name").alias("_name")]
    if with_category:
        cols.append(F.col("category").alias("_category"))
    joined = sold.join(catalogue.select(*cols), sold[key] == F.col("_matched"), "left")
    group = [F.col("_matched").alias(key)]
    aggs = [F.first("_name").alias("_name")]
    if with_category:
        aggs.append(F.first("_category").alias("_category"))
    out = joined.groupBy(*group).agg(*aggs,
                                     F.sum("quantity_sold").cast("bigint").alias("quantity_sold"),
                                     money_sum("total_sales").alias("total_sales"))
    name = F.when(F.col(key).isNull(), F.lit(unknown)).otherwise(F.col("_name")).alias(name_col)
    sel = [key, name]
    if with_category:
        sel.append(F.coalesce(F.col("_category"), F.lit(UNCATEGORIZED)).alias("category"))
    return out.select(*sel, "quantity_sold", "total_sales")


def line_items() -> Column:
    """What a line sells, as structs of ``kind`` (product or deal) and ``id``, for an inline generator."""
    return F.array_compact(F.array(*[
        F.when(F.col(f"{kind}_id").isNotNull(), F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id")))
        for kind in ("product", "deal")]))


def menu_items(products: DataFrame, deals: DataFrame) -> DataFrame:
    """Products and deals as one catalogue: ``kind``, ``id``, ``name`` and ``category`` (NULL for deals)."""
    return products.select(F.lit("product").alias("kind"), "id", "name", "category").unionByName(
        deals.select(F.lit("deal").alias("kind"), "id", "name", F.lit(None).cast("string").alias("category")))


def _item_sections(orders: DataFrame, items: DataFrame, products: DataFrame, deals: DataFrame, first, last) -> DataFrame:
    """Quantity and sales of every product and deal sold from ``first`` to ``last``, from one pass
    over the lines; ``item_id`` and ``label`` are NULL where the catalogue has no such item."""
    placed = orders_between(orders, first, last).select(F.col("id").alias("order_id"))
    sold = (prune_months(items, first, last).join(placed, "order_id", "left_semi")
            .select("quantity", "total_price", F.inline(line_items()))
            .groupBy("kind", "id").agg(F.sum("quantity").alias("quantity"), money_sum("total_price").alias("sales")))
    menu = menu_items(products, deals).withColumn("item_id", F.col("id"))
    return sold.join(menu, ["kind", "id"], "left").select(
        F.concat("kind", F.lit("s")).alias("section"), "item_id", F.col("name").alias("label"), "category",
        F.col("quantity").cast("bigint").alias("quantity"), "sales")


def range_products(orders: DataFrame, items: DataFrame, products: DataFrame, first, last) -> DataFrame:
    """Quantity and sales per product over a range; all unknown products fold into one row."""
    sold = _by_item(_lines_of(items, orders_between(orders, first, last), "product_id", first, last), "product_id")
    return _fold_unknown(sold, products, "product_id", "product_name", UNKNOWN_PRODUCT, True) \
        .orderBy(F.desc("total_sales"), "product_id")


def range_deals(orders: DataFrame, items: DataFrame, deals: DataFrame, first, last) -> DataFrame:
    """Quantity and sales per deal over a range; all unknown deals fold into one row."""
    sold = _by_item(_lines_of(items, orders_between(orders, first, last), "deal_id", first, last), "deal_id")
    return _fold_unknown(sold, deals, "deal_id", "deal_name", UNKNOWN_DEAL, False) \
        .orderBy(F.desc("total_sales"), "deal_id")


def _calendar(spark_df: DataFrame, first, last) -> DataFrame:
    """One row per day from ``first`` to ``last`` (a parameter-sized table)."""
    a, b = as_date(first), as_date(last)
    days = F.sequence(date_lit(a), date_lit(b)) if a <= b else F.array().cast("array<date>")
    return spark_df.sparkSession.range(1).select(F.explode(days).alias("day"))


def avg_order_value(orders: DataFrame, first, last) -> DataFrame:
    """Orders, sales and average order value per day of a range, empty days included."""
    per_day = (orders_between(orders, first, last)
               .groupBy(F.to_date("order_date").alias("day"))
               .agg(F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("sales")))
    out = _calendar(orders, first, last).join(per_day, "day", "left")
    n = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    s = F.coalesce(F.col("sales"), F.lit(0)).cast("decimal(18,2)")
    return (out.select("day", n.alias("orders"), s.alias("sales"))
            .select("day", "orders", "sales",
                    average(F.col("sales"), F.col("orders")).alias("avg_order_value"),
                    whole(F.coalesce(F.try_divide(F.col("sales"), F.col("orders").cast("decimal(20,0)")),
                                     F.lit(0))).alias("avg_whole"))
            .orderBy("day"))


def _top(items: DataFrame, catalogue: DataFrame, key: str, k: int | None, with_category: bool):
    sold = (items.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                 money_sum("total_price").alias("total_revenue")))
    cols = [F.col("id").alias(key), "name"] + (["category"] if with_category else [])
    ranked = sold.join(catalogue.select(*cols), key).orderBy(F.desc("total_revenue"), key)
    if k is not None:
        if k < 0:
            raise ValueError("k must be zero or more, or None for all")
        ranked = ranked.limit(k)
    # The rank window runs over at most k rows, after the top-k cut.
    w = Window.orderBy(F.desc("total_revenue"), key)
    out = [F.row_number().over(w).alias("rank"), key, "name"]
    out += (["category"] if with_category else []) + ["total_quantity", "total_revenue"]
    return ranked.select(*out).orderBy("rank")


def top_products(items: DataFrame, products: DataFrame, k: int | None = 10) -> DataFrame:
    """The k best-selling known products of all time by line revenue."""
    return _top(items, products, "product_id", k, True)


def top_deals(items: DataFrame, deals: DataFrame, k: int | None = 10) -> DataFrame:
    """The k best-selling known deals of all time by line revenue."""
    return _top(items, deals, "deal_id", k, False)


def daily_close(orders: DataFrame, expenses: DataFrame) -> DataFrame:
    """Every day with an order or an expense: orders, sales, average, expenses, net cash.

    Both facts are stacked and grouped once (one shuffle, partially
    aggregated on the map side) instead of joining two per-day aggregates.
    """
    o = orders.where(F.col("order_date").isNotNull()).select(
        F.to_date("order_date").alias("day"), F.lit(1).alias("n"),
        F.col("total_amount").alias("sales"), F.lit(None).cast("decimal(18,2)").alias("spent"))
    e = expenses.where(F.col("date").isNotNull()).select(
        F.to_date("date").alias("day"), F.lit(0).alias("n"),
        F.lit(None).cast("decimal(18,2)").alias("sales"), F.col("amount").alias("spent"))
    g = (o.unionByName(e).groupBy("day")
         .agg(F.sum("n").cast("bigint").alias("orders"), money_sum("sales").alias("sales"),
              money_sum("spent").alias("expenses")))
    net = money(F.col("sales") - F.col("expenses"))
    return (g.select("day", "orders", "sales", average(F.col("sales"), F.col("orders")).alias("avg_order_value"),
                     "expenses", net.alias("net_cash"))
            .withColumn("is_positive", F.col("net_cash") >= 0)
            .orderBy("day"))


def net_cash(orders: DataFrame, expenses: DataFrame, first, last) -> DataFrame:
    """Sales minus expenses over a range: one row, computed in one aggregate."""
    o = orders_between(orders, first, last).select(
        F.col("total_amount").alias("s"), F.lit(None).cast("decimal(18,2)").alias("x"))
    e = expenses.where(in_days("date", first, last)).select(
        F.lit(None).cast("decimal(18,2)").alias("s"), F.col("amount").alias("x"))
    g = o.unionByName(e).agg(money_sum("s").alias("sales"), money_sum("x").alias("expenses"))
    net = money(F.col("sales") - F.col("expenses"))
    return g.select("sales", "expenses", net.alias("net"), (net >= 0).alias("is_positive"),
                    whole(net).alias("net_whole"))


def _line_revenue_per_order(items: DataFrame) -> DataFrame:
    """Product and deal line revenue per order id (partially aggregated by order)."""
    return items.groupBy("order_id").agg(
        money_sum(F.when(F.col("product_id").isNotNull(), F.col("total_price"))).alias("prev"),
        money_sum(F.when(F.col("deal_id").isNotNull(), F.col("total_price"))).alias("drev"))


def monthly_sales(orders: DataFrame, items: DataFrame, expenses: DataFrame) -> DataFrame:
    """Month-by-month overview: orders, header sales, product and deal line revenue,
    expenses and net cash.  Lines are summed per order first, so the join to
    headers is one row per order on both sides."""
    per_order = orders.where(F.col("order_date").isNotNull()).select(
        F.col("id").alias("order_id"), month_of("order_date").alias("month"), "total_amount")
    lines = per_order.join(_line_revenue_per_order(items), "order_id", "left")
    o = lines.select("month", F.lit(1).alias("n"), F.col("total_amount").alias("sales"), "prev", "drev",
                     F.lit(None).cast("decimal(18,2)").alias("spent"))
    e = expenses.where(F.col("date").isNotNull()).select(
        month_of("date").alias("month"), F.lit(0).alias("n"),
        *[F.lit(None).cast("decimal(18,2)").alias(c) for c in ("sales", "prev", "drev")],
        F.col("amount").alias("spent"))
    g = (o.unionByName(e).groupBy("month")
         .agg(F.sum("n").cast("bigint").alias("orders"), money_sum("sales").alias("sales"),
              money_sum("prev").alias("product_revenue"), money_sum("drev").alias("deal_revenue"),
              money_sum("spent").alias("expenses")))
    return (g.withColumn("net_cash", money(F.col("sales") - F.col("expenses")))
            .select("month", "orders", "sales", "product_revenue", "deal_revenue", "expenses",
                    "net_cash").orderBy("month"))


def product_sales_by_day(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """day_products for every day of the history in one pass."""
    days = orders.where(F.col("order_date").isNotNull()).select(
        F.col("id").alias("order_id"), F.to_date("order_date").alias("day"))
    sold = (items.where(F.col("product_id").isNotNull()).join(days, "order_id")
            .groupBy("day", "product_id")
            .agg(F.sum("quantity").cast("bigint").alias("quantity_sold"),
                 money_sum("total_price").alias("total_sales")))
    cat = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                          "category")
    return (sold.join(cat, "product_id")
            .select("day", "product_id", "product_name", "category", "quantity_sold", "total_sales")
            .orderBy("day", F.desc("total_sales"), "product_id"))


def hourly_sales_by_day(orders: DataFrame) -> DataFrame:
    """Order count and sales for every (day, hour) holding an order."""
    return (orders.where(F.col("order_date").isNotNull())
            .groupBy(F.to_date("order_date").alias("day"), F.hour("order_date").alias("hour"))
            .agg(F.count(F.lit(1)).alias("order_count"), money_sum("total_amount").alias("sales"))
            .orderBy("day", "hour"))


def category_sales_by_month(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Product line revenue per month and folded category key.

    Lines are summed per (month, product id), joined to the catalogue on the
    product id and rolled up to the category key; the distinct product count
    is then a plain count of the product-level rows.
    """
    months = orders.select(F.col("id").alias("order_id"), month_of("order_date").alias("month"))
    per_product = (items.where(F.col("product_id").isNotNull()).join(months, "order_id")
                   .groupBy("month", "product_id")
                   .agg(F.sum("quantity").cast("bigint").alias("q"), money_sum("total_price").alias("s")))
    cat = products.select(F.col("id").alias("product_id"), F.col("category"))
    keyed = per_product.join(cat, "product_id", "left").withColumn("category_key",
                                                                   category_key("category"))
    return (keyed.groupBy("month", "category_key")
            .agg(F.sum("q").cast("bigint").alias("quantity_sold"), money_sum("s").alias("total_sales"),
                 F.count(F.lit(1)).alias("products"))
            .orderBy("month", "category_key"))


SECTION_COLUMNS = ["section", "item_id", "label", "category", "orders", "quantity", "sales"]


def _stack(parts: list[DataFrame], columns: list[str]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*columns)


def end_of_day_report(orders: DataFrame, items: DataFrame, products: DataFrame, deals: DataFrame,
                      day) -> DataFrame:
    """The end-of-day report: summary, products, deals and hourly sections stacked."""
    types = {"item_id": "bigint", "label": "string", "category": "string", "orders": "bigint",
             "quantity": "bigint", "sales": "decimal(18,2)"}

    def typed(df):
        return df.select("section", *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                                      for c, t in types.items()])

    summary = day_summary(orders, day).select(F.lit("summary").alias("section"),
                                              F.col("total_orders").alias("orders"),
                                              F.col("total_sales").alias("sales"))
    sold = _item_sections(orders, items, products, deals, day, day).where(F.col("item_id").isNotNull())
    hourly = _day_hourly(orders, day).select(
        F.lit("hourly").alias("section"), F.col("hour").alias("label"),
        F.col("order_count").alias("orders"), "sales")
    return _stack([typed(p) for p in (summary, sold, hourly)], SECTION_COLUMNS)


RANGE_COLUMNS = ["section", "item_id", "label", "category", "order_date", "orders", "quantity", "sales"]


def range_report(orders: DataFrame, items: DataFrame, products: DataFrame, deals: DataFrame,
                 customers: DataFrame, first, last) -> DataFrame:
    """The date-range report: summary, products, deals and order list stacked.

    A reversed range gives only the zero summary.
    """
    from tillstream.operators.orders import range_orders

    types = {"item_id": "bigint", "label": "string", "category": "string",
             "order_date": "timestamp_ntz", "orders": "bigint", "quantity": "bigint",
             "sales": "decimal(18,2)"}

    def typed(df):
        return df.select("section", *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                                      for c, t in types.items()])

    summary = range_summary(orders, first, last).select(
        F.lit("summary").alias("section"), F.col("total_orders").alias("orders"),
        F.col("total_sales").alias("sales"))
    parts = [summary]
    if as_date(first) <= as_date(last):
        is_product = F.col("section") == "products"
        sold = _item_sections(orders, items, products, deals, first, last).groupBy("section", "item_id").agg(
            F.first("label").alias("label"), F.first("category").alias("category"),
            F.sum("quantity").cast("bigint").alias("quantity"), money_sum("sales").alias("sales"))
        unknown = F.when(is_product, F.lit(UNKNOWN_PRODUCT)).otherwise(F.lit(UNKNOWN_DEAL))
        parts.append(sold.withColumn("label", F.when(F.col("item_id").isNull(), unknown).otherwise(F.col("label")))
                     .withColumn("category", F.when(is_product, F.coalesce("category", F.lit(UNCATEGORIZED)))))
        parts.append(range_orders(orders, customers, first, last, ordered=False).select(
            F.lit("orders").alias("section"), F.col("id").alias("item_id"),
            F.col("customer_name").alias("label"), "order_date",
            F.col("total_amount").alias("sales")))
    return _stack([typed(p) for p in parts], RANGE_COLUMNS)


def month_report(orders: DataFrame, items: DataFrame, products: DataFrame, deals: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """:func:`range_report` from the first of the month to the day ``as_of``."""
    return range_report(orders, items, products, deals, customers, *month_so_far(as_of))


def month_to_date(orders: DataFrame, expenses: DataFrame) -> DataFrame:
    """Per day of :func:`daily_close`: orders, sales, expenses and net cash since the first of its
    month, beside sales and net cash of the month before up to the same day number.

    Facts are first added up per day, so both steps only see one row per day.
    """
    days = daily_close(orders, expenses).select("day", F.trunc("day", "month").alias("month"), "orders", "sales", "expenses")
    figures = lambda prefix="": [F.sum(F.col(f"{prefix}orders")).alias("orders"), *[
        money_sum(f"{prefix}{c}").alias(c) for c in ("sales", "expenses")]]
    so_far = days.alias("a").join(days.alias("b"), (F.col("a.month") == F.col("b.month")) & (F.col("b.day") <= F.col("a.day")))
    so_far = so_far.groupBy(F.col("a.day").alias("day")).agg(*figures("b."))
    last = days.alias("a").join(days.alias("b"), (F.add_months("a.month", -1) == F.col("b.month"))
                                & (F.dayofmonth("b.day") <= F.dayofmonth("a.day")))
    last = last.groupBy(F.col("a.day").alias("day")).agg(*figures("b.")).select(
        "day", F.col("sales").alias("last_sales"), money(F.col("sales") - F.col("expenses")).alias("last_net"))
    none = F.lit(0).cast("decimal(18,2)")
    return so_far.join(last, "day", "left").select(
        "day", "orders", "sales", "expenses", money(F.col("sales") - F.col("expenses")).alias("net_cash"),
        F.coalesce("last_sales", none).alias("last_month_sales"), F.coalesce("last_net", none).alias("last_month_net_cash")).orderBy("day")


def cash_book(orders: DataFrame, expenses: DataFrame) -> DataFrame:
    """Each day's takings and every single expense in one ledger, with the month's balance after each entry.

    Balances are added up within a day first and then over the days of a
    month, so no task holds more than the entries of one day.
    """
    sales = orders.where(F.col("order_date").isNotNull()).groupBy(F.to_date("order_date").alias("day")).agg(
        money_sum("total_amount").alias("amount")).withColumn("entry", F.lit("sales"))
    spent = expenses.where(F.col("date").isNotNull()).select(
        F.to_date("date").alias("day"), money(-F.col("amount")).alias("amount"), F.lit("expense").alias("entry"), "date",
        F.col("id").alias("expense_id"), "description", or_default("category", "General").alias("category"),
        quantity_with_unit(F.coalesce("quantity", F.lit(1)), "unit").alias("quantity_label"))
    entries = sales.unionByName(spent, allowMissingColumns=True)
    before = Window.partitionBy(F.trunc("day", "month")).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = entries.groupBy("day").agg(F.sum("amount").alias("total")).select("day", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("day").orderBy(F.desc("entry"), "date", "expense_id")
    numbered = entries.withColumn("entry_no", F.row_number().over(order).cast("bigint")).withColumn(
        "so_far", F.sum("amount").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.join(days, "day").select(
        "day", "entry_no", "entry", "amount", money(F.col("before") + F.col("so_far")).alias("month_balance"), "expense_id",
        "description", "category", "quantity_label").orderBy("day", "entry_no")


def approx_order_value_percentiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per month: exact order count and the approximate median, 90th and 99th percentile
    order value.  ``percentile_approx`` returns values of the column whose rank is
    within ``orders / accuracy`` of the exact rank, from a mergeable sketch per month."""
    g = (orders.where(F.col("order_date").isNotNull())
         .groupBy(month_of("order_date").alias("month"))
         .agg(F.count(F.lit(1)).alias("orders"),
              F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("_p")))
    return g.select("month", "orders", *[F.col("_p")[i].cast("decimal(18,2)").alias(n)
                                         for i, n in enumerate(("p50", "p90", "p99"))]).orderBy("month")
