"""Printable documents as Spark jobs: one text or HTML string per order or per day.

Documents are assembled from built-in string functions.  Lines are
formatted first and collected per order (an order holds a handful of lines)
or per day (one row per product or deal sold that day, bounded by the menu),
sorted, and then joined to one row per order or day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import average, money_grouped, money_sum
from tillstream.functions.text import clip, html_escape
from tillstream.operators.lookup import left_lookup
from tillstream.operators.reports import line_items, menu_items

UNKNOWN_ITEM = "Unknown Item"
NAME_WIDTH, QTY_WIDTH, TOTAL_WIDTH = 24, 7, 12


def _whole(c: Column) -> Column:
    return F.round(c, 0).cast("decimal(20,0)").cast("string")


def _two(c: Column) -> Column:
    return F.round(c, 2).cast("decimal(20,2)").cast("string")


def _line_total(unit_price: Column, quantity: Column, total: Column) -> Column:
    """The stored line total, or price x quantity when it is zero or missing."""
    return F.coalesce(F.nullif(total, F.lit(0)), unit_price * quantity, F.lit(0))


def _order_lines(items: DataFrame, products: DataFrame, deals: DataFrame, line_text) -> DataFrame:
    """order_id and the order's formatted lines (``line_text`` of the line's columns) in
    line-id order.  Lines are named and formatted first, then collected per order."""
    lines = items.select(F.col("id").alias("line_id"), "order_id", "product_id", "deal_id", "quantity",
                         "unit_price", "total_price")
    lines = left_lookup(lines, "product_id", products, "id", {"name": "product_name"})
    lines = left_lookup(lines, "deal_id", deals, "id", {"name": "deal_name"})
    return (lines.groupBy("order_id")
            .agg(F.sort_array(F.collect_list(F.struct("line_id", line_text.alias("_t")))).alias("_l"))
            .select("order_id", F.transform("_l", lambda x: x["_t"]).alias("_l")))


def _receipt_rows(orders, items, customers, products, deals, line_text) -> DataFrame:
    """One row per order: header, customer contact and ``_l`` (formatted lines, [] when none)."""
    heads = left_lookup(orders.select(F.col("id").alias("order_id"), "order_date", "total_amount", "is_walk_in",
                                      "customer_id"),
                        "customer_id", customers, "id",
                        {"name": "customer_name", "phone": "customer_phone", "address": "customer_address"})
    return (heads.join(_order_lines(items, products, deals, line_text), "order_id", "left")
            .withColumn("_l", F.coalesce("_l", F.array().cast("array<string>"))))


def _shown(value):
    """Text in which a missing value is left out, so that it does not blank the document."""
    return F.coalesce(value, F.lit(""))


def _right(value, width: int):
    """Right-aligned in ``width`` characters, wider where the value needs it."""
    return F.lpad(_shown(value), F.greatest(F.lit(width), F.length(_shown(value))), F.lit(" "))


def receipts_text(orders, items, customers, products, deals, shop: str = "Our Kitchen",
                  tagline: str = "See you again soon!") -> DataFrame:
    """The till receipt of every order: order_id, receipt (plain text, whole-unit amounts).

    A delivery with a customer name shows name, phone and the first 30
    characters of the address.  Each line shows the product or deal name
    (``Unknown Item`` when neither is known), the quantity and the line total.
    """
    name = F.coalesce("product_name", "deal_name", F.lit(UNKNOWN_ITEM))
    total = _line_total(F.col("unit_price"), F.col("quantity"), F.col("total_price"))
    text = F.concat(F.rpad(name, F.greatest(F.lit(NAME_WIDTH), F.length(name) + 1), F.lit(" ")),
                    _right(F.col("quantity").cast("string"), QTY_WIDTH), _right(_whole(total), TOTAL_WIDTH))
    g = _receipt_rows(orders, items, customers, products, deals, text)
    delivery = F.col("is_walk_in") == F.lit(False)
    named = delivery & F.col("customer_name").isNotNull() & (F.col("customer_name") != "")
    rule = F.lit("-" * (NAME_WIDTH + QTY_WIDTH + TOTAL_WIDTH))
    header_row = F.concat(F.rpad(F.lit("Item"), NAME_WIDTH, " "), F.lpad(F.lit("Qty"), QTY_WIDTH, " "),
                          F.lpad(F.lit("Price"), TOTAL_WIDTH, " "))
    parts = [
        F.lit(shop), F.lit(""),
        F.concat(F.lit("Order: #"), F.col("order_id").cast("string")),
        F.concat(F.lit("Date: "), F.date_format("order_date", "dd/MM/yyyy, hh:mm:ss a")),
        F.when(F.col("is_walk_in") == F.lit(True), F.lit("Type: Walk-in")).otherwise(F.lit("Type: Delivery")),
        F.when(named, F.concat(F.lit("Customer: "), F.col("customer_name"))),
        F.when(named & F.col("customer_phone").isNotNull(), F.concat(F.lit("Phone: "), F.col("customer_phone"))),
        F.when(named & F.col("customer_address").isNotNull(),
               F.concat(F.lit("Addr: "), clip(F.col("customer_address"), 30))),
        rule, header_row,
        F.when(F.size("_l") > 0, F.array_join("_l", "\n")),
        rule,
        F.concat(F.lit("Total: Rs. "), _whole(F.col("total_amount"))),
        F.lit(""), F.lit(tagline),
    ]
    return g.select("order_id", F.concat_ws("\n", *parts).alias("receipt"))


def receipts_html(orders, items, customers, products, deals, shop: str = "Our Kitchen") -> DataFrame:
    """An HTML receipt of every order: order_id, html, with unit prices and line totals
    to two decimals and the full address, or ``Walk-in Customer``.  Text is escaped."""
    name = html_escape(F.coalesce("product_name", "deal_name", F.lit(UNKNOWN_ITEM)))
    total = _line_total(F.col("unit_price"), F.col("quantity"), F.col("total_price"))
    row = F.concat(F.lit("<tr><td>"), name, F.lit("</td><td>"), _shown(F.col("quantity").cast("string")),
                   F.lit("</td><td>Rs. "), _shown(_two(F.col("unit_price"))), F.lit("</td><td>Rs. "), _shown(_two(total)),
                   F.lit("</td></tr>"))
    g = _receipt_rows(orders, items, customers, products, deals, row)
    named = (F.col("is_walk_in") == F.lit(False)) & F.col("customer_name").isNotNull()
    customer = F.when(named, F.concat(
        F.lit("<p class=\"customer\">"), html_escape(F.col("customer_name")),
        F.coalesce(F.concat(F.lit("<br>"), html_escape(F.col("customer_phone"))), F.lit("")),
        F.coalesce(F.concat(F.lit("<br>"), html_escape(F.col("customer_address"))), F.lit("")),
        F.lit("</p>"))).otherwise(F.lit("<p class=\"customer\">Walk-in Customer</p>"))
    html = F.concat(
        F.lit("<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>Receipt #"),
        F.col("order_id").cast("string"), F.lit("</title></head><body><h1>"), F.lit(shop), F.lit("</h1>"),
        F.lit("<p>Order #"), F.col("order_id").cast("string"), F.lit("<br>"),
        _shown(F.date_format("order_date", "dd/MM/yyyy HH:mm")), F.lit("</p>"), customer,
        F.lit("<table><thead><tr><th>Item</th><th>Qty</th><th>Price</th><th>Total</th></tr></thead><tbody>"),
        F.array_join("_l", ""), F.lit("</tbody></table><p class=\"total\">Total: Rs. "),
        _shown(_two(F.col("total_amount"))), F.lit("</p></body></html>"))
    return g.select("order_id", html.alias("html"))


def daily_statements(orders, items, products, deals, shop: str = "Our Kitchen") -> DataFrame:
    """One printable HTML sales statement per day with orders: day, html.

    It shows revenue (header totals), order count and average order value, a
    product table with categories (or "No products sold") and a deal table
    when deals sold, best sellers first.
    """
    dated = orders.where(F.col("order_date").isNotNull()).withColumn("day", F.to_date("order_date"))
    per_day = dated.groupBy("day").agg(F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("revenue"))
    sold = (items.join(dated.select(F.col("id").alias("order_id"), "day"), "order_id")
            .select("day", "quantity", "total_price", F.inline(line_items()))
            .groupBy("day", "kind", "id").agg(F.sum("quantity").alias("quantity"), money_sum("total_price").alias("sales")))
    category = F.when(F.col("kind") == "product", F.concat(F.lit("<td>"), _shown(html_escape(F.col("category"))), F.lit("</td>")))
    row = F.concat(F.lit("<tr><td>"), _shown(html_escape(F.col("name"))), F.lit("</td>"), _shown(category), F.lit("<td>"),
                   _shown(F.col("quantity").cast("string")), F.lit("</td><td>Rs. "), _shown(money_grouped(F.col("sales"))),
                   F.lit("</td></tr>"))
    ranked = F.struct((-F.col("sales")).alias("k"), "id", row.alias("row"))
    tables = sold.join(menu_items(products, deals), ["kind", "id"]).groupBy("day").agg(*[
        F.array_join(F.transform(F.sort_array(F.collect_list(F.when(F.col("kind") == kind, ranked))), lambda x: x["row"]), "").alias(kind)
        for kind in ("product", "deal")])

    def table(rows: str, title: str, heads: str, without: str) -> Column:
        return F.when(F.col(rows) != "", F.concat(F.lit(f"<h2>{title}</h2><table><tr>{heads}</tr>"), F.col(rows), F.lit("</table>"))) \
            .otherwise(F.lit(without))

    html = F.concat(
        F.lit("<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>Sales statement "),
        F.col("day").cast("string"), F.lit("</title></head><body><h1>"), F.lit(shop), F.lit("</h1><p>"),
        F.date_format("day", "EEEE, d MMMM yyyy"), F.lit("</p><p>Revenue: Rs. "), _shown(money_grouped(F.col("revenue"))),
        F.lit("<br>Orders: "), F.col("orders").cast("string"), F.lit("<br>Average order: Rs. "),
        _shown(money_grouped(average(F.col("revenue"), F.col("orders")))), F.lit("</p>"),
        table("product", "Products", "<th>Product</th><th>Category</th><th>Qty</th><th>Sales</th>", "<p>No products sold</p>"),
        table("deal", "Deals", "<th>Deal</th><th>Qty</th><th>Sales</th>", ""), F.lit("</body></html>"))
    return per_day.join(tables, "day", "left").select("day", "orders", "revenue", html.alias("html")).orderBy("day")
