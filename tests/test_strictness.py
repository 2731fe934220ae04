"""Cases that once went wrong: each expected value is written by hand."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from tillstream import jobs
from tillstream.operators.changes import catalogue_changes
from tillstream.operators.validate import validate_expenses
from tillstream.plans.documents import daily_statements, receipts_html, receipts_text
from tillstream.sources import schemas
from tillstream.sources.backup import content_digest, export_tables, import_tables
from tillstream.sources.conform import conform_table
from tillstream.sources.tables import Tables
from tillstream.streaming.hourly import current_hourly_sales, hourly_sales_stream, read_order_stream


def test_oversized_numbers_are_rejected_alone(spark):
    rows = [(1, "1", "-99999999999999999999"), (2, "1", "99999999999"), (3, "99999999999999999", "1"), (4, "12.5", "-0"), (5, "7", "x"), (6, "7", "3")]
    entries = spark.createDataFrame([(s, "insert", "flour", a, q, "2024-03-01") for s, a, q in rows],
                                    "seq long, action string, description string, amount string, quantity string, date string")
    out = {r.seq: (r.reason, r.quantity) for r in validate_expenses(entries).collect()}
    assert out == {1: ("bad quantity", None), 2: ("bad quantity", None), 3: ("bad amount", 1), 4: (None, 1), 5: (None, 1), 6: (None, 3)}


def test_checksum_sees_a_value_that_changes_column(spark):
    a, b = (content_digest(spark.createDataFrame([row], "product_id long, deal_id long"), ["product_id", "deal_id"]).first()
            for row in ((5, None), (None, 5)))
    assert a.row_count == b.row_count == 1 and a.checksum != b.checksum


def test_every_order_has_receipts(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    orders = table([(1, None, None, None, True), (2, None, Decimal("5.00"), dt.datetime(2024, 3, 1, 9, 5), True)], schemas.ORDER_HEADERS)
    items = table([(1, 1, None, None, None, None, None), (2, 2, None, None, 2_000_000_000, Decimal("1.00"), Decimal("1234567890123.00"))], schemas.ORDER_ITEMS)
    rest = [table([], s) for s in (schemas.CUSTOMERS, schemas.PRODUCTS, schemas.DEALS)]
    html = {r.order_id: r.html for r in receipts_html(orders, items, *rest).collect()}
    assert "Receipt #1" in html[1] and "Unknown Item" in html[1] and "01/03/2024 09:05" in html[2]
    text = {r.order_id: r.receipt for r in receipts_text(orders, items, *rest).collect()}
    assert "Unknown Item" in text[1] and "2000000000" in text[2]


def test_change_batches_store_results_and_rejected_rows(spark, scratch_dir, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("products_insert", "products_update", "deals_insert", "deals_update", "expenses_insert", "expenses_update", "expenses_delete"):
        monkeypatch.setattr(jobs, "new_work_path", lambda _, label, name=name: f"{scratch_dir}/{name}")
        out = getattr(jobs, name)(spark, folder)
        main = {"products": "products", "deals": "components", "expenses": "expenses"}[name.split("_")[0]]
        assert out.count() == spark.read.parquet(f"{scratch_dir}/{name}/{main}.parquet").count() > 0
        assert spark.read.parquet(f"{scratch_dir}/{name}/_rejected.parquet").columns == ["seq", "action", "id", "reason"]


def test_a_rejected_change_never_reaches_the_tables(spark):
    """Product 2 does not exist before the batch, which creates it; an edit of id 2 is refused."""
    at = dt.datetime(2024, 1, 1)
    products = spark.createDataFrame([(1, "Tea", "Drinks", Decimal("2.00"), True, at, at)], schemas.PRODUCTS)
    deals, deal_items = (spark.createDataFrame([], s) for s in (schemas.DEALS, schemas.DEAL_ITEMS))
    batch = spark.createDataFrame([(1, "insert", None, "Cake", "Food", Decimal("3.00")), (2, "update", 2, "Pie", "Food", Decimal("1.00")),
                                   (3, "update", 1, "Chai", "Drinks", Decimal("2.50")), (4, "deactivate", 1, None, None, None)],
                                  "seq long, action string, id long, name string, category string, price decimal(18,2)")
    none = spark.createDataFrame([], schemas.ALL["deal_changes"])
    result = catalogue_changes(products, deals, deal_items, batch, none, dt.datetime(2024, 2, 1))
    assert sorted((r.id, r.name, r.is_active) for r in result.products.collect()) == [(1, "Chai", False), (2, "Cake", True)]
    assert [(r.seq, r.applied, r.reason) for r in result.outcome.collect()] == [
        (1, True, None), (2, False, "unknown id"), (3, True, None), (4, True, None)]


def test_malformed_values_are_rejected_and_offsets_converted(spark):
    raw = spark.createDataFrame([("1", "5", "2024-03-01T00:00:00+05:00", None), ("2", "5", "2024-03-01 10:00:00", "true"), ("3", "5", None, "maybe")],
                                "id string, total_amount string, order_date string, is_walk_in string").withColumn("customer_id", F.lit(None).cast("long"))
    accepted, rejected, report = conform_table(raw, "order_headers")
    assert sorted((r.id, r.order_date, r.is_walk_in) for r in accepted.collect()) == [
        (1, dt.datetime(2024, 2, 29, 19), False), (2, dt.datetime(2024, 3, 1, 10), True)]
    assert [r.failed_column for r in rejected.collect()] == ["is_walk_in"]
    assert tuple(report.first())[1:4] == (3, 2, 1)


def test_late_orders_count_in_their_hour(spark, scratch_dir):
    """The second file holds an order entered a year after its hour."""
    for day, total in ((dt.datetime(2024, 3, 1, 9, 5), "5.00"), (dt.datetime(2025, 3, 1, 9, 5), "7.00"), (dt.datetime(2024, 3, 1, 9, 59), "1.50")):
        order = spark.createDataFrame([(1, None, Decimal(total), day, True)], schemas.ORDER_HEADERS)
        order.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        hourly_sales_stream(read_order_stream(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out", f"{scratch_dir}/state").awaitTermination()
    assert [tuple(r) for r in current_hourly_sales(spark, f"{scratch_dir}/out").collect()] == [
        (dt.datetime(2024, 3, 1, 9), 2, Decimal("6.50")), (dt.datetime(2025, 3, 1, 9), 1, Decimal("7.00"))]


def test_restore_writes_sound_backups_only(spark, scratch_dir):
    tables = Tables(**{name: spark.createDataFrame([], schema) for name, schema in schemas.STORED.items()})
    tables.deal_items = spark.createDataFrame([(1, 1, 1, 2)], schemas.DEAL_ITEMS)
    export_tables(tables, f"{scratch_dir}/copy", dt.datetime(2024, 1, 1))
    assert all(r.ok for r in import_tables(spark, f"{scratch_dir}/copy", f"{scratch_dir}/restored").collect())
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/restored/deal_items.parquet").collect()] == [(1, 1, 1, 2)]
    spark.range(3).write.parquet(f"{scratch_dir}/copy/stray.parquet")
    check = {r.table_name: (r.expected_rows, r.found_rows, r.ok) for r in import_tables(spark, f"{scratch_dir}/copy", f"{scratch_dir}/refused").collect()}
    assert len(check) == 8 and check["stray"] == (None, 3, False) and check["deal_items"] == (1, 1, True)
    assert not os.path.exists(f"{scratch_dir}/refused")


def test_daily_statement_text(spark):
    """A day with a product, a deal and an unknown product, then a day with an order without lines."""
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    d1, d2 = dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 2, 9)
    orders = table([(1, None, Decimal("1250.50"), d1, True), (2, None, Decimal("249.50"), d1, True), (3, None, Decimal("7.00"), d2, True)], schemas.ORDER_HEADERS)
    items = table([(1, 1, 1, None, 2, Decimal("500.25"), Decimal("1000.50")), (2, 1, None, 1, 1, Decimal("250"), Decimal("250")),
                   (3, 2, 9, None, 1, Decimal("249.50"), Decimal("249.50"))], schemas.ORDER_ITEMS)
    products = table([(1, "Fish & Chips", "Mains", Decimal("500.25"), True, d1, d1)], schemas.PRODUCTS)
    deals = table([(1, "Lunch", None, Decimal("250"), True, d1, d1)], schemas.DEALS)
    first, second = daily_statements(orders, items, products, deals, "Shop").collect()
    assert (first.orders, first.revenue) == (2, Decimal("1500.00"))
    assert first.html.split("<body>")[1] == (
        "<h1>Shop</h1><p>Friday, 1 March 2024</p><p>Revenue: Rs. 1,500<br>Orders: 2<br>Average order: Rs. 750</p>"
        "<h2>Products</h2><table><tr><th>Product</th><th>Category</th><th>Qty</th><th>Sales</th></tr>"
        "<tr><td>Fish &amp; Chips</td><td>Mains</td><td>2</td><td>Rs. 1,000.5</td></tr></table>"
        "<h2>Deals</h2><table><tr><th>Deal</th><th>Qty</th><th>Sales</th></tr>"
        "<tr><td>Lunch</td><td>1</td><td>Rs. 250</td></tr></table></body></html>")
    assert "Average order: Rs. 7</p><p>No products sold</p></body>" in second.html
