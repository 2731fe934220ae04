"""Exact, ordered results on the hand-sized dataset."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tests.golden import ts, write_golden
from tillstream.operators import catalog, customers, orders as order_ops, quality, reports
from tillstream.plans import documents
from tillstream.sources.tables import load_tables

MAR1, MAR2, MAR4 = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 4)


@pytest.fixture(scope="module")
def t(spark, tmp_path_factory):
    return load_tables(spark, write_golden(spark, str(tmp_path_factory.mktemp("golden"))))


def test_day_summary_and_average(t):
    assert reports.day_summary(t.order_headers, MAR1).collect()[0][:] == (3, D("1575.50"))
    assert reports.day_summary(t.order_headers, MAR4).collect()[0][:] == (0, D("0.00"))
    aov = {r["day"]: r for r in reports.avg_order_value(t.order_headers, MAR1, MAR4).collect()}
    assert aov[MAR1]["avg_order_value"] == D("525.17")
    assert aov[MAR4]["orders"] == 0 and aov[MAR4]["avg_order_value"] == D("0.00")


def test_hourly_adds_up_to_day(t):
    rows = [tuple(r) for r in reports.day_hourly(t.order_headers, MAR1).collect()]
    assert rows == [("00:00", 1, D("500.00")), ("12:00", 2, D("1075.50"))]


def test_day_products_drops_orphans_and_keeps_charged_price(t):
    rows = [tuple(r) for r in reports.day_products(t.order_headers, t.order_items, t.products, MAR2).collect()]
    assert rows == [(1, "House Burger", "Burgers", 1, D("180.00"))]


def test_range_products_fold_unknown_into_one_row(t):
    rows = [tuple(r) for r in reports.range_products(t.order_headers, t.order_items, t.products,
                                                     MAR1, MAR2).collect()]
    assert rows == [
        (1, "House Burger", "Burgers", 3, D("580.00")),
        (3, "Hot Wings", "Wings", 1, D("350.00")),
        (4, "House Burger", "Burgers", 1, D("250.00")),
        (None, "Unknown Product", "Uncategorized", 2, D("110.00")),
        (2, "Chips", "Sides", 1, D("100.00")),
        (5, "Dip", "Uncategorized", 1, D("25.50")),
    ]


def test_range_deals(t):
    rows = [(r["deal_name"], r["total_sales"]) for r in
            reports.range_deals(t.order_headers, t.order_items, t.deals, MAR1, MAR2).collect()]
    assert rows == [("Duo", D("450.00")), ("Wing Box", D("400.00")), ("Unknown Deal", D("80.00"))]


def test_net_cash_rounds_half_away_from_zero(t):
    r = reports.net_cash(t.order_headers, t.expenses, MAR1, MAR2).collect()[0]
    assert (r["sales"], r["expenses"], r["net"], r["is_positive"], r["net_whole"]) == \
        (D("2345.50"), D("2700.00"), D("-354.50"), False, -355)
    empty = reports.net_cash(t.order_headers, t.expenses, MAR2, MAR1).collect()[0]
    assert empty["net"] == D("0.00") and empty["is_positive"]


def test_top_sellers_and_recent(t):
    assert [r["product_id"] for r in reports.top_products(t.order_items, t.products, 2).collect()] == [1, 3]
    assert [r["deal_id"] for r in reports.top_deals(t.order_items, t.deals, 10).collect()] == [1, 2]
    assert [r["id"] for r in order_ops.orders_recent(t.order_headers, t.customers, 3).collect()] == [6, 5, 4]


def test_catalogue_lists(t):
    assert [r["id"] for r in catalog.products_active(t.products).collect()] == [5, 1, 4, 2]
    assert [r["category"] for r in catalog.product_categories(t.products).collect()] == ["Burgers", "Sides"]
    rows = [(r["deal_id"], r["position"], r["product_id"]) for r in
            catalog.deals_with_items(t.deals, t.deal_items, t.products).collect()]
    assert rows == [(1, 1, 1), (1, 2, 3), (3, 0, None)]


def test_integrity(t):
    got = {(r["table_name"], r["row_id"], r["rule"]) for r in quality.integrity_violations(t).collect()}
    assert got == {("order_items", 9, "orphan_product"), ("order_items", 10, "orphan_product"),
                   ("order_items", 11, "orphan_deal"), ("order_headers", 6, "no_lines")}


def test_receipts(t):
    receipts = {r["order_id"]: r["receipt"] for r in documents.receipts_text(
        t.order_headers, t.order_items, t.customers, t.products, t.deals).collect()}
    assert "Addr: 12 Long Street, Block 7, Harbo\n" in receipts[2]
    assert "Total: Rs. 276" in receipts[3]
    assert receipts[5].count("Unknown Item") == 3
    assert "Customer:" not in receipts[1]
    html = {r["order_id"]: r["html"] for r in documents.receipts_html(
        t.order_headers, t.order_items, t.customers, t.products, t.deals).collect()}
    assert "Walk-in Customer" in html[1] and "Rs. 25.50" in html[3]


def test_daily_close_and_month(t):
    assert [tuple(r) for r in reports.daily_close(t.order_headers, t.expenses).collect()] == [
        (MAR1, 3, D("1575.50"), D("525.17"), D("1200.00"), D("375.50"), True),
        (MAR2, 2, D("770.00"), D("385.00"), D("1500.00"), D("-730.00"), False),
        (dt.date(2024, 3, 3), 1, D("0.00"), D("0.00"), D("0.00"), D("0.00"), True)]
    (month,) = reports.monthly_sales(t.order_headers, t.order_items, t.expenses).collect()
    assert month.asDict() | {"month": MAR1, "orders": 6, "sales": D("2345.50"), "product_revenue": D("1415.50"),
                             "deal_revenue": D("930.00"), "expenses": D("2700.00"), "net_cash": D("-354.50")} == month.asDict()


def test_order_details(t):
    rows = order_ops.order_details(t.order_headers, t.order_items, t.customers, t.products, t.deals)
    picked = rows.where("order_id IN (2, 5, 6)").orderBy("order_id", "position").select(
        "order_id", "position", "customer_name", "line_id", "product_name", "deal_name", "total_price")
    assert [tuple(r) for r in picked.collect()] == [
        (2, 1, "Sam", 3, None, "Duo", D("450.00")), (2, 2, "Sam", 4, "Hot Wings", None, D("350.00")),
        (5, 1, None, 9, None, None, D("70.00")), (5, 2, None, 10, None, None, D("40.00")), (5, 3, None, 11, None, None, D("80.00")),
        (6, 0, None, None, None, None, None)]


def test_visits_need_a_phone(t):
    noon = ts("2024-03-01 12:15:00")
    assert [tuple(r) for r in customers.customer_visits(t.customers, t.order_headers).collect()] == [
        ("03000000001", 1, D("800.00"), noon, noon, 1)]


def test_retention_waits_for_the_follow_up(spark):
    # Invented callers: the first comes back within 30 days, the last one's 30 days are not over.
    people = spark.createDataFrame([(k, "Kim", f"0300000000{k}") for k in (1, 2, 3)], "id long, name string, phone string")
    days = [(1, "2024-01-10"), (1, "2024-02-01"), (2, "2024-01-05"), (3, "2024-03-20")]
    orders = spark.createDataFrame([(k, c, D(1), ts(day)) for k, (c, day) in enumerate(days)],
                                   "id long, customer_id long, total_amount decimal(18,2), order_date timestamp_ntz")
    assert [tuple(r)[1:] for r in customers.customer_retention(people, orders).collect()] == [(2, 1, 0.5), (1, 0, 0.0), (1, 0, None)]
