"""Deal suggestions equal a plain count of every subset of every basket; chances hold on the days that followed."""

import datetime as dt
import os
from collections import Counter
from itertools import combinations
from math import prod

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.conftest import data_dir
from tillstream.operators import dealing, suggestions
from tillstream.operators.suggestions import deal_suggestions, reorder_chance
from tillstream.sources.tables import read_table

AS_OF = dt.datetime(2025, 12, 1)


def _tables(spark, scale, *names):
    return [read_table(spark, os.path.join(data_dir(), scale), n) for n in names]


def _plain(items, products, deals, deal_items, least):
    price = {p["id"]: p["price"] for p in products.where("is_active").collect()}
    baskets = {}
    for r in items.select("order_id", "product_id").collect():
        if r["product_id"] in price:
            baskets.setdefault(r["order_id"], set()).add(r["product_id"])
    held = Counter(s for b in baskets.values() for k in range(1, len(b) + 1) for s in combinations(sorted(b), k))
    active = {d["id"] for d in deals.where("is_active").collect()}
    offers = {}
    for r in deal_items.collect():
        if r["deal_id"] in active:
            offers.setdefault(r["deal_id"], set()).add(r["product_id"])
    n = len(baskets)
    return {",".join(map(str, s)): (len(s), count, count / n, count / n / prod(held[x,] / n for x in s), sum(price[x] for x in s))
            for s, count in held.items() if len(s) > 1 and count >= least and not any(o.issuperset(s) for o in offers.values())}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_frequent_set_is_suggested(spark, scale):
    tables = _tables(spark, scale, "order_items", "products", "deals", "deal_items")
    expected = _plain(*tables, 3)
    found = {r[0]: tuple(r[1:]) for r in deal_suggestions(*tables, min_orders=3, min_share=0).collect()}
    assert expected and found.keys() == expected.keys()
    for key, row in expected.items():
        assert found[key] == pytest.approx(row)


def test_sets_that_a_deal_offers_are_left_out(spark):
    items = spark.createDataFrame([(o, p) for o in range(4) for p in (1, 2, 3)] + [(9, 4)], "order_id long, product_id long")
    products = spark.sql("SELECT id, CAST(id AS DECIMAL(18,2)) AS price, id < 4 AS is_active FROM range(1, 5)")
    deals = spark.createDataFrame([(1, True), (2, False)], "id long, is_active boolean")
    parts = spark.createDataFrame([(1, 1), (1, 2), (1, 4), (2, 1), (2, 3)], "deal_id long, product_id long")
    found = deal_suggestions(items, products, deals, parts, min_orders=4).collect()
    assert [tuple(r) for r in found] == [("1,2,3", 3, 4, 1.0, 1.0, 6), ("1,3", 2, 4, 1.0, 1.0, 4), ("2,3", 2, 4, 1.0, 1.0, 5)]
    assert deal_suggestions(items, products, deals, parts, min_orders=5).count() == 0
    assert deal_suggestions(items.limit(0), products, deals, parts).count() == 0


def test_chances_hold_on_the_days_that_followed(spark):
    customers, orders = _tables(spark, "sf0.01", "customers", "order_headers")
    found = reorder_chance(customers, orders, AS_OF)
    chances = {r["phone_key"]: r["chance"] for r in found.collect()}
    later = orders.where((F.col("order_date") >= AS_OF.isoformat(" ")) & (F.col("order_date") < "2025-12-31"))
    back = {r["phone_key"] for r in reorder_chance(customers, later, dt.datetime(2026, 1, 1)).collect()}
    came = [float(k in back) for k in chances]
    mean = sum(came) / len(came)
    error = sum((c - y) ** 2 for c, y in zip(chances.values(), came, strict=True))
    assert 0 <= min(chances.values()) and max(chances.values()) <= 1
    assert error <= 0.85 * sum((mean - y) ** 2 for y in came)
    assert rows_of(reorder_chance(customers, orders.where(F.col("order_date") < AS_OF.isoformat(" ")), AS_OF)) == rows_of(found)


def test_chances_without_a_past(spark):
    customers, orders = _tables(spark, "sf0.001", "customers", "order_headers")
    assert reorder_chance(customers, orders.limit(0), AS_OF).count() == 0
    first = orders.agg(F.min("order_date")).first()[0]
    assert {r["chance"] for r in reorder_chance(customers, orders, first + dt.timedelta(days=20)).collect()} == {0.5}


def test_baskets_are_dealt_to_more_tasks_for_more_lines(spark, monkeypatch):
    tasks = []

    class Watched(suggestions.FPGrowth):
        def fit(self, baskets):
            tasks.append(baskets.rdd.getNumPartitions())
            return super().fit(baskets)

    monkeypatch.setattr(suggestions, "FPGrowth", Watched)
    monkeypatch.setattr(dealing, "ROWS_A_TASK", 10)
    items = spark.sql("SELECT id DIV 2 AS order_id, id % 2 AS product_id FROM range(200)")
    products = spark.sql("SELECT id, CAST(1 AS DECIMAL(18,2)) AS price, true AS is_active FROM range(2)")
    deals, parts = spark.createDataFrame([], "id long, is_active boolean"), spark.createDataFrame([], "deal_id long, product_id long")
    assert [r["orders"] for r in deal_suggestions(items, products, deals, parts).collect()] == [100]
    assert tasks == [20]
