"""Tables of several outlets merge without mixing up their rows, and a restore's effects are told row by row."""

import datetime as dt
from decimal import Decimal

from tillstream.sources import backup, outlets, schemas
from tillstream.sources.tables import Tables

NOON = dt.datetime(2024, 5, 1, 12)


def tables(spark, **rows) -> Tables:
    """Tables with the given rows, each a dict; columns left out are NULL."""
    return Tables(**{name: spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])], schema)
                     for name, schema in schemas.STORED.items()})


def outlet(spark, customer: str, price: int) -> Tables:
    """An invented outlet with one known product; its order 1 has a line that sells an unknown one."""
    line = {"order_id": 1, "quantity": 1, "unit_price": Decimal(price), "total_price": Decimal(price)}
    return tables(spark, products=[{"id": 1, "name": "Tea", "price": Decimal(price)}], customers=[{"id": 1, "name": customer}],
                  order_headers=[{"id": 1, "customer_id": 1, "total_amount": Decimal(2 * price), "order_date": NOON},
                                 {"id": 2, "customer_id": 9, "total_amount": Decimal(0)}],
                  order_items=[{"id": 1, "product_id": 1, **line}, {"id": 2, "product_id": 2, **line}])


def test_colliding_ids_stay_apart(spark, scratch_dir):
    merged = outlets.write_merged(outlets.merge_outlets([outlet(spark, "Ann", 3), outlet(spark, "Bob", 5)]), f"{scratch_dir}/merged")
    for _, df in merged.items():
        assert df.select("id").distinct().count() == df.count()
    assert merged.products.count() == 2
    assert sorted(map(tuple, outlets.chain_orders(merged).collect()), key=lambda r: r[:2]) == [
        (0, 1, Decimal(6), NOON, "Ann", 2, Decimal(6), 1), (0, 2, Decimal(0), None, None, 0, Decimal(0), 0),
        (1, 1, Decimal(10), NOON, "Bob", 2, Decimal(10), 1), (1, 2, Decimal(0), None, None, 0, Decimal(0), 0)]


def test_effects_of_a_restore(spark):
    old = tables(spark, products=[{"id": 1, "name": "Tea"}, {"id": 2, "name": "Bun"}, {"id": 3, "name": "Pie"}])
    new = tables(spark, products=[{"id": 1, "name": "tea", "category": "Drinks"}, {"id": 2, "name": "Bun"}],
                 customers=[{"id": 7}])
    assert sorted(map(tuple, backup.restore_effects(old, new).collect())) == [
        ("customers", 7, "lost", None), ("products", 1, "reverted", "category,name"), ("products", 3, "returned", None)]
    assert backup.restore_effects(old, old).isEmpty()
