"""A hand-sized point-of-sale dataset with boundaries, orphans, ties and empty days.

All names, phone numbers and addresses are made up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from tillstream.sources import schemas

T0 = dt.datetime(2024, 1, 1)


def ts(text):
    return dt.datetime.fromisoformat(text)


PRODUCTS = [
    (1, "House Burger", "Burgers", D("200.00"), True, T0, T0),
    (2, "Chips", "Sides", D("100.00"), True, T0, T0),
    (3, "Hot Wings", "Wings", D("350.00"), False, T0, T0),
    (4, "House Burger", "Burgers", D("250.00"), True, T0, T0),
    (5, "Dip", None, D("25.50"), True, T0, T0),
]
DEALS = [
    (1, "Duo", "For two", D("450.00"), True, T0, T0),
    (2, "Wing Box", None, D("400.00"), False, T0, T0),
    (3, "Empty Box", None, D("100.00"), True, T0, T0),
]
DEAL_ITEMS = [(1, 1, 1, 2), (2, 1, 3, 1), (3, 2, 3, 1)]
CUSTOMERS = [
    (1, "Sam", "03000000001", "12 Long Street, Block 7, Harbour Town", T0),
    (2, "Sam", None, None, T0),
]
ORDERS = [
    (1, None, D("500.00"), ts("2024-03-01 00:00:00"), True),
    (2, 1, D("800.00"), ts("2024-03-01 12:15:00"), False),
    (3, 2, D("275.50"), ts("2024-03-01 12:59:59"), False),
    (4, None, D("580.00"), ts("2024-03-02 23:59:59"), True),
    (5, None, D("190.00"), ts("2024-03-02 23:59:59"), True),
    (6, None, D("0.00"), ts("2024-03-03 00:00:00"), True),
]
ORDER_ITEMS = [
    (1, 1, 1, None, 2, D("200.00"), D("400.00")),
    (2, 1, 2, None, 1, D("100.00"), D("100.00")),
    (3, 2, None, 1, 1, D("450.00"), D("450.00")),
    (4, 2, 3, None, 1, D("350.00"), D("350.00")),
    (5, 3, 4, None, 1, D("250.00"), D("250.00")),
    (6, 3, 5, None, 1, D("25.50"), D("25.50")),
    (7, 4, 1, None, 1, D("180.00"), D("180.00")),
    (8, 4, None, 2, 1, D("400.00"), D("400.00")),
    (9, 5, 98, None, 1, D("70.00"), D("70.00")),
    (10, 5, 99, None, 1, D("40.00"), D("40.00")),
    (11, 5, None, 77, 1, D("80.00"), D("80.00")),
]
EXPENSES = [
    (1, "Oil", D("1200.00"), 5, "Raw Material", ts("2024-03-01 00:00:00"), T0, "ltr"),
    (2, "Gas", D("1500.00"), 1, "General", ts("2024-03-02 00:00:00"), T0, None),
]


def write_golden(spark, folder):
    """Write the golden tables as Parquet under ``folder``; return ``folder``."""
    data = {"products": PRODUCTS, "deals": DEALS, "deal_items": DEAL_ITEMS, "customers": CUSTOMERS,
            "order_headers": ORDERS, "order_items": ORDER_ITEMS, "expenses": EXPENSES}
    for name, rows in data.items():
        spark.createDataFrame(rows, schemas.STORED[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
