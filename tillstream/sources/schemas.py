"""Declared schemas of the stored tables and of the raw inputs.

Types are never inferred: every read names its schema.  Money is
decimal(18,2) so that sums are exact and do not depend on partition order;
wall-clock times are timestamp_ntz.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCTS = _struct(("id", T.LongType()), ("name", T.StringType()), ("category", T.StringType()),
                   ("price", MONEY), ("is_active", T.BooleanType()), ("created_at", TS),
                   ("updated_at", TS))
DEALS = _struct(("id", T.LongType()), ("name", T.StringType()), ("description", T.StringType()),
                ("price", MONEY), ("is_active", T.BooleanType()), ("created_at", TS),
                ("updated_at", TS))
DEAL_ITEMS = _struct(("id", T.LongType()), ("deal_id", T.LongType()), ("product_id", T.LongType()),
                     ("quantity", T.IntegerType()))
CUSTOMERS = _struct(("id", T.LongType()), ("name", T.StringType()), ("phone", T.StringType()),
                    ("address", T.StringType()), ("created_at", TS))
ORDER_HEADERS = _struct(("id", T.LongType()), ("customer_id", T.LongType()), ("total_amount", MONEY),
                        ("order_date", TS), ("is_walk_in", T.BooleanType()))
ORDER_ITEMS = _struct(("id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
                      ("deal_id", T.LongType()), ("quantity", T.IntegerType()), ("unit_price", MONEY),
                      ("total_price", MONEY))
EXPENSES = _struct(("id", T.LongType()), ("description", T.StringType()), ("amount", MONEY),
                   ("quantity", T.IntegerType()), ("category", T.StringType()), ("date", TS),
                   ("created_at", TS), ("unit", T.StringType()))

# The seven stored tables, in the order reports list them.
STORED = {
    "products": PRODUCTS,
    "deals": DEALS,
    "deal_items": DEAL_ITEMS,
    "customers": CUSTOMERS,
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "expenses": EXPENSES,
}

# NOT NULL columns of each stored table besides its id.
REQUIRED = {
    "products": ["name", "price"],
    "deals": ["name", "price"],
    "deal_items": ["deal_id", "product_id"],
    "customers": [],
    "order_headers": ["total_amount"],
    "order_items": ["order_id", "quantity", "unit_price", "total_price"],
    "expenses": ["description", "amount"],
}

# Column defaults declared for the stored tables (applied where a value is NULL).
DEFAULTS = {
    "products": {"is_active": True},
    "deals": {"is_active": True},
    "deal_items": {"quantity": 1},
    "order_headers": {"is_walk_in": False},
    "expenses": {"quantity": 1},
}

ORDER_ITEM_REQUEST = _struct(("type", T.StringType()), ("id", T.LongType()),
                             ("quantity", T.IntegerType()), ("price", MONEY))
ORDER_REQUESTS = _struct(("request_id", T.LongType()), ("placed_at", T.TimestampType()),
                         ("received_at", T.TimestampType()), ("is_walk_in", T.BooleanType()),
                         ("customer", _struct(("name", T.StringType()), ("phone", T.StringType()),
                                              ("address", T.StringType()))),
                         ("items", T.ArrayType(ORDER_ITEM_REQUEST)))
CART_EVENTS = _struct(("cart_id", T.LongType()), ("seq", T.LongType()), ("ts", TS),
                      ("action", T.StringType()), ("item_type", T.StringType()),
                      ("item_id", T.LongType()))
PRODUCT_CHANGES = _struct(("seq", T.LongType()), ("action", T.StringType()), ("id", T.LongType()),
                          ("name", T.StringType()), ("category", T.StringType()), ("price", MONEY))
DEAL_CHANGES = _struct(("seq", T.LongType()), ("action", T.StringType()), ("id", T.LongType()),
                       ("name", T.StringType()), ("description", T.StringType()), ("price", MONEY),
                       ("items", T.ArrayType(_struct(("product_id", T.LongType()),
                                                     ("quantity", T.IntegerType())))))
EXPENSE_CHANGES = _struct(("seq", T.LongType()), ("action", T.StringType()), ("id", T.LongType()),
                          ("description", T.StringType()), ("amount", T.StringType()),
                          ("quantity", T.StringType()), ("unit", T.StringType()),
                          ("category", T.StringType()), ("date", T.StringType()))

INPUTS = {
    "order_requests": ORDER_REQUESTS,
    "cart_events": CART_EVENTS,
    "product_changes": PRODUCT_CHANGES,
    "deal_changes": DEAL_CHANGES,
    "expense_changes": EXPENSE_CHANGES,
}

ALL = {**STORED, **INPUTS}
