"""Checks on change batches and order requests.

Each check returns every input row with ``accepted`` and the first failing
``reason`` (NULL when accepted).  Rules are evaluated as one ``CASE`` per
row, so a batch is split into accepted and rejected rows in a single pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.text import clean_phone, clean_text, strip_space

CATALOGUE_ACTIONS = ("insert", "update", "deactivate")


def _first(*rules: tuple[Column, str]) -> Column:
    """The reason of the first rule that holds, else NULL."""
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def known_ids(table: DataFrame, changes: DataFrame) -> DataFrame:
    """The distinct ids of ``table`` that ``changes`` names.  The semi-join keeps the
    small side (the batch's ids) as the one to broadcast or shuffle, so a large table's
    ids are filtered where they are read instead of all being de-duplicated."""
    named = changes.select("id").where(F.col("id").isNotNull())
    return table.select("id").join(named, "id", "left_semi").distinct()


def _with_known(changes: DataFrame, table: DataFrame) -> DataFrame:
    ids = known_ids(table, changes).select(F.col("id").alias("_id")).withColumn("_known", F.lit(True))
    return (changes.join(ids, changes["id"] == ids["_id"], "left").drop("_id")
            .withColumn("_known", F.coalesce("_known", F.lit(False))))


def validate_products(changes: DataFrame, products: DataFrame) -> DataFrame:
    """seq, action, accepted, reason for every product change (plus the change's own columns)."""
    a = F.col("action")
    by_id = a.isin("update", "deactivate")
    edits = a.isin("insert", "update")
    reason = _first(
        (~a.isin(*CATALOGUE_ACTIONS) | a.isNull(), "unknown action"),
        (by_id & ~F.col("_known"), "unknown id"),
        (edits & _blank(F.col("name")), "missing name"),
        (edits & _blank(F.col("category")), "missing category"),
        (edits & (F.col("price").isNull() | (F.col("price") < 0)), "bad price"),
    )
    out = _with_known(changes, products).withColumn("reason", reason)
    return out.withColumn("accepted", F.col("reason").isNull()).drop("_known")


def validate_deals(changes: DataFrame, deals: DataFrame) -> DataFrame:
    """seq, action, accepted, reason for every deal change, component lists included."""
    a = F.col("action")
    by_id = a.isin("update", "deactivate")
    edits = a.isin("insert", "update")
    bad_item = F.exists("items", lambda x: x["product_id"].isNull() | x["quantity"].isNull()
                        | (x["quantity"] <= 0))
    reason = _first(
        (~a.isin(*CATALOGUE_ACTIONS) | a.isNull(), "unknown action"),
        (by_id & ~F.col("_known"), "unknown id"),
        (edits & _blank(F.col("name")), "missing name"),
        (edits & (F.col("price").isNull() | (F.col("price") < 0)), "bad price"),
        (edits & (F.col("items").isNull() | (F.size("items") == 0)), "no items"),
        (edits & bad_item, "bad item"),
    )
    out = _with_known(changes, deals).withColumn("reason", reason)
    return out.withColumn("accepted", F.col("reason").isNull()).drop("_known")


# Expense form entries ---------------------------------------------------------

_AMOUNT = r"^-?[0-9]+(\.[0-9]+)?$"
_WHOLE = r"^-?[0-9]+$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?Z$"


def parse_expense_fields(df: DataFrame) -> DataFrame:
    """Add the parsed amount, quantity and date of typed expense fields and the reason
    of the first failing field (``_reason``)."""
    amount_t = strip_space("amount")
    qty_t = strip_space("quantity")
    date_t = strip_space("date")
    amount_ok = amount_t.rlike(_AMOUNT)
    amount_v = F.when(amount_ok, amount_t.try_cast("decimal(38,18)"))
    money = F.round(amount_v, 2).try_cast("decimal(18,2)")
    amount_good = money.isNotNull() & (amount_v > 0)
    qty_v = F.when(qty_t.rlike(_WHOLE), qty_t.try_cast("int"))
    # The sign is read from the text, and a whole number that does not fit is no quantity either.
    qty_bad = qty_t.rlike(r"^-0*[1-9][0-9]*$") | (qty_t.rlike(_WHOLE) & qty_v.isNull())
    qty_parsed = F.when(qty_bad, F.lit(None)).when(qty_v.isNull() | (qty_v == 0), F.lit(1)).otherwise(qty_v)
    date_missing = _blank(date_t)
    date_shape = date_t.rlike(_DATE) | date_t.rlike(_ISO)
    date_v = F.when(date_shape, F.regexp_replace(date_t, "Z$", "").try_cast("timestamp_ntz"))
    reason = _first(
        (_blank(F.col("description")), "missing description"),
        (~F.coalesce(amount_good, F.lit(False)), "bad amount"),
        (F.coalesce(qty_bad, F.lit(False)), "bad quantity"),
        (date_missing, "missing date"),
        (date_v.isNull(), "bad date"),
    )
    return (df.withColumn("_reason", reason)
            .withColumn("p_amount", F.when(amount_good, money))
            .withColumn("p_quantity", qty_parsed.cast("int"))
            .withColumn("p_date", date_v))


def validate_expenses(changes: DataFrame) -> DataFrame:
    """seq, accepted, reason and parsed amount, quantity and date of every insert or update entry."""
    entries = changes.where(F.col("action").isin("insert", "update"))
    out = parse_expense_fields(entries)
    return out.select("seq", F.col("_reason").isNull().alias("accepted"), F.col("_reason").alias("reason"),
                      F.col("p_amount").alias("amount"), F.col("p_quantity").alias("quantity"),
                      F.col("p_date").alias("date"))


# Order requests -------------------------------------------------------------

ITEM_TYPES = ("product", "deal")


def order_request_reason() -> Column:
    """The first failing check of an order request, NULL when it is accepted."""
    items = F.col("items")
    walk_in = F.col("is_walk_in")
    name_blank = F.coalesce(clean_text(F.col("customer.name")).isNull(), F.lit(True))
    return _first(
        (items.isNull() | (F.size(items) == 0), "no items"),
        (F.exists(items, lambda x: x["type"].isNull() | ~x["type"].isin(*ITEM_TYPES)), "unknown item type"),
        (F.exists(items, lambda x: x["quantity"].isNull() | (x["quantity"] < 1)), "bad quantity"),
        (F.exists(items, lambda x: x["price"].isNull()), "missing price"),
        (walk_in.isNull(), "walk-in flag missing"),
        ((walk_in == F.lit(False)) & name_blank, "name required"),
    )


def cleaned_contact(df: DataFrame) -> DataFrame:
    """Add name, phone and address cleaned as a till form does: trimmed, phone reduced to
    digits, blanks NULL; all NULL for walk-ins (and when the flag is missing)."""
    named = F.col("is_walk_in") == F.lit(False)
    return (df.withColumn("name", F.when(named, clean_text(F.col("customer.name"))))
            .withColumn("phone", F.when(named, clean_phone(F.col("customer.phone"))))
            .withColumn("address", F.when(named, clean_text(F.col("customer.address")))))


def validate_orders(requests: DataFrame) -> DataFrame:
    """Every order request row (copies included) with accepted, reason and cleaned contact fields."""
    out = cleaned_contact(requests.withColumn("reason", order_request_reason()))
    return out.select("request_id", "received_at", F.col("reason").isNull().alias("accepted"), "reason",
                      "name", "phone", "address")
