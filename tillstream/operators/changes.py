"""Applying change batches to the catalogue and to expenses.

Every function is a pure transformation ``(current tables, changes, now) ->
new table`` (plus rejected rows); the caller writes the result to a new
path, never over the table being read.  When a batch changes one id
several times, the highest ``seq`` wins.  Catalogue changes come as
``checked`` by :func:`validate_products` or :func:`validate_deals`, so a batch
is judged once, against the tables as they were before it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import as_timestamp, ts_lit
from tillstream.functions.text import blank_to_null, strip_space
from tillstream.operators.ids import assign_ids, high_water
from tillstream.session import shared_dir
from tillstream.operators.validate import known_ids, parse_expense_fields, validate_deals, validate_products

PRODUCT_COLUMNS = ["id", "name", "category", "price", "is_active", "created_at", "updated_at"]
DEAL_COLUMNS = ["id", "name", "description", "price", "is_active", "created_at", "updated_at"]
EXPENSE_COLUMNS = ["id", "description", "amount", "quantity", "category", "date", "created_at", "unit"]


def _latest(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per id, the columns of the row with the highest seq (one partial aggregate)."""
    return (df.groupBy("id").agg(F.max_by(F.struct(*cols, "seq"), "seq").alias("_w"))
            .select("id", *[F.col(f"_w.{c}").alias(c) for c in cols + ["seq"]]))


def _accepted(checked: DataFrame, action: str) -> DataFrame:
    return checked.where(F.col("accepted") & (F.col("action") == action))


def _rejected(checked: DataFrame) -> DataFrame:
    return checked.where(~F.col("accepted")).select("seq", "action", "id", "reason")


# Products ---------------------------------------------------------------------

def products_insert(products: DataFrame, checked: DataFrame, now) -> DataFrame:
    """Accepted inserts as new active products: seq plus the new row (ids above every id in use)."""
    ok = _accepted(checked, "insert")
    stamp = ts_lit(now)
    new = assign_ids(ok, ["seq"], high_water(products), "new_id")
    return new.select("seq", F.col("new_id").alias("id"), "name", "category", "price",
                      F.lit(True).alias("is_active"), stamp.alias("created_at"),
                      stamp.alias("updated_at")).orderBy("seq")


def products_update(products: DataFrame, checked: DataFrame, now) -> DataFrame:
    """The whole products table with accepted edits applied (name, category, price, updated_at);
    is_active and created_at stay."""
    ok = _accepted(checked, "update")
    win = _latest(ok, ["name", "category", "price"]).select(
        "id", F.lit(True).alias("_hit"), *[F.col(c).alias(f"_n_{c}") for c in ("name", "category", "price")])
    j = products.join(win, "id", "left")
    hit = F.col("_hit").isNotNull()
    return j.select("id", *[F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
                            for c in ("name", "category", "price")],
                    "is_active", "created_at",
                    F.when(hit, ts_lit(now)).otherwise(F.col("updated_at")).alias("updated_at"))


def _deactivate(table: DataFrame, ids: DataFrame, now, columns: list[str]) -> DataFrame:
    hit_ids = ids.select("id").distinct().withColumn("_hit", F.lit(True))
    j = table.join(hit_ids, "id", "left")
    hit = F.col("_hit").isNotNull()
    return j.select(*[F.when(hit, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_active"
                      else F.when(hit, ts_lit(now)).otherwise(F.col(c)).alias(c) if c == "updated_at"
                      else F.col(c) for c in columns])


def products_deactivate(products: DataFrame, checked: DataFrame, now) -> DataFrame:
    """The whole products table with accepted deactivations applied (soft delete)."""
    ok = _accepted(checked, "deactivate")
    return _deactivate(products, ok, now, PRODUCT_COLUMNS)


# Deals --------------------------------------------------------------------------

@dataclass
class DealInsert:
    components: DataFrame  # seq, position, new_deal_id, name, description, price, product_id, quantity
    deals: DataFrame       # new deal rows
    deal_items: DataFrame  # new component rows


def deals_insert(deals: DataFrame, deal_items: DataFrame, checked: DataFrame, now) -> DealInsert:
    """Accepted deal inserts as new active deals with one component row per item, in items order."""
    ok = _accepted(checked, "insert")
    new = assign_ids(ok, ["seq"], high_water(deals), "new_deal_id")
    comps = new.select("seq", "new_deal_id", "name", "description", "price",
                       F.posexplode("items").alias("pos", "item")).select(
        "seq", (F.col("pos") + 1).cast("int").alias("position"), "new_deal_id", "name", "description",
        "price", F.col("item.product_id").alias("product_id"), F.col("item.quantity").alias("quantity"))
    stamp = ts_lit(now)
    new_deals = new.select(F.col("new_deal_id").alias("id"), "name", "description", "price",
                           F.lit(True).alias("is_active"), stamp.alias("created_at"), stamp.alias("updated_at"))
    items = assign_ids(comps, ["new_deal_id", "position"], high_water(deal_items), "id").select(
        "id", F.col("new_deal_id").alias("deal_id"), "product_id", "quantity")
    return DealInsert(comps.orderBy("seq", "position"), new_deals, items)


@dataclass
class DealUpdate:
    deals: DataFrame
    deal_items: DataFrame
    components: DataFrame  # deal_id, position, product_id, quantity over the resulting deal_items


def deals_update(deals: DataFrame, deal_items: DataFrame, checked: DataFrame, now) -> DealUpdate:
    """Apply accepted deal edits: header replaced, all components replaced by the edit's items."""
    ok = _accepted(checked, "update")
    win = _latest(ok, ["name", "description", "price", "items"])
    heads = win.select("id", F.lit(True).alias("_hit"),
                       *[F.col(c).alias(f"_n_{c}") for c in ("name", "description", "price")])
    j = deals.join(heads, "id", "left")
    hit = F.col("_hit").isNotNull()
    new_deals = j.select("id", *[F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c)
                                 for c in ("name", "description", "price")],
                         "is_active", "created_at",
                         F.when(hit, ts_lit(now)).otherwise(F.col("updated_at")).alias("updated_at"))
    kept = deal_items.join(win.select(F.col("id").alias("deal_id")), "deal_id", "left_anti")
    added = win.select(F.col("id").alias("deal_id"), "seq", F.posexplode("items").alias("pos", "item")).select(
        "deal_id", "seq", "pos", F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"))
    added = assign_ids(added, ["seq", "pos"], high_water(deal_items), "id").select(
        "id", "deal_id", "product_id", "quantity")
    items = kept.select("id", "deal_id", "product_id", "quantity").unionByName(added)
    return DealUpdate(new_deals, items, components_by_position(items))


def components_by_position(deal_items: DataFrame) -> DataFrame:
    """deal_id, position (1-based rank by component id within the deal), product_id, quantity."""
    w = Window.partitionBy("deal_id").orderBy("id")
    return deal_items.select("deal_id", F.row_number().over(w).cast("int").alias("position"),
                             "product_id", "quantity").orderBy("deal_id", "position")


def deals_deactivate(deals: DataFrame, checked: DataFrame, now) -> DataFrame:
    """The whole deals table with accepted deactivations applied; components stay."""
    ok = _accepted(checked, "deactivate")
    return _deactivate(deals, ok, now, DEAL_COLUMNS)


# A whole catalogue batch ------------------------------------------------------------

@dataclass
class CatalogueResult:
    outcome: DataFrame     # source, seq, applied, reason
    products: DataFrame
    deals: DataFrame
    deal_items: DataFrame
    quarantine: DataFrame  # rejected changes of both kinds


def _outcome(checked: DataFrame, source: str) -> DataFrame:
    ok = checked.where(F.col("accepted") & F.col("id").isNotNull())
    top = ok.groupBy("action", "id").agg(F.max("seq").alias("_top"))
    j = checked.join(top, ["action", "id"], "left")
    superseded = F.col("accepted") & F.col("_top").isNotNull() & (F.col("seq") < F.col("_top"))
    reason = F.when(superseded, F.lit("superseded")).otherwise(F.col("reason"))
    return j.select(F.lit(source).alias("source"), "seq", (F.col("accepted") & ~superseded).alias("applied"),
                    reason.alias("reason"))


def catalogue_changes(products: DataFrame, deals: DataFrame, deal_items: DataFrame,
                      product_changes: DataFrame, deal_changes: DataFrame, now) -> CatalogueResult:
    """A whole catalogue batch: inserts, then updates, then deactivations, for products and deals."""
    shared_dir(products.sparkSession)
    pc = validate_products(product_changes, products).checkpoint()
    dc = validate_deals(deal_changes, deals).checkpoint()
    outcome = _outcome(pc, "product").unionByName(_outcome(dc, "deal"))
    p1 = products.select(*PRODUCT_COLUMNS).unionByName(products_insert(products, pc, now).drop("seq"))
    p3 = products_deactivate(products_update(p1, pc, now), pc, now)
    ins = deals_insert(deals, deal_items, dc, now)
    d1 = deals.select(*DEAL_COLUMNS).unionByName(ins.deals)
    di1 = deal_items.select("id", "deal_id", "product_id", "quantity").unionByName(ins.deal_items)
    upd = deals_update(d1, di1, dc, now)
    d3 = deals_deactivate(upd.deals, dc, now)
    quarantine = reduce(DataFrame.unionByName, [
        _rejected(pc).withColumn("source", F.lit("product")),
        _rejected(dc).withColumn("source", F.lit("deal"))])
    return CatalogueResult(outcome.orderBy("source", "seq"), p3, d3, upd.deal_items, quarantine)


# Expenses ---------------------------------------------------------------------------

def _expense_entries(changes: DataFrame, action: str, now) -> DataFrame:
    """Entries of one action with form defaults filled and fields parsed."""
    e = changes.where(F.col("action") == F.lit(action))
    stamp = as_timestamp(now)
    now_text = stamp.strftime("%Y-%m-%dT%H:%M:%S.") + f"{stamp.microsecond // 1000:03d}Z"
    e = e.withColumn("date", F.when(blank_to_null(strip_space("date")).isNull(), F.lit(now_text))
                     .otherwise(F.col("date")))
    e = parse_expense_fields(e)
    return (e.withColumn("unit", F.coalesce("unit", F.lit("")))
            .withColumn("category", F.coalesce(blank_to_null("category"), F.lit("General"))))


@dataclass
class ExpenseChange:
    result: DataFrame
    rejected: DataFrame  # seq, action, id, reason


def expenses_insert(expenses: DataFrame, changes: DataFrame, now) -> ExpenseChange:
    """Accepted insert entries as new expense rows (seq first), ids above every id in use."""
    e = _expense_entries(changes, "insert", now)
    ok = e.where(F.col("_reason").isNull())
    new = assign_ids(ok, ["seq"], high_water(expenses), "new_id")
    out = new.select("seq", F.col("new_id").alias("id"), "description", F.col("p_amount").alias("amount"),
                     F.col("p_quantity").alias("quantity"), "category", F.col("p_date").alias("date"),
                     ts_lit(now).alias("created_at"), "unit").orderBy("seq")
    rejected = e.where(F.col("_reason").isNotNull()).select("seq", "action", "id", F.col("_reason").alias("reason"))
    return ExpenseChange(out, rejected)


def expenses_update(expenses: DataFrame, changes: DataFrame, now) -> ExpenseChange:
    """The whole expenses table with accepted edits applied (all six fields replaced)."""
    e = _expense_entries(changes, "update", now)
    ids = known_ids(expenses, e).select(F.col("id").alias("_id")).withColumn("_known", F.lit(True))
    e = e.join(ids, e["id"] == ids["_id"], "left").drop("_id")
    e = e.withColumn("_reason", F.when(F.col("_known").isNull(), F.lit("unknown id")).otherwise(F.col("_reason")))
    ok = e.where(F.col("_reason").isNull()).select(
        "id", "seq", "description", F.col("p_amount").alias("amount"), F.col("p_quantity").alias("quantity"),
        "category", F.col("p_date").alias("date"), "unit")
    fields = ["description", "amount", "quantity", "category", "date", "unit"]
    win = _latest(ok, fields).select("id", F.lit(True).alias("_hit"), *[F.col(c).alias(f"_n_{c}") for c in fields])
    j = expenses.join(win, "id", "left")
    hit = F.col("_hit").isNotNull()
    out = j.select(*[F.col(c) if c in ("id", "created_at") else
                     F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in EXPENSE_COLUMNS])
    rejected = e.where(F.col("_reason").isNotNull()).select("seq", "action", "id", F.col("_reason").alias("reason"))
    return ExpenseChange(out, rejected)


def expenses_delete(expenses: DataFrame, changes: DataFrame) -> ExpenseChange:
    """The expenses table without the rows named by delete entries; unknown ids are rejected."""
    d = changes.where(F.col("action") == F.lit("delete"))
    ids = d.select("id").where(F.col("id").isNotNull()).distinct()
    remaining = expenses.join(ids, "id", "left_anti").select(*EXPENSE_COLUMNS)
    known = known_ids(expenses, d)
    rejected = d.join(known, "id", "left_anti").select("seq", "action", "id", F.lit("unknown id").alias("reason"))
    return ExpenseChange(remaining, rejected)


def write_catalogue(result: CatalogueResult, out: str) -> None:
    """Write the new catalogue tables and the quarantine under the new folder ``out``.

    The tables being read are never written; a reader switches to ``out``
    only after every table is there.
    """
    result.products.write.mode("errorifexists").parquet(f"{out}/products.parquet")
    result.deals.write.mode("errorifexists").parquet(f"{out}/deals.parquet")
    result.deal_items.write.mode("errorifexists").parquet(f"{out}/deal_items.parquet")
    result.quarantine.write.mode("errorifexists").parquet(f"{out}/_quarantine.parquet")
