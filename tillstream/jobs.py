"""Runnable jobs: each reads the tables it needs under a data folder and runs
one operator with the standard parameters below.

Every function takes ``(spark, root)`` where ``root`` is the folder holding
one ``<table>.parquet`` per table, and returns a lazy DataFrame.  The
``*.sql`` files beside the operators state the same results in plain SQL
over views named after the tables; :func:`sql_for` fills in the standard
parameters.
"""

from __future__ import annotations

import datetime as dt
import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import baskets, catalog, changes, ingest, insights, nightly, quality, reports, suggestions, validate
from tillstream.operators import customers as customer_ops
from tillstream.operators import expenses as expense_ops
from tillstream.operators import orders as orders_ops
from tillstream.operators.ids import high_water
from tillstream.plans import documents, forecast
from tillstream.session import new_work_path
from tillstream.sources import backup, conform, profile, schemas
from tillstream.sources import tables as stored
from tillstream.sources.tables import read_table

# Standard parameters of the runnable jobs.
DAY = dt.date(2024, 3, 11)                       # one business day
RANGE = (dt.date(2024, 1, 1), dt.date(2024, 3, 31))  # a quarter, both ends included
AS_OF = dt.datetime(2024, 3, 10, 20, 0, 0)        # a UTC instant (business date 2024-03-11)
NOW = dt.datetime(2026, 1, 1, 0, 0, 0)            # the time stamped on changes
TOP_K = 10
RECENT_K = 100
PAIR_MIN_ORDERS = 10
CATEGORY = "Drinks"
FORECAST_DAYS = 28
FORGET_BEFORE = dt.datetime(2025, 1, 1)           # contacts last seen earlier are removed
OFFER_FROM = dt.datetime(2025, 12, 1)             # start of the days for which customers' return is estimated


def sql_params() -> dict[str, str]:
    a, b = RANGE
    return {
        "day": DAY.isoformat(), "day_end": (DAY + dt.timedelta(days=1)).isoformat(),
        "a": a.isoformat(), "b": b.isoformat(), "b_end": (b + dt.timedelta(days=1)).isoformat(),
        "as_of": AS_OF.isoformat(sep=" "), "now": NOW.isoformat(sep=" "),
        "k": str(TOP_K), "category": CATEGORY, "k_recent": str(RECENT_K), "min_orders": str(PAIR_MIN_ORDERS),
    }


def sql_for(package: str, name: str) -> str:
    """The plain-SQL statement of job ``name`` (a ``.sql`` file in ``package``), with
    the standard parameters filled in."""
    text = resources.files(package).joinpath(f"{name}.sql").read_text()
    for key, value in sql_params().items():
        text = text.replace("{" + key + "}", value)
    # A statement can use others as {name.sql}.
    return re.sub(r"\{(\w+)\.sql\}", lambda other: sql_for(package, other[1]), text)


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


# Sales reports -------------------------------------------------------------

def day_summary(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _t(spark, root, "order_headers")
    return reports.day_summary(o, DAY)


def day_products(spark: SparkSession, root: str) -> DataFrame:
    o, i, p = _t(spark, root, "order_headers", "order_items", "products")
    return reports.day_products(o, i, p, DAY)


def day_deals(spark: SparkSession, root: str) -> DataFrame:
    o, i, d = _t(spark, root, "order_headers", "order_items", "deals")
    return reports.day_deals(o, i, d, DAY)


def day_hourly(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _t(spark, root, "order_headers")
    return reports.day_hourly(o, DAY)


def range_summary(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _t(spark, root, "order_headers")
    return reports.range_summary(o, *RANGE)


def range_products(spark: SparkSession, root: str) -> DataFrame:
    o, i, p = _t(spark, root, "order_headers", "order_items", "products")
    return reports.range_products(o, i, p, *RANGE)


def range_deals(spark: SparkSession, root: str) -> DataFrame:
    o, i, d = _t(spark, root, "order_headers", "order_items", "deals")
    return reports.range_deals(o, i, d, *RANGE)


def avg_order_value(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _t(spark, root, "order_headers")
    return reports.avg_order_value(o, *RANGE)


def top_products(spark: SparkSession, root: str) -> DataFrame:
    i, p = _t(spark, root, "order_items", "products")
    return reports.top_products(i, p, TOP_K)


def top_deals(spark: SparkSession, root: str) -> DataFrame:
    i, d = _t(spark, root, "order_items", "deals")
    return reports.top_deals(i, d, TOP_K)


def daily_close(spark: SparkSession, root: str) -> DataFrame:
    o, e = _t(spark, root, "order_headers", "expenses")
    return reports.daily_close(o, e)


def net_cash(spark: SparkSession, root: str) -> DataFrame:
    o, e = _t(spark, root, "order_headers", "expenses")
    return reports.net_cash(o, e, *RANGE)


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    o, i, e = _t(spark, root, "order_headers", "order_items", "expenses")
    return reports.monthly_sales(o, i, e)


def product_sales_by_day(spark: SparkSession, root: str) -> DataFrame:
    o, i, p = _t(spark, root, "order_headers", "order_items", "products")
    return reports.product_sales_by_day(o, i, p)


def hourly_sales_by_day(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _t(spark, root, "order_headers")
    return reports.hourly_sales_by_day(o)


def category_sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    o, i, p = _t(spark, root, "order_headers", "order_items", "products")
    return reports.category_sales_by_month(o, i, p)


def end_of_day_report(spark: SparkSession, root: str) -> DataFrame:
    o, i, p, d = _t(spark, root, "order_headers", "order_items", "products", "deals")
    return reports.end_of_day_report(o, i, p, d, DAY)


def range_report(spark: SparkSession, root: str) -> DataFrame:
    o, i, p, d, c = _t(spark, root, "order_headers", "order_items", "products", "deals", "customers")
    return reports.range_report(o, i, p, d, c, *RANGE)


def month_report(spark: SparkSession, root: str) -> DataFrame:
    """The range report from the first of the month to the standard day."""
    return reports.month_report(*_t(spark, root, "order_headers", "order_items", "products", "deals", "customers"), DAY)


def month_to_date(spark: SparkSession, root: str) -> DataFrame:
    return reports.month_to_date(*_t(spark, root, "order_headers", "expenses"))


def cash_book(spark: SparkSession, root: str) -> DataFrame:
    return reports.cash_book(*_t(spark, root, "order_headers", "expenses"))


# Orders --------------------------------------------------------------------

def orders_by_date(spark: SparkSession, root: str) -> DataFrame:
    o, c = _t(spark, root, "order_headers", "customers")
    return orders_ops.orders_by_date(o, c, DAY)


def orders_today(spark: SparkSession, root: str) -> DataFrame:
    o, c = _t(spark, root, "order_headers", "customers")
    return orders_ops.orders_today(o, c, AS_OF)


def orders_by_range(spark: SparkSession, root: str) -> DataFrame:
    o, c = _t(spark, root, "order_headers", "customers")
    return orders_ops.orders_by_range(o, c, *RANGE)


def range_orders(spark: SparkSession, root: str) -> DataFrame:
    o, c = _t(spark, root, "order_headers", "customers")
    return orders_ops.range_orders(o, c, *RANGE)


def orders_recent(spark: SparkSession, root: str) -> DataFrame:
    o, c = _t(spark, root, "order_headers", "customers")
    return orders_ops.orders_recent(o, c, RECENT_K)


def order_details(spark: SparkSession, root: str) -> DataFrame:
    o, i, c, p, d = _t(spark, root, "order_headers", "order_items", "customers", "products", "deals")
    return orders_ops.order_details(o, i, c, p, d)


def basket_totals(spark: SparkSession, root: str) -> DataFrame:
    o, i = _t(spark, root, "order_headers", "order_items")
    return orders_ops.basket_totals(o, i)


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    (i,) = _t(spark, root, "order_items")
    return quality.duplicate_lines(i)


def integrity_violations(spark: SparkSession, root: str) -> DataFrame:
    return quality.integrity_violations(stored.load_tables(spark, root))



# Catalogue -----------------------------------------------------------------

def products_active(spark: SparkSession, root: str) -> DataFrame:
    (p,) = _t(spark, root, "products")
    return catalog.products_active(p)


def product_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Looks up every product id that order lines refer to."""
    p, i = _t(spark, root, "products", "order_items")
    return catalog.product_by_id(p, i.select("product_id"))


def products_by_category(spark: SparkSession, root: str) -> DataFrame:
    (p,) = _t(spark, root, "products")
    return catalog.products_by_category(p, CATEGORY)


def product_categories(spark: SparkSession, root: str) -> DataFrame:
    (p,) = _t(spark, root, "products")
    return catalog.product_categories(p)


def deal_components(spark: SparkSession, root: str) -> DataFrame:
    di, p = _t(spark, root, "deal_items", "products")
    return catalog.deal_components(di, p)


def deals_with_items(spark: SparkSession, root: str) -> DataFrame:
    d, di, p = _t(spark, root, "deals", "deal_items", "products")
    return catalog.deals_with_items(d, di, p)


def menu_board(spark: SparkSession, root: str) -> DataFrame:
    return catalog.menu_board(*_t(spark, root, "products", "deals", "deal_items"))


def deal_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Looks up every deal id that order lines refer to."""
    d, di, p, i = _t(spark, root, "deals", "deal_items", "products", "order_items")
    return catalog.deal_by_id(d, di, p, i.select("deal_id"))


# Expenses ------------------------------------------------------------------

def expenses_by_date(spark: SparkSession, root: str) -> DataFrame:
    (e,) = _t(spark, root, "expenses")
    return expense_ops.expenses_by_date(e, DAY)


def expenses_by_range(spark: SparkSession, root: str) -> DataFrame:
    (e,) = _t(spark, root, "expenses")
    return expense_ops.expenses_by_range(e, *RANGE)


def expenses_all(spark: SparkSession, root: str) -> DataFrame:
    (e,) = _t(spark, root, "expenses")
    return expense_ops.expenses_all(e)


def expense_total_day(spark: SparkSession, root: str) -> DataFrame:
    (e,) = _t(spark, root, "expenses")
    return expense_ops.expense_total_day(e, DAY)


def expense_total_range(spark: SparkSession, root: str) -> DataFrame:
    (e,) = _t(spark, root, "expenses")
    return expense_ops.expense_total_range(e, *RANGE)



# Stored tables ---------------------------------------------------------------

def load_tables(spark: SparkSession, root: str) -> DataFrame:
    """Read the seven stored tables with their declared schemas and report what was read."""
    return stored.load_report(stored.load_tables(spark, root))


def table_stats(spark: SparkSession, root: str) -> DataFrame:
    return profile.table_stats(stored.load_tables(spark, root))


def conform_tables(spark: SparkSession, root: str) -> DataFrame:
    """Type the stored tables as raw extracts, write the conformed copy and the rejected
    rows to a new folder under the shared folder, and return the per-table report."""
    raw = {name: spark.read.parquet(stored.table_path(root, name)) for name in schemas.STORED}
    result = conform.conform_tables(raw)
    return conform.write_conformed(result, new_work_path(spark, "conformed"))


def export_tables(spark: SparkSession, root: str) -> DataFrame:
    """Back up the stored tables to a new folder under the shared folder; return the manifest."""
    return backup.export_tables(stored.load_tables(spark, root), new_work_path(spark, "backup"), NOW)



# Change batches ------------------------------------------------------------

def validate_products(spark: SparkSession, root: str) -> DataFrame:
    c, p = _t(spark, root, "product_changes", "products")
    return validate.validate_products(c, p).select("seq", "action", "accepted", "reason").orderBy("seq")


def validate_deals(spark: SparkSession, root: str) -> DataFrame:
    c, d = _t(spark, root, "deal_changes", "deals")
    return validate.validate_deals(c, d).select("seq", "action", "accepted", "reason").orderBy("seq")


def _stored(spark: SparkSession, label: str, rejected: DataFrame, **tables: DataFrame) -> dict[str, DataFrame]:
    """Writes the result of a change batch and its rejected rows to a new folder under the
    shared folder, and returns the tables as read back from there."""
    folder = new_work_path(spark, label)
    for name, table in (tables | {"_rejected": rejected}).items():
        table.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return {name: spark.read.schema(table.schema).parquet(f"{folder}/{name}.parquet") for name, table in tables.items()}


def _refused(checked: DataFrame, action: str) -> DataFrame:
    return checked.where(~F.col("accepted") & (F.col("action") == action)).select("seq", "action", "id", "reason")


def products_insert(spark: SparkSession, root: str) -> DataFrame:
    p, c = _t(spark, root, "products", "product_changes")
    checked = validate.validate_products(c, p)
    rejected = _refused(checked, "insert")
    return _stored(spark, "products-insert", rejected, products=changes.products_insert(p, checked, NOW))["products"].orderBy("id")


def products_update(spark: SparkSession, root: str) -> DataFrame:
    p, c = _t(spark, root, "products", "product_changes")
    checked = validate.validate_products(c, p)
    rejected = _refused(checked, "update")
    return _stored(spark, "products-update", rejected, products=changes.products_update(p, checked, NOW))["products"].orderBy("id")


def products_deactivate(spark: SparkSession, root: str) -> DataFrame:
    p, c = _t(spark, root, "products", "product_changes")
    return changes.products_deactivate(p, validate.validate_products(c, p), NOW)


def deals_insert(spark: SparkSession, root: str) -> DataFrame:
    d, di, c = _t(spark, root, "deals", "deal_items", "deal_changes")
    checked = validate.validate_deals(c, d)
    result = changes.deals_insert(d, di, checked, NOW)
    rejected = _refused(checked, "insert")
    return _stored(spark, "deals-insert", rejected, deals=result.deals, deal_items=result.deal_items,
                   components=result.components)["components"]


def deals_update(spark: SparkSession, root: str) -> DataFrame:
    d, di, c = _t(spark, root, "deals", "deal_items", "deal_changes")
    checked = validate.validate_deals(c, d)
    result = changes.deals_update(d, di, checked, NOW)
    rejected = _refused(checked, "update")
    return _stored(spark, "deals-update", rejected, deals=result.deals, deal_items=result.deal_items,
                   components=result.components)["components"]


def deals_deactivate(spark: SparkSession, root: str) -> DataFrame:
    d, c = _t(spark, root, "deals", "deal_changes")
    return changes.deals_deactivate(d, validate.validate_deals(c, d), NOW)


def catalogue_changes(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole catalogue batch, write the new tables and the quarantine to a new
    folder under the shared folder, and return the per-change outcome."""
    p, d, di, pc, dc = _t(spark, root, "products", "deals", "deal_items", "product_changes", "deal_changes")
    result = changes.catalogue_changes(p, d, di, pc, dc, NOW)
    changes.write_catalogue(result, new_work_path(spark, "catalogue"))
    return result.outcome


def validate_expenses(spark: SparkSession, root: str) -> DataFrame:
    (c,) = _t(spark, root, "expense_changes")
    return validate.validate_expenses(c).orderBy("seq")


def expenses_insert(spark: SparkSession, root: str) -> DataFrame:
    e, c = _t(spark, root, "expenses", "expense_changes")
    change = changes.expenses_insert(e, c, NOW)
    return _stored(spark, "expenses-insert", change.rejected, expenses=change.result)["expenses"]


def expenses_update(spark: SparkSession, root: str) -> DataFrame:
    e, c = _t(spark, root, "expenses", "expense_changes")
    change = changes.expenses_update(e, c, NOW)
    return _stored(spark, "expenses-update", change.rejected, expenses=change.result)["expenses"]


def expenses_delete(spark: SparkSession, root: str) -> DataFrame:
    e, c = _t(spark, root, "expenses", "expense_changes")
    change = changes.expenses_delete(e, c)
    return _stored(spark, "expenses-delete", change.rejected, expenses=change.result)["expenses"]


def validate_orders(spark: SparkSession, root: str) -> DataFrame:
    (r,) = _t(spark, root, "order_requests")
    return validate.validate_orders(r)



# Order intake ----------------------------------------------------------------

def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """New order ids for the distinct requests, above the largest order id in use."""
    r, o = _t(spark, root, "order_requests", "order_headers")
    return ingest.assign_request_ids(r, high_water(o))


def place_orders(spark: SparkSession, root: str) -> DataFrame:
    """Validate the order requests, write the rows to append and the quarantine to a new
    folder under the shared folder, and return one outcome row per request."""
    r, c, o, i = _t(spark, root, "order_requests", "customers", "order_headers", "order_items")
    result = ingest.place_orders(r, c, o, i)
    ingest.write_placed(result, new_work_path(spark, "placed-orders"))
    return result.outcome



def nightly_update(spark: SparkSession, root: str) -> DataFrame:
    """Write the tables with all waiting orders and expense entries, and what was refused, to a new folder;
    return the daily closes that changed."""
    names = "customers", "order_headers", "order_items", "expenses"
    old = dict(zip(names, _t(spark, root, *names)))
    result = nightly.nightly_update(*_t(spark, root, "order_requests", "expense_changes"), *old.values(), NOW)
    new = _stored(spark, "nightly-update", result.requests_refused, **result.tables, _expenses_refused=result.expenses_refused)
    return nightly.restated_closes(old["order_headers"], old["expenses"], new["order_headers"], new["expenses"])


# Baskets and customers -----------------------------------------------------------

def replay_baskets(spark: SparkSession, root: str) -> DataFrame:
    e, p, d = _t(spark, root, "cart_events", "products", "deals")
    return baskets.replay_baskets(e, p, d)


def voided_items(spark: SparkSession, root: str) -> DataFrame:
    return baskets.voided_items(*_t(spark, root, "cart_events", "products", "deals"))


def merge_customers(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged customers, the orders that point at them and the changed ids to a new folder; return the people."""
    merged = customer_ops.merge_customers(*_t(spark, root, "customers", "order_headers"))
    folder = new_work_path(spark, "merged-customers")
    for name, table in (("customers", merged.customers), ("order_headers", merged.orders), ("_renamed", merged.renamed)):
        table.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return merged.people


def forget_customers(spark: SparkSession, root: str) -> DataFrame:
    """Write both tables without the forgotten contacts to a new folder; return the forgotten records."""
    result = customer_ops.forget_customers(*_t(spark, root, "customers", "order_requests"), FORGET_BEFORE)
    folder = new_work_path(spark, "forgotten-customers")
    for name, table in (("customers", result.customers), ("order_requests", result.requests)):
        table.write.mode("errorifexists").parquet(f"{folder}/{name}.parquet")
    return result.records


def reorder_chance(spark: SparkSession, root: str) -> DataFrame:
    return suggestions.reorder_chance(*_t(spark, root, "customers", "order_headers"), OFFER_FROM)


def deal_suggestions(spark: SparkSession, root: str) -> DataFrame:
    return suggestions.deal_suggestions(*_t(spark, root, "order_items", "products", "deals", "deal_items"))


def product_pairs(spark: SparkSession, root: str) -> DataFrame:
    i, p = _t(spark, root, "order_items", "products")
    return baskets.product_pairs(i, p, PAIR_MIN_ORDERS)


def customer_visits(spark: SparkSession, root: str) -> DataFrame:
    c, o = _t(spark, root, "customers", "order_headers")
    return customer_ops.customer_visits(c, o)


def customer_identities(spark: SparkSession, root: str) -> DataFrame:
    (c,) = _t(spark, root, "customers")
    return customer_ops.customer_identities(c)


def approx_callers_by_month(spark: SparkSession, root: str) -> DataFrame:
    c, o = _t(spark, root, "customers", "order_headers")
    return customer_ops.approx_callers_by_month(c, o)


def approx_order_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _t(spark, root, "order_headers")
    return reports.approx_order_value_percentiles(o)



# Documents and forecasts -------------------------------------------------------

def receipts_text(spark: SparkSession, root: str) -> DataFrame:
    o, i, c, p, d = _t(spark, root, "order_headers", "order_items", "customers", "products", "deals")
    return documents.receipts_text(o, i, c, p, d)


def receipts_html(spark: SparkSession, root: str) -> DataFrame:
    o, i, c, p, d = _t(spark, root, "order_headers", "order_items", "customers", "products", "deals")
    return documents.receipts_html(o, i, c, p, d)


def daily_statements(spark: SparkSession, root: str) -> DataFrame:
    o, i, p, d = _t(spark, root, "order_headers", "order_items", "products", "deals")
    return documents.daily_statements(o, i, p, d)


def daily_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _t(spark, root, "order_headers")
    return forecast.daily_sales_forecast(o, FORECAST_DAYS)



# Further views ---------------------------------------------------------------------

def product_demand(spark: SparkSession, root: str) -> DataFrame:
    o, i, di, p = _t(spark, root, "order_headers", "order_items", "deal_items", "products")
    return insights.product_demand(o, i, di, p)


def price_drift(spark: SparkSession, root: str) -> DataFrame:
    o, i, p = _t(spark, root, "order_headers", "order_items", "products")
    return insights.price_drift(o, i, p)


def expense_categories_by_month(spark: SparkSession, root: str) -> DataFrame:
    (e,) = _t(spark, root, "expenses")
    return insights.expense_categories_by_month(e)



def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    c, o = _t(spark, root, "customers", "order_headers")
    return customer_ops.customer_retention(c, o, 30)



def deal_uptake(spark: SparkSession, root: str) -> DataFrame:
    o, i = _t(spark, root, "order_headers", "order_items")
    return insights.deal_uptake(o, i)



def basket_size_trend(spark: SparkSession, root: str) -> DataFrame:
    o, i = _t(spark, root, "order_headers", "order_items")
    return insights.basket_size_trend(o, i)


def peak_hours_staffing(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _t(spark, root, "order_headers")
    return insights.peak_hours_staffing(o)


def missed_deals(spark: SparkSession, root: str) -> DataFrame:
    i, d, di = _t(spark, root, "order_items", "deals", "deal_items")
    return insights.missed_deals(i, d, di)


def usual_orders(spark: SparkSession, root: str) -> DataFrame:
    c, o, i, p, d = _t(spark, root, "customers", "order_headers", "order_items", "products", "deals")
    return customer_ops.usual_orders(c, o, i, p, d)


def repair_orders(spark: SparkSession, root: str) -> DataFrame:
    """Write the repaired order tables, the removed lines and the log to a new folder; return the log."""
    o, i = _t(spark, root, "order_headers", "order_items")
    r = quality.repair_orders(o, i)
    return _stored(spark, "repaired-orders", r.removed, order_headers=r.order_headers, order_items=r.order_items, repairs=r.log)["repairs"]


# Jobs whose result is also stated in plain SQL, with the package holding the .sql file.
WITH_SQL = {name: "tillstream.operators" for name in [
    "day_summary", "day_products", "day_deals", "day_hourly", "range_summary", "range_products",
    "range_deals", "avg_order_value", "top_products", "top_deals", "daily_close", "net_cash",
    "monthly_sales", "product_sales_by_day", "hourly_sales_by_day", "category_sales_by_month",
    "end_of_day_report", "range_report", "orders_by_date", "orders_today", "orders_by_range",
    "range_orders", "orders_recent", "order_details", "basket_totals", "duplicate_lines",
    "integrity_violations", "products_active", "product_by_id", "products_by_category",
    "product_categories", "deal_components", "deals_with_items", "deal_by_id", "expenses_by_date",
    "expenses_by_range", "expenses_all", "expense_total_day", "expense_total_range",
]}
WITH_SQL.update({name: "tillstream.operators" for name in [
    "validate_products", "validate_deals", "products_insert", "products_update", "products_deactivate",
    "deals_insert", "deals_update", "deals_deactivate", "catalogue_changes", "validate_expenses",
    "expenses_insert", "expenses_update", "expenses_delete", "validate_orders", "assign_ids",
    "place_orders", "replay_baskets", "product_pairs", "customer_visits",
    "approx_order_value_percentiles", "approx_callers_by_month", "product_demand", "price_drift",
    "expense_categories_by_month", "customer_retention", "deal_uptake",
    "basket_size_trend", "peak_hours_staffing", "missed_deals", "usual_orders", "repair_orders",
    "menu_board", "month_to_date", "cash_book", "voided_items", "nightly_update",
]})
WITH_SQL.update({name: "tillstream.sources" for name in ["load_tables", "table_stats", "conform_tables"]})
