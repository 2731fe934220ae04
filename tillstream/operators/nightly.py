"""The nightly run: waiting till orders and expense entries go into the stored tables at once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import money
from tillstream.operators import changes, ingest
from tillstream.operators.reports import daily_close

FIGURES = "orders", "sales", "expenses"


@dataclass
class NightlyUpdate:
    tables: dict[str, DataFrame]  # the whole new customers, order_headers, order_items and expenses
    requests_refused: DataFrame
    expenses_refused: DataFrame


def nightly_update(requests: DataFrame, expense_changes: DataFrame, customers: DataFrame, orders: DataFrame, items: DataFrame,
                   expenses: DataFrame, now) -> NightlyUpdate:
    """Place the requests and apply the expense entries: inserts, then updates, then deletes.

    Updates and deletes reach only expenses stored before the run.  Nothing
    stored is touched, so a run that failed can start again.
    """
    placed = ingest.place_orders(requests, customers, orders, items)
    added = changes.expenses_insert(expenses, expense_changes, now)
    edited = changes.expenses_update(expenses, expense_changes, now)
    left = changes.expenses_delete(edited.result, expense_changes)
    grown = {"customers": (customers, placed.customers), "order_headers": (orders, placed.orders),
             "order_items": (items, placed.lines), "expenses": (left.result, added.result.drop("seq"))}
    refused = added.rejected.unionByName(edited.rejected).unionByName(left.rejected)
    return NightlyUpdate({name: old.unionByName(new.select(old.columns)) for name, (old, new) in grown.items()}, placed.quarantine, refused)


def restated_closes(orders: DataFrame, expenses: DataFrame, new_orders: DataFrame, new_expenses: DataFrame) -> DataFrame:
    """Each day whose orders, sales or expenses differ between the old and the new tables, with both figures."""
    def figures(orders: DataFrame, expenses: DataFrame, when: str) -> DataFrame:
        return daily_close(orders, expenses).select("day", *[F.col(c).alias(f"{c}_{when}") for c in FIGURES])

    both = figures(orders, expenses, "before").join(figures(new_orders, new_expenses, "after"), "day", "full")
    names = [f"{c}_{when}" for c in FIGURES for when in ("before", "after")]
    both = both.select("day", *[F.coalesce(n, F.lit(0)).cast(both.schema[n].dataType).alias(n) for n in names])
    differs = F.lit(False)
    for c in FIGURES:
        differs = differs | (F.col(f"{c}_before") != F.col(f"{c}_after"))
    return both.where(differs).withColumn("net_cash_after", money(F.col("sales_after") - F.col("expenses_after"))).orderBy("day")
