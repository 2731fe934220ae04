"""Expense lists and totals.  An expense's amount is its total; quantity is
informational and never multiplied in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import in_days, on_day
from tillstream.functions.money import money_sum

EXPENSE_COLUMNS = ["id", "description", "amount", "quantity", "category", "date", "created_at", "unit"]


def _newest_first(df: DataFrame) -> DataFrame:
    return df.select(*EXPENSE_COLUMNS).orderBy(F.desc_nulls_last("date"), F.desc("id"))


def expenses_by_date(expenses: DataFrame, day) -> DataFrame:
    """Expenses dated on one day (UTC, as stored), newest first."""
    return _newest_first(expenses.where(on_day("date", day)))


def expenses_by_range(expenses: DataFrame, first, last) -> DataFrame:
    """Expenses dated from ``first`` to ``last``, both included, newest first."""
    return _newest_first(expenses.where(in_days("date", first, last)))


def expenses_all(expenses: DataFrame) -> DataFrame:
    """Every expense, newest first, undated ones last."""
    return _newest_first(expenses)


def expense_total_day(expenses: DataFrame, day) -> DataFrame:
    """One row: the day's total amount, 0.00 when there is none."""
    return expenses.where(on_day("date", day)).agg(money_sum("amount").alias("total"))


def expense_total_range(expenses: DataFrame, first, last) -> DataFrame:
    """One row: the range's total amount and the number of entries."""
    return expenses.where(in_days("date", first, last)).agg(
        money_sum("amount").alias("total"), F.count(F.lit(1)).alias("entries"))
