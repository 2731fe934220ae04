"""Data-quality audits of the stored tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import money, money_sum
from tillstream.operators.dealing import tasks_for
from tillstream.operators.lookup import left_lookup
from tillstream.sources import schemas
from tillstream.sources.tables import Tables


# Columns that name a row of another table.
REFERENCES = {
    "deal_items": {"deal_id": "deals", "product_id": "products"},
    "order_headers": {"customer_id": "customers"},
    "order_items": {"order_id": "order_headers", "product_id": "products", "deal_id": "deals"},
}


def _broken(df: DataFrame, table: str, rules: dict[str, Column], tasks: int) -> DataFrame:
    """The rules that each id's rows break, all judged in one aggregate by id."""
    judged = df.select("id", *[c.alias(r) for r, c in rules.items()]).repartition(tasks, "id")
    found = judged.groupBy("id").agg(F.count(F.lit(1)).alias("_n"), *[F.bool_or(r).alias(r) for r in rules])
    names = [F.when(F.col("_n") > 1, F.lit("duplicate_id")), *[F.when(F.col(r), F.lit(r)) for r in rules]]
    return found.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                        F.explode(F.array_compact(F.array(*names))).alias("rule"))


def integrity_violations(t: Tables) -> DataFrame:
    """One row per (table, row id, rule) broken: duplicate ids, NULLs in required
    columns, orphan references, lines with no item, orders without lines and
    header totals that differ from their lines.

    Orders and lines are read twice each: once for their own rules, once for
    what the other table needs of them.  Rows are dealt to tasks before they
    are grouped or joined, as ids hardly repeat and grouping them where they are
    read would only fill memory.
    """
    stored, parts = dict(t.items()), []
    tasks = {name: tasks_for(df) for name, df in stored.items()}
    for name, df in stored.items():
        rules = {"null_required": reduce(or_, [F.col(c).isNull() for c in ["id", *schemas.REQUIRED[name]]])}
        for key, target in REFERENCES.get(name, {}).items():
            # The menu is small beside the orders, so its ids go to every task.
            known, dealt = (stored[target].select("id"), max(tasks[name], tasks[target])) if target in ("customers", "order_headers") else (
                F.broadcast(stored[target].select("id").distinct()), None)
            df = left_lookup(df, key, known, "id", {"id": f"_known_{key}"}, tasks=dealt)
            rules[f"orphan_{key.removesuffix('_id')}"] = F.col(key).isNotNull() & F.col(f"_known_{key}").isNull()
        if name == "order_items":
            rules["no_item"] = F.col("product_id").isNull() & F.col("deal_id").isNull()
        if name == "order_headers":
            dealt = max(tasks[name], tasks["order_items"])
            lines = (t.order_items.where("order_id IS NOT NULL").select(F.col("order_id").alias("_order"), "total_price")
                     .repartition(dealt, "_order").groupBy("_order").agg(F.sum("total_price").alias("_lines")))
            df = df.repartition(dealt, "id").join(lines, F.col("id") == F.col("_order"), "left")
            rules["no_lines"] = F.col("_order").isNull()
            rules["total_mismatch"] = F.col("_order").isNotNull() & ~F.col("total_amount").eqNullSafe(F.col("_lines"))
        parts.append(_broken(df, name, rules, dealt if name == "order_headers" else tasks[name]))
    return reduce(DataFrame.unionByName, parts)


def duplicate_lines(items: DataFrame) -> DataFrame:
    """Groups of two or more lines of one order with equal item, quantity and prices
    (NULLs equal): the first line id, the number of copies and the amount
    charged twice."""
    keys = ["order_id", "product_id", "deal_id", "quantity", "unit_price", "total_price"]
    g = items.groupBy(*keys).agg(F.min("id").alias("first_line_id"), F.count(F.lit(1)).alias("copies"))
    return (g.where("copies >= 2")
            .select("order_id", "first_line_id", "copies",
                    (F.col("total_price") * (F.col("copies") - 1)).cast("decimal(18,2)").alias("extra_amount"))
            .orderBy("order_id", "first_line_id"))


@dataclass
class Repaired:
    order_headers: DataFrame
    order_items: DataFrame
    removed: DataFrame  # lines whose order does not exist
    log: DataFrame      # table_name, row_id, rule, old_value, new_value


def repair_orders(orders: DataFrame, items: DataFrame) -> Repaired:
    """Bring orders and lines back to the rules by which they are stored.

    Lines without an order go.  A line's total becomes price times quantity,
    then an order's total the sum of its lines, and the walk-in flag says
    whether the order has no customer.  Where a price or quantity is missing,
    the line's total stays; an order without lines keeps its total.
    """
    lines = left_lookup(items, "order_id", orders.select("id").distinct(), "id", {"id": "_order"})
    lines = lines.withColumn("_new", F.coalesce(money(F.col("unit_price") * F.col("quantity")), F.col("total_price")))
    kept, removed = lines.where(F.col("_order").isNotNull()), lines.where(F.col("_order").isNull())
    sums = kept.groupBy(F.col("order_id").alias("_order")).agg(money_sum("_new").alias("_lines"))
    heads = (orders.join(sums, F.col("id") == F.col("_order"), "left")
             .withColumn("_new", F.coalesce("_lines", "total_amount")).withColumn("_walk_in", F.col("customer_id").isNull()))

    def log(df: DataFrame, table: str, rule: str, old: str, new: Column) -> DataFrame:
        return df.where(~F.col(old).eqNullSafe(new)).select(
            F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(rule).alias("rule"),
            F.col(old).cast("string").alias("old_value"), new.cast("string").alias("new_value"))

    gone = removed.select(F.lit("order_items").alias("table_name"), F.col("id").alias("row_id"), F.lit("no_order").alias("rule"),
                          F.col("order_id").cast("string").alias("old_value"), F.lit(None).cast("string").alias("new_value"))
    repairs = reduce(DataFrame.unionByName, [
        gone, log(kept, "order_items", "line_total", "total_price", F.col("_new")),
        log(heads, "order_headers", "order_total", "total_amount", F.col("_new")),
        log(heads, "order_headers", "walk_in", "is_walk_in", F.col("_walk_in"))])
    return Repaired(heads.withColumns({"total_amount": F.col("_new"), "is_walk_in": F.col("_walk_in")}).select(orders.columns),
                    kept.withColumn("total_price", F.col("_new")).select(items.columns), removed.select(items.columns), repairs)
