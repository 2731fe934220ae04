"""Ideas for the shop from past orders: new deals worth offering, and customers likely to come back."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import ts_lit
from tillstream.operators.customers import orders_by_phone
from tillstream.operators.dealing import tasks_for
from tillstream.session import shared_dir

#: Earlier periods from which chances are learned, and frequency classes for each doubling of the orders a day.
_PERIODS = 6
_CLASSES = 3


def deal_suggestions(items: DataFrame, products: DataFrame, deals: DataFrame, deal_items: DataFrame,
                     min_orders: int = 10, min_share: float = 0.0001) -> DataFrame:
    """Sets of active products that many orders contain and that no active deal offers together.

    A set counts in every order that holds all of its products.  It needs
    ``min_orders`` orders and the share ``min_share`` of all orders with active
    products.  ``lift`` above 1 means that its products are bought together
    more often than by chance.  The search for sets keeps a tree of baskets in
    each task, so the baskets are dealt to more tasks the more lines there are.
    """
    shared_dir(items.sparkSession)
    active = products.where("is_active").select(F.col("id").alias("product_id"), "price")
    baskets = (items.join(active, "product_id").select("order_id", "product_id").repartition(tasks_for(items), "order_id")
               .groupBy("order_id").agg(F.collect_set("product_id").alias("basket"))
               .select("basket").checkpoint())
    n = baskets.count()
    least = max(min_orders, math.ceil(Decimal(str(min_share)) * n), 1)
    # Half an order less keeps rounding from shifting the limit.
    support = min(1.0, (least - 0.5) / max(n, 1))
    found = FPGrowth(itemsCol="basket", minSupport=support).fit(baskets).freqItemsets.where(F.col("freq") >= least)
    found = found.select(F.array_sort("items").alias("products"), F.col("freq").alias("orders")).checkpoint()

    offered = (deal_items.join(deals.where("is_active").select(F.col("id").alias("deal_id")), "deal_id")
               .groupBy("deal_id").agg(F.collect_set("product_id").alias("offer")).select("offer", F.explode("offer").alias("first")))
    new = found.where(F.size("products") > 1).join(
        offered, (F.col("products")[0] == F.col("first")) & (F.size(F.array_except("products", "offer")) == 0), "left_anti")
    single = found.where(F.size("products") == 1).select(F.col("products")[0].alias("product_id"), (F.col("orders") / n).alias("share"))
    parts = new.select("products", "orders", F.explode("products").alias("product_id")).join(single, "product_id").join(active, "product_id")
    whole = parts.groupBy("products", "orders").agg(F.sort_array(F.collect_list(F.struct("product_id", "share"))).alias("parts"),
                                                    F.sum("price").cast("decimal(18,2)").alias("separate_price"))
    by_chance = F.aggregate("parts", F.lit(1.0), lambda product, part: product * part["share"])
    share = F.col("orders") / n
    return whole.select(F.array_join(F.col("products").cast("array<string>"), ",").alias("product_ids"), F.size("products").alias("size"),
                        "orders", share.alias("share"), (share / by_chance).alias("lift"), "separate_price").orderBy(
                            F.desc("orders"), "product_ids")


def _chances(seen: dict[int, tuple[int, int]]) -> list[tuple[int, float]]:
    """The chance for each class from the lowest to the highest seen; a class without customers takes that of the one below."""
    share = sum(back for _, back in seen.values()) / sum(n for n, _ in seen.values())
    chances = []
    for k in range(min(seen), max(seen) + 1):
        n, back = seen.get(k, (0, 0))
        chances.append((k, (back + share) / (n + 1) if n else chances[-1][1]))
    return chances


def reorder_chance(customers: DataFrame, orders: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """The chance that each phone customer orders within ``days`` days from ``as_of`` on.

    Customers are put into classes by their orders a day since the first order
    of all.  The chance of a class is the share of its customers who ordered in
    the six periods of ``days`` days before ``as_of``, each judged by what was
    known at its start.  Later orders are not read.  If no customer is older
    than one period, every chance is 0.5.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    starts = [as_of - dt.timedelta(days=days * k) for k in range(_PERIODS + 1)]
    past = orders_by_phone(customers, orders.where(F.col("order_date") < ts_lit(as_of)))
    opened = orders.agg(F.min("order_date")).first()[0] or as_of
    known = lambda start: F.count_if(F.col("order_date") < ts_lit(start))
    people = past.groupBy("phone_key").agg(
        F.count(F.lit(1)).alias("orders"), F.max("order_date").alias("last_order"),
        F.array(*map(known, starts)).alias("known"))

    def frequency(n, start: dt.datetime):
        open_days = max((start - opened) / dt.timedelta(days=1), 1.0)
        return F.floor(F.log2(n / F.lit(open_days)) * _CLASSES).cast("int")

    periods = F.array(*(F.struct(F.col("known")[k].alias("n"), frequency(F.col("known")[k], starts[k]).alias("class"),
                                 (F.col("known")[k - 1] > F.col("known")[k]).alias("back")) for k in range(1, _PERIODS + 1)))
    # Some 200 classes at most, however many customers there are.
    learned = people.select(F.inline(periods)).where("n > 0").groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.count_if("back").alias("back"))
    seen = {r["class"]: (r["n"], r["back"]) for r in learned.collect()}
    chances = _chances(seen) if seen else [(0, 0.5)]
    own = F.greatest(F.least(frequency(F.col("orders"), as_of), F.lit(chances[-1][0])), F.lit(chances[0][0]))
    table = F.broadcast(customers.sparkSession.createDataFrame(chances, "class int, chance double"))
    return people.withColumn("class", own).join(table, "class").select("phone_key", "orders", "last_order", "chance").orderBy("phone_key")
