"""Recognising repeat customers across the one-row-per-order customer records."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import month_of, ts_lit, utc_wall_clock
from tillstream.functions.money import money_sum
from tillstream.functions.text import blank_to_null, digits, folded, has_text, number_key, phone_key, strip_space
from tillstream.operators.components import connected_components
from tillstream.operators.lookup import left_lookup
from tillstream.session import shared_dir


def orders_by_phone(customers: DataFrame, orders: DataFrame) -> DataFrame:
    keyed = customers.select(F.col("id").alias("customer_id"), phone_key("phone").alias("phone_key"),
                             "name").where(F.col("phone_key").isNotNull())
    return orders.where(F.col("customer_id").isNotNull()).join(keyed, "customer_id")


def customer_visits(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Visits, spend, first and last visit and distinct names per phone number."""
    j = orders_by_phone(customers, orders)
    name_key = blank_to_null(F.lower(strip_space("name")))
    return (j.groupBy("phone_key")
            .agg(F.count(F.lit(1)).alias("visits"), money_sum("total_amount").alias("spend"),
                 F.min("order_date").alias("first_visit"), F.max("order_date").alias("last_visit"),
                 F.countDistinct(name_key).alias("names"))
            .orderBy("phone_key"))


def approx_callers_by_month(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimated distinct phone numbers per month beside the number of orders that carry one.

    Each task keeps one sketch of 2^16 registers per month (a relative error
    of about 0.4%), so what crosses the shuffle does not grow with the callers.
    """
    j = orders_by_phone(customers, orders).where(F.col("order_date").isNotNull())
    return (j.groupBy(month_of("order_date").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("phone_key", 16)).cast("double").alias("approx_callers"),
                 F.count(F.lit(1)).alias("orders_with_phone"))
            .orderBy("month"))


def customer_retention(customers: DataFrame, orders: DataFrame, days: int = 30) -> DataFrame:
    """Per month: phone-identified customers who ordered, and how many of them ordered
    again within ``days`` days after their last order of that month.

    Orders are first reduced to one row per (phone, month) with the first and
    last order time (partial aggregates, so a very frequent number costs one
    row per month).  A later order within ``days`` days of a month's last
    order falls in that month's follow-up window, which ends at most two
    months later, so each (phone, month) row is joined to the first orders of
    the next two months of the same phone.  While the follow-up of a month's
    last caller reaches beyond the history, that month's rate is NULL.
    """
    # Any two consecutive months hold at least 59 days, so a window of up to 59
    # days after a month's last order ends within the next two months.
    if days < 1 or days > 59:
        raise ValueError("days must be from 1 to 59")
    j = orders_by_phone(customers, orders).where(F.col("order_date").isNotNull())
    pm = j.groupBy("phone_key", month_of("order_date").alias("month")).agg(
        F.min("order_date").alias("first_at"), F.max("order_date").alias("last_at"))
    nxt = pm.select("phone_key", F.add_months("month", -1).alias("month"), F.col("first_at").alias("n1"))
    nxt2 = pm.select("phone_key", F.add_months("month", -2).alias("month"), F.col("first_at").alias("n2"))
    limit = F.col("last_at") + F.make_dt_interval(F.lit(days))
    linked = pm.join(nxt, ["phone_key", "month"], "left").join(nxt2, ["phone_key", "month"], "left")
    back = (F.col("n1").isNotNull() & (F.col("n1") <= limit)) | (F.col("n2").isNotNull() & (F.col("n2") <= limit))
    g = linked.groupBy("month").agg(F.count(F.lit(1)).alias("customers"),
                                    F.count_if(back).alias("returning"), F.max("last_at").alias("last_at"))
    # One row per month, so a window over all of them stays small.
    followed_up = limit <= F.max("last_at").over(Window.partitionBy(F.lit(0)))
    return (g.withColumn("return_rate", F.when(followed_up, F.round(F.col("returning") / F.col("customers"), 4)))
            .drop("last_at").orderBy("month"))


def _memberships(customers: DataFrame) -> DataFrame:
    """(record id, link key): a record belongs to its phone key and to its
    name-and-address key when both parts are present."""
    # The texts are cleaned in columns of their own and the keys unpacked from an array.
    # Conditions on the keys would otherwise clean every text again, many times a record.
    texts = customers.where(F.col("id").isNotNull()).select(
        F.col("id").alias("rid"), digits("phone").alias("phone"), folded("name").alias("name"), folded("address").alias("address"))
    keys = F.array(F.concat(F.lit("p:"), number_key("phone")),
                   F.concat(F.lit("n:"), blank_to_null("name"), F.lit("\u0000"), blank_to_null("address")))
    return texts.select("rid", F.explode(keys).alias("key")).where(F.col("key").isNotNull())


def _people(records: DataFrame) -> DataFrame:
    """Each record id (``rid``) with the smallest id of its person (``label``).

    Only the first records of the keys are linked with each other, so someone
    who comes back with the same phone and address adds no link.  Every other
    record follows the smallest of its keys' first records.
    """
    shared_dir(records.sparkSession)
    member = _memberships(records)
    first = member.groupBy("key").agg(F.min("rid").alias("first"))
    tied = member.join(first, "key").select(
        "rid", "first", F.min("first").over(Window.partitionBy("rid")).alias("least")).checkpoint()
    group = connected_components(tied, "first", "least").withColumnRenamed("node", "least")
    labels = (tied.where("first = least").select("rid", "least").distinct()
              .join(group, "least", "left").select("rid", F.coalesce("component", "least").alias("label")))
    return (records.select(F.col("id").alias("rid")).distinct().join(labels, "rid", "left")
            .select("rid", F.coalesce("label", "rid").alias("label")))


def customer_identities(customers: DataFrame) -> DataFrame:
    """Groups of records linked, directly or through chains, by phone or by name and address.

    Every record is tied to the first record with the same phone, and to the
    first with the same name and address, so a number on very many records
    costs one link each.  The groups are the connected components of these
    links.
    """
    labels = _people(customers)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select(F.col("rid").alias("customer_id"), F.col("label").alias("identity_id"), "group_size")
            .orderBy("customer_id"))


def usual_orders(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame, deals: DataFrame) -> DataFrame:
    """Each phone number's most frequent basket, one row per item, with current prices.

    On a tie the basket ordered last wins.  Orders are counted per number and
    basket before the best is chosen, so a very frequent number costs one row
    per different basket.
    """
    kind = F.when(F.col("product_id").isNotNull(), F.lit("product")).otherwise(F.lit("deal"))
    lines = (items.where("product_id IS NOT NULL OR deal_id IS NOT NULL")
             .groupBy("order_id", kind.alias("item_type"), F.coalesce("product_id", "deal_id").alias("item_id"))
             .agg(F.sum("quantity").alias("quantity")).where("quantity > 0"))
    baskets = lines.groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct("item_type", "item_id", "quantity"))).alias("basket"))
    calls = orders_by_phone(customers, orders).select("phone_key", "order_date", F.col("id").alias("order_id")).join(baskets, "order_id")
    counted = calls.groupBy("phone_key", "basket").agg(
        F.count(F.lit(1)).alias("times"), F.max(F.struct("order_date", "order_id")).alias("latest"))
    usual = counted.groupBy("phone_key").agg(
        F.max_by(F.struct("basket", "times", "latest"), F.struct("times", "latest")).alias("u"), F.sum("times").alias("orders"))
    rows = usual.select("phone_key", F.inline("u.basket"), F.col("u.times").alias("times"), "orders",
                        F.col("u.latest.order_date").alias("last_ordered"))
    menu = reduce(DataFrame.unionByName, [
        t.select(F.lit(k).alias("item_type"), F.col("id").alias("item_id"), F.col("price").alias("unit_price"), "is_active")
        for k, t in (("product", products), ("deal", deals))])
    return rows.join(menu, ["item_type", "item_id"], "left").select(
        "phone_key", "item_type", "item_id", "quantity", "times", "orders", "last_ordered", "unit_price",
        F.coalesce("is_active", F.lit(False)).alias("available"))


@dataclass
class MergedCustomers:
    people: DataFrame     # one row per person, with what they ordered
    customers: DataFrame  # the new customers table
    orders: DataFrame     # order_headers with the new customer ids
    renamed: DataFrame    # old_id, new_id


def merge_customers(customers: DataFrame, orders: DataFrame) -> MergedCustomers:
    """One record for each person found by :func:`customer_identities`, under their smallest id.

    Name, phone and address come from the newest record that has them.
    Orders of unknown customers and walk-ins stay as they are.
    """
    shared_dir(customers.sparkSession)
    renamed = customer_identities(customers).select(F.col("customer_id").alias("old_id"), F.col("identity_id").alias("new_id")).checkpoint()
    newest = lambda c: F.max_by(strip_space(c), F.when(blank_to_null(strip_space(c)).isNotNull(), F.struct("created_at", "id"))).alias(c)
    merged = customers.join(renamed, F.col("id") == F.col("old_id")).groupBy("new_id").agg(
        *map(newest, ("name", "phone", "address")), F.min("created_at").alias("created_at"), F.count(F.lit(1)).alias("records")).checkpoint()
    moved = left_lookup(orders, "customer_id", renamed, "old_id", {"new_id": "new_id"})
    bought = moved.where(F.col("new_id").isNotNull()).groupBy("new_id").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("total_amount").alias("spend"), F.max("order_date").alias("last_order"))
    people = merged.join(bought, "new_id", "left").select(
        F.col("new_id").alias("customer_id"), "name", "phone", "address", "created_at", "records", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("spend", F.lit(0)).cast("decimal(18,2)").alias("spend"), "last_order").orderBy("customer_id")
    return MergedCustomers(people, merged.select(F.col("new_id").alias("id"), "name", "phone", "address", "created_at"),
                           moved.withColumn("customer_id", F.coalesce("new_id", "customer_id")).select(orders.columns), renamed)


CONTACT = ("name", "phone", "address")


@dataclass
class ForgottenCustomers:
    records: DataFrame    # source, record_id, last_seen
    customers: DataFrame  # the tables without the forgotten contacts
    requests: DataFrame


def forget_customers(customers: DataFrame, requests: DataFrame, cutoff: dt.datetime) -> ForgottenCustomers:
    """Remove name, phone and address of people not heard from since ``cutoff`` (UTC).

    A person's records are found in both tables by the links of
    :func:`customer_identities`, so an old record stays as long as any other of
    the same person is recent.  Rows and sales figures stay.  Records without
    any date belong to nobody recent.  Ids must fit into 63 bits.
    """
    shared_dir(customers.sparkSession)
    ours = customers.select(F.lit("customers").alias("source"), F.col("id").alias("record_id"), *CONTACT, F.col("created_at").alias("seen"))
    theirs = requests.select(F.lit("order_requests").alias("source"), F.col("request_id").alias("record_id"),
                             *(F.col("customer")[c].alias(c) for c in CONTACT), utc_wall_clock("placed_at").alias("seen"))
    # The lowest bit of the common number tells the table.
    number = F.shiftleft("record_id", 1) + F.when(F.col("source") == "customers", 0).otherwise(1)
    records = ours.unionByName(theirs).where(reduce(Column.__or__, map(has_text, CONTACT))).withColumn("id", number)
    dated = records.groupBy("id", "source", "record_id").agg(F.max("seen").alias("seen")).join(
        _people(records).withColumnRenamed("rid", "id"), "id").checkpoint()
    gone = dated.groupBy("label").agg(F.max("seen").alias("last_seen")).where(F.coalesce(F.col("last_seen") < ts_lit(cutoff), F.lit(True)))
    forgotten = dated.join(gone, "label").select("source", "record_id", "last_seen").checkpoint()

    def marked(table: DataFrame, key: str, source: str) -> DataFrame:
        ids = forgotten.where(F.col("source") == source).select(F.col("record_id").alias(key), F.lit(True).alias("_forgotten"))
        return table.join(ids, key, "left")

    without = lambda c, kept: F.when(F.col("_forgotten").isNull(), kept).alias(c)
    new_customers = marked(customers, "id", "customers").select(*(without(c, F.col(c)) if c in CONTACT else c for c in customers.columns))
    person = F.struct(*(without(f.name, F.col("customer")[f.name]) if f.name in CONTACT else F.col("customer")[f.name].alias(f.name)
                        for f in requests.schema["customer"].dataType.fields))
    new_requests = marked(requests, "request_id", "order_requests").withColumn(
        "customer", F.when(F.col("customer").isNotNull(), person)).select(requests.columns)
    return ForgottenCustomers(forgotten.orderBy("source", "record_id"), new_customers, new_requests)
