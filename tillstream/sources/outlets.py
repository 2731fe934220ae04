"""One set of tables for a chain whose outlets each number their own rows.

With n outlets, row ``id`` of outlet ``k`` (from 0) becomes ``id * n + k``, and
references are renumbered alike.  So ids cannot collide, no table of old and
new ids is needed, and a reference leads to the same row as before, or still
to none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.operators.lookup import left_lookup
from tillstream.sources.tables import Tables, table_path

#: Columns that hold ids of other rows.
REFERENCES = {"deal_items": ["deal_id", "product_id"], "order_headers": ["customer_id"],
              "order_items": ["order_id", "product_id", "deal_id"]}


def merge_outlets(outlets: list[Tables]) -> Tables:
    """All rows of all outlets under new ids, each with its ``outlet`` (place in the list) and ``local_id``."""
    def renumbered(name: str, df: DataFrame, k: int) -> DataFrame:
        ids = {c: F.col(c) * len(outlets) + k for c in ["id", *REFERENCES.get(name, [])]}
        return df.withColumns({"outlet": F.lit(k), "local_id": F.col("id")}).withColumns(ids)

    return Tables(**{name: reduce(DataFrame.unionByName, [renumbered(name, getattr(t, name), k) for k, t in enumerate(outlets)])
                     for name, _ in outlets[0].items()})


def write_merged(merged: Tables, out: str) -> Tables:
    """Writes the merged tables to the new folder ``out`` and returns them as read from there."""
    for name, df in merged.items():
        df.write.mode("errorifexists").parquet(table_path(out, name))
    spark = merged.products.sparkSession
    return Tables(**{name: spark.read.schema(df.schema).parquet(table_path(out, name)) for name, df in merged.items()})


def chain_orders(merged: Tables) -> DataFrame:
    """Each order of the chain with its customer's name, its lines, their sum, and how many sell a known product or deal."""
    lines = merged.order_items.select("order_id", "product_id", "deal_id", "total_price")
    lines = left_lookup(lines, "product_id", merged.products, "id", {"id": "known_product"})
    lines = left_lookup(lines, "deal_id", merged.deals, "id", {"id": "known_deal"})
    sums = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("total_price").alias("line_sum"),
        F.count(F.coalesce("known_product", "known_deal")).alias("known_items"))
    orders = left_lookup(merged.order_headers, "customer_id", merged.customers, "id", {"name": "customer_name"})
    none = F.lit(0)
    return orders.join(sums, orders["id"] == sums["order_id"], "left").select(
        "outlet", "local_id", "total_amount", "order_date", "customer_name", F.coalesce("line_count", none).alias("line_count"),
        F.coalesce("line_sum", none).cast("decimal(18,2)").alias("line_sum"), F.coalesce("known_items", none).alias("known_items"))
