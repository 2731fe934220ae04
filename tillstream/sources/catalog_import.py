"""Bulk load of a menu (products and nested deals) into an empty catalogue."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import ts_lit
from tillstream.operators.ids import assign_ids, high_water


@dataclass
class CatalogLoad:
    products: DataFrame
    deals: DataFrame
    deal_items: DataFrame
    components: DataFrame


def import_catalog(products: DataFrame, deals: DataFrame, deal_items: DataFrame, menu_products: DataFrame,
                   menu_deals: DataFrame, now) -> CatalogLoad:
    """The rows that a menu adds to the catalogue tables: none unless ``products`` is empty.

    ``menu_products``: (position, name, category, price); ``position`` is the
    1-based place in the menu and becomes the new product id.
    ``menu_deals``: (position, name, description, price,
    items array<struct<name, quantity>>).  Deals and components are numbered
    above the ids in use.  A component name resolves to the product with that
    exact name and the highest new id; unknown names are skipped.  Returns
    the new rows and one row per loaded component.
    """
    if not products.isEmpty():
        menu_products, menu_deals = menu_products.limit(0), menu_deals.limit(0)
    last_deal = F.lit(high_water(deals))
    stamp = ts_lit(now)
    new_products = menu_products.select(
        F.col("position").cast("bigint").alias("id"), "name", "category", "price",
        F.lit(True).alias("is_active"), stamp.alias("created_at"), stamp.alias("updated_at"))
    by_name = new_products.groupBy("name").agg(F.max("id").alias("product_id"))
    comps = (menu_deals.select((F.col("position") + last_deal).cast("bigint").alias("deal_id"),
                               F.col("name").alias("deal_name"),
                               F.posexplode("items").alias("pos", "item"))
             .select("deal_id", "deal_name", (F.col("pos") + 1).cast("int").alias("position"),
                     F.col("item.name").alias("product_name"), F.col("item.quantity").alias("quantity")))
    resolved = comps.join(by_name.withColumnRenamed("name", "product_name"), "product_name")
    new_deals = menu_deals.select(
        (F.col("position") + last_deal).cast("bigint").alias("id"), "name", "description", "price",
        F.lit(True).alias("is_active"), stamp.alias("created_at"), stamp.alias("updated_at"))
    new_items = assign_ids(resolved, ["deal_id", "position"], high_water(deal_items), "id").select(
        "id", "deal_id", "product_id", "quantity")
    components = resolved.select("deal_name", "position", "product_name", "product_id", "quantity")
    return CatalogLoad(new_products, new_deals, new_items, components)


def write_catalog(products: DataFrame, deals: DataFrame, deal_items: DataFrame, load: CatalogLoad, out: str) -> None:
    """Write the three catalogue tables with the loaded rows appended to the new folder ``out``."""
    for name, old, new in (("products", products, load.products), ("deals", deals, load.deals),
                           ("deal_items", deal_items, load.deal_items)):
        old.unionByName(new).write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
