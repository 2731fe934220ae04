"""Menu catalogue: products, deals (combos) and their components."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.money import money_text
from tillstream.functions.text import category_label, components_label

PRODUCT_COLUMNS = ["id", "name", "category", "price", "is_active", "created_at", "updated_at"]
ALL_CATEGORIES = "all"


def _active(df: DataFrame) -> DataFrame:
    # NULL is_active counts as not active.
    return df.where(F.col("is_active") == F.lit(True))


def products_active(products: DataFrame) -> DataFrame:
    """Active products by category, name and id (NULL category first, code-point order)."""
    return _active(products).select(*PRODUCT_COLUMNS).orderBy(
        F.asc_nulls_first("category"), F.asc_nulls_first("name"), "id")


def product_by_id(products: DataFrame, ids: DataFrame) -> DataFrame:
    """Products whose id is in the one-column DataFrame ``ids`` (repeats and unknown ids allowed),
    inactive ones included: a semi-join, so each product comes out once."""
    # Distinct first: the partial aggregate shrinks a long id list to one row per id
    # before anything is shuffled or broadcast.
    wanted = ids.select(F.col(ids.columns[0]).alias("id")).where(F.col("id").isNotNull()).distinct()
    return products.select(*PRODUCT_COLUMNS).join(wanted, "id", "left_semi").orderBy("id")


def products_by_category(products: DataFrame, category: str) -> DataFrame:
    """Active products of one exact category ('all' means every category), by name then id."""
    df = _active(products)
    if category != ALL_CATEGORIES:
        df = df.where(F.col("category") == F.lit(category))
    return df.select(*PRODUCT_COLUMNS).orderBy(F.asc_nulls_first("name"), "id")


def product_categories(products: DataFrame) -> DataFrame:
    """Distinct non-NULL categories of active products, exact values, code-point order."""
    return (_active(products).where(F.col("category").isNotNull())
            .select("category").distinct().orderBy("category"))


def deal_components(deal_items: DataFrame, products: DataFrame) -> DataFrame:
    """Each deal component whose product exists, with the product's current name,
    category and price."""
    prods = products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"),
                            "category", "price")
    return (deal_items.select("id", "deal_id", "quantity", "product_id").join(prods, "product_id")
            .select("id", "deal_id", "quantity", "product_id", "product_name", "category", "price")
            .orderBy("deal_id", "id"))


def _deals_flat(deals: DataFrame, deal_items: DataFrame, products: DataFrame,
                with_active: bool) -> DataFrame:
    comps = deal_components(deal_items, products).select(
        "deal_id", F.col("id").alias("item_id"), "product_id", "product_name", "quantity")
    head = ["id", "name", "description", "price"] + (["is_active"] if with_active else [])
    joined = deals.select(*head).join(comps, deals["id"] == comps["deal_id"], "left").drop("deal_id")
    w = Window.partitionBy("id").orderBy("item_id")
    pos = F.when(F.col("item_id").isNull(), F.lit(0)).otherwise(F.row_number().over(w)).cast("int")
    out = ([F.col("id").alias("deal_id"), "name", "description", "price"]
           + (["is_active"] if with_active else [])
           + [pos.alias("position"), "item_id", "product_id", "product_name", "quantity"])
    return joined.select(*out).orderBy("name", "deal_id", "position")


def deals_with_items(deals: DataFrame, deal_items: DataFrame, products: DataFrame) -> DataFrame:
    """Active deals, one row per known component (position 1..n by component id);
    a deal without known components gives one row with position 0."""
    return _deals_flat(_active(deals), deal_items, products, False)


def deal_by_id(deals: DataFrame, deal_items: DataFrame, products: DataFrame, ids: DataFrame) -> DataFrame:
    """Deals whose id is in ``ids``, active or not, flattened like :func:`deals_with_items`."""
    wanted = ids.select(F.col(ids.columns[0]).alias("id")).where(F.col("id").isNotNull()).distinct()
    return _deals_flat(deals.join(wanted, "id", "left_semi"), deal_items, products, True)


def menu_board(products: DataFrame, deals: DataFrame, deal_items: DataFrame) -> DataFrame:
    """The active menu as it is printed: products under their category labels, then deals with what they include.

    Components with unknown products are left out, and those whose product is
    inactive stay.  A menu has a few thousand rows, so one task numbers them.
    """
    parts = deal_items.join(products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")), "product_id")
    part = F.struct("id", F.coalesce("quantity", F.lit(1)).alias("quantity"), "product_name")
    included = parts.groupBy("deal_id").agg(components_label(F.sort_array(F.collect_list(part))).alias("includes"))
    shown = _active(products).select(category_label("category").alias("section"), F.lit("product").alias("item_type"), "id", "name", "price",
                                     F.lit(None).cast("string").alias("includes"))
    combos = _active(deals).join(included, F.col("id") == F.col("deal_id"), "left").select(
        F.lit("Deals").alias("section"), F.lit("deal").alias("item_type"), "id", "name", "price", F.coalesce("includes", F.lit("")).alias("includes"))
    place = Window.orderBy(F.desc("item_type"), "section", "name", "id")
    return shown.unionByName(combos).select(
        F.row_number().over(place).cast("bigint").alias("position"), "section", "item_type", F.col("id").alias("item_id"), "name",
        money_text(F.col("price"), 2).alias("price_label"), "includes").orderBy("position")
