"""Files that do not fit their table are refused, and rejected rows keep the values that came in."""

import json
from decimal import Decimal

import pytest

from tillstream.sources import conform, schemas
from tillstream.sources.tables import read_table


def test_one_file_without_a_column_is_refused(spark, scratch_dir):
    rows = [(k, f"item {k}", "Wraps", Decimal(k), True, None, None) for k in range(4)]
    whole = spark.createDataFrame(rows, schemas.ALL["products"])
    path = f"{scratch_dir}/products.parquet"
    whole.coalesce(1).write.parquet(path)
    assert read_table(spark, scratch_dir, "products").count() == 4
    whole.drop("category").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="category"):
        read_table(spark, scratch_dir, "products")


def test_rejected_rows_show_what_came_in(spark):
    rows = [("1", "Cola", "2.50", "maybe"), ("2", "Tea", "1.00", None), ("3", None, "x", "true")]
    raw = spark.createDataFrame(rows, "id string, name string, price string, is_active string")
    for name in ("category", "created_at", "updated_at"):
        raw = raw.selectExpr("*", f"cast(null as string) as {name}")
    accepted, rejected, report = conform.conform_table(raw, "products")
    assert [(r.id, r.is_active) for r in accepted.collect()] == [(2, True)]
    shown = {r.failed_column: json.loads(r.row) for r in rejected.collect()}
    assert shown["is_active"]["is_active"] == "maybe" and shown["price"]["price"] == "x"
    assert report.first()[1:] == (3, 1, 2, 1)
