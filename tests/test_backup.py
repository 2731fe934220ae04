"""Backups: export then verify is clean and restores the same rows; damage is detected."""

import datetime as dt
import os

import pytest

from tests.compare import rows_of
from tests.conftest import data_dir
from tillstream.sources import backup
from tillstream.sources.tables import load_tables


def test_round_trip(spark, scratch_dir):
    t = load_tables(spark, os.path.join(data_dir(), "odd"))
    folder = os.path.join(scratch_dir, "backup")
    manifest = backup.export_tables(t, folder, dt.datetime(2026, 1, 1))
    assert {r["table_name"] for r in manifest.collect()} == {n for n, _ in t.items()}
    check, restored = backup.restore_backup(spark, folder)
    assert all(r["ok"] for r in check.collect())
    for name, df in t.items():
        assert sorted(rows_of(getattr(restored, name))) == sorted(rows_of(df))
    months = spark.read.parquet(os.path.join(folder, "order_items.parquet")).select("month").distinct().count()
    assert months > 1


def test_damage_is_detected(spark, scratch_dir):
    t = load_tables(spark, os.path.join(data_dir(), "sf0.001"))
    folder = os.path.join(scratch_dir, "backup")
    backup.export_tables(t, folder, dt.datetime(2026, 1, 1))
    damaged = os.path.join(scratch_dir, "damaged")
    for name, df in t.items():
        if name == "customers":
            continue  # left out of the damaged copy
        copy = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        if name == "deals":
            copy = copy.withColumn("name", copy["name"].substr(1, 3))
        copy.write.parquet(os.path.join(damaged, f"{name}.parquet"))
    spark.read.parquet(os.path.join(folder, "_manifest.parquet")).write.parquet(
        os.path.join(damaged, "_manifest.parquet"))
    got = {r["table_name"]: r for r in backup.verify_backup(spark, damaged).collect()}
    assert not got["customers"]["ok"] and got["customers"]["found_rows"] is None
    assert not got["deals"]["ok"] and got["deals"]["found_rows"] == got["deals"]["expected_rows"]
    assert got["products"]["ok"]
    _, restored = backup.restore_backup(spark, damaged)
    assert restored is None


def test_missing_manifest_fails(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        backup.verify_backup(spark, os.path.join(scratch_dir, "nothing-here"))


def test_reports_prune_months_on_a_month_split_copy(spark, scratch_dir):
    from tests.test_plans import plan_of
    from tillstream.operators import reports
    from tillstream.sources.tables import read_table

    root = os.path.join(data_dir(), "sf0.01")
    folder = os.path.join(scratch_dir, "backup")
    backup.export_tables(load_tables(spark, root), folder, dt.datetime(2026, 1, 1))
    a, b = dt.date(2024, 1, 1), dt.date(2024, 3, 31)

    def run(base):
        o, i, p = (read_table(spark, base, n) for n in ("order_headers", "order_items", "products"))
        return reports.range_products(o, i, p, a, b)

    from tests.compare import assert_same

    split = run(folder)
    assert_same(rows_of(split), [tuple(r) for r in run(root).collect()])
    plan = plan_of(split)
    assert plan.count("PartitionFilters: [isnotnull(month") >= 2
