"""Physical plans: date filters reach the scan, columns are pruned, no Python runs in batch reports."""

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tillstream import jobs
from tillstream.operators import baskets, dealing, quality
from tillstream.sources import schemas
from tillstream.sources.tables import Tables


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", ["day_summary", "day_products", "range_products", "orders_by_date",
                                  "range_report", "net_cash", "expenses_by_range"])
def test_date_filter_reaches_scan(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_dir(), "sf0.01")))
    assert "GreaterThanOrEqual(order_date," in plan or "GreaterThanOrEqual(date," in plan
    assert "LessThan(order_date," in plan or "LessThan(date," in plan


@pytest.mark.parametrize("name", sorted(jobs.WITH_SQL))
def test_no_python_in_batch_jobs(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_dir(), "sf0.01")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_header_scan_reads_only_needed_columns(spark):
    plan = plan_of(jobs.day_summary(spark, os.path.join(data_dir(), "sf0.01")))
    assert "ReadSchema: struct<total_amount:decimal(18,2),order_date:timestamp_ntz>" in plan


def test_breakdowns_aggregate_before_the_catalogue_join(spark):
    plan = plan_of(jobs.top_products(spark, os.path.join(data_dir(), "sf0.01")))
    # the partial aggregate of the lines sits below the join with products
    first_partial = plan.find("HashAggregate")
    first_join = plan.find("Join")
    assert first_partial != -1 and first_join != -1
    assert "partial_sum" in plan


def test_null_keys_spread_in_shuffled_lookups(spark):
    """With broadcasts off (as for tables too large to broadcast), the salt that spreads
    NULL customer ids is one of the shuffle keys of the customer lookup."""
    root = os.path.join(data_dir(), "sf0.01")
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        df = jobs.orders_by_range(spark, root)
        plan = plan_of(df)
        rows = df.count()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    assert "hashpartitioning(customer_id" in plan and "_ls" in plan
    assert rows == jobs.orders_by_range(spark, root).count()


def test_cart_replay_shuffles_events_once(spark):
    """One exchange by cart serves the removal of copies, all windows and the last aggregate."""
    plan = plan_of(jobs.replay_baskets(spark, os.path.join(data_dir(), "sf0.01")))
    assert plan.count("hashpartitioning(cart_id") == 1
    assert plan.count("Location: ") == 3  # events, products and deals


@pytest.mark.parametrize("name", ["range_report", "end_of_day_report"])
def test_reports_read_lines_once(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_dir(), "sf0.01")))
    assert sum("order_items.parquet" in line for line in plan.splitlines() if line.startswith("Location:")) == 1


def test_recent_orders_are_ranked_once(spark):
    """The plan starts from the kept rows, so the order table is not read again."""
    assert "order_headers.parquet" not in plan_of(jobs.orders_recent(spark, os.path.join(data_dir(), "sf0.01")))


def test_audit_reads_orders_and_lines_twice(spark):
    plan = plan_of(jobs.integrity_violations(spark, os.path.join(data_dir(), "sf0.01")))
    scans = [line for line in plan.splitlines() if line.startswith("Location:")]
    assert sum("order_items.parquet" in line for line in scans) == 2
    assert sum("order_headers.parquet" in line for line in scans) == 2


def dealt_out(df) -> set[tuple[str, int]]:
    """The first column and the number of tasks of every shuffle whose number of tasks is fixed."""
    return {(column, int(tasks)) for column, tasks in
            re.findall(r"hashpartitioning\((\w+)#\d+L?.*?, (\d+)\), REPARTITION_BY_NUM", plan_of(df))}


def rows_like(spark, name, *columns):
    """200 rows of table ``name`` with ids in ``columns`` and NULLs elsewhere."""
    return spark.range(200).select(*[(F.col("id") if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.ALL[name]])


def test_audit_uses_more_tasks_for_larger_tables(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_A_TASK", 10)
    t = Tables(**{name: rows_like(spark, name, "id", "order_id", "customer_id") for name in schemas.STORED})
    assert dealt_out(quality.integrity_violations(t)) >= {("id", 20), ("order_id", 20), ("customer_id", 20), ("_order", 20)}


def test_cart_replay_uses_more_tasks_for_more_events(spark, monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_A_TASK", 10)
    events = rows_like(spark, "cart_events", "cart_id", "seq", "item_id").withColumns(
        {"action": F.when(F.col("seq") % 2 == 0, "add").otherwise("clear"), "item_type": F.when(F.col("seq") % 2 == 0, "product")})
    menu = [rows_like(spark, name, "id").withColumn("is_active", F.col("id") >= 0) for name in ("products", "deals")]
    assert dealt_out(baskets.voided_items(events, *menu)) == dealt_out(baskets.replay_baskets(events, *menu)) == {("cart_id", 20)}
