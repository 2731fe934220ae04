"""Properties that must hold whatever the data: parts add up to wholes, and
partitioning never changes a result.  Orders are generated here (made up)."""

import datetime as dt
import os
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import rows_of
from tests.conftest import data_dir
from tillstream import jobs
from tillstream.operators import reports
from tillstream.sources import schemas

DAY = dt.date(2024, 3, 1)

order_rows = st.lists(
    st.tuples(st.integers(0, 3 * 86400 - 1), st.integers(-100, 500000), st.booleans()),
    min_size=0, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(order_rows)
def test_hours_add_up_to_days_and_days_to_range(spark, rows):
    start = dt.datetime(2024, 2, 29)
    data = [(i, None, D(cents) / 100, start + dt.timedelta(seconds=s), w) for i, (s, cents, w) in enumerate(rows)]
    orders = spark.createDataFrame(data, schemas.ORDER_HEADERS)
    total = D(0)
    count = 0
    for k in range(3):
        day = DAY + dt.timedelta(days=k - 1)
        summary = reports.day_summary(orders, day).first()
        hours = reports.day_hourly(orders, day).collect()
        assert sum(h["order_count"] for h in hours) == summary["total_orders"]
        assert sum((h["sales"] for h in hours), D(0)) == summary["total_sales"]
        total += summary["total_sales"]
        count += summary["total_orders"]
    whole = reports.range_summary(orders, DAY - dt.timedelta(days=1), DAY + dt.timedelta(days=1)).first()
    assert (whole["total_orders"], whole["total_sales"]) == (count, total)
    assert reports.range_summary(orders, DAY, DAY - dt.timedelta(days=1)).first()["total_orders"] == 0


def test_repartitioning_changes_nothing(spark):
    root = os.path.join(data_dir(), "sf0.01")
    before = sorted(rows_of(jobs.daily_close(spark, root)))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        after = sorted(rows_of(jobs.daily_close(spark, root)))
        ids_a = sorted(rows_of(jobs.assign_ids(spark, root)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    ids_b = sorted(rows_of(jobs.assign_ids(spark, root)))
    assert before == after
    assert ids_a == ids_b


def test_checks_split_every_input_row(spark):
    from tillstream.operators import validate
    from tillstream.sources.tables import read_table
    root = os.path.join(data_dir(), "odd")
    pc, p = read_table(spark, root, "product_changes"), read_table(spark, root, "products")
    dc, d = read_table(spark, root, "deal_changes"), read_table(spark, root, "deals")
    ec, r = read_table(spark, root, "expense_changes"), read_table(spark, root, "order_requests")
    for checked, source in ((validate.validate_products(pc, p), pc), (validate.validate_deals(dc, d), dc),
                            (validate.validate_orders(r), r)):
        assert checked.count() == source.count()
        assert checked.where("accepted").count() + checked.where("NOT accepted").count() == source.count()
        assert checked.where("accepted AND reason IS NOT NULL OR NOT accepted AND reason IS NULL").count() == 0
    entries = ec.where("action IN ('insert', 'update')").count()
    assert validate.validate_expenses(ec).count() == entries


def test_catalogue_batch_keeps_every_row(spark):
    from tillstream.jobs import NOW
    from tillstream.operators import changes
    from tillstream.sources.tables import read_table
    root = os.path.join(data_dir(), "sf0.01")
    p, d, di, pc, dc = (read_table(spark, root, n) for n in
                        ("products", "deals", "deal_items", "product_changes", "deal_changes"))
    result = changes.catalogue_changes(p, d, di, pc, dc, NOW)
    inserts = (result.outcome.where("applied AND source = 'product'")
               .join(pc.where("action = 'insert'").select("seq"), "seq").count())
    assert result.products.count() == p.count() + inserts
    assert result.products.select("id").distinct().count() == result.products.count()
    assert result.outcome.count() == pc.count() + dc.count()
