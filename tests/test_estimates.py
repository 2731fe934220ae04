"""Estimates agree with exact answers within their stated error."""

import math
import os

import duckdb
import pytest

from tests.compare import duck
from tests.conftest import data_dir
from tillstream import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_callers_within_two_percent(spark, scale):
    root = os.path.join(data_dir(), scale)
    got = {r["month"]: r for r in jobs.approx_callers_by_month(spark, root).collect()}
    _, exact = duck(root, jobs.sql_for("tillstream.operators", "approx_callers_by_month"))
    assert len(got) == len(exact)
    for month, callers, orders in exact:
        row = got[month]
        assert row["orders_with_phone"] == orders
        assert abs(row["approx_callers"] - callers) <= 0.02 * callers


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_within_one_percent_of_rank(spark, scale):
    root = os.path.join(data_dir(), scale)
    got = jobs.approx_order_value_percentiles(spark, root).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW o AS SELECT * FROM read_parquet('{root}/order_headers.parquet')")
    for r in got:
        values = [v for (v,) in con.execute(
            "SELECT total_amount FROM o WHERE order_date IS NOT NULL AND "
            "date_trunc('month', order_date)::DATE = ? ORDER BY total_amount", [r["month"]]).fetchall()]
        n = len(values)
        assert r["orders"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            # ranks (1-based) holding value v
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n or lo <= target <= hi
