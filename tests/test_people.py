"""Merged and forgotten customer records equal plain versions over the same groups."""

import datetime as dt
import os
import re
import time
from importlib import resources

import pytest

from tests.compare import assert_same, duck, rows_of
from tests.conftest import data_dir
from tillstream import jobs
from tillstream.operators import customers
from tillstream.sources.tables import read_table

SQL = resources.files("tillstream.operators").joinpath("merge_customers.sql").read_text()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_records(spark, scratch_dir, scale):
    root = os.path.join(data_dir(), scale)
    for name in ("customers", "order_headers"):
        os.symlink(f"{root}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    jobs.customer_identities(spark, root).toPandas().to_parquet(f"{scratch_dir}/customer_identities.parquet")
    cols, expected = duck(scratch_dir, SQL)
    merged = customers.merge_customers(*(read_table(spark, root, n) for n in ("customers", "order_headers")))
    assert merged.people.columns == cols
    assert_same(rows_of(merged.people), expected, cols)
    before = read_table(spark, root, "order_headers")
    kept = ["id", "total_amount", "order_date", "is_walk_in"]
    assert merged.orders.count() == before.count() and merged.orders.select(kept).exceptAll(before.select(kept)).count() == 0


CUTOFF = dt.datetime(2025, 1, 1)


def _keys(name, phone, address):
    """What links a record to others of the same person."""
    digits = re.sub("[^0-9]", "", phone or "")
    if len(digits) == 12 and digits.startswith("92"):
        digits = "0" + digits[2:]
    fold = lambda text: " ".join((text or "").split()).lower()
    return [digits] * (len(digits) >= 10) + [(fold(name), fold(address))] * bool(fold(name) and fold(address))


def _plainly_forgotten(ours, theirs):
    records = [(("customers", r["id"]), r, r["created_at"]) for r in ours.collect()]
    records += [(("order_requests", r["request_id"]), r["customer"], r["placed_at"]) for r in theirs.collect() if r["customer"]]
    records = [(key, r, seen) for key, r, seen in records if any((r[c] or "").strip() for c in customers.CONTACT)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for key, r, _ in records:
        for link in _keys(*(r[c] for c in customers.CONTACT)):
            parent[root(key)] = root(link)
    last = {}
    for key, _, seen in records:
        last[root(key)] = max(filter(None, (last.get(root(key)), seen and seen.replace(tzinfo=None))), default=None)
    return {(*key, last[root(key)]) for key, _, _ in records if last[root(key)] is None or last[root(key)] < CUTOFF}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_forgotten_records(spark, scale, monkeypatch):
    monkeypatch.setenv("TZ", "UTC")  # collected instants are given in the process's zone
    time.tzset()
    ours, theirs = (read_table(spark, os.path.join(data_dir(), scale), n) for n in ("customers", "order_requests"))
    result = customers.forget_customers(ours, theirs, CUTOFF)
    found = [tuple(r) for r in result.records.collect()]
    assert len(set(found)) == len(found) > 0 and set(found) == _plainly_forgotten(ours, theirs)

    assert result.customers.schema.names == ours.columns and result.requests.schema.names == theirs.columns
    gone = {r[:2] for r in found}
    blank = dict.fromkeys(customers.CONTACT)
    # Of rows that share an id, those without any text may be blank or empty afterwards.
    wiped = [r.asDict() | blank if ("customers", r["id"]) in gone else r.asDict() for r in ours.collect()]
    assert sorted(map(repr, wiped)) == sorted(repr(r.asDict()) for r in result.customers.collect())
    assert result.requests.count() == theirs.count()
    rest = ["request_id", "placed_at", "received_at", "is_walk_in", "items"]
    assert result.requests.select(rest).exceptAll(theirs.select(rest)).count() == 0
    for r in result.requests.select("request_id", "customer").collect():
        if ("order_requests", r["request_id"]) in gone and r["customer"]:
            assert r["customer"].asDict() == blank
    assert customers.forget_customers(result.customers, result.requests, CUTOFF).records.count() == 0


def test_returning_customers_add_no_links(spark, monkeypatch):
    """The groups are searched among keys, so the search does not grow with every visit of the same people."""
    links, search = [], customers.connected_components

    def counted(edges, a, b):
        links.append(edges.select(a, b).where(f"{a} <> {b}").distinct().count())
        return search(edges, a, b)

    monkeypatch.setattr(customers, "connected_components", counted)
    # People made up for the test: one who comes 50 times, once with another phone, and a stranger.
    rows = [(i, "Asad Example", "0300-0000001", "House 1") for i in range(1, 51)]
    rows += [(51, " asad  example", "0300-0000002", "house 1"), (52, None, "(0300) 0000002", None), (53, "Asad Example", " ", None)]
    found = customers.customer_identities(spark.createDataFrame(rows, "id long, name string, phone string, address string"))
    assert [tuple(r) for r in found.collect()] == [(i, 1, 52) for i in range(1, 53)] + [(53, 53, 1)]
    assert links == [1]
