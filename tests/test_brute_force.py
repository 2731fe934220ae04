"""Jobs checked against direct Python re-implementations of their rules."""

import os
from collections import defaultdict

import duckdb
import pytest

from tests.conftest import data_dir
from tillstream import jobs


def _table(root, name):
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def simulate_carts(events, products, deals):
    """Replay every cart event by event, exactly as a till does."""
    active = {("product", p["id"]): p["price"] for p in products if p["is_active"] is True}
    active.update({("deal", d["id"]): d["price"] for d in deals if d["is_active"] is True})
    seen, per_cart = set(), defaultdict(list)
    for e in events:
        key = (e["cart_id"], e["seq"])
        if key in seen:
            continue
        seen.add(key)
        per_cart[e["cart_id"]].append(e)
    out = {}
    for cart, evs in per_cart.items():
        lines = {}
        for e in sorted(evs, key=lambda x: x["seq"]):
            action = (e["action"] or "").strip().lower()
            item = (e["item_type"], e["item_id"])
            if action == "add":
                if item in active:
                    lines[item] = lines.get(item, 0) + 1
            elif action == "decrement":
                if item in lines:
                    lines[item] -= 1
                    if lines[item] == 0:
                        del lines[item]
            elif action == "remove":
                lines.pop(item, None)
            elif action == "clear":
                lines.clear()
        for item, q in lines.items():
            out[(cart, item[0], item[1])] = (q, active[item])
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_baskets_matches_simulation(spark, scale):
    root = os.path.join(data_dir(), scale)
    expected = simulate_carts(_table(root, "cart_events"), _table(root, "products"), _table(root, "deals"))
    got = {(r["cart_id"], r["item_type"], r["item_id"]): (r["quantity"], r["unit_price"])
           for r in jobs.replay_baskets(spark, root).collect()}
    assert got == expected


def _phone_key(phone):
    if phone is None:
        return None
    d = "".join(ch for ch in phone if "0" <= ch <= "9")
    if len(d) == 12 and d.startswith("92"):
        d = "0" + d[2:]
    return d if len(d) >= 10 else None


def _fold(text):
    if text is None:
        return None
    k = " ".join(text.split()).lower()
    return k or None


def union_find_groups(customers):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first_by_key = {}
    for c in customers:
        parent.setdefault(c["id"], c["id"])
    for c in customers:
        keys = []
        pk = _phone_key(c["phone"])
        if pk:
            keys.append(("p", pk))
        nk, ak = _fold(c["name"]), _fold(c["address"])
        if nk and ak:
            keys.append(("n", nk, ak))
        for k in keys:
            if k in first_by_key:
                union(first_by_key[k], c["id"])
            else:
                first_by_key[k] = c["id"]
    roots = {cid: find(cid) for cid in parent}
    size = defaultdict(int)
    for cid, r in roots.items():
        size[r] += 1
    return {cid: (r, size[r]) for cid, r in roots.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_customer_identities_match_union_find(spark, scale):
    root = os.path.join(data_dir(), scale)
    expected = union_find_groups(_table(root, "customers"))
    got = {r["customer_id"]: (r["identity_id"], r["group_size"])
           for r in jobs.customer_identities(spark, root).collect()}
    assert got == expected


def test_long_carts_replay_like_the_simulation(spark):
    """Two carts (made up) of 400 events with odd actions and copies delivered twice."""
    import random

    from tillstream.operators.baskets import final_lines, normalized_events
    from tillstream.sources import schemas

    rnd = random.Random(7)
    rows, seq = [], 0
    for cart in (1, 2):
        for _ in range(400):
            seq += rnd.randint(1, 3)
            action = rnd.choices(["add", "decrement", "remove", "clear", " ADD ", "checkout"],
                                 [50, 30, 5, 2, 5, 2])[0]
            item = (None, None) if action == "clear" else ("product", rnd.randint(1, 3))
            rows.append((cart, seq, None, action, item[0], item[1]))
    rows += rows[:10]  # some copies delivered twice
    events = spark.createDataFrame(rows, schemas.CART_EVENTS)
    products = [{"id": k, "price": 1, "is_active": True} for k in (1, 2, 3)]
    expected = {k: v[0] for k, v in simulate_carts(
        [dict(zip(["cart_id", "seq", "ts", "action", "item_type", "item_id"], r)) for r in rows],
        products, []).items()}
    got = {(r["cart_id"], r["item_type"], r["item_id"]): r["quantity"]
           for r in final_lines(normalized_events(events)).collect() if r["quantity"] > 0}
    assert got == expected


def test_pair_counts_split_hot_baskets_exactly(spark):
    """Baskets (made up) above the size limit are paired block by block, with the same counts."""
    from itertools import combinations

    from tillstream.operators.baskets import _pair_counts

    rows = [(1, p) for p in range(40)] + [(2, p) for p in range(0, 40, 3)] + [(3, 5), (3, 7), (4, 9)]
    basket = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    expected = defaultdict(int)
    per_order = defaultdict(list)
    for o, p in rows:
        per_order[o].append(p)
    for ps in per_order.values():
        for a, b in combinations(sorted(ps), 2):
            expected[(a, b)] += 1
    for block in (1000, 10, 2):
        got = {(r["product_a"], r["product_b"]): r["together"]
               for r in _pair_counts(basket, block).collect()}
        assert got == dict(expected)
