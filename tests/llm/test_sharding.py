from collections import Counter

import pytest

from tillstream.llm import sharding


@pytest.mark.parametrize("block", [3, 2000])
def test_equal_counts_gapless_slots_and_groups_together(spark, monkeypatch, block):
    monkeypatch.setattr(sharding, "_BLOCK_ROWS", block)
    rows = [(k, f"single {k}") for k in range(130)]
    rows += [(1000 + k, f"group {k % 20}") for k in range(100)] + [(None, None), (None, ""), (5, "single 5")]
    rows += [(2000 + k, "very frequent") for k in range(90)]
    out = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), shards=8).collect()
    assert sorted(map(str, (r.doc_id for r in out))) == sorted(str(i) for i, _ in rows)
    sizes = Counter(r.shard for r in out)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for k, n in sizes.items():
        assert sorted(r.slot for r in out if r.shard == k) == [*range(n)]
    of = dict(r[:2] for r in [(r.doc_id, r.shard) for r in out])
    together = sum(len({of[1000 + k] for k in range(g, 100, 20)}) == 1 for g in range(20))
    assert together >= 15
    assert len({of[2000 + k] for k in range(90)}) <= 5


def test_only_copies_and_tiny_tables(spark):
    for rows in ([(k, "same") for k in range(50)], [(1, "a"), (2, "b")], []):
        out = sharding.assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), shards=7).collect()
        sizes = Counter(r.shard for r in out)
        assert len(out) == len(rows) and max(sizes.values(), default=0) <= -(-len(rows) // 7)
        assert all(r.size == 16 + len(dict(rows)[r.doc_id]) for r in out)


@pytest.mark.parametrize("frequent", [0, 400])
def test_pairs_stay_together_while_a_shard_has_room(spark, frequent):
    texts = [f"pair {k // 2}" for k in range(800)] + ["very frequent"] * frequent
    documents = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").repartition(3)
    shards = {}
    for r in sharding.assign_shards(documents, shards=8).collect():
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(shards.pop("very frequent", ())) == (3 if frequent else 0)
    assert all(len(x) == 1 for x in shards.values())


@pytest.mark.parametrize("bits", [(40, 10, 0), (20, 10, 0)])
def test_ends_where_many_groups_ask_for_few_places(spark, monkeypatch, bits):
    """Turns added up roughly exceed what is free; a closer look still fills every shard."""
    monkeypatch.setattr(sharding, "_TURN_BITS", bits)
    text = "if(id % 10 < 3, 'very frequent', concat('group ', if(id % 10 < 9, id div 20, id div 70)))"
    documents = spark.range(60_000).selectExpr("id as doc_id", f"{text} as text")
    out = sharding.assign_shards(documents, shards=6).join(documents, "doc_id")
    sizes = [r[1] for r in out.groupBy("shard").count().collect()]
    assert sum(sizes) == 60_000 and max(sizes) - min(sizes) <= 1
    apart = out.groupBy("text").agg({"shard": "min", "doc_id": "count"}).join(out.groupBy("text").agg({"shard": "max"}), "text")
    assert apart.where("`min(shard)` <> `max(shard)`").count() <= 7  # the frequent text, and a group at most for each shard's last places
