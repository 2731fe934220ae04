import hashlib
import random
import re

import pytest

from tillstream.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute(documents, items):
    """Every window of every item at every place of every document."""
    out = []
    for doc_id, text in documents:
        words = WORD.findall(lowered(text))
        hit, found = set(), set()
        for item_id, item in items:
            w = WORD.findall(lowered(item))
            n = min(10, len(w))
            for i in range(len(w) - n + 1 if n else 0):
                for j in range(len(words) - n + 1):
                    if words[j:j + n] == w[i:i + n]:
                        hit |= {*range(j, j + n)}
                        found.add(str(item_id))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(words), len(hit), len(found), digest, bool(hit)))
    return sorted(out)


def made_up():
    """Invented texts over few words, so that phrases repeat and overlap."""
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(["Ab", "cd", "éf", "7", "x"]) for _ in range(n))
    items = [(k, say(rng.choice([3, 9, 10, 11, 14, 30]))) for k in range(30)] + [(30, None), (31, ""), (32, " .,"), (2, "zz Zz")]
    documents = [(k, say(rng.choice([0, 1, 9, 60, 300]))) for k in range(40)]
    documents += [(k, f"q {items[k][1]}! {items[k + 1][1]}") for k in range(20)]  # passages, and ids that repeat
    documents += [(90, None), (91, ""), (92, "zz-ZZ zz"), (93, "..."), (94, items[5][1]), (94, items[5][1])]
    return documents, items


@pytest.mark.parametrize("pass_bytes", [1 << 20, 300])
def test_equals_search_of_every_window(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", pass_bytes)
    documents, items = made_up()
    out = decontaminate.contamination(spark.createDataFrame(documents, "doc_id long, text string"),
                                      spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(tuple(r)[:6] for r in out.collect()) == brute(documents, items)


def test_small_shards_find_the_same(spark, monkeypatch):
    documents, items = made_up()
    found = []
    for size in (5, 1 << 20):
        phrases = decontaminate._Phrases([str(i) for i, _ in items], [t for _, t in items])
        import pyarrow as pa
        shard, rows = decontaminate._Shard(phrases), []
        for k in range(0, len(documents), size):
            shard.add(pa.RecordBatch.from_pydict({"text": pa.array([t for _, t in documents[k:k + size]], pa.string())}))
            if size == 5:
                rows += shard.results()[1]["found_items"]
                shard = decontaminate._Shard(phrases)
        found.append(rows or shard.results()[1]["found_items"])
    assert found[0] == found[1]


def test_removal_keeps_the_rest(spark):
    item = "one two three four five six seven eight nine ten"
    documents = spark.createDataFrame([(1, f"É, before: {item.upper()}. After", 5), (2, "clean", 6), (3, None, 7), (4, item, 8)],
                                      "doc_id long, text string, found_items int")
    found = decontaminate.find_passages(documents, spark.createDataFrame([(1, item)], "item_id long, text string"))
    out = {r.doc_id: r.text for r in decontaminate.remove_passages(found).collect()}
    assert out == {1: "É, before:  . After", 2: "clean", 3: None, 4: " "}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, doc_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], "item_id long, doc_id long, text string")
    assert decontaminate.contamination(none, some).count() == 0
    assert [r.n_hit for r in decontaminate.contamination(some, none).collect()] == [0]
