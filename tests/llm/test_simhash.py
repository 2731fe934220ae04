import random
import re

import numpy as np
import xxhash

from tillstream.llm import simhash


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[k:k + 3] for k in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(rows):
    """(id, fingerprint) rows to the smallest id reachable, by comparing all pairs."""
    label = {f: min(i for i, g in rows if g == f) for _, f in rows}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if label[b] < label[a] and (a ^ b).bit_count() <= 3:
                    label[a], changed = label[b], True
    return label


def made_up():
    """Invented texts, with copies, near copies and odd white space."""
    rng = random.Random(11)
    say = lambda n: " ".join(rng.choice("ab Cd éf gh ij kl mn op".split()) + str(rng.randrange(40)) for _ in range(n))
    texts = [say(rng.choice([1, 2, 3, 4, 50])) for _ in range(60)]
    long = [say(700) for _ in range(4)]
    for text in long:
        texts += [text] + [re.sub(rf"^((\S+ ){{{k * 30}}})\S+", r"\1changed", text) for k in range(1, 12)]
    texts += [None, "", " \n", "A\x0bb\xa0c D", "a b c  d", texts[0], texts[0].upper()]
    return [(1000 - k, t) for k, t in enumerate(texts)]


def test_equals_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_SIZE", 4)
    monkeypatch.setattr(simhash, "SHARD_SIZE", 16)
    rows = made_up()
    out = simhash.near_duplicate_report(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    prints = {i: fingerprint(t) for i, t in rows}
    label = groups(list(prints.items()))
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in out} == {i: (f"{f:016x}", label[f]) for i, f in prints.items()}
    assert len(out) == len(rows) and len(set(label.values())) < len(label)


def test_trees_find_every_close_pair(monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_SIZE", 3)
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 300, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, 300)).astype(np.uint64), axis=0)
    same_half = base[0] ^ (rng.integers(0, 2**31, 200, dtype=np.uint64))
    points = np.unique(np.concatenate((base, base ^ flips, same_half)))
    linked = {}
    for mask in simhash._HALVES:
        a, b = simhash._links(points, points, mask)
        linked[mask] = {*zip(a.tolist(), b.tolist())}
    label = groups([(i, int(p)) for i, p in enumerate(points)])
    import itertools
    found = groups_of(points.tolist(), itertools.chain(*linked.values()))
    assert found == {p: {q for q in label if label[q] == label[p]} for p in label}


def groups_of(points, edges):
    sets = {p: {p} for p in points}
    for a, b in edges:
        if sets[a] is not sets[b]:
            sets[a] |= sets[b]
            for x in sets[b]:
                sets[x] = sets[a]
    return sets


def test_one_row_of_each_group_stays(spark):
    rows = made_up() + [(None, "only without an id here"), (941, "another text under an id in use"), (1000, made_up()[0][1])]
    kept = simhash.keep_one_of_each(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component int")).collect()
    prints = [(2000 if i is None else i, fingerprint(t)) for i, t in rows]
    label = groups(prints)
    assert len(kept) == len({*groups([(k, f) for k, (_, f) in enumerate(prints)]).values()})
    assert kept[0].asDict().keys() == {"doc_id", "text", "component"}
    assert {r.doc_id for r in kept} == {None if x == 2000 else x for x in label.values()}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_report(none).count() == simhash.keep_one_of_each(none).count() == 0
