import random

from tillstream.operators.components import connected_components


def expected(edges):
    label = {x: x for e in edges for x in e if None not in e and e[0] != e[1]}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if a in label and b in label and a != b and label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_random_graph_with_loops_repeats_and_nulls(spark):
    rng = random.Random(5)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(7, 7), (None, 3), (900, 901), (900, 901)]
    out = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in out} == expected(edges)
    assert len(out) == len({r.node for r in out})


def test_long_chain_needs_few_rounds(spark, monkeypatch):
    from tillstream.operators import components
    rounds, digest = [], components._digest
    monkeypatch.setattr(components, "_digest", lambda e: rounds.append(1) or digest(e))
    order = list(range(1000))
    random.Random(1).shuffle(order)
    out = connected_components(spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")).collect()
    assert {r.component for r in out} == {0} and len(out) == 1000
    assert len(rounds) <= 20


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
