import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from tillstream.llm import blocks, passages


def plain(texts: list[str | None], size: int) -> list[tuple[int, list[tuple[int, int]], str]]:
    """Spans and remaining text of each document by counting all runs of words."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(t[i:i + size]) for t in split for i in range(len(t) - size + 1))
    out = []
    for t in split:
        covered = {j for i in range(len(t) - size + 1) if count[tuple(t[i:i + size])] > 1 for j in range(i, i + size)}
        spans = [(i, next(j for j in range(i, len(t) + 1) if j not in covered)) for i in sorted(covered) if i - 1 not in covered]
        out.append((len(t), spans, " ".join(w for i, w in enumerate(t) if i not in covered)))
    return out


@pytest.mark.parametrize(("size", "block_bytes"), [(5, 400), (12, 3000), (35, 1 << 20)])
def test_spans_equal_those_of_counted_runs(spark, monkeypatch, size, block_bytes):
    monkeypatch.setattr(blocks.Blocks.__init__, "__defaults__", (block_bytes,))
    rng = random.Random(size)
    passage = [[f"w{rng.randint(0, 10**6)}" for _ in range(n)] for n in (size, size - 1, size + 1, 3 * size, 2 * size)]
    texts = [None, "", " \n ", "one", "a b " * 60, "Ü é " * size]
    for k in range(150):
        text = [f"u{k}x{j}" for j in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passage)
            cut = rng.randint(0, len(p) // 2) if rng.random() < .3 else 0
            text += p[cut:] + [rng.choice("xyz") for _ in range(rng.randint(0, 4))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(text))
    texts += [" ".join(passage[3])] * 40 + [texts[10]]
    rows = [(None if k == 7 else k, k, t, "own", k) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, k long, text string, spans string, block long").repartition(3)
    out = {r.k: r for r in passages.find_repeats(table, size).collect()}
    assert len(out) == len(texts)
    for k, (n, spans, kept) in enumerate(plain(texts, size)):
        assert (out[k].n_words, [tuple(s) for s in out[k].spans], out[k].kept_text) == (n, spans, kept)
        assert out[k].block == k and out[k].text == texts[k]


def test_report_of_a_very_long_text(spark):
    shared = " ".join(f"s{k}" for k in range(60))
    long = " ".join(map(str, range(900_000))) + " " + shared
    rows = [(1, long), (2, shared + " end"), (3, None)]
    out = {r.doc_id: tuple(r)[1:] for r in passages.repeat_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    digest = lambda text: sha256(text.encode()).hexdigest()
    assert len(long) > blocks.BLOCK_BYTES
    assert out == {1: (900_060, 60, digest(long[:-len(shared) - 1])), 2: (61, 60, digest("end")), 3: (0, 0, digest(""))}


def test_an_empty_table(spark):
    assert passages.repeat_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
