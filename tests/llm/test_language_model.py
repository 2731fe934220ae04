import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from tillstream.llm import language_model as lm
from tillstream.llm.elias_fano import EliasFano, load, save


@pytest.mark.parametrize("numbers", [[], [0], [5], [0, 1, 2, 3], [2**64 - 1], [3, 2**40, 2**40 + 1, 2**63, 2**64 - 1]])
def test_sequence_finds_its_numbers_only(numbers, scratch_dir):
    rng = np.random.default_rng(1)
    for more in (0, 3000):
        dense = 7 * 2**32 + np.sort(rng.choice(9000, more, replace=False))
        own = np.unique(np.concatenate((np.array(numbers, np.uint64), rng.integers(0, 2**50, more, dtype=np.uint64), dense.astype(np.uint64))))
        save(f"{scratch_dir}/n", EliasFano.pack(own))
        packed = EliasFano(load(f"{scratch_dir}/n"))
        assert packed.find(own).tolist() == [*range(len(own))]
        near = np.unique(np.concatenate((own + np.uint64(1), own - np.uint64(1), np.array([0, 9, 2**64 - 1], np.uint64))))
        near = near[~np.isin(near, own)]
        assert (packed.find(near) == -1).all()


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["</end>"]


def made_up():
    """Invented texts over few words, with copies."""
    rng = random.Random(8)
    texts = [" ".join(rng.choice("the The a é cat dog sat on mat ran \n big".split(" ")) for _ in range(rng.randrange(30))) for _ in range(150)]
    return [*enumerate(texts + texts[:30] + [None, "", " ", "never seen words"])]


def test_equals_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_TOKENS", 100)
    rows = made_up()
    out = {r.doc_id: r for r in lm.scoring_report(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    train = [tokens(t) for i, t in rows if crc32(str(i).encode()) % 10]
    single, pairs = Counter(t for x in train for t in x), Counter(p for x in train for p in zip(["<s>"] + x, x))
    triples = Counter(p for x in train for p in zip(["<s>"] + x, x, x[1:]))
    context, successors = Counter(), Counter()
    for (*a, _), n in [*pairs.items(), *triples.items()]:
        context[*a] += n
        successors[*a] += 1
    total, distinct = sum(single.values()), len(single)
    assert len(out) == len(rows)
    for i, text in rows:
        own, row, base, score = tokens(text), out[i], 0.0, 0.0
        for z, a, b in zip([None, "<s>"] + own, ["<s>"] + own, own):
            p = (single[b] + 0.1) / (total + 0.1 * (distinct + 1))
            base += math.log10(p)
            for seen, *before in ((pairs, a), (triples, z, a)):
                if n := context[*before]:
                    p = (max(seen[*before, b] - 0.75, 0) + 0.75 * successors[*before] * p) / n
            score += math.log10(p)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(single[t] > 0 for t in own), total)
        assert row.held_out == (crc32(str(i).encode()) % 10 == 0)
        assert row.base_score == pytest.approx(base, rel=1e-9) and row.score == pytest.approx(score, abs=1e-3 * len(own))


def test_empty_table(spark):
    assert lm.scoring_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
