import os
import random
import re
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from tillstream.llm import language, quality, toxicity


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels")]


def test_toxicity_of_held_out_texts(tables):
    documents, labels = tables
    out = toxicity.toxicity_report(documents, labels)
    rows = out.join(labels.select("doc_id", "toxic"), "doc_id").where("held_out and toxic is not null").collect()
    assert all(crc32(str(r.doc_id).encode()) % 5 == 0 and (r.score >= 0.5) == (r.predicted == 1) for r in rows)
    toxic, harmless = ([r.predicted for r in rows if r.toxic == k] for k in (1, 0))
    assert sum(toxic) >= 0.85 * len(toxic) and sum(harmless) <= 0.01 * len(harmless)


def test_language_of_held_out_texts(tables):
    documents, _ = tables
    rows = language.language_report(documents).join(documents, "doc_id").where("held_out and length(text) > 40").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.99 * len(rows)


def test_more_languages_than_bits_of_an_integer(spark):
    rng = random.Random(3)
    # Invented languages of a few random words each.
    texts = {f"l{k}": " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(12)) for k in range(130)}
    documents = spark.createDataFrame([(k, text, lang) for k, (lang, text) in enumerate([*texts.items()] * 3)], "doc_id long, text string, lang string")
    rows = language.identify(documents, language.fit(documents)).collect()
    assert len(rows) == 390 and all(r.lang == r.lang_pred for r in rows)


def test_texts_stay_where_no_language_was_learned(spark):
    rows = [(1, "some words of a text that is not short", None), (2, "é", None), (3, "12 .", None), (4, "", None), (5, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.keep_identified(documents, language.fit(documents))
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_quality_of_texts_without_a_label_in_training(tables):
    documents, labels = tables
    model = quality.fit(documents, labels.where("doc_id % 3 <> 0"))
    rows = quality.judge(documents, model).drop("quality").join(labels, "doc_id").where("doc_id % 3 = 0 and not base_failed").collect()
    assert sum(r.kept == (r.quality == 1) for r in rows) >= 0.97 * len(rows)


def figures(text):
    words = [*re.finditer(r"[^\x20\x09-\x0D]+", text or "")]
    words = [w[0] for w in words]
    runs = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    repeated = {j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(k, k + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_figures_equal_plain_counts(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choice(["ab ", "é#", " ", "\n", "|x ", "ab ab ", "\x0b", "\xa0", "😀 "]) for _ in range(rng.choice([3, 40, 200]))) for _ in range(80)]
    texts += [None, "", "a b c d e a b c d e", "a a a a a a", "x\ny\nx\n\n \n \n", texts[0]]
    out = quality.measure(spark.createDataFrame([*enumerate(texts)], "n_words long, text string").withColumn("id", F.col("n_words"))).collect()
    assert {r.id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in out} == {k: figures(t) for k, t in enumerate(texts)}


def test_odd_rows_and_empty_tables(spark):
    rows = [(1, None, "xx"), (2, "", "xx"), (3, "12 .", None), (None, "some words here", None), (4, "some words here", "xx"), (4, "some words here", "xx")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(1, None, None), (4, 1, 1), (4, 1, 1), (None, 0, 1)], "doc_id long, quality int, toxic int")
    for d in (documents, documents.limit(0)):
        for k in (labels, labels.limit(0)):
            assert quality.quality_report(d, k).count() == toxicity.toxicity_report(d, k).count() == d.count()
        out = language.language_report(d).collect()
        assert len(out) == d.count() and all(r.lang_pred == "und" for r in out if r.doc_id in (1, 2, 3))
    assert all(0 <= r.score <= 1 for r in toxicity.toxicity_report(documents, labels).collect())
