import os
from importlib import resources

from tests.compare import assert_same, duck, rows_of
from tests.conftest import data_dir
from tillstream.llm import jobs, phrases

SQL = resources.files("tillstream.llm").joinpath("collocations.sql").read_text()


def expected(folder: str, top: int = 2000):
    return duck(folder, SQL.replace("rank <= 2000", f"rank <= {top}"))


def test_phrases_equal_those_of_plain_counts(spark):
    root = os.path.join(data_dir(), "sf0.01")
    cols, rows = expected(root)
    out = jobs.collocations(spark, root)
    assert out.columns == cols
    assert_same(rows_of(out), rows, cols)


def test_a_short_list_counts_few_phrases_and_stays_the_same(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(phrases, "FIRST_PAIRS", 1)
    monkeypatch.setattr(phrases, "MORE_PAIRS", 2)
    # Made up for the test: phrases inside phrases, ties, loops, missing languages and odd white space.
    texts = [("en", "New York City hall, new york city HALL! big new york"), ("en", "new york\ta a a a a a. the new york of the city"),
             ("de", "Ä b c d e Ä b c d; b c d x b c"), (None, "x y z x y z\nx y q"), ("und", "x y z. x  y"), ("fr", None), ("fr", ""), ("es", " .,. ")]
    rows = [(k, text, lang) for k, (lang, text) in enumerate(texts * 17 + texts[:3] * 9)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    os.makedirs(f"{scratch_dir}/tables")
    table.coalesce(1).toPandas().to_parquet(f"{scratch_dir}/tables/documents.parquet")
    for top in (1, 2, 5, 2000):
        cols, plain = expected(f"{scratch_dir}/tables", top)
        assert_same(rows_of(phrases.collocations(table, top)), plain, cols)


def test_scores_are_exact_for_large_counts():
    a, parts = 4_000_000_000_019, 8_100_000_000_003
    assert int(phrases.score(phrases.np.array([a]), phrases.np.array([parts]))[0]) == 2_000_000 * a // parts


def test_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
