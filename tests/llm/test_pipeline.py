import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        counts.append(docs.count())
        assert name == corpus_pipeline.STAGES[-1][0] or docs.columns == columns
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] * 0.6
    assert docs.select("doc_id").distinct().count() == counts[-1]


def test_columns_of_any_name_pass_unchanged(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    names = ["_row", "row", "_cut", "cut", "_toxicity", "toxicity", "_language", "language", "_share", "share", "found_spans", "component"]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.select("*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in names]).checkpoint()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
    rows = docs.where("doc_id is not null").select("doc_id", *names).collect()
    assert rows and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)


def test_no_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
