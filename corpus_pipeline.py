"""Turns raw documents into token ids for training, in stages that each work on what the one before has kept.

``run(spark, folder)`` reads the tables ``documents``, ``labels`` and
``benchmark`` in ``folder``.  Between stages the documents are written to the
shared work folder, so a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm import bpe, decontaminate, language, simhash, toxicity
from tillstream.llm.jobs import vocabulary_path
from tillstream.llm.words import unused
from tillstream.session import new_work_path

SHINGLE_WORDS = 3


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a model of the labelled ones takes for toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.keep_harmless(docs, model)


def drop_unclear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no clear language, as learned from those whose language is known."""
    return language.keep_identified(docs, language.fit(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, SHINGLE_WORDS)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts benchmark passages out of the texts; documents that consist of them alone go."""
    aside = {name: unused(docs, name) for name in docs.columns if name.startswith("found_")}
    found = decontaminate.find_passages(docs.withColumnsRenamed(aside), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    cut = unused(found, "cut")
    clean = decontaminate.remove_passages(found.withColumn(cut, F.size("found_spans") > 0))
    clean = clean.withColumnsRenamed({there: name for name, there in aside.items()})
    clean = clean.where(~F.col(cut) | F.col("text").rlike(r"[^\s\p{Punct}]"))
    return clean.withColumn("n_chars", F.when(F.col(cut), F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with a digest of what they decode to."""
    encoded = bpe.encode_and_decode(docs.select("doc_id", "text"), vocabulary_path())
    return encoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language identification", drop_unclear_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_passages),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
