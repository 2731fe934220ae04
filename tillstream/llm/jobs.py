"""Runnable jobs over a folder with one Parquet table for each of documents, labels, benchmark and pages.

Each function takes ``(spark, root)`` and returns the full result for the whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm import bpe, decontaminate, language, language_model, passages, phrases, quality, sharding, simhash, toxicity, warc


def vocabulary_path() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _read(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [spark.read.parquet(f"{root}/{name}.parquet") for name in names]


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontaminate.contamination(*_read(spark, root, "documents", "benchmark"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The probability of every document under an n-gram model of nine tenths of them."""
    return language_model.scoring_report(*_read(spark, root, "documents"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return simhash.near_duplicate_report(*_read(spark, root, "documents"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are good enough to keep, and why."""
    return quality.quality_report(*_read(spark, root, "documents", "labels"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page and reads all records back."""
    return warc.archive_report(*_read(spark, root, "pages"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document."""
    return toxicity.toxicity_report(*_read(spark, root, "documents", "labels"))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return bpe.encoding_report(*_read(spark, root, "documents"), vocabulary_path())


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return language.language_report(*_read(spark, root, "documents"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document."""
    return sharding.sharding_report(*_read(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur more than once."""
    return passages.repeat_report(*_read(spark, root, "documents"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The closest phrases of every language."""
    return phrases.collocations(*_read(spark, root, "documents"))
