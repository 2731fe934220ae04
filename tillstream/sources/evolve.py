"""Reading expense files written before and after the ``unit`` column existed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstream.sources import schemas


def read_expenses_any_version(spark: SparkSession, *paths: str) -> DataFrame:
    """All expense rows under ``paths`` as one eight-column table.

    Reading with the declared schema makes files written before the
    migration read ``unit`` as NULL, while newer files keep their values; no
    schema is inferred or merged from the files.  Reading the result again
    (for example after writing it out) gives the same rows.
    """
    return spark.read.schema(schemas.EXPENSES).parquet(*paths)
