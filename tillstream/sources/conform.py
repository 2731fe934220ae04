"""Typing raw extracts of the stored tables: defaults filled, NOT NULL rows set aside."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions.dates import utc_wall_clock
from tillstream.sources import schemas


@dataclass
class Conformed:
    """Accepted rows per table, rejected rows of all tables, and the per-table report."""

    tables: dict[str, DataFrame]
    rejected: DataFrame
    report: DataFrame


# A time of day followed by its offset from UTC.
WITH_OFFSET = r":\d\d(\.\d+)?\s*(Z|[+-]\d\d(:?\d\d)?)$"


def _as_declared(df: DataFrame, field: T.StructField) -> Column:
    """The column in its declared type; NULL where the value is malformed.  A time with an
    offset becomes the UTC wall clock, since a plain cast would drop the offset."""
    c = F.col(field.name)
    if df.schema[field.name].dataType == field.dataType:
        return c
    typed = c.try_cast(field.dataType)
    if field.dataType == T.TimestampNTZType() and df.schema[field.name].dataType == T.StringType():
        typed = F.when(c.rlike(WITH_OFFSET), utc_wall_clock(c.try_cast("timestamp"))).otherwise(typed)
    return typed


def _typed(df: DataFrame, name: str) -> DataFrame:
    """Every declared column in its type, and in ``_malformed`` the first column whose value
    does not fit it.  Text is kept exactly as it came, and ``_raw`` holds all values as they came."""
    cols = {f.name: _as_declared(df, f) for f in schemas.STORED[name].fields}
    wrong = [F.when(F.col(n).isNotNull() & c.isNull(), F.lit(n)) for n, c in cols.items()]
    return df.select(*[c.alias(n) for n, c in cols.items()], F.coalesce(*wrong).alias("_malformed"),
                     F.struct(*cols).alias("_raw"))


def conform_table(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted rows, rejected rows, one-row report) for one raw table.

    Rows with a malformed value or a NULL in a required column are rejected
    and shown as they came, so that they can be repaired.
    """
    typed = _typed(df, name)
    defaults = schemas.DEFAULTS.get(name, {})
    filled = sum((F.col(f"_raw.{c}").isNull().cast("int") for c in defaults), F.lit(0))
    required = schemas.REQUIRED[name]
    failed = F.coalesce("_malformed", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    flagged = typed.withColumn("_filled", filled).withColumn("failed_column", failed)
    for c, v in defaults.items():
        flagged = flagged.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(typed.schema[c].dataType)))
    cols = [f.name for f in schemas.STORED[name].fields]
    accepted = flagged.where(F.col("failed_column").isNull()).select(*cols)
    rejected = flagged.where(F.col("failed_column").isNotNull()).select(
        F.lit(name).alias("table_name"), "failed_column",
        F.to_json("_raw").alias("row"))
    report = flagged.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("failed_column").isNull()).alias("rows_out"),
        F.count_if(F.col("failed_column").isNotNull()).alias("rows_rejected"),
        F.coalesce(F.sum("_filled"), F.lit(0)).cast("bigint").alias("defaults_filled"),
    ).select(F.lit(name).alias("table_name"), "rows_in", "rows_out", "rows_rejected", "defaults_filled")
    return accepted, rejected, report


def conform_tables(raw: dict[str, DataFrame]) -> Conformed:
    """Conform every raw stored table given by name."""
    tables, rejected, reports = {}, [], []
    for name, df in raw.items():
        a, r, rep = conform_table(df, name)
        tables[name] = a
        rejected.append(r)
        reports.append(rep)
    return Conformed(tables, reduce(DataFrame.unionByName, rejected), reduce(DataFrame.unionByName, reports))


def write_conformed(result: Conformed, out: str) -> DataFrame:
    """Write accepted tables and the rejected rows under the new folder ``out``; return the report."""
    for name, df in result.tables.items():
        df.write.mode("errorifexists").parquet(f"{out}/{name}.parquet")
    result.rejected.write.mode("errorifexists").parquet(f"{out}/_rejected.parquet")
    return result.report
