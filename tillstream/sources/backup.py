"""Backups of the stored tables: export with a manifest, verify, restore.

A backup is a new folder holding one Parquet folder per table plus
``_manifest.parquet``.  Order headers and lines are split by month so that a
month can be read alone (lines carry their order's month).  The manifest
holds each table's row count and an order-independent checksum: the sum of
a 64-bit hash of every row, so equal tables give equal checksums and any
changed, added or removed row changes it.  The manifest is written last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tillstream.functions.dates import month_of, ts_lit
from tillstream.sources import schemas
from tillstream.sources.tables import Tables

MANIFEST = "_manifest.parquet"


def content_digest(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: row_count and checksum (hash sum as text) of ``df`` over ``columns``."""
    # The hash skips NULLs, so their places are hashed too: (5, NULL) must differ from (NULL, 5).
    h = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.coalesce(F.sum(h), F.lit(0)).cast("decimal(38,0)").cast("string").alias("checksum"))


def _table_dir(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _by_month(df: DataFrame) -> DataFrame:
    """Gathers each month's rows, a large month in several tasks, so that few files are written."""
    return df.hint("rebalance", F.col("month"))


def export_tables(t: Tables, folder: str, exported_at) -> DataFrame:
    """Write all seven tables to the new ``folder`` and return the manifest, written last.

    Each table is written once; counts and checksums are then computed from
    the written copy, so the manifest describes what is on disk.
    """
    months = t.order_headers.select(F.col("id").alias("order_id"), month_of("order_date").alias("month"))
    for name, df in t.items():
        out = _table_dir(folder, name)
        if name == "order_headers":
            _by_month(df.withColumn("month", month_of("order_date"))).write.partitionBy("month") \
                .mode("errorifexists").parquet(out)
        elif name == "order_items":
            # A left join keeps lines whose order is missing; they land in month NULL.
            # The headers side is one row per order id, aggregated so duplicates cannot multiply lines.
            one = months.groupBy("order_id").agg(F.min("month").alias("month"))
            _by_month(df.join(one, "order_id", "left").select(*df.columns, "month")).write.partitionBy("month") \
                .mode("errorifexists").parquet(out)
        else:
            df.write.mode("errorifexists").parquet(out)
    spark = t.products.sparkSession
    manifest = _digests(spark, folder, list(schemas.STORED)).select(
        "table_name", "row_count", "checksum", ts_lit(exported_at).alias("exported_at"))
    # Materialise the small manifest before writing so it is not recomputed.
    rows = manifest.collect()
    written = spark.createDataFrame(rows, manifest.schema)
    written.coalesce(1).write.mode("errorifexists").parquet(_table_dir(folder, "_manifest"))
    return written


def _read_copy(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    schema = schemas.STORED[name]
    try:
        df = spark.read.schema(schema).parquet(_table_dir(folder, name))
    except AnalysisException:
        return None
    # A copy split by month also yields the month partition column; keep the declared ones.
    return df.select(*[f.name for f in schema.fields])


def _other_tables(spark: SparkSession, folder: str) -> DataFrame | None:
    """(table_name, row_count, checksum) of tables in the folder that no schema declares."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    names = files.select(F.regexp_extract("path", r"/([^/]+)\.parquet/[^/]+$", 1).alias("name")).distinct()
    unknown = names.where((F.col("name") != "") & ~F.col("name").isin(*schemas.STORED)).collect()
    parts = [spark.read.parquet(_table_dir(folder, r["name"])).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(r["name"]).alias("table_name"), "row_count", F.lit(None).cast("string").alias("checksum"))
             for r in unknown]
    return reduce(DataFrame.unionByName, parts) if parts else None


def _digests(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    parts = []
    for name in names:
        df = _read_copy(spark, folder, name)
        if df is None:
            continue
        cols = [f.name for f in schemas.STORED[name].fields]
        parts.append(content_digest(df, cols).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def verify_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Check a backup against its manifest.

    One row per table named in the manifest or present in the folder:
    expected_rows (manifest), found_rows (read back), ok.  A missing manifest
    raises FileNotFoundError.
    """
    try:
        manifest = spark.read.parquet(_table_dir(folder, "_manifest"))
    except AnalysisException as exc:
        raise FileNotFoundError(f"backup {folder} has no manifest") from exc
    present = [n for n in schemas.STORED if _read_copy(spark, folder, n) is not None]
    parts = [_digests(spark, folder, present) if present else None, _other_tables(spark, folder)]
    parts = [p for p in parts if p is not None]
    found = reduce(DataFrame.unionByName, parts) if parts else None
    m = manifest.select("table_name", F.col("row_count").alias("expected_rows"),
                        F.col("checksum").alias("expected_checksum"))
    if found is None:
        joined = m.withColumn("found_rows", F.lit(None).cast("bigint")).withColumn(
            "checksum", F.lit(None).cast("string"))
    else:
        joined = m.join(found.withColumnRenamed("row_count", "found_rows"), "table_name", "full")
    ok = (F.col("found_rows").isNotNull() & F.col("expected_rows").isNotNull()
          & (F.col("found_rows") == F.col("expected_rows"))
          & (F.col("checksum") == F.col("expected_checksum")))
    return joined.select("table_name", F.col("expected_rows").cast("bigint"),
                         F.col("found_rows").cast("bigint"), F.coalesce(ok, F.lit(False)).alias("ok"))


def restore_backup(spark: SparkSession, folder: str) -> tuple[DataFrame, Tables | None]:
    """Verify a backup; return the check and, only when every table is ok, the tables read from it."""
    check = verify_backup(spark, folder)
    rows = check.collect()
    if not rows or not all(r["ok"] for r in rows) or {r["table_name"] for r in rows} != set(schemas.STORED):
        return check, None
    tables = Tables(**{n: _read_copy(spark, folder, n) for n in schemas.STORED})
    return check, tables


def import_tables(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Restore a backup into the new folder ``out`` if every table is sound, else write nothing; return the check."""
    check, tables = restore_backup(spark, folder)
    if tables is not None:
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(_table_dir(out, name))
    return check


def restore_effects(copy: Tables, current: Tables) -> DataFrame:
    """What replacing the ``current`` tables by a backup's ``copy`` would do, one row per table and id that it touches.

    ``effect`` is ``lost`` for rows that only the current table has,
    ``returned`` for rows that only the copy has, and ``reverted`` where both
    differ; then ``changed_columns`` names the differing columns.
    """
    parts = []
    for name, now in current.items():
        columns = sorted(f.name for f in schemas.STORED[name].fields if f.name != "id")
        old = getattr(copy, name).select("id", F.struct(*columns).alias("old"))
        both = old.join(now.select("id", F.struct(*columns).alias("new")), "id", "full")
        changed = F.concat_ws(",", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns])
        effect = F.when(F.col("old").isNull(), "lost").when(F.col("new").isNull(), "returned").when(changed != "", "reverted")
        parts.append(both.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), effect.alias("effect"),
                                 F.when(effect == "reverted", changed).alias("changed_columns")).where("effect IS NOT NULL"))
    return reduce(DataFrame.unionByName, parts)
