"""Reading the stored tables and the raw inputs with their declared schemas."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.sources import schemas


FOOTERS_AT_ONCE = 32


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under a data folder (one Parquet file or folder per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _columns_in(spark: SparkSession, file: str) -> set[str]:
    """The columns that one Parquet file has, from its footer and the names of its partition folders."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
    source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, spark.sparkContext._jsc.hadoopConfiguration())
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
    try:
        own = {field.getName() for field in reader.getFooter().getFileMetaData().getSchema().getFields()}
    finally:
        reader.close()
    return own | {part.split("=")[0] for part in file.split("/") if "=" in part}


def incomplete_files(spark: SparkSession, df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """The files behind ``df`` that lack some of ``columns``, with what they lack.

    Footers are read side by side, without any data, so a table of many files takes seconds.
    """
    files = df.inputFiles()
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        found = zip(files, pool.map(lambda file: _columns_in(spark, file), files))
        return {file: missing for file, own in found if (missing := [c for c in columns if c not in own])}


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
               check: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    The declared schema is never inferred.  With ``check`` every file's own
    columns are compared with it first.  A missing table fails, and so does a
    declared column that any file lacks, which would otherwise read as NULLs.
    Extra columns in a file are ignored.
    """
    schema = schema or schemas.ALL[name]
    path = table_path(root, name)
    table = spark.read.schema(schema).parquet(path)
    lacking = incomplete_files(spark, table, schema.names) if check else {}
    if lacking:
        file, missing = min(lacking.items())
        raise ValueError(f"table {name}: {len(lacking)} of its files lack declared columns, such as {missing} in {file}")
    return table


@dataclass
class Tables:
    """The seven stored tables of the point-of-sale database."""

    products: DataFrame
    deals: DataFrame
    deal_items: DataFrame
    customers: DataFrame
    order_headers: DataFrame
    order_items: DataFrame
    expenses: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def load_tables(spark: SparkSession, root: str, check: bool = True) -> Tables:
    """Read all seven stored tables under ``root`` with their declared schemas."""
    return Tables(**{name: read_table(spark, root, name, check=check) for name in schemas.STORED})


def load_report(tables: Tables) -> DataFrame:
    """What was read: one row per stored table with its row count and declared column count.

    The seven counts run as one job (a union of seven global aggregates).
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(schemas.STORED[name].fields)).cast("int").alias("column_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
