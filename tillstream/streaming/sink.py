"""Batch-keyed sinks shared by the streaming jobs.

Every micro-batch has its own folder, so a batch that runs again replaces only
its own rows.  To keep reading cheap, ten neighbouring batches are merged into
one folder, ten of those into another, and so on.  Merging happens before the
next batch is written, when none of the merged ones can run again.  A reader
takes the largest merged folders that are complete: about 30 of them after
10,000 batches.  The folders of single batches stay; those below the last
multiple of ten can be removed by whoever looks after the storage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

MERGED_AT_ONCE = 10
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start inside keep their state in RocksDB, so it may outgrow the executors' memory."""
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(_PROVIDER, before)


def write_batch(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``sink/batch_id=<n>``, replacing only that folder."""
    df.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={int(batch_id)}")


def read_sink(spark: SparkSession, sink: str, schema: str | None = None) -> DataFrame | None:
    """All batches written so far (with their ``batch_id``), or None before the first batch."""
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(sink)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _names(spark: SparkSession, folder: str) -> set[str]:
    """What lies in a folder of any storage that Spark reads; nothing if there is none."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {f.getPath().getName() for f in files.listStatus(path)} if files.exists(path) else set()


def _merged(sink: str, first: int, end: int) -> str:
    return f"{sink.rstrip('/')}-merged/{first}-{end}"


def read_batches(spark: SparkSession, sink: str, schema: str, first: int = 0, end: int | None = None) -> DataFrame:
    """The rows of the batches from ``first`` to before ``end`` (by default all), from as few folders as possible.

    ``schema`` has the column ``batch_id``; in merged rows it is what the merge made of it.
    """
    written = {int(name.split("=")[1]) for name in _names(spark, sink) if name.startswith("batch_id=")}
    end = max(written, default=-1) + 1 if end is None else end
    single, merged = [], []
    while first < end:
        size = 1
        while (first % (size * MERGED_AT_ONCE) == 0 and first + size * MERGED_AT_ONCE <= end
               and "_SUCCESS" in _names(spark, _merged(sink, first, first + size * MERGED_AT_ONCE))):
            size *= MERGED_AT_ONCE
        if size > 1:
            merged.append(_merged(sink, first, first + size))
        elif first in written:
            single.append(f"{sink.rstrip('/')}/batch_id={first}")
        first += size
    out = spark.createDataFrame([], schema)
    if single:
        out = out.unionByName(spark.read.schema(schema).option("basePath", sink).parquet(*single))
    if merged:
        out = out.unionByName(spark.read.schema(schema).parquet(*merged))
    return out


def merge_batches(spark: SparkSession, sink: str, batch_id: int, schema: str, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Merge the batches before ``batch_id`` where ten are complete; call it before writing that batch.

    ``merge`` turns the rows of several batches into fewer with the same columns.
    """
    size = MERGED_AT_ONCE
    while batch_id and batch_id % size == 0:
        rows = merge(read_batches(spark, sink, schema, batch_id - size, batch_id))
        rows.write.mode("overwrite").parquet(_merged(sink, batch_id - size, batch_id))
        size *= MERGED_AT_ONCE
