"""Hourly order counts and sales kept up to date from a stream of order headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.money import money_sum
from tillstream.sources import schemas
from tillstream.streaming.sink import merge_batches, read_batches, write_batch

SINK_SCHEMA = "hour_start timestamp_ntz, order_count bigint, sales decimal(18,2), batch_id int"


def _added_up(hours: DataFrame) -> DataFrame:
    return hours.groupBy("hour_start").agg(F.sum("order_count").alias("order_count"), money_sum("sales").alias("sales"),
                                           F.max("batch_id").alias("batch_id"))


def hourly_sales_stream(orders: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None):
    """Start counting ``orders`` (a streaming DataFrame of order headers) by hour.

    Each micro-batch writes the counts and sales of its own orders, and
    :func:`current_hourly_sales` adds them up.  Nothing is kept in state, so
    an order counts however late it is entered, and a batch that runs again
    replaces only its own figures.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        merge_batches(batch.sparkSession, sink, batch_id, SINK_SCHEMA, _added_up)
        hours = (batch.where(F.col("order_date").isNotNull()).groupBy(F.window("order_date", "1 hour").alias("w"))
                 .agg(F.count(F.lit(1)).alias("order_count"), money_sum("total_amount").alias("sales")))
        write_batch(hours.select(F.col("w.start").alias("hour_start"), "order_count", "sales"), sink, batch_id)

    return (orders.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_hourly_sales(spark: SparkSession, sink: str) -> DataFrame:
    """The count and sales of every hour, over all batches written to the sink."""
    return _added_up(read_batches(spark, sink, SINK_SCHEMA)).drop("batch_id").orderBy("hour_start")


def read_order_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Order headers arriving as Parquet files in ``source``, with the declared schema."""
    return (spark.readStream.schema(schemas.ORDER_HEADERS)
            .option("maxFilesPerTrigger", files_per_batch).parquet(source))
