"""Daily sales forecast for the weeks after the history: trend, weekday and season.

Daily header sales (days without orders count as zero) are regressed on a
linear trend, day-of-week indicators and month-of-year indicators with
Spark MLlib's linear regression, then the fitted model is applied to the
days after the history.  The training set has one row per calendar day, so
its size is bounded by the length of the history, not by the number of
orders; the per-day sums are the only pass over the orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import as_date, date_lit

WEEKDAYS = range(2, 8)   # dayofweek 2..7 (Monday..Saturday); Sunday is the base level
MONTHS = range(2, 13)    # month 2..12; January is the base level


def _features(df: DataFrame, origin: dt.date) -> DataFrame:
    t = F.datediff("day", date_lit(origin)).cast("double") / F.lit(365.25)
    cols = [t.alias("trend")]
    cols += [(F.dayofweek("day") == w).cast("double").alias(f"wd{w}") for w in WEEKDAYS]
    cols += [(F.month("day") == m).cast("double").alias(f"m{m}") for m in MONTHS]
    return df.select("*", *cols)


def _assembler() -> VectorAssembler:
    names = ["trend"] + [f"wd{w}" for w in WEEKDAYS] + [f"m{m}" for m in MONTHS]
    return VectorAssembler(inputCols=names, outputCol="features")


def daily_sales(orders: DataFrame, first=None, last=None) -> DataFrame:
    """Header sales per calendar day from the first to the last order day (or the given
    bounds), zero on days without orders."""
    o = orders.where(F.col("order_date").isNotNull())
    per_day = o.groupBy(F.to_date("order_date").alias("day")).agg(
        F.sum("total_amount").cast("double").alias("sales"))
    lo, hi = per_day.agg(F.min("day"), F.max("day")).first()
    lo = as_date(first) if first is not None else lo
    hi = as_date(last) if last is not None else hi
    spark = orders.sparkSession
    if lo is None or hi is None or lo > hi:
        return spark.createDataFrame([], "day date, sales double")
    calendar = spark.range(1).select(F.explode(F.sequence(date_lit(lo), date_lit(hi))).alias("day"))
    return calendar.join(per_day, "day", "left").select("day", F.coalesce("sales", F.lit(0.0)).alias("sales"))


def daily_sales_forecast(orders: DataFrame, horizon_days: int = 28, history_end=None) -> DataFrame:
    """Forecast sales for each of the ``horizon_days`` days after the history.

    ``history_end`` cuts the history (to measure accuracy on held-out days).
    Returns day, forecast_sales, lower and upper (a 95% band from the residual
    spread), amounts rounded to 2 decimals and never below zero.
    """
    if history_end is not None:
        cut = dt.datetime.combine(as_date(history_end) + dt.timedelta(days=1), dt.time())
        orders = orders.where(F.col("order_date") < F.lit(cut.isoformat(sep=" ")).cast("timestamp_ntz"))
    hist = daily_sales(orders)
    bounds = hist.agg(F.min("day"), F.max("day")).first()
    spark = orders.sparkSession
    schema = "day date, forecast_sales decimal(18,2), lower decimal(18,2), upper decimal(18,2)"
    if bounds[0] is None:
        return spark.createDataFrame([], schema)
    origin, end = bounds
    train = _assembler().transform(_features(hist, origin))
    model = LinearRegression(featuresCol="features", labelCol="sales", regParam=0.0, solver="normal").fit(train)
    sigma = model.summary.rootMeanSquaredError
    future = spark.range(1).select(F.explode(F.sequence(
        date_lit(end + dt.timedelta(days=1)), date_lit(end + dt.timedelta(days=horizon_days)))).alias("day"))
    pred = model.transform(_assembler().transform(_features(future, origin)))
    f = F.greatest(F.col("prediction"), F.lit(0.0))
    return pred.select(
        "day", F.round(f, 2).cast("decimal(18,2)").alias("forecast_sales"),
        F.round(F.greatest(f - F.lit(1.96 * sigma), F.lit(0.0)), 2).cast("decimal(18,2)").alias("lower"),
        F.round(f + F.lit(1.96 * sigma), 2).cast("decimal(18,2)").alias("upper")).orderBy("day")
