"""Table profile: row counts, active counts and latest change per stored table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.sources.tables import Tables

# The column whose latest value is each table's last change.
LAST_CHANGE = {
    "products": "updated_at",
    "deals": "updated_at",
    "customers": "created_at",
    "order_headers": "order_date",
    "expenses": "created_at",
}
WITH_ACTIVE = ("products", "deals")


def table_stats(t: Tables) -> DataFrame:
    """One row per stored table; the seven global aggregates run as one job."""
    parts = []
    for name, df in t.items():
        active = (F.count_if(F.col("is_active") == F.lit(True)) if name in WITH_ACTIVE
                  else F.lit(None).cast("bigint"))
        last = (F.max(LAST_CHANGE[name]) if name in LAST_CHANGE
                else F.lit(None).cast("timestamp_ntz"))
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), active.alias("active_count"),
                            last.alias("last_change"))
                     .select(F.lit(name).alias("table_name"), "row_count",
                             F.col("active_count").cast("bigint"), "last_change"))
    return reduce(DataFrame.unionByName, parts)
