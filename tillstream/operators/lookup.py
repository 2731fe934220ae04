"""Left lookups that keep NULL keys from piling into one shuffle partition.

Walk-in orders have no customer and most lines have no deal.  In a
shuffled left join every NULL key hashes to the same partition.  Here the
join has a second key: 0 on both sides for rows with a key, and a salt
(a hash of the row, 0 to ``spread - 1``) for rows whose key is NULL.  A NULL
key still matches nothing, but those rows are spread over ``spread`` hash
values.  It is one join: no second branch over the input, and a broadcast
join (when the lookup side is small) is unaffected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(df: DataFrame, key: str, dim: DataFrame, dim_key: str, columns: dict[str, str],
                spread: int = 256, tasks: int | None = None) -> DataFrame:
    """``df`` left-joined to ``dim`` on ``df[key] == dim[dim_key]``, adding ``columns``
    (dim column -> output name).  ``dim_key`` must be unique in ``dim``.

    With ``tasks`` both sides are dealt to that many tasks, and equal rows of
    ``dim`` count once."""
    salt = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))) \
        .otherwise(F.lit(0)).cast("int")
    left = df.withColumn("_ls", salt)
    # pmod(id, 1) is 0 for every id but is not a constant, so the optimizer keeps
    # the salt as a join key (a literal 0 would be folded into a filter).
    picked = dim.select(F.col(dim_key).alias("_lk"), F.pmod(F.col(dim_key), F.lit(1)).cast("int").alias("_rs"),
                        *[F.col(c).alias(o) for c, o in columns.items()])
    if tasks:
        left, picked = left.repartition(tasks, key, "_ls"), picked.repartition(tasks, "_lk", "_rs").distinct()
    cond = (F.col(key) == F.col("_lk")) & (F.col("_ls") == F.col("_rs"))
    return left.join(picked, cond, "left").drop("_lk", "_rs", "_ls")
