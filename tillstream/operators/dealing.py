"""How many tasks rows are dealt to, so that a task's memory stays the same however large a table grows."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_A_TASK = 500_000


def tasks_for(df: DataFrame) -> int:
    """The number of partitions that gives a task at most about ``ROWS_A_TASK`` rows of ``df`` and every core one.

    Spark merges the partitions of its own shuffles until each core has one, so
    there a task's share grows with the table.  It leaves a number given to
    ``repartition`` as it is.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_A_TASK))
