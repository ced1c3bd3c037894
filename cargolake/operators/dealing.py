"""Rows dealt over as many tasks as they need.

A session's number of shuffle partitions doesn't follow the input, so on large feeds each
task would get more rows than it can sort in memory, and would write them to disk several
times.  These steps count the rows and ask for more tasks when there are too many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

# Most rows that a task should sort: about 200 MB of order rows.
ROWS_PER_TASK = 500_000


def tasks_for(df: DataFrame, rows: int | None = None) -> int:
    """How many tasks the rows of ``df`` are dealt over; they are counted unless ``rows`` bounds them."""
    needed = -(-(df.count() if rows is None else rows) // ROWS_PER_TASK)
    return max(needed, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dealt_by_key(df: DataFrame, keys: Sequence[str], rows: int | None = None) -> DataFrame:
    """``df`` with the rows of each key in one task; meant for keys that few rows share."""
    tasks = tasks_for(df, rows)
    if tasks == int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(*keys)  # Spark may join small tasks.
    return df.repartition(tasks, *keys)
