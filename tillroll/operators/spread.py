"""Rows dealt out to tasks by a key, to more tasks the more rows there are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task gets, apart from those of a single large key.
TASK_ROWS = 250_000
# Rows of a narrow table that every task can hold.
LOOKUP_ROWS = 2_000_000


def spread(rows: DataFrame, *keys: str, size: int | None = None, task_rows: int = TASK_ROWS) -> DataFrame:
    """The same rows, all of one key in one task.

    Spark groups and sorts with the session's number of shuffle partitions, however large
    the table is.  Here the number of tasks follows the number of rows, so that a task's
    memory stays the same.  Later groupings and windows over these keys, or over these
    and more, need no further shuffle.  ``size`` is the number of rows, if it is known.
    """
    tasks = -(-(rows.count() if size is None else size) // task_rows)
    if tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(*keys)  # adaptive execution may join small ones
    return rows.repartition(tasks, *keys)


def lookup(rows: DataFrame) -> DataFrame:
    """A narrow table to join a large one with.  Unless it is large itself, every task gets
    it whole, and the large table is not shuffled."""
    return F.broadcast(rows) if rows.count() <= LOOKUP_ROWS else rows
