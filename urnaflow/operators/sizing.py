"""Sizes checked before a join broadcasts a side or a shuffle deals rows to tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold. One row per log file or section, a few tens
# of bytes each: 2 million rows stay well under the executors' broadcast budget.
MAX_BROADCAST_ROWS = 2_000_000

# Log lines dealt to one task. Lines compress about thirtyfold in a shuffle, so
# partitions of equal bytes on disk can take gigabytes of memory each.
LINES_PER_TASK = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows.

    Counting runs ``df`` once, so pass only small derived tables (one row per
    file or section). Beyond the bound the join stays a shuffle join, where
    adaptive execution splits skewed keys.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def tasks_for(lines: DataFrame, lines_per_task: int = LINES_PER_TASK) -> int:
    """Tasks to deal ``lines`` to, so that a task's share doesn't grow with their number.

    Counting the rows of a Parquet table reads its footers only.
    """
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // lines_per_task))


def deal(rows: DataFrame, tasks: int | None, *by: str | Column) -> DataFrame:
    """``rows`` hashed on ``by`` into ``tasks`` parts, ahead of a step that groups on these columns.

    Without ``tasks``, Spark sizes the parts of that step itself, by their compressed bytes.
    """
    return rows.repartition(tasks, *by) if tasks else rows
