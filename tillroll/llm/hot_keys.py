"""Joins that stay balanced when a few keys hold much of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 1000  # a key with more than this part (one in 1000) of all rows is hot
TASK_ROWS = 50_000  # fewer rows are not worth a task of their own


def tasks_for(rows: int) -> int:
    """How many tasks a table of small rows needs, however many partitions shuffles have."""
    return rows // TASK_ROWS + 1


def join_by_frequency(rows: DataFrame, table: DataFrame, key: str, count: str, total: int, how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``table``, which has one row for each ``key`` and says in ``count`` how many rows hold it.

    At most 1000 keys can each hold more than a thousandth of the ``total``
    rows.  Those are broadcast, so their rows stay where they are; rows of all
    other keys are shuffled.  The result has no column ``count``.  ``rows`` is read
    twice: give a written table.
    """
    tasks = tasks_for(total)
    hot = F.broadcast(table.where(F.col(count) * HOT_SHARE > total).drop(count).coalesce(tasks))
    rest = table.where(F.col(count) * HOT_SHARE <= total).drop(count)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(rest, key, how)).coalesce(tasks)
