"""Report orderings and top-n cuts.

Full orderings use a range-partitioned sort, so a large report is sorted by
many tasks and written as ordered part files.  A top-n cut uses
``orderBy().limit()``, which Spark plans as a per-task top-n followed by a
merge of ``n`` rows per task: no full sort and no single task holding a
whole report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_by_key(df: DataFrame, key: str) -> DataFrame:
    """Ascending order of the key by UTF-8 bytes (Spark's string order)."""
    return df.orderBy(F.col(key).asc())


def measure_order(key: str, measure: str):
    """Measure descending, ties broken by key ascending."""
    return [F.col(measure).desc(), F.col(key).asc()]


def order_by_measure(df: DataFrame, key: str, measure: str) -> DataFrame:
    """Total descending order of the measure; ties by key ascending.

    Every row and every tie is kept.
    """
    return df.orderBy(*measure_order(key, measure))


def top_n(df: DataFrame, key: str, measure: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of ``order_by_measure`` with a 1-based ``rank``.

    Ties at the cut are settled by the key order.  The window that numbers
    the rows only ever sees the ``n`` rows left after the limit.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    order = measure_order(key, measure)
    head = df.orderBy(*order).limit(n)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int").alias("rank"), key, measure).orderBy("rank")
