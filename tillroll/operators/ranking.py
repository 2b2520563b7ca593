"""Exact ranks over tables of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.storage import stored


def rank_cutoffs(df: DataFrame, measures: list[str], parts: int) -> dict[str, list[float]]:
    """For each measure, the exact values at 1/``parts``, 2/``parts``, ... of all rows in ascending order.

    Equal values are counted first, so a value that many rows share is one
    row.  The values are sorted over all tasks.  The sums of whole ranges, a few
    numbers for each task, then tell where each range begins.  No rows give
    empty lists.
    """
    values = df.select(F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")) for name in measures]))) \
        .groupBy("measure", "value").agg(F.count("*").alias("rows"))
    # Written with their range's number: a second run of the sort may cut ranges elsewhere.
    ranges = stored(values.repartitionByRange("measure", "value").withColumn("range", F.spark_partition_id()), "ranked-values")
    earlier = Window.partitionBy("measure").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("measure", "range").agg(F.sum("rows").alias("rows")) \
        .select("measure", "range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    total = F.sum("rows").over(Window.partitionBy("measure", "range").orderBy("value")) + F.col("before")
    placed = ranges.join(F.broadcast(before), ["measure", "range"]).withColumn("upto", total)  # a row for each task and measure
    n = df.count()
    steps = F.filter(F.array(*[F.lit(k) for k in range(1, parts)]), lambda k: (parts * (F.col("upto") - F.col("rows")) < k * n) & (k * n <= parts * F.col("upto")))
    found = placed.select("measure", "value", F.explode(steps).alias("step")).collect()  # parts - 1 for each measure
    return {name: [row.value for row in sorted(found, key=lambda row: row.step) if row.measure == name] for name in measures}


def rank_score(measure: str, cutoffs: list[float]) -> Column:
    """1 plus the number of cutoffs that a value exceeds: with n parts, 1 + floor(n * share of rows below it)."""
    return sum((F.when(F.col(measure) > cutoff, 1).otherwise(0) for cutoff in cutoffs), F.lit(1))
