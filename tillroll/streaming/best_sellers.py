"""The products that make up a notable share of all units sold, in fixed memory.

A running total of each product needs state for every description that ever
arrives.  This job keeps a summary of a few hundred products instead.  Each
batch is summed exactly and added to the summary; then the largest total that
no longer fits is taken off all that stay.  With ``size`` products kept, all
that was ever taken off one product is at most 1 / (size + 1) of all units,
whatever the order of lines (Misra and Gries, "Finding repeated elements",
1982).
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.plans.reports import product_units
from tillroll.streaming.running_reports import _complete_batches, _records, _refuse_used_folder, _trigger, _Written

SUMMARY = "description string, units long"  # the row without a description holds the units of all products


def add_to_summary(summary: DataFrame | None, products: DataFrame, size: int) -> DataFrame:
    """Fold the exact totals of new lines into a summary of at most ``size`` products."""
    spark = products.sparkSession
    products = products.toDF("description", "units").persist()  # read for each product and for all together
    try:
        everything = products.agg(F.lit(None).cast("string").alias("description"), F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
        rows = products.unionByName(everything)
        if summary is not None:
            rows = rows.unionByName(summary).groupBy("description").agg(F.sum("units").alias("units"))
        # The units of all products are never fewer than those of one, so they come first.
        total, *largest = rows.orderBy(F.col("description").isNull().desc(), F.desc("units")).limit(size + 2).collect()
    finally:
        products.unpersist()
    surplus = largest[size].units if len(largest) > size else 0
    kept = [(row.description, row.units - surplus) for row in largest[:size] if row.units > surplus]
    return spark.createDataFrame([(None, total.units), *kept], SUMMARY)


def start_best_sellers_stream(
    lines: DataFrame,
    checkpoint_dir: str,
    publish_dir: str,
    *,
    share: float = 0.01,
    available_now: bool = False,
    interval: str | None = None,
    keep_batches: int | None = None,
) -> StreamingQuery:
    """Keep the products with at least ``share`` of all units current as export lines arrive.

    Records are those of the report of most sold products, before its labels
    are cleaned.  Each batch writes its summary to a folder of its own, which
    is also the state that the next batch starts from.  A batch that runs
    again after a stop starts from the summary before it, so no line counts
    twice.  With ``keep_batches`` (at least 2), a run deletes its own older
    summaries.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    if keep_batches is not None and keep_batches < 2:
        raise ValueError("keep_batches must be at least 2: a repeated batch needs the summary before it")
    _refuse_used_folder(lines.sparkSession, checkpoint_dir, publish_dir)
    size, written = math.ceil(4 / share), _Written(keep_batches)

    def fold(records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        before = [path for batch, path in _complete_batches(spark, publish_dir) if batch < batch_id]
        summary = spark.read.schema(SUMMARY).parquet(before[-1]) if before else None
        target = f"{publish_dir}/{batch_id:012d}-{uuid.uuid4().hex}"
        add_to_summary(summary, product_units(records), size).coalesce(1).write.parquet(target)
        written.add(spark, target)

    writer = _records(lines).writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(fold)
    return _trigger(writer, available_now, interval).start()


def latest_best_sellers(spark: SparkSession, publish_dir: str, share: float = 0.01) -> DataFrame:
    """``description`` and ``quantity_estimate`` of the best sellers after the newest batch.

    ``share`` is that of the stream, or a larger one.  Every product with at
    least that share of all units is there, none with less than half of it,
    and estimates are at most a quarter of it too low.  No rows come before
    any unit is sold.
    """
    done = _complete_batches(spark, publish_dir)
    if not done:
        return spark.createDataFrame([], "description string, quantity_estimate long")
    summary = spark.read.schema(SUMMARY).parquet(done[-1][1])
    total = summary.where("description IS NULL").first().units
    return summary.where(F.col("description").isNotNull() & (F.col("units") >= 0.75 * share * total)) \
        .select("description", F.col("units").alias("quantity_estimate"))
