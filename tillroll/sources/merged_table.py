"""A transactions table that later exports correct in place.

Exports send some invoice items again.  The newest delivery of an invoice
number and stock code then replaces what earlier ones said about the two.
The table is partitioned by blocks of neighbouring invoice numbers, so a
delivery touches few partitions, and all others keep their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import FIELDS
from tillroll.sources.storage import path_exists, stored
from tillroll.sources.transactions import read_transactions

INVOICE_DIGITS = 3  # invoice numbers that differ in their last digits only share a partition
COLUMNS = ", ".join(["line_id long", *[f"{name} string" for name in FIELDS], "arrived_at timestamp", "block string"])


def _block(digits: int) -> Column:
    """Partition of a record; records that can't be replaced lie in partitions by day of arrival."""
    invoice = F.col("invoice_no")
    number = F.substring(invoice, F.lit(1), F.greatest(F.length(invoice) - digits, F.lit(0)))
    return F.when((invoice == "") | (F.col("stock_code") == ""), F.concat(F.lit("day "), F.date_format("arrived_at", "yyyy-MM-dd"))) \
        .otherwise(F.concat(F.lit("invoices "), number))


def read_merged_table(spark, path: str) -> DataFrame:
    """The table as it is now: ``line_id`` and the fields of each record."""
    return spark.read.schema(COLUMNS).parquet(path).select("line_id", *FIELDS)


def merge_deliveries(lines: DataFrame, path: str, invoice_digits: int = INVOICE_DIGITS) -> list[str]:
    """Merge export lines (``line_id``, ``line``, ``arrived_at``) into the table at ``path``; return the partitions written.

    All lines with one ``arrived_at`` are a delivery.  A record goes when a later
    delivery has one with its invoice number and stock code.  Records of one
    delivery all stay, and those without an invoice number or stock code are
    never replaced.  Deliveries may be merged one by one, several at once, in
    any order and again: the table ends up the same.

    Only partitions that gain or lose records are written.  Spark completes
    their new contents beside the old ones before it puts them in place, and a
    merge that was stopped can be run again.  One merge may run at a time.
    Keep ``invoice_digits`` as it was when the table was first written.
    """
    spark = lines.sparkSession
    # A line's id carries its arrival along while the line is parsed.
    arriving = lines.select(F.struct("line_id", "arrived_at").alias("line_id"), "line")
    new = read_transactions(arriving).select("line_id.line_id", *FIELDS, "line_id.arrived_at").withColumn("block", _block(invoice_digits))
    # One shuffle and one sort serve all steps: each window's keys begin those of the one before it.
    item = ["block", "invoice_no", "stock_code"]
    stays = F.col("block").startswith("day ") | (F.col("arrived_at") == F.max("arrived_at").over(Window.partitionBy(*item)))
    if path_exists(spark, path):
        new = stored(new, "arrived-records")
        known = spark.read.schema(COLUMNS).parquet(path).join(F.broadcast(new.select("block").distinct()), "block", "left_semi")
        both = known.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
        merged_before = F.col("is_new") & F.col("line_id").isNotNull() & ~F.min("is_new").over(Window.partitionBy(*item, "line_id"))
        # Whatever an earlier record loses to is a new record that stays.
        changed = F.max("is_new").over(Window.partitionBy("block"))
        kept = both.repartition("block")
        for test in (~merged_before, stays, changed):
            kept = kept.withColumn("kept", test).where("kept")
        kept = kept.drop("is_new", "kept")
    else:
        kept = new.repartition("block").withColumn("kept", stays).where("kept").drop("kept")
    written = Observation()
    kept.observe(written, F.collect_set("block").alias("blocks")) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block").parquet(path)
    return sorted(written.get.get("blocks", []))
