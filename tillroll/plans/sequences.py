"""Products that many customers buy one after another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import to_time
from tillroll.operators.cleaning import drop_blank_keys, exclude_returns, narrow, parse_measures
from tillroll.sources.storage import stored


def purchases(tx: DataFrame) -> DataFrame:
    """What known customers bought and when, each once: ``customer_id``, ``description``, ``time``."""
    sold = exclude_returns(parse_measures(narrow(tx, "customer_id", "description", "quantity", "invoice_date")))
    named = drop_blank_keys(drop_blank_keys(sold, "customer_id"), "description")
    return named.select("customer_id", "description", to_time("invoice_date").alias("time")).where("time IS NOT NULL").distinct()


def next_purchases(bought: DataFrame) -> DataFrame:
    """When a customer next buys each product after each of their purchases: ``customer_id``, ``end``, ``description``, ``next``."""
    times = bought.select("customer_id", "time").distinct()
    of_product = bought.select("customer_id", "description").distinct().join(times, "customer_id") \
        .join(bought.withColumn("bought", F.col("time")), ["customer_id", "description", "time"], "left")
    later = Window.partitionBy("customer_id", "description").orderBy(F.desc("time")).rowsBetween(Window.unboundedPreceding, -1)
    return of_product.select("customer_id", F.col("time").alias("end"), "description",
                             F.last("bought", ignorenulls=True).over(later).alias("next")).where("next IS NOT NULL")


def candidates(often: DataFrame, length: int) -> DataFrame:
    """Products that may follow each frequent sequence: without its first product, the longer one must be frequent too."""
    shared = lambda first: F.slice("products", first, length - 1).alias("shared")
    return often.select("products", shared(2)).join(often.select(shared(1), F.element_at("products", -1).alias("description")), "shared") \
        .select("products", "description")


def purchase_sequences(tx: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Sequences of two or more products that at least ``min_share`` of all customers buy in that order.

    Each product must come at a later time than the one before; others may
    lie between.  Sequences grow by one product at a time, and only frequent
    ones grow on.  For each sequence and customer, the earliest time at which
    it can be complete is all that is needed to go on.
    """
    bought = stored(purchases(tx), "purchases")
    least = min_share * bought.select("customer_id").distinct().count()

    def frequent(ends: DataFrame) -> tuple[DataFrame, DataFrame]:
        ends = stored(ends, "sequence-ends")
        often = stored(ends.groupBy("products").agg(F.count("*").alias("customers")).where(F.col("customers") >= least), "sequences")
        return ends.join(often.select("products"), "products", "left_semi"), often

    ends, often = frequent(bought.groupBy(F.array("description").alias("products"), "customer_id").agg(F.min("time").alias("end")))
    # A product that too few customers buy is in no frequent sequence.
    following = stored(next_purchases(bought.join(often.select(F.col("products")[0].alias("description")), "description", "left_semi")), "next-purchases")
    found = [often.limit(0)]
    while not often.isEmpty():
        longer = ends.join(candidates(often, len(found)), "products").join(following, ["customer_id", "end", "description"])
        ends, often = frequent(longer.select(F.array_append("products", F.col("description")).alias("products"), "customer_id", F.col("next").alias("end")))
        found.append(often)
    return reduce(DataFrame.unionAll, found)
