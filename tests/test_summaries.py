"""Summaries on inputs the tests build."""

from pyspark.sql import functions as F

import tillroll as t


def test_customer_estimate_on_many_ids(spark):
    n = 300_000
    ids = spark.range(n).select(
        # Made-up ids; each appears twice, once with a trailing ".0" as some feeds write it.
        F.explode(F.array(F.concat(F.lit("C"), F.col("id").cast("string")),
                          F.concat(F.lit("C"), F.col("id").cast("string"), F.lit(".0")))).alias("customer_id")
    )
    tx = ids.unionByName(spark.createDataFrame([("",), ("a\tb",)], "customer_id string"))
    estimate = t.approx_customer_count(tx).first().customers_estimate
    assert abs(estimate - 2 * n) <= 0.05 * 2 * n


def test_customer_estimate_small_counts_are_exact(spark):
    rows = [("17850",), ("17850",), ("17850.0",), ("",), ("12583",), ("x\ty",)]
    tx = spark.createDataFrame(rows, "customer_id string")
    assert t.approx_customer_count(tx).first().customers_estimate == 3.0


def test_customer_sketches_merge(spark):
    from tillroll.plans.summaries import customer_sketch

    # Made-up ids split into two overlapping halves, as two days of lines would be.
    first = spark.range(0, 60_000).select(F.concat(F.lit("C"), F.col("id").cast("string")).alias("customer_id"))
    second = spark.range(40_000, 100_000).select(F.concat(F.lit("C"), F.col("id").cast("string")).alias("customer_id"))
    merged = customer_sketch(first).unionByName(customer_sketch(second)).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n")).first().n
    whole = t.approx_customer_count(first.unionByName(second)).first().customers_estimate
    assert merged == whole
    assert abs(merged - 100_000) <= 0.05 * 100_000
