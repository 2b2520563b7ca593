"""Run summaries and figures derived from the reports.

These answer questions a reader of the reports asks next: how many lines
each report lost to validation, how many sales were anonymous, how many
distinct customers there are, and who leads each ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.aggregates import INPUT, REPORTS, report_totals, survives_output
from tillroll.operators.cleaning import label_is_printable
from tillroll.operators.ordering import top_n
from tillroll.operators.cleaning import clean_report_labels
from tillroll.plans.reports import country_revenue, customer_lines, most_active_customers, most_sold_products
from tillroll.sources.transactions import sort_out_lines


def run_summary(lines: DataFrame) -> DataFrame:
    """Per report: lines read, lines that never reach its grouping, rows out.

    ``input_records`` counts every line, headers and blank lines included.
    ``filtered_rows`` is that count minus the records that pass the report's
    validation; a record whose group is later dropped by label clean-up still
    reached the grouping.  ``output_records`` is the number of report rows.

    The three reports and the count of lines come from one tagged aggregation,
    so the lines are read once.
    """
    totals = report_totals(sort_out_lines(lines), count_input=True)
    per_report = totals.groupBy("report").agg(
        F.sum("records").alias("reached"),
        F.count_if(survives_output()).alias("output_records"),
    )
    one = per_report.agg(
        F.coalesce(F.sum(F.when(F.col("report") == INPUT, F.col("reached"))), F.lit(0)).alias("input_records"),
        *[
            F.coalesce(F.sum(F.when(F.col("report") == r, F.col(c))), F.lit(0)).alias(f"{i}_{c}")
            for i, r in enumerate(REPORTS)
            for c in ("reached", "output_records")
        ],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(r).alias("report"),
                F.col("input_records").alias("input_records"),
                (F.col("input_records") - F.col(f"{i}_reached")).alias("filtered_rows"),
                F.col(f"{i}_output_records").alias("output_records"),
            )
            for i, r in enumerate(REPORTS)
        ]
    )
    return one.select(F.inline(rows)).select(
        "report",
        F.col("input_records").cast("long"),
        F.col("filtered_rows").cast("long"),
        F.col("output_records").cast("long"),
    )


def anonymous_share(tx: DataFrame) -> DataFrame:
    """Records without a customer id, all records and their ratio (one row).

    The ratio is NULL when there are no records.  Numbers are not checked.
    """
    return tx.agg(
        F.count_if(F.col("customer_id") == "").alias("anonymous_rows"),
        F.count(F.lit(1)).alias("total_rows"),
    ).select(
        "anonymous_rows",
        "total_rows",
        F.try_divide(F.col("anonymous_rows").cast("double"), F.col("total_rows")).alias("anonymous_share"),
    )


def customer_sketch(tx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """One HyperLogLog sketch (binary) of the customer ids the ranking prints.

    Sketches merge: per-day or per-feed sketches can be stored and combined
    later with ``hll_union_agg`` without re-reading the lines.
    """
    ids = tx.select("customer_id").where((F.col("customer_id") != "") & label_is_printable("customer_id"))
    return ids.agg(F.hll_sketch_agg("customer_id", lg_config_k).alias("sketch"))


def approx_customer_count(tx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct known customers.

    Counts the customer ids the customer ranking would print: non-empty and
    free of tabs.  Each task keeps a HyperLogLog sketch of ``2**lg_config_k``
    slots (16 KiB at the default 14, about 0.8% standard error), so memory
    does not grow with the number of customers and small counts are exact.
    The sketch is a binary buffer, so the parsing stage keeps whole-stage
    code generation.
    """
    return customer_sketch(tx, lg_config_k).select(
        F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("double").alias("customers_estimate")
    )


def top_n_products(tx: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best-selling descriptions with their rank."""
    return top_n(most_sold_products(tx), "description", "total_quantity", n)


def top_n_customers(tx: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most active known customers with their rank."""
    return top_n(most_active_customers(tx), "customer_id", "purchase_count", n)


def country_revenue_share(tx: DataFrame) -> DataFrame:
    """Each country's share of all net revenue, largest first.

    ``revenue_share`` is the country's revenue over the total of all
    countries and ``cumulative_share`` the running total of shares in this
    order, which shows how few countries carry most of the revenue.  Shares
    are NULL when the total is zero; returns can make a share negative.

    Countries are free text, so there may be very many.  They are summed up
    within bands of revenue, a band for each power of two, and the sums of the
    bands above (a few thousand at most) are added.
    """
    size = F.abs("revenue")
    band = F.when(F.isnan("revenue"), 9999).when(size == 0, 0).otherwise(
        F.signum("revenue") * F.when(size == float("inf"), 5000).otherwise(F.floor(F.log2(size)) + 1100)).cast("int")
    countries = country_revenue(tx).withColumn("band", band)
    bands = countries.groupBy("band").agg(F.sum("revenue").alias("revenue")) \
        .agg(F.collect_list(F.struct("band", "revenue")).alias("bands"))
    add = lambda rows: F.aggregate(rows, F.lit(0.0), lambda total, row: total + row["revenue"])
    order = [F.col("revenue").desc(), F.col("country").asc()]
    running = Window.partitionBy("band").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = add(F.filter("bands", lambda row: row["band"] > F.col("band")))
    return countries.withColumn("running", F.sum("revenue").over(running)).join(F.broadcast(bands)).select(
        "country",
        "revenue",
        F.try_divide(F.col("revenue"), add(F.col("bands"))).alias("revenue_share"),
        F.try_divide(F.col("running") + above, add(F.col("bands"))).alias("cumulative_share"),
    ).orderBy(*order)


def customer_activity_tail(tx: DataFrame) -> DataFrame:
    """How line items spread over known customers, by power-of-two buckets.

    Customers are counted as in the customer ranking, then grouped by
    ``floor(log2(line items))``: bucket ``[min_items, max_items]`` holds the
    customers with that many line items.  Heavy buyers come first, with the
    share of customers and of line items each bucket holds; a long tail shows
    as many customers in the low buckets holding a small share of the items.
    The bucket is the bit length of the count, computed exactly, and the
    windows span at most 64 bucket rows.
    """
    counts = clean_report_labels(customer_lines(tx), "customer_id")
    bucket = (F.length(F.bin("purchase_count")) - 1).alias("bucket")
    per_bucket = counts.groupBy(bucket).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("purchase_count").alias("line_items"),
    )
    everything = Window.partitionBy()
    return per_bucket.select(
        F.expr("shiftleft(1L, bucket)").alias("min_items"),
        F.expr("shiftleft(1L, bucket + 1) - 1").alias("max_items"),
        "customers",
        "line_items",
        F.try_divide(F.col("customers"), F.sum("customers").over(everything)).alias("customer_share"),
        F.try_divide(F.col("line_items"), F.sum("line_items").over(everything)).alias("line_item_share"),
    ).orderBy(F.col("min_items").desc())


__all__ = [
    "country_revenue_share",
    "customer_activity_tail",
    "anonymous_share",
    "approx_customer_count",
    "customer_sketch",
    "run_summary",
    "top_n_customers",
    "top_n_products",
]
