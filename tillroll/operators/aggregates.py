"""Keyed totals behind the three reports.

All of them are plain ``groupBy().agg()`` calls: Spark runs a partial
aggregate in every task before the shuffle, so a key that holds a large part
of all rows (a wholesale customer, one country) reaches the exchange as one
row per task instead of one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import label_is_printable

# Report names, as used in combined outputs and summaries.
SALES_PER_COUNTRY = "sales_per_country"
MOST_SOLD_PRODUCTS = "most_sold_products"
MOST_ACTIVE_CUSTOMERS = "most_active_customers"
REPORTS = (SALES_PER_COUNTRY, MOST_SOLD_PRODUCTS, MOST_ACTIVE_CUSTOMERS)


def revenue_by(df: DataFrame, key: str = "country") -> DataFrame:
    """Sum the signed line revenue per key; zero and negative totals stay."""
    return df.groupBy(key).agg(F.sum("revenue").alias("revenue"))


def units_by(df: DataFrame, key: str = "description") -> DataFrame:
    """Sum integer units per key as a 64-bit total."""
    return df.groupBy(key).agg(F.sum(F.col("units").cast("long")).alias("total_quantity"))


def line_count_by(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Count line items per key; repeated lines count each time."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("purchase_count"))


def counts_for_sales():
    """Records that count for sales per country."""
    return (F.col("country") != "") & F.col("qty").isNotNull() & F.col("price").isNotNull()


def counts_for_products():
    """Records that count for most sold products."""
    return (F.col("description") != "") & (F.col("units") > 0)


def counts_for_customers():
    """Records that count for most active customers."""
    return F.col("customer_id") != ""


INPUT = "input"


def report_totals(measured: DataFrame, count_input: bool = False) -> DataFrame:
    """Totals of all three reports from one scan and one shuffle.

    ``measured`` is the transactions table after ``parse_measures``.  Every
    record contributes up to three tagged entries, one per report that
    accepts it, and a single aggregation on ``(report, key)`` produces:

    - ``records``: records that reached the report's grouping,
    - ``revenue``: summed revenue (sales per country),
    - ``units``: summed units (most sold products).

    Each report keeps its own validation: a return subtracts from sales,
    is ignored by products and counts for customers.  With ``count_input``,
    ``measured`` holds every line, with the flags ``header`` and ``complete``,
    and one more group, ``INPUT``, counts them all.
    """
    usable = ~F.col("header") & F.col("complete") if count_input else F.lit(True)

    def entry(report: str, accepted, key: str | None, revenue, units):
        return F.when(
            accepted,
            F.struct(
                F.lit(report).alias("report"),
                (F.col(key) if key else F.lit("")).alias("key"),
                revenue.cast("double").alias("revenue"),
                units.cast("long").alias("units"),
            ),
        )

    entries = F.array(
        *([entry(INPUT, F.lit(True), None, F.lit(None), F.lit(None))] if count_input else []),
        entry(SALES_PER_COUNTRY, usable & counts_for_sales(), "country",
              F.col("qty") * F.col("price"), F.lit(None)),
        entry(MOST_SOLD_PRODUCTS, usable & counts_for_products(), "description",
              F.lit(None), F.col("units")),
        entry(MOST_ACTIVE_CUSTOMERS, usable & counts_for_customers(), "customer_id",
              F.lit(None), F.lit(None)),
    )
    tagged = (
        measured.select(F.explode(entries).alias("e"))
        .where(F.col("e").isNotNull())
        .select("e.*")
    )
    return tagged.groupBy("report", "key").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("revenue").alias("revenue"),
        F.sum("units").alias("units"),
    )


def survives_output(report_col: str = "report", key: str = "key"):
    """True where a ``report_totals`` group becomes a published row."""
    return (F.col(report_col) == SALES_PER_COUNTRY) | label_is_printable(key)
