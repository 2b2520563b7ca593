"""What single customers buy, return and come back for.

``tx`` is the transactions table, as for the reports.  Fields are exact text:
``12345`` and ``12345.0`` are two customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import to_time
from tillroll.operators.cleaning import clean_report_labels, drop_blank_keys, narrow, parse_measures
from tillroll.operators.ordering import order_by_key, order_by_measure
from tillroll.operators.ranking import rank_cutoffs, rank_score
from tillroll.sources.storage import stored

CREDIT_NOTE = "C"  # first letter of a credit note's number


def invoices_per_customer(tx: DataFrame) -> DataFrame:
    """Known customers by their number of distinct invoices, most first.

    Credit notes count like other invoices.  Customer and invoice are grouped
    first, so a customer with a large part of all lines is spread over many
    tasks.
    """
    invoices = drop_blank_keys(drop_blank_keys(narrow(tx, "customer_id", "invoice_no"), "customer_id"), "invoice_no").distinct()
    counts = invoices.groupBy("customer_id").agg(F.count("*").alias("invoice_count"))
    return order_by_measure(clean_report_labels(counts, "customer_id"), "customer_id", "invoice_count")


def revenue_net_of_credit_notes(tx: DataFrame) -> DataFrame:
    """Net revenue per country, where every line of a credit note subtracts.

    Some systems give returned quantities without a minus sign; the invoice
    number then tells that they are returns.
    """
    m = parse_measures(narrow(tx, "country", "invoice_no", "quantity", "unit_price"))
    valid = drop_blank_keys(m, "country").where("qty IS NOT NULL AND price IS NOT NULL")
    quantity = F.when(F.col("invoice_no").startswith(CREDIT_NOTE), -F.abs("qty")).otherwise(F.col("qty"))
    return order_by_key(valid.groupBy("country").agg(F.sum(quantity * F.col("price")).alias("revenue")), "country")


def customer_moves(tx: DataFrame) -> DataFrame:
    """Dated lines of known customers and products with their ``units`` and ``time``."""
    m = parse_measures(narrow(tx, "line_id", "customer_id", "stock_code", "quantity", "invoice_date"))
    return m.withColumn("time", to_time("invoice_date")).where(
        "customer_id <> '' AND stock_code <> '' AND units IS NOT NULL AND time IS NOT NULL")


def returns_matched_to_sales(tx: DataFrame) -> DataFrame:
    """Each returned line with the customer's latest earlier sale of that product.

    Sales and returns of a customer and product are put in order of time, and
    each return looks back to the last sale, one at the same time included.
    Returns without a sale stay, with NULLs.
    """
    moves = customer_moves(tx).where("units <> 0")
    so_far = Window.partitionBy("customer_id", "stock_code").orderBy("time", F.col("units") < 0, "line_id") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sale = F.last(F.when(F.col("units") > 0, F.struct("line_id", "time")), ignorenulls=True).over(so_far)
    return moves.withColumn("sale", sale).where("units < 0").select(
        F.col("line_id").alias("return_line_id"), "customer_id", "stock_code",
        F.col("sale.line_id").alias("sale_line_id"),
        F.date_diff(F.col("time").cast("date"), F.col("sale.time").cast("date")).alias("days_since_sale"))


def customer_retention(tx: DataFrame) -> DataFrame:
    """Customers by the month of their first sale, and how many buy again in each later month.

    Months without a buyer of a cohort give a row with 0, up to the month of
    anyone's latest sale.
    """
    m = parse_measures(narrow(tx, "customer_id", "quantity", "invoice_date"))
    month = F.trunc(to_time("invoice_date").cast("date"), "month")
    active = m.where("customer_id <> '' AND units > 0").select("customer_id", month.alias("month")).where("month IS NOT NULL").distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    number = F.months_between("month", "cohort").cast("int")
    buyers = active.join(first, "customer_id").groupBy("cohort", number.alias("month_number")).agg(F.count("*").alias("active_customers"))
    sizes = first.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    last = active.agg(F.max("month").alias("last"))  # one row
    months = F.sequence(F.lit(0), F.months_between("last", "cohort").cast("int"))
    return sizes.join(F.broadcast(last)).select("cohort", "cohort_size", F.explode(months).alias("month_number")) \
        .join(buyers, ["cohort", "month_number"], "left").select(
            F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "month_number", "cohort_size",
            F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
            (F.coalesce("active_customers", F.lit(0)) / F.col("cohort_size")).alias("retention"))


def customer_rfm_scores(tx: DataFrame, parts: int = 5) -> DataFrame:
    """Score each customer with a sale from 1 to ``parts`` by recency, frequency and value of purchases.

    A score says how many of all customers do strictly worse, so equal
    values score equally.  Totals are taken by invoice first, so a customer
    with a large part of all lines is spread over many tasks.  The scores
    need only ``parts - 1`` exact cutoffs of each measure, not a rank of each
    customer.
    """
    m = parse_measures(narrow(tx, "customer_id", "invoice_no", "quantity", "invoice_date", "unit_price")).withColumn("time", to_time("invoice_date"))
    finite = lambda c: F.abs(F.col(c)) < float("inf")  # NaN counts as larger than all numbers
    valid = m.where("customer_id <> '' AND invoice_no <> '' AND time IS NOT NULL").where(finite("qty") & finite("price"))
    invoices = valid.groupBy("customer_id", "invoice_no").agg(
        F.max(F.when(F.col("qty") > 0, F.col("time").cast("date"))).alias("last"), F.sum(F.col("qty") * F.col("price")).alias("revenue"))
    totals = stored(invoices.groupBy("customer_id").agg(
        F.max("last").alias("last"), F.count("last").alias("invoice_count"), F.round(F.sum("revenue"), 2).alias("revenue")).where("last IS NOT NULL"), "customers")
    latest = totals.agg(F.max("last")).first()[0]
    scored = totals.withColumn("days_since_last", F.date_diff(F.lit(latest).cast("date"), "last")).withColumn("recent", -F.col("days_since_last"))
    cutoffs = rank_cutoffs(scored, ["recent", "invoice_count", "revenue"], parts)
    return scored.select("customer_id", "days_since_last", "invoice_count", "revenue",
                         rank_score("recent", cutoffs["recent"]).alias("recency_score"),
                         rank_score("invoice_count", cutoffs["invoice_count"]).alias("frequency_score"),
                         rank_score("revenue", cutoffs["revenue"]).alias("monetary_score"))


def products_often_returned(tx: DataFrame) -> DataFrame:
    """Products by the share of sold units that come back, highest first; products never sold come last."""
    m = parse_measures(narrow(tx, "description", "quantity"))
    units = lambda sign: F.sum(F.greatest(sign * F.col("units").cast("long"), F.lit(0)))
    totals = drop_blank_keys(m, "description").where("units <> 0").groupBy("description").agg(
        units(1).alias("units_sold"), units(-1).alias("units_returned"))
    share = F.when(F.col("units_sold") > 0, F.col("units_returned") / F.col("units_sold"))
    return totals.withColumn("returned_share", share).orderBy(F.col("returned_share").desc_nulls_last(), "description")


def sales_by_month_and_country(tx: DataFrame) -> DataFrame:
    """Revenue, invoices and customers per month and country, with all subtotals.

    A NULL month or country stands for all of them; the month of an invalid
    date is empty.  Lines are summed by invoice and customer first, so that
    subtotals are taken from far fewer rows.
    """
    m = parse_measures(narrow(tx, "country", "invoice_no", "customer_id", "quantity", "invoice_date", "unit_price"))
    valid = drop_blank_keys(m, "country").where("qty IS NOT NULL AND price IS NOT NULL")
    month = F.coalesce(F.date_format(to_time("invoice_date").cast("date"), "yyyy-MM"), F.lit(""))
    invoices = valid.groupBy(month.alias("month"), "country", F.nullif("invoice_no", F.lit("")).alias("invoice"),
                             F.nullif("customer_id", F.lit("")).alias("customer")).agg(F.sum(F.col("qty") * F.col("price")).alias("revenue"))
    return invoices.cube("month", "country").agg(F.sum("revenue").alias("revenue"), F.count_distinct("invoice").alias("invoice_count"),
                                                 F.count_distinct("customer").alias("customer_count"))
