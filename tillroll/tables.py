"""Every job run over a folder of Parquet tables.

Each function takes a session and a folder holding ``retail_csv_lines``,
``staged_line_items``, ``saved_tally_lines`` and ``ledger_csv_lines`` (one Parquet file per
table, named after it) and returns the job's result as a DataFrame.  Jobs
that write report folders write them to a fresh folder under the session's
shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import parse_measures as typed_measures
from tillroll.plans import baskets, customers, jobs, prices, rejected, reports, sequences, spellings, summaries
from tillroll.sources.storage import fresh_run_dir
from tillroll.sources.transactions import ingest_transactions as write_transactions
from tillroll.sources.transactions import read_lines, read_staged, read_transactions

LINES_TABLE = "retail_csv_lines"
STAGED_TABLE = "staged_line_items"
TALLY_TABLE = "saved_tally_lines"
LEDGER_TABLE = "ledger_csv_lines"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet file of table ``name`` in ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table of raw export lines."""
    return read_lines(spark, table_path(tables_dir, LINES_TABLE))


def staged_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged line items, normalized to the transactions shape."""
    return read_staged(spark.read.parquet(table_path(tables_dir, STAGED_TABLE)))


def line_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records parsed from the export lines."""
    return read_transactions(export_lines(spark, tables_dir))


# Reports over the staged table.

def sales_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue per country from the staged line items."""
    return reports.sales_per_country(staged_items(spark, tables_dir))


def most_sold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross units per description from the staged line items."""
    return reports.most_sold_products(staged_items(spark, tables_dir))


def most_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items per known customer from the staged line items."""
    return reports.most_active_customers(staged_items(spark, tables_dir))


def parse_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged line items with typed ``qty``, ``units`` and ``price``."""
    return typed_measures(staged_items(spark, tables_dir))


# Batch jobs over the export lines; each writes its folders.

def sales_per_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write net revenue per country from the export lines; return it."""
    out = fresh_run_dir(spark, "sales_per_country")
    return jobs.sales_per_country_job(export_lines(spark, tables_dir), out)


def most_sold_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save units per description, rank the saved copy, write and return it."""
    out = fresh_run_dir(spark, "most_sold_products")
    return jobs.most_sold_products_job(export_lines(spark, tables_dir), out)


def most_active_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save line items per customer, rank the saved copy, write and return it."""
    out = fresh_run_dir(spark, "most_active_customers")
    return jobs.most_active_customers_job(export_lines(spark, tables_dir), out)


def all_reports_one_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three reports from one read of the export lines, each written."""
    out = fresh_run_dir(spark, "all_reports")
    return jobs.all_reports_one_pass(export_lines(spark, tables_dir), out)


def run_report_by_name(spark: SparkSession, tables_dir: str, name: str = "salespercountry") -> DataFrame:
    """Run the report named by a command (``salespercountry`` by default)."""
    out = fresh_run_dir(spark, f"command-{name or 'empty'}")
    return jobs.run_report_by_name(export_lines(spark, tables_dir), name, out)


def ingest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the export lines and write the transactions table."""
    out = fresh_run_dir(spark, "transactions")
    return write_transactions(export_lines(spark, tables_dir), out)


def rank_saved_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank every saved totals folder and write one ranking per folder."""
    out = fresh_run_dir(spark, "rankings")
    tally = spark.read.parquet(table_path(tables_dir, TALLY_TABLE))
    return jobs.rank_saved_totals(tally, out)


# Summaries over the export lines.

def top_n_products(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n best-selling descriptions in the export lines, ranked."""
    return summaries.top_n_products(line_transactions(spark, tables_dir), n)


def top_n_customers(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n most active known customers in the export lines, ranked."""
    return summaries.top_n_customers(line_transactions(spark, tables_dir), n)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, lines filtered and rows written per report."""
    return summaries.run_summary(export_lines(spark, tables_dir))


def anonymous_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of parsed records without a customer id."""
    return summaries.anonymous_share(line_transactions(spark, tables_dir))


def approx_customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct known customers."""
    return summaries.approx_customer_count(line_transactions(spark, tables_dir))



def country_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of net revenue in the export lines."""
    return summaries.country_revenue_share(line_transactions(spark, tables_dir))


def customer_activity_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known customers and their line items by power-of-two activity buckets."""
    return summaries.customer_activity_tail(line_transactions(spark, tables_dir))


# Customers, returns and rejected lines.

def invoices_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known customers by their number of distinct invoices."""
    return customers.invoices_per_customer(line_transactions(spark, tables_dir))


def revenue_per_country_net_of_credit_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net revenue per country from the ledger's exports, where credit notes always subtract."""
    ledger = read_lines(spark, table_path(tables_dir, LEDGER_TABLE))
    return customers.revenue_net_of_credit_notes(read_transactions(ledger))


def returns_matched_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned lines with the latest earlier sale of the same product to the same customer."""
    return customers.returns_matched_to_sales(line_transactions(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first month buy again in later months."""
    return customers.customer_retention(line_transactions(spark, tables_dir))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known customers scored by recency, frequency and value of their purchases."""
    return customers.customer_rfm_scores(line_transactions(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that often share an invoice."""
    return baskets.products_bought_together(line_transactions(spark, tables_dir))


def products_often_returned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products by the share of sold units that come back."""
    return customers.products_often_returned(line_transactions(spark, tables_dir))


def sales_by_month_and_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, invoices and customers per month and country, with subtotals."""
    return customers.sales_by_month_and_country(line_transactions(spark, tables_dir))


def unusual_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items priced far from their product's usual price."""
    return prices.unusual_prices(line_transactions(spark, tables_dir))


def misspelled_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of product descriptions at most two typing errors apart."""
    return spellings.misspelled_products(line_transactions(spark, tables_dir))


def purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that at least half of all customers buy one after another."""
    return sequences.purchase_sequences(line_transactions(spark, tables_dir))


def rejected_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside every export line that a report leaves out, with the reason."""
    return rejected.rejected_lines_job(export_lines(spark, tables_dir), fresh_run_dir(spark, "rejected-lines"))
