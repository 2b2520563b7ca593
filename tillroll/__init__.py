"""Sales reports over invoice line items, as composable Spark jobs.

The package reads invoice line items from raw CSV export lines or from a
staged table, validates them per report and computes net revenue per
country, gross units per product and line items per customer, with top-n
lists, run summaries, tab-separated report files and streaming versions
that keep the totals current as new export files arrive.
"""

from tillroll.plans.jobs import (
    all_reports_one_pass,
    most_active_customers_job,
    most_sold_products_job,
    rank_saved_report,
    rank_saved_totals,
    run_report_by_name,
    sales_per_country_job,
)
from tillroll.plans.reports import most_active_customers, most_sold_products, sales_per_country
from tillroll.plans.summaries import (
    anonymous_share,
    approx_customer_count,
    country_revenue_share,
    customer_activity_tail,
    run_summary,
    top_n_customers,
    top_n_products,
)
from tillroll.sources.transactions import ingest_transactions, read_lines, read_staged, read_transactions

__all__ = [
    "all_reports_one_pass",
    "anonymous_share",
    "approx_customer_count",
    "country_revenue_share",
    "customer_activity_tail",
    "ingest_transactions",
    "most_active_customers",
    "most_active_customers_job",
    "most_sold_products",
    "most_sold_products_job",
    "rank_saved_report",
    "rank_saved_totals",
    "read_lines",
    "read_staged",
    "read_transactions",
    "run_report_by_name",
    "run_summary",
    "sales_per_country",
    "sales_per_country_job",
    "top_n_customers",
    "top_n_products",
]
