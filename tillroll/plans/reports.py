"""The three reports over a transactions table.

``tx`` is any DataFrame with the eight text fields of a line item, from
``read_transactions`` (export lines) or ``read_staged`` (staged table).
Each report validates only the fields it needs, so a row dropped by one
report can still count in another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.operators.aggregates import line_count_by, revenue_by, units_by
from tillroll.operators.cleaning import (
    clean_report_labels,
    drop_blank_keys,
    exclude_returns,
    line_revenue,
    narrow,
    parse_measures,
)
from tillroll.operators.ordering import order_by_key, order_by_measure


def sales_rows(tx: DataFrame) -> DataFrame:
    """Lines that reach the country grouping, with their ``revenue``."""
    m = narrow(tx, "country", "quantity", "unit_price").transform(parse_measures)
    valid = drop_blank_keys(m, "country").where("qty IS NOT NULL AND price IS NOT NULL")
    return line_revenue(valid).select("country", "revenue")


def country_revenue(tx: DataFrame) -> DataFrame:
    """Net revenue per country, unordered."""
    return revenue_by(sales_rows(tx), "country")


def sales_per_country(tx: DataFrame) -> DataFrame:
    """Net revenue per country (returns subtract), ordered by country.

    A record counts when its country is not empty and both quantity and unit
    price parse as numbers.  Countries group by exact text.
    """
    return order_by_key(country_revenue(tx), "country")


def product_units(tx: DataFrame) -> DataFrame:
    """Gross units per exact description, before label clean-up."""
    m = narrow(tx, "description", "quantity").transform(parse_measures)
    valid = exclude_returns(drop_blank_keys(m, "description"))
    return units_by(valid, "description")


def most_sold_products(tx: DataFrame) -> DataFrame:
    """Gross units sold per description, most sold first.

    Only lines with a positive integer quantity count.  Labels are cleaned
    after grouping, so two groups can end up with the same label and stay
    separate rows.
    """
    cleaned = clean_report_labels(product_units(tx), "description")
    return order_by_measure(cleaned, "description", "total_quantity")


def customer_lines(tx: DataFrame) -> DataFrame:
    """Line items per exact customer id, before label clean-up."""
    return line_count_by(drop_blank_keys(narrow(tx, "customer_id"), "customer_id"), "customer_id")


def most_active_customers(tx: DataFrame) -> DataFrame:
    """Line items per known customer, most active first.

    Numbers are not checked, so returns and malformed lines count; ids are
    exact text (``12345`` and ``12345.0`` differ).
    """
    cleaned = clean_report_labels(customer_lines(tx), "customer_id")
    return order_by_measure(cleaned, "customer_id", "purchase_count")
