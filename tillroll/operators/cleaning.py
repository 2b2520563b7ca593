"""Row-level rules that turn raw export lines into validated line items.

Each function is a ``DataFrame -> DataFrame`` step meant for
``DataFrame.transform``.  Validation is deliberately per report: nothing here
drops a row because a number fails to parse; ``parse_measures`` only marks the
failure as NULL and each report decides what it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import (
    balance_quotes,
    decode_utf8,
    finish_fields,
    scan_fields,
    strip,
    strip_start,
    to_double,
    to_int,
    unquote,
)

# Field names of an invoice line item, in the column order of the export.
FIELDS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
)

# Every export header starts with this text; a line with this prefix is never
# a line item, wherever it appears in a file.
HEADER_PREFIX = "InvoiceNo"


def decode_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Keep ``line_id`` (when present) and turn the line into ``value`` text.

    Binary lines are decoded as UTF-8 with U+FFFD for invalid bytes; text
    lines are repaired the same way.
    """
    keep = [F.col("line_id")] if "line_id" in lines.columns else []
    return lines.select(*keep, decode_utf8(column).alias("value"))


def drop_headers(df: DataFrame, column: str = "value") -> DataFrame:
    """Drop every line that starts with the header prefix (case-sensitive).

    Works on text or on raw line bytes.  The prefix is ASCII, and decoding
    keeps ASCII bytes as they are and never turns invalid bytes into ASCII,
    so testing the raw bytes gives the same answer as testing the decoded
    text, without decoding lines that are dropped anyway.
    """
    return df.where(~F.col(column).cast("string").startswith(HEADER_PREFIX))


def split_fields(df: DataFrame, column: str = "value") -> DataFrame:
    """Add ``fields``: the line split at commas that precede an even number
    of quotes.

    Each step runs once per line.  The regex scan sits in a one-element
    ``explode``: a generator output is not inlined into later expressions,
    so filters and projections on the fields reuse the scanned array instead
    of re-running the scan once per use.
    """
    rest = list(df.columns)
    balanced = df.select(*rest, balance_quotes(column).alias("_balanced"))
    scanned = balanced.select(
        *rest, "_balanced", F.explode(F.array(scan_fields("_balanced"))).alias("_found")
    )
    return scanned.select(
        *rest, F.explode(F.array(finish_fields("_found", "_balanced", column))).alias("fields")
    )


def drop_short_records(df: DataFrame) -> DataFrame:
    """Keep records with at least eight fields; extra fields are ignored."""
    return df.where(F.size("fields") >= len(FIELDS))


def project_fields(df: DataFrame) -> DataFrame:
    """Pick the eight fields by position and strip their ends."""
    keep = [F.col("line_id")] if "line_id" in df.columns else []
    return df.select(*keep, *[strip(F.get("fields", i)).alias(name) for i, name in enumerate(FIELDS)])


def unquote_description(df: DataFrame) -> DataFrame:
    """Remove one enclosing pair of quotes from the description."""
    return df.withColumn("description", unquote("description"))


def normalize_staged(df: DataFrame) -> DataFrame:
    """Bring a table of line items loaded as text to the ingested shape.

    Header rows loaded as data are dropped, NULL counts as the empty string,
    every field is stripped and the description loses one enclosing pair of
    quotes.  Repeated rows stay.
    """
    kept = df.where(F.col("invoice_no").isNull() | ~F.col("invoice_no").startswith(HEADER_PREFIX))
    stripped = kept.select(*[strip(F.coalesce(F.col(name), F.lit(""))).alias(name) for name in FIELDS])
    return unquote_description(stripped)


def narrow(df: DataFrame, *columns: str) -> DataFrame:
    """Keep only ``columns``, each computed once.

    Catalyst copies a column's defining expression into every filter that
    reads it, so a stripped or unquoted field would be derived again for
    each condition.  Passing the columns through a one-row ``inline`` makes
    them plain values for everything above, and the scan below still reads
    only the columns listed.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))


def parse_measures(df: DataFrame) -> DataFrame:
    """Add typed ``qty`` (double), ``units`` (int) and ``price`` (double).

    A value that is empty or not a number in Java syntax becomes NULL and the
    row stays, so each report can apply its own validation.  Only the
    columns present are typed.
    """
    typed = {}
    if "quantity" in df.columns:
        typed["qty"] = to_double("quantity")
        typed["units"] = to_int("quantity")
    if "unit_price" in df.columns:
        typed["price"] = to_double("unit_price")
    return df.withColumns(typed)


def drop_blank_keys(df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose key is empty or NULL (for example anonymous sales)."""
    return df.where(F.col(key) != "")


def exclude_returns(df: DataFrame) -> DataFrame:
    """Keep lines with a positive integer quantity (sales, not returns)."""
    return df.where(F.col("units") > 0)


def line_revenue(df: DataFrame) -> DataFrame:
    """Signed revenue of one line: quantity times unit price, unrounded."""
    return df.withColumn("revenue", F.col("qty") * F.col("price"))


def label_is_printable(key: str):
    """True where a grouped key survives being saved as ``key<TAB>total``.

    A key that still holds a tab once its start is stripped would split into
    extra columns, and a key that is only whitespace leaves an empty label.
    """
    return (~strip_start(key).contains("\t")) & (strip(key) != "")


def clean_report_labels(df: DataFrame, key: str) -> DataFrame:
    """After aggregation: drop unprintable labels and strip the rest.

    Groups are not merged again, so two groups may end up with one label.
    """
    return df.where(label_is_printable(key)).withColumn(key, strip(key))
