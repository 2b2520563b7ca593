"""Streaming jobs that keep reports current as export files arrive."""

from tillroll.streaming.best_sellers import latest_best_sellers, start_best_sellers_stream
from tillroll.streaming.running_reports import (
    LINES_SCHEMA,
    TRANSACTIONS_SCHEMA,
    latest_report,
    read_arriving_csv_files,
    read_arriving_lines,
    read_arriving_transactions,
    start_ingest_stream,
    start_report_stream,
)
from tillroll.streaming.settled_returns import closing_line, start_settled_returns_stream

__all__ = [
    "LINES_SCHEMA",
    "TRANSACTIONS_SCHEMA",
    "closing_line",
    "latest_best_sellers",
    "latest_report",
    "read_arriving_csv_files",
    "read_arriving_lines",
    "read_arriving_transactions",
    "start_best_sellers_stream",
    "start_ingest_stream",
    "start_report_stream",
    "start_settled_returns_stream",
]
