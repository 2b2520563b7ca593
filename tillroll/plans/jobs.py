"""Batch jobs that read export lines and write report folders.

Every job checks its output folders first and fails before writing anything
when one exists.  The product and customer rankings run in two phases: the
per-key totals are saved as ``key<TAB>total`` text, then a second phase
re-reads the saved copy, ranks it and writes the report.  The saved copy is
also the restart point: if a run stops between phases, ``rank_saved_report``
finishes it from the files alone.

Jobs return the report as written, read back from the output folder and put
in report order.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.aggregates import (
    MOST_ACTIVE_CUSTOMERS,
    MOST_SOLD_PRODUCTS,
    REPORTS,
    SALES_PER_COUNTRY,
    report_totals,
)
from tillroll.operators.cleaning import parse_measures
from tillroll.operators.ordering import order_by_key, order_by_measure
from tillroll.plans.reports import country_revenue, customer_lines, product_units
from tillroll.sources.report_files import (
    parse_tally_line,
    read_report,
    read_text_lines,
    report_from_lines,
    saved_totals_from_lines,
    write_report,
    write_totals,
)
from tillroll.sources.storage import ensure_absent, path_exists
from tillroll.sources.transactions import read_transactions

# Key and measure column of each report, and the measure's type.
REPORT_COLUMNS = {
    SALES_PER_COUNTRY: ("country", "revenue", "double"),
    MOST_SOLD_PRODUCTS: ("description", "total_quantity", "long"),
    MOST_ACTIVE_CUSTOMERS: ("customer_id", "purchase_count", "long"),
}

# Command names accepted by ``run_report_by_name`` and the report each runs.
COMMANDS = {
    "salespercountry": SALES_PER_COUNTRY,
    "mostsoldproducts": MOST_SOLD_PRODUCTS,
    "mostactivecustomers": MOST_ACTIVE_CUSTOMERS,
}


class UnknownReportError(ValueError):
    """Raised, before any work, for a command name that names no report."""


def totals_folder(output_dir: str) -> str:
    """Default folder for the saved totals of a two-phase job."""
    return output_dir.rstrip("/") + "_totals"


def _read_back(spark: SparkSession, report: str, path: str) -> DataFrame:
    key, measure, kind = REPORT_COLUMNS[report]
    written = read_report(spark, path, key, measure, kind)
    if report == SALES_PER_COUNTRY:
        return order_by_key(written, key)
    return order_by_measure(written, key, measure)


def sales_per_country_job(lines: DataFrame, output_dir: str, single_file: bool = False) -> DataFrame:
    """Net revenue per country from export lines, written in country order.

    ``single_file`` writes one part file instead of ordered part files.
    """
    spark = lines.sparkSession
    ensure_absent(spark, output_dir)
    report = order_by_key(country_revenue(read_transactions(lines)), "country")
    write_report(report, "country", "revenue", output_dir, measure_type="double", single_file=single_file)
    return _read_back(spark, SALES_PER_COUNTRY, output_dir)


def rank_saved_report(spark: SparkSession, report: str, totals_dir: str, output_dir: str,
                      single_file: bool = False) -> DataFrame:
    """Second phase: re-read saved totals, rank them and write the report.

    Reading the saved lines back applies the label rules (strip, exactly two
    tab-separated parts, integer total), so the ranking only ever sees what
    the first phase could print.
    """
    return _rank_saved_lines(spark, report, read_text_lines(spark, totals_dir), output_dir, single_file)


def _rank_saved_lines(spark: SparkSession, report: str, saved_lines: DataFrame, output_dir: str,
                      single_file: bool = False) -> DataFrame:
    key, measure, _ = REPORT_COLUMNS[report]
    ensure_absent(spark, output_dir)
    saved = saved_totals_from_lines(saved_lines, key, measure)
    write_report(order_by_measure(saved, key, measure), key, measure, output_dir, single_file=single_file)
    return _read_back(spark, report, output_dir)


def _two_phase(lines: DataFrame, report: str, totals: DataFrame, output_dir: str,
               totals_dir: str | None, resume: bool, single_file: bool) -> DataFrame:
    spark = lines.sparkSession
    key, measure, _ = REPORT_COLUMNS[report]
    totals_dir = totals_dir or totals_folder(output_dir)
    ensure_absent(spark, output_dir)
    if not (resume and path_exists(spark, f"{totals_dir}/_SUCCESS")):
        write_totals(totals, key, measure, totals_dir)
    return rank_saved_report(spark, report, totals_dir, output_dir, single_file)


def most_sold_products_job(lines: DataFrame, output_dir: str, totals_dir: str | None = None,
                           resume: bool = False, single_file: bool = False) -> DataFrame:
    """Gross units per description: save totals, then rank the saved copy.

    With ``resume``, complete saved totals left by an earlier run that
    stopped between the phases are ranked as they are, without reading the
    lines again.  An incomplete totals folder is never reused or removed.
    ``single_file`` writes the report as one part file (small reports only).
    """
    totals = product_units(read_transactions(lines))
    return _two_phase(lines, MOST_SOLD_PRODUCTS, totals, output_dir, totals_dir, resume, single_file)


def most_active_customers_job(lines: DataFrame, output_dir: str, totals_dir: str | None = None,
                              resume: bool = False, single_file: bool = False) -> DataFrame:
    """Line items per known customer: save counts, then rank the saved copy.

    ``resume`` and ``single_file`` work as for ``most_sold_products_job``.
    """
    totals = customer_lines(read_transactions(lines))
    return _two_phase(lines, MOST_ACTIVE_CUSTOMERS, totals, output_dir, totals_dir, resume, single_file)


def as_combined(report: str, df: DataFrame) -> DataFrame:
    """A report in the combined ``(report, key, measure)`` shape."""
    key, measure, _ = REPORT_COLUMNS[report]
    return df.select(
        F.lit(report).alias("report"),
        F.col(key).alias("key"),
        F.col(measure).cast("double").alias("measure"),
    )


def all_reports_one_pass(lines: DataFrame, output_root: str) -> DataFrame:
    """All three reports from a single read of the export lines.

    One aggregation on ``(report, key)`` computes every total; they are saved
    once, partitioned by report, under ``<output_root>/saved_totals``.  Each
    report is then ranked from its saved part and written to
    ``<output_root>/<report name>``.  Returns the union of the three written
    reports as ``(report, key, measure)``.
    """
    spark = lines.sparkSession
    root = output_root.rstrip("/")
    saved = f"{root}/saved_totals"
    for name in (*REPORTS, "saved_totals"):
        ensure_absent(spark, f"{root}/{name}")

    totals = report_totals(parse_measures(read_transactions(lines)))
    measure_text = (
        F.when(F.col("report") == SALES_PER_COUNTRY, F.col("revenue").cast("string"))
        .when(F.col("report") == MOST_SOLD_PRODUCTS, F.col("units").cast("string"))
        .otherwise(F.col("records").cast("string"))
    )
    (
        totals.select("report", F.concat(F.col("key"), F.lit("\t"), measure_text).alias("value"))
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .partitionBy("report")
        .text(saved)
    )

    saved_lines = read_text_lines(spark, saved, partition_column="report")

    def finish(report: str) -> DataFrame:
        key, measure, kind = REPORT_COLUMNS[report]
        own = saved_lines.where(F.col("report") == report).select("value")
        out = f"{root}/{report}"
        if report == SALES_PER_COUNTRY:
            sales = report_from_lines(own, key, measure, kind)
            write_report(order_by_key(sales, key), key, measure, out, measure_type=kind)
            return as_combined(report, _read_back(spark, report, out))
        return as_combined(report, _rank_saved_lines(spark, report, own, out))

    # The three rankings read disjoint saved parts and write separate
    # folders; submitting them together lets Spark schedule their tasks side
    # by side instead of leaving the cluster idle between small jobs.
    with ThreadPoolExecutor(max_workers=len(REPORTS)) as pool:
        parts = list(pool.map(inheritable_thread_target(finish), REPORTS))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_report_by_name(lines: DataFrame, name: str, output_root: str) -> DataFrame:
    """Run one report chosen by command name; unknown names fail at once.

    Accepted names are ``salespercountry``, ``mostsoldproducts`` and
    ``mostactivecustomers`` (exact case).  The report is written to
    ``<output_root>/<report name>`` (two-phase reports also write
    ``<report name>_totals``) and returned as ``(report, key, measure)`` with
    ``report`` set to the given command name, in report order.
    """
    if name not in COMMANDS:
        raise UnknownReportError(f"unknown report command: {name!r}")
    report = COMMANDS[name]
    out = f"{output_root.rstrip('/')}/{report}"
    if report == SALES_PER_COUNTRY:
        result = sales_per_country_job(lines, out)
    elif report == MOST_SOLD_PRODUCTS:
        result = most_sold_products_job(lines, out)
    else:
        result = most_active_customers_job(lines, out)
    # The job's result is already in report order; a projection keeps it.
    return as_combined(report, result).withColumn("report", F.lit(name))


def saved_tally_rankings(tally_lines: DataFrame) -> DataFrame:
    """Valid saved-total lines as ``(folder, key, total)`` in ranking order.

    Each kept line is its own row (keys are never summed); order is folder
    ascending, total descending, key ascending.
    """
    parsed = tally_lines.select("folder", parse_tally_line("line").alias("t")).where(F.col("t").isNotNull())
    rows = parsed.select("folder", F.col("t.key").alias("key"), F.col("t.total").alias("total"))
    return rows.orderBy(F.col("folder").asc(), F.col("total").desc(), F.col("key").asc())


def rank_saved_totals(tally_lines: DataFrame, output_dir: str) -> DataFrame:
    """Rank every saved folder and write each ranking to its own sub-folder.

    ``tally_lines`` holds one row per saved line with its ``folder``.  The
    rankings are written under ``output_dir`` partitioned by folder; the
    function returns them read back, in ranking order.
    """
    spark = tally_lines.sparkSession
    ranked = saved_tally_rankings(tally_lines)
    write_report(ranked, "key", "total", output_dir, partition_by="folder")
    written = read_text_lines(spark, output_dir, partition_column="folder")
    back = report_from_lines(written, "key", "total", "long", keep=("folder",))
    return back.orderBy(F.col("folder").asc(), F.col("total").desc(), F.col("key").asc())
