"""Command line: run one report by command name.

    python -m tillroll <command> <lines> <output-root>

``<command>`` is ``salespercountry``, ``mostsoldproducts`` or
``mostactivecustomers``.  ``<lines>`` is a Parquet table of export lines or
a folder of CSV export files.  The report (and, for two-phase reports, its
saved totals) is written under ``<output-root>``.  Exit status: 0 when the
report was written, 1 when the command is unknown or the job failed, 2 for
wrong usage.  An unknown command starts no Spark work and writes nothing.
"""

from __future__ import annotations

import sys

from tillroll.plans.jobs import COMMANDS, UnknownReportError


def main(argv: list[str] | None = None) -> int:
    """Run the command line; returns the exit status."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3:
        print(__doc__.strip(), file=sys.stderr)
        return 2
    command, lines_path, output_root = args
    if command not in COMMANDS:
        print(f"unknown command {command!r}; expected one of {', '.join(COMMANDS)}", file=sys.stderr)
        return 1

    from pyspark.sql import SparkSession

    from tillroll.plans.jobs import run_report_by_name
    from tillroll.sources.transactions import read_lines

    spark = SparkSession.builder.appName(f"tillroll-{command}").getOrCreate()
    try:
        report = run_report_by_name(read_lines(spark, lines_path), command, output_root)
        print(f"{command}: {report.count()} rows written under {output_root}")
        return 0
    except UnknownReportError as err:
        print(str(err), file=sys.stderr)
        return 1
    except Exception as err:  # a failed job ends with a failure status
        print(f"{command} failed: {err}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
