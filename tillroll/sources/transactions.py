"""Ingest: raw export lines and staged tables into the transactions table.

The transactions table has one row per accepted record with eight stripped
text fields (and the source ``line_id`` when the input has one).  Numbers are
left as text; ``parse_measures`` types them later, per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import decode_utf8, strip
from tillroll.operators.cleaning import (
    FIELDS,
    HEADER_PREFIX,
    decode_lines,
    drop_headers,
    drop_short_records,
    normalize_staged,
    parse_measures,
    project_fields,
    split_fields,
    unquote_description,
)


def read_lines(spark: SparkSession, path: str, format: str | None = None) -> DataFrame:
    """Read export lines.

    A Parquet table of lines (``line_id``, ``line`` and file metadata) is read
    as it is; a path ending in ``.parquet`` is taken to be one, or pass
    ``format="parquet"``.  Otherwise the path is a folder (or file) of CSV
    export files, read with every file in every subfolder (exports are
    usually filed per feed and day), one row per physical line split at
    ``\\n`` only, so a stray ``\\r`` stays part of its line.  Compressed
    files (``.gz``, ``.bz2``) are read as Spark reads them.
    """
    if format is None:
        format = "parquet" if path.rstrip("/").endswith(".parquet") else "text"
    if format == "parquet":
        return spark.read.parquet(path)
    if format != "text":
        raise ValueError(f"unknown line format: {format!r}")
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    return reader.text(path).withColumnRenamed("value", "line")


def scan_transactions(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per non-header line with ``value`` text and split ``fields``.

    A file with a single row group, or one gzip file, is parsed by one task.
    Give ``partitions`` to spread the lines of such an input over so many
    tasks first, at the price of a shuffle of all lines.
    """
    column = "line" if "line" in lines.columns else "value"
    lines = lines.select(*[c for c in ("line_id", column) if c in lines.columns])
    if partitions:
        lines = lines.repartition(partitions, *[c for c in ("line_id",) if c in lines.columns])
    return drop_headers(lines, column).transform(decode_lines, column).transform(split_fields)


def read_transactions(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Parse export lines into the transactions table.

    Drops header lines, blank lines and records with fewer than eight fields
    (truncated lines, or lines where a stray quote swallowed the separators).
    Repeated lines stay separate rows.  ``partitions`` spreads a coarse input
    first (see ``scan_transactions``).
    """
    return (
        scan_transactions(lines, partitions)
        .transform(drop_short_records)
        .transform(project_fields)
        .transform(unquote_description)
    )


def sort_out_lines(lines: DataFrame) -> DataFrame:
    """Every export line with ``header`` and ``complete`` flags and typed fields.

    Headers and lines with fewer than eight fields stay, so that they can be
    counted or set aside in the same pass that parses the others.
    """
    column = "line" if "line" in lines.columns else "value"
    keep = [c for c in ("line_id", column) if c in lines.columns]
    raw = lines.select(*keep, F.col(column).alias("_raw"))
    text = raw.select(*[c for c in keep if c != column], "_raw", decode_utf8("_raw").alias("value"))
    split = split_fields(text)
    fields = [strip(F.get("fields", i)).alias(name) for i, name in enumerate(FIELDS)]
    sorted_out = split.select(
        *[c for c in keep if c != column], F.col("_raw").alias("line"),
        F.col("value").startswith(HEADER_PREFIX).alias("header"), (F.size("fields") >= len(FIELDS)).alias("complete"), *fields)
    return parse_measures(unquote_description(sorted_out))


def read_staged(staged: DataFrame) -> DataFrame:
    """Transactions table from line items already loaded into text columns."""
    return normalize_staged(staged)


def ingest_transactions(lines: DataFrame, output_path: str | None = None) -> DataFrame:
    """Ingest job: parse export lines and, given a path, write the table.

    The table is written as Parquet and the function returns it read back
    from storage, so later steps start from the written copy instead of
    re-parsing the lines.  Writing fails if ``output_path`` already exists.
    """
    tx = read_transactions(lines)
    if output_path is None:
        return tx
    tx.write.mode("errorifexists").parquet(output_path)
    return lines.sparkSession.read.parquet(output_path)
