"""Report files: ``key<TAB>measure`` text lines, with no header or quoting.

The writer keeps the report order across part files: a globally sorted
DataFrame is range-partitioned, so part ``i`` holds rows that come before
part ``i+1`` and the files read in name order give the report in order.
A single file is available on request for small reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import java_double_text, strip, to_double, to_long
from tillroll.sources.storage import ensure_absent, list_subfolders

# Only "\n" ends a line in report files, so keys may hold other controls.
LINE_SEPARATOR = "\n"


def report_line(key: str, measure: str, measure_type: str) -> Column:
    """``key<TAB>measure`` with the measure printed as Java prints it."""
    text = java_double_text(measure) if measure_type == "double" else F.col(measure).cast("string")
    return F.concat(F.col(key), F.lit("\t"), text)


def write_report(
    df: DataFrame,
    key: str,
    measure: str,
    path: str,
    *,
    measure_type: str = "long",
    partition_by: str | None = None,
    single_file: bool = False,
) -> None:
    """Write an ordered report; fail without writing if ``path`` exists.

    ``df`` must already be in report order.  With ``partition_by``, each
    value of that column gets its own sub-folder of ``path``.  The format
    has no quoting, so keys must not hold a line break (keys parsed from
    export lines never do).
    """
    ensure_absent(df.sparkSession, path)
    cols = [F.col(partition_by)] if partition_by else []
    if single_file:
        # Ranges put together in one task are not sure to stay in order, so each row's place goes along.
        df = df.withColumn("_place", F.monotonically_increasing_id()).repartition(1).sortWithinPartitions("_place")
    out = df.select(*cols, report_line(key, measure, measure_type).alias("value"))
    writer = out.write.mode("errorifexists").option("lineSep", LINE_SEPARATOR)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)


def write_totals(df: DataFrame, key: str, measure: str, path: str, partition_by: str | None = None) -> None:
    """Save per-key totals as ``key<TAB>total`` text, in no particular order.

    The same format as a report; the rows are not sorted first.
    """
    write_report(df, key, measure, path, partition_by=partition_by)


def parse_tally_line(value: str = "value") -> Column:
    """Parse a saved ``key<TAB>total`` line into a ``(key, total)`` struct.

    The line is stripped and skipped when empty; it must split at tabs into
    exactly two parts; the key is stripped; the total must be an optional
    sign and ASCII digits and is kept as a 64-bit integer.  Lines that fail
    give NULL.  A stripped line cannot end with a tab, so splitting never
    leaves trailing empty parts.
    """
    line = strip(value)
    parts = F.split(line, "\t")
    total = to_long(strip(F.get(parts, 1)))
    ok = (line != "") & (F.size(parts) == 2) & total.isNotNull()
    return F.when(ok, F.struct(strip(F.get(parts, 0)).alias("key"), total.alias("total")))


def saved_totals_from_lines(lines: DataFrame, key: str = "key", measure: str = "total") -> DataFrame:
    """Parse ``key<TAB>total`` text rows (column ``value``) into ``(key, total)``."""
    parsed = lines.select(parse_tally_line("value").alias("t")).where(F.col("t").isNotNull())
    return parsed.select(F.col("t.key").alias(key), F.col("t.total").alias(measure))


def read_saved_totals(spark: SparkSession, path: str, key: str = "key", measure: str = "total") -> DataFrame:
    """Read a folder of saved totals back as ``(key, total)`` rows."""
    return saved_totals_from_lines(read_text_lines(spark, path), key, measure)


def read_text_lines(spark: SparkSession, path: str, partition_column: str | None = None) -> DataFrame:
    """Text lines of a report folder as ``value`` (split at ``\n`` only).

    With ``partition_column``, the folder holds one sub-folder per value of
    that column; giving the schema keeps the values as text and lets a
    filter on the column read only the matching sub-folders.  A folder with
    no sub-folders (nothing was written) reads as no rows.
    """
    reader = spark.read.option("lineSep", LINE_SEPARATOR)
    if partition_column:
        schema = f"value string, {partition_column} string"
        if not any(name.startswith(f"{partition_column}=") for name in list_subfolders(spark, path)):
            return spark.createDataFrame([], schema)
        reader = reader.schema(schema)
    return reader.text(path)


def report_from_lines(
    lines: DataFrame, key: str, measure: str, measure_type: str = "long", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Parse written report rows (column ``value``) into ``(key, measure)``.

    The measure follows the last tab, so a key holding a tab is kept whole.
    Columns named in ``keep`` are passed through in front.
    """
    raw = F.substring_index("value", "\t", -1)
    cut = F.substring("value", F.lit(1), F.length("value") - F.length(raw) - 1)
    number = to_double(raw) if measure_type == "double" else to_long(raw)
    return lines.select(*keep, cut.alias(key), number.alias(measure))


def read_report(
    spark: SparkSession, path: str, key: str, measure: str, measure_type: str = "long"
) -> DataFrame:
    """Read a written report back as ``(key, measure)``, in no particular order."""
    return report_from_lines(read_text_lines(spark, path), key, measure, measure_type)
