"""Export lines that a report leaves out, set aside with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.aggregates import MOST_ACTIVE_CUSTOMERS, MOST_SOLD_PRODUCTS, SALES_PER_COUNTRY
from tillroll.sources.storage import ensure_absent
from tillroll.sources.transactions import sort_out_lines


def rejected_lines(lines: DataFrame) -> DataFrame:
    """One row per line and report that leaves it out: ``line_id``, ``line``, ``report``, ``reason``.

    The reason is the first that applies: ``header``, ``fields`` (fewer than
    eight), ``number`` (one that the report needs does not parse), ``key``
    (country, description or customer is empty) or ``return`` (products only).
    """
    number = F.col("qty").isNull() | F.col("price").isNull()
    rules = {
        SALES_PER_COUNTRY: [("number", number), ("key", F.col("country") == "")],
        MOST_SOLD_PRODUCTS: [("number", F.col("units").isNull()), ("key", F.col("description") == ""), ("return", F.col("units") <= 0)],
        MOST_ACTIVE_CUSTOMERS: [("key", F.col("customer_id") == "")],
    }

    def first(report: str):
        reason = F.when(F.col("header"), "header").when(~F.col("complete"), "fields")
        for name, applies in rules[report]:
            reason = reason.when(applies, name)
        return F.struct(F.lit(report).alias("report"), reason.alias("reason"))

    return sort_out_lines(lines).select("line_id", "line", F.inline(F.array(*map(first, rules)))).where("reason IS NOT NULL")


def rejected_lines_job(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the rejected lines, bytes unchanged, in a folder per report and reason; return them without the bytes.

    Fails if ``output_path`` exists.
    """
    ensure_absent(lines.sparkSession, output_path)
    rejected = rejected_lines(lines)
    rejected.write.partitionBy("report", "reason").parquet(output_path)
    schema = rejected.schema.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " ")
    return lines.sparkSession.read.schema(schema).parquet(output_path).select("line_id", "report", "reason")
