"""Line items priced far from what their product usually costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import to_time
from tillroll.operators.cleaning import drop_blank_keys, narrow, parse_measures
from tillroll.sources.storage import stored

SUMMARY_SIZE = 2000  # a larger summary is more exact: at 2000 a median is about 0.2% of all ranks off, hardly ever 1%


def priced_items(tx: DataFrame) -> DataFrame:
    """Line items with a description and a finite price: ``line_id``, ``description``, ``day``, ``unit_price``."""
    m = parse_measures(narrow(tx, "line_id", "description", "invoice_date", "unit_price"))
    return drop_blank_keys(m, "description").where(F.abs("price") < float("inf")).select(
        "line_id", "description", to_time("invoice_date").cast("date").alias("day"), F.col("price").alias("unit_price"))


def price_summaries(items: DataFrame) -> DataFrame:
    """A quantile sketch of the prices above 0 of each product and day (NULL for invalid dates).

    Tasks sketch their own lines first, so a product of any size is spread
    over them.  Save the summaries: those of new days are added to the old
    ones, and no line is read again.
    """
    return items.where("unit_price > 0").groupBy("description", "day").agg(
        F.kll_sketch_agg_double("unit_price", F.lit(SUMMARY_SIZE)).alias("prices"))


def usual_prices(summaries: DataFrame) -> DataFrame:
    """Each product's median price, from the summaries of any set of days."""
    merged = summaries.groupBy("description").agg(F.kll_merge_agg_double("prices", F.lit(SUMMARY_SIZE)).alias("prices"))
    return merged.select("description", F.kll_sketch_get_quantile_double("prices", F.lit(0.5)).alias("usual_price"))


def unusual_prices(tx: DataFrame, factor: float = 3.0) -> DataFrame:
    """Line items that cost over ``factor`` times their product's usual price, or less than that part of it.

    Prices of 0 and below are always unusual.  Products that never had a
    price above 0 have no usual price and give no rows.
    """
    items = stored(priced_items(tx), "priced-items")
    summaries = stored(price_summaries(items), "price-summaries")
    # Written, since sketches that are merged again may give a slightly different median.
    usual = stored(usual_prices(summaries), "usual-prices")
    far = (F.col("unit_price") > factor * F.col("usual_price")) | (F.col("unit_price") < F.col("usual_price") / factor)
    return items.join(usual, "description").where(far).select("line_id", "description", "unit_price", "usual_price")
