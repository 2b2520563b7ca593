"""Products that share an invoice more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.cleaning import drop_blank_keys, exclude_returns, narrow, parse_measures
from tillroll.sources.storage import stored

BLOCK = 500  # products of a basket paired at a time


def baskets(tx: DataFrame) -> DataFrame:
    """The different products sold on each invoice: ``invoice_no``, ``description``."""
    sold = exclude_returns(parse_measures(narrow(tx, "invoice_no", "description", "quantity")))
    return drop_blank_keys(drop_blank_keys(sold, "description"), "invoice_no").select("invoice_no", "description").distinct()


def basket_pairs(items: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each pair of different products of each basket: ``product_a`` before ``product_b``.

    The products of a basket are dealt out to blocks, and two blocks are
    paired at a time.  So a basket of any size is spread over many tasks,
    and one of up to ``block`` products is a single block.
    """
    size = F.count("*").over(Window.partitionBy("invoice_no"))
    dealt = items.withColumn("blocks", F.ceil(size / block)).withColumn("own", F.pmod(F.xxhash64("description"), "blocks"))
    left = dealt.select("invoice_no", F.col("description").alias("one"), F.col("own").alias("i"),
                        F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"))
    right = dealt.select("invoice_no", F.col("description").alias("other"), F.col("own").alias("j"),
                         F.explode(F.sequence(F.lit(0).cast("long"), "own")).alias("i"))
    pairs = left.join(right, ["invoice_no", "i", "j"]).where("i < j OR one < other")
    return pairs.select(F.least("one", "other").alias("product_a"), F.greatest("one", "other").alias("product_b"))


def products_bought_together(tx: DataFrame, least_share: int = 1000) -> DataFrame:
    """Pairs of products that at least one in ``least_share`` baskets holds together.

    ``lift`` says how much more often than by chance they meet.  A product in
    too few baskets can't be in such a pair, so it is dropped before pairs are
    made.  At most ``least_share`` times the mean basket size products remain,
    however large the catalogue, and pairs are counted in each task first.
    """
    items = stored(baskets(tx), "baskets")
    total = items.select("invoice_no").distinct().count()
    products = items.groupBy("description").agg(F.count("*").alias("baskets")).where(F.col("baskets") * least_share >= total)
    often = items.join(products.select("description"), "description", "left_semi")
    together = basket_pairs(often).groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_together")) \
        .where(F.col("baskets_together") * least_share >= total)
    return (
        together.join(products.toDF("product_a", "baskets_a"), "product_a").join(products.toDF("product_b", "baskets_b"), "product_b")
        .withColumn("lift", F.col("baskets_together") * F.lit(float(total)) / (F.col("baskets_a").cast("double") * F.col("baskets_b")))
        .select("product_a", "product_b", "baskets_together", "baskets_a", "baskets_b", "lift")
    )
