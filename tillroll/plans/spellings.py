"""Product descriptions that are probably one product, spelled in two ways."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import drop_blank_keys, narrow
from tillroll.sources.storage import stored

EDITS = 2


def _pieces(text: Column, shorter: int, shifts: range) -> list[Column]:
    """Hashes of the places where ``text`` may hold a piece of a text that is ``shorter`` characters shorter.

    A text is cut into ``EDITS + 1`` pieces of about equal length.
    """
    length = F.length(text) - shorter
    found = []
    for number in range(EDITS + 1):
        start, end = (F.floor(length * n / (EDITS + 1)).cast("int") for n in (number, number + 1))
        for shift in shifts:
            inside = (length > 0) & (start + shift >= 0) & (end + shift <= F.length(text))
            found.append(F.when(inside, F.xxhash64(F.lit(number), length, F.substr(text, start + shift + 1, end - start))))
    return found


def similar_texts(texts: DataFrame, text: str = "text") -> DataFrame:
    """Pairs of different texts at most ``EDITS`` characters apart: ``one``, ``other``, ``edits``.

    ``texts`` holds each text once.  ``EDITS`` changes leave one of
    ``EDITS + 1`` pieces of the shorter text whole, and move it by no more
    places than the changes before it add or remove.  So only texts that share
    such a piece are compared, and none is missed.
    """
    column = F.col(text)
    cut = texts.select(column.alias("one"), F.explode(F.array(*_pieces(column, 0, range(1)))).alias("piece"))
    places = []
    for shorter in range(EDITS + 1):
        spare = (EDITS - shorter) // 2  # changes that cancel each other out in length
        places += _pieces(column, shorter, range(-spare, shorter + spare + 1))
    held = texts.select(column.alias("other"), F.explode(F.array_distinct(F.array_compact(F.array(*places)))).alias("piece"))
    same_length = F.length("one") == F.length("other")
    return (
        cut.join(held, "piece").where(~same_length | (F.col("one") < F.col("other")))
        .select("one", "other", F.levenshtein("one", "other", EDITS).alias("edits")).where("edits >= 0").distinct()
    )


def misspelled_products(tx: DataFrame) -> DataFrame:
    """Pairs of descriptions at most two typing errors apart, the rarer one first.

    A-Z count as a-z, so ``edits`` is 0 where only case differs.
    ``same_stock_code`` tells whether both come with one stock code; if not,
    they may well be two similar products.
    """
    lines = drop_blank_keys(narrow(tx, "description", "stock_code"), "description")
    codes = stored(lines.groupBy("description", "stock_code").agg(F.count("*").alias("records")), "product-codes")
    products = stored(codes.groupBy("description").agg(F.sum("records").alias("records"))
                      .withColumn("folded", F.translate("description", ascii_uppercase, ascii_lowercase)), "products")
    folded = products.select("folded").distinct()
    alike = similar_texts(folded, "folded").unionAll(folded.select("folded", "folded", F.lit(0)))
    named = lambda name: products.select(F.col("folded").alias(name), F.struct("records", "description").alias(f"{name}_product"))
    pairs = alike.join(named("one"), "one").join(named("other"), "other") \
        .where("one <> other OR one_product.description < other_product.description")
    # With equal numbers of records, the later description counts as the rarer one.
    first_is_rarer = (F.col("one_product.records") < F.col("other_product.records")) | (
        (F.col("one_product.records") == F.col("other_product.records")) & (F.col("one_product.description") > F.col("other_product.description")))
    rarer, usual = (F.when(first_is_rarer, F.col(a)).otherwise(F.col(b)) for a, b in
                    (("one_product", "other_product"), ("other_product", "one_product")))
    found = stored(pairs.select(rarer.alias("rarer"), usual.alias("usual"), "edits").select(
        F.col("rarer.description").alias("description"), F.col("usual.description").alias("likely_description"), "edits",
        F.col("rarer.records").alias("record_count"), F.col("usual.records").alias("likely_record_count")), "spellings")
    coded = codes.where("stock_code <> ''").select("description", "stock_code")
    shared = found.select("description", "likely_description").join(coded, "description") \
        .join(coded.withColumnRenamed("description", "likely_description"), ["likely_description", "stock_code"]) \
        .select("description", "likely_description").distinct().withColumn("same_stock_code", F.lit(True))
    return found.join(shared, ["description", "likely_description"], "left").select(
        *found.columns, F.coalesce("same_stock_code", F.lit(False)).alias("same_stock_code"))
