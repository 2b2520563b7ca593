"""Bottom-k sketches of five-word shingles, as Spark column expressions.

A sketch is the sorted list of the ``SIZE`` smallest distinct shingle hashes.
The sketch of several parts together follows from their sketches, and two
sketches tell how alike their texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

SHINGLE = 5
SIZE = 128  # resemblance has a standard error of at most 0.045
HASH_BITS = 40


def sketch(text: Column | str) -> Column:
    """Sketch of a whole text; letter case and the kind of white space play no part.

    A text of one to four words has one shingle.  A NULL or blank text has
    none, and its sketch is empty.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+", " ")), " ")
    # The one-element array names the words, so that they are split once and not for every shingle.
    hashes = F.transform(F.array(words), lambda w: F.when(w[0] == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE + 1, F.lit(1))),
                    lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(w, i, SHINGLE)), 64 - HASH_BITS))))[0]
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, SIZE)


def merged(a: Column | str, b: Column | str) -> Column:
    """Sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)


def merge_sketches(parts: DataFrame, key: str, column: str = "sketch") -> DataFrame:
    """One sketch for all parts of each ``key``; a key may have any number of parts.

    A hash that stands in many parts is passed on once.  Each task then passes
    on only its ``SIZE`` smallest hashes of a key.  Keys whose parts are all empty
    have an empty sketch.
    """
    smallest = Window.partitionBy(key).orderBy(F.col("hash").asc_nulls_last())
    return (
        parts.select(key, F.explode_outer(column).alias("hash")).distinct()
        .withColumn("rank", F.row_number().over(smallest)).where(F.col("rank") <= SIZE)
        .groupBy(key).agg(F.sort_array(F.collect_set("hash")).alias(column))
    )


def resemblance(a: Column | str, b: Column | str) -> Column:
    """Estimated share of distinct shingles that two texts have in common (two empty texts: 1)."""
    both = F.size(F.array_intersect(merged(a, b), F.array_intersect(a, b)))
    return F.when(F.size(merged(a, b)) == 0, 1.0).otherwise(both / F.greatest(F.size(merged(a, b)), F.lit(1)))


def distinct_shingles(a: Column | str) -> Column:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")) \
        .otherwise((SIZE - 1) * float(1 << HASH_BITS) / F.element_at(a, -1))


def containment(a: Column | str, b: Column | str) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too (``a`` empty: 1)."""
    alike = resemblance(a, b)
    shared = alike / (1 + alike) * (distinct_shingles(a) + distinct_shingles(b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a)))


def fingerprint(a: Column | str) -> Column:
    """A sketch as text: its hashes in hexadecimal, ten digits each."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), HASH_BITS // 4, "0")), "")
