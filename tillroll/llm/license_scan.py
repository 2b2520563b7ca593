"""Find licence statements by voting on diagonals.

Every run of ``GRAM`` words of every text is hashed and joined to the places
where the same run stands in a known licence statement.  A match at word
``p`` of the text and word ``q`` of the statement votes for the diagonal
``p - q``, the place where the whole statement would start.  Diagonals of one
statement that lie close together (words were inserted or left out) are
merged, and the merged span counts if enough of the statement is there.
A statement of fewer than ``GRAM`` words is a single run of its own length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillroll.llm.words import LETTERS_AND_DIGITS, ngram_hashes, word_slices

GRAM = 3
MAX_GAP = 8  # words inserted or left out between two parts of one statement
LEAST_COVER = 0.6  # share of a statement's runs that must be there

#: Phrases that must stand whole, and the label each gives.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Usual short notices, and the label each gives when most of it is there.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
    "on an as is basis": "apache-2",
    "licensed under the gnu general public license": "gpl",
    "redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl-2",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "all rights reserved no part of this publication may be reproduced": "all-rights-reserved",
}


def _grams(text: str) -> tuple[int, np.ndarray]:
    """Length of a statement's runs, and their hashes."""
    (_, _, words), = word_slices(pa.array([text]), LETTERS_AND_DIGITS)
    size = min(GRAM, len(words.hashes))
    if size == 0:
        raise ValueError(f"a licence statement without words: {text!r}")
    return size, ngram_hashes(words.hashes, size).view(np.int64)


def statement_places(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per place of a run of words in a statement (the statements are a fixed list)."""
    rows = [
        (int(gram), number, label, exact, place, len(grams))
        for number, (text, label, exact) in enumerate(
            [(t, k, True) for t, k in phrases.items()] + [(t, k, False) for t, k in notices.items()])
        for _, grams in [_grams(text)]
        for place, gram in enumerate(grams)
    ]
    return spark.createDataFrame(
        rows, "gram long, statement int, label string, exact boolean, place int, statement_grams int")


def _scan(texts: pa.Array, size: int) -> pa.Array:
    """Number of words of each text, and the hashes of all its runs of ``size`` words."""
    counts, sizes, grams = [], [], []
    for _, _, words in word_slices(texts, LETTERS_AND_DIGITS):
        n = np.diff(words.first)
        found = ngram_hashes(words.hashes, size)
        start = np.arange(len(found))
        text = np.searchsorted(words.first, start, side="right") - 1
        grams.append(found[start + size <= words.first[text + 1]])
        counts.append(n)
        sizes.append(np.maximum(0, n - size + 1))
    n_words = np.concatenate([np.zeros(0, np.int64), *counts])
    offsets = np.concatenate(([0], *sizes)).cumsum().astype(np.int32)
    values = np.concatenate([np.zeros(0, np.uint64), *grams]).view(np.int64)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
    return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), lists], names=["n_words", "grams"])


def _scanned(text: str, size: int) -> Column:
    def scan(texts: pa.Array) -> pa.Array:
        return _scan(texts, size)

    return F.arrow_udf(scan, "n_words long, grams array<long>")(text)


def license_spans(matches: DataFrame, keys: list[str]) -> DataFrame:
    """Merge matched places into spans of one statement.

    ``matches`` has one row per matched place (``position`` in the text,
    ``place`` in the statement); ``keys`` tell texts apart.  A phrase needs
    every run on one diagonal.  A notice may be spread over neighbouring
    diagonals, and needs ``LEAST_COVER`` of its distinct runs.  Returns, per
    span, ``label``, ``exact``, ``start`` and ``cover``.
    """
    statement = [*keys, "statement", "label", "exact", "statement_grams"]
    diagonals = (
        matches.groupBy(*statement, (F.col("position") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"))  # at most one entry per run of the statement
    )
    near = Window.partitionBy(*statement).orderBy("diagonal")
    gap = F.when(F.col("exact"), 0).otherwise(MAX_GAP)
    jump = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(near) > gap).cast("int"), F.lit(0))
    return (
        diagonals.withColumn("jump", jump)
        .withColumn("span", F.sum("jump").over(near))
        .groupBy(*statement, "span")
        .agg(F.min("diagonal").alias("first"), F.flatten(F.collect_list("places")).alias("places"))
        .withColumn("cover", F.size(F.array_distinct("places")) / F.col("statement_grams"))
        .where(F.col("cover") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_COVER))
        .select(*keys, "label", "exact", F.greatest("first", F.lit(0)).cast("long").alias("start"), "cover")
    )


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    phrases: dict[str, str] | None = None,
    notices: dict[str, str] | None = None,
) -> DataFrame:
    """Find licence statements in whole texts.

    Returns one row for each row of ``docs``: its columns but for ``text``,
    in the struct ``doc``, and ``n_words``, ``n_base`` (places of whole
    phrases), ``first_word`` and ``last_word`` (the first and last such
    place, NULL without any), ``base_labels`` (of phrases) and ``labels`` (of
    notices too), each distinct, sorted and comma-joined, and ``score``, the
    best share of a statement found.  A NULL or empty text has no words and
    no labels.  Repeated rows and repeated or NULL ids stay rows of their own.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    places = statement_places(docs.sparkSession, phrases, notices)
    short = sorted({size for size, _ in map(_grams, [*phrases, *notices])} - {GRAM})
    # Each text also has one NULL run, which meets this row, so that texts without any match stay.
    none = docs.sparkSession.createDataFrame([(None, -1, None, True, 0, 1)], places.schema)
    scanned = docs.select(
        F.struct(*[c for c in docs.columns if c != text], F.monotonically_increasing_id().alias("_row")).alias("doc"),
        _scanned(text, GRAM).alias("scan"), F.array(*[_scanned(text, size).grams for size in short]).alias("short"))
    grams = F.concat("scan.grams", F.array(F.lit(None).cast("long")))
    if short:  # runs of each length are numbered from the start of the text
        scanned = scanned.select("doc", "scan", F.explode(F.concat(F.array(grams), "short")).alias("grams"))
        grams = F.col("grams")
    runs = scanned.select("doc", "scan.n_words", F.posexplode(grams).alias("position", "run"))
    matches = runs.join(F.broadcast(places.union(none)), F.col("run").eqNullSafe(F.col("gram")))
    phrase = F.col("exact") & F.col("label").isNotNull()
    labels = lambda c: F.array_join(F.array_sort(F.collect_set(c)), ",")
    return license_spans(matches, ["doc", "n_words"]).groupBy("doc", "n_words").agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(phrase, F.col("start"))).alias("last_word"),
        labels(F.when(phrase, F.col("label"))).alias("base_labels"),
        labels("label").alias("labels"),
        F.coalesce(F.max(F.when(F.col("label").isNotNull(), F.col("cover"))), F.lit(0.0)).alias("score"),
    )
