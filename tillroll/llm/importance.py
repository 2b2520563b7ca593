"""Resample a corpus towards its good documents by importance weights.

Two generative models of hashed word n-grams are counted: one over the good
documents, one over all.  A document's weight is the ratio of its chances
under the two.  The documents kept are a sample without replacement in
proportion to the weights: the largest of log weight plus Gumbel noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import Words, byte_values, mix, ngram_hashes, word_slices
from tillroll.llm.worker_memory import free_large_buffers

SLOTS = 1 << 16
PRIOR = 10 * SLOTS  # n-grams drawn from the raw model that the target model starts with
LABELLED = 50_000  # most labelled documents that the target model is fitted on
LOST = 0.002  # share of held-out good documents that may weigh less than the lightest kept one
_LETTERS = byte_values(bytes([*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)]), lower=False)
_SIGNS = byte_values(bytes([*range(0, 33), *range(48, 58), *range(65, 91), *range(97, 123), *range(127, 256)]), lower=False)


def _slots(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Slot of each word and word pair, and the text each belongs to.

    A word that repeats the one before it is always the same pair.
    """
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    pairs = ngram_hashes(words.hashes, 2)
    pairs[words.hashes[1:] == words.hashes[:-1]] = 1
    inside = text[1:] == text[:-1]
    slots = np.concatenate([words.hashes, mix(pairs[inside])]) % np.uint64(SLOTS)
    return slots.astype(np.int64), np.concatenate([text, text[1:][inside]])


def text_slots(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(from_row, to_row, slots, rows)``: n-grams of letters and digits, and of other signs."""
    free_large_buffers()
    for (row, to, words), (_, _, signs) in zip(word_slices(texts, _LETTERS), word_slices(texts, _SIGNS)):
        a, b = _slots(words), _slots(signs)
        yield row, to, np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]])


def held_out() -> Column:
    """True for the half of the labels that no model is fitted on."""
    return F.xxhash64("doc_id", F.lit("held out")) % 2 == 0


def good(labels: DataFrame) -> Column:
    """True for good documents: ``quality`` 1 and, where the labels tell, ``toxic`` 0."""
    found = F.col("quality") == 1
    return found & (F.col("toxic") == 0) if "toxic" in labels.columns else found


def fit_models(docs: DataFrame, labels: DataFrame, text: str = "text") -> np.ndarray:
    """Log ratio of each slot's chance among good documents to that among all.

    Every document counts for the raw model.  The target model uses at most
    ``LABELLED`` good ones (see ``good``), a random set.  Half of the labels
    are held out to find how much good documents weigh.
    """
    known = labels.where(good(labels) & ~held_out()).select("doc_id").distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED).withColumn("good", F.lit(True))
    marked = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(known), "doc_id", "left").select("text", "good")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
        for batch in batches:
            good = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False).astype(bool)
            for row, _, slots, rows in text_slots(batch.column(0)):
                raw += np.bincount(slots, minlength=SLOTS)
                target += np.bincount(slots[good[row + rows]], minlength=SLOTS)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])],
                                         names=["slot", "raw", "target"])

    counts = marked.mapInArrow(count, "slot long, raw long, target long") \
        .groupBy("slot").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    raw, target = np.zeros(SLOTS), np.zeros(SLOTS)
    for slot, a, b in counts.collect():  # at most SLOTS rows
        raw[slot], target[slot] = a, b
    everywhere = (raw + 1) / (raw + 1).sum()
    return np.log((target + PRIOR * everywhere) / (target.sum() + PRIOR)) - np.log(everywhere)


def log_weight(text: Column | str, ratios: np.ndarray) -> Column:
    """Log importance weight of each whole text (NULL or empty: 0)."""

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        found = np.zeros(len(texts))
        for row, to, slots, rows in text_slots(texts):
            found[row:to] = np.bincount(rows, weights=ratios[slots], minlength=to - row)
        return pa.array(found)

    return weigh(text)


def nth_largest(df: DataFrame, key: str, n: int) -> int | None:
    """The ``n``-th largest value of a long column, found 16 bits at a time.

    Each of the four passes brings at most 65,536 counts to the driver.
    """
    if n < 1:
        return None
    order = F.col(key).bitwiseXOR(F.lit(-1 << 63))  # as unsigned bits, in order
    found = 0
    for shift in (48, 32, 16, 0):
        part = df if shift == 48 else df.where(F.shiftrightunsigned(order, shift + 16) == found)
        bins = part.groupBy(F.shiftrightunsigned(order, shift).bitwiseAND(0xFFFF).alias("bin")).count().collect()
        for row in sorted(bins, reverse=True):
            if n <= row["count"]:
                found = found << 16 | row["bin"]
                break
            n -= row["count"]
        else:
            return None
    return found - (1 << 63)


def weigh_documents(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``log_weight`` and ``draw``, the log weight with Gumbel noise.

    The noise hangs on the row's id and text, so a task that runs again draws
    the same.  ``draw`` is a whole number of millionths.  Columns of ``docs`` that
    have these two names are replaced.
    """
    ratios = fit_models(docs, labels, text)
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", text, F.lit("gumbel")), 11) + 0.5) / float(1 << 53)
    return docs.withColumn("log_weight", log_weight(F.col(text), ratios)) \
        .withColumn("draw", F.round((F.col("log_weight") - F.log(-F.log(chance))) * 1e6).cast("long"))


def least_draw(weighed: DataFrame, labels: DataFrame, count: int | None = None) -> int | None:
    """The smallest ``draw`` among the ``count`` largest (None if nothing is to be kept).

    Without ``count``, as many are kept as weigh at least what all but
    ``LOST`` of the held-out good documents weigh; without labels, all.
    Read ``weighed`` from a written table, as it is used several times.
    """
    if count is None:
        known = weighed.join(labels.where(good(labels) & held_out()).select("doc_id"), "doc_id", "left_semi")
        least = known.agg(F.percentile_approx("log_weight", LOST, 10_000)).first()[0]
        count = weighed.where(F.col("log_weight") >= (float("-inf") if least is None else least)).count()
    return nth_largest(weighed, "draw", count)


def resample(weighed: DataFrame, labels: DataFrame, count: int | None = None) -> DataFrame:
    """Keep the ``count`` rows with the largest ``draw``; rows equal to the last one stay too (see ``least_draw``)."""
    last = least_draw(weighed, labels, count)
    return weighed.where(F.lit(False) if last is None else F.col("draw") >= last)
