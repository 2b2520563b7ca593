"""Prepare a training corpus: drop poor documents and near copies, then pack the rest.

Each stage takes a session, the documents that the stage before it kept, and
the folder of tables (for ``labels``).  ``run`` writes each stage's result to
shared storage and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import curve_packing, importance, near_duplicates, quality_rules
from tillroll.llm.queries import documents, labels, tokenizer_file
from tillroll.llm.storage import stored


def whole(docs: DataFrame) -> Column:
    """A document's columns in one struct, so that no other column can clash with them."""
    return F.struct(*[F.col(c) for c in docs.columns]).alias("doc")


def keep_target_like(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn by importance resampling."""
    known = labels(spark, sf_dir)
    weighed = importance.weigh_documents(docs.select(whole(docs), "doc_id", "text"), known)
    # Only weights are written; texts are weighed once more, which gives the same draws.
    last = importance.least_draw(stored(weighed.select("doc_id", "log_weight", "draw"), "weights"), known)
    return weighed.where(F.lit(False) if last is None else F.col("draw") >= last).select("doc.*")


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    measured = quality_rules.with_measures(docs.select(whole(docs), "doc_id", "lang", "text")).drop("text")
    return quality_rules.judge(stored(measured, "measured"), labels(spark, sf_dir)).where("kept").select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies; repeated rows stay once.

    The text's hash beside the id tells rows with equal or NULL ids apart.
    """
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    groups = near_duplicates.near_duplicates(docs.select(key.alias("doc_id"), "text"))
    first = groups.where(F.col("doc.doc_id") == F.col("component_id")).select(F.col("doc.doc_id").alias("key"))
    return docs.select(whole(docs), key.alias("key")).join(first, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 ids, a row for each piece of a document."""
    return curve_packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("importance resampling", keep_target_like),
    ("quality rules", keep_by_rules),
    ("near copies", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
