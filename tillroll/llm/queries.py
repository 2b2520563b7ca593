"""The operators of this subpackage over a folder of Parquet tables.

Each function takes a session and a folder that holds ``documents``,
``labels`` and ``pages`` (one Parquet table each, named after it) and returns
its operator's result for the whole table, with texts reduced to counts and
digests.  Tokenizer files come from the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    curve_packing,
    filter_audit,
    importance,
    license_scan,
    near_duplicates,
    plane_clusters,
    prefix_tokens,
    quality_rules,
    super_minhash,
    token_files,
    warc_files,
)
from tillroll.llm.storage import stored
from tillroll.sources.storage import fresh_run_dir
from tillroll.tables import table_path


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents")).select(*(columns or "*"))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in each document."""
    found = license_scan.scan_licenses(documents(spark, tables_dir, "doc_id", "text"))
    return found.select("doc.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document and the text they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = documents(spark, tables_dir, "doc_id", "text").select("doc_id", prefix_tokens.encode("text", model).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(prefix_tokens.decode("ids", model).cast("binary"), 256).alias("decoded_sha256"),
    )


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, written and read back."""
    path = fresh_run_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, tables_dir, "doc_id", "text"), path,
                                  tokenizer_file("word_bpe_49k.json"), end_id=2)
    starts = token_files.block_starts(token_files.read_index(spark, path))
    read = token_files.read_tokens(spark, path).select("block", "doc_id", "start", "n_tokens",
                                                       F.crc32("ids").alias("ids_crc32"))
    return read.join(starts, "block").select("doc_id", (F.col("start") + F.col("before")).alias("start"),
                                             "n_tokens", "ids_crc32")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2048 ids, packed from documents along the curve."""
    pieces = curve_packing.pack_documents(documents(spark, tables_dir, "doc_id", "text"),
                                          tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return pieces.select("doc.doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages written to WARC archives and read back."""
    path = fresh_run_dir(spark, "archives")
    warc_files.write_archives(spark.read.parquet(table_path(tables_dir, "pages")), path)
    return warc_files.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "labels"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents kept by importance resampling, with their log weights."""
    known = labels(spark, tables_dir)
    weighed = importance.weigh_documents(documents(spark, tables_dir, "doc_id", "text"), known).drop("text")
    return importance.resample(stored(weighed, "weighed"), known).select("doc_id", "log_weight", F.lit(True).alias("kept"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts, and whether the quality rules keep it."""
    measured = quality_rules.with_measures(documents(spark, tables_dir, "doc_id", "lang", "text")).drop("text")
    return quality_rules.judge(stored(measured, "measured"), labels(spark, tables_dir)).select(
        "doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols", "measures.n_dup_lines",
        "measures.n_repeat_words", "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir, "doc_id", "text")) \
        .select("doc.doc_id", "n_shingles", "component_id")


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's cluster, exact distance and final centroid."""
    found = plane_clusters.cluster_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select("row.vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document filter removes in each language, for every order of the filters."""
    judged = filter_audit.judge(documents(spark, tables_dir, "doc_id", "lang", "text"), F.coalesce("lang", F.lit("")))
    known = labels(spark, tables_dir).groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return filter_audit.audit(judged.join(known, "doc_id", "left"),
                              {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})


def near_copies_by_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of close copies, and whether it is the one to keep."""
    return super_minhash.near_copies(documents(spark, tables_dir, "doc_id", "text")) \
        .select("doc.doc_id", "n_shingles", "component_id", "kept")
