"""Token-id files with one zstandard dictionary for all documents.

Documents lie in ascending order of their key.  Each is compressed on its
own with a shared dictionary, which makes up for the little that one short
document tells a compressor.  A file is one block: a header with the
dictionary's hash, an index (key, number of ids and place of each document),
and the compressed documents.  One document is read by the index alone,
without unpacking its neighbours.

Layout of a block, little-endian: ``MAGIC``, dictionary hash (8 bytes), block
number (int64), bytes of an id (2 or 4) and number of documents (uint32
each); keys (int64), flags for NULL keys (uint8), numbers of ids (uint32) and
ends of the compressed documents (uint64), one for each document; the
documents; one zero byte.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tillroll.llm.library_tokens import load_encoder, slices
from tillroll.sources.storage import ensure_absent

MAGIC = b"TRIDS001"
HEAD = struct.Struct("<8s8sqII")
END = "\0"  # the text writer ends each row, and so each file, with it
BLOCK_IDS = 8_000_000  # a block is closed at the first document that reaches so many ids
LEVEL = 3


def dictionary_hash(dictionary: bytes) -> bytes:
    return hashlib.sha256(dictionary).digest()[:8]


def train_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary; the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:size]


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None


def pack_block(number: int, width: int, documents: list[tuple[int | None, int, bytes]], dictionary: bytes) -> bytes:
    """One file's bytes (but for the last) from ``(key, number of ids, compressed ids)``."""
    keys = np.array([key or 0 for key, _, _ in documents], "<i8")
    nulls = np.array([key is None for key, _, _ in documents], "u1")
    counts = np.array([count for _, count, _ in documents], "<u4")
    ends = np.cumsum([len(data) for _, _, data in documents]).astype("<u8")
    head = HEAD.pack(MAGIC, dictionary_hash(dictionary), number, width, len(documents))
    return b"".join([head, keys.tobytes(), nulls.tobytes(), counts.tobytes(), ends.tobytes(),
                     *[data for _, _, data in documents]])


class Block:
    """A block's index, and its documents one by one."""

    def __init__(self, data: bytes, dictionary: bytes):
        magic, known, self.number, self.width, n = HEAD.unpack_from(data)
        if magic != MAGIC or known != dictionary_hash(dictionary):
            raise ValueError("not a token file of this dictionary")
        at, arrays = HEAD.size, []
        for kind in ("<i8", "u1", "<u4", "<u8"):
            arrays.append(np.frombuffer(data, kind, n, at))
            at += arrays[-1].nbytes
        keys, nulls, self.counts, self.ends = arrays
        self.keys = [None if null else key for key, null in zip(keys.tolist(), nulls.tolist())]
        self.starts = np.cumsum(self.counts, dtype=np.int64) - self.counts  # ids before each document
        self._data = memoryview(data)[at:]
        self._unpack = zstandard.ZstdDecompressor(dict_data=_shared(dictionary))

    def ids(self, row: int) -> np.ndarray:
        """The ids of one document."""
        begin = int(self.ends[row - 1]) if row else 0
        data = self._unpack.decompress(self._data[begin:int(self.ends[row])], int(self.counts[row]) * self.width or 1)
        return np.frombuffer(data, f"<u{self.width}").astype("<u4")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    dictionary_size: int = 65_536,
    sample_documents: int = 1_000,
) -> None:
    """Encode whole texts and write their ids, in ascending order of ``key``.

    ``end_id`` follows each document, so a NULL or empty text has that one id.
    NULL keys come first; rows of equal keys all stay, ordered by text.  The
    dictionary is trained on about ``sample_documents`` random documents,
    however large the corpus (more would not improve a dictionary of this
    size).  Fails if ``path`` exists.
    """
    spark = docs.sparkSession
    ensure_absent(spark, path)
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    rows = docs.count()
    sample = docs.select("text").sample(min(1.0, sample_documents / max(1, rows)), seed=1).limit(2 * sample_documents)
    encoder = load_encoder(tokenizer_file)
    width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    end = np.array([end_id], "<u4").tobytes()

    def narrow(ids: bytes) -> bytes:
        return np.frombuffer(ids + end, "<u4").astype(f"<u{width}").tobytes()

    samples = [narrow(ids) for ids in encoder.encode([row.text for row in sample.toLocalIterator()])]
    dictionary = train_dictionary(samples, dictionary_size)
    spark.createDataFrame([(bytearray(dictionary),)], "value binary").select(F.col("value").cast("string")) \
        .coalesce(1).write.option("lineSep", END).text(f"{path}/dictionary")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        packer = zstandard.ZstdCompressor(level=LEVEL, dict_data=_shared(dictionary))
        number, ids_held, held = TaskContext.get().partitionId() << 32, 0, []
        for batch in batches:
            keys = iter(batch.column(0).to_pylist())
            for texts in slices(batch.column(1).to_pylist()):
                for ids in encoder.encode(texts):
                    data = narrow(ids)
                    held.append((next(keys), len(data) // width, packer.compress(data)))
                    ids_held += len(data) // width
                    if ids_held >= BLOCK_IDS:
                        yield pa.RecordBatch.from_pydict({"value": [pack_block(number, width, held, dictionary)]})
                        number, ids_held, held = number + 1, 0, []
        if held:
            yield pa.RecordBatch.from_pydict({"value": [pack_block(number, width, held, dictionary)]})

    (docs.repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", "text")
     .mapInArrow(blocks, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", END).option("maxRecordsPerFile", 1).text(f"{path}/blocks"))


def _read_blocks(spark: SparkSession, path: str) -> tuple[DataFrame, bytes]:
    files = spark.read.format("binaryFile")
    dictionary = bytes(files.load(f"{path}/dictionary").select("content").first()[0])[:-1]
    return files.load(f"{path}/blocks").where("length > 0").select("content"), dictionary


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The files' index: ``block``, ``doc_id``, ``start`` (ids before it in its block) and ``n_tokens``."""
    files, dictionary = _read_blocks(spark, path)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                block = Block(data.as_py(), dictionary)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.number] * len(block.keys), pa.int64()), pa.array(block.keys, pa.int64()),
                     pa.array(block.starts), pa.array(block.counts, pa.int64())],
                    names=["block", "doc_id", "start", "n_tokens"])

    return files.mapInArrow(index, "block long, doc_id long, start long, n_tokens long")


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents read back: the columns of the index and ``ids`` (little-endian 32-bit integers).

    With ``doc_ids``, only those documents are unpacked.
    """
    files, dictionary = _read_blocks(spark, path)
    wanted = None if doc_ids is None else frozenset(doc_ids)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                block = Block(data.as_py(), dictionary)
                rows = [row for row, key in enumerate(block.keys) if wanted is None or key in wanted]
                for at in range(0, len(rows), 500):
                    part = rows[at:at + 500]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([block.number] * len(part), pa.int64()),
                         pa.array([block.keys[row] for row in part], pa.int64()), pa.array(block.starts[part]),
                         pa.array(block.counts[part], pa.int64()),
                         pa.array([block.ids(row).tobytes() for row in part], pa.binary())],
                        names=["block", "doc_id", "start", "n_tokens", "ids"])

    return files.mapInArrow(documents, "block long, doc_id long, start long, n_tokens long, ids binary")


def block_starts(index: DataFrame) -> DataFrame:
    """Ids before each block in the whole set of files (one row per block, so one task orders them)."""
    totals = index.groupBy("block").agg(F.sum("n_tokens").alias("ids"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("block", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
