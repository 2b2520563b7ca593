"""Pack documents into training sequences along a space-filling curve.

Each document's ids are hashed and projected to three numbers.  The Hilbert
curve through that cube puts documents of like content near one another on a
line.  Documents are sorted along it and cut into sequences one after the
other, so a sequence holds neighbours and no room is lost between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.library_tokens import load_encoder, slices
from tillroll.llm.storage import stored
from tillroll.llm.words import mix
from tillroll.llm.worker_memory import free_large_buffers

BITS = 10  # cells along each side of the cube: 2 ** BITS
DIMENSIONS = 3
SPREAD = 0.25  # mean projections beyond this lie in the outermost cells


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places along the Hilbert curve of points given by their cells (a row each).

    Going from the coarsest halving of the cube to the finest, each point's
    sub-cube is named, and the finer bits are turned to the way the curve
    runs through it (Skilling, "Programming the Hilbert curve", 2004).
    """
    axes = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in axes:
            upper = (axis & bit) != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= turn
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    return keys


def curve_places(documents: list[np.ndarray], signs: np.ndarray) -> np.ndarray:
    """Hilbert keys of documents given by their ids; ``signs`` has a row of +1 and -1 for each id."""
    if not documents:
        return np.zeros(0, np.int64)
    lengths = np.array([len(ids) for ids in documents])
    # One sum over all documents for each number costs far less than a mean of each document.
    ids, starts = np.concatenate(documents), np.cumsum(lengths) - lengths
    sums = np.stack([np.add.reduceat(sign[ids], starts, dtype=np.float64) for sign in signs.T.copy()], axis=1)
    means = (sums / lengths[:, None]).astype(np.float32)
    cells = (means / SPREAD + 1) / 2 * (1 << BITS)
    return hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1))


def tail_lengths(length: int) -> list[int]:
    """Powers of two, largest first, that add up to ``length``."""
    return [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1]


def cut(documents: Iterator[tuple[int, int]], size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Cut ``(row, number of ids)`` into ``(row, start, length, sequence, offset)``.

    Sequences hold ``size`` ids.  What is left at the end fills sequences of
    powers of two, so none needs padding.
    """
    sequence, used, last = 0, 0, []
    for row, count in documents:
        start = 0
        while start < count:
            length = min(count - start, size - used)
            last.append((row, start, length))
            start, used = start + length, used + length
            if used == size:
                yield from _placed(last, [size], sequence)
                sequence, used, last = sequence + 1, 0, []
    yield from _placed(last, tail_lengths(used), sequence)


def _placed(pieces: list[tuple[int, int, int]], sizes: list[int], sequence: int):
    offset, sizes = 0, iter(sizes)
    size = next(sizes, 0)
    for row, start, length in pieces:
        while length:
            part = min(length, size - offset)
            yield row, start, part, sequence, offset
            start, length, offset = start + part, length - part, offset + part
            if offset == size:
                sequence, offset, size = sequence + 1, 0, next(sizes, 0)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048, text: str = "text"
) -> DataFrame:
    """Encode whole texts and pack them into sequences of ``size`` ids.

    ``end_id`` follows each document, so a NULL or empty text has that one
    id.  Returns one row per piece: the document's columns but for ``text`` in
    the struct ``doc``, ``start`` (its document's ids before it), ``length``,
    ``ids`` (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``
    and ``offset`` in the sequence.  Each id lies in one piece.  Repeated rows
    are packed as often as they come.
    """
    kept = [c for c in docs.columns if c != text]
    vocabulary = max(load_encoder(tokenizer_file).tokenizer.get_vocab_size(), end_id + 1)
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"

    @F.arrow_udf("ids binary, place long")
    def placed(texts: pa.Array) -> pa.Array:
        free_large_buffers()
        encoder, end = load_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        numbers = np.arange(1, vocabulary * DIMENSIONS + 1, dtype=np.uint64)
        signs = ((mix(numbers) >> np.uint64(63)).astype(np.float32) * 2 - 1).reshape(-1, DIMENSIONS)
        ids, places = [], [np.zeros(0, np.int64)]
        for part in slices(texts.to_pylist()):
            found = [np.frombuffer(data + end, "<u4") for data in encoder.encode(part)]
            places.append(curve_places(found, signs))
            ids.extend(data.astype(kind).tobytes() for data in found)
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(np.concatenate(places))],
                                          names=["ids", "place"])

    encoded = docs.select(F.struct(*kept, F.lit(None).cast("int").alias("_")).alias("doc") if not kept
                          else F.struct(*kept).alias("doc"), placed(F.col(text)).alias("encoded"))
    encoded = stored(encoded.select("doc", "encoded.*"), "encoded-documents")
    tie = F.xxhash64("ids", F.to_json("doc"))  # copies share a place; this spreads them over tasks
    ordered = encoded.withColumn("tie", tie).repartitionByRange("place", "tie").sortWithinPartitions("place", "tie")
    schema = encoded.select("doc").schema.simpleString().removeprefix("struct<").removesuffix(">")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_large_buffers()
        first = TaskContext.get().partitionId() << 32
        rows: dict[int, tuple] = {}

        def documents():
            number = 0
            for batch in batches:
                for doc, data in zip(batch.column(0), batch.column(1)):
                    rows[number] = (doc, np.frombuffer(data.as_py(), kind).astype("<u4"))
                    yield number, len(rows[number][1])
                    number += 1

        out: list[tuple] = []
        for row, start, length, sequence, offset in cut(documents(), size):
            for done in [known for known in rows if known < row]:
                del rows[done]
            doc, ids = rows[row]
            out.append((doc, start, length, ids[start:start + length].tobytes(), len(ids), first + sequence, offset))
            if len(out) == 2000:
                yield _batch(out)
                out = []
        if out:
            yield _batch(out)

    return ordered.select("doc", "ids").mapInArrow(
        pieces, schema.replace("doc:", "doc ", 1) +
        ", start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    docs, *columns = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array([doc.as_py() for doc in docs], docs[0].type),
         *[pa.array(column, pa.binary() if name == "ids" else pa.int64()) for name, column in
           zip(("start", "length", "ids", "doc_tokens", "sequence_id", "offset"), columns)]],
        names=["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
