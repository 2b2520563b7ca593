"""Exact Jaccard join of documents on word shingles, for groups of near copies.

Documents with equal shingle sets form one class, and classes are compared.

1. Shingle hashes are counted over the whole corpus.  A class stays only if
   enough of its shingles occur elsewhere for it to have a partner at all.
2. A class's shingles are ordered from the rarest on.  Two sets that are alike
   share some of their first ones: at least one in the shortest prefix, and
   one more for each shingle that both prefixes are longer.  Where a short
   prefix would bring many candidates, it is lengthened and more shared
   shingles are asked for before two sets are compared.
3. Classes that share a prefix shingle, directly or through others, form a
   family, and families are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import links_by_key
from tillroll.llm.families import Groups, TileSets, family_links, grouped_documents
from tillroll.llm.storage import stored
from tillroll.llm.words import BLANK_SEPARATED, pack_ascending, set_digest, shingle_sets, unpack_ascending, word_slices

SHINGLE = 5
PERCENT = 75  # least similarity
CHUNK_SHINGLES = 1_000_000
CHUNK_SETS = 60_000  # sets of a chunk are numbered in 16 bits
RANGE_SHINGLES = 2_000_000  # shingles of a range of hashes, which one call counts
MOST_SHARED = 8  # most prefix shingles that two sets must share
COMPARE_COST = 1 / 16  # cost of comparing a shingle, against finding one candidate


def shingle_classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc`` (all columns but ``text``), ``n_shingles`` and the ``class`` of its shingle set (NULL if empty)."""

    def classes(texts: pa.Array) -> pa.Array:
        sets = [(len(s), set_digest(s)) for _, _, words in word_slices(texts, BLANK_SEPARATED) for s in shingle_sets(words, SHINGLE)]
        return pa.StructArray.from_arrays([pa.array([n for n, _ in sets], pa.int64()), pa.array([c for _, c in sets], pa.binary())],
                                          names=["n", "class"])

    found = docs.select(F.struct(*[F.col(c) for c in docs.columns if c != text]).alias("doc"), F.arrow_udf(classes, "n long, class binary")(text).alias("set"))
    return found.select("doc", F.col("set.n").alias("n_shingles"), "set.class")


def _chunks(docs: DataFrame, text: str, bits: int) -> DataFrame:
    """Shingle sets of many documents at a time, dealt out by the first ``bits`` bits of hashes.

    Hashes are cut to 56 bits.  A row has a chunk's distinct ``hashes`` within
    a range, how many sets hold each (``counts``), and which (``sets``).  The
    row of the chunk's first range also lists the sets' ``classes`` and ``sizes``.
    """
    edges = np.arange(1 << bits, dtype=np.uint64) << np.uint64(56 - bits)

    def rows(number: int, held: dict[bytes, np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in held.values()], np.uint32)
        hashes, sets = np.concatenate(list(held.values())), np.repeat(np.arange(len(held), dtype=np.uint16), sizes)
        order = np.argsort(hashes, kind="stable")
        hashes, sets = hashes[order], sets[order]
        first = np.flatnonzero(np.concatenate(([True], hashes[1:] != hashes[:-1])))
        counts = np.diff(np.append(first, len(hashes))).astype(np.uint16)
        at = np.append(np.searchsorted(hashes[first], edges), len(first))
        ends = np.append(first, len(hashes))[at]
        parts = [(b, i, j) for b, (i, j) in enumerate(zip(at, at[1:])) if b == 0 or j > i]
        meta = lambda data: [data] + [None] * (len(parts) - 1)
        return pa.RecordBatch.from_pydict({
            "bucket": pa.array([b for b, _, _ in parts], pa.int32()), "chunk": pa.array([number] * len(parts), pa.int64()),
            "hashes": [pack_ascending(hashes[first[i:j]]) for _, i, j in parts],
            "counts": [counts[i:j].tobytes() for _, i, j in parts],
            "sets": [sets[ends[b]:ends[b + 1]].tobytes() for b, _, _ in parts],
            "classes": pa.array(meta(b"".join(held)), pa.binary()), "sizes": pa.array(meta(sizes.tobytes()), pa.binary())})

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total, held = TaskContext.get().partitionId() << 32, 0, {}
        for batch in batches:
            for _, _, words in word_slices(batch.column(0), BLANK_SEPARATED):
                for shingles in shingle_sets(words, SHINGLE):
                    kind = set_digest(shingles)
                    if kind is None or kind in held:
                        continue
                    held[kind] = shingles >> np.uint64(8)
                    total += len(shingles)
                    if total >= CHUNK_SHINGLES or len(held) == CHUNK_SETS:
                        yield rows(number, held)
                        number, total, held = number + 1, 0, {}
        if held:
            yield rows(number, held)

    return docs.select(text).mapInArrow(
        chunks, "bucket int, chunk long, hashes binary, counts binary, sets binary, classes binary, sizes binary")


def _values(column: pa.ChunkedArray, kind) -> list[np.ndarray]:
    return [np.frombuffer(data, kind) for data in column.to_pylist()]


def _shared(table: pa.Table) -> pa.Table:
    """Of one range of hashes, those that several sets hold, and how many (``known``, 65,535 at most)."""
    hashes = [unpack_ascending(data) for data in table["hashes"].to_pylist()]
    counts, sets = _values(table["counts"], np.uint16), _values(table["sets"], np.uint16)
    every = np.concatenate(hashes)
    distinct, place = np.unique(every, return_inverse=True)
    known = np.bincount(place, weights=np.concatenate(counts), minlength=len(distinct)).clip(max=65_535).astype(np.uint16)[place]
    out, at = {"hashes": [], "known": [], "sets": []}, 0
    for h, c, s in zip(hashes, counts, sets):
        k = np.repeat(known[at:at + len(h)], c)
        at += len(h)
        out["hashes"].append(pack_ascending(np.repeat(h, c)[k > 1]))
        out["known"].append(k[k > 1].tobytes())
        out["sets"].append(s[k > 1].tobytes())
    return pa.table({"chunk": table["chunk"], **out, "classes": table["classes"], "sizes": table["sizes"]})


def prefix(known: np.ndarray, size: int) -> tuple[int, int]:
    """Length of a set's prefix among its shared shingles, and how many of it two sets must share.

    ``known`` says how many sets hold each shared shingle, rarest first;
    shingles of no other set come before them.  A set that shares ``k``
    prefix shingles with another is found ``k`` times, so at most
    ``sum(known) / k`` candidates share as many.  The cheapest ``k`` is taken.
    """
    own, least = size - len(known), -(-PERCENT * size // 100)
    lengths = [size - least + k - own for k in range(1, min(MOST_SHARED, least) + 1)]
    total = np.concatenate(([0], np.cumsum(known, dtype=np.int64)))
    costs = [total[min(length, len(known))] * (1 + COMPARE_COST * size / k) for k, length in enumerate(lengths, 1)]
    k = int(np.argmin(costs))
    return min(lengths[k], len(known)), k + 1


def _candidates(table: pa.Table) -> pa.Table:
    """The sets of one chunk that may have a partner, with shared shingles ordered from the rarest on."""
    first = next(i for i, data in enumerate(table["classes"].to_pylist()) if data is not None)
    classes, sizes = table["classes"][first].as_py(), np.frombuffer(table["sizes"][first].as_py(), np.uint32)
    hashes = np.concatenate([unpack_ascending(data) for data in table["hashes"].to_pylist()])
    known, sets = (np.concatenate(_values(table[name], np.uint16)) for name in ("known", "sets"))
    enough = np.bincount(sets, minlength=len(sizes)) * 100 >= PERCENT * sizes.astype(np.int64)
    keep = enough[sets]
    hashes, known, sets = hashes[keep], known[keep], sets[keep]
    order = np.lexsort((hashes, known, sets))
    hashes, known, sets = hashes[order], known[order], sets[order]
    out = []
    for number in np.flatnonzero(enough).tolist():
        lo, hi = np.searchsorted(sets, [number, number + 1])
        length, shared = prefix(known[lo:hi], int(sizes[number]))
        out.append((classes[16 * number:16 * number + 16], int(sizes[number]), hashes[lo:hi].tobytes(), max(0, length), shared))
    names, kinds = ("class", "size", "shingles", "prefix", "shared"), (pa.binary(), pa.int64(), pa.binary(), pa.int32(), pa.int32())
    return pa.table({name: pa.array([row[i] for row in out], kind) for i, (name, kind) in enumerate(zip(names, kinds))})


def _compare(tile: pa.Table, groups: Groups, asking: np.ndarray) -> None:
    """Link sets that share enough of their prefixes and are then found to be alike."""
    sizes, shared = tile["size"].to_numpy(), tile["shared"].to_numpy()
    sets = TileSets(_values(tile["shingles"], np.uint64))
    prefixes = [own[:length] for own, length in zip(sets.sets, tile["prefix"].to_pylist())]
    holder = np.repeat(np.arange(len(tile)), [len(p) for p in prefixes])
    begun = np.searchsorted(sets.distinct, np.concatenate(prefixes))
    order = np.argsort(begun, kind="stable")
    holder, posting = holder[order], np.searchsorted(begun[order], np.arange(len(sets.distinct) + 1))
    for i in asking.tolist():
        own = np.searchsorted(sets.distinct, prefixes[i])
        met = np.concatenate([holder[posting[t]:posting[t + 1]] for t in own.tolist()] or [holder[:0]])
        likely = (np.bincount(met, minlength=len(tile)) >= np.minimum(shared, shared[i])) & (groups.of != groups.of[i])
        if likely.any():
            common = sets.common(i)
            groups.link(i, np.flatnonzero(likely & (100 * common >= PERCENT * (sizes + sizes[i] - common))))


def _first(shingles: pa.Array, lengths: pa.Array) -> pa.Array:
    """The prefixes of sets as lists."""
    return pa.array([np.frombuffer(data, np.int64, length) for data, length in zip(shingles.to_pylist(), lengths.to_pylist())],
                    pa.list_(pa.int64()))


def class_links(docs: DataFrame, shingles: int, text: str = "text") -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the classes that similar pairs connect.

    ``shingles`` is their number in all documents, which decides how finely the work is divided.
    """
    bits = max(8, (shingles // RANGE_SHINGLES).bit_length())
    kept = "hashes binary, known binary, sets binary, classes binary, sizes binary"
    candidates = stored(
        _chunks(docs, text, bits)
        .groupBy("bucket").applyInArrow(_shared, f"chunk long, {kept}")
        .groupBy("chunk").applyInArrow(_candidates, "class binary, size long, shingles binary, prefix int, shared int"),
        "candidates")  # a class may come from several chunks
    begun = candidates.select(F.explode(F.arrow_udf(_first, "array<long>")("shingles", "prefix")).alias("key"), F.col("class").alias("node"))
    return family_links(candidates, links_by_key(begun), _compare)


def near_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of 0.75 or more.

    Returns for each row of ``docs`` its columns but for ``text`` in the struct
    ``doc``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by
    links.  Words are runs between white space with A-Z in lower case.  A text
    of one to four words has one shingle; NULL and blank texts have none and
    are linked with nothing.  Repeated rows and ids stay rows of their own.
    NULL ids are never the smallest.
    """
    classes = stored(shingle_classes(docs, text), "shingle-classes")
    shingles = classes.agg(F.sum("n_shingles")).first()[0] or 0
    return grouped_documents(classes, class_links(docs, shingles, text))
