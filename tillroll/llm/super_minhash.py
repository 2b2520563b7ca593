"""Groups of near copies found by SuperMinHash signatures and confirmed on full sets.

A signature has ``RANKS`` components.  Every shingle of a document ranks all
components in a random order of its own, and each component keeps the lowest
rank it gets, with a random fraction (Ertl, "SuperMinHash", 2017).  One shingle
can't be first everywhere, so the share of equal components of two signatures
tells their similarity with less variance than independent hashes would.  Ranks
are dealt lowest first; once all components have one, no later rank counts.

Signatures are cut into bands.  Documents with an equal band are candidates,
and candidates are compared by their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import links_by_key
from tillroll.llm.families import Groups, TileSets, family_links, grouped_documents
from tillroll.llm.storage import stored
from tillroll.llm.words import BLANK_SEPARATED, mix, pack_ascending, set_digest, shingle_sets, unpack_ascending, word_slices

SHINGLE = 5
PERCENT = 85  # least similarity
BANDS, ROWS = 36, 6  # at a similarity of 0.85, one pair in 20 million has no equal band
RANKS = BANDS * ROWS
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``RANKS`` components for each set of distinct hashes (an empty set has the largest value everywhere)."""
    found = np.full(len(sets) * RANKS, _NONE)
    owner, hashes = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate([*sets, np.zeros(0, np.uint64)])
    order = None  # each shingle's components, those of later ranks behind those dealt
    for rank in range(RANKS):
        draw = mix(hashes + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        place = rank + ((draw >> np.uint64(32)) * np.uint64(RANKS - rank) >> np.uint64(32)).astype(np.int64)
        if order is None:
            component = place
        else:
            shingle = np.arange(len(hashes))
            component = order[shingle, place].astype(np.int64)
            order[shingle, place] = order[:, rank]
        np.minimum.at(found, owner * RANKS + component, np.uint64(rank << 32) | (draw & np.uint64(0xFFFFFFFF)))
        left = (found.reshape(-1, RANKS) == _NONE).any(axis=1)[owner]
        if not left.any():
            break
        if order is None or not left.all():
            owner, hashes = owner[left], hashes[left]
            if order is None:  # most long documents need no second rank, so this table stays small
                order, place = np.tile(np.arange(RANKS, dtype=np.uint8), (len(hashes), 1)), place[left]
                order[np.arange(len(hashes)), place] = 0
            else:
                order = order[left]
    return found.reshape(-1, RANKS)


def bands(signature: np.ndarray) -> np.ndarray:
    """Keys of the bands of each signature; equal bands at the same place have equal keys."""
    factors = mix(np.arange(1, RANKS + 1, dtype=np.uint64)) | np.uint64(1)
    return mix((mix(signature) * factors).reshape(-1, BANDS, ROWS).sum(axis=2, dtype=np.uint64)).view(np.int64)


def _sketch(texts: pa.Array) -> pa.Array:
    sizes, classes, keys = [], [], []
    for _, _, words in word_slices(texts, BLANK_SEPARATED):
        sets = list(shingle_sets(words, SHINGLE))
        sizes += map(len, sets)
        classes += map(set_digest, sets)
        keys += [key if len(own) else None for own, key in zip(sets, bands(signatures(sets)))]
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                                      names=["n_shingles", "class", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingle sets of a task's texts."""
    met = set()
    for batch in batches:
        for _, _, words in word_slices(batch.column(0), BLANK_SEPARATED):
            new = {kind: own for own in shingle_sets(words, SHINGLE) if (kind := set_digest(own)) and kind not in met}
            met.update(new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(new.keys(), pa.binary()), pa.array(map(len, new.values()), pa.int64()),
                 pa.array([pack_ascending(own >> np.uint64(8)) for own in new.values()], pa.binary())], names=["class", "size", "shingles"])


def _compare(tile: pa.Table, groups: Groups, asking: np.ndarray) -> None:
    """Link sets that have at least ``PERCENT`` of their shingles in common."""
    sizes, sets = tile["size"].to_numpy(), TileSets([unpack_ascending(own) for own in tile["shingles"].to_pylist()])
    for i in asking.tolist():
        likely = (100 * np.minimum(sizes, sizes[i]) >= PERCENT * np.maximum(sizes, sizes[i])) & (groups.of != groups.of[i])
        if likely.any():
            common = sets.common(i)
            groups.link(i, np.flatnonzero(likely & (100 * common >= PERCENT * (sizes + sizes[i] - common))))


def near_copies(docs: DataFrame, text: str = "text") -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of 0.85 or more.

    Returns for each row of ``docs`` its columns but for ``text`` in the struct
    ``doc``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable by links)
    and ``kept``, true for the document that has this id.  Words are runs between
    white space with A-Z in lower case.  A text of one to four words has one
    shingle; NULL and blank texts have none and are linked with nothing.  Rows
    without an id are kept only if nothing in their group has one.  Repeated
    rows stay rows of their own and are all kept or all dropped.
    """
    made = F.arrow_udf(_sketch, "n_shingles long, class binary, bands array<long>")(text)
    classes = stored(docs.select(F.struct(*[F.col(c) for c in docs.columns if c != text]).alias("doc"), made.alias("made"))
                     .select("doc", "made.*"), "signatures")
    keys = classes.where("class IS NOT NULL").select("class", "bands").dropDuplicates(["class"]) \
        .select(F.explode("bands").alias("key"), F.col("class").alias("node"))
    links = family_links(docs.select(text).mapInArrow(_sets, "class binary, size long, shingles binary"), links_by_key(keys), _compare)
    return grouped_documents(classes.drop("bands"), links) \
        .withColumn("kept", F.col("doc.doc_id").eqNullSafe(F.col("component_id")))
