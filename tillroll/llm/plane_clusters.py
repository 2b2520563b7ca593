"""Exact k-means on vectors of 64 whole numbers, held as bit planes.

Bit b of all 64 components is packed into one 64-bit word.  The dot product of
two vectors is then a weighted sum of counts of bits that their planes share,
so distances are exact and a vector takes a few words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

COMPONENTS = 64
LARGEST = 1 << 27  # squared distances of smaller components fit 64 bits
ROWS = 20_000  # vectors measured at a time


def to_planes(numbers: np.ndarray) -> np.ndarray:
    """A row of bit planes for each row of 64 whole numbers, lowest bit first; the last plane is the sign."""
    width = int((numbers ^ (numbers >> 63)).max(initial=0)).bit_length() + 1
    planes = np.empty((len(numbers), width), np.uint64)
    for bit in range(width):
        planes[:, bit] = np.packbits((numbers >> bit & 1).astype(np.uint8), axis=1).view(np.uint64)[:, 0]
    return planes


def plane_weights(width: int) -> list[int]:
    """What a bit of each plane counts for (two's complement)."""
    return [1 << bit for bit in range(width - 1)] + [-(1 << width - 1)]


def dot_products(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Dot product of each row's vector with the one or the matching row of ``other``."""
    total = np.zeros(len(planes), np.int64)
    for i, a in enumerate(plane_weights(planes.shape[1])):
        for j, b in enumerate(plane_weights(other.shape[-1])):
            total += a * b * np.bitwise_count(planes[:, i] & other[..., j]).astype(np.int64)
    return total


def component_sums(planes: np.ndarray) -> np.ndarray:
    """Sum of all rows' vectors."""
    return sum(weight * np.unpackbits(np.ascontiguousarray(planes[:, bit]).view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
               for bit, weight in enumerate(plane_weights(planes.shape[1])))


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each row's nearest centroid (of equally near ones the first), and its squared distance."""
    if not len(planes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    own, every = dot_products(planes, planes), to_planes(centroids)
    distances = np.stack([own - 2 * dot_products(planes, one) for one in every], axis=1) + (centroids * centroids).sum(axis=1)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(planes)), cluster]


def _read(column: pa.Array) -> Iterator[np.ndarray]:
    """The planes of a column, in runs of rows.  Short rows are widened by repeating their sign."""
    for at in range(0, len(column), ROWS):
        rows = column.slice(at, ROWS).to_pylist()
        width = max(map(len, rows))
        yield np.frombuffer(b"".join([row + row[-8:] * ((width - len(row)) // 8) for row in rows]), np.uint64).reshape(len(rows), -1)


def _pack(vectors: pa.Array, scale: float) -> pa.Array:
    whole = pc.fill_null(pc.equal(pc.list_value_length(vectors), COMPONENTS), False)
    values = vectors.filter(whole).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, COMPONENTS)
    finite = np.isfinite(values).all(axis=1)  # a NULL component reads as NaN
    numbers = np.floor(values[finite] * scale)
    if (np.abs(numbers) >= LARGEST).any():
        raise ValueError(f"components times {scale} must stay below {LARGEST}")
    packed = np.full(len(vectors), None, object)
    packed[np.flatnonzero(whole.to_numpy(zero_copy_only=False))[finite]] = [row.tobytes() for row in to_planes(numbers.astype(np.int64))]
    return pa.array(packed, pa.binary())


def cluster_vectors(
    vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", clusters: int = 16, rounds: int = 3,
    scale: float = 64.0, seed: int = 1
) -> DataFrame:
    """Cluster vectors after turning each component into ``floor(scale * component)``.

    Vectors that are NULL, have a NULL or infinite component or another number
    of components than 64 are left out.  The first centroids are the vectors
    with the smallest SHA-256 of ``seed:key`` (equal keys: by their planes, a
    NULL key counts as empty text).  Each round moves every centroid to the
    rounded-down mean of the vectors nearest to it; one without vectors stays.

    Returns a row per vector: the other columns in the struct ``row``,
    ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia``
    (distances summed over the cluster and over all), and ``centroid``.
    Fewer vectors than ``clusters`` make as many clusters as vectors.  A task
    passes on one sum per cluster, however many vectors a cluster has.
    """
    planes = F.arrow_udf(lambda column: _pack(column, scale), "binary")(vector)
    packed = stored(vectors.select(F.struct(*[F.col(c) for c in vectors.columns if c != vector]).alias("row"), planes.alias("planes"))
                    .where("planes IS NOT NULL"), "bit-planes")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row")[key].cast("string"), F.lit("")))
    first = packed.orderBy(F.sha2(name, 256), "planes").limit(clusters).select("planes").collect()
    centroids = np.array([component_sums(np.frombuffer(planes, np.uint64).reshape(1, -1)) for planes, in first], np.int64).reshape(-1, COMPONENTS)
    for _ in range(rounds):
        for row in _sums(packed, centroids).collect():  # one for each cluster
            centroids[row.cluster] = [int(total) // row.vectors for total in row[2:]]

    def assign(column: pa.Array) -> pa.Array:
        found = [nearest(planes, centroids) for planes in _read(column)] or [nearest(np.zeros((0, 1), np.uint64), centroids)]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(part)) for part in zip(*found)], names=["cluster", "distance"])

    assigned = stored(packed.select("row", F.arrow_udf(assign, "cluster long, distance long")("planes").alias("found"))
                      .select("row", F.col("found.cluster").cast("int").alias("cluster"), "found.distance"), "clusters")
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    known = assigned.sparkSession.createDataFrame(
        [(number, total, sum(sums.values()), centroids[number].tolist()) for number, total in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(known), "cluster").select("row", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _sums(packed: DataFrame, centroids: np.ndarray) -> DataFrame:
    """For each centroid with vectors nearest to it: ``cluster``, ``vectors`` and the sum of each component."""
    names = [f"c{i}" for i in range(COMPONENTS)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), COMPONENTS), np.int64)
        for batch in batches:
            for planes in _read(batch.column(0)):
                cluster, _ = nearest(planes, centroids)
                for number in np.unique(cluster).tolist():
                    mine = planes[cluster == number]
                    counts[number] += len(mine)
                    sums[number] += component_sums(mine)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), *map(pa.array, sums[used].T)], names=["cluster", "vectors", *names])

    return packed.select("planes").mapInArrow(add, ", ".join(f"{name} long" for name in ["cluster", "vectors", *names])) \
        .groupBy("cluster").agg(F.sum("vectors").alias("vectors"), *[F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in names])
