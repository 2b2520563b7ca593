"""K-means on bit planes against plain arithmetic on whole numbers."""

import math
from hashlib import sha256

import numpy as np

from tillroll.llm import plane_clusters as pc
from tillroll.llm.queries import clustered_vectors


def expected(rows, clusters=16, rounds=3):
    kept = [(key, [math.floor(64 * x) for x in v]) for key, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))

    def assign():
        return [min((distance(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            mine = [v for (_, v), (_, cluster) in zip(kept, found) if cluster == n]
            if mine:
                centroids[n] = [sum(column) // len(mine) for column in zip(*mine)]
    found = assign()
    total = sum(d for d, _ in found)
    return sorted((key, n, d, sum(e for e, m in found if m == n), total, sha256(",".join(map(str, centroids[n])).encode()).hexdigest())
                  for (key, _), (d, n) in zip(kept, found))


def test_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        path = str(data_dir / folder)
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{path}/embeddings.parquet").collect()]
        assert sorted(tuple(r) for r in clustered_vectors(spark, path).collect()) == expected(rows)


def test_odd_vectors(spark):
    flat = [0.5] * 64
    rows = [(1, flat), (2, flat), (3, None), (4, []), (5, flat[:63]), (6, [None] + flat[1:]), (7, [math.inf] + flat[1:]),
            (8, [math.nan] * 64), (9, [-3000.25] + flat[1:]), (10, [i / 7 - 5 for i in range(64)]), (11, flat + flat)]
    vectors = spark.createDataFrame([(k, v, k, "x") for k, v in rows], "vec_id long, embedding array<double>, cluster int, planes string")
    got = pc.cluster_vectors(vectors, clusters=3).collect()
    assert sorted((r.row.vec_id, r.cluster, r.distance, r.cluster_inertia, r.inertia) for r in got) == [r[:5] for r in expected(rows, clusters=3)]
    assert all(r.row.cluster == r.row.vec_id for r in got)
    assert pc.cluster_vectors(vectors.where("vec_id < 0")).count() == 0
    assert pc.cluster_vectors(vectors.where("vec_id = 3")).count() == 0


def test_planes_give_exact_products():
    rng = np.random.default_rng(3)
    for limit in (1, 2, 64, 1 << 26):
        a, b = rng.integers(-limit, limit, (20, 64)), rng.integers(-limit, limit, (20, 64))
        assert (pc.dot_products(pc.to_planes(a), pc.to_planes(b)) == (a * b).sum(axis=1)).all()
        assert (pc.component_sums(pc.to_planes(a)) == a.sum(axis=0)).all()
