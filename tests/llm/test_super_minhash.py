"""SuperMinHash groups against a comparison of all pairs."""

import random

import numpy as np

from tests.llm.test_near_duplicates import expected, family, found
from tillroll.llm import families
from tillroll.llm import super_minhash as sm


def test_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(families, "BLOCK", 12)  # so that a family of sixty takes several blocks
    rng = random.Random(7)
    rows = [*family(rng, 100, 60, 120, 4), *family(rng, 300, 9, 40, 2), *family(rng, 400, 5, 11, 1)]
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "One  TWO\n"), (6, "two one"), (None, "one two"), (8, "same"), (8, "same"),
             (None, "nobody else"), (9, "a a a a a a a a"), (10, "a a a a a"), (11, "long " * 40_000), (12, " ".join(map(str, range(60_000))))]
    docs = spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "doc_id long, text string, class int, bands string")
    got = sm.near_copies(docs)
    assert found(got) == expected(rows, 85)
    assert all(r.kept == (r.doc.doc_id == r.component_id) for r in got.collect())
    assert sm.near_copies(docs.where("doc_id < 0")).count() == 0


def test_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(str(data_dir / folder / "documents.parquet")).select("doc_id", "text")
        assert found(sm.near_copies(docs)) == expected([tuple(r) for r in docs.collect()], 85)


def slow_signature(hashes):
    """One shingle after the other, all ranks of each."""
    best = [float("inf")] * sm.RANKS
    for value in hashes.tolist():
        order = list(range(sm.RANKS))
        for rank in range(sm.RANKS):
            draw = int(sm.mix(np.array([(value + (rank + 1) * 0x9E3779B97F4A7C15) % 2**64], np.uint64))[0])
            place = rank + ((draw >> 32) * (sm.RANKS - rank) >> 32)
            order[rank], order[place] = order[place], order[rank]
            best[order[rank]] = min(best[order[rank]], rank << 32 | draw & 0xFFFFFFFF)
    return best


def test_early_stop_changes_no_signature():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64)) for n in (1, 2, 30, 700, 0)]
    got = sm.signatures(sets)
    assert got[:4].tolist() == [slow_signature(own) for own in sets[:4]]
    assert (got[4] == got.max()).all()


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(2)
    pairs = []
    for _ in range(200):
        shared, a, b = (rng.integers(0, 1 << 63, n).astype(np.uint64) for n in (80, 10, 10))
        pairs += [np.concatenate([shared, a]), np.concatenate([shared, b])]
    got = sm.signatures(pairs)
    share = (got[::2] == got[1::2]).mean(axis=1)
    assert abs(share.mean() - 0.8) < 0.01
    assert share.std() < (0.8 * 0.2 / sm.RANKS) ** 0.5  # below that of independent hashes
