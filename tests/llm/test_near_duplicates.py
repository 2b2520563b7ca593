"""Near-duplicate groups against a comparison of all pairs."""

import random
import re
from itertools import combinations

import numpy as np

from tillroll.llm import families, words
from tillroll.llm import near_duplicates as nd
from tillroll.llm.components import connected_components, links_by_key


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows, percent=75):
    """All pairs are compared; ids may repeat, so rows are joined by number."""
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        for shingle in s:
            holders.setdefault(shingle, []).append(i)
    for i, j in {pair for held in holders.values() for pair in combinations(held, 2)}:
        if find(i) != find(j) and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted(str((doc_id, len(sets[i]), least.get(find(i)))) for i, (doc_id, _) in enumerate(rows))


def found(df):
    return sorted(str((r.doc.doc_id, r.n_shingles, r.component_id)) for r in df.collect())


def family(rng, first, copies, words, edits):
    """Near copies of one text, each with some words replaced; many pairs lie on either side of the limit."""
    text = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    for n in range(copies):
        copy = list(text)
        for _ in range(rng.randrange(edits + 1)):
            copy[rng.randrange(words)] = f"x{rng.randrange(10**6)}"
        yield first + n, " ".join(copy)


def test_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(families, "BLOCK", 12)  # so that a family of sixty takes several blocks
    rng = random.Random(5)
    rows = [*family(rng, 100, 60, 80, 5), *family(rng, 300, 9, 30, 2), *family(rng, 400, 5, 7, 1)]
    passage = " ".join(f"p{i}" for i in range(60))
    rows += [(500 + n, f"{passage} " + " ".join(f"q{n}_{i}" for i in range(rng.choice([5, 19, 20, 21, 90])))) for n in range(25)]
    rows += [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "One  TWO\n"), (6, "two one"), (None, "one two"), (7, "É é"),
             (7, "é é"), (8, "same"), (8, "same"), (None, "nobody else"), (9, "a a a a a a a a"), (10, "a a a a a"), (11, "long " * 40_000)]
    docs = spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "doc_id long, text string, class int, component_id string")
    assert found(nd.near_duplicates(docs)) == expected(rows)


def test_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(str(data_dir / folder / "documents.parquet")).select("doc_id", "text")
        assert found(nd.near_duplicates(docs)) == expected([tuple(r) for r in docs.collect()])


def test_no_documents(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefix_grows_with_the_cost_of_candidates():
    rare = nd.prefix(np.full(100, 2, np.uint32), 100)
    common = nd.prefix(np.concatenate([np.full(26, 900), np.full(74, 901)]).astype(np.uint32), 100)
    assert rare[0] == 25 + rare[1] and common[0] == 25 + common[1]
    steep = nd.prefix(np.concatenate([np.full(26, 2), np.full(74, 10**6)]).astype(np.uint32), 100)
    assert steep == (26, 1) and common[1] > 1


def test_components(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    links += [(5, 5), (None, 3), (1, 0)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    root = {n: n for pair in links for n in pair if n is not None}
    for _ in root:
        for a, b in links:
            if a is not None:
                root[a] = root[b] = min(root[a], root[b])
    assert got == {n: r for n, r in root.items() if n != r}


def test_nodes_with_one_key_are_connected(spark):
    # A hot key spans all tasks.
    rows = [(1, n) for n in range(1000)] + [(n, 2000 + n // 2) for n in range(10, 30)] + [(40, 5000), (41, 5000)]
    links = links_by_key(spark.createDataFrame(rows, "key long, node long").repartition(16))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {n: 0 for n in range(1, 1000)}
    assert links_by_key(spark.createDataFrame([], "key long, node binary")).count() == 0


def test_packed_hashes_come_back():
    for values in ([], [0], [5, 5, 7], [0, 1 << 40, (1 << 56) - 1]):
        values = np.array(values, np.uint64)
        assert words.unpack_ascending(words.pack_ascending(values)).tolist() == values.tolist()
