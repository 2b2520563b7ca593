"""The filter audit against filters applied one after the other."""

import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from tillroll.llm import filter_audit
from tillroll.llm.queries import audited_filters


def fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


def expected(docs, labels):
    """``docs`` are (id, lang, text), ``labels`` maps ids to (quality, toxic)."""
    least = {}
    for doc_id, _, text in docs:
        if doc_id is not None:
            least[text or ""] = min(doc_id, least.get(text or "", doc_id))
    parts = defaultdict(list)
    for doc_id, lang, text in docs:
        found = fails(text or "") | {"E": doc_id is not None and doc_id > least[text or ""]}
        parts[lang or ""].append((found, *labels.get(doc_id, (None, None))))
    rows = {}
    for part, judged in parts.items():
        shapley = defaultdict(int)
        for order in permutations("ABCDE"):
            left = judged
            for step, name in enumerate(order, 1):
                gone, before = [d for d in left if d[0][name]], len(left)
                left = [d for d in left if not d[0][name]]
                shapley[name] += len(gone)
                failing = [d for d in judged if d[0][name]]
                rows[part, "".join(order), step] = [len(left), before - len(left), len(failing) - len(gone),
                                                    sum(sum(d[0].values()) == 1 for d in failing),
                                                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
        for (own, order, step), row in rows.items():
            if own == part:
                row.append(shapley[order[step - 1]])
    return rows


def found(df):
    rows = df.collect()
    assert df.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    got = {tuple(r[:3]): list(r[3:]) for r in rows}
    assert len(got) == len(rows)
    return got


def test_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        path = str(data_dir / folder)
        docs = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang", "text").collect()
        labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
        assert found(audited_filters(spark, path)) == expected(docs, labels)


def test_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(120))
    docs = [(1, "x", long), (2, "x", long), (2, "x", long), (None, "x", long), (3, None, None), (4, "", ""), (5, "", "A É Ü"), (6, "y", "$ " * 100_000),
            (7, "y", long + " A" * 90), (8, "y", " ".join(["a b c d e"] * 30)), (9, "y", " \n\t")]
    table = spark.createDataFrame([(a, b, c, 1, "z") for a, b, c in docs], "doc_id long, lang string, text string, failed int, part string")
    tags = {"good_lost": F.lit(False), "toxic_lost": F.lit(True)}
    audit = lambda rows: found(filter_audit.audit(filter_audit.judge(rows, F.coalesce("lang", F.lit(""))), tags))
    assert audit(table) == expected(docs, {doc_id: (0, 1) for doc_id, _, _ in docs})
    assert audit(table.where("doc_id < 0")) == {}
