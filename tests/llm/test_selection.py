"""Importance resampling, quality rules, fingerprints and the whole pipeline.  All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import fingerprints as fp
from tillroll.llm import importance, quality_rules
from tillroll.llm.queries import judged_documents, resampled_documents


def corpus(rng, n, stratum="en"):
    """Plain sentences, and a fifth of texts whose every word carries a mark."""
    words = [f"{a}{b}" for a in ("ra", "to", "mi", "sel", "un") for b in ("ne", "ko", "di", "var", "us", "pe")]
    for doc_id in range(n):
        bad = doc_id % 5 == 0
        text = [rng.choice(words) + (rng.choice(["***", "$$$"]) if bad else "") for _ in range(rng.randrange(60, 200))]
        yield doc_id, " ".join(text), stratum, int(not bad)


@pytest.fixture(scope="module")
def docs(spark):
    rows = list(corpus(random.Random(1), 3000))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").repartition(4).cache()


def test_resampling_on_held_out_labels(docs):
    labels = docs.select("doc_id", "quality")
    weighed = importance.weigh_documents(docs.drop("quality"), labels).drop("text").cache()
    kept = {r.doc_id for r in importance.resample(weighed, labels).collect()}
    held = labels.where(importance.held_out()).collect()
    good, bad = [r.doc_id in kept for r in held if r.quality], [r.doc_id in kept for r in held if not r.quality]
    assert sum(good) >= 0.98 * len(good) and sum(bad) <= 0.02 * len(bad)
    draws = sorted((r.draw for r in weighed.collect()), reverse=True)
    assert {r.draw for r in importance.resample(weighed, labels, 100).collect()} == set(draws[:100])


def test_weights_by_a_plain_count(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice(["ra", "to", "mi", "sel"] if i % 2 else ["mi", "un", "sel"]) for _ in range(30)), i % 2) for i in range(40)]
    grams = lambda text: [*text.split(), *[(a, b) if a != b else "again" for a, b in zip(text.split(), text.split()[1:])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("noise", F.lit("kept"))
    fitted = {r.doc_id for r in docs.where("quality = 1").where(~importance.held_out()).collect()}
    raw, target = Counter(), Counter()
    for doc_id, text, _ in rows:
        raw.update(grams(text))
        target.update(grams(text) if doc_id in fitted else [])
    chance = lambda gram: (raw[gram] + 1) / (raw.total() + importance.SLOTS)
    ratio = lambda gram: math.log((target[gram] + importance.PRIOR * chance(gram)) / (target.total() + importance.PRIOR)) - math.log(chance(gram))
    for r in importance.weigh_documents(docs.drop("quality"), docs.select("doc_id", "quality")).collect():
        assert r.log_weight == pytest.approx(sum(map(ratio, grams(r.text)))) and r.noise == "kept"


def test_toxic_documents_are_no_good_examples(docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (1 - F.col("quality")).alias("toxic"))
    weighed = importance.weigh_documents(docs.drop("quality"), labels).drop("text").cache()
    kept = {r.doc_id for r in importance.resample(weighed, labels).collect()}
    toxic = [r.doc_id in kept for r in labels.where(importance.held_out() & (F.col("toxic") == 1)).collect()]
    assert sum(toxic) <= 0.02 * len(toxic)


def test_nth_largest(spark):
    values = [0, -1, 5, 5, 5, 2**62, -2**62, 7, -3, 2**40]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    ordered = sorted(values, reverse=True)
    assert [importance.nth_largest(df, "v", n) for n in range(1, 11)] == ordered
    assert importance.nth_largest(df, "v", 0) is None and importance.nth_largest(df, "v", 11) is None


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures(spark):
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "a b c a b c", "a b c\na b c\n\n \n \r\nx", "é 中 é 中 é | <b>", "x y z " * 9000,
             "a\x0bb\x0cc d", "\n\na\n\na\n"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "doc_id long, text string")
    for r in quality_rules.with_measures(rows).collect():
        m = r.measures
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == counts(r.text), r.text


def test_binomial_tail(spark):
    exact = lambda x, n, p: sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(x + 1))
    cases = [(0, 50, 0.1), (3, 50, 0.1), (12, 400, 0.05), (0, 1, 0.5)]
    for x, n, p in cases:
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(x).cast("long"), F.lit(n).cast("long"), p).alias("t")).first().t
        assert got == pytest.approx(exact(x, n, p), rel=1e-9)


def test_rules_need_enough_labels(spark, docs):
    few = docs.withColumn("lang", F.when(F.col("doc_id") < 100, "xx").when(F.col("doc_id") < 120, None).otherwise("en"))
    measured = quality_rules.with_measures(few).drop("text", "quality").cache()
    judged = quality_rules.judge(measured, docs.select("doc_id", "quality")).select("doc_id", "lang", "kept").collect()
    assert all(r.kept == (r.doc_id % 5 != 0) for r in judged if r.lang == "en")
    assert all(r.kept for r in judged if r.lang != "en")  # too few labels to prove any cutoff


def test_fingerprints(spark):
    rng = random.Random(4)
    words = [str(rng.random()) for _ in range(3000)]
    a, b = " ".join(words[:2000]), " ".join(words[1000:])
    rows = spark.createDataFrame([(a, b), ("x y", "x  Y\n"), ("", None), ("x", "")], "a string, b string")
    sketched = rows.select(fp.sketch("a").alias("a"), fp.sketch("b").alias("b"), F.concat_ws(" ", "a", "b").alias("both"))
    far, same, empty, half = sketched.select(
        fp.resemblance("a", "b").alias("alike"), fp.containment("a", "b").alias("within"), fp.distinct_shingles("a").alias("n"),
        (fp.fingerprint("a") == fp.fingerprint("b")).alias("equal")).collect()
    assert abs(far.alike - 1 / 3) < 0.15 and abs(far.within - 0.5) < 0.2 and abs(far.n - 1996) < 600 and not far.equal
    assert (same.alike, same.equal, same.n) == (1, True, 1) and (empty.alike, empty.equal) == (1, True) and half.alike == 0
    parts = sketched.limit(1).select(F.explode(F.array("a", "b")).alias("sketch")).withColumn("key", F.lit(1))
    whole = sketched.limit(1).select(fp.merged("a", "b").alias("s")).first().s
    assert fp.merge_sketches(parts.union(parts), "key").first().sketch == whole


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tables(spark, data_dir, folder):
    sf = str(data_dir / folder)
    docs = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").collect()
    judged = judged_documents(spark, sf).collect()
    assert sorted(str((d.doc_id, *counts(d.text))) for d in docs) == sorted(str(tuple(r)[:6]) for r in judged)
    assert all(not (r.base_failed and r.kept) for r in judged)
    assert 0 < resampled_documents(spark, sf).count() <= len(docs)


def test_pipeline_stages(spark, data_dir):
    sf = str(data_dir / "odd")
    docs = spark.read.parquet(f"{sf}/documents.parquet")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and 0 < docs.count() <= before
        before = docs.count()
    assert docs.distinct().count() == before
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf).agg(F.count_distinct("doc.doc_id")).first()[0] == docs.select("doc_id").where("doc_id is not null").distinct().count()


def test_pipeline_without_documents(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        table = spark.read.parquet(str(data_dir / "sf0.001" / f"{name}.parquet"))
        table.limit(0).withColumn("draw", F.lit(1)).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_nothing_to_select_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert importance.resample(importance.weigh_documents(none, labels), labels).count() == 0
    assert quality_rules.judge(quality_rules.with_measures(none), labels).count() == 0
