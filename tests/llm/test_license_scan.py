"""Licence statements against a word-by-word search."""

import re

import pytest

from tillroll.llm.license_scan import NOTICES, PHRASES, scan_licenses
from tillroll.llm.queries import license_statements

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def expected(text):
    words = WORD.findall(lower(text))
    places = [(i, label) for phrase, label in PHRASES.items() for n in [len(phrase.split())]
              for i in range(len(words) - n + 1) if words[i:i + n] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(
        sorted({label for _, label in places}))


TEXTS = [None, "", " ", "cc", "cc by", "CC-BY-NC", "cc by nc cc by nc", "Released under the MIT License.",
         "under the MIT\nlicense, under the mit license and Apache License, Version 2.0", "é under the mit license é",
         "under the K mit license", "under the mit licenses", "word " * 30_000 + "cc by nc", "cc by nc"]


def test_phrases(spark):
    rows = [(7, text, n, "x") for n, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int, gram string")
    found = {r.doc.label: r for r in scan_licenses(docs).collect()}
    assert len(found) == len(TEXTS)
    for n, text in enumerate(TEXTS):
        r = found[n]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == expected(text), text
        assert set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} and 0 <= r.score <= 1


def test_notices_with_changed_words(spark):
    notice = next(t for t, label in NOTICES.items() if label == "bsd")
    words = notice.split()
    changed = " ".join(words[:6] + ["one", "two"] + words[6:12] + words[13:])
    docs = spark.createDataFrame([(1, "intro " + changed), (2, " ".join(words[:5]))], "doc_id long, text string")
    found = {r.doc.doc_id: (r.labels, r.n_base) for r in scan_licenses(docs).collect()}
    assert found == {1: ("bsd", 0), 2: ("", 0)}


def test_short_statements(spark):
    docs = spark.createDataFrame([(1, "Public domain, or CC0 and cc0"), (2, "public"), (3, None)], "doc_id long, text string")
    found = scan_licenses(docs, phrases={"cc0": "cc0", "or cc0 and": "long"}, notices={"public domain": "pd"}).collect()
    assert sorted((r.doc.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.labels) for r in found) == [
        (1, 6, 3, 2, 5, "cc0,long,pd"), (2, 1, 0, None, None, ""), (3, 0, 0, None, None, "")]
    with pytest.raises(ValueError):
        scan_licenses(docs, phrases={"--": "none"})


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    found = license_statements(spark, odd_dir).collect()
    key = lambda row: str(row)
    assert sorted([(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in found], key=key) \
        == sorted([(d.doc_id, *expected(d.text)) for d in docs], key=key)
