"""What each of several document filters removes, whatever order they run in.

A filter late in a chain seems to remove little, because others were there
before it.  Every document is therefore judged by all filters at once and
counted by the set of those it fails.  From these few counts follows what is
left after any set of filters, and so what each step of each order does.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hot_keys import join_by_frequency
from tillroll.llm.storage import stored
from tillroll.llm.words import WHITE_SPACE, byte_values, text_bytes, word_slices

#: Documents fail A below 100 words, B with less than 80% different words, C with over 10% capitals,
#: D with one of the signs, and E as a copy of a document with a smaller id.
FILTERS = "ABCDE"
SIGNS = b"#$%&*|"
_WORDS = byte_values(WHITE_SPACE, lower=False)
_SIGN = np.isin(np.arange(256), list(SIGNS))
_CAPITAL = np.isin(np.arange(256), range(65, 91))
_CHARACTER = np.arange(256) & 0xC0 != 0x80  # bytes that begin a code point


def _failed_by_text(texts: pa.Array) -> pa.Array:
    """Bits 0 to 3 are set where a text fails the filters A to D."""
    data, offsets = text_bytes(texts)
    failed = np.zeros(len(texts), np.int32)
    for row, to, words in word_slices(texts, _WORDS):
        part, ends = data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row]
        per_text = lambda marked: np.diff(np.concatenate(([0], np.cumsum(marked[part], dtype=np.int64)))[ends])
        count = np.diff(words.first)
        text = np.repeat(np.arange(to - row), count)
        order = np.lexsort((words.hashes, text))
        hashes, text = words.hashes[order], text[order]
        new = np.ones(len(text), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        distinct = np.bincount(text[new], minlength=to - row)
        failed[row:to] = ((count < 100) | (100 * distinct < 80 * count) << 1
                          | (100 * per_text(_CAPITAL) > 10 * per_text(_CHARACTER)) << 2 | (per_text(_SIGN) > 0) << 3)
    return pa.array(failed)


def judge(docs: DataFrame, part: Column, text: str = "text") -> DataFrame:
    """Apply all filters to whole texts: ``doc_id``, ``part`` and ``failed``, with a bit for each filter that fails.

    A NULL text is empty.  Documents without an id are copies of none, and
    none are copies of them; rows with equal ids are no copies of each other.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    judged = stored(docs.select("doc_id", part.alias("part"), F.unhex(F.md5(body)).alias("digest"),
                                F.arrow_udf(_failed_by_text, "int")(text).alias("failed")), "judged")
    first = judged.groupBy("digest").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first")).where("copies > 1")
    copies = join_by_frequency(judged, first, "digest", "copies", judged.count(), "left")
    return copies.select("doc_id", "part", F.when(F.col("doc_id") > F.col("first"), F.col("failed") + 16).otherwise(F.col("failed")).alias("failed"))


def survivors(masks: np.ndarray, counts: np.ndarray, filters: int) -> np.ndarray:
    """Row ``s`` sums the ``counts`` of all cells that pass every filter of the set ``s``.

    ``masks`` says which filters a cell fails.  All sets are walked in Gray-code
    order, so each step turns one filter on or off.  Every cell keeps the
    number of active filters it fails, and only cells whose number leaves or
    reaches 0 change the running sums.
    """
    states = np.zeros((1 << filters, counts.shape[1]), np.int64)
    failures, running, active = np.zeros(len(masks), np.int64), counts.sum(axis=0), 0
    states[0] = running
    for step in range(1, 1 << filters):
        bit = step & -step
        active ^= bit
        hit = masks & bit != 0
        if active & bit:
            running = running - counts[hit & (failures == 0)].sum(axis=0)
            failures[hit] += 1
        else:
            failures[hit] -= 1
            running = running + counts[hit & (failures == 0)].sum(axis=0)
        states[active] = running
    return states


def _steps(masks: np.ndarray, counts: np.ndarray, names: str) -> Iterator[tuple]:
    """Each step of each order: order, step, kept, removed, redundant, unique fails, removed by tag, Shapley sum."""
    states = survivors(masks, counts, len(names))
    orders = ["".join(order) for order in permutations(names)]
    rows, total = [], dict.fromkeys(names, 0)
    for order in orders:
        before = 0
        for step, name in enumerate(order, 1):
            bit = 1 << names.index(name)
            removed = states[before] - states[before | bit]
            failing = states[0][0] - states[bit][0]
            others = len(states) - 1 - bit
            unique = states[others][0] - states[-1][0]
            rows.append((order, step, name, states[before | bit][0], removed[0], failing - removed[0], unique, *removed[1:]))
            total[name] += removed[0]
            before |= bit
    for order, step, name, *found in rows:
        yield order, step, *map(int, found), int(total[name])


def audit(judged: DataFrame, tags: dict[str, Column], names: str = FILTERS) -> DataFrame:
    """Follow every order of the filters in each part of the documents.

    ``judged`` has ``part`` and ``failed`` (see ``judge``).  Returns a row for each
    part, ``filter_order`` and ``step``: documents ``kept`` after the step and
    ``removed`` by it, ``redundant`` (fail its filter but were removed before),
    ``unique_fails`` (fail no other filter), those removed of each of ``tags``
    (a condition each), and ``shapley``: what the filter removes, summed over
    all orders.  Documents are counted by part and failed filters first, so
    a part comes as at most one row for each set of filters.
    """
    columns = ["documents", *tags]
    cells = judged.groupBy("part", "failed").agg(F.count("*").alias("documents"), *[F.count_if(tag).alias(name) for name, tag in tags.items()])
    schema = pa.schema([("part", pa.string()), ("filter_order", pa.string()), ("step", pa.int32()),
                        *[(name, pa.int64()) for name in ("kept", "removed", "redundant", "unique_fails", *tags, "shapley")]])

    def walk(table: pa.Table) -> pa.Table:
        part, counts = table["part"][0].as_py(), np.stack([table[name].to_numpy() for name in columns], axis=1)
        rows = [(part, *step) for step in _steps(table["failed"].to_numpy(), counts, names)]
        return pa.table([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    kinds = {pa.string(): "string", pa.int32(): "int", pa.int64(): "long"}
    return cells.groupBy("part").applyInArrow(walk, ", ".join(f"{field.name} {kinds[field.type]}" for field in schema))
