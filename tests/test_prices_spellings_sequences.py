"""Unusual prices, misspelled products and purchase sequences against plain Python."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.test_customers import records, when
from tillroll import tables
from tillroll.plans import prices, sequences, spellings


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unusual_prices(spark, data_dir, folder):
    known, lines = defaultdict(list), []
    for r in records(spark, data_dir, folder=folder):
        price = bf.java_double(r["unit_price"])
        if r["description"] and price is not None and math.isfinite(price):
            lines.append((r["line_id"], r["description"], price))
            if price > 0:
                known[r["description"]].append(price)
    got = tables.unusual_prices(spark, str(data_dir / folder)).collect()
    usual = {r.description: r.usual_price for r in got}
    assert usual and all(usual[r.description] == r.usual_price for r in got)
    for product, price in usual.items():
        allowed = 0.51 * len(known[product])
        assert sum(p < price for p in known[product]) <= allowed and sum(p > price for p in known[product]) <= allowed
    want = [line for line in lines if line[1] in usual and not usual[line[1]] / 3 <= line[2] <= 3 * usual[line[1]]]
    assert sorted(tuple(r[:3]) for r in got) == sorted(want)
    for product in known.keys() - usual.keys():  # any allowed median would do; the exact one leaves at most odd borders
        middle = sorted(known[product])[(len(known[product]) - 1) // 2]
        assert all(middle / 4 <= price <= 4 * middle for _, name, price in lines if name == product)


def test_price_summaries_merge(spark):
    # Made-up prices of one product on 20 days, each day dearer than the one before.
    items = spark.range(200_000).select(F.lit("mug").alias("description"), F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") / 10_000).cast("int")).alias("day"),
                                        (F.col("id") + 1.0).alias("unit_price"))
    early, late = (prices.price_summaries(items.where(f"day {side} '2024-01-08'")) for side in ("<", ">="))
    (row,) = prices.usual_prices(early.unionAll(late)).collect()
    assert abs(row.usual_price - 100_000) < 2_000


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_texts_misses_no_pair(spark):
    rng = random.Random(5)
    texts = {"".join(rng.choices("ab", k=rng.randint(1, 7))) for _ in range(120)}
    for _ in range(60):  # longer texts, and copies with up to three changes
        text = "".join(rng.choices("abcé😀 ", k=rng.randint(5, 40)))
        for _ in range(4):
            texts.add(text)
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(["", "x", text[at] + "y"]) + text[at + 1:] or "z"
    got = spellings.similar_texts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    want = {frozenset(pair): edits for pair in combinations(texts, 2) if abs(len(pair[0]) - len(pair[1])) <= 2 and (edits := distance(*pair)) <= 2}
    assert len(got) == len(want) and {frozenset(r[:2]): r.edits for r in got} == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_misspelled_products(spark, data_dir, folder):
    count, codes = Counter(), defaultdict(set)
    for r in records(spark, data_dir, folder=folder):
        if r["description"]:
            count[r["description"]] += 1
            codes[r["description"]] |= {r["stock_code"]} - {""}
    fold = lambda text: "".join(c.lower() if c.isascii() else c for c in text)
    want = set()
    for pair in combinations(count, 2):
        a, b = map(fold, pair)
        # Each edit changes at most two characters of the bag, which rules out most pairs quickly.
        if abs(len(a) - len(b)) <= 2 and sum(((Counter(a) - Counter(b)) + (Counter(b) - Counter(a))).values()) <= 4 and (edits := distance(a, b)) <= 2:
            rarer, usual = sorted(sorted(pair, key=str.encode, reverse=True), key=count.get)
            want.add((rarer, usual, edits, count[rarer], count[usual], bool(codes[rarer] & codes[usual])))
    got = [tuple(r) for r in tables.misspelled_products(spark, str(data_dir / folder)).collect()]
    assert want and len(got) == len(want) and set(got) == want


def sequences_by_hand(bought, share):
    """``bought``: customer -> set of (time, product)."""
    def follows(items, products):
        end = None
        for product in products:
            end = min((t for t, p in items if p == product and (end is None or t > end)), default=None)
            if end is None:
                return False
        return True

    products = {p for items in bought.values() for _, p in items}
    found, last = {}, {()}
    while last:
        counts = {s + (p,): sum(follows(items, s + (p,)) for items in bought.values()) for s in last for p in products}
        last = {s for s, n in counts.items() if n and n >= share * len(bought)}
        products = {s[0] for s in last} if not found and last and len(next(iter(last))) == 1 else products
        found |= {s: counts[s] for s in last}
    return {s: n for s, n in found.items() if len(s) > 1}


def test_purchase_sequences(spark, data_dir):
    bought = defaultdict(set)
    for r in records(spark, data_dir):
        if r["customer_id"] and r["description"] and (bf.java_int(r["quantity"]) or 0) > 0 and (time := when(r["invoice_date"])):
            bought[r["customer_id"]].add((time, r["description"]))
    got = tables.purchase_sequences(spark, str(data_dir / "sf0.001")).collect()
    want = sequences_by_hand(bought, 0.5)
    assert want and len(got) == len(want) and {tuple(r.products): r.customers for r in got} == want


def test_long_sequences_and_equal_times(spark):
    # Made-up purchases: (customer, product, day); "c" and "d" are bought at one time and never follow each other.
    rows = [(who, product, day) for who in ("1", "2", "3") for day, held in enumerate(["a", "b", "a", "cd", "a"], 1) for product in held]
    rows += [("4", "a", 1), ("5", "z", 1)]
    tx = spark.createDataFrame([(who, product, "1", f"1/{day}/2024 8:00") for who, product, day in rows],
                               "customer_id string, description string, quantity string, invoice_date string")
    bought = defaultdict(set)
    for who, product, day in rows:
        bought[who].add((day, product))
    got = {tuple(r.products): r.customers for r in sequences.purchase_sequences(tx).collect()}
    assert got == sequences_by_hand(bought, 0.5) and ("a", "b", "a", "d", "a") in got and ("c", "d") not in got
    assert sequences.purchase_sequences(tx.limit(0)).count() == 0
