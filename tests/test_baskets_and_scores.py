"""Baskets, customer scores and returned products against plain Python."""

import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests import brute_force as bf
from tests.test_customers import records, when
from tillroll import tables
from tillroll.operators.ranking import rank_cutoffs, rank_score
from tillroll.plans import baskets


def pairs_by_hand(lines):
    held = defaultdict(set)
    for r in lines:
        if r["invoice_no"] and r["description"] and (bf.java_int(r["quantity"]) or 0) > 0:
            held[r["invoice_no"]].add(r["description"])
    single = Counter(p for basket in held.values() for p in basket)
    often = {p for p, n in single.items() if 1000 * n >= len(held)}
    both = Counter(pair for basket in held.values() for pair in combinations(sorted(basket & often, key=str.encode), 2))
    return {(a, b): (n, single[a], single[b], n * len(held) / (single[a] * single[b])) for (a, b), n in both.items() if 1000 * n >= len(held)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_products_bought_together(spark, data_dir, folder, monkeypatch):
    monkeypatch.setattr(baskets.basket_pairs, "__defaults__", (7,))  # so that most baskets take several blocks
    got = tables.products_bought_together(spark, str(data_dir / folder)).collect()
    want = pairs_by_hand(records(spark, data_dir, folder=folder))
    assert {tuple(r[:2]): tuple(r[2:5]) for r in got} == {pair: row[:3] for pair, row in want.items()}
    assert len(got) == len(want) and all(math.isclose(r.lift, want[r.product_a, r.product_b][3]) for r in got)


def test_one_large_basket(spark):
    # A made-up invoice with far more products than others.
    items = spark.createDataFrame([("big", f"p{i:04}") for i in range(1200)] + [("small", "p0001"), ("small", "p0002"), ("one", "p0001")], "invoice_no string, description string")
    pairs = baskets.basket_pairs(items, 100)
    counts = {tuple(r[:2]): r[2] for r in pairs.groupBy("product_a", "product_b").count().collect()}
    assert len(counts) == 1200 * 1199 // 2 and counts.pop(("p0001", "p0002")) == 2 and set(counts.values()) == {1}
    assert all(a < b for a, b in counts)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_customer_rfm_scores(spark, data_dir, folder):
    last, invoices, revenue = {}, defaultdict(set), defaultdict(float)
    for r in records(spark, data_dir, folder=folder):
        quantity, price, time = bf.java_double(r["quantity"]), bf.java_double(r["unit_price"]), when(r["invoice_date"])
        if r["customer_id"] and r["invoice_no"] and time and quantity is not None and price is not None and math.isfinite(quantity) and math.isfinite(price):
            revenue[r["customer_id"]] += quantity * price
            if quantity > 0:
                last[r["customer_id"]] = max(time.date(), last.get(r["customer_id"], time.date()))
                invoices[r["customer_id"]].add(r["invoice_no"])
    newest, n = max(last.values()), len(last)
    got = {r.customer_id: r for r in tables.customer_rfm_scores(spark, str(data_dir / folder)).collect()}
    assert got.keys() == last.keys()
    for customer, r in got.items():
        assert (r.days_since_last, r.invoice_count) == ((newest - last[customer]).days, len(invoices[customer]))
        assert r.revenue == pytest.approx(revenue[customer], abs=0.0051)
        score = lambda worse: 1 + 5 * sum(map(worse, got.values())) // n
        assert (r.recency_score, r.frequency_score, r.monetary_score) == (
            score(lambda o: o.days_since_last > r.days_since_last), score(lambda o: o.invoice_count < r.invoice_count), score(lambda o: o.revenue < r.revenue))


def test_scores_with_many_ties(spark):
    for values in ([1] * 700 + [2] * 5 + list(range(3, 300)), [4], [1, 2], list(range(5)), [0.5, -1, -1, 3, 3, 3, 3]):
        df = spark.createDataFrame([(float(v), 1) for v in values], "v double, same int").repartition(7)
        cutoffs = rank_cutoffs(df, ["v", "same"], 5)
        got = df.select("v", rank_score("v", cutoffs["v"]).alias("score"), rank_score("same", cutoffs["same"]).alias("same")).collect()
        assert all(r.score == 1 + 5 * sum(v < r.v for v in values) // len(values) and r.same == 1 for r in got)
    assert rank_cutoffs(df.where("v > 9"), ["v"], 5) == {"v": []}


def test_products_often_returned(spark, data_dir):
    sold, back = Counter(), Counter()
    for r in records(spark, data_dir):
        units = bf.java_int(r["quantity"])
        if r["description"] and units:
            sold[r["description"]] += max(units, 0)
            back[r["description"]] += max(-units, 0)
    share = {p: back[p] / sold[p] if sold[p] else None for p in sold}
    order = sorted(sold, key=lambda p: (share[p] is None, -(share[p] or 0), p.encode()))
    got = [tuple(r) for r in tables.products_often_returned(spark, str(data_dir / "sf0.001")).collect()]
    assert got == [(p, sold[p], back[p], share[p]) for p in order]
