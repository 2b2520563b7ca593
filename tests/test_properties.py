"""Properties over generated export lines and invariants of the reports."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import tillroll as t
from tests import brute_force as bf
from tillroll.sources.transactions import read_transactions

# Field values made up for the test, mixing clean values with the dirt the
# rules must handle: quotes, commas, blanks, tabs, odd numbers.
TEXT = st.sampled_from(["MUG", "mug", " MUG ", '"CRAFT , BIRD"', '"7"" FRAME"', '7" FRAME', "", " ", "\t",
                        "TEA\tSET", '"x"', '""', "é", "A,B"])
QTY = st.sampled_from(["6", "-2", "0", "6.0", "+2", " 3 ", "", "n/a", '"3"', "2147483648", "1e1", "80000"])
PRICE = st.sampled_from(["2.50", "0", "-4.00", "", "abc", "1e1", "2.1E-03", "NaN", "inf", "3"])
CUSTOMER = st.sampled_from(["17850", "17850.0", "", " 12583 ", '"CustomerID"', "a\tb"])
COUNTRY = st.sampled_from(["France", "Spain", '"Korea, South"', "", " ", "\tFrance ", "UK"])
TAIL = st.sampled_from(["", ",", ",,", ",extra", "\r"])
PREFIX = st.sampled_from(["1001", "C1002", "InvoiceNo", " 1003", '"1004"'])

LINE = st.builds(
    lambda inv, d, q, p, c, k, tail: f"{inv},A1,{d},{q},D,{p},{c},{k}{tail}",
    PREFIX, TEXT, QTY, PRICE, CUSTOMER, COUNTRY, TAIL,
)
ANY_LINE = st.one_of(LINE, st.text(alphabet='ab1,"\t ', max_size=20))


def _same(got, want):
    assert [g[0] for g in got] == [w[0] for w in want]
    for g, w in zip(got, want):
        if isinstance(w[1], float) and math.isnan(w[1]):
            assert math.isnan(g[1])
        else:
            assert g[1] == pytest.approx(w[1], rel=1e-9)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ANY_LINE, max_size=60))
def test_reports_match_rules_on_generated_lines(spark, texts):
    rows = [(i, bytearray(s.encode("utf-8"))) for i, s in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_id long, line binary")
    recs = [r for r in (bf.parse_line(s.encode("utf-8")) for s in texts) if r is not None]
    tx = read_transactions(lines)
    _same([tuple(r) for r in t.sales_per_country(tx).collect()], bf.sales(recs))
    assert [tuple(r) for r in t.most_sold_products(tx).collect()] == bf.products(recs)
    assert [tuple(r) for r in t.most_active_customers(tx).collect()] == bf.customers(recs)


@pytest.fixture(scope="module")
def sf_lines(spark, data_dir):
    return spark.read.parquet(str(data_dir / "sf0.01" / "retail_csv_lines.parquet"))


def test_results_do_not_depend_on_partitioning(spark, sf_lines):
    base = {name: [tuple(r) for r in f(read_transactions(sf_lines)).collect()]
            for name, f in (("p", t.most_sold_products), ("c", t.most_active_customers))}
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "3")
        shuffled = sf_lines.repartition(13)
        for name, f in (("p", t.most_sold_products), ("c", t.most_active_customers)):
            assert [tuple(r) for r in f(read_transactions(shuffled)).collect()] == base[name]
    finally:
        spark.conf.set(key, before)


def test_customer_lines_plus_anonymous_equal_records(spark, sf_lines):
    tx = read_transactions(sf_lines)
    share = t.anonymous_share(tx).first()
    counted = sum(r.purchase_count for r in t.most_active_customers(tx).collect())
    # Ids holding a tab are dropped from the ranking; count them separately.
    tabbed = tx.where("customer_id LIKE '%\t%'").count()
    assert counted + tabbed + share.anonymous_rows == share.total_rows


STAGED_TEXT = st.one_of(st.none(), TEXT)
STAGED_ROW = st.tuples(
    st.sampled_from(["1001", "C1002", "InvoiceNo", " InvoiceNo", None]),
    STAGED_TEXT, st.one_of(st.none(), QTY), st.one_of(st.none(), PRICE),
    st.one_of(st.none(), CUSTOMER), st.one_of(st.none(), COUNTRY),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(STAGED_ROW, max_size=60))
def test_staged_reports_match_rules_on_generated_rows(spark, rows):
    # Staged rows made up for the test, with NULLs and blank values.
    full = [dict(invoice_no=inv, stock_code="A1", description=d, quantity=q, invoice_date="D",
                 unit_price=p, customer_id=c, country=k) for inv, d, q, p, c, k in rows]
    schema = ", ".join(f"{name} string" for name in bf.FIELDS)
    staged = spark.createDataFrame([tuple(r[n] for n in bf.FIELDS) for r in full], schema)
    recs = [r for r in (bf.normalize_staged(row) for row in full) if r is not None]
    tx = t.read_staged(staged)
    _same([tuple(r) for r in t.sales_per_country(tx).collect()], bf.sales(recs))
    assert [tuple(r) for r in t.most_sold_products(tx).collect()] == bf.products(recs)
    assert [tuple(r) for r in t.most_active_customers(tx).collect()] == bf.customers(recs)
