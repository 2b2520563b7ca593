"""Hand-worked export lines covering every validation rule.

The lines are made up for the test; expected values follow from the rules
(returns subtract from revenue, only positive integer quantities count as
units, customers count every line with an id).
"""

import pytest

import tillroll as t
from tillroll.sources.transactions import read_transactions

EDGE_LINES = [
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
    "1001,A1,MUG,6,D,2.50,17850,France",
    '1001,A2,"CRAFT , BIRD",2,D,1.25,17850,France',
    "C1002,A1,MUG,-2,D,2.50,17850,France",
    "1003,A9,MUG,4,D,0,,Spain",
    "1004,A3,,3,D,1.00,12583,Spain",
    "1005,A1,MUG,6.0,D,1.00,12583,Spain",
    "1006,A1,MUG,1,D,abc,12583,Spain",
    "1007,A1,MUG,9,D,1.00,12583,",
    "1008,A1,MUG,1,D,1.00,13047, ",
    '1009,A4,"7"" FRAME",5,D,2.00,13047,Norway',
    '1010,A4,7" FRAME,5,D,2.00,13047,Norway',
    '1011,A2,"CRAFT , BIRD ",7,D,1.00,13047,Norway',
    "1012,A5,TEA\tSET,8,D,1.00,17850.0,Norway",
    "1013,A1, MUG\t, +2 ,D,1e1, 17850 ,\tFrance ,extra",
    '1014,A1,mug,1,D,-4.00,14911,"Korea, South"',
    '1015,A1,MUG,"3",D,1.00,14911,Spain',
    "InvoiceNo9,A1,MUG,1,D,1.00,14911,Spain",
    '"InvoiceNo","StockCode","Description","Quantity","InvoiceDate","UnitPrice","CustomerID","Country"',
    '1016,A6," ",3,D,1.00,14911,Spain',
    "1017,A1,MUG,2147483648,D,0,14911,Spain",
    "1018,A1,MUG,0,D,1.00,14911,Spain",
    "",
    "1019,A1,MUG",
]

SALES = [('"Korea, South"', -4.0), ("France", 32.5), ("Norway", 25.0), ("Spain", 12.0)]
PRODUCTS = [("MUG", 14), ("CRAFT , BIRD", 7), ('7"" FRAME', 5), ("CRAFT , BIRD", 2), ("mug", 1)]
CUSTOMERS = [("14911", 5), ("17850", 4), ("12583", 3), ("13047", 3), ('"CustomerID"', 1), ("17850.0", 1)]


@pytest.fixture
def edge_lines(spark):
    rows = [(i, bytearray(s.encode("utf-8"))) for i, s in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "line_id long, line binary").repartition(3)


def test_reports_in_order(edge_lines):
    tx = read_transactions(edge_lines)
    assert [tuple(r) for r in t.sales_per_country(tx).collect()] == SALES
    assert [tuple(r) for r in t.most_sold_products(tx).collect()] == PRODUCTS
    assert [tuple(r) for r in t.most_active_customers(tx).collect()] == CUSTOMERS


def test_run_summary(edge_lines):
    got = {r.report: (r.input_records, r.filtered_rows, r.output_records) for r in t.run_summary(edge_lines).collect()}
    assert got == {
        "sales_per_country": (24, 10, 4),
        "most_sold_products": (24, 13, 5),
        "most_active_customers": (24, 7, 6),
    }


def test_anonymous_share(edge_lines):
    row = t.anonymous_share(read_transactions(edge_lines)).first()
    assert (row.anonymous_rows, row.total_rows) == (1, 18)
    assert row.anonymous_share == pytest.approx(1 / 18)


def test_top_n_cuts_ties_by_key(edge_lines):
    top = t.top_n_customers(read_transactions(edge_lines), 3).collect()
    assert [(r.rank, r.customer_id, r.purchase_count) for r in top] == [(1, "14911", 5), (2, "17850", 4), (3, "12583", 3)]
    assert t.top_n_products(read_transactions(edge_lines), 10).count() == 5


def test_ingested_fields(edge_lines):
    rows = {r.line_id: r for r in read_transactions(edge_lines).collect()}
    assert rows[14].description == "MUG"
    assert rows[14].quantity == "+2" and rows[14].country == "France" and rows[14].customer_id == "17850"
    assert rows[10].description == '7"" FRAME'
    assert rows[18].customer_id == '"CustomerID"'
    assert rows[16].quantity == '"3"'
    # header, empty last field, stray quote, header prefix, blank line, short line
    assert set(range(len(EDGE_LINES))) - set(rows) == {0, 8, 11, 17, 22, 23}


def test_empty_and_header_only_input(spark):
    for lines in ([], [EDGE_LINES[0]]):
        df = spark.createDataFrame([(i, bytearray(s.encode())) for i, s in enumerate(lines)], "line_id long, line binary")
        tx = read_transactions(df)
        assert t.sales_per_country(tx).count() == 0
        assert t.most_sold_products(tx).count() == 0
        assert t.most_active_customers(tx).count() == 0
        share = t.anonymous_share(tx).first()
        assert share.total_rows == 0 and share.anonymous_share is None
        assert t.approx_customer_count(tx).first().customers_estimate == 0.0
