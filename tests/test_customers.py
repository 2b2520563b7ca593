"""Customer queries, rejected lines and keys with line breaks, against plain Python."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import tillroll as t
from tests import brute_force as bf
from tillroll import tables
from tillroll.functions.text import to_time


def records(spark, data_dir, table="retail_csv_lines", folder="sf0.001"):
    for row in spark.read.parquet(str(data_dir / folder / f"{table}.parquet")).collect():
        record = bf.parse_line(bytes(row.line))
        if record:
            yield record | {"line_id": row.line_id}


def when(text):
    for form in ("%m/%d/%Y %H:%M", "%Y-%m-%d %H:%M:%S"):
        try:
            return dt.datetime.strptime(text, form)
        except ValueError:
            pass


def test_invoices_per_customer(spark, data_dir):
    found = {(r["customer_id"], r["invoice_no"]) for r in records(spark, data_dir) if r["customer_id"] and r["invoice_no"]}
    want = Counter(customer for customer, _ in found if "\t" not in customer)
    got = [tuple(r) for r in tables.invoices_per_customer(spark, str(data_dir / "sf0.001")).collect()]
    assert got == sorted(want.items(), key=lambda kv: (-kv[1], kv[0].encode()))


def test_revenue_net_of_credit_notes(spark, data_dir):
    want = defaultdict(float)
    for r in records(spark, data_dir, "ledger_csv_lines"):
        quantity, price = bf.java_double(r["quantity"]), bf.java_double(r["unit_price"])
        if r["country"] and quantity is not None and price is not None:
            want[r["country"]] += (-abs(quantity) if r["invoice_no"].startswith("C") else quantity) * price
    got = {r.country: r.revenue for r in tables.revenue_per_country_net_of_credit_notes(spark, str(data_dir / "sf0.001")).collect()}
    assert got == pytest.approx(dict(want))


def test_returns_matched_to_sales(spark, data_dir):
    moves = [(r, bf.java_int(r["quantity"]), when(r["invoice_date"])) for r in records(spark, data_dir) if r["customer_id"] and r["stock_code"]]
    sales = defaultdict(list)
    for r, units, time in moves:
        if units and time and units > 0:
            sales[r["customer_id"], r["stock_code"]].append((time, r["line_id"]))
    got = {r.return_line_id: r for r in tables.returns_matched_to_sales(spark, str(data_dir / "sf0.001")).collect()}
    back = [(r, time) for r, units, time in moves if units and time and units < 0]
    assert got.keys() == {r["line_id"] for r, _ in back}
    for r, time in back:
        before = [s for s in sales[r["customer_id"], r["stock_code"]] if s[0] <= time]
        row = got[r["line_id"]]
        if before:
            latest = max(before)[0]
            assert row.sale_line_id in {line for at, line in before if at == latest}
            assert row.days_since_sale == (time.date() - latest.date()).days
        else:
            assert row.sale_line_id is None and row.days_since_sale is None


def test_customer_retention(spark, data_dir):
    months = defaultdict(set)
    for r in records(spark, data_dir):
        time, units = when(r["invoice_date"]), bf.java_int(r["quantity"])
        if r["customer_id"] and time and units and units > 0:
            months[r["customer_id"]].add(12 * time.year + time.month - 1)
    last, cohorts = max(map(max, months.values())), defaultdict(list)
    for own in months.values():
        cohorts[min(own)].append(own)
    want = {(f"{c // 12}-{c % 12 + 1:02}", m - c): (len(members), sum(m in own for own in members))
            for c, members in cohorts.items() for m in range(c, last + 1)}
    got = tables.customer_retention(spark, str(data_dir / "sf0.001")).collect()
    assert {(r.cohort_month, r.month_number): (r.cohort_size, r.active_customers) for r in got} == want
    assert len(got) == len(want) and all(r.retention == r.active_customers / r.cohort_size for r in got)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sales_by_month_and_country(spark, data_dir, folder):
    revenue, invoices, buyers = defaultdict(float), defaultdict(set), defaultdict(set)
    for r in records(spark, data_dir, folder=folder):
        quantity, price, time = bf.java_double(r["quantity"]), bf.java_double(r["unit_price"]), when(r["invoice_date"])
        if r["country"] and quantity is not None and price is not None:
            month = f"{time:%Y-%m}" if time else ""
            for key in ((month, r["country"]), (month, None), (None, r["country"]), (None, None)):
                revenue[key] += quantity * price
                invoices[key] |= {r["invoice_no"]} - {""}
                buyers[key] |= {r["customer_id"]} - {""}
    got = tables.sales_by_month_and_country(spark, str(data_dir / folder)).collect()
    assert {(r.month, r.country): (r.invoice_count, r.customer_count) for r in got} == {key: (len(invoices[key]), len(buyers[key])) for key in revenue}
    assert len(got) == len(revenue) and all(r.revenue == pytest.approx(revenue[r.month, r.country], rel=1e-9, abs=1e-6, nan_ok=True) for r in got)


def test_rejected_lines_add_up(spark, data_dir):
    sf = str(data_dir / "sf0.001")
    rejected = Counter(r.report for r in tables.rejected_lines_job(spark, sf).collect())
    assert {r.report: r.filtered_rows for r in tables.run_summary(spark, sf).collect()} == dict(rejected)


def test_rejection_reasons(spark, tmp_path):
    # Made-up lines, each with the reasons for sales, products and customers.
    cases = [("InvoiceNo,a", "header", "header", "header"), ("", "fields", "fields", "fields"), ("1,A,MUG,x,D,2,7,France", "number", "number", None),
             ("1,A,,-1,D,2, , ", "key", "key", "key"), ("1,A,MUG,-1,D,2,7,France", None, "return", None), ("1,A,MUG,1,D,2,7,France", None, None, None)]
    lines = spark.createDataFrame([(i, bytearray(c[0].encode())) for i, c in enumerate(cases)], "line_id long, line binary")
    from tillroll.plans.rejected import rejected_lines_job

    got = {(r.line_id, r.report): r.reason for r in rejected_lines_job(lines, str(tmp_path / "out")).collect()}
    reports = ("sales_per_country", "most_sold_products", "most_active_customers")
    assert got == {(i, report): reason for i, c in enumerate(cases) for report, reason in zip(reports, c[1:]) if reason}


def test_invoice_times(spark):
    cases = {"1/2/2025 3:04": dt.datetime(2025, 1, 2, 3, 4), "2025-01-02 03:04:05": dt.datetime(2025, 1, 2, 3, 4, 5), "2/30/2025 1:00": None,
             "1/2/2025 24:00": None, "1/2/25 3:04": None, "2025-1-2 03:04:05": None, "": None}
    rows = spark.createDataFrame([(k,) for k in cases], "d string").select("d", to_time("d").alias("t")).collect()
    assert {r.d: r.t for r in rows} == cases


def test_keys_with_line_breaks_survive_written_reports(spark, tmp_path):
    # Made-up keys that hold characters other programs take for line ends.
    keys = [f"Fra{c}nce" for c in "\r\x85  "]
    lines = spark.createDataFrame([(i, bytearray(f"1,A,{k},2,D,3,{k},{k}".encode())) for i, k in enumerate(keys)], "line_id long, line binary")
    out = lambda name: str(tmp_path / name)
    sales = t.sales_per_country_job(lines, out("sales"))
    assert {tuple(r) for r in sales.collect()} == {(k, 6.0) for k in keys}
    assert {tuple(r) for r in t.most_sold_products_job(lines, out("products")).collect()} == {(k, 2) for k in keys}
    assert {tuple(r) for r in t.most_active_customers_job(lines, out("customers")).collect()} == {(k, 1) for k in keys}
    every = t.all_reports_one_pass(lines, out("all")).collect()
    assert {(r.key, r.measure) for r in every if r.report == "sales_per_country"} == {(k, 6.0) for k in keys}
    read = lambda folder: sorted(r.value for r in spark.read.option("lineSep", "\n").text(folder).collect())
    assert read(out("all") + "/sales_per_country") == read(out("sales"))
    for command, value in (("mostsoldproducts", 2.0), ("mostactivecustomers", 1.0)):
        assert {(r.key, r.measure) for r in t.run_report_by_name(lines, command, out(command)).collect()} == {(k, value) for k in keys}
