"""Written jobs: file format, order across part files, refusal to overwrite,
two-phase restart and round trips."""

import glob
import os

import pytest
from pyspark.sql import functions as F

import tillroll as t
from tillroll.plans.jobs import UnknownReportError, rank_saved_report, saved_tally_rankings
from tillroll.sources.report_files import read_report, read_saved_totals, write_report
from tillroll.sources.storage import OutputExistsError
from tillroll.sources.transactions import read_lines, read_transactions


def _lines_of(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return read_lines(spark, str(data_dir / "sf0.01" / "retail_csv_lines.parquet"))


def test_sales_job_writes_ordered_text(spark, lines, out_dir):
    out = os.path.join(out_dir, "sales")
    result = [tuple(r) for r in t.sales_per_country_job(lines, out).collect()]
    expected = [tuple(r) for r in t.sales_per_country(read_transactions(lines)).collect()]
    assert result == expected
    written = _lines_of(out)
    assert written == [f"{k}\t{spark.createDataFrame([(v,)], 'v double').selectExpr('cast(v as string)').first()[0]}"
                       for k, v in expected]
    with pytest.raises(OutputExistsError):
        t.sales_per_country_job(lines, out)


def test_two_phase_jobs_save_then_rank(spark, lines, out_dir):
    for job, report in ((t.most_sold_products_job, t.most_sold_products),
                        (t.most_active_customers_job, t.most_active_customers)):
        out = os.path.join(out_dir, job.__name__)
        got = [tuple(r) for r in job(lines, out).collect()]
        assert got == [tuple(r) for r in report(read_transactions(lines)).collect()]
        assert _lines_of(out) == [f"{k}\t{v}" for k, v in got]
        assert os.path.exists(os.path.join(out + "_totals", "_SUCCESS"))


def test_output_folder_checked_before_any_write(spark, lines, out_dir):
    out = os.path.join(out_dir, "products")
    os.makedirs(out)
    with pytest.raises(OutputExistsError):
        t.most_sold_products_job(lines, out)
    assert not os.path.exists(out + "_totals")


def test_restart_between_phases(spark, lines, out_dir):
    first = os.path.join(out_dir, "first")
    t.most_active_customers_job(lines, first)
    again = os.path.join(out_dir, "again")
    resumed = rank_saved_report(spark, "most_active_customers", first + "_totals", again)
    assert [tuple(r) for r in resumed.collect()] == [tuple(r) for r in t.most_active_customers(read_transactions(lines)).collect()]


def test_saved_totals_rules(spark, out_dir):
    # Saved lines made up for the test: blank, padded, three parts, bad totals, a 64-bit total.
    text = "MUG\t14\n\n A \t 7 \nTEA\tSET\t8\n \t3\nB\tx\nC\t-2\nD\t5\t\nE\t2147483648\n"
    folder = os.path.join(out_dir, "saved")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-r-00000"), "w", encoding="utf-8") as fh:
        fh.write(text)
    got = sorted(tuple(r) for r in read_saved_totals(spark, folder).collect())
    assert got == [("A", 7), ("C", -2), ("D", 5), ("E", 2147483648), ("MUG", 14)]


def test_report_round_trip_many_parts(spark, out_dir):
    rows = [(f"k{i:04d}", float(i) * 1.5 - 700.25) for i in range(1000)] + [("tab\tkey", 1.0e7), ("big", 1e-5)]
    df = spark.createDataFrame(rows, "country string, revenue double").repartition(7).orderBy("country")
    out = os.path.join(out_dir, "round")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write_report(df, "country", "revenue", out, measure_type="double")
    finally:
        spark.conf.set(key, before)
    assert len(glob.glob(os.path.join(out, "part-*"))) > 1
    written = _lines_of(out)
    assert [w.rsplit("\t", 1)[0] for w in written] == sorted(k for k, _ in rows)
    back = read_report(spark, out, "country", "revenue", "double").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_single_file_option(spark, out_dir):
    df = spark.createDataFrame([(f"k{i}", i) for i in range(50)], "k string, n long").orderBy("n")
    out = os.path.join(out_dir, "single")
    write_report(df, "k", "n", out, single_file=True)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert _lines_of(out) == [f"k{i}\t{i}" for i in range(50)]


def test_all_reports_one_pass(spark, lines, out_dir):
    root = os.path.join(out_dir, "all")
    got = t.all_reports_one_pass(lines, root).collect()
    tx = read_transactions(lines)
    for name, report in (("sales_per_country", t.sales_per_country), ("most_sold_products", t.most_sold_products),
                         ("most_active_customers", t.most_active_customers)):
        mine = sorted((r.key, r.measure) for r in got if r.report == name)
        want = sorted((r[0], float(r[1])) for r in report(tx).collect())
        assert len(mine) == len(want)
        for a, b in zip(mine, want):
            assert a[0] == b[0] and a[1] == pytest.approx(b[1], rel=1e-12)
        assert os.path.exists(os.path.join(root, name, "_SUCCESS"))


def test_run_report_by_name(spark, lines, out_dir):
    got = t.run_report_by_name(lines, "mostactivecustomers", os.path.join(out_dir, "cmd")).collect()
    want = t.most_active_customers(read_transactions(lines)).collect()
    assert [(r.report, r.key, r.measure) for r in got] == [("mostactivecustomers", k, float(v)) for k, v in want]
    for bad in ("", "SalesPerCountry", "topproducts"):
        target = os.path.join(out_dir, f"bad{len(bad)}")
        with pytest.raises(UnknownReportError):
            t.run_report_by_name(lines, bad, target)
        assert not os.path.exists(target)


def test_rank_saved_totals_writes_each_folder(spark, data_dir, out_dir):
    tally = spark.read.parquet(str(data_dir / "sf0.01" / "saved_tally_lines.parquet"))
    out = os.path.join(out_dir, "ranked")
    got = [tuple(r) for r in t.rank_saved_totals(tally, out).collect()]
    want = [tuple(r) for r in saved_tally_rankings(tally).collect()]
    assert got == want
    folders = sorted({f for f, _, _ in want})
    for folder in folders:
        sub = os.path.join(out, "folder=" + folder.replace("/", "%2F"))
        assert _lines_of(sub) == [f"{k}\t{v}" for f, k, v in want if f == folder]
    with pytest.raises(OutputExistsError):
        t.rank_saved_totals(tally, out)


def test_ingest_writes_table(spark, lines, out_dir):
    out = os.path.join(out_dir, "tx")
    written = t.ingest_transactions(lines, out)
    assert written.count() == read_transactions(lines).count()
    assert written.columns[0] == "line_id"


def test_command_line_rejects_unknown_names(tmp_path):
    from tillroll.__main__ import main

    target = tmp_path / "out"
    assert main(["nosuchreport", "lines.parquet", str(target)]) == 1
    assert main(["", "lines.parquet", str(target)]) == 1
    assert main(["salespercountry"]) == 2
    assert not target.exists()


def test_command_line_runs_a_report(spark, data_dir, tmp_path):
    from tillroll.__main__ import main

    lines = str(data_dir / "sf0.001" / "retail_csv_lines.parquet")
    assert main(["mostactivecustomers", lines, str(tmp_path / "run")]) == 0
    assert (tmp_path / "run" / "most_active_customers" / "_SUCCESS").exists()
    assert main(["mostactivecustomers", lines, str(tmp_path / "run")]) == 1


@pytest.mark.parametrize("content", [[], ["InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"]])
def test_jobs_on_input_without_records(spark, out_dir, content):
    lines = spark.createDataFrame([(i, bytearray(s.encode())) for i, s in enumerate(content)], "line_id long, line binary")
    assert t.sales_per_country_job(lines, os.path.join(out_dir, "s")).count() == 0
    assert t.most_sold_products_job(lines, os.path.join(out_dir, "p")).count() == 0
    assert t.most_active_customers_job(lines, os.path.join(out_dir, "c")).count() == 0
    assert t.all_reports_one_pass(lines, os.path.join(out_dir, "all")).count() == 0
    for name in ("sales_per_country", "most_sold_products", "most_active_customers"):
        assert os.path.exists(os.path.join(out_dir, "all", name, "_SUCCESS"))
    summary = {r.report: tuple(r)[1:] for r in t.run_summary(lines).collect()}
    assert summary == {name: (len(content), len(content), 0)
                       for name in ("sales_per_country", "most_sold_products", "most_active_customers")}
    tally = spark.createDataFrame([], "folder string, line string")
    assert t.rank_saved_totals(tally, os.path.join(out_dir, "ranked")).count() == 0


def test_csv_files_read_like_the_lines_table(spark, lines, out_dir):
    # Write the raw line bytes as text files, as an export folder would hold them.
    folder = os.path.join(out_dir, "exports")
    lines.orderBy("line_id").select(lines["line"].cast("string").alias("value")).write.option("lineSep", "\n").text(folder)
    from_files = read_lines(spark, folder)
    assert from_files.columns == ["line"]
    for report in (t.sales_per_country, t.most_sold_products, t.most_active_customers):
        got = [tuple(r) for r in report(read_transactions(from_files)).collect()]
        want = [tuple(r) for r in report(read_transactions(lines)).collect()]
        assert [g[0] for g in got] == [w[0] for w in want]
        assert all(g[1] == pytest.approx(w[1], rel=1e-12) for g, w in zip(got, want))


def test_resume_reuses_complete_saved_totals(spark, lines, out_dir):
    first = os.path.join(out_dir, "first")
    t.most_sold_products_job(lines, first)
    # The report folder of a run that stopped after saving its totals is absent.
    again = os.path.join(out_dir, "again")
    with pytest.raises(OutputExistsError):
        t.most_sold_products_job(lines, again, totals_dir=first + "_totals")
    empty = spark.createDataFrame([], "line_id long, line binary")
    resumed = t.most_sold_products_job(empty, again, totals_dir=first + "_totals", resume=True)
    assert [tuple(r) for r in resumed.collect()] == [tuple(r) for r in t.most_sold_products(read_transactions(lines)).collect()]


def test_jobs_write_one_file_on_request(spark, lines, out_dir):
    out = os.path.join(out_dir, "one")
    got = [tuple(r) for r in t.most_active_customers_job(lines, out, single_file=True).collect()]
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert _lines_of(out) == [f"{k}\t{v}" for k, v in got]


def test_reports_over_the_ingested_table(spark, lines, out_dir):
    written = t.ingest_transactions(lines, os.path.join(out_dir, "tx_table"))
    for report in (t.sales_per_country, t.most_sold_products, t.most_active_customers):
        got = [tuple(r) for r in report(written).collect()]
        want = [tuple(r) for r in report(read_transactions(lines)).collect()]
        assert [g[0] for g in got] == [w[0] for w in want]
        assert all(g[1] == pytest.approx(w[1], rel=1e-12) for g, w in zip(got, want))


def test_single_file_keeps_order_across_many_partitions(spark, out_dir):
    rows = [(f"k{(i * 7919) % 2000:05d}", (i * 104729) % 97) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, n long").repartition(9)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before, parts = spark.conf.get(key), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(key, "false")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        out = os.path.join(out_dir, "one_ordered")
        write_report(df.orderBy(F.col("n").desc(), F.col("k").asc()), "k", "n", out, single_file=True)
    finally:
        spark.conf.set(key, before)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    want = [f"{k}\t{n}" for k, n in sorted(rows, key=lambda r: (-r[1], r[0]))]
    assert _lines_of(out) == want


def test_nested_export_folders_are_read_whole(spark, out_dir):
    # Export files made up for the test, filed per feed and year.
    root = os.path.join(out_dir, "exports")
    files = {
        "feed00001/a.csv": "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
                           "1,A,MUG,2,D,1.5,17850,France\n",
        "feed00002/2025/b.csv": "2,A,MUG,3,D,1.5,17850,France\r\n",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    lines = read_lines(spark, root)
    assert lines.count() == 3
    assert [tuple(r) for r in t.sales_per_country(read_transactions(lines)).collect()] == [("France", 7.5)]
