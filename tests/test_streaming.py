"""Streaming jobs: restarts between arrivals give the batch result exactly."""

import datetime as dt
import os

import pytest

import tillroll as t
from tillroll.streaming import (
    LINES_SCHEMA,
    latest_report,
    read_arriving_csv_files,
    read_arriving_lines,
    read_arriving_transactions,
    start_ingest_stream,
    start_report_stream,
)
from tillroll.streaming.running_reports import UsedPublishFolderError

# Export lines made up for the test, grouped by the file they arrive in.
# They include a repeated line, returns, a stray quote, a header, a blank
# line, a quoted comma and a late file for old invoices.
FILES = [
    ("f1.csv", dt.datetime(2025, 1, 2), [
        "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country",
        "1,A,MUG,6,D,2.50,17850,France",
        "1,A,MUG,6,D,2.50,17850,France",
        '2,B,"CRAFT , BIRD",2,D,1.25,,Spain',
    ]),
    ("f2.csv", dt.datetime(2025, 1, 3), [
        "C3,A,MUG,-2,D,2.50,17850,France",
        '4,C,7" FRAME,5,D,2.00,13047,Norway',
        "",
        "5,D, TEA ,x,D,1.00,13047,Norway",
    ]),
    ("f3.csv", dt.datetime(2025, 3, 1), [
        "6,A,MUG,1,1/1/2024 10:00,2.50,12583,France",
        "7,E,\"LAMP\",3,D,4.00,12583,Spain",
    ]),
]


def _rows(files):
    line_id = 0
    for name, arrived, lines in files:
        for no, text in enumerate(lines, start=1):
            yield (line_id, name, no, arrived, bytearray(text.encode("utf-8")))
            line_id += 1


@pytest.fixture
def waves(spark):
    rows = list(_rows(FILES))
    by_file = {}
    for r in rows:
        by_file.setdefault(r[1], []).append(r)
    return [spark.createDataFrame(by_file[name], LINES_SCHEMA) for name, _, _ in FILES], \
        spark.createDataFrame(rows, LINES_SCHEMA)


@pytest.mark.parametrize("report,batch", [
    ("sales_per_country", t.sales_per_country),
    ("most_sold_products", t.most_sold_products),
    ("most_active_customers", t.most_active_customers),
])
def test_report_stream_survives_restarts(spark, waves, tmp_path, report, batch):
    files, everything = waves
    landing, ckpt, publish = (str(tmp_path / p) for p in ("landing", "ckpt", "published"))
    for wave in files:
        wave.coalesce(1).write.mode("append").parquet(landing)
        start_report_stream(read_arriving_lines(spark, landing, 1), report, ckpt, publish,
                            available_now=True).awaitTermination()
    # A restart with nothing new changes nothing.
    start_report_stream(read_arriving_lines(spark, landing, 1), report, ckpt, publish,
                        available_now=True).awaitTermination()
    got = [tuple(r) for r in latest_report(spark, report, publish).collect()]
    want = [tuple(r) for r in batch(t.read_transactions(everything)).collect()]
    assert got == want
    assert len(os.listdir(publish)) >= len(files)


@pytest.mark.parametrize("report,batch", [
    ("sales_per_country", t.sales_per_country),
    ("most_sold_products", t.most_sold_products),
    ("most_active_customers", t.most_active_customers),
])
def test_change_sets_give_the_same_report(spark, waves, tmp_path, report, batch):
    files, everything = waves
    landing, ckpt, publish = (str(tmp_path / p) for p in ("landing", "ckpt", "published"))
    for wave in files:
        wave.coalesce(1).write.mode("append").parquet(landing)
        start_report_stream(read_arriving_lines(spark, landing, 1), report, ckpt, publish,
                            available_now=True, publish="changes", compact_every=2).awaitTermination()
    got = [tuple(r) for r in latest_report(spark, report, publish).collect()]
    want = [tuple(r) for r in batch(t.read_transactions(everything)).collect()]
    assert got == want
    assert os.listdir(os.path.join(publish, "snapshots"))


def test_ingest_stream_exactly_once(spark, waves, tmp_path):
    files, everything = waves
    landing, ckpt, table = (str(tmp_path / p) for p in ("landing", "ckpt", "table"))
    for wave in files:
        wave.coalesce(1).write.mode("append").parquet(landing)
        start_ingest_stream(read_arriving_lines(spark, landing, 1), ckpt, table,
                            available_now=True).awaitTermination()
        start_ingest_stream(read_arriving_lines(spark, landing, 1), ckpt, table,
                            available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    want = sorted(tuple(r) for r in t.read_transactions(everything).collect())
    assert got == want
    assert len({r[0] for r in got}) == len(got)


def test_no_published_report_yet(spark, tmp_path):
    assert latest_report(spark, "most_active_customers", str(tmp_path / "none")).count() == 0


def test_reports_from_the_ingested_stream(spark, waves, tmp_path):
    files, everything = waves
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")
    for i, wave in enumerate(files):
        wave.coalesce(1).write.mode("append").parquet(landing)
        start_ingest_stream(read_arriving_lines(spark, landing, 1), str(tmp_path / "ckpt-ingest"), table,
                            available_now=True).awaitTermination()
        for report in ("sales_per_country", "most_active_customers"):
            start_report_stream(read_arriving_transactions(spark, table), report,
                                str(tmp_path / f"ckpt-{report}"), str(tmp_path / f"pub-{report}"),
                                available_now=True).awaitTermination()
    for report, batch in (("sales_per_country", t.sales_per_country),
                          ("most_active_customers", t.most_active_customers)):
        got = [tuple(r) for r in latest_report(spark, report, str(tmp_path / f"pub-{report}")).collect()]
        assert got == [tuple(r) for r in batch(t.read_transactions(everything)).collect()]


def test_report_stream_over_landing_csv_files(spark, tmp_path):
    landing, ckpt, publish = (str(tmp_path / p) for p in ("landing", "ckpt", "published"))
    os.makedirs(landing)
    texts = []
    for name, _, lines in FILES:
        with open(os.path.join(landing, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + "\n" for line in lines))
        texts.extend(lines)
        start_report_stream(read_arriving_csv_files(spark, landing, 1), "most_sold_products", ckpt, publish,
                            available_now=True).awaitTermination()
    everything = spark.createDataFrame([(i, bytearray(x.encode())) for i, x in enumerate(texts)],
                                       "line_id long, line binary")
    got = [tuple(r) for r in latest_report(spark, "most_sold_products", publish).collect()]
    assert got == [tuple(r) for r in t.most_sold_products(t.read_transactions(everything)).collect()]


REPORTS = [("sales_per_country", t.sales_per_country), ("most_sold_products", t.most_sold_products),
           ("most_active_customers", t.most_active_customers)]


@pytest.mark.parametrize("publish", ["snapshot", "changes"])
@pytest.mark.parametrize("report,batch", REPORTS)
def test_restart_after_a_published_batch_was_not_committed(spark, waves, tmp_path, report, batch, publish):
    files, everything = waves
    landing, ckpt, out = (str(tmp_path / p) for p in ("landing", "ckpt", "published"))

    def run():
        query = start_report_stream(read_arriving_lines(spark, landing, 1), report, ckpt, out, available_now=True,
                                    publish=publish, compact_every=2)
        query.awaitTermination()
        return query

    for wave in files[:2]:
        wave.coalesce(1).write.mode("append").parquet(landing)
    run()
    commits = os.path.join(ckpt, "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):  # as if the run had stopped between publishing and committing
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    files[2].coalesce(1).write.mode("append").parquet(landing)
    run()
    got = [tuple(r) for r in latest_report(spark, report, out).collect()]
    assert got == [tuple(r) for r in batch(t.read_transactions(everything)).collect()]


@pytest.mark.parametrize("publish", ["snapshot", "changes"])
def test_new_checkpoint_with_a_used_folder_is_refused(spark, waves, tmp_path, publish):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "published")
    waves[0][0].write.parquet(landing)
    start = lambda ckpt: start_report_stream(read_arriving_lines(spark, landing), "most_active_customers", str(tmp_path / ckpt),
                                             out, available_now=True, publish=publish)
    start("one").awaitTermination()
    with pytest.raises(UsedPublishFolderError, match="another checkpoint"):
        start("two")


@pytest.mark.parametrize("publish,folder", [("snapshot", "."), ("changes", "changes")])
def test_published_batches_are_bounded(spark, waves, tmp_path, publish, folder):
    _, everything = waves
    landing, out = str(tmp_path / "landing"), str(tmp_path / "published")
    everything.repartition(9).write.parquet(landing)
    query = start_report_stream(read_arriving_lines(spark, landing, 1), "most_active_customers", str(tmp_path / "ckpt"), out,
                                available_now=True, publish=publish, compact_every=2, keep_batches=3)
    query.awaitTermination()
    assert len(query.recentProgress) > 5
    assert len(os.listdir(os.path.join(out, folder))) <= 4
    keys = {r.customer_id for r in latest_report(spark, "most_active_customers", out).collect()}
    assert keys == {r.customer_id for r in t.most_active_customers(t.read_transactions(everything)).collect()}
    assert query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] == len(keys)
