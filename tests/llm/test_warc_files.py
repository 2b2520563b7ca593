"""Archives written, split and read back."""

import gzip
import hashlib
import os
import random

from tillroll.llm.queries import archived_pages
from tillroll.llm.warc_files import pack_record, read_archives, unpack_record, write_archives


def expected(pages):
    holder = {}
    for page_id, _, html in pages:
        if page_id is not None:
            holder[html or ""] = max(page_id, holder.get(html or "", page_id))
    rows = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        first = holder.get(html or "")
        refers = first if len(data) >= 1000 and first is not None and page_id != first else None
        rows.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers is not None else "response", refers))
    return sorted(map(str, rows))


def found(records):
    return sorted(str((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)) for r in records)


def test_write_and_read(spark, tmp_path):
    long = "<p>é</p>" * 200
    pages = [(1, "http://a", long), (2, None, long), (3, "http://c d\r\nX: y", "short"), (4, "u", "short"), (5, "u", None),
             (6, "u", ""), (None, "u", long), (2, "again", long), (None, None, None)]
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    records = read_archives(spark, path).collect()
    assert found(records) == expected(pages)
    held = {r.page_id: bytes(r.payload).decode() for r in records if r.record_type == "response"}
    assert held[2] == long and held[3] == "short" and held[5] == ""
    files = [os.path.join(path, name) for name in os.listdir(path) if name.startswith("part-")]
    assert sum(gzip.open(file).read().count(b"WARC/1.1\r\n") for file in files) == len(pages)


def test_splits_and_member_starts_inside_records(spark, tmp_path):
    """Records are read whole wherever splits fall, even if packed gzip data lies inside them."""
    rng = random.Random(3)
    folder = tmp_path / "archives"
    folder.mkdir()
    want, data = [], b""
    for page_id in range(60):
        inner = gzip.compress(rng.randbytes(rng.randrange(9000)), mtime=0)
        payload = rng.randbytes(rng.randrange(3000)) + inner * rng.randrange(3) + rng.randbytes(500)
        digest = hashlib.sha1(payload).hexdigest()
        data += pack_record(page_id, "http://x", payload, digest, None) + b"\0"
        want.append((page_id, payload))
    (folder / "part-0.txt").write_bytes(data)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("1009b", "5000b", "77777b"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            records = read_archives(spark, str(folder)).collect()
            assert sorted((r.page_id, bytes(r.payload)) for r in records) == want, size
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_payload_is_measured_as_read():
    """The record is made up: its body was cut after the header was written."""
    whole = gzip.decompress(pack_record(1, "u", b"whole body", hashlib.sha1(b"whole body").hexdigest(), None) + b"\0")
    record = unpack_record(whole.replace(b"whole body\r\n\r\n", b"whole"))
    assert (record["payload_bytes"], record["payload_digest"]) == (5, hashlib.sha1(b"whole").hexdigest())


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0


def test_whole_table(spark, odd_dir):
    pages = spark.read.parquet(f"{odd_dir}/pages.parquet").select("page_id", "url", "html").collect()
    assert found(archived_pages(spark, odd_dir).collect()) == expected([tuple(p) for p in pages])
