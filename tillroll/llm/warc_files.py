"""WARC archives: written once per distinct payload, read back in splits.

An archive is a row of gzip members, one for each record.  Spark's text
reader finds the members: with the start of a gzip member as its line
separator, a task scans its own byte range of a file and gets each candidate
that starts there, whole, however far it reaches.  A candidate counts once
its header decodes as a WARC record.  The bytes of a member start can also
lie inside a packed record; such a record comes in several parts, which are
put together again, also when they lie in different splits.  Damaged records
are left out.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.storage import ensure_absent

MEMBER_START = b"\x1f\x8b\x08\x00\x00\x00\x00\x00"  # gzip, deflate, no flags, no time
#: A gzip member ends with its unpacked length, highest byte last: 0 below 16 MiB.  The text writer adds it.
MEMBER_END = "\0"
EMPTY_MEMBER = zlib.compress(b"", wbits=31)
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def pack_record(page_id, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member, without the last byte."""
    revisit = refers_to is not None
    body = b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(body)),
        "X-Page-ID": "" if page_id is None else str(page_id),
        "X-Payload-Length": str(len(payload)),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": record_id(refers_to), "X-Refers-To-Page": str(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(level=1, wbits=31)
    member = packer.compress(head.encode() + body + b"\r\n\r\n") + packer.flush()
    return (member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1]


def unpack_record(data: bytes) -> dict:
    """A record's fields from its unpacked bytes; a payload that is there is hashed and measured."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(fields[name]) if fields.get(name) else None
    payload = rest[:int(fields["Content-Length"])]
    if fields["WARC-Type"] == "revisit":
        digest, size = fields["WARC-Payload-Digest"].removeprefix("sha1:"), number("X-Payload-Length")
    else:
        digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
    return {"page_id": number("X-Page-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number("X-Refers-To-Page"), "payload_digest": digest, "payload_bytes": size, "payload": payload}


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Payloads are the html in UTF-8 (NULL: empty).  Of rows with equal payloads
    of ``least_bytes`` or more, the one with the largest ``page_id`` holds the
    payload and the others refer to it.  Where that id comes more than once
    with the payload, each such row holds it.  Rows without an id are never
    referred to.  Fails if ``path`` exists.
    """
    ensure_absent(pages.sparkSession, path)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload")) \
        .withColumn("digest", F.sha1("payload"))
    holders = (
        pages.where(F.octet_length("payload") >= least_bytes)
        .groupBy(F.col("digest").alias("digest"))
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "holder")
    )
    refers_to = F.when(F.coalesce(F.col("page_id") != F.col("holder"), F.lit(True)), F.col("holder"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = zip(*[column.to_pylist() for column in batch.slice(at, 500).columns])
                yield pa.RecordBatch.from_pydict({"value": pa.array([pack_record(*row) for row in rows], pa.binary())})

    (pages.join(holders, "digest", "left")
     .select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))
     .mapInArrow(records, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", MEMBER_END).text(path))


def _split_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole records, and the parts of those that reach into another split.

    Rows come in file order.  A part says whether a record begins there or
    whether it belongs to one begun before.
    """
    split, number, begun = None, 0, []
    records: list[dict] = []
    parts: list[tuple] = []

    def leave() -> None:
        parts.extend((split, at, at == begun[0][0], data) for at, data in begun)
        begun.clear()

    for batch in batches:
        for value, *place in zip(*[column.to_pylist() for column in batch.columns]):
            if place != split:
                leave()
                split, number = place, 0
            number += 1
            begun.append((number, MEMBER_START + value))
            state, record = _unpack(b"".join(data for _, data in begun))
            if state == "damaged" and len(begun) > 1:  # start afresh behind a damaged record
                del begun[:-1]
                state, record = _unpack(begun[0][1])
            if state == "whole":
                records.append(record)
                begun.clear()
            elif state == "damaged":
                parts.append((split, number, False, begun.pop()[1]))
            if len(records) >= 500:
                yield _rows(records, [])
                records = []
    leave()
    if records or parts:
        yield _rows(records, parts)


def _unpack(data: bytes) -> tuple[str, dict | None]:
    """Say if ``data`` starts a record, and how much of it is there: "whole", "begun" or "damaged"."""
    reader = zlib.decompressobj(wbits=31)
    try:
        unpacked = reader.decompress(data)
    except zlib.error:
        return "damaged", None
    if reader.eof:
        return ("whole", unpack_record(unpacked)) if unpacked.startswith(b"WARC/1.") else ("damaged", None)
    return ("begun" if unpacked[:7] == b"WARC/1."[:len(unpacked)] and len(data) > 10 else "damaged"), None


_FIELDS = [part.strip().rsplit(" ", 1) for part in RECORD.split(",")]
_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def _rows(records: list[dict], parts: list[tuple]) -> pa.RecordBatch:
    columns = {name: pa.array([r[name] for r in records] + [None] * len(parts), _TYPES[kind]) for name, kind in _FIELDS}
    none = [None] * len(records)
    return pa.RecordBatch.from_pydict(columns | {
        "file": pa.array(none + [split[0] for split, *_ in parts], pa.string()),
        "split": pa.array(none + [split[1] for split, *_ in parts], pa.int64()),
        "number": pa.array(none + [number for _, number, _, _ in parts], pa.int64()),
        "begins": pa.array(none + [begins for _, _, begins, _ in parts], pa.bool_()),
        "part": pa.array(none + [data for *_, data in parts], pa.binary()),
    })


def _join_parts(parts: pa.Table) -> pa.Table:
    """Records whose parts lay in several splits of one file."""
    rows = sorted(zip(*[parts[name].to_pylist() for name in ("split", "number", "begins", "part")]))
    found, held = [], b""
    for _, _, begins, data in rows:
        held = data if begins else held + data
        state, record = _unpack(held)
        if state == "whole":
            found.append(record)
        if state != "begun":
            held = b""
    return pa.table({name: pa.array([r[name] for r in found], _TYPES[kind]) for name, kind in _FIELDS})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives that ``write_archives`` wrote to ``path``, from all splits of all files.

    Archives of other tools are not supported: members whose gzip header has
    flags or a time are not found, and are left out without an error.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest``, ``payload_bytes`` and ``payload`` (empty for a
    revisit).  Digest and size are those of the payload as read; a revisit has
    them from its header.  Files must not be named ``.gz``: Spark would unpack such a file
    as a whole, in one task.
    """
    members = (
        spark.read.option("encoding", "ISO-8859-1").option("lineSep", MEMBER_START.decode("latin-1")).text(path)
        .select(F.col("value").cast("binary"), "_metadata.file_path", "_metadata.file_block_start")
    )
    scanned = members.mapInArrow(
        _split_members, f"{RECORD}, file string, split long, number long, begins boolean, part binary")
    names = [name for name, _ in _FIELDS]
    joined = scanned.where("part is not null").select("file", "split", "number", "begins", "part") \
        .groupBy("file").applyInArrow(_join_parts, RECORD)
    return scanned.where("part is null").select(*names).unionByName(joined)
