"""Streaming versions of the reports and of the ingest job.

Export files land in a folder as Parquet files of lines (the schema of the
lines table).  Spark's file source picks up new files in each micro-batch
and records which files it has taken in the checkpoint, so a restart
resumes where the last committed batch ended.

Reports keep their totals in Spark's state store (a streaming
``groupBy().agg()``, checkpointed with the source offsets), so no line is
counted twice and none is lost across stops and restarts.  After every batch
the full current report is published, cleaned and ordered exactly as the
batch job writes it, to its own folder ``<publish_dir>/<batch>-<id>``;
readers take the newest complete folder.  Published folders are never
rewritten, so a reader never sees a half-written report.

The state holds one row per key (country, description or customer), which
grows with the catalogue, not with the number of lines.  For catalogues of
many millions of keys, run the session with the RocksDB state store and
publish change sets instead of whole reports (``publish="changes"``): each
batch then writes only the keys whose totals changed, a consolidated
snapshot is written every ``compact_every`` batches, and readers combine the
newest snapshot with the change sets after it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from tillroll.operators.aggregates import MOST_ACTIVE_CUSTOMERS, MOST_SOLD_PRODUCTS, SALES_PER_COUNTRY
from tillroll.operators.cleaning import FIELDS, clean_report_labels
from tillroll.operators.ordering import order_by_key, order_by_measure
from tillroll.plans.jobs import REPORT_COLUMNS
from tillroll.plans.reports import country_revenue, customer_lines, product_units
from tillroll.sources.report_files import read_report, write_report
from tillroll.sources.storage import delete_folder, list_subfolders, matching_paths, path_exists
from tillroll.sources.transactions import read_transactions

# Schema of landed export-line files (the columns of the lines table).
LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("file_name", StringType(), True),
        StructField("line_no", IntegerType(), True),
        StructField("arrived_at", TimestampType(), True),
        StructField("line", BinaryType(), True),
    ]
)

# Schema of the parsed transactions table written by the ingest stream.
TRANSACTIONS_SCHEMA = StructType(
    [StructField("line_id", LongType(), True)]
    + [StructField(name, StringType(), True) for name in FIELDS]
)

_TOTALS = {
    SALES_PER_COUNTRY: country_revenue,
    MOST_SOLD_PRODUCTS: product_units,
    MOST_ACTIVE_CUSTOMERS: customer_lines,
}


def read_arriving_lines(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of export lines from Parquet files landing in ``landing_dir``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def read_arriving_csv_files(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of export lines from raw CSV files landing in ``landing_dir``.

    Lines are split at ``\\n`` only, as in the batch reader.  These lines have
    no ``line_id``; report streams need none, and the ingest stream needs
    line files (``read_arriving_lines``) to carry the id.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(landing_dir).withColumnRenamed("value", "line")


def read_arriving_transactions(spark: SparkSession, table_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of parsed records from the table the ingest stream appends to.

    Spark's file source reads only the files the ingest stream committed, so
    report streams built on it see each record once, and the lines are
    parsed once for all of them.
    """
    reader = spark.readStream.schema(TRANSACTIONS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_dir)


def _records(stream: DataFrame) -> DataFrame:
    """Parsed records from a stream of either raw lines or parsed records."""
    return stream if "customer_id" in stream.columns else read_transactions(stream)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer


class UsedPublishFolderError(RuntimeError):
    """Raised when a new stream would publish beside the batches of another."""


def _refuse_used_folder(spark: SparkSession, checkpoint_dir: str, publish_dir: str) -> None:
    """A new checkpoint numbers its batches from 0, so older ones would pass for newer."""
    if not path_exists(spark, f"{checkpoint_dir}/metadata") and list_subfolders(spark, publish_dir):
        raise UsedPublishFolderError(
            f"{publish_dir} holds batches of another checkpoint than {checkpoint_dir}; publish to a new folder")


class _Written:
    """Folders that this run has published, to drop the oldest of them."""

    def __init__(self, keep: int | None):
        self.keep = keep
        self.folders: list[str] = []

    def add(self, spark: SparkSession, folder: str) -> None:
        self.folders.append(folder)
        while self.keep and len(self.folders) > self.keep:
            delete_folder(spark, self.folders.pop(0))


def _newest_published(spark: SparkSession, publish_dir: str) -> str | None:
    """The newest complete published folder, found with one listing."""
    names = [n for n in list_subfolders(spark, publish_dir) if n.partition("-")[0].isdigit()]
    for name in sorted(names, reverse=True):
        if path_exists(spark, f"{publish_dir}/{name}/_SUCCESS"):
            return name
    return None


def publish_report(report: str, publish_dir: str, keep_batches: int | None = None):
    """A ``foreachBatch`` function that writes the current report after each batch.

    A batch that runs again after a stop is written again, to a folder of its
    own: Spark must read it to bring its state up to date.
    """
    key, measure, kind = REPORT_COLUMNS[report]
    written = _Written(keep_batches)

    def publish(current: DataFrame, batch_id: int) -> None:
        spark = current.sparkSession
        current = current.persist()  # a sort reads its input twice, and the state must be updated once
        try:
            if report == SALES_PER_COUNTRY:
                ordered = order_by_key(current, key)
            else:
                ordered = order_by_measure(clean_report_labels(current, key), key, measure)
            target = f"{publish_dir}/{batch_id:012d}-{uuid.uuid4().hex}"
            write_report(ordered, key, measure, target, measure_type=kind)
        finally:
            current.unpersist()
        written.add(spark, target)

    return publish


def _complete_batches(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """``(batch, path)`` of complete batch folders under ``folder``, oldest first."""
    done = {}
    for path in matching_paths(spark, f"{folder}/*/_SUCCESS"):
        name = path.rstrip("/").split("/")[-2]
        batch = name.partition("-")[0]
        if batch.isdigit():
            done.setdefault(int(batch), path[: -len("/_SUCCESS")])
    return sorted(done.items())


def _consolidate(parts: DataFrame, key: str, measure: str) -> DataFrame:
    """The newest total of each key over snapshot and change-set rows."""
    newest = F.max_by(F.col(measure), F.col("batch"))
    return parts.groupBy(key).agg(newest.alias(measure), F.max("batch").alias("batch"))


def _change_state(spark: SparkSession, report: str, publish_dir: str, upto: int | None = None) -> DataFrame | None:
    """Current raw totals from the newest snapshot plus later change sets."""
    key, measure, kind = REPORT_COLUMNS[report]
    snaps = [(b, p) for b, p in _complete_batches(spark, f"{publish_dir}/snapshots") if upto is None or b <= upto]
    base = snaps[-1][0] if snaps else -1
    changes = [p for b, p in _complete_batches(spark, f"{publish_dir}/changes")
               if b > base and (upto is None or b <= upto)]
    paths = ([snaps[-1][1]] if snaps else []) + changes
    if not paths:
        return None
    rows = spark.read.schema(f"{key} string, {measure} {kind}, batch long").parquet(*paths)
    return _consolidate(rows, key, measure)


def publish_changes(report: str, publish_dir: str, compact_every: int, keep_batches: int | None = None):
    """A ``foreachBatch`` function writing the keys a batch changed.

    Every ``compact_every`` batches the change sets are folded into a new
    snapshot, so readers never combine more than that many change sets.
    """
    key, measure, _ = REPORT_COLUMNS[report]
    # A reader needs the change sets since the last snapshot, or since the one before while that is written.
    changes = _Written(keep_batches and max(keep_batches, 2 * compact_every))
    snapshots = _Written(keep_batches and max(2, keep_batches // compact_every))

    def publish(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        target = f"{publish_dir}/changes/{batch_id:012d}-{uuid.uuid4().hex}"
        changed.select(key, measure, F.lit(batch_id).cast("long").alias("batch")).write.parquet(target)
        if batch_id % compact_every == compact_every - 1:
            state = _change_state(spark, report, publish_dir, upto=batch_id)
            if state is not None:
                folder = f"{publish_dir}/snapshots/{batch_id:012d}-{uuid.uuid4().hex}"
                state.write.parquet(folder)
                snapshots.add(spark, folder)
        changes.add(spark, target)

    return publish


def start_report_stream(
    lines: DataFrame,
    report: str,
    checkpoint_dir: str,
    publish_dir: str,
    *,
    available_now: bool = False,
    interval: str | None = None,
    publish: str = "snapshot",
    compact_every: int = 20,
    keep_batches: int | None = None,
) -> StreamingQuery:
    """Keep one report current as export lines arrive.

    ``lines`` is a streaming DataFrame of export lines (see
    ``read_arriving_lines``) or of records already parsed by the ingest
    stream (see ``read_arriving_transactions``).  Records and validation are
    those of the batch job; invoice dates play no part, so late files count
    like any other.
    ``publish="snapshot"`` writes the whole cleaned, ordered report after
    every batch; ``publish="changes"`` writes only changed keys (see the
    module notes).  ``latest_report`` reads either form.

    With ``keep_batches``, a run deletes its own oldest published batches
    beyond that number (change sets only once snapshots hold them).  Give each
    checkpoint a publish folder of its own; a new checkpoint with a used
    folder is refused.
    """
    _refuse_used_folder(lines.sparkSession, checkpoint_dir, publish_dir)
    totals = _TOTALS[report](_records(lines))
    if publish == "snapshot":
        mode, sink = "complete", publish_report(report, publish_dir, keep_batches)
    elif publish == "changes":
        if compact_every < 1:
            raise ValueError("compact_every must be at least 1")
        mode, sink = "update", publish_changes(report, publish_dir, compact_every, keep_batches)
    else:
        raise ValueError(f"unknown publish mode: {publish!r}")
    writer = (
        totals.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(f"{report}-{uuid.uuid4().hex[:8]}")
        .foreachBatch(sink)
    )
    return _trigger(writer, available_now, interval).start()


def latest_report(spark: SparkSession, report: str, publish_dir: str) -> DataFrame:
    """The newest published report, in report order, from either form."""
    key, measure, kind = REPORT_COLUMNS[report]
    empty = spark.createDataFrame([], f"{key} string, {measure} {kind}")
    if path_exists(spark, f"{publish_dir}/changes") or path_exists(spark, f"{publish_dir}/snapshots"):
        state = _change_state(spark, report, publish_dir)
        if state is None:
            return empty
        if report == SALES_PER_COUNTRY:
            return order_by_key(state.select(key, measure), key)
        return order_by_measure(clean_report_labels(state.select(key, measure), key), key, measure)
    newest = _newest_published(spark, publish_dir)
    if newest is None:
        return empty
    written = read_report(spark, f"{publish_dir}/{newest}", key, measure, kind)
    if report == SALES_PER_COUNTRY:
        return order_by_key(written, key)
    return order_by_measure(written, key, measure)


def start_ingest_stream(
    lines: DataFrame,
    checkpoint_dir: str,
    table_dir: str,
    *,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the parsed records of newly landed lines to a Parquet table.

    Spark's file sink commits each batch in a log next to the data, and
    readers of ``table_dir`` only see committed files, so every line id
    appears exactly once however often the stream stops and restarts.
    """
    writer = (
        read_transactions(lines)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
    )
    return _trigger(writer, available_now, interval).start()
