"""Match returns to sales as export lines arrive, in state that forgets.

The batch job sees all lines at once.  Here a return may arrive before its
sale, so it waits for ``WAIT`` and is then settled for good with the best
sale known.  Sales are forgotten once no return can match them any more, so
the state holds a fixed span of time, not the whole history.
"""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillroll.plans.customers import customer_moves
from tillroll.sources.transactions import read_transactions
from tillroll.streaming.running_reports import LINES_SCHEMA, _trigger

DAY = 86_400
WAIT = 60 * DAY * 1_000_000  # a sale may arrive so many microseconds after its return
REACH = 365 * DAY * 1_000_000  # or so many before it
SPAN = REACH + WAIT + 1  # arrivals that one return can match
# Pairs of customer and product share this many entries of state.  An entry of its own
# for each pair would cost a call of Python per pair.  Checkpoints rely on the number.
BUCKETS = 512
SETTLED = "return_line_id long, customer_id string, stock_code string, sale_line_id long, days_since_sale int"
_PAIR = ["customer_id", "stock_code"]
_MOVE = [*_PAIR, "line_id", "time", "arrived", "units"]


def last_reaching(values: np.ndarray, least: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each range ``start`` to ``end``, the last place whose value is at least ``least``, or -1.

    Runs of values that are all too small are skipped by their maximum,
    longest runs first, so a long range takes few steps.
    """
    largest = [values]  # of 1, 2, 4, ... values from each place on
    while 1 << len(largest) <= (end - start).max(initial=0):
        half = 1 << len(largest) - 1
        largest.append(np.maximum(largest[-1][:-half], largest[-1][half:]))
    for level in range(len(largest) - 1, -1, -1):
        inside = np.flatnonzero(end - start >= 1 << level)
        end = end.copy()
        end[inside] -= (largest[level][end[inside] - (1 << level)] < least[inside]) << level
    return np.where(end > start, end - 1, -1)


def latest_sales(pair: np.ndarray, time: np.ndarray, arrived: np.ndarray, sales: np.ndarray, returns: np.ndarray) -> np.ndarray:
    """Row of the latest sale that each return can match, or -1; ``sales`` and ``returns`` are rows.

    The first of several sales at one time is taken.
    Arrivals are cut into spans as long as those that a return can match.  So
    it can match the end of one span and the start of the next, and each
    part has one limit only.
    """
    best = np.full(len(returns), -1)
    first = arrived[returns] - REACH
    for later, sign in ((0, 1), (1, -1)):
        rows = np.concatenate([sales, returns])
        asks = np.arange(len(rows)) >= len(sales)
        span = np.concatenate([arrived[sales] // SPAN, first // SPAN + later])
        order = np.lexsort((-rows, asks, time[rows], span, pair[rows]))  # a sale at the time of a return comes first
        asks, ordered, span = asks[order], rows[order], span[order]
        before = np.cumsum(~asks) - ~asks  # sales in front of each row
        opens = np.ones(len(rows), bool)
        opens[1:] = (np.diff(pair[ordered]) != 0) | (np.diff(span) != 0)
        start = np.maximum.accumulate(np.where(opens, before, 0))
        sold, number = ordered[~asks], order[asks] - len(sales)
        limit = first[number] if not later else first[number] + SPAN - 1
        found = last_reaching(sign * arrived[sold], sign * limit, start[asks], before[asks])
        number, found = number[found >= 0], sold[found[found >= 0]]
        known = best[number]
        better = (known < 0) | (time[found] > time[known]) | ((time[found] == time[known]) & (found < known))
        best[number[better]] = found[better]
    return best


def settle(key: tuple[int], frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Settle the returns of one bucket whose waiting time is over."""
    now = state.getCurrentWatermarkMs() * 1000
    held = [pd.read_feather(BytesIO(state.get[0]))] if state.exists else []
    moves = [*held, *[frame[_MOVE] for frame in frames if len(frame)]]
    if not moves:
        return
    moves = pd.concat(moves).sort_values("line_id", ignore_index=True)
    line, time, arrived, units = (moves[name].to_numpy(np.int64) for name in _MOVE[2:])
    until = arrived + np.where(units < 0, WAIT, REACH + WAIT)  # a sale serves returns that still wait, too
    due = np.flatnonzero((units < 0) & (until <= now))
    if len(due):
        pair = moves.groupby(_PAIR, sort=False).ngroup().to_numpy()
        sale = latest_sales(pair, time, arrived, np.flatnonzero((units > 0) & np.isin(pair, pair[due])), due)
        found = moves.loc[due, _PAIR].assign(
            return_line_id=line[due], sale_line_id=pd.array(line[sale], "Int64"),
            days_since_sale=pd.array(time[due] // DAY - time[sale] // DAY, "Int64").astype("Int32"))
        found.loc[sale < 0, ["sale_line_id", "days_since_sale"]] = pd.NA
        yield found[["return_line_id", *_PAIR, "sale_line_id", "days_since_sale"]]
    kept = (until > now) & (units != 0)
    if kept.any():
        data = BytesIO()
        moves[kept].reset_index(drop=True).to_feather(data)
        state.update((data.getvalue(),))
        state.setTimeoutTimestamp(int(-(-until[kept].min() // 1000)))
    elif state.exists:
        state.remove()


def start_settled_returns_stream(
    lines: DataFrame,
    checkpoint_dir: str,
    table_dir: str,
    *,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each returned line with its sale to a Parquet table, once, when it is settled.

    ``lines`` must arrive in the order of ``arrived_at``.  The sale is the
    customer's latest of that product up to the time of the return, among
    those that arrived from 365 days before the return to 60 days after it;
    without one, ``sale_line_id`` and ``days_since_sale`` are NULL.  When no
    more files come, land ``closing_line`` to settle the returns that still wait.
    """
    # The arrival travels through the parser beside the line's id.
    tx = read_transactions(lines.withColumn("line_id", F.struct("line_id", "arrived_at")))
    seconds = F.hour("time") * 3600 + F.minute("time") * 60 + F.second("time")
    moves = customer_moves(tx).select(
        "customer_id", "stock_code", F.col("line_id.line_id").alias("line_id"), F.col("line_id.arrived_at").alias("arrived_at"),
        (F.unix_date(F.col("time").cast("date")).cast("long") * DAY + seconds).alias("time"),
        F.unix_micros("line_id.arrived_at").alias("arrived"), F.col("units").cast("long").alias("units"))
    # Lines of one arrival time may lie in two batches; a second's delay keeps the later ones from being dropped as late.
    bucketed = moves.withColumn("bucket", F.pmod(F.xxhash64(*_PAIR), F.lit(BUCKETS)))
    settled = bucketed.withWatermark("arrived_at", "1 second").groupBy("bucket").applyInPandasWithState(
        settle, SETTLED, "moves binary", "append", GroupStateTimeout.EventTimeTimeout)
    writer = settled.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint_dir).option("path", table_dir)
    return _trigger(writer, available_now, interval).start()


def closing_line(spark: SparkSession, last_arrival) -> DataFrame:
    """A line of no units that arrives when all returns up to ``last_arrival`` have waited long enough."""
    line = "END,END,END,0,2000-01-01 00:00:00,0,END,END"
    row = spark.createDataFrame([(-1, "end", 1, last_arrival, bytearray(line.encode()))], LINES_SCHEMA)
    return row.withColumn("arrived_at", F.col("arrived_at") + F.expr(f"make_dt_interval({WAIT // DAY // 1_000_000 + 1})"))
