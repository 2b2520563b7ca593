"""Connected components of a table of links, and links between rows that share a key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hot_keys import join_by_frequency, tasks_for
from tillroll.llm.storage import stored


def _star(links: DataFrame, large: bool, count: int) -> DataFrame:
    """Link each node's neighbours to its smallest one: its larger neighbours, or itself and the smaller ones."""
    both = links.select("a", "b").union(links.select("b", "a")) if large else links.select("a", "b")
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"), F.count("*").alias("links"))
    near = join_by_frequency(both, least, "a", "links", count)
    moved = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if large else \
        near.select("b", "least").union(least.select("a", "least")).toDF("a", "b")
    return stored(moved.where("a > b").distinct().coalesce(tasks_for(count)), "links")


def _settled(links: DataFrame, count: int) -> bool:
    """True if every node hangs on one node that hangs on none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")) \
        .where("up > 1 OR up = 1 AND down = 1").coalesce(tasks_for(count)).count() == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node but the smallest of each component.

    ``links`` has columns ``a`` and ``b``, in any order and as often as they
    come; NULLs and links of a node to itself are ignored.  Large and small
    stars take turns until each node hangs on its component's smallest (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014).  Each turn
    is written to shared storage.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    count = links.count()
    while not _settled(links, count):
        links = _star(_star(links, large=True, count=count), large=False, count=count)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def links_by_key(rows: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all nodes with an equal key; ``rows`` has ``key`` (long) and ``node``.

    Rows are sorted by key over all tasks, and each is linked to the first of
    its key in its task.  So a key may hold any share of the rows: it then
    spans several tasks, whose first rows are linked afterwards.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = key = None

        def end() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([head, pa.nulls(1, head.type), pa.array([key])], names=["a", "b", "key"])

        for batch in batches:
            keys, nodes = batch.column(0).to_numpy(), batch.column(1)
            if not len(keys):
                continue
            begins = np.concatenate(([keys[0] != key], keys[1:] != keys[:-1]))
            heads = pa.concat_arrays([nodes.slice(0, 1) if head is None else head, nodes.filter(pa.array(begins))])
            own = heads.take(pa.array(np.cumsum(begins)))
            first, head, key = head is None, own.slice(len(own) - 1), int(keys[-1])
            if first:
                yield pa.RecordBatch.from_arrays([nodes.slice(0, 1), pa.nulls(1, nodes.type), pa.array(keys[:1])], names=["a", "b", "key"])
            linked = pa.array(~begins)
            nodes = nodes.filter(linked)
            yield pa.RecordBatch.from_arrays([nodes, own.filter(linked), pa.nulls(len(nodes), pa.int64())], names=["a", "b", "key"])
        if head is not None:
            yield end()

    kind = rows.schema["node"].dataType.simpleString()
    found = stored(rows.select("key", "node").repartitionByRange("key", "node").sortWithinPartitions("key", "node")
                   .mapInArrow(link, f"a {kind}, b {kind}, key long"), "shared-keys")
    ends = found.where("key IS NOT NULL").select("key", "a")  # two rows for each task
    return found.where("key IS NULL").select("a", "b").union(
        ends.join(ends.groupBy("key").agg(F.min("a").alias("b")), "key").select("a", "b"))
