"""Comparing candidates for near copies within families, in blocks of bounded size.

Candidates that may be alike, directly or through others, form a family, and
every link lies within one.  A family of any size is compared in blocks.  A
large one is first compared with one of its blocks.  What is linked then is
one group, and only the rest is compared with all.

Candidates are classes: documents with equal sets of shingles are one class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.hot_keys import join_by_frequency
from tillroll.llm.storage import stored

BLOCK = 500  # classes of a family compared at a time


class TileSets:
    """The shingle sets of one tile, to count what one has in common with each."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        self.distinct, self.flat = np.unique(np.concatenate(sets), return_inverse=True)
        self.offsets = np.concatenate(([0], np.cumsum([len(s) for s in sets])))[:-1]
        self._marked = np.zeros(len(self.distinct), np.int64)

    def common(self, row: int) -> np.ndarray:
        """How many shingles each set shares with that of ``row``."""
        mine = np.searchsorted(self.distinct, self.sets[row])
        self._marked[mine] = 1
        found = np.add.reduceat(self._marked[self.flat], self.offsets)
        self._marked[mine] = 0
        return found


class Groups:
    """Classes of a tile and which of them are known to be connected; collects the links that connect more."""

    def __init__(self, classes: list[bytes], known: list[bytes | None]):
        numbers: dict[bytes, int] = {}
        self.classes, self.links = classes, []
        self.of = np.array([numbers.setdefault(group or own, len(numbers)) for group, own in zip(known, classes)])

    def link(self, row: int, others: np.ndarray) -> None:
        for other in others.tolist():
            if self.of[other] != self.of[row]:
                self.of[self.of == self.of[other]] = self.of[row]
                self.links.append((self.classes[row], self.classes[other]))


Compare = Callable[[pa.Table, Groups, np.ndarray], None]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows of one tile at a time, from batches in order of family and tile."""
    held, last = [], None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        keys = list(zip(batch.column("family").to_pylist(), batch.column("tile").to_pylist()))
        start = 0
        for row, key in enumerate(keys):
            if key != last:
                if row > start:
                    held.append(table.slice(start, row - start))
                if held:
                    yield pa.concat_tables(held)
                held, last, start = [], key, row
        held.append(table.slice(start))
    if held:
        yield pa.concat_tables(held)


def _compare_tiles(rows: DataFrame, compare: Compare) -> DataFrame:
    """Links found in each tile: a forest that connects all that is linked there."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for tile in _tiles(batches):
            if len(tile) > 1:
                groups = Groups(tile["class"].to_pylist(), tile["group"].to_pylist())
                compare(tile, groups, np.flatnonzero(tile["asks"].to_numpy(zero_copy_only=False)))
                found += groups.links
        yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in found], pa.binary()) for i in (0, 1)], names=["a", "b"])

    return rows.repartition("family", "tile").sortWithinPartitions("family", "tile", "class").mapInArrow(links, "a binary, b binary")


def family_links(candidates: DataFrame, links: DataFrame, compare: Compare, key: str = "class", block: int | None = None) -> DataFrame:
    """Links ``a``, ``b`` between classes that connect exactly what ``compare`` finds alike.

    ``candidates`` has one or more rows for each ``class`` with what ``compare``
    needs.  ``links`` connects the values of ``key`` of classes that
    may be alike.  ``compare`` gets a tile of one family, its groups and the rows
    that ask.  It links each row that asks with all rows like it.
    """
    block, payload = block or BLOCK, [c for c in candidates.columns if c not in (key, "class")]
    families = connected_components(links)
    members = stored(families.toDF(key, "family").union(families.select("component", "component").distinct()), "families")
    blocks = members.groupBy("family").agg(F.ceil(F.count("*") / block).alias("blocks"), F.count("*").alias("members"))
    rows = candidates.join(join_by_frequency(members, blocks, "family", "members", members.count()), key).dropDuplicates(["class"]) \
        .select("family", "blocks", "class", *payload).withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
    rows = stored(rows, "family-members")
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    first = rows.withColumn("tile", F.explode(F.when(F.col("block") == 0, everywhere).otherwise(F.array("block")))) \
        .withColumn("asks", F.col("tile") == F.col("block")).withColumn("group", F.lit(None).cast("binary"))
    columns = ["family", "tile", "asks", "group", "class", *payload]
    found = stored(_compare_tiles(first.select(columns), compare), "first-links")

    large = rows.where("blocks > 1")
    if large.isEmpty():
        return found
    groups = connected_components(found)
    large = stored(large.join(groups.toDF("class", "group"), "class", "left").withColumn("group", F.coalesce("group", "class")), "large-families")
    # One row for each family of more than ``block`` members.
    main = large.groupBy("family", "group").count().groupBy("family").agg(F.max_by("group", "count").alias("main"))
    sizes = large.groupBy("family").agg(F.count("*").alias("members")).join(main, "family")
    rest = join_by_frequency(large, sizes, "family", "members", large.count()).withColumn("asks", F.col("group") != F.col("main"))
    asking = rest.groupBy("family").agg(F.ceil(F.count_if("asks") / block).alias("askers"), F.count("*").alias("members")).where("askers > 0")
    rest = stored(rest, "unlinked")
    rest = join_by_frequency(rest, asking, "family", "members", rest.count()).withColumn("set", F.pmod(F.xxhash64("class", F.lit(1)), "askers"))
    # A tile is one set of askers against one block.
    askers = rest.where("asks").withColumn("other", F.explode(everywhere)).withColumn("tile", F.col("set") * F.col("blocks") + F.col("other"))
    asked = rest.withColumn("set", F.explode(F.sequence(F.lit(0).cast("long"), F.col("askers") - 1))) \
        .withColumn("tile", F.col("set") * F.col("blocks") + F.col("block")).withColumn("asks", F.lit(False))
    return groups.toDF("a", "b").union(_compare_tiles(askers.select(columns).union(asked.select(columns)), compare))


def grouped_documents(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Name each document's group after the smallest ``doc_id`` in it.

    ``classes`` has ``doc`` (a struct with ``doc_id``), ``n_shingles`` and ``class`` (NULL
    for documents that are linked with nothing), read from a written table.
    Returns ``doc``, ``n_shingles`` and ``component_id``.  NULL ids are never the
    smallest.
    """
    groups = connected_components(links).toDF("class", "component")
    ids = classes.where("class IS NOT NULL").groupBy("class").agg(F.min("doc.doc_id").alias("least"), F.count("*").alias("copies")) \
        .join(groups, "class", "left").withColumn("component", F.coalesce("component", "class"))
    ids = stored(ids, "classes")
    least = ids.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("classes"))
    named = join_by_frequency(ids.drop("least"), least, "component", "classes", ids.count()).drop("component")
    found = join_by_frequency(classes.where("class IS NOT NULL"), named, "class", "copies", classes.count())
    return found.select("doc", "n_shingles", "component_id").union(
        classes.where("class IS NULL").select("doc", "n_shingles", "doc.doc_id"))
