"""Comparison of all rows that share a key, in blocks of bounded size, and the groups that links form."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored


def samples_needed(alike: float, marks: int, size: int, recall: float) -> int:
    """Samples of ``size`` marks until two rows agree in a whole one with the chance ``recall``.

    Each of a row's ``marks`` is equal with the chance ``alike``.  All samples are drawn from
    the same marks, so rows that happen to share few of them agree in few samples.
    """
    shared = [math.comb(marks, k) * alike**k * (1 - alike) ** (marks - k) for k in range(marks + 1)]
    missed = [1 - math.comb(k, size) / math.comb(marks, size) for k in range(marks + 1)]

    def enough(samples: int) -> bool:
        return sum(p * m**samples for p, m in zip(shared, missed)) <= 1 - recall

    most = 1
    while not enough(most):
        most *= 2
    return bisect_left(range(most + 1), True, lo=most // 2, key=enough)


def meetings(rows: DataFrame, key: str, row: str, size: int) -> DataFrame:
    """(row, key, i, j) for every pair of blocks in which a row meets others of its key.

    The rows of a key are dealt into blocks of about ``size`` rows.  Every two rows of a key
    meet in exactly one pair (i, j) with i <= j, so a key with many rows is compared by many
    tasks and none holds more than two blocks.  Keys with one row are left out.  ``block``
    is the row's own block.
    """
    blocks = (rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
              .select(key, F.ceil(F.col("rows") / size).cast("int").alias("blocks")))
    dealt = rows.select(row, key).join(blocks, key).withColumn(
        "block", F.pmod(F.xxhash64(row), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return dealt.select(row, key, "block", other.alias("other")).select(
        row, key, "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))


def by_group(rows: DataFrame, keys: list[str], work: Callable[[pa.Table], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``work`` to the rows of each group of equal ``keys``, many small groups to a task."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def closed(table: pa.Table, last: bool) -> tuple[list[pa.RecordBatch], pa.Table]:
            table = table.combine_chunks()
            new = np.zeros(len(table), bool)
            for key in keys:
                values = table.column(key).to_numpy()
                new[1:] |= values[1:] != values[:-1]
            starts = np.concatenate([[0], np.flatnonzero(new), [len(table)]])
            ends = len(starts) - (1 if last else 2)
            done = [work(table.slice(a, b - a)) for a, b in zip(starts[:ends], starts[1 : ends + 1]) if b - a > 1]
            return [d for d in done if d is not None and d.num_rows], table.slice(starts[ends] if not last else len(table))

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                if any(batch.column(k)[-1] != held[0].column(k)[0] for k in keys):
                    done, rest = closed(pa.Table.from_batches(held), last=False)
                    yield from done
                    held = rest.to_batches()
        if held:
            yield from closed(pa.Table.from_batches(held), last=True)[0]

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(task, schema)


def local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``count`` positions reaches through the links."""
    root = np.arange(count)
    while True:
        lowest = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, lowest)
        np.minimum.at(new, right, lowest)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def components(links: DataFrame) -> DataFrame:
    """(row, root) for every row in ``links`` (a, b): the smallest row that it reaches.

    Each pass hangs every row's greater neighbours, then its smaller ones, on the smallest
    row it knows, until nothing changes.  A pass is written to the shared folder.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("least")), "a").withColumn("least", F.least("a", "least"))

    stars, before = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                           .distinct(), "links"), None
    while True:
        both = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = smallest(large)
        small = small.select("b", "least").union(small.select(F.col("a").alias("b"), "least")).where("b != least")
        stars = stored(small.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), "links")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = stars.select(F.col("b").alias("a"), "b").distinct()
            return stars.union(roots).select(F.col("a").alias("row"), F.col("b").alias("root"))
        before = now


#: What the comparison of two blocks yields for each linked row: the copies that it is linked to, and a row it reaches.
LINKS = "row long, links long, root long"


def compare(group: pa.Table, pairs: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
            first: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> pa.RecordBatch | None:
    """Links between the two blocks that ``group`` holds (columns row, copies, block, i, j).

    ``pairs`` takes the positions of the rows on either side and returns the linked ones.
    ``first`` tells which of them are counted here and not where the same two rows meet again.
    """
    i, j = group.column("i")[0].as_py(), group.column("j")[0].as_py()
    block = group.column("block").to_numpy()
    left, right = pairs(np.flatnonzero(block == i), np.flatnonzero(block == j))
    if i == j:
        left, right = left[left < right], right[left < right]
    if not len(left):
        return None
    rows, copies, links = group.column("row").to_numpy(), group.column("copies").to_numpy(), np.zeros(len(block), np.int64)
    counted = first(left, right) if first else slice(None)
    np.add.at(links, left[counted], copies[right[counted]])
    np.add.at(links, right[counted], copies[left[counted]])
    order = np.argsort(rows, kind="stable")  # so that the smallest position is the smallest row
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    root = order[local_roots(len(rows), place[left], place[right])][place]
    met = np.unique(np.concatenate([left, right]))
    return pa.RecordBatch.from_pydict({"row": rows[met], "links": links[met], "root": rows[root[met]]})


def linked_groups(classes: DataFrame, found: DataFrame) -> DataFrame:
    """(row, n_links, component_id) for each of ``classes`` (row, least, copies), given the links ``found``.

    Equal copies count as linked.  ``component_id`` is the smallest ``least`` reached.
    """
    found = stored(found, "links-found")
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    roots = components(found.select(F.col("row").alias("a"), F.col("root").alias("b")))
    joined = classes.join(links, "row", "left").join(roots, "row", "left").withColumn("root", F.coalesce("root", "row"))
    joined = stored(joined, "linked-classes")
    least = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    return joined.join(least, "root").select(
        "row", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
