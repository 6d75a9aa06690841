"""Comparing the members of buckets in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.work import Batches

#: Members of one bucket that are compared with as many others at a time.
BLOCK = 1000
#: A bucket and two of its blocks.
CELL = ("key", "low", "high")


def in_cells(members: DataFrame) -> DataFrame:
    """Deal the members of each bucket (``key``, ``node``) into blocks, and each
    block into the cells where it meets itself and the others.

    Buckets with one member are left out.  Adds ``block``, ``low`` and ``high``.
    """
    buckets = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = buckets.select("key", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    placed = members.join(buckets, "key").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.select(*members.columns, "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def each_cell(compare: Callable[[pa.Table], dict[str, np.ndarray]]) -> Callable[[Batches], Batches]:
    """Call ``compare`` with all rows of each cell; rows come sorted by cell."""

    def result(parts: list[pa.RecordBatch]):
        if sum(p.num_rows for p in parts) > 1:
            found = compare(pa.Table.from_batches(parts))
            if len(found["a"]):
                yield pa.RecordBatch.from_pydict(found)

    def compared(batches):
        kept: list[pa.RecordBatch] = []  # the rows so far of the last cell
        for batch in batches:
            if not batch.num_rows:
                continue
            cells = np.stack([batch.column(name).to_numpy() for name in CELL])
            starts = [0, *(np.flatnonzero((cells[:, 1:] != cells[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            if kept and any(kept[0].column(name)[0] != batch.column(name)[0] for name in CELL):
                yield from result(kept)
                kept = []
            for start, end in zip(starts[:-2], starts[1:-1]):
                yield from result([*kept, batch.slice(start, end - start)])
                kept = []
            kept.append(batch.slice(starts[-2]))
        yield from result(kept)

    return compared


def sides(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the rows of a cell's two blocks; one array if they are
    the same block."""
    low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
    block = rows.column("block").to_numpy()
    a = np.flatnonzero(block == low)
    return a, a if low == high else np.flatnonzero(block == high)


def lists(rows: pa.Table, column: str) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return rows.column(column).combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def first_met(keys: np.ndarray, i: np.ndarray, j: np.ndarray, key: int) -> np.ndarray:
    """Whether ``key`` is the smallest bucket that rows i and j share, so that a
    pair counts in one bucket only."""
    found = np.zeros(len(i), bool)
    for start in range(0, len(i), 20_000):
        x, y = keys[i[start : start + 20_000]], keys[j[start : start + 20_000]]
        shared = np.where((x[:, :, None] == y[:, None, :]).any(axis=2), x, np.iinfo(np.int64).max).min(axis=1)
        found[start : start + 20_000] = shared == key
    return found
