"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by fast Hadamard rotations; the axis it then lies closest to,
with its sign, is its hash.  Three hashes and the number of the table name a
bucket, and each vector also goes to the buckets next to its own.  Vectors that
meet in a bucket are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.llm.blocks import CELL, each_cell, first_met, in_cells, lists, sides
from marquee.llm.components import connected_components
from marquee.llm.work import Batches, long_lists, map_batches, mix, stored
from marquee.sources.tables import read_table

HASHES = 3


def tables(size: int) -> int:
    """How many tables of hashes vectors of ``size`` components need.

    The wider the vectors, the less often two close ones share a bucket of one table.
    With these numbers 99 in 100 pairs with a cosine of just 0.9 meet at any width.
    """
    return max(10, 3 * size.bit_length() - 11)


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; rows have 2**n columns."""
    width = 1
    while width < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, width)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), -1)
        width *= 2
    return rows


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """The buckets of each vector, sorted: in each table its own and those where
    one hash is that of the second closest axis."""
    size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), size))
    padded[:, : vectors.shape[1]] = vectors
    keys = []
    for table in range(tables(size)):
        axes = []
        for part in range(HASHES):
            turned = padded
            for signs in np.random.default_rng((table, part, size)).choice([-1.0, 1.0], (3, size)):
                turned = hadamard(turned * signs)
            both = np.concatenate([turned, -turned], axis=1)
            axes.append(np.argsort(-both, axis=1, kind="stable")[:, :2].astype(np.uint64))
        for second in range(-1, HASHES):
            key = np.full(len(vectors), (vectors.shape[1] << 8) + table + 1, np.uint64)
            for part, found in enumerate(axes):
                key = mix(key) + found[:, int(part == second)]
            keys.append(mix(key))
    return np.sort(np.stack(keys, axis=1).view(np.int64), axis=1)


def directions(vectors: np.ndarray) -> np.ndarray:
    """The vectors as doubles of length 1."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that squares of tiny or huge values stay finite
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _hashing(batches: Batches) -> Batches:
    for batch in batches:
        vectors = batch.column("embedding")
        widths = vectors.value_lengths().to_numpy()
        keys = [None] * len(widths)
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            block = vectors.take(pa.array(at)).flatten().to_numpy().reshape(len(at), width)
            for i, key in zip(at, bucket_keys(directions(block))):
                keys[i] = key.view(np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("node"), long_lists(keys)], ["node", "keys"])


def _comparing(least: float) -> Callable[[Batches], Batches]:
    """Compare the two blocks of each cell.  A pair that meets in several buckets
    counts in the one with the smallest key."""

    def compare(rows: pa.Table) -> dict[str, np.ndarray]:
        units, nodes, copies = directions(lists(rows, "embedding")), rows.column("node").to_numpy(), rows.column("copies").to_numpy()
        a, b = sides(rows)
        i, j = np.nonzero(units[a] @ units[b].T >= least)
        i, j = a[i], b[j]
        if a is b:
            i, j = i[i < j], j[i < j]
        counted = first_met(lists(rows, "keys"), i, j, rows.column("key")[0].as_py())
        i, j = i[counted], j[counted]
        links = np.bincount(i, copies[j], len(rows)) + np.bincount(j, copies[i], len(rows))
        lowest = nodes.copy()
        np.minimum.at(lowest, i, nodes[j])
        np.minimum.at(lowest, j, nodes[i])
        # Where the smallest neighbours alone would leave a group in parts, the other links follow.
        loose = lowest[i] != lowest[j]
        some = links > 0
        return {
            "a": np.concatenate([nodes[some], nodes[i[loose]]]),
            "b": np.concatenate([lowest[some], nodes[j[loose]]]),
            "links": np.concatenate([links[some], np.zeros(loose.sum())]).astype(np.int64),
        }

    return each_cell(compare)


def near_duplicate_vectors(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``least``.

    Returns a row per row of ``embeddings``: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest vec_id reachable over links)
    and ``kept`` (whether that is its own).  No link below ``least`` is made; a
    link at it may be missed, as hashing finds pairs by chance.

    Vectors that are null, empty or zero, or hold null or non-finite components
    are linked with nothing, and so are rows without a vec_id.  Vectors of
    different lengths are never linked.  Equal vectors are one class and are
    compared as one; rows that repeat a vec_id count as rows of their own.

    A bucket of any size is compared in blocks of bounded size, spread over
    tasks, which return counts and a few links instead of all pairs.
    """
    # Vectors travel as they are stored; floats take half the room of doubles.
    kind = "float" if embeddings.schema["embedding"].dataType == T.ArrayType(T.FloatType()) else "double"
    rows = embeddings.select("vec_id", F.col("embedding").cast(f"array<{kind}>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.withColumn("class", F.when(sound & F.exists("embedding", lambda x: x != 0), F.xxhash64("embedding")))
    known = rows.where("class is not null and vec_id is not null")
    classes = stored(known.groupBy("class", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "classes")
    hashed = stored(map_batches(classes.select("node", "embedding"), _hashing, "node long, keys array<long>"), "hashed")
    members = hashed.select("node", F.explode("keys").alias("key")).distinct()
    cells = in_cells(members)
    several = cells.select("node").distinct()
    met = stored(hashed.join(several, "node").join(classes.select("node", "copies", "embedding"), "node"), "met")
    cells = cells.join(met, "node").repartition(*CELL).sortWithinPartitions(*CELL)
    found = stored(map_batches(cells, _comparing(least), "a long, b long, links long"), "compared")
    groups = connected_components(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    of_class = classes.join(counts, "node", "left").join(groups, "node", "left").select(
        "class", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    result = rows.withColumn("class", F.when(F.col("vec_id").isNotNull(), F.col("class"))).join(of_class, ["class", "embedding"], "left")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))
    )


def near_duplicate_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all stored embeddings."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
