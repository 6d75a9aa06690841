"""Exact search for the highest inner products with a dual-tree cover tree.

Queries and data hang in one tree.  Its first level, shared by all tasks, deals
both into nodes around a few centres; each task grows the levels below for the
vectors it gets.  A pair of nodes is passed over if its centres and covering
radii show that no product in it reaches the worst k-th score of its queries.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.work import Batches, map_batches, stored
from marquee.sources.tables import read_table

CENTRES = 24
#: Children that a node's points are dealt to, and points that aren't split further.
CHILDREN, LEAF = 8, 256
#: Vectors of a node that one task searches at a time.
BLOCK = 8000
#: The score of a missing place, below all others.
NONE = -(1 << 62)


@dataclass
class Node:
    """Points of a cover tree, all within ``radius`` of ``centre``."""

    at: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover(points: np.ndarray, at: np.ndarray | None = None) -> Node:
    """A cover tree over ``points``: each child's centre lies outside the balls
    of those before it, as long as there are places for children."""
    at = np.arange(len(points)) if at is None else at
    own = points[at]
    away = np.sqrt(((own - own[0]) ** 2).sum(axis=1))
    node = Node(at, own[0], float(away.max()))
    if len(at) > LEAF and node.radius > 0:
        nearest, child = away, np.zeros(len(at), int)
        for n in range(1, CHILDREN):
            far = int(nearest.argmax())
            if nearest[far] <= node.radius / 2:
                break
            distance = np.sqrt(((own - own[far]) ** 2).sum(axis=1))
            child[distance < nearest] = n
            nearest = np.minimum(nearest, distance)
        node.children = [cover(points, at[child == n]) for n in np.unique(child)]
    return node


def most(a: Node, b: Node) -> float:
    """No product of a point of ``a`` and one of ``b`` is higher."""
    x, y = np.linalg.norm(a.centre), np.linalg.norm(b.centre)
    return float(a.centre @ b.centre) + x * b.radius + y * a.radius + a.radius * b.radius + 1e-6 * (1 + x * y)


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int, floor: np.ndarray):
    """Each query's best ``k`` scores and ids; ``floor`` has scores that its
    k-th must reach.  Missing places have the score ``NONE``."""
    scores, ids = np.full((len(queries), k), NONE), np.full((len(queries), k), np.iinfo(np.int64).max)
    stack = [(cover(queries), cover(data))]
    while stack:
        a, b = stack.pop()
        if most(a, b) < np.maximum(scores[a.at, -1], floor[a.at]).min():
            continue
        if a.children or b.children:
            pairs = [(x, y) for x in a.children or [a] for y in b.children or [b]]
            stack += sorted(pairs, key=lambda p: p[0].centre @ p[1].centre)
            continue
        found = np.rint(queries[a.at] @ data[b.at].T).astype(np.int64)
        found[query_ids[a.at][:, None] == data_ids[b.at]] = NONE
        all_scores = np.concatenate([scores[a.at], found], axis=1)
        all_ids = np.concatenate([ids[a.at], np.broadcast_to(data_ids[b.at], found.shape)], axis=1)
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
        scores[a.at], ids[a.at] = np.take_along_axis(all_scores, best, 1), np.take_along_axis(all_ids, best, 1)
    return scores, ids


def _searching(k: int):
    def found(key: tuple, queries: pd.DataFrame, data: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or data.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        scores, ids = search(
            np.array(queries["v"].tolist(), float), queries["vec_id"].to_numpy(), np.array(data["v"].tolist(), float),
            data["vec_id"].to_numpy(), k, queries["floor"].to_numpy(),
        )
        row, place = np.nonzero(scores != NONE)
        return pd.DataFrame({"query_id": queries["vec_id"].to_numpy()[row], "vec_id": ids[row, place], "score": scores[row, place]})

    return found


def _dealing(centres: dict[int, np.ndarray]) -> Callable[[Batches], Batches]:
    """Give each vector its nearest centre and the distance to it."""

    def dealt(batches):
        for batch in batches:
            vectors = batch.column("v")
            sizes = vectors.value_lengths().to_numpy()
            node, away = np.zeros(len(sizes), int), np.zeros(len(sizes))
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                points = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size).astype(float)
                distances = np.stack([np.sqrt(((points - c) ** 2).sum(axis=1)) for c in centres[size]])
                node[rows], away[rows] = distances.argmin(axis=0), distances.min(axis=0)
            columns = [batch.column("vec_id"), vectors, *map(pa.array, (sizes.astype(int), node, away))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "v", "size", "node", "away"])

    return dealt


def highest_products(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """For each query, the ``k`` other vectors with the highest inner product.

    ``vectors`` has ``vec_id`` and ``v``, an array of integers; ``is_query`` is an
    SQL condition on ``vec_id``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``; ties go to the smaller vec_id, and a query with
    fewer others gets all.  Only vectors of equal length are compared.  Rows with
    a null in either column, or an empty vector, take no part; rows that repeat a
    vec_id are one vector, that with the smallest components.

    Of equal vectors, only the k + 1 smallest ids can be in a result, so the
    others aren't searched.  The centres are a sample of bounded size; they only
    decide where vectors are searched, not what is found.  Each query is first
    searched for in its own node; only nodes that can hold better vectors follow.
    """
    rows = vectors.where("vec_id is not null and size(v) > 0 and forall(v, x -> x is not null)")
    rows = stored(rows.groupBy("vec_id").agg(F.min("v").alias("v")), "vectors")
    sample = rows.select("v", F.size("v").alias("size"), F.xxhash64("v").alias("hash")).distinct()
    first = Window.partitionBy("size").orderBy("hash", "v")
    sample = sample.withColumn("n", F.row_number().over(first)).where(F.col("n") <= CENTRES).collect()
    centres = {size: np.array([r["v"] for r in sample if r["size"] == size], float) for size in {r["size"] for r in sample}}
    kinds = "vec_id long, v array<long>, size long, node long, away double"
    dealt = stored(map_batches(rows, _dealing(centres), kinds), "dealt")

    same = Window.partitionBy("v").orderBy("vec_id")
    data = dealt.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n")
    queries = dealt.where(is_query)
    nodes = ["size", "node"]

    def blocks(df: DataFrame, name: str) -> DataFrame:
        counts = df.groupBy(*nodes).agg(F.ceil(F.count("*") / BLOCK).alias("n"), F.max("away").alias(f"radius_{name}"))
        return df.join(F.broadcast(counts), nodes).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("n"))).drop("n")

    data, queries = stored(blocks(data, "d"), "data"), stored(blocks(queries, "q"), "queries")
    data_blocks = data.select("size", F.col("node").alias("to"), F.col("block").alias("to_block"), "radius_d").distinct()
    result = "query_id long, vec_id long, score long"

    def searched(queries: DataFrame) -> DataFrame:
        cell = ["size", "node", "block", "to", "to_block"]
        asked = queries.select(*cell, "vec_id", "v", "floor")
        pairs = asked.select(*cell).distinct().toDF("size", "for_node", "for_block", "to", "to_block")
        held = data.select("size", F.col("node").alias("to"), F.col("block").alias("to_block"), "vec_id", "v")
        held = held.join(pairs, ["size", "to", "to_block"])
        return asked.groupBy(*cell).cogroup(held.groupBy(*pairs.columns)).applyInPandas(_searching(k), result)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    places = queries.join(F.broadcast(data_blocks), "size")
    own = stored(searched(places.where("node = to").withColumn("floor", F.lit(NONE))), "own")
    ranked = own.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    floors = ranked.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    places = places.where("node <> to").join(floors, "vec_id", "left").withColumn("floor", F.coalesce("floor", F.lit(NONE)))
    bounds = [
        (int(size), i, j, float(c[i] @ c[j]), float(np.linalg.norm(c[i])), float(np.linalg.norm(c[j])))
        for size, c in centres.items() for i in range(len(c)) for j in range(len(c))
    ]
    spark = vectors.sparkSession
    bounds = spark.createDataFrame(bounds, "size long, node long, to long, product double, norm_q double, norm_d double")
    worst = places.groupBy("size", "node", "block").agg(F.min("floor").alias("worst"))
    reach = F.expr("product + norm_q * radius_d + norm_d * radius_q + radius_q * radius_d + 0.001")
    places = places.join(F.broadcast(bounds), ["size", "node", "to"]).join(worst, ["size", "node", "block"]).where(reach >= F.col("worst"))
    found = ranked.drop("rank").union(searched(places))
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def whole_steps(embeddings: DataFrame, steps: int = 64) -> DataFrame:
    """Vectors with each component x as floor(steps * x); without those that are
    null or hold null or non-finite components."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(steps * x.cast("double")).cast("long"))
    return embeddings.where(sound).select("vec_id", whole.alias("v"))


def highest_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best vectors for every twentieth stored embedding."""
    return highest_products(whole_steps(read_table(spark, folder, "embeddings")), "vec_id % 20 = 0")
