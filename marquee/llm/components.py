"""Connected components of a graph whose links are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.work import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has the integer columns ``a`` and ``b``, in any order and with
    repeats; a node linked only with itself has no row in the result, which
    has the columns ``node`` and ``component``.

    Every pass hangs a node's larger neighbours on its smallest neighbour, then
    does the same with the smaller ones, until nothing changes.  The table of
    links never grows, minima are taken before rows are moved, and a node with
    many links is only ever a key of a join, which Spark can split.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        size = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before or not size[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = size
        both = links.union(links.select("b", "a")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
        hung = both.where("v > u").join(lowest, "u").select(F.col("v").alias("a"), F.col("low").alias("b"))
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        again = hung.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(again.union(lowest).distinct(), "links")
