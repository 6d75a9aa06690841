"""Mixing documents to target weights by iterative proportional fitting.

Tokens are counted per cell, a combination of source, language and topic.  The
cells' tokens are then scaled to each margin's targets in turn until all hold
(raking); what a cell should give, over what it has, is the probability with
which each of its documents is taken.
"""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.packing import TOKENIZER, with_token_counts
from marquee.llm.work import stored
from marquee.sources.tables import read_table

Cell = tuple[str, ...]
MARGINS = ("source", "lang", "topic")
#: Up to so many cells are raked on the driver, more of them in tables.
IN_MEMORY = 500_000
MISSING = "(none)"
#: Raking ends when a pass moves less than this part of the tokens.
CLOSE = 1e-7


def topic(text: Column) -> Column:
    """What a text is about, by the words and forms it holds.

    Plain searches come first, so that few texts are matched with expressions.
    """
    lower = F.lower(text)
    legal = lower.contains("license") | lower.contains("licence") | lower.contains("copyright") | lower.contains("warranty")
    return (
        F.when(legal, "legal")
        .when(text.contains("=") & text.rlike(r"(?:password|token|api_key|secret) ?="), "technical")
        .when(text.contains("@") & text.rlike(r"[A-Za-z0-9]@[A-Za-z0-9]"), "contact")
        .otherwise("general")
    )


def shares(stock: np.ndarray, weights: np.ndarray, wanted: float) -> np.ndarray:
    """Divide ``wanted`` by weight among values that give no more than their stock."""
    ratio = np.divide(stock, weights, out=np.full(len(stock), np.inf), where=weights > 0)
    order = np.argsort(ratio)
    given = np.concatenate([[0.0], np.cumsum(np.where(weights > 0, stock, 0.0)[order])[:-1]])
    open_ = np.cumsum(weights[order][::-1])[::-1]  # weights of this value and those with larger ratios
    levels = np.divide(wanted - given, open_, out=np.zeros(len(stock)), where=open_ > 0)
    # Values before the first one that isn't short give all they have.
    enough = np.flatnonzero(levels <= ratio[order])
    level = levels[enough[0]] if len(enough) else np.inf
    return np.where(weights > 0, np.minimum(stock, weights * min(level, 1e300)), 0.0)


def rake(have: dict[Cell, float], targets: list[dict[str, float]], share: float) -> dict[Cell, float]:
    """Tokens to take from each cell.

    ``targets`` has, for each margin, the weight of every value; ``share`` is the
    part of all tokens to take.  No cell gives more than it has: where a margin's
    value can't reach its target, it gives all, and the rest of the margin makes
    up for it.  Goes on until a pass over all margins changes nothing; where the
    cells can't meet all margins at once, the last one holds.
    """
    stock = np.array(list(have.values()), float)
    take, wanted, margins = share * stock, share * stock.sum(), []
    for margin, weights in enumerate(targets):
        values = {value: i for i, value in enumerate(dict.fromkeys(cell[margin] for cell in have))}
        of_cell = np.array([values[cell[margin]] for cell in have], np.int64)
        weight = np.array([weights.get(value, 0.0) for value in values], float)
        margins.append((of_cell, shares(np.bincount(of_cell, stock), weight, wanted)))
    change = np.inf
    while have and change > CLOSE * wanted:
        before = take
        for of_cell, goal in margins:
            now = np.bincount(of_cell, take)
            scale = np.divide(goal, now, out=np.zeros(len(goal)), where=now > 0)
            take = np.minimum(stock, take * scale[of_cell])
        change = np.abs(take - before).sum()
    return dict(zip(have, take.tolist()))


def _level(groups: DataFrame, wanted: float) -> float:
    """The tokens for each unit of weight with which the values of a margin, none
    giving more than its ``stock``, give ``wanted`` in all."""
    level, before = 0.0, -1
    is_short = F.lit(False)
    while True:
        found = groups.agg(
            F.sum(F.when(is_short, F.col("stock")).otherwise(0.0)).alias("given"),
            F.sum(F.when(is_short, 0.0).otherwise(F.col("weight"))).alias("weight"),
            F.count_if(is_short).alias("n"),
        ).first()
        if found["n"] == before or not found["weight"]:
            return level
        before, level = found["n"], max(level, (wanted - found["given"]) / found["weight"])
        is_short = F.col("weight") * level >= F.col("stock")


def rake_table(cells: DataFrame, targets: dict[str, DataFrame], share: float) -> DataFrame:
    """``rake`` for any number of cells: adds ``take`` to ``cells``, which has the
    margins and ``have``.  ``targets`` has a table for each margin, with its values
    and their ``weight``."""
    wanted = share * (cells.agg(F.sum("have")).first()[0] or 0.0)
    cells = cells.withColumn("take", share * F.col("have"))
    change = float("inf")
    while change > CLOSE * wanted:
        cells = cells.withColumn("_before", F.col("take"))
        for margin, weights in targets.items():
            groups = cells.groupBy(margin).agg(F.sum("have").alias("stock"), F.sum("take").alias("now")).join(weights, margin, "left")
            groups = stored(groups.fillna(0.0, ["weight"]), "margin")
            goal = F.least("stock", F.col("weight") * _level(groups, wanted))
            scales = groups.select(margin, F.when(F.col("now") > 0, goal / F.col("now")).otherwise(0.0).alias("scale"))
            scaled = cells.join(scales, margin).withColumn("take", F.least("have", F.col("take") * F.col("scale")))
            cells = stored(scaled.drop("scale"), "raked")
        change = cells.agg(F.sum(F.abs(F.col("take") - F.col("_before")))).first()[0] or 0.0
        cells = cells.drop("_before")
    return cells


def tempered(have: dict[Cell, float], margin: int, power: float) -> dict[str, float]:
    """Targets that lift small values: shares of tokens to a power under 1."""
    totals: dict[str, float] = defaultdict(float)
    for cell, n in have.items():
        totals[cell[margin]] += n
    return {value: n**power for value, n in totals.items()}


def mix_documents(
    documents: DataFrame,
    targets: dict[str, dict[str, float]] | None = None,
    share: float = 0.8,
    power: float = 0.7,
    seed: int = 7,
) -> DataFrame:
    """Sample documents so that their tokens meet target weights.

    ``documents`` has ``doc_id``, ``n_tokens`` and the margins ``source``,
    ``lang`` and ``topic``; ``targets`` gives weights by margin and value, and a
    margin without them gets its present shares of tokens to ``power``.  Each
    document is taken with its cell's probability, by a hash of its id and
    ``seed``, so the same documents are taken each time.  Adds ``probability``
    to the rows taken.

    Every value of a margin counts by itself, and a missing one is a value of its
    own.  More than ``IN_MEMORY`` cells stay in tables and off the driver.  Documents without tokens go with their cell; a cell
    without tokens gives none.  Rows that repeat a doc_id are taken together if
    they are in one cell.
    """
    names = [f"_{m}" for m in MARGINS]
    rows = documents.withColumns({n: F.coalesce(F.col(m).cast("string"), F.lit(MISSING)) for n, m in zip(names, MARGINS)})
    cells = stored(rows.groupBy(*names).agg(F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("double").alias("have")), "cells")
    spark = documents.sparkSession
    if len(few := cells.limit(IN_MEMORY + 1).collect()) <= IN_MEMORY:
        have = {tuple(r[n] for n in names): r["have"] for r in few}
        weights = [(targets or {}).get(m) or tempered(have, i, power) for i, m in enumerate(MARGINS)]
        take = rake(have, weights, share)
        schema = ", ".join(f"{n} string" for n in names) + ", have double, take double"
        taken = F.broadcast(spark.createDataFrame([(*cell, n, take[cell]) for cell, n in have.items()], schema))
    else:
        tables = {}
        for name, margin in zip(names, MARGINS):
            given = [(value, float(weight)) for value, weight in ((targets or {}).get(margin) or {}).items()]
            lifted = cells.groupBy(name).agg(F.pow(F.sum("have"), F.lit(power)).alias("weight"))
            tables[name] = spark.createDataFrame(given, f"{name} string, weight double") if given else stored(lifted, "weights")
        taken = rake_table(cells, tables, share)
    chance = F.when(F.col("have") > 0, F.col("take") / F.col("have")).otherwise(0.0)
    found = rows.drop("probability").join(taken.select(*names, chance.alias("probability")), names)
    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return found.where(place < F.col("probability")).select(*(c for c in documents.columns if c != "probability"), "probability")


def measured(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The documents' ids, margins and token counts, without their texts.

    Tokens are those that packing makes, by default with its tokenizer.
    """
    rows = documents.select("doc_id", "source", "lang", topic(F.coalesce("text", F.lit(""))).alias("topic"), F.col("text").alias("_text"))
    return with_token_counts(rows, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def mixing_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored documents taken for a mix that lifts small sources,
    languages and topics."""
    return mix_documents(stored(measured(read_table(spark, folder, "documents")), "measured"))
