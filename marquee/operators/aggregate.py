"""Grouped and global aggregates.

All of them are single ``groupBy().agg()`` or ``agg()`` calls, so Spark
plans a partial aggregate before the shuffle and a final one after it: a key
that holds a large share of the rows is reduced to one row per task before
it moves, and the shuffle carries only those partial rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _keys(key) -> list:
    return list(key) if isinstance(key, (list, tuple)) else [key]


def group_sum(df: DataFrame, key, value: Column | str, name: str = "total") -> DataFrame:
    """Sum of ``value`` per key; NULL values are skipped and a group with no
    value sums to NULL."""
    return df.groupBy(*_keys(key)).agg(F.sum(_col(value)).alias(name))


def group_mean(df: DataFrame, key, value: Column | str, name: str = "mean") -> DataFrame:
    """Arithmetic mean of ``value`` per key (kept as a running sum and count)."""
    return df.groupBy(*_keys(key)).agg(F.avg(_col(value)).alias(name))


def weighted_mean(value_times_weight: Column | str, weight: Column | str) -> Column:
    """Aggregate ``sum(v * w) / sum(w)``, or 0 when the weights sum to 0."""
    total_weight = F.sum(_col(weight))
    return F.when(total_weight == 0, F.lit(0.0)).otherwise(
        F.sum(_col(value_times_weight)) / total_weight
    )


def group_weighted_mean(
    df: DataFrame, key, value: Column | str, weight: Column | str, name: str = "weighted_mean"
) -> DataFrame:
    """``sum(value * weight) / sum(weight)`` per key, 0 when the weights sum to 0."""
    return df.groupBy(*_keys(key)).agg(
        weighted_mean(_col(value) * _col(weight), weight).alias(name)
    )


def group_metrics(df: DataFrame, key, metrics: dict[str, Column]) -> DataFrame:
    """Several aggregates per key in one pass: ``{name: aggregate column}``."""
    return df.groupBy(*_keys(key)).agg(*[agg.alias(name) for name, agg in metrics.items()])


def global_maxima(df: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """One row holding the maximum of each column over all rows:
    ``{name: column}``.  With no rows the single row holds NULLs."""
    return df.agg(*[F.max(_col(c)).alias(name) for name, c in columns.items()])


def total_scores(scores: DataFrame, key, score: str = "score", name: str = "total") -> DataFrame:
    """Add stacked ``(key, score)`` rows into one total per key."""
    return scores.groupBy(*_keys(key)).agg(F.sum(score).alias(name))
