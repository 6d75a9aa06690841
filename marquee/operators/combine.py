"""Attaching global values to grouped rows, and stacking score tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row table (such as global maxima) to every row.

    Each column becomes a scalar subquery: Spark computes ``one_row`` once
    (subqueries over the same table are merged into one), then uses the
    values as constants in every task.  No join is planned and ``df`` is not
    moved.  ``one_row`` should be a global aggregate (``df.agg(...)`` with no
    grouping), which always has exactly one row; more than one row is an
    error.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


def union_scores(*tables: DataFrame) -> DataFrame:
    """UNION ALL of tables with the same columns, matched by name; equal rows are kept."""
    return reduce(lambda a, b: a.unionByName(b), tables)


def stack_columns(
    df: DataFrame, keys: list[str], columns: dict[str, str], name_col: str = "component", value_col: str = "score"
) -> DataFrame:
    """Turn wide score columns into one row per key and column.

    ``columns`` maps each output label to its column.  This is the
    union of one table per column, done in a single pass with ``unpivot``.
    """
    renamed = df.select(*keys, *[F.col(c).alias(label) for label, c in columns.items()])
    return renamed.unpivot(keys, list(columns), name_col, value_col)
