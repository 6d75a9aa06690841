"""Projections, filters and missing-value handling."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_columns(df: DataFrame, columns: dict[str, Column | str]) -> DataFrame:
    """Select and rename: ``{new_name: column}``, in the given order."""
    return df.select(*[_col(c).alias(name) for name, c in columns.items()])


def pick_fields(
    df: DataFrame, fields: dict[str, int], fields_col: str = "fields", keep: Iterable[str] = ()
) -> DataFrame:
    """Take fields of an ``array<string>`` column by zero-based index.

    A field past the end of a short array is NULL, never an error.
    """
    arr = F.col(fields_col)
    return df.select(*keep, *[F.get(arr, i).alias(name) for name, i in fields.items()])


def filter_equals(df: DataFrame, column: Column | str, value) -> DataFrame:
    """Keep rows whose column equals ``value`` exactly (case and padding
    matter; NULL never matches).  A plain equality reaches the file scan as a
    pushed filter."""
    return df.filter(_col(column) == F.lit(value))


def above(column: Column | str, threshold, default=0) -> Column:
    """Predicate ``coalesce(column, default) > threshold``.

    When the default itself is not above the threshold, a missing value can
    never pass, and the plain comparison ``column > threshold`` says the same
    thing in a form the file scan can use to skip data.
    """
    c = _col(column)
    if default is None or default <= threshold:
        return c > F.lit(threshold)
    return F.coalesce(c, F.lit(default)) > F.lit(threshold)


def filter_above(df: DataFrame, column: Column | str, threshold, default=0) -> DataFrame:
    """Keep rows whose value, with NULL taken as ``default``, is strictly above ``threshold``."""
    return df.filter(above(column, threshold, default))


def fill_missing(df: DataFrame, columns: Iterable[str], default=0) -> DataFrame:
    """Replace NULL with ``default`` in ``columns`` so those rows still count
    in sums and means."""
    columns = list(columns)
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(default)).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )
