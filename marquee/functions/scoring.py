"""Score arithmetic for the director and language leaderboards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def review_weight(*counts: Column | str) -> Column:
    """How much a movie's rating counts: the sum of its review counts."""
    return reduce(lambda a, b: a + b, [_col(c) for c in counts])


def weighted_score(rating: Column | str, weight: Column | str) -> Column:
    """A movie's rating multiplied by its review weight."""
    return _col(rating) * _col(weight)


def profit_ratio(gross: Column | str, budget: Column | str) -> Column:
    """``(gross - budget) / budget``, or 0 when the budget is 0.

    A ratio, never multiplied by 100; a loss gives a negative value.
    """
    gross, budget = _col(gross), _col(budget)
    return F.when(budget == 0, F.lit(0.0)).otherwise(
        (gross - budget).cast("double") / budget
    )


def scale_to_max(value: Column | str, maximum: Column | str, zero_max_is_null: bool = False) -> Column:
    """``value / maximum * 100``: a value on a scale where the maximum is 100.

    When the maximum is 0 the result is 0, or NULL with
    ``zero_max_is_null=True``.  Nothing is clamped: a negative maximum flips
    the sign.
    """
    value, maximum = _col(value), _col(maximum)
    if zero_max_is_null:
        return F.try_divide(value, maximum) * 100
    return F.when(maximum == 0, F.lit(0.0)).otherwise(value / maximum * 100)


def sum_components(*parts: Column | str) -> Column:
    """Equal-weight sum of score components, added left to right (NULL if any is NULL)."""
    return reduce(lambda a, b: a + b, [_col(c) for c in parts])


def round_score(c: Column | str, places: int = 2) -> Column:
    """Round to ``places`` decimals, exact halves going up (-0.125 -> -0.12).

    ``F.round`` rounds halves away from zero (-0.125 -> -0.13) and rounds the
    decimal value of the double rather than the double itself, so it differs
    from the printed leaderboard for some scores.
    """
    scale = 10 ** places
    return F.floor(_col(c) * scale + 0.5) / scale
