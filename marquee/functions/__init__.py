"""Column -> Column helpers used by the movie jobs."""

from marquee.functions.numbers import (
    CONTROL_AND_SPACE,
    cast_numeric,
    decimal_number,
    exact_decimal,
    exact_integer,
    is_blank,
    parse_or_zero,
    whole_number,
)
from marquee.functions.scoring import (
    profit_ratio,
    review_weight,
    round_score,
    scale_to_max,
    sum_components,
    weighted_score,
)
from marquee.functions.text import java_number_text, plain_decimal_text, trim_key, unquote_field

__all__ = [
    "CONTROL_AND_SPACE",
    "cast_numeric",
    "decimal_number",
    "exact_decimal",
    "exact_integer",
    "is_blank",
    "java_number_text",
    "parse_or_zero",
    "plain_decimal_text",
    "profit_ratio",
    "review_weight",
    "round_score",
    "scale_to_max",
    "sum_components",
    "trim_key",
    "unquote_field",
    "weighted_score",
    "whole_number",
]
