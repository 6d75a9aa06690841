"""DataFrame -> DataFrame building blocks of the movie jobs."""

from marquee.operators.aggregate import (
    global_maxima,
    group_mean,
    group_metrics,
    group_sum,
    group_weighted_mean,
    total_scores,
    weighted_mean,
)
from marquee.operators.combine import attach_scalars, stack_columns, union_scores
from marquee.operators.rank import global_rank, top_k
from marquee.operators.select import (
    above,
    fill_missing,
    filter_above,
    filter_equals,
    pick_fields,
    project_columns,
)
from marquee.operators.views import shared_input, staged_views

__all__ = [
    "above",
    "attach_scalars",
    "fill_missing",
    "filter_above",
    "filter_equals",
    "global_maxima",
    "global_rank",
    "group_mean",
    "group_metrics",
    "group_sum",
    "group_weighted_mean",
    "pick_fields",
    "project_columns",
    "shared_input",
    "stack_columns",
    "staged_views",
    "top_k",
    "total_scores",
    "union_scores",
    "weighted_mean",
]
