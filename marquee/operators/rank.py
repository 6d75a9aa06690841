"""Top-k and full rankings.

``top_k`` keeps the best ``k`` rows: Spark plans it as a per-task top-k
followed by one merge of at most ``k`` rows per task, so no task ever holds
more than ``k`` rows per input partition.

``global_rank`` numbers every row 1..n in sort order.  A window with no
partition would move the whole table into one task; instead the table is
range-partitioned and sorted by Spark, each row takes its position inside
its partition, and per-partition row counts (one small row per partition)
turn positions into global ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_folder

# monotonically_increasing_id() keeps the partition index in the upper 31 bits
# and the row's position inside its partition in the lower 33 bits.
_POSITION_BITS = 33


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank_col`` (int).

    ``order`` should be a total order (end it with a unique key) so that the
    cut at ``k`` does not depend on how rows are spread over tasks.
    """
    best = df.orderBy(*order).limit(k)
    # Numbering runs over the k kept rows only, as one group.
    return best.withColumn(rank_col, F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n without gaps in ``order``; ``rank_col`` is bigint.

    ``order`` must be a total order (end it with a unique key).  The sorted
    table is checkpointed to the session's checkpoint folder once, so the
    row positions are fixed before the partition counts are taken and a lost
    executor cannot renumber rows.
    """
    ensure_checkpoint_folder(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_row_id"), _POSITION_BITS)
    position = F.col("_row_id").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a window over it stays small however large df is.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(
                Window.partitionBy(F.lit(0)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    ranked = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return ranked.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + position + 1).cast("bigint").alias(rank_col),
    )
