"""Publishing a stream's current result after each micro-batch.

Snapshots are appended under ``<out>/epoch=<batch>`` and never rewritten.
A micro-batch that is run again after a failure writes the same rows again
into its own epoch, so readers drop repeated keys within the newest epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.views import shared_input


def snapshot_writer(out: str, shape: Callable[[DataFrame], DataFrame] | None = None, reuse_batch: bool = False):
    """A ``foreachBatch`` function that appends each batch's rows (optionally
    reshaped by ``shape``) as snapshot ``epoch=<batch id>`` under ``out``.

    With ``reuse_batch`` the batch is kept in memory while ``shape`` reads it
    more than once, and released after the write.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        if reuse_batch:
            batch = shared_input(batch)
        try:
            rows = batch if shape is None else shape(batch)
            (
                rows.withColumn("epoch", F.lit(epoch).cast("bigint"))
                .write.mode("append")
                .partitionBy("epoch")
                .parquet(out)
            )
        finally:
            if reuse_batch:
                batch.unpersist()

    return write


def latest_snapshot(spark: SparkSession, out: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The rows of the newest snapshot under ``out``, one per key.

    ``schema`` gives the published columns (without ``epoch``); before the
    first batch has been published the result is empty.
    """
    try:
        snapshots = spark.read.schema(f"{schema}, epoch bigint").parquet(out)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return spark.createDataFrame([], schema)
    # The newest epoch is a scalar subquery, so only its folder is read.
    newest = snapshots.agg(F.max("epoch")).scalar()
    rows = snapshots.filter(F.col("epoch") == newest).drop("epoch")
    return rows.dropDuplicates(list(keys))
