"""Reading the stored Parquet tables the jobs start from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    Parquet keeps the scan columnar: only the columns a job selects are
    read, and simple filters are pushed into the file scan.
    """
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the stored table.

    Readers of the returned DataFrame read the written files, not the plan
    that made them, so the work is done once and survives lost executors.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
