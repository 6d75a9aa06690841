"""Named intermediate results and shared inputs."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from marquee.session import ensure_checkpoint_folder


def staged_views(
    spark: SparkSession, df: DataFrame, steps: Sequence[tuple[str, str]], source: str, stored: Collection[str] = ()
) -> DataFrame:
    """Run a chain of SQL steps, each able to read the ones before it.

    ``df`` is registered as the temporary view ``source``; each step is
    ``(name, sql)`` and its result is registered as ``name``.  Views are
    only names for plans, so Spark optimises the whole chain as one query.
    Steps named in ``stored`` are checkpointed, for results that later steps
    read more than once.  Returns the last step's result, which no longer
    needs the views; they are dropped.
    """
    names = [source]
    df.createOrReplaceTempView(source)
    result = df
    try:
        for name, sql in steps:
            result = spark.sql(sql)
            if name in stored:
                ensure_checkpoint_folder(spark)
                result = result.checkpoint(eager=True)
            result.createOrReplaceTempView(name)
            names.append(name)
    finally:
        for name in names:
            spark.catalog.dropTempView(name)
    return result


def shared_input(df: DataFrame) -> DataFrame:
    """Keep ``df`` in executor memory (spilling to disk) for several readers.

    Use it when one costly input feeds more than one action; the caller
    calls ``unpersist()`` when done.  Cached blocks are rebuilt from the
    plan if an executor is lost.
    """
    return df.persist()
