"""Merging per-director score sums from batches of CSV lines into a stored
director table, idempotently.

The store is a folder of versions.  Each version holds the whole director
table; the batches (source file names) merged so far are one growing list:

    <store>/versions/v<number>-<unique id>/table   one row per director
    <store>/applied                                one row per merged batch and its version
    <store>/commits                                one row per version

A merge sums the lines per batch and director, drops the sums of batches
already applied, adds the others to the newest committed version (inserting
new directors), and writes a new version.  Only then is the version committed
by appending its row to ``commits``.  A merge that stops half way leaves an
uncommitted folder that no reader looks at, so a rerun starts again from
the last committed version; merging a batch a second time changes nothing.
One writer at a time is assumed.

``merge_batches`` merges the batches of a DataFrame of lines;
``merge_arriving_files`` does the same for files as they arrive, one
micro-batch at a time.  ``director_table`` and ``applied_batches`` read the
newest committed version.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.numbers import parse_or_zero
from marquee.functions.scoring import profit_ratio, review_weight
from marquee.functions.text import trim_key
from marquee.operators.combine import union_scores
from marquee.operators.views import shared_input
from marquee.plans import layout as L
from marquee.plans.lines import eligible_lines, field, line_fields
from marquee.session import ensure_checkpoint_folder
from marquee.sources.text import without_return

# Columns of the stored director table.
SUM_COLUMNS = (
    "movies",
    "weight_sum",
    "weighted_score_sum",
    "profit_sum",
    "director_likes_sum",
    "cast_likes_sum",
    "movie_likes_sum",
)

TABLE_SCHEMA = T.StructType(
    [T.StructField("director_name", T.StringType())]
    + [
        T.StructField(c, T.DoubleType() if c in ("weighted_score_sum", "profit_sum") else T.LongType())
        for c in SUM_COLUMNS
    ]
)


def batch_sums(lines: DataFrame, header: str = L.HEADER_LINE, per: tuple[str, ...] = ()) -> DataFrame:
    """Per trimmed director name (and the columns ``per``), the sums of one set
    of lines' eligible rows."""
    rows = eligible_lines(line_fields(lines, header, keep=per))

    def n(i: int):
        return parse_or_zero(field(i), "bigint")

    weight = review_weight(n(L.CRITICS), n(L.VOTED_USERS), n(L.USER_REVIEWS))
    def amount(i: int):
        return parse_or_zero(field(i), "double")

    rating = amount(L.RATING)
    keyed = rows.select(
        *per,
        trim_key(field(L.DIRECTOR)).alias("director_name"),
        weight.alias("w"),
        (rating * weight).alias("ws"),
        profit_ratio(amount(L.GROSS), amount(L.BUDGET)).alias("p"),
        n(L.DIRECTOR_LIKES).alias("dl"),
        n(L.CAST_LIKES).alias("cl"),
        n(L.MOVIE_LIKES).alias("ml"),
    )
    return keyed.groupBy(*per, "director_name").agg(
        F.count(F.lit(1)).alias("movies"),
        F.sum("w").alias("weight_sum"),
        F.sum("ws").alias("weighted_score_sum"),
        F.sum("p").alias("profit_sum"),
        F.sum("dl").alias("director_likes_sum"),
        F.sum("cl").alias("cast_likes_sum"),
        F.sum("ml").alias("movie_likes_sum"),
    )


def _latest_version(spark: SparkSession, store: str) -> tuple[int, str | None]:
    try:
        commits = spark.read.parquet(f"{store}/commits")
    except AnalysisException as missing:
        # No commit has been made yet: the store starts empty.
        if "PATH_NOT_FOUND" not in str(missing):
            raise
        return 0, None
    newest = commits.orderBy(F.desc("version")).limit(1).collect()
    if not newest:
        return 0, None
    return int(newest[0]["version"]), newest[0]["folder"]


def director_table(spark: SparkSession, store: str) -> DataFrame:
    """The director table of the newest committed version (empty if none)."""
    _, folder = _latest_version(spark, store)
    if folder is None:
        return spark.createDataFrame([], TABLE_SCHEMA)
    return spark.read.parquet(f"{folder}/table")


def applied_batches(spark: SparkSession, store: str) -> DataFrame:
    """The batches (file names) merged into the newest committed version.

    Batches listed by a merge that stopped before its commit don't count.
    """
    _, folder = _latest_version(spark, store)
    if folder is None:
        return spark.createDataFrame([], "file_name string")
    listed = spark.read.parquet(f"{store}/applied")
    return listed.join(spark.read.parquet(f"{store}/commits"), "folder", "left_semi").select("file_name")


def merge_batches(spark: SparkSession, lines: DataFrame, store: str, batch_col: str = "file_name") -> DataFrame:
    """Merge every batch of ``lines`` not yet in the store; return the table.

    ``lines`` holds raw CSV lines (``value``) and the batch each belongs to
    (``batch_col``, by default the source file name).  Batches already
    applied are skipped, so the merge can be repeated or resumed safely.
    """
    version, folder = _latest_version(spark, store)
    applied = applied_batches(spark, store).withColumnRenamed("file_name", batch_col)
    ensure_checkpoint_folder(spark)
    fresh_ids = lines.select(batch_col).distinct().join(applied, batch_col, "left_anti").checkpoint(eager=True)
    if fresh_ids.isEmpty():
        return director_table(spark, store)
    # Lines are summed before the batches are looked up, so that only a row per
    # batch and director is joined, however many lines one batch holds.
    fresh = batch_sums(lines, per=(batch_col,)).join(fresh_ids, batch_col, "left_semi").drop(batch_col)

    current = director_table(spark, store)
    merged = (
        union_scores(current, fresh)
        .groupBy("director_name")
        .agg(*[F.sum(c).alias(c) for c in SUM_COLUMNS])
    )
    target = f"{store}/versions/v{version + 1:010d}-{uuid.uuid4().hex}"
    merged.write.parquet(f"{target}/table")
    batches = fresh_ids.select(F.col(batch_col).alias("file_name"), F.lit(target).alias("folder"))
    batches.write.mode("append").parquet(f"{store}/applied")
    commit = spark.createDataFrame([(version + 1, target)], "version bigint, folder string")
    commit.write.mode("append").parquet(f"{store}/commits")
    return spark.read.parquet(f"{target}/table")


def merge_arriving_files(
    spark: SparkSession,
    landing: str,
    store: str,
    checkpoint: str,
    pattern: str = "*/*.txt",
    available_now: bool = True,
    max_files_per_batch: int | None = None,
):
    """Merge CSV line files into the store as they arrive under ``landing``.

    Each micro-batch merges the lines of the files it took, one batch per
    file (its path is the batch id).  The stream's checkpoint records which
    files were taken and the store's ledger which were merged, so a
    micro-batch that runs again after a failure changes nothing.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    lines = reader.load(f"{landing.rstrip('/')}/{pattern}").select(F.col("_metadata.file_path").alias("file_name"), "value")
    lines = without_return(lines)

    def merge(batch: DataFrame, epoch: int) -> None:
        # The merge reads the batch more than once (ids, then lines).
        batch = shared_input(batch)
        try:
            merge_batches(spark, batch, store)
        finally:
            batch.unpersist()

    query = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="30 seconds")
    return query.start()
