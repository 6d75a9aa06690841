"""Running versions of the raw-line movie jobs.

Each ``*_stream`` function starts a streaming query over the CSV line files
that arrive under ``landing`` (any folder depth, ``*.txt`` or other text
files matched by ``pattern``) and keeps its state under ``state``:

* ``state/checkpoint`` - the files taken so far and the running totals;
* ``state/published``  - the result after each micro-batch.

By default a stream takes every file available now and stops; with
``available_now=False`` it keeps running, looking for new files every
``interval``.  Start the same function again with the same ``state`` to
resume after a stop: files already taken are skipped and the totals carry
on.  The
``*_result`` functions read the newest published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.scoring import round_score
from marquee.plans import lines as text_jobs
from marquee.plans import movies as table_jobs
from marquee.sources.text import without_return
from marquee.streaming.publish import latest_snapshot, snapshot_writer

DEFAULT_PATTERN = "*/*.txt"


def arriving_lines(
    spark: SparkSession,
    landing: str,
    pattern: str = DEFAULT_PATTERN,
    max_files_per_batch: int | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """A stream of the lines of text files as they arrive under ``landing``.

    Lines end in ``\\n`` or ``\\r\\n``.  ``max_files_per_batch`` bounds how
    many new files one micro-batch takes.  ``state_partitions`` sets how many
    partitions the running totals are kept in (fixed by a stream's first
    run); by default the session's shuffle partition count is used.  It is
    set on a separate session, so the caller's settings stay as they are.
    """
    if state_partitions:
        spark = spark.newSession()
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return without_return(reader.load(f"{landing.rstrip('/')}/{pattern}"))


def _start(result: DataFrame, state: str, writer, available_now: bool, interval: str) -> StreamingQuery:
    query = (
        result.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{state}/checkpoint")
        .foreachBatch(writer)
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime=interval)
    return query.start()


def faces_by_color_stream(
    spark: SparkSession,
    landing: str,
    state: str,
    available_now: bool = True,
    interval: str = "10 seconds",
    **source_options,
) -> StreamingQuery:
    """Running total of faces per color key over arriving headerless CSV lines.

    The state is one running sum per key.  Published columns: color,
    total_faces.
    """
    lines = arriving_lines(spark, landing, **source_options)
    totals = text_jobs.faces_by_color_text(lines)
    return _start(totals, state, snapshot_writer(f"{state}/published"), available_now, interval)


def faces_by_color_result(spark: SparkSession, state: str) -> DataFrame:
    return latest_snapshot(spark, f"{state}/published", ["color"], "color string, total_faces bigint")


def rating_by_language_stream(
    spark: SparkSession,
    landing: str,
    state: str,
    available_now: bool = True,
    interval: str = "10 seconds",
    **source_options,
) -> StreamingQuery:
    """Running mean rating per language over arriving CSV lines with headers.

    Header lines are dropped in every file; the state is a running sum and
    count per language.  Published columns: language, avg_rating.
    """
    lines = arriving_lines(spark, landing, **source_options)
    means = text_jobs.rating_by_language_text(lines)
    return _start(means, state, snapshot_writer(f"{state}/published"), available_now, interval)


def rating_by_language_result(spark: SparkSession, state: str) -> DataFrame:
    return latest_snapshot(spark, f"{state}/published", ["language"], "language string, avg_rating double")


def _leaderboard(k: int):
    def shape(metrics: DataFrame) -> DataFrame:
        best = table_jobs.top_scores(table_jobs.scores_from_metrics(metrics, "director_name"), "director_name", k)
        return best.select("rank", "director_name", round_score("total_score").alias("total_score"))

    return shape


def top_directors_stream(
    spark: SparkSession,
    landing: str,
    state: str,
    k: int = table_jobs.TOP,
    available_now: bool = True,
    interval: str = "10 seconds",
    **source_options,
) -> StreamingQuery:
    """Top ``k`` directors by composite score over arriving CSV lines.

    The state holds, per trimmed director name, the sums, counts and
    per-director maxima of the score inputs.  Because the global maxima can
    change with any line, every micro-batch re-scores all directors from
    that state and publishes the new top ``k`` (rank, director_name,
    total_score rounded to cents).
    """
    lines = arriving_lines(spark, landing, **source_options)
    inputs = text_jobs.text_score_inputs(text_jobs.line_fields(lines))
    metrics = table_jobs.key_metrics(inputs, "director_name", with_maxima=True)
    # Each batch holds every director's running sums and maxima and is read
    # twice (for the maxima and for the scaling), so it is kept for the batch.
    writer = snapshot_writer(f"{state}/published", _leaderboard(k), reuse_batch=True)
    return _start(metrics, state, writer, available_now, interval)


def top_directors_result(spark: SparkSession, state: str) -> DataFrame:
    return latest_snapshot(
        spark, f"{state}/published", ["rank"], "rank int, director_name string, total_score double"
    )
