"""Streams over arriving line files, and the idempotent director merge."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from marquee.plans import lines as text_jobs
from marquee.sources.tables import read_table
from marquee.sources.text import write_line_files
from marquee.streaming import running, upsert
from tests.compare import assert_rows_match
from tests.movie_rows import line_table


def workdir(label):
    return tempfile.mkdtemp(prefix=f"{label}-", dir="/tmp")


def waves(table, n=3):
    """Source files in ``n`` groups of consecutive names, arriving in turn."""
    names = [r[0] for r in table.select("file_name").distinct().orderBy("file_name").collect()]
    size = -(-len(names) // n)
    return [table.filter(F.col("file_name").isin(names[i * size : (i + 1) * size])) for i in range(n)]


def run_waves(spark, table, start, label):
    base = workdir(label)
    landing, state = os.path.join(base, "landing"), os.path.join(base, "state")
    for wave in waves(table):
        write_line_files(wave, landing, mode="append")
        start(spark, landing, state, max_files_per_batch=1, state_partitions=4).awaitTermination()
    # A restart with nothing new changes nothing.
    start(spark, landing, state).awaitTermination()
    return state


def split_into_files(table, lines_per_file=400):
    """Cut every source file into files of consecutive lines."""
    part = F.floor((F.col("line_no") - 1) / lines_per_file).cast("string")
    return table.withColumn("file_name", F.concat(F.col("file_name"), F.lit("#"), part))


def test_faces_stream_counts_each_file_once(spark, small_dir):
    table = split_into_files(read_table(spark, small_dir, "movie_bare_lines"))
    state = run_waves(spark, table, running.faces_by_color_stream, "faces-stream")
    assert_rows_match(
        running.faces_by_color_result(spark, state).collect(),
        text_jobs.faces_by_color_text(table).collect(),
    )


def test_rating_stream_matches_batch(spark, small_dir):
    table = read_table(spark, small_dir, "movie_lines")
    state = run_waves(spark, table, running.rating_by_language_stream, "rating-stream")
    assert_rows_match(
        running.rating_by_language_result(spark, state).collect(),
        text_jobs.rating_by_language_text(table).collect(),
    )


def test_leaderboard_stream_matches_batch(spark, small_dir):
    table = read_table(spark, small_dir, "movie_lines")
    state = run_waves(spark, table, running.top_directors_stream, "directors-stream")
    assert_rows_match(
        running.top_directors_result(spark, state).collect(),
        text_jobs.top_directors_text(table).collect(),
    )


def test_merge_is_idempotent_and_order_free(spark, small_dir):
    lines = split_into_files(read_table(spark, small_dir, "movie_lines"), lines_per_file=1000)
    expected = upsert.batch_sums(lines).collect()
    store = os.path.join(workdir("store"), "store")
    parts = waves(lines, 3)
    for part in reversed(parts):
        upsert.merge_batches(spark, part, store)
    upsert.merge_batches(spark, parts[0], store)
    upsert.merge_batches(spark, lines, store)
    assert_rows_match(upsert.director_table(spark, store).collect(), expected)
    applied = {r.file_name for r in upsert.applied_batches(spark, store).collect()}
    assert applied == {r.file_name for r in lines.select("file_name").distinct().collect()}


def test_unfinished_merge_is_ignored(spark, small_dir):
    lines = read_table(spark, small_dir, "movie_lines")
    store = os.path.join(workdir("store"), "store")
    first, second = waves(lines, 2)
    upsert.merge_batches(spark, first, store)
    # A merge that wrote its table but stopped before committing.
    upsert.batch_sums(second).write.parquet(f"{store}/versions/v0000000002-unfinished/table")
    assert_rows_match(upsert.director_table(spark, store).collect(), upsert.batch_sums(first).collect())
    upsert.merge_batches(spark, second, store)
    assert_rows_match(upsert.director_table(spark, store).collect(), upsert.batch_sums(lines).collect())


def test_merge_reads_amounts_as_the_leaderboard_does(spark):
    lines = line_table(spark, [("Color", "Ann", 200, 0, 300.5, 0, 0, 1, 0, "English", 100.0, 8.0, 0)])
    store = os.path.join(workdir("amounts"), "store")
    assert abs(upsert.merge_batches(spark, lines, store).first().profit_sum - 2.005) < 1e-12


def test_merge_as_files_arrive(spark, small_dir):
    lines = split_into_files(read_table(spark, small_dir, "movie_lines"), lines_per_file=1000)
    base = workdir("merge-stream")
    landing, store, checkpoint = (os.path.join(base, n) for n in ("landing", "store", "checkpoint"))
    for wave in waves(lines, 2):
        write_line_files(wave, landing, mode="append")
        upsert.merge_arriving_files(spark, landing, store, checkpoint, max_files_per_batch=2).awaitTermination()
    upsert.merge_arriving_files(spark, landing, store, checkpoint).awaitTermination()
    assert_rows_match(upsert.director_table(spark, store).collect(), upsert.batch_sums(lines).collect())


def test_a_replayed_batch_is_published_once(spark):
    from marquee.streaming.publish import latest_snapshot, snapshot_writer

    out = os.path.join(workdir("snapshots"), "published")
    write = snapshot_writer(out)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    second = spark.createDataFrame([("a", 3), ("b", 5)], "k string, n long")
    write(first, 0)
    write(second, 1)
    write(second, 1)
    assert_rows_match(latest_snapshot(spark, out, ["k"], "k string, n long").collect(), [("a", 3), ("b", 5)])


def test_result_before_any_batch_is_empty(spark):
    state = os.path.join(workdir("no-batches"), "state")
    result = running.top_directors_result(spark, state)
    assert result.columns == ["rank", "director_name", "total_score"] and result.count() == 0


def test_running_stream_takes_files_as_they_land(spark, small_dir):
    table = split_into_files(read_table(spark, small_dir, "movie_bare_lines"))
    base = workdir("running")
    landing, state = os.path.join(base, "landing"), os.path.join(base, "state")
    first, *rest = waves(table, 2)
    write_line_files(first, landing)
    query = running.faces_by_color_stream(spark, landing, state, available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        assert_rows_match(running.faces_by_color_result(spark, state).collect(), text_jobs.faces_by_color_text(first).collect())
        for wave in rest:
            write_line_files(wave, landing, mode="append")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_match(
        running.faces_by_color_result(spark, state).collect(), text_jobs.faces_by_color_text(table).collect()
    )


def test_state_partitions_leave_the_callers_settings(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    table = read_table(spark, small_dir, "movie_lines")
    state = run_waves(spark, table, lambda *a, **k: running.rating_by_language_stream(*a, **{**k, "state_partitions": 3}), "partitions")
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert_rows_match(
        running.rating_by_language_result(spark, state).collect(),
        text_jobs.rating_by_language_text(table).collect(),
    )
