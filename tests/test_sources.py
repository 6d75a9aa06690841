"""Readers and writers: CSV round trips keep every value, text line files
keep every line, header lines go wherever they are."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.plans import files
from marquee.plans import lines as text_jobs
from marquee.plans import movies as table_jobs
from marquee.plans.layout import HEADER_LINE, MOVIE_COLUMNS
from marquee.sources.csv import csv_header_scan, csv_positional_scan, write_csv, write_csv_lines
from marquee.sources.tables import read_table
from marquee.sources.text import drop_header_lines, text_line_scan, write_line_files
from tests.compare import assert_rows_match


def fresh(label):
    return os.path.join(tempfile.mkdtemp(prefix=f"{label}-", dir="/tmp"), "out")


def test_positional_csv_round_trip_keeps_every_value(spark, odd_dir):
    records = read_table(spark, odd_dir, "movie_fields")
    out = fresh("fields-csv")
    write_csv(records, out, header=False)
    back = csv_positional_scan(spark, out, multi_line=True, lineSep="\n")
    assert back.columns == records.columns
    assert_rows_match(back.collect(), records.collect())


def test_header_csv_round_trip_keeps_every_value(spark, odd_dir):
    movies = read_table(spark, odd_dir, "movie_metadata")
    out = fresh("movies-csv")
    write_csv(movies, out, header=True)
    back = files.movies_from_csv(spark, out)
    assert back.columns == list(MOVIE_COLUMNS)
    assert [f.dataType for f in back.schema.fields] == [f.dataType for f in movies.schema.fields]
    assert_rows_match(back.collect(), movies.collect())


def test_quoted_line_breaks_survive(spark):
    # Made-up values with line breaks, quotes and padding.
    df = spark.createDataFrame([("a\nb", ' "q" '), ("c\r\nd", None), ("", "x,y")], "s string, t string")
    out = fresh("breaks")
    write_csv(df, out, header=True)
    back = csv_header_scan(spark, out, schema=df.schema, multi_line=True, lineSep="\n")
    assert_rows_match(back.collect(), df.collect())


def test_inferred_types_keep_text_columns_text(spark):
    df = spark.createDataFrame([("1900", "7"), ("2001", "8")], "director_name string, num_faces string")
    out = fresh("digits")
    write_csv(df, out, header=True)
    back = csv_header_scan(spark, out, text_columns=("director_name",))
    assert dict(back.dtypes) == {"director_name": "string", "num_faces": "bigint"}


def test_line_files_round_trip(spark, odd_dir):
    lines = read_table(spark, odd_dir, "movie_lines")
    out = fresh("line-files")
    write_line_files(lines, out)
    back = text_line_scan(spark, out)
    assert_rows_match(back.select("file_name", "value").collect(), lines.select("file_name", "value").collect())


def test_line_files_keep_line_order(spark, tiny_dir):
    lines = read_table(spark, tiny_dir, "movie_lines")
    out = fresh("line-order")
    write_line_files(lines, out)
    name = lines.select(F.min("file_name")).first()[0]
    folder = os.path.join(out[len("file:"):] if out.startswith("file:") else out, f"file_name={name}")
    (part,) = [p for p in os.listdir(folder) if p.startswith("part-")]
    with open(os.path.join(folder, part), encoding="utf-8") as fh:
        written = fh.read().split("\n")[:-1]
    expected = [r.value for r in lines.filter(F.col("file_name") == name).orderBy("line_no").collect()]
    assert written == expected


def test_every_header_line_is_dropped(spark):
    data = [(HEADER_LINE,), ("a,b",), (HEADER_LINE,), ("c,d",), (HEADER_LINE + " ",)]
    lines = spark.createDataFrame(data, "value string")
    kept = [r.value for r in drop_header_lines(lines, HEADER_LINE).collect()]
    assert kept == ["a,b", "c,d", HEADER_LINE + " "]


def test_jobs_on_files_match_jobs_on_tables(spark, small_dir):
    movies = read_table(spark, small_dir, "movie_metadata")
    out = fresh("jobs-csv")
    write_csv(movies, out, header=True)
    assert_rows_match(
        files.top_directors_from_csv(spark, out).collect(), table_jobs.top_directors(movies).collect()
    )
    lines = read_table(spark, small_dir, "movie_lines")
    texts = fresh("jobs-text")
    write_line_files(lines, texts)
    assert_rows_match(
        files.top_directors_from_text_files(spark, texts).collect(),
        text_jobs.top_directors_text(lines).collect(),
    )


def test_types_are_inferred_from_every_file(spark, small_dir):
    # Eighteen files of one movie each; only the last two have ratings with a fraction.
    movie = read_table(spark, small_dir, "movie_metadata").where("color = 'Color' and num_critic_for_reviews > 100").limit(1)
    movie = movie.withColumn("language", F.lit("English"))
    out = fresh("late-fractions")
    for i in range(18):
        write_csv(movie.withColumn("imdb_score", F.lit(7 if i < 16 else 6.5)), f"{out}/part={i:02d}")
    got = files.rating_by_language_from_csv(spark, f"{out}/*").collect()
    assert [tuple(r) for r in got] == [("English", pytest.approx((16 * 7 + 2 * 6.5) / 18))]


def test_windows_line_ends_change_nothing(spark, small_dir, tmp_path):
    lines = [r["value"] for r in read_table(spark, small_dir, "movie_lines").orderBy("file_name", "line_no").limit(400).collect()]
    lines = [x for i, x in enumerate(lines) if i == 0 or x != lines[0]]
    results = []
    for name, end in (("unix", "\n"), ("windows", "\r\n")):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_bytes("".join(x + end for x in lines).encode())
        (tmp_path / name / "bare").mkdir()
        (tmp_path / name / "bare" / "a.csv").write_bytes("".join(x + end for x in lines[1:]).encode())
        path, bare = str(tmp_path / name / "a.csv"), str(tmp_path / name / "bare")
        results.append(
            [
                sorted(map(str, df.collect()))
                for df in (
                    files.rating_by_language_from_csv(spark, path), files.top_directors_from_csv(spark, path),
                    files.faces_by_color_from_csv(spark, bare), files.rating_by_language_from_text_files(spark, path),
                    files.top_directors_from_text_files(spark, path), files.faces_by_color_from_text_files(spark, bare),
                )
            ]
        )
    assert results[0] == results[1] and all(results[0])


def test_a_large_csv_file_is_read_by_several_tasks(spark, tmp_path):
    (tmp_path / "one.csv").write_text("Color,x\n" * 300_000)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        assert csv_positional_scan(spark, str(tmp_path), columns=28).rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_large_file_is_written_by_several_tasks_in_order(spark):
    # One made-up source file of 1,000 lines.
    lines = spark.createDataFrame([("big.csv", i, f"line {i:04d}") for i in range(1, 1001)], "file_name string, line_no bigint, value string")
    out = fresh("blocks")
    # Adaptive execution would merge these tiny blocks into one task.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        write_line_files(lines.repartition(7), out)
    finally:
        spark.conf.set(setting, before)
    folder = os.path.join(out, "file_name=big.csv")
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    assert len(parts) > 1
    seen = []
    for part in parts:
        with open(os.path.join(folder, part), encoding="utf-8") as fh:
            written = fh.read().split("\n")[:-1]
        assert written == sorted(written)
        seen.extend(written)
    assert seen == [f"line {i:04d}" for i in range(1, 1001)]


def test_csv_with_windows_line_ends_keeps_line_breaks_inside_values(spark, tmp_path):
    texts = ["plain", "", None, " padded ", "a,b", 'say "hi"', "two\nlines", "two\r\nlines", "old\rline", "\t", "é ", "-", "#"]
    df = spark.createDataFrame([(i, t, t, i / 4) for i, t in enumerate(texts)], "n long, first string, last string, x double").repartition(3)
    write_csv_lines(df, str(tmp_path / "csv"))
    back = csv_header_scan(spark, str(tmp_path / "csv"), text_columns=("first", "last"), multi_line=True, lineSep="\r\n")
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    write_csv_lines(df.limit(0), str(tmp_path / "none"))
    assert csv_header_scan(spark, str(tmp_path / "none"), multi_line=True, lineSep="\r\n").columns == df.columns
