"""Printed reports of the movie jobs, written as folders of text lines.

Each report renders the rows of a job as lines of text in a fixed layout,
writes them with Spark's text writer under ``out`` (a fresh folder in the
shared checkpoint folder unless given), and returns the written lines.
Leaderboards are short (ten rows), so they are written as one file in rank
order; the other reports are written by every task in parallel, unordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import plain_decimal_text
from marquee.plans import lines as text_jobs
from marquee.plans import movies as table_jobs
from marquee.session import new_work_folder
from marquee.sources.reports import KEY_VALUE, LEADERBOARD, ROW, TUPLE, report_line, report_lines, write_text_report
from marquee.sources.tables import read_table, write_table
from marquee.sources.text import text_line_scan


def _write_unordered(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    write_text_report(lines, out)
    return text_line_scan(spark, out, "\n").withColumnRenamed("value", "line")


def _write_ranked(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    # The ranked lines are stored once as a table; the text file is written
    # from that table, and the table is what the caller reads.
    stored = write_table(lines.select("rank", "line"), f"{out}/table")
    write_text_report(stored, f"{out}/text", order=[F.col("rank")])
    return stored


def faces_by_color_report(spark: SparkSession, bare_lines: DataFrame, out: str) -> DataFrame:
    """``Key is: <color> value is: <total>`` per color key of headerless lines."""
    totals = text_jobs.faces_by_color_text(bare_lines)
    line = report_line(KEY_VALUE, F.col("color"), F.col("total_faces").cast("string"))
    return _write_unordered(spark, totals.select(line.alias("line")), out)


def rating_by_language_report(spark: SparkSession, movies: DataFrame, out: str) -> DataFrame:
    """``[<language>,<mean>]`` per language of a movie table (NULL as ``null``)."""
    means = table_jobs.rating_by_language(movies)
    return _write_unordered(spark, report_lines(means, ROW, "language", "avg_rating"), out)


def rating_by_language_text_report(spark: SparkSession, movie_lines: DataFrame, out: str) -> DataFrame:
    """``(<language>,<mean>)`` per raw language text of CSV lines."""
    means = text_jobs.rating_by_language_text(movie_lines)
    return _write_unordered(spark, report_lines(means, TUPLE, "language", "avg_rating"), out)


def top_directors_report(spark: SparkSession, movies: DataFrame, out: str) -> DataFrame:
    """``[<director>,<score>]`` for the ten best directors, in rank order."""
    best = table_jobs.top_directors(movies)
    return _write_ranked(spark, report_lines(best, ROW, "director_name", "total_score", keep=("rank",)), out)


def top_directors_text_report(spark: SparkSession, movie_lines: DataFrame, out: str) -> DataFrame:
    """``DIRECTOR NAME: <director>, TOTAL SCORE: <score>`` for the ten best
    directors of raw lines, the score rounded to cents and printed in plain
    decimal form (305.56, 64.4, 10.0)."""
    best = text_jobs.top_directors_text(movie_lines)
    line = report_line(LEADERBOARD, F.col("director_name"), plain_decimal_text(F.col("total_score")))
    return _write_ranked(spark, best.select("rank", line.alias("line")), out)


# ---------------------------------------------------------------- jobs on stored tables


def faces_by_color_report_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Printed faces per color key of ``<folder>/movie_bare_lines.parquet``, written under ``out``."""
    out = out or new_work_folder(spark, "faces-report")
    return faces_by_color_report(spark, read_table(spark, folder, "movie_bare_lines"), out)


def rating_by_language_report_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Printed mean rating per language of ``<folder>/movie_metadata.parquet``, written under ``out``."""
    out = out or new_work_folder(spark, "rating-report")
    return rating_by_language_report(spark, read_table(spark, folder, "movie_metadata"), out)


def rating_by_language_text_report_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Printed mean rating per language of ``<folder>/movie_lines.parquet``, written under ``out``."""
    out = out or new_work_folder(spark, "rating-text-report")
    return rating_by_language_text_report(spark, read_table(spark, folder, "movie_lines"), out)


def top_directors_report_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Printed top ten directors of ``<folder>/movie_metadata.parquet``, written under ``out``."""
    out = out or new_work_folder(spark, "directors-report")
    return top_directors_report(spark, read_table(spark, folder, "movie_metadata"), out)


def top_directors_text_report_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Printed top ten directors of ``<folder>/movie_lines.parquet``, written under ``out``."""
    out = out or new_work_folder(spark, "directors-text-report")
    return top_directors_text_report(spark, read_table(spark, folder, "movie_lines"), out)
