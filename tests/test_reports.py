"""Printed reports read back to the values they print."""

from __future__ import annotations

import os
import re
import tempfile

from marquee.plans import lines as text_jobs
from marquee.plans import movies as table_jobs
from marquee.plans import reports
from marquee.sources.tables import read_table


def out_folder(label):
    return os.path.join(tempfile.mkdtemp(prefix=f"{label}-", dir="/tmp"), "report")


def java_float(text):
    return None if text == "null" else float(text)


def test_rating_report_prints_every_language(spark, small_dir):
    movies = read_table(spark, small_dir, "movie_metadata")
    printed = [r.line for r in reports.rating_by_language_report(spark, movies, out_folder("rating")).collect()]
    parsed = {}
    for line in printed:
        m = re.fullmatch(r"\[(.*),([^,]*)\]", line)
        assert m, line
        parsed[m.group(1)] = java_float(m.group(2))
    expected = {("null" if r.language is None else r.language): r.avg_rating for r in table_jobs.rating_by_language(movies).collect()}
    assert parsed == expected


def test_rating_text_report_prints_tuples(spark, small_dir):
    movie_lines = read_table(spark, small_dir, "movie_lines")
    printed = [r.line for r in reports.rating_by_language_text_report(spark, movie_lines, out_folder("rating-text")).collect()]
    parsed = {}
    for line in printed:
        m = re.fullmatch(r"\((.*),([^,]*)\)", line)
        assert m, line
        parsed[m.group(1)] = java_float(m.group(2))
    expected = {r.language: r.avg_rating for r in text_jobs.rating_by_language_text(movie_lines).collect()}
    assert parsed == expected


def test_director_report_lines_follow_ranks(spark, small_dir):
    movies = read_table(spark, small_dir, "movie_metadata")
    out = out_folder("directors")
    printed = reports.top_directors_report(spark, movies, out).orderBy("rank").collect()
    best = table_jobs.top_directors(movies).orderBy("rank").collect()
    assert [r.rank for r in printed] == [r.rank for r in best]
    for line, row in zip(printed, best):
        m = re.fullmatch(r"\[(.*),([^,]*)\]", line.line)
        assert m.group(1) == ("null" if row.director_name is None else row.director_name)
        assert java_float(m.group(2)) == row.total_score
    text_dir = os.path.join(out, "text")
    (part,) = [p for p in os.listdir(text_dir) if p.startswith("part-")]
    with open(os.path.join(text_dir, part), encoding="utf-8") as fh:
        assert fh.read().split("\n")[:-1] == [r.line for r in printed]


def test_leaderboard_text_report_prints_cents(spark, small_dir):
    movie_lines = read_table(spark, small_dir, "movie_lines")
    printed = reports.top_directors_text_report(spark, movie_lines, out_folder("board")).orderBy("rank").collect()
    best = text_jobs.top_directors_text(movie_lines).orderBy("rank").collect()
    for line, row in zip(printed, best):
        m = re.fullmatch(r"DIRECTOR NAME: (.*), TOTAL SCORE: (-?[0-9]+\.[0-9]+|null)", line.line)
        assert m and m.group(1) == row.director_name
        assert java_float(m.group(2)) == row.total_score
        assert not m.group(2).endswith("0") or m.group(2).endswith(".0")


def test_reports_with_nothing_eligible(spark):
    from tests.movie_rows import GOLDEN, line_table, movie_table

    failing = GOLDEN[7:]
    movies = movie_table(spark, failing)
    movie_lines = line_table(spark, failing)
    assert reports.top_directors_report(spark, movies, out_folder("empty-board")).count() == 0
    assert reports.rating_by_language_report(spark, movies, out_folder("empty-rating")).count() == 0
    assert reports.top_directors_text_report(spark, movie_lines, out_folder("empty-text-board")).count() == 0
    assert reports.rating_by_language_text_report(spark, movie_lines, out_folder("empty-text-rating")).count() == 0
