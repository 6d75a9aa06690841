"""Laws the jobs obey whatever the data: repeating the input, spreading it
over more tasks, and stacking then adding score components."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import functions as F

from marquee.operators.aggregate import total_scores
from marquee.operators.combine import stack_columns
from marquee.plans import lines as text_jobs
from marquee.plans import movies as table_jobs
from marquee.plans.lines import COMPONENT_LABELS
from marquee.sources.tables import read_table
from tests.compare import assert_rows_match


def repeated(df, n):
    return reduce(lambda a, b: a.unionAll(b), [df] * n)


def test_repeating_multiplies_face_totals(spark, tiny_dir):
    records = read_table(spark, tiny_dir, "movie_fields")
    once = {r.color: r.total_faces for r in table_jobs.faces_by_color(records).collect()}
    thrice = {r.color: r.total_faces for r in table_jobs.faces_by_color(repeated(records, 3)).collect()}
    assert thrice == {k: (None if v is None else 3 * v) for k, v in once.items()}
    lines = read_table(spark, tiny_dir, "movie_bare_lines")
    once = {r.color: r.total_faces for r in text_jobs.faces_by_color_text(lines).collect()}
    twice = {r.color: r.total_faces for r in text_jobs.faces_by_color_text(repeated(lines, 2)).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}


def test_repeating_leaves_means_and_scores(spark, tiny_dir):
    movies = read_table(spark, tiny_dir, "movie_metadata")
    for job in (table_jobs.rating_by_language, table_jobs.top_directors, table_jobs.top_languages_by_score):
        assert_rows_match(job(repeated(movies, 3)).collect(), job(movies).collect())
    lines = read_table(spark, tiny_dir, "movie_lines")
    for job in (text_jobs.rating_by_language_text, text_jobs.top_directors_text):
        assert_rows_match(job(repeated(lines, 2)).collect(), job(lines).collect())


def test_more_tasks_change_nothing(spark, small_dir):
    movies = read_table(spark, small_dir, "movie_metadata")
    spread = movies.repartition(13)
    for job in (table_jobs.director_metrics, table_jobs.top_directors, table_jobs.director_rankings):
        assert_rows_match(job(spread).collect(), job(movies).collect())


def test_stacked_components_add_up_to_the_total(spark, small_dir):
    wide = table_jobs.director_score_components(read_table(spark, small_dir, "movie_metadata"))
    wide = wide.filter(F.col("total_score").isNotNull())
    long = stack_columns(wide, ["director_name"], COMPONENT_LABELS)
    totals = total_scores(long, "director_name", "score", "total_score")
    assert_rows_match(totals.collect(), wide.select("director_name", "total_score").collect())


def test_full_ranking_starts_with_the_top_ten(spark, small_dir):
    movies = read_table(spark, small_dir, "movie_metadata")
    ranked = table_jobs.director_rankings(movies).filter(F.col("rank") <= 10).orderBy("rank")
    top = table_jobs.top_directors(movies)
    assert_rows_match(ranked.collect(), top.collect())
    ranks = [r[0] for r in table_jobs.director_rankings(movies).select("rank").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))
