"""The physical plans the jobs produce: pushed filters, pruned columns, one
split per line, broadcast scalars, bounded top-k and no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

from marquee.plans import lines as text_jobs
from marquee.plans import movies as table_jobs


def _explain(df, mode) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def plan(df) -> str:
    return _explain(df, "formatted")


def optimized(df) -> str:
    text = _explain(df, "extended")
    start = text.index("== Optimized Logical Plan ==")
    return text[start : text.index("== Physical Plan ==")]


def test_filters_reach_the_parquet_scan(spark, small_dir):
    text = plan(table_jobs.rating_by_language_job(spark, small_dir))
    assert "EqualTo(color,Color)" in text
    assert "GreaterThan(num_critic_for_reviews,100)" in text


def test_only_needed_columns_are_read(spark, small_dir):
    text = plan(table_jobs.rating_by_language_job(spark, small_dir))
    assert "ReadSchema: struct<color:string,num_critic_for_reviews:bigint,language:string,imdb_score:double>" in text


def test_leaderboard_reads_maxima_as_scalars_and_takes_top_k(spark, small_dir):
    df = table_jobs.top_directors_job(spark, small_dir)
    df.collect()
    text = plan(df)
    assert "Subquery" in text
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "TakeOrderedAndProject" in text
    # The movies were aggregated once, before the plan: it reads the stored groups.
    assert "Scan parquet" not in text


def test_no_python_in_any_plan(spark, small_dir):
    for job in (
        table_jobs.top_directors_job,
        table_jobs.faces_by_color_job,
        text_jobs.top_directors_text_job,
        text_jobs.validate_movie_lines_job,
        text_jobs.faces_by_color_text_job,
    ):
        text = plan(job(spark, small_dir))
        assert "EvalPython" not in text and "PythonUDF" not in text and "ArrowEval" not in text


def test_no_job_joins_every_row_to_every_row(spark, small_dir):
    from marquee.plans import sql_steps

    for job in (table_jobs.director_score_components_job, table_jobs.top_languages_by_score_job, sql_steps.top_directors_sql_job):
        text = plan(job(spark, small_dir))
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_each_line_is_split_once(spark, small_dir):
    for job in (text_jobs.rating_by_language_text_job, text_jobs.validate_movie_lines_job):
        text = optimized(job(spark, small_dir))
        filters = [line for line in text.splitlines() if "Filter" in line]
        assert filters and not any("split(" in line for line in filters)
        assert text.count("Generate") == 1


def test_hot_keys_are_combined_before_the_shuffle(spark, small_dir):
    from marquee.plans import lines

    movies = table_jobs._movies(spark, small_dir)
    for inputs in (
        table_jobs.score_inputs(movies),
        lines.text_score_inputs(lines.line_fields(lines._lines(spark, small_dir))),
    ):
        text = plan(table_jobs.key_metrics(inputs, "director_name", with_maxima=True))
        assert "partial_sum" in text and "partial_max" in text
        assert text.index("Exchange") > 0


def test_full_ranking_sorts_by_range_not_in_one_partition(spark, small_dir):
    totals = table_jobs.director_score_components(table_jobs._movies(spark, small_dir)).select("director_name", "total_score")
    from marquee.operators.rank import global_rank

    sorted_plan = plan(totals.orderBy(*table_jobs.leaderboard_order("director_name")))
    assert "rangepartitioning" in sorted_plan
    ranked = plan(global_rank(totals, table_jobs.leaderboard_order("director_name")))
    assert "Window" in ranked  # only over the per-partition counts
    assert "rangepartitioning" not in ranked  # the sorted rows were stored once


def test_line_jobs_read_only_the_text_column(spark, small_dir):
    for job in (text_jobs.rating_by_language_text_job, text_jobs.faces_by_color_text_job):
        assert "ReadSchema: struct<value:string>" in plan(job(spark, small_dir))
