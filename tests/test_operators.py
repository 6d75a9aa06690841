"""The DataFrame building blocks on small tables made by the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.operators.aggregate import (
    global_maxima,
    group_mean,
    group_metrics,
    group_sum,
    group_weighted_mean,
    total_scores,
)
from marquee.operators.combine import attach_scalars, stack_columns, union_scores
from marquee.operators.rank import global_rank, top_k
from marquee.operators.select import fill_missing, filter_above, filter_equals, pick_fields, project_columns
from marquee.operators.views import shared_input, staged_views
from marquee.sources.reports import KEY_VALUE, LEADERBOARD, ROW, TUPLE, report_lines
from marquee.sources.text import drop_header_lines
from tests.compare import assert_rows_match


def scores(spark):
    return spark.createDataFrame(
        [("a", 1.0, 2), ("a", 3.0, None), ("b", None, 4), (None, 5.0, 1), ("c", 2.0, 0)],
        "k string, v double, w long",
    )


def test_projection_and_picking(spark):
    df = scores(spark)
    out = project_columns(df, {"key": "k", "twice": F.col("v") * 2})
    assert out.columns == ["key", "twice"]
    arr = spark.createDataFrame([(["x", "y"],)], "fields array<string>")
    assert pick_fields(arr, {"first": 0, "third": 2}).collect()[0].asDict() == {"first": "x", "third": None}


def test_filters_and_fill(spark):
    df = scores(spark)
    assert [r.k for r in filter_equals(df, "k", "a").collect()] == ["a", "a"]
    assert sorted(r.k or "" for r in filter_above(df, "w", 1).collect()) == ["a", "b"]
    # With a default above the threshold, a missing value passes.
    assert sorted(r.k for r in filter_above(df, "w", 1, default=5).collect()) == ["a", "a", "b"]
    filled = fill_missing(df, ["v", "w"])
    assert filled.filter(F.col("v").isNull() | F.col("w").isNull()).count() == 0
    assert filled.columns == df.columns


def test_grouped_aggregates(spark):
    df = scores(spark)
    assert_rows_match(group_sum(df, "k", "w").collect(), [("a", 2), ("b", 4), (None, 1), ("c", 0)])
    assert_rows_match(group_mean(df, "k", "v").collect(), [("a", 2.0), ("b", None), (None, 5.0), ("c", 2.0)])
    weighted = group_weighted_mean(fill_missing(df, ["v", "w"]), "k", "v", "w")
    assert_rows_match(weighted.collect(), [("a", 1.0), ("b", 0.0), (None, 5.0), ("c", 0.0)])
    metrics = group_metrics(df, "k", {"n": F.count(F.lit(1)), "top": F.max("v")})
    assert_rows_match(metrics.collect(), [("a", 2, 3.0), ("b", 1, None), (None, 1, 5.0), ("c", 1, 2.0)])
    assert tuple(global_maxima(df, {"mv": "v", "mw": "w"}).collect()[0]) == (5.0, 4)


def test_scalars_union_and_totals(spark):
    df = scores(spark).select("k", "v")
    one = global_maxima(df, {"m": "v"})
    attached = attach_scalars(df, one)
    assert {r.m for r in attached.collect()} == {5.0}
    both = union_scores(df, df)
    assert both.count() == 2 * df.count()
    totals = total_scores(both.withColumnRenamed("v", "score"), "k")
    assert_rows_match(totals.collect(), [("a", 8.0), ("b", None), (None, 10.0), ("c", 4.0)])
    wide = spark.createDataFrame([("a", 1.0, 2.0)], "k string, x double, y double")
    long = stack_columns(wide, ["k"], {"first": "x", "second": "y"})
    assert_rows_match(long.collect(), [("a", "first", 1.0), ("a", "second", 2.0)])


def test_top_k_and_global_rank(spark):
    df = spark.createDataFrame([(f"k{i:03d}", float(i % 7)) for i in range(200)] + [(None, 3.0)], "k string, s double")
    order = [F.desc_nulls_last("s"), F.asc_nulls_last("k")]
    expected = sorted(df.collect(), key=lambda r: (-r.s, r.k is None, r.k or ""))
    top = top_k(df, order, 5).orderBy("rank").collect()
    assert [(r.rank, r.k) for r in top] == [(i + 1, r.k) for i, r in enumerate(expected[:5])]
    ranked = global_rank(df.repartition(9), order).orderBy("rank").collect()
    assert [(r.rank, r.k) for r in ranked] == [(i + 1, r.k) for i, r in enumerate(expected)]


def test_views_and_shared_input(spark):
    df = scores(spark)
    out = staged_views(
        spark,
        df,
        [("step_one_t", "SELECT k, v FROM source_t WHERE v IS NOT NULL"), ("step_two_t", "SELECT count(*) AS n FROM step_one_t")],
        source="source_t",
        stored=["step_one_t"],
    )
    assert out.collect()[0].n == 4
    assert not {t.name for t in spark.catalog.listTables()} & {"source_t", "step_one_t", "step_two_t"}
    kept = shared_input(df)
    assert kept.count() == 5 and kept.is_cached
    kept.unpersist()


def test_report_layouts(spark):
    df = spark.createDataFrame([("Ann", 6.5), (None, 1e7)], "k string, v double")
    lines = {layout: [r.line for r in report_lines(df, layout, "k", "v").collect()] for layout in (KEY_VALUE, TUPLE, ROW, LEADERBOARD)}
    assert lines[KEY_VALUE] == ["Key is: Ann value is: 6.5", "Key is: null value is: 1.0E7"]
    assert lines[TUPLE] == ["(Ann,6.5)", "(null,1.0E7)"]
    assert lines[ROW] == ["[Ann,6.5]", "[null,1.0E7]"]
    assert lines[LEADERBOARD] == ["DIRECTOR NAME: Ann, TOTAL SCORE: 6.5", "DIRECTOR NAME: null, TOTAL SCORE: 1.0E7"]


def test_header_taken_from_first_line(spark):
    lines = spark.createDataFrame([("h,1",), ("a,2",), ("h,1",)], "value string").coalesce(1)
    assert [r.value for r in drop_header_lines(lines).collect()] == ["a,2"]


def test_global_rank_matches_a_plain_sort(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=8, deadline=None)
    @given(
        st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=3)), min_size=1, max_size=60),
        st.integers(min_value=1, max_value=9),
    )
    def check(scores, parts):
        rows = [(f"k{i:03d}", None if s is None else float(s)) for i, s in enumerate(scores)]
        df = spark.createDataFrame(rows, "k string, s double").repartition(parts)
        order = [F.desc_nulls_last("s"), F.asc_nulls_last("k")]
        got = [(r.rank, r.k) for r in global_rank(df, order).orderBy("rank").collect()]
        expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))
        assert got == [(i + 1, r[0]) for i, r in enumerate(expected)]

    check()


def test_top_k_matches_a_plain_sort(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=8, deadline=None)
    @given(
        st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=3)), min_size=0, max_size=40),
        st.integers(min_value=1, max_value=12),
    )
    def check(scores, k):
        rows = [(f"k{i:03d}", None if s is None else float(s)) for i, s in enumerate(scores)]
        df = spark.createDataFrame(rows, "k string, s double").repartition(3)
        order = [F.desc_nulls_last("s"), F.asc_nulls_last("k")]
        got = [(r.rank, r.k) for r in top_k(df, order, k).orderBy("rank").collect()]
        expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0.0), r[0]))[:k]
        assert got == [(i + 1, r[0]) for i, r in enumerate(expected)]

    check()
