"""Catalog jobs on small hand-checked tables."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from marquee.plans import catalog
from marquee.plans.layout import MOVIE_COLUMNS, MOVIE_SCHEMA
from tests.compare import assert_rows_match
from tests.movie_rows import GOLDEN, movie_table

# Made-up movies: two tiny budgets with the same profit ratio, and an ordinary success.
TINY = [
    ("Color", "Tiny", 200, 0, 2000, 0, 0, 1, 0, "English", 2, 1.0, 0),
    ("Color", "Tiny", 200, 0, 1000, 0, 0, 1, 0, "English", 1, 1.0, 0),
    ("Color", "Big", 200, 100, 300, 700, 1000, 1, 100, "English", 100, 8.0, 50),
]


def test_profit_outliers_name_the_smallest_budget_of_their_best_ratio(spark):
    expected = [("Tiny", 100.0, 112.5, 999.0, 999.0, 1)]
    movies = movie_table(spark, TINY)
    assert_rows_match(catalog.director_profit_outliers(movies).collect(), expected)
    assert_rows_match(catalog.director_profit_outliers(movies.union(movies)).collect(), expected)


def test_rank_changes_merge_padded_names_only(spark):
    changes = {r.director_name: r for r in catalog.director_rank_changes(movie_table(spark)).collect()}
    assert set(changes) == {"Ann", "Ann ", "Bo", "Cy, Jr.", None}
    assert changes["Ann"][3:] == changes["Ann "][3:] and changes["Ann "].merged_name == "Ann"
    assert sorted(r.rank for r in changes.values()) == [1, 2, 3, 4, 5]
    assert {r.merged_rank for r in changes.values()} == {1, 2, 3, 4}

    distinct = movie_table(spark, GOLDEN).where(~F.col("director_name").eqNullSafe("Ann "))
    assert all(r.total_score == r.merged_score for r in catalog.director_rank_changes(distinct).collect())


def movies_from(spark, rows):
    """Movies given as dicts; fields that are left out are NULL."""
    return spark.createDataFrame([tuple(row.get(c) for c in MOVIE_COLUMNS) for row in rows], MOVIE_SCHEMA)


def test_profile_counts_repeats_and_covers_empty_tables(spark):
    rows = [{"color": "Color", "imdb_score": 0.0}] * 3 + [{"color": "color ", "imdb_score": -0.0}, {"color": ""}]
    profile = {r.column_name: tuple(r)[1:] for r in catalog.column_profile(movies_from(spark, rows)).collect()}
    assert profile["color"] == (0, 3, 3)
    assert profile["imdb_score"] == (1, 1, 4)
    assert profile["genres"] == (5, 0, 0)
    empty = catalog.column_profile(movies_from(spark, [])).collect()
    assert sorted(tuple(r) for r in empty) == sorted((c, 0, 0, 0) for c in MOVIE_COLUMNS)


def test_teams_leave_the_actor_out_of_the_other_mean(spark):
    shared = {"color": "Color", "num_critic_for_reviews": 200}
    rows = [
        {"director_name": "Ann", "actor_1_name": "Ed", "actor_2_name": "Flo", "imdb_score": 8.0, "movie_title": "a"},
        {"director_name": "Ann", "actor_2_name": "Ed", "actor_3_name": "Ed", "imdb_score": 6.0, "movie_title": "b"},
        {"director_name": "Ann", "actor_1_name": "Flo", "movie_title": "c"},
        {"director_name": "Ann", "actor_1_name": "Gus", "imdb_score": 5.0, "movie_title": "d"},
        {"director_name": "Bo", "actor_3_name": "Bo", "imdb_score": 3.0, "movie_title": "e"},
        {"director_name": "Bo", "actor_1_name": "Bo", "imdb_score": 4.0, "movie_title": "f"},
        {"actor_1_name": "Ed", "imdb_score": 9.0, "movie_title": "g"},
        {"actor_1_name": "Ed", "imdb_score": 9.0, "movie_title": "h"},
    ]
    movies = movies_from(spark, [shared | r for r in rows] * 2)
    expected = [("Ann", "Ed", 2, 7.0, 2.5), ("Ann", "Flo", 2, 4.0, 5.5), ("Bo", "Bo", 2, 3.5, None)]
    assert_rows_match(catalog.director_actor_teams(movies).collect(), expected)


def test_genre_trends_weigh_every_movie_alike(spark):
    rows = [
        {"genres": "Drama|War", "title_year": 2000, "imdb_score": 4.0, "gross": 10},
        {"genres": "Drama||Drama", "title_year": 2003, "imdb_score": 7.0},
        {"genres": "Drama", "title_year": 2003, "gross": 5},
        {"genres": "Drama", "title_year": 2005, "imdb_score": 1.0},
        {"title_year": 2003, "imdb_score": 9.0},
        {"genres": "Drama", "imdb_score": 9.0},
    ]
    expected = [
        ("Drama", 2000, 1, 1.0, 10, 4.0, 4.0),
        ("War", 2000, 1, 1.0, 10, 4.0, 4.0),
        ("Drama", 2003, 2, 2 / 3, 5, 3.5, 11 / 3),
        ("Drama", 2005, 1, 1.0, 0, 1.0, 8 / 3),
    ]
    assert_rows_match(catalog.genre_trends(movies_from(spark, rows * 3)).collect(), expected)


def test_merged_records_fill_gaps_by_majority(spark):
    rows = [
        {"movie_link": "x", "color": "Color", "gross": 5},
        {"movie_link": "x", "color": "color", "gross": 7, "genres": "War"},
        {"movie_link": "x", "color": "color"},
        {"movie_link": "y", "gross": 9},
        {"movie_link": "y", "gross": 3},
    ]
    found = {r.movie_link: r for r in catalog.merged_records(movies_from(spark, rows)).collect()}
    assert (found["x"].color, found["x"].gross, found["x"].genres, found["x"].records) == ("color", 5, "War", 3)
    assert (found["y"].color, found["y"].gross, found["y"].records) == (None, 3, 2)


def test_merged_catalog_takes_every_delivery_and_sets_the_rest_aside(spark, tiny_dir, tmp_path):
    merged = catalog.merged_catalog_job(spark, tiny_dir, str(tmp_path / "out"))
    stored = spark.read.parquet(str(tmp_path / "out" / "records"))
    usable = Counter(r.movie_link for r in stored.where("status = 'usable'").collect())
    assert {r.movie_link: r.records for r in merged.collect()} == dict(usable)
    assert {r.delivery for r in stored.select("delivery").distinct().collect()} == set(catalog.DELIVERIES)
    aside = stored.where("status = 'set_aside'")
    assert aside.where("movie_link is not null and value is null").count() == 0
    whole = {name: spark.read.parquet(f"{tiny_dir}/{name}.parquet") for name in ("movie_metadata", "movie_small_releases", "movie_fields")}
    assert stored.where("delivery not like '%lines'").count() == sum(t.count() for t in whole.values())


def test_report_answers_all_three_questions(spark):
    report = catalog.catalog_report(movie_table(spark)).collect()
    assert_rows_match([r[1:] for r in report if r.question == "faces"], [("Color", 17.0), ("Black and White", 2.0), (None, None)])
    assert_rows_match([r[1:] for r in report if r.question == "rating"], [("English", 6.5), ("French", 8.0), (None, 4.0)])
    assert {r.key for r in report if r.question == "director"} == {"Ann", "Ann ", "Bo", "Cy, Jr.", None}
