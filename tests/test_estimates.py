"""Estimated ratings on movies whose ratings were hidden, and directors' ratings
against the equations that they solve."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from marquee.plans.estimates import cast_adjusted_ratings, estimate_missing_ratings
from marquee.plans.layout import MOVIE_COLUMNS, MOVIE_SCHEMA
from tests.conftest import data_dir


def rms_over_deviation(spark, movies):
    """Hide the ratings of a tenth of the movies; the error of their estimates over
    the standard deviation of the hidden ratings."""
    link = F.concat("movie_link", F.lit("#"), F.xxhash64(*movies.columns))  # tells the movies apart afterwards
    movies = movies.distinct().where("imdb_score is not null").withColumn("movie_link", link).where("movie_link is not null")
    hide = F.pmod(F.xxhash64("movie_link"), F.lit(10)) == 0
    hidden = movies.where(hide).select("movie_link", F.col("imdb_score").alias("true_score"))
    estimates = estimate_missing_ratings(movies.withColumn("imdb_score", F.when(~hide, F.col("imdb_score"))))
    both = estimates.join(hidden, "movie_link")
    error, spread, n = both.agg(F.sqrt(F.avg(F.pow(F.col("estimated_score") - F.col("true_score"), 2))), F.stddev_pop("true_score"), F.count("*")).first()
    assert n > 1000
    return error / spread


def test_errors_stay_within_bounds(spark):
    movies = spark.read.parquet(data_dir("sf0.1") + "/movie_metadata.parquet")
    assert rms_over_deviation(spark, movies) <= 1.05
    by_duration = movies.where("duration is not null").withColumn("imdb_score", 1 + F.col("duration") / 30)
    assert rms_over_deviation(spark, by_duration) <= 0.5


def test_few_movies(spark, tiny_dir):
    movies = spark.read.parquet(tiny_dir + "/movie_metadata.parquet")
    unknown = movies.withColumn("imdb_score", F.lit(None).cast("double"))
    found = estimate_missing_ratings(unknown)
    assert found.where("estimated_score is not null").count() == 0 < found.count() == movies.drop("imdb_score").distinct().count()
    one = unknown.limit(5).union(movies.where("imdb_score is not null").limit(1))
    rating = movies.where("imdb_score is not null").first().imdb_score
    assert {round(r.estimated_score, 9) for r in estimate_missing_ratings(one).collect()} == {rating}
    assert estimate_missing_ratings(movies.limit(0)).collect() == []


def test_cast_adjusted_ratings_solve_the_penalised_equations(spark):
    choice = random.Random(3)
    people = [None, *"ABCDEFGH"]
    rows = [
        {
            "color": "Color", "num_critic_for_reviews": 101, "movie_title": str(i), "imdb_score": choice.choice([None, 3.0, 5.5, 8.0, 9.0]),
            "director_name": choice.choice(people), **{f"actor_{n}_name": choice.choice(people) for n in (1, 2, 3)},
        }
        for i in range(60)
    ]
    places = {p: i + 1 for i, p in enumerate([(role, name) for role in "da" for name in people[1:]])}
    x, y = np.zeros((len(rows), len(places) + 1)), np.array([r["imdb_score"] or 0 for r in rows])
    x[:, 0] = 1
    for i, r in enumerate(rows):
        for person in [("d", r["director_name"]), *(("a", r[f"actor_{n}_name"]) for n in (1, 2, 3))]:
            if person in places:
                x[i, places[person]] = 1
    effects = np.linalg.solve(x.T @ x + np.diag([0.0] + [5.0] * len(places)), x.T @ y)
    ignored = [{"color": "Color", "director_name": "Z", "num_critic_for_reviews": 100, "imdb_score": 1.0}]
    movies = spark.createDataFrame([tuple(r.get(c) for c in MOVIE_COLUMNS) for r in rows * 2 + ignored], MOVIE_SCHEMA)
    found = {r.director_name: r for r in cast_adjusted_ratings(movies).collect()}
    assert set(found) == {r["director_name"] for r in rows} - {None}
    for name, r in found.items():
        own = [m["imdb_score"] or 0 for m in rows if m["director_name"] == name]
        assert r.movies == len(own) and math.isclose(r.avg_rating, sum(own) / len(own))
        assert math.isclose(r.adjusted_rating, effects[0] + effects[places["d", name]], rel_tol=1e-5)
    assert cast_adjusted_ratings(movies.where("director_name = 'Z'")).collect() == []
    assert [r.adjusted_rating for r in cast_adjusted_ratings(movies.where("movie_title = '1'")).collect()] in ([], [y[1]])
