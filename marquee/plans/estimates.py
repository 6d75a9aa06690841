"""Ratings learned from the catalog: for movies that have none, and for directors
with the effect of their casts taken out."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.combine import attach_scalars
from marquee.operators.select import fill_missing
from marquee.plans.catalog import unique_movies
from marquee.plans.layout import DECIMAL_COLUMNS, INTEGER_COLUMNS, MOVIE_COLUMNS
from marquee.plans.movies import eligible
from marquee.sources.tables import read_table

RATING = "imdb_score"
#: Measures that say most by their size as it is; counts and money by their magnitude.
AS_THEY_ARE = ("duration", "title_year", "aspect_ratio")
MEASURES = tuple(c for c in (*INTEGER_COLUMNS, *DECIMAL_COLUMNS) if c != RATING)
#: Places that genres and other traits are hashed to, which bounds the model's size.
TRAITS = 64


def _measure(name: str) -> Column:
    value = F.col(name).cast("double")
    return value if name in AS_THEY_ARE else F.signum(value) * F.log1p(F.abs(value))


def rating_features(movies: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` and what a rating is estimated from: each measure as its distance
    from the mean (0 if missing), whether it is missing, and the movie's traits."""
    measures = movies.select(*keep, "genres", "language", "country", "content_rating", *[_measure(c).alias(f"_{c}") for c in MEASURES])
    means = measures.agg(*[F.coalesce(F.avg(f"_{c}"), F.lit(0.0)).alias(f"_mean_{c}") for c in MEASURES])
    rows = attach_scalars(measures, means)
    named = [F.concat(F.lit(f"{c}="), F.col(c)) for c in ("language", "country", "content_rating")]
    traits = F.array_compact(F.concat(F.coalesce(F.split("genres", r"\|"), F.array().cast("array<string>")), F.array(*named)))
    return rows.select(
        *keep,
        *[F.coalesce(F.col(f"_{c}") - F.col(f"_mean_{c}"), F.lit(0.0)).alias(f"_{c}") for c in MEASURES],
        *[F.col(f"_{c}").isNull().cast("double").alias(f"_no_{c}") for c in MEASURES],
        traits.alias("_traits"),
    )


def estimate_missing_ratings(movies: DataFrame, penalty: float = 0.001) -> DataFrame:
    """An estimated rating for every movie without one, copies counted once.

    A linear regression with a small ``penalty`` on large weights is fitted to all
    rated movies in one pass that only adds up products of features, so it takes
    the same memory at any number of movies.  Estimates are kept between the lowest
    and the highest known rating.  Without any known rating they are NULL.
    """
    movies = movies.select(*MOVIE_COLUMNS).distinct()
    named = ("movie_link", "movie_title", "director_name")
    known = movies.agg(F.min(RATING).alias("low"), F.max(RATING).alias("high")).first()
    if known["low"] is None:
        return movies.select(*named, F.lit(None).cast("double").alias("estimated_score"))
    rows = rating_features(movies, (*named, RATING))
    inputs = [f"{kind}{c}" for kind in ("_", "_no_") for c in MEASURES]
    steps = [
        HashingTF(numFeatures=TRAITS, binary=True, inputCol="_traits", outputCol="_places"),
        VectorAssembler(inputCols=[*inputs, "_places"], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol=RATING, predictionCol="_estimate", solver="normal", regParam=penalty),
    ]
    model = Pipeline(stages=steps).fit(rows.where(F.col(RATING).isNotNull()))
    found = model.transform(rows.where(F.col(RATING).isNull()))
    return found.select(*named, F.greatest(F.lit(known["low"]), F.least(F.lit(known["high"]), "_estimate")).alias("estimated_score"))


def estimate_missing_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated ratings for the unrated movies of the catalog."""
    return estimate_missing_ratings(read_table(spark, folder, "movie_metadata"))


def cast_adjusted_ratings(movies: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Each director's eligible ``movies``, their ``avg_rating``, and the rating to
    expect with a cast that neither lifts nor lowers it (``adjusted_rating``).

    A rating is modelled as a base plus the effects of the director and of each
    different actor.  They minimise the squared errors plus ``penalty`` times the
    squared effects.  Copies count once, and a missing rating is 0.  Movies are only
    read in passes that add up gradients; the model has a number per person, which
    is what Spark's driver must have room for.
    """
    rows = fill_missing(unique_movies(eligible(movies)), [RATING])
    cast = F.array_distinct(F.array_compact(F.array("actor_1_name", "actor_2_name", "actor_3_name")))
    director = F.array_compact(F.array(F.concat(F.lit("director "), "director_name")))
    people = F.concat(director, F.transform(cast, lambda name: F.concat(F.lit("actor "), name)))
    rows = rows.select("director_name", F.col(RATING).cast("double").alias(RATING), people.alias("_people"))
    directors = rows.where("director_name is not null").groupBy("director_name").agg(
        F.count("*").alias("movies"), F.avg(RATING).alias("avg_rating"), F.first(director).alias("_people")
    )
    if directors.isEmpty():
        return directors.select("director_name", "movies", "avg_rating", F.lit(None).cast("double").alias("adjusted_rating"))
    n, deviation = rows.agg(F.count("*"), F.coalesce(F.stddev(RATING), F.lit(0.0))).first()
    steps = [
        CountVectorizer(inputCol="_people", outputCol="_places", binary=True, minDF=1, vocabSize=2**31 - 1),
        # The regression divides its penalty by the ratings' deviation and the errors by their number.
        LinearRegression(
            featuresCol="_places", labelCol=RATING, predictionCol="adjusted_rating", solver="l-bfgs",
            regParam=penalty * deviation / n, standardization=False, maxIter=1000, tol=1e-6,
        ),
    ]
    found = Pipeline(stages=steps).fit(rows).transform(directors)
    return found.select("director_name", "movies", "avg_rating", "adjusted_rating")


def cast_adjusted_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of the catalog's directors without the effect of their casts."""
    return cast_adjusted_ratings(read_table(spark, folder, "movie_metadata"))
