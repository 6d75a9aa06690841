"""Movie jobs over typed tables (named columns, such as a CSV read with its
header) and over positional text records.

The leaderboard ("composite score") works on any grouping key:

1. Eligible movies: ``color`` exactly ``'Color'`` and more than 100 critic
   reviews (a missing count is 0).  Missing measures count as 0.
2. Per movie: review weight = critics + voted users + user reviews;
   weighted score = rating * weight; profit ratio = (gross - budget) /
   budget, or 0 without a budget.
3. Per key, in one aggregation: weighted rating (sum of weighted scores /
   sum of weights), mean profit ratio and mean director, cast and movie
   likes - plus the per-key maximum of each row measure.
4. The global maximum of each measure is the maximum of the per-key
   maxima.  The grouped table is checkpointed to the shared folder, so the
   maxima and the scaling both read it and the input is scanned and
   shuffled once.  The one-row maxima reach every grouped row as constants
   (scalar subqueries), with no join.
5. Each value is scaled so that the maximum is 100, and the five are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.numbers import cast_numeric, whole_number
from marquee.functions.scoring import (
    profit_ratio,
    review_weight,
    scale_to_max,
    sum_components,
    weighted_score,
)
from marquee.functions.text import trim_key
from marquee.operators.aggregate import global_maxima, group_mean, group_metrics, group_sum, group_weighted_mean, weighted_mean
from marquee.operators.combine import attach_scalars
from marquee.operators.rank import global_rank, top_k
from marquee.operators.select import fill_missing, filter_above, filter_equals, project_columns
from marquee.plans.layout import MOVIE_FIELDS, positional_name
from marquee.session import ensure_checkpoint_folder, new_work_folder
from marquee.sources.tables import read_table, write_table

ELIGIBLE_COLOR = "Color"
MIN_CRITICS = 100
TOP = 10

# Columns that scores are made from.
MEASURES = (
    "imdb_score",
    "num_critic_for_reviews",
    "num_voted_users",
    "num_user_for_reviews",
    "gross",
    "budget",
    "director_facebook_likes",
    "cast_total_facebook_likes",
    "movie_facebook_likes",
)

# Columns of the per-movie score inputs, in output order.
SCORE_INPUTS = (
    "imdb_score",
    "review_weight",
    "weighted_score",
    "percent_profit",
    "director_facebook_likes",
    "cast_total_facebook_likes",
    "movie_facebook_likes",
)

# The five score components: output name, per-key value, row measure it is scaled by.
COMPONENTS = (
    ("rating_score", "weighted_rating", "max_imdb_score"),
    ("profit_score", "avg_percent_profit", "max_percent_profit"),
    ("director_likes_score", "avg_director_likes", "max_director_likes"),
    ("cast_likes_score", "avg_cast_likes", "max_cast_likes"),
    ("movie_likes_score", "avg_movie_likes", "max_movie_likes"),
)

# The row measure behind each maximum.
MAXIMUM_OF = {
    "max_imdb_score": "imdb_score",
    "max_percent_profit": "percent_profit",
    "max_director_likes": "director_facebook_likes",
    "max_cast_likes": "cast_total_facebook_likes",
    "max_movie_likes": "movie_facebook_likes",
}


# ---------------------------------------------------------------- inputs


def conform_types(movies: DataFrame) -> DataFrame:
    """Give the movie columns present in ``movies`` their layout types.

    Tables whose types were inferred from text may hold an int where the
    layout has a bigint, or text where a column had a blank cell; numbers are
    widened and text is read leniently (bad text becomes NULL).  Text fields
    become strings and columns outside the layout pass through unchanged.
    """
    kinds = dict(MOVIE_FIELDS)

    def conformed(field: T.StructField) -> Column:
        c = F.col(field.name)
        kind = kinds.get(field.name)
        if kind is None:
            return c
        if kind == "string":
            return c.cast("string").alias(field.name)
        if isinstance(field.dataType, T.StringType):
            return cast_numeric(c, kind).alias(field.name)
        return c.cast(kind).alias(field.name)

    return movies.select(*[conformed(f) for f in movies.schema.fields])


def eligible(movies: DataFrame, color: str = ELIGIBLE_COLOR, min_critics: int = MIN_CRITICS) -> DataFrame:
    """Rows of ``color`` exactly (case and padding matter) with more than
    ``min_critics`` critic reviews, a missing count being 0.  Both tests
    reach the Parquet scan as pushed filters."""
    return filter_above(filter_equals(movies, "color", color), "num_critic_for_reviews", min_critics, default=0)


def score_inputs(
    movies: DataFrame,
    keys: Sequence[str] = ("director_name",),
    color: str = ELIGIBLE_COLOR,
    min_critics: int = MIN_CRITICS,
) -> DataFrame:
    """Per-movie score inputs of every eligible row, with ``keys`` passed through.

    Missing measures count as 0.  Repeated rows stay repeated.
    """
    # Keys are set aside under other names, so that a measure used as a key stays as it is.
    kept = [F.col(k).alias(f"_{k}") for k in keys]
    rows = fill_missing(eligible(movies, color, min_critics).select(*kept, *MEASURES), MEASURES)
    weight = review_weight("num_critic_for_reviews", "num_voted_users", "num_user_for_reviews")
    return rows.select(
        *[F.col(f"_{k}").alias(k) for k in keys],
        "imdb_score",
        weight.alias("review_weight"),
        weighted_score("imdb_score", weight).alias("weighted_score"),
        profit_ratio("gross", "budget").alias("percent_profit"),
        "director_facebook_likes",
        "cast_total_facebook_likes",
        "movie_facebook_likes",
    )


# ---------------------------------------------------------------- scoring


def key_metrics(inputs: DataFrame, key: str, with_maxima: bool = False) -> DataFrame:
    """Per-key sums and means of the score inputs, in one aggregation.

    With ``with_maxima`` each key also carries the maximum of every row
    measure (``_max_*``), from which the global maxima follow without a
    second pass over the movies.
    """
    metrics = {
        "total_weighted_score": F.sum("weighted_score"),
        "total_reviews": F.sum("review_weight"),
        "avg_percent_profit": F.avg("percent_profit"),
        "avg_director_likes": F.avg("director_facebook_likes"),
        "avg_cast_likes": F.avg("cast_total_facebook_likes"),
        "avg_movie_likes": F.avg("movie_facebook_likes"),
    }
    if with_maxima:
        metrics.update({f"_{name}": F.max(measure) for name, measure in MAXIMUM_OF.items()})
    return group_metrics(inputs, key, metrics)


def score_components(inputs: DataFrame, key: str) -> DataFrame:
    """The five scaled components and their sum for every key.

    Columns: ``key``, rating_score, profit_score, director_likes_score,
    cast_likes_score, movie_likes_score, total_score.  A component whose
    maximum is 0 is 0, except the rating, which is NULL (and so is the
    total).  With no input rows the result is empty.
    """
    # The grouped table (one row per key) is written to the shared checkpoint
    # folder once; the maxima and the scaling both read it, so the movies are
    # scanned and shuffled a single time.  Catalyst would otherwise prune the
    # two uses into two different aggregates, each with its own scan.
    ensure_checkpoint_folder(inputs.sparkSession)
    metrics = key_metrics(inputs, key, with_maxima=True).checkpoint(eager=True)
    return scores_from_metrics(metrics, key)


def scores_from_metrics(metrics: DataFrame, key: str) -> DataFrame:
    """Scale per-key metrics (from ``key_metrics(..., with_maxima=True)``) by
    the global maxima and add the components.

    The global maximum of each measure is the maximum of the per-key maxima;
    it is one row, read as constants by every key.  ``metrics`` is read twice, so it
    should be a stored or cached table.
    """
    maxima = global_maxima(metrics, {name: f"_{name}" for name in MAXIMUM_OF})
    scored = attach_scalars(metrics, maxima)
    rating = F.when(F.col("total_reviews") == 0, F.lit(0.0)).otherwise(
        F.col("total_weighted_score") / F.col("total_reviews")
    )
    values = {"weighted_rating": rating}
    parts = [
        scale_to_max(values.get(value, F.col(value)), maximum, zero_max_is_null=(name == "rating_score")).alias(name)
        for name, value, maximum in COMPONENTS
    ]
    names = [name for name, _, _ in COMPONENTS]
    with_parts = scored.select(key, *parts)
    return with_parts.select("*", sum_components(*names).alias("total_score"))


def leaderboard_order(key: str, score: str = "total_score") -> list[Column]:
    """Score descending (NULL last), then key ascending (NULL last): a total order."""
    return [F.desc_nulls_last(score), F.asc_nulls_last(key)]


def top_by_score(inputs: DataFrame, key: str, k: int = TOP) -> DataFrame:
    """The ``k`` keys with the highest composite score: rank, key, total_score."""
    return top_scores(score_components(inputs, key), key, k)


def top_scores(scores: DataFrame, key: str, k: int = TOP) -> DataFrame:
    """The ``k`` best rows of a scored table: rank, key, total_score."""
    totals = scores.select(key, "total_score")
    return top_k(totals, leaderboard_order(key), k).select("rank", key, "total_score")


# ---------------------------------------------------------------- jobs on DataFrames


def faces_by_color(records: DataFrame) -> DataFrame:
    """Total poster faces per color over positional text records, unfiltered.

    The key is ``_c0`` exactly (NULL is its own group); faces are ``_c15``
    read as a whole number, padded or not; other text is skipped, and a
    group with no readable count totals NULL.
    """
    faces = whole_number(positional_name("num_faces"))
    totals = group_sum(records, positional_name("color"), faces, "total_faces")
    return totals.withColumnRenamed(positional_name("color"), "color")


def rating_by_language(movies: DataFrame, color: str = ELIGIBLE_COLOR, min_critics: int = MIN_CRITICS) -> DataFrame:
    """Mean rating per language over eligible movies; a missing rating counts 0."""
    rows = eligible(movies, color, min_critics)
    return group_mean(rows, "language", F.coalesce(F.col("imdb_score"), F.lit(0.0)), "avg_rating")


def weighted_rating_by(movies: DataFrame, key: str, with_reviews: bool = False) -> DataFrame:
    """Review-weighted mean rating per ``key`` over eligible movies
    (0 when the weights add up to 0), and optionally the weight total."""
    inputs = score_inputs(movies, (key,))
    if not with_reviews:
        return group_weighted_mean(inputs, key, "imdb_score", "review_weight", "weighted_rating")
    rating = weighted_mean("weighted_score", "review_weight")
    return group_metrics(inputs, key, {"weighted_rating": rating, "reviews": F.sum("review_weight")})


def top_directors(movies: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` directors with the highest composite score (exact names)."""
    return top_by_score(score_inputs(movies, ("director_name",)), "director_name", k)


def top_languages_by_score(movies: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` languages with the highest composite score."""
    return top_by_score(score_inputs(movies, ("language",)), "language", k)


def top_languages_by_rating(movies: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` languages with the highest mean rating among eligible movies."""
    means = rating_by_language(movies)
    return top_k(means, leaderboard_order("language", "avg_rating"), k).select("rank", "language", "avg_rating")


def director_metrics(movies: DataFrame) -> DataFrame:
    """Per-director weighted score and review totals, mean profit ratio and
    mean likes over eligible movies."""
    return key_metrics(score_inputs(movies, ("director_name",)), "director_name")


def metric_maxima(movies: DataFrame) -> DataFrame:
    """One row: the maximum of each score measure over eligible movie rows."""
    inputs = score_inputs(movies, ())
    return global_maxima(inputs, MAXIMUM_OF)


def eligible_movies(movies: DataFrame) -> DataFrame:
    """The per-movie score inputs of every eligible movie, director passed through."""
    return score_inputs(movies, ("director_name",)).select("director_name", *SCORE_INPUTS)


def director_score_components(movies: DataFrame) -> DataFrame:
    """Every director's five scaled components and their total."""
    return score_components(score_inputs(movies, ("director_name",)), "director_name")


def director_rankings(movies: DataFrame) -> DataFrame:
    """Every director with an eligible movie, ranked 1..n by composite score."""
    totals = director_score_components(movies).select("director_name", "total_score")
    ranked = global_rank(totals, leaderboard_order("director_name"))
    return ranked.select("rank", "director_name", "total_score")


def padded_director_keys(movies: DataFrame) -> DataFrame:
    """Director names that differ only by surrounding spaces or control
    characters: each raw name whose trimmed key is shared with another raw
    name, with its row count."""
    per_name = (
        movies.filter(F.col("director_name").isNotNull())
        .groupBy("director_name")
        .agg(F.count(F.lit(1)).alias("movies"))
        .withColumn("director_key", trim_key("director_name"))
    )
    # One row per raw name here, so a key's window holds only its few variants.
    names_per_key = F.count(F.lit(1)).over(Window.partitionBy("director_key"))
    return (
        per_name.withColumn("_names", names_per_key)
        .filter(F.col("_names") >= 2)
        .select("director_key", "director_name", "movies")
    )


def movie_fields_to_table(records: DataFrame) -> DataFrame:
    """Positional text records ``_c0`` .. ``_c27`` as a typed, named movie table.

    Text fields are copied unchanged.  Whole-number fields accept an optional
    sign and digits, padded or not; the two decimal fields accept a plain
    decimal number, padded or not.  Anything else becomes NULL; no row is
    dropped.
    """
    fields = {name: (positional_name(name), kind) for name, kind in MOVIE_FIELDS}
    return project_columns(records, {name: c if kind == "string" else cast_numeric(c, kind) for name, (c, kind) in fields.items()})


# ---------------------------------------------------------------- jobs on stored tables


def _movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_metadata")


def faces_by_color_job(spark: SparkSession, folder: str) -> DataFrame:
    """Faces per color over ``<folder>/movie_fields.parquet``."""
    return faces_by_color(read_table(spark, folder, "movie_fields"))


def rating_by_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per language over ``<folder>/movie_metadata.parquet``."""
    return rating_by_language(_movies(spark, folder))


def top_directors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best directors over ``<folder>/movie_metadata.parquet``."""
    return top_directors(_movies(spark, folder))


def director_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-director metrics over ``<folder>/movie_metadata.parquet``."""
    return director_metrics(_movies(spark, folder))


def metric_maxima_job(spark: SparkSession, folder: str) -> DataFrame:
    """The maxima of the score measures over ``<folder>/movie_metadata.parquet``."""
    return metric_maxima(_movies(spark, folder))


def director_weighted_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    """Review-weighted rating per director over ``<folder>/movie_metadata.parquet``."""
    return weighted_rating_by(_movies(spark, folder), "director_name")


def weighted_rating_by_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Review-weighted rating and review total per language over ``<folder>/movie_metadata.parquet``."""
    return weighted_rating_by(_movies(spark, folder), "language", with_reviews=True)


def eligible_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score inputs of the eligible movies in ``<folder>/movie_metadata.parquet``."""
    return eligible_movies(_movies(spark, folder))


def director_score_components_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every director's score components over ``<folder>/movie_metadata.parquet``."""
    return director_score_components(_movies(spark, folder))


def director_rankings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The full director leaderboard over ``<folder>/movie_metadata.parquet``."""
    return director_rankings(_movies(spark, folder))


def padded_director_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    """Padded variants of director names in ``<folder>/movie_metadata.parquet``."""
    return padded_director_keys(_movies(spark, folder))


def top_languages_by_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten languages with the best mean rating in ``<folder>/movie_metadata.parquet``."""
    return top_languages_by_rating(_movies(spark, folder))


def top_languages_by_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten languages with the best composite score in ``<folder>/movie_metadata.parquet``."""
    return top_languages_by_score(_movies(spark, folder))



def movie_fields_to_table_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Type the positional records and store them as a Parquet table under
    ``out`` (a fresh folder in the shared checkpoint folder by default)."""
    out = out or new_work_folder(spark, "movie-table")
    return write_table(movie_fields_to_table(read_table(spark, folder, "movie_fields")), out)
