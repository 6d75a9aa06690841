"""Jobs on the movie catalog that count copies of a movie once, or merge
spellings of a key."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from marquee.functions.text import trim_key
from marquee.operators.aggregate import group_mean, group_sum, total_scores
from marquee.operators.combine import stack_columns
from marquee.operators.rank import top_k
from marquee.operators.select import fill_missing
from marquee.plans import lines as text_jobs
from marquee.plans import movies as scoring
from marquee.plans.layout import MOVIE_COLUMNS, MOVIE_SCHEMA
from marquee.session import new_work_folder
from marquee.sources.tables import read_table, write_table


def unique_movies(movies: DataFrame) -> DataFrame:
    """Each different record once, with the number of its ``copies``."""
    return movies.groupBy(*MOVIE_COLUMNS).agg(F.count("*").alias("copies"))


def unique_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the catalog without its copies and read it back."""
    found = unique_movies(read_table(spark, folder, "movie_metadata"))
    return write_table(found, new_work_folder(spark, "unique-movies"))


def rating_by_language_trimmed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per language of eligible movies, whatever the case and
    padding of the language's name."""
    rows = scoring.eligible(read_table(spark, folder, "movie_metadata"))
    rows = fill_missing(rows.select(F.lower(trim_key("language")).alias("language"), "imdb_score"), ["imdb_score"])
    return group_mean(rows, "language", "imdb_score", "avg_rating")


def top_directors_min_movies(movies: DataFrame, min_movies: int = 2, k: int = scoring.TOP) -> DataFrame:
    """The ``k`` best directors among those with at least ``min_movies``
    different eligible movies; scores are those of the whole leaderboard."""
    counts = unique_movies(scoring.eligible(movies)).groupBy(F.col("director_name").alias("name")).agg(F.count("*").alias("movies"))
    scores = scoring.director_score_components(movies)
    known = scores.join(counts.where(F.col("movies") >= min_movies), F.col("director_name").eqNullSafe(F.col("name")))
    best = top_k(known.select("director_name", "movies", "total_score"), scoring.leaderboard_order("director_name"), k)
    return best.select("rank", "director_name", "movies", "total_score")


def top_directors_min_movies_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best directors with two or more eligible movies."""
    return top_directors_min_movies(read_table(spark, folder, "movie_metadata"))


def director_total_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each director's five scores, stacked as rows and added up; a missing
    score adds nothing."""
    scores = scoring.director_score_components(read_table(spark, folder, "movie_metadata"))
    stacked = stack_columns(scores, ["director_name"], {name: name for name, _, _ in scoring.COMPONENTS})
    return total_scores(stacked, "director_name", name="total_score")


def top_movies_by_genre(movies: DataFrame, k: int = 10) -> DataFrame:
    """The eligible movies of ranks 1 to ``k`` in each of their genres, by rating
    and then votes; copies count once, and ties share a rank."""
    rows = fill_missing(unique_movies(scoring.eligible(movies)), ["imdb_score", "num_voted_users"])
    rows = rows.withColumn("genre", F.explode(F.array_distinct(F.split("genres", r"\|")))).where("genre <> ''")
    order = Window.partitionBy("genre").orderBy(F.desc("imdb_score"), F.desc("num_voted_users"))
    ranked = rows.withColumn("rank", F.rank().over(order).cast("long")).where(F.col("rank") <= k)
    return ranked.select("genre", "rank", "movie_title", "movie_link", "imdb_score", "num_voted_users")


def top_movies_by_genre_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-rated movies of every genre."""
    return top_movies_by_genre(read_table(spark, folder, "movie_metadata"))


def director_rank_changes(movies: DataFrame) -> DataFrame:
    """Each director's place on the leaderboard, next to the place its name gets
    when names that differ only by padding count as one."""
    exact = scoring.director_rankings(movies).withColumn("padded", trim_key("director_name"))
    merged = scoring.director_rankings(movies.withColumn("director_name", trim_key("director_name")))
    merged = merged.toDF("merged_rank", "merged_name", "merged_score")
    both = exact.join(merged, F.col("padded").eqNullSafe(F.col("merged_name")))
    return both.select("director_name", "rank", "total_score", "merged_name", "merged_rank", "merged_score")


def director_rank_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard places before and after padded names are merged."""
    return director_rank_changes(read_table(spark, folder, "movie_metadata"))


def director_profit_outliers(movies: DataFrame) -> DataFrame:
    """Directors whose profit score exceeds their four other scores together.

    ``best_percent_profit`` is the highest profit ratio among a director's
    movies, and ``best_budget`` the budget behind it (the smallest, if several
    movies tie): a tiny budget tells an outlier from a success.
    """
    scores = scoring.director_score_components(movies)
    others = sum(F.col(name) for name, _, _ in scoring.COMPONENTS if name != "profit_score")
    outliers = scores.where(F.col("profit_score") > others).select("director_name", "profit_score", "total_score")

    rows = scoring.score_inputs(movies, ("director_name", "budget"))
    best = F.max(F.struct("percent_profit", -F.col("budget")))
    profits = rows.groupBy(F.col("director_name").alias("name")).agg(
        F.avg("percent_profit").alias("avg_percent_profit"), best.alias("best")
    )
    return outliers.join(profits, F.col("director_name").eqNullSafe(F.col("name"))).select(
        *outliers.columns, "avg_percent_profit", F.col("best.percent_profit").alias("best_percent_profit"), (-F.col("best.col2")).alias("best_budget")
    )


def director_profit_outliers_job(spark: SparkSession, folder: str) -> DataFrame:
    """Directors that lead by profit alone, small releases included."""
    movies = read_table(spark, folder, "movie_metadata")
    return director_profit_outliers(movies.unionByName(read_table(spark, folder, "movie_small_releases")))


def column_profile(table: DataFrame) -> DataFrame:
    """How complete and how skewed each column of a table is, one row per column:
    ``missing`` (rows without a value), ``distinct_values`` and ``most_common_rows``
    (rows with the most frequent value, 0 if there is none).

    The rows of each value are counted inside each task first, so a value that most
    rows hold moves as one row per task.  All columns are counted in one pass.
    """
    spark = table.sparkSession
    # Adding 0 turns -0.0 into 0.0, which is the same number but another text.
    texts = [(F.col(c) + F.lit(0) if kind in ("double", "float") else F.col(c)).cast("string") for c, kind in table.dtypes]
    cells = table.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), t.alias("value")) for c, t in zip(table.columns, texts)])))
    counts = cells.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    # A row for each column of an empty table as well.
    names = spark.createDataFrame([(c, None, 0) for c in table.columns], "column_name string, value string, n long")
    known = F.col("value").isNotNull()
    return counts.union(names).groupBy("column_name").agg(
        F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("missing"),
        F.count("value").alias("distinct_values"),
        F.coalesce(F.max(F.when(known, F.col("n"))), F.lit(0).cast("long")).alias("most_common_rows"),
    )


def catalog_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, distinct and most frequent values of each column of the catalog."""
    return column_profile(read_table(spark, folder, "movie_metadata"))


def director_actor_teams(movies: DataFrame, min_movies: int = 2) -> DataFrame:
    """Directors and actors with at least ``min_movies`` eligible movies together:
    their mean rating, and that of the director's movies without the actor (NULL if
    there are none).  Copies count once, and a missing rating is 0.

    The means that leave an actor out follow from sums and counts, so a director's
    movies are never paired with each other.
    """
    rows = fill_missing(unique_movies(scoring.eligible(movies)), ["imdb_score"]).where("director_name is not null")
    cast = F.array_distinct(F.array_compact(F.array("actor_1_name", "actor_2_name", "actor_3_name")))
    sums = [F.count("*").alias("movies"), F.sum("imdb_score").alias("ratings")]
    teams = rows.select("director_name", "imdb_score", F.explode(cast).alias("actor_name")).groupBy("director_name", "actor_name").agg(*sums)
    every = rows.groupBy("director_name").agg(*sums).toDF("director_name", "all_movies", "all_ratings")
    others = F.col("all_movies") - F.col("movies")
    return teams.where(F.col("movies") >= min_movies).join(every, "director_name").select(
        "director_name",
        "actor_name",
        "movies",
        (F.col("ratings") / F.col("movies")).alias("avg_rating"),
        F.when(others > 0, (F.col("all_ratings") - F.col("ratings")) / others).alias("other_avg_rating"),
    )


def director_actor_teams_job(spark: SparkSession, folder: str) -> DataFrame:
    """Directors and actors of the catalog who made several movies together."""
    return director_actor_teams(read_table(spark, folder, "movie_metadata"))


def genre_trends(movies: DataFrame, years: int = 5) -> DataFrame:
    """Each genre's movies, share of all releases, takings and mean rating by year,
    and its mean rating over the last ``years`` years, every movie weighing the same.
    Copies count once; a missing rating or gross is 0."""
    rows = fill_missing(unique_movies(movies).where("title_year is not null"), ["gross", "imdb_score"])
    released = rows.groupBy("title_year").agg(F.count("*").alias("released"))
    split = rows.withColumn("genre", F.explode(F.array_distinct(F.split("genres", r"\|")))).where("genre <> ''")
    by_year = split.groupBy("genre", "title_year").agg(
        F.count("*").alias("movies"), F.sum("gross").alias("total_gross"), F.sum("imdb_score").alias("ratings")
    )
    recent = Window.partitionBy("genre").orderBy("title_year").rangeBetween(1 - years, 0)
    return by_year.join(released, "title_year").select(
        "genre",
        "title_year",
        "movies",
        (F.col("movies") / F.col("released")).alias("share"),
        "total_gross",
        (F.col("ratings") / F.col("movies")).alias("avg_rating"),
        (F.sum("ratings").over(recent) / F.sum("movies").over(recent)).alias(f"avg_rating_{years}_years"),
    )


def genre_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    """How each genre of the catalog develops over the years."""
    return genre_trends(read_table(spark, folder, "movie_metadata"))


def catalog_report(movies: DataFrame) -> DataFrame:
    """The answers to all three questions as rows of ``question``, ``key`` and
    ``value``: poster faces per color, mean rating per language and the scores of
    the ten best directors.  ``movies`` is read several times, so store it first."""
    answers = {
        "faces": group_sum(movies, "color", "num_faces"),
        "rating": scoring.rating_by_language(movies),
        "director": scoring.top_directors(movies).drop("rank"),
    }
    rows = [a.toDF("key", "value").select(F.lit(q).alias("question"), "key", F.col("value").cast("double")) for q, a in answers.items()]
    return rows[0].union(rows[1]).union(rows[2])


#: Tables of records, and how each one's rows become typed movie records.
DELIVERIES = {
    "movie_metadata": lambda rows: rows,
    "movie_small_releases": lambda rows: rows,
    "movie_fields": scoring.movie_fields_to_table,
    "movie_lines": text_jobs.parse_movie_lines,
    "movie_bare_lines": text_jobs.parse_movie_lines,
}


def merged_records(records: DataFrame) -> DataFrame:
    """One row per ``movie_link`` with, in every other column, the value that most of
    its records hold there (the smallest of equally frequent ones), and the number of
    ``records``.  Columns that a record lacks are filled from the others."""
    merged = [F.mode(c, True).alias(c) for c in MOVIE_COLUMNS if c != "movie_link"]
    return records.groupBy("movie_link").agg(*merged, F.count("*").alias("records")).select(*MOVIE_COLUMNS, "records")


def merged_catalog_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Store one catalog of all deliveries under ``out``, each movie once.

    Records go to ``records/status=usable``; lines that can't be parsed and records
    without a ``movie_link`` go to ``records/status=set_aside``, lines with their
    text in ``value``.  The merged catalog is ``catalog``.
    """
    out = out or new_work_folder(spark, "merged-catalog")
    parts = []
    for name, typed in DELIVERIES.items():
        rows = typed(read_table(spark, folder, name))
        value, parsed = (F.col("value"), F.col("parsed")) if "parsed" in rows.columns else (F.lit(None).cast("string"), F.lit(True))
        usable = parsed & F.col("movie_link").isNotNull()
        status = F.when(usable, F.lit("usable")).otherwise(F.lit("set_aside")).alias("status")
        parts.append(rows.select(*MOVIE_COLUMNS, F.when(~parsed, value).alias("value"), F.lit(name).alias("delivery"), status))
    every = reduce(DataFrame.unionByName, parts)
    every.write.partitionBy("status").parquet(f"{out}/records")
    schema = T.StructType([*MOVIE_SCHEMA.fields, *(T.StructField(c, T.StringType()) for c in ("value", "delivery", "status"))])
    stored = spark.read.schema(schema).parquet(f"{out}/records")
    return write_table(merged_records(stored.where("status = 'usable'")), f"{out}/catalog")
