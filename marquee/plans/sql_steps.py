"""The director leaderboard written as a chain of named SQL steps.

SQL users often build a report as a series of views, each reading the one
before.  This is the leaderboard in that form, run through ``staged_views``:
eligible movie inputs, one aggregation per director, then scaling, summing
and ranking.  The directors' table is stored once, since both the maxima and
the scaling read it.  The result has the same rows as
``movies.top_directors``.  The maxima are scalar subqueries, which Spark
merges into one.  View names carry a unique
suffix so that concurrent runs in one session do not collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.views import staged_views
from marquee.sources.tables import read_table

# The steps, with {n} standing for the run's unique view-name suffix.
LEADERBOARD_STEPS = (
    (
        # Score inputs of every eligible movie; missing measures count 0.
        "scored_movies",
        """SELECT director_name,
                  coalesce(imdb_score, 0.0) AS rating,
                  coalesce(num_critic_for_reviews, 0) + coalesce(num_voted_users, 0)
                    + coalesce(num_user_for_reviews, 0) AS weight,
                  CASE WHEN coalesce(budget, 0) = 0 THEN 0.0
                       ELSE (coalesce(gross, 0) - budget) / budget END AS profit,
                  coalesce(director_facebook_likes, 0) AS director_likes,
                  coalesce(cast_total_facebook_likes, 0) AS cast_likes,
                  coalesce(movie_facebook_likes, 0) AS movie_likes
           FROM movies_{n}
           WHERE color = 'Color' AND num_critic_for_reviews > 100""",
    ),
    (
        # One aggregation per director: the values to scale and, per director,
        # the largest row measure (the global maxima are their maxima).
        "per_director",
        """SELECT director_name,
                  CASE WHEN sum(weight) = 0 THEN 0.0 ELSE sum(rating * weight) / sum(weight) END AS rating_value,
                  avg(profit) AS profit_value,
                  avg(director_likes) AS director_likes_value,
                  avg(cast_likes) AS cast_likes_value,
                  avg(movie_likes) AS movie_likes_value,
                  max(rating) AS top_rating, max(profit) AS top_profit,
                  max(director_likes) AS top_director_likes, max(cast_likes) AS top_cast_likes,
                  max(movie_likes) AS top_movie_likes
           FROM scored_movies_{n}
           GROUP BY director_name""",
    ),
    (
        # Each value over its global maximum (a scalar subquery), times 100;
        # summed, ranked and cut at k.
        "leaderboard",
        """WITH totals AS (
             SELECT director_name,
                    try_divide(rating_value, (SELECT max(top_rating) FROM per_director_{n})) * 100
                    + CASE WHEN (SELECT max(top_profit) FROM per_director_{n}) = 0 THEN 0.0
                           ELSE profit_value / (SELECT max(top_profit) FROM per_director_{n}) * 100 END
                    + CASE WHEN (SELECT max(top_director_likes) FROM per_director_{n}) = 0 THEN 0.0
                           ELSE director_likes_value / (SELECT max(top_director_likes) FROM per_director_{n}) * 100 END
                    + CASE WHEN (SELECT max(top_cast_likes) FROM per_director_{n}) = 0 THEN 0.0
                           ELSE cast_likes_value / (SELECT max(top_cast_likes) FROM per_director_{n}) * 100 END
                    + CASE WHEN (SELECT max(top_movie_likes) FROM per_director_{n}) = 0 THEN 0.0
                           ELSE movie_likes_value / (SELECT max(top_movie_likes) FROM per_director_{n}) * 100 END
                      AS total_score
             FROM per_director_{n}
           )
           SELECT row_number() OVER (ORDER BY total_score DESC NULLS LAST, director_name ASC NULLS LAST) AS rank,
                  director_name, total_score
           FROM (SELECT * FROM totals
                 ORDER BY total_score DESC NULLS LAST, director_name ASC NULLS LAST
                 LIMIT {k})""",
    ),
)


def top_directors_sql(spark: SparkSession, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best directors by composite score, computed by SQL steps."""
    n = uuid.uuid4().hex
    steps = [(f"{name}_{n}", sql.format(n=n, k=int(k))) for name, sql in LEADERBOARD_STEPS]
    return staged_views(spark, movies, steps, source=f"movies_{n}", stored=[f"per_director_{n}"])


def top_directors_sql_job(spark: SparkSession, folder: str) -> DataFrame:
    """The SQL-steps leaderboard over ``<folder>/movie_metadata.parquet``."""
    return top_directors_sql(spark, read_table(spark, folder, "movie_metadata"))
