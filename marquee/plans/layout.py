"""The movie record layout shared by every movie job.

A movie record has 28 fields in a fixed order.  Typed tables name them,
positional tables call them ``_c0`` .. ``_c27`` and raw CSV lines hold them
as comma-separated text; the same index always means the same field.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 fields of a movie record in file order, with their value types.
MOVIE_FIELDS: tuple[tuple[str, str], ...] = (
    ("color", "string"),
    ("director_name", "string"),
    ("num_critic_for_reviews", "bigint"),
    ("duration", "bigint"),
    ("director_facebook_likes", "bigint"),
    ("actor_3_facebook_likes", "bigint"),
    ("actor_2_name", "string"),
    ("actor_1_facebook_likes", "bigint"),
    ("gross", "bigint"),
    ("genres", "string"),
    ("actor_1_name", "string"),
    ("movie_title", "string"),
    ("num_voted_users", "bigint"),
    ("cast_total_facebook_likes", "bigint"),
    ("actor_3_name", "string"),
    ("num_faces", "bigint"),
    ("plot_keywords", "string"),
    ("movie_link", "string"),
    ("num_user_for_reviews", "bigint"),
    ("language", "string"),
    ("country", "string"),
    ("content_rating", "string"),
    ("budget", "bigint"),
    ("title_year", "bigint"),
    ("actor_2_facebook_likes", "bigint"),
    ("imdb_score", "double"),
    ("aspect_ratio", "double"),
    ("movie_facebook_likes", "bigint"),
)

MOVIE_COLUMNS: tuple[str, ...] = tuple(name for name, _ in MOVIE_FIELDS)
FIELD_COUNT = len(MOVIE_FIELDS)

# The header line of a movie CSV file: the field names joined by commas.
HEADER_LINE = ",".join(MOVIE_COLUMNS)

_SPARK_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}

MOVIE_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in MOVIE_FIELDS]
)

TEXT_COLUMNS: tuple[str, ...] = tuple(n for n, k in MOVIE_FIELDS if k == "string")
INTEGER_COLUMNS: tuple[str, ...] = tuple(n for n, k in MOVIE_FIELDS if k == "bigint")
DECIMAL_COLUMNS: tuple[str, ...] = tuple(n for n, k in MOVIE_FIELDS if k == "double")


def field_index(name: str) -> int:
    """Zero-based position of a named field in the record."""
    return MOVIE_COLUMNS.index(name)


def positional_name(name: str) -> str:
    """Name of a field in a positional (headerless) table, e.g. ``_c15``."""
    return f"_c{field_index(name)}"


# Fields the scoring jobs read from raw lines, by record position.
COLOR = field_index("color")
DIRECTOR = field_index("director_name")
CRITICS = field_index("num_critic_for_reviews")
DIRECTOR_LIKES = field_index("director_facebook_likes")
GROSS = field_index("gross")
VOTED_USERS = field_index("num_voted_users")
CAST_LIKES = field_index("cast_total_facebook_likes")
FACES = field_index("num_faces")
USER_REVIEWS = field_index("num_user_for_reviews")
LANGUAGE = field_index("language")
BUDGET = field_index("budget")
RATING = field_index("imdb_score")
MOVIE_LIKES = field_index("movie_facebook_likes")
