"""Small hand-checkable movie inputs built by the tests.

The rows are made up for the tests.  Only the 13 fields the jobs read are
given; the other 15 positions of the 28-field record stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans.layout import HEADER_LINE, MOVIE_COLUMNS, MOVIE_SCHEMA

USED = (
    "color",
    "director_name",
    "num_critic_for_reviews",
    "director_facebook_likes",
    "gross",
    "num_voted_users",
    "cast_total_facebook_likes",
    "num_faces",
    "num_user_for_reviews",
    "language",
    "budget",
    "imdb_score",
    "movie_facebook_likes",
)

# Eleven rows: 1 to 7 are eligible (color 'Color', more than 100 critics);
# 8 to 11 each fail the filter in a different way and hold large values.
# Row 6's director name ends in a space; row 5's holds a comma.
GOLDEN = [
    ("Color", "Ann", 200, 100, 300, 700, 1000, 1, 100, "English", 100, 8.0, 50),
    ("Color", "Ann", 101, 100, 50, 2800, 3000, 2, 99, "English", 100, 6.0, 150),
    ("Color", "Bo", 150, 400, None, 300, 500, None, 50, "French", 200, 9.0, 200),
    ("Color", "Bo", 300, 400, 500, 1100, None, 0, 100, "French", 0, 7.0, 0),
    ("Color", "Cy, Jr.", 120, None, 1000, 800, 4000, 3, 80, "English", 200, 5.0, 100),
    ("Color", "Ann ", 250, 100, 200, 650, 2000, 1, 100, "English", 100, 7.0, 100),
    ("Color", None, 110, 0, 100, 390, 400, 4, None, None, None, 4.0, 20),
    ("Color", "Di", 100, 9000, 9000, 9000, 9000, 5, 900, "English", 1, 9.9, 9000),
    ("Black and White", "Di", 500, 9000, 9000, 9000, 9000, 2, 900, "English", 1, 9.9, 9000),
    ("Color", "Ed", None, 9000, 9000, 9000, 9000, 1, 900, "German", 1, 9.9, 9000),
    (None, "Ed", 400, 9000, 9000, 9000, 9000, None, 900, "German", 1, 9.9, 9000),
]


def full_record(row: tuple) -> dict:
    """A 28-field record dict with the used fields set and the rest NULL."""
    rec = {name: None for name in MOVIE_COLUMNS}
    rec.update(dict(zip(USED, row)))
    return rec


def movie_table(spark: SparkSession, rows=GOLDEN) -> DataFrame:
    """The rows as a typed, named movie table."""
    data = [tuple(full_record(r)[c] for c in MOVIE_COLUMNS) for r in rows]
    return spark.createDataFrame(data, MOVIE_SCHEMA)


def _text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, float):
        return repr(v)
    return str(v)


def positional_table(spark: SparkSession, rows=GOLDEN) -> DataFrame:
    """The rows as positional text records ``_c0`` .. ``_c27``."""
    data = [tuple(_text(full_record(r)[c]) for c in MOVIE_COLUMNS) for r in rows]
    schema = ", ".join(f"_c{i} string" for i in range(len(MOVIE_COLUMNS)))
    return spark.createDataFrame(data, schema)


def csv_field(v) -> str:
    """A value as a CSV field: empty when missing, quoted when it holds a
    comma or a quote (inner quotes doubled)."""
    text = _text(v)
    if text is None:
        return ""
    if "," in text or '"' in text:
        return '"' + text.replace('"', '""') + '"'
    return text


def plain_split(line: str) -> list[str]:
    """Cut a line at each comma that an even number of double quotes follows."""
    fields, start = [], 0
    for i, character in enumerate(line):
        if character == "," and line.count('"', i) % 2 == 0:
            fields.append(line[start:i])
            start = i + 1
    return [*fields, line[start:]]


def csv_line(row: tuple) -> str:
    rec = full_record(row)
    return ",".join(csv_field(rec[c]) for c in MOVIE_COLUMNS)


def line_table(spark: SparkSession, rows=GOLDEN, header: bool = True, extra_lines=(), file_name="movies.csv") -> DataFrame:
    """The rows as raw CSV lines (file_name, line_no, value), with a header
    line first when ``header`` is set, then any ``extra_lines`` texts."""
    texts = ([HEADER_LINE] if header else []) + [csv_line(r) for r in rows] + list(extra_lines)
    data = [(file_name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, "file_name string, line_no bigint, value string")


def lines_from_texts(spark: SparkSession, texts, file_name="movies.csv") -> DataFrame:
    data = [(file_name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(data, "file_name string, line_no bigint, value string")
