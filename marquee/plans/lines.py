"""Movie jobs over raw CSV lines.

Raw lines are read as text, lines equal to the header are dropped wherever
they occur, and each line is split at the commas outside double quotes.
Fields keep their raw text (quotes and padding included); a field past the
end of a short line counts as empty.

Numbers are read strictly: an empty or blank field is 0, a number is itself,
and any other text stops the job with an error naming it, so bad input
never turns silently into zeros.  The leaderboard keys are director names
with the characters U+0000 to U+0020 stripped from both ends, so padded
copies of a name merge into one director.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.numbers import exact_decimal, exact_integer, parse_or_zero
from marquee.functions.scoring import profit_ratio, review_weight, round_score, weighted_score
from marquee.functions.text import trim_key, unquote_field
from marquee.operators.aggregate import group_mean, group_sum
from marquee.operators.combine import stack_columns
from marquee.plans import layout as L
from marquee.operators.rank import global_rank
from marquee.operators.select import fill_missing, pick_fields
from marquee.plans.movies import (
    ELIGIBLE_COLOR,
    MEASURES,
    MIN_CRITICS,
    TOP,
    leaderboard_order,
    score_components,
    top_by_score,
)
from marquee.session import new_work_folder
from marquee.sources.tables import read_table
from marquee.sources.text import drop_header_lines, split_fields

# Score components in long form: label and wide column.
COMPONENT_LABELS = {
    "rating": "rating_score",
    "profit": "profit_score",
    "director_likes": "director_likes_score",
    "cast_likes": "cast_likes_score",
    "movie_likes": "movie_likes_score",
}

# Fields that must hold a whole number in a well-formed line, and the decimal one.
CHECKED_INTEGER_FIELDS = (
    L.CRITICS,
    L.DIRECTOR_LIKES,
    L.GROSS,
    L.VOTED_USERS,
    L.CAST_LIKES,
    L.FACES,
    L.USER_REVIEWS,
    L.BUDGET,
    L.MOVIE_LIKES,
)
CHECKED_DECIMAL_FIELDS = (L.RATING,)


def field(i: int, fields_col: str = "fields") -> Column:
    """Field ``i`` of a split line as raw text; empty when the line is shorter."""
    return F.coalesce(F.get(F.col(fields_col), i), F.lit(""))


def line_fields(lines: DataFrame, header: str = L.HEADER_LINE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines without header lines, as ``keep`` columns plus ``fields`` (array<string>)."""
    return split_fields(drop_header_lines(lines, header), keep=keep)


def eligible_lines(fields: DataFrame, color: str = ELIGIBLE_COLOR, min_critics: int = MIN_CRITICS) -> DataFrame:
    """Split lines whose field 0 is exactly ``color`` and whose critic count
    (field 2, blank as 0) is above ``min_critics``.

    The critic count is read, and checked, on every line before the color is
    compared, so a malformed count anywhere stops the job.
    """
    critics = parse_or_zero(field(L.CRITICS), "bigint")
    return fields.filter((critics > min_critics) & (field(L.COLOR) == F.lit(color)))


def _number(i: int) -> Column:
    return parse_or_zero(field(i), "double")


def text_score_inputs(fields: DataFrame) -> DataFrame:
    """Per-line score inputs of eligible lines, keyed by trimmed director name.

    Columns as the table jobs' score inputs, with every measure a double:
    a raw field may hold any number the line's writer printed.  Each field
    is parsed once, in its own projection; the weight and profit are then
    computed from the parsed values.
    """
    picked = pick_fields(eligible_lines(fields), {name: L.field_index(name) for name in ("director_name", *MEASURES)})
    picked = fill_missing(picked, ["director_name"], "")
    parsed = picked.select(trim_key("director_name").alias("director_name"), *[parse_or_zero(m, "double").alias(m) for m in MEASURES])
    weight = review_weight("num_critic_for_reviews", "num_voted_users", "num_user_for_reviews")
    return parsed.select(
        "director_name",
        "imdb_score",
        weight.alias("review_weight"),
        weighted_score("imdb_score", weight).alias("weighted_score"),
        profit_ratio("gross", "budget").alias("percent_profit"),
        "director_facebook_likes",
        "cast_total_facebook_likes",
        "movie_facebook_likes",
    )


# ---------------------------------------------------------------- jobs on DataFrames


def movie_line_fields(lines: DataFrame, header: str = L.HEADER_LINE) -> DataFrame:
    """Every non-header line as file_name, line_no and its raw field texts."""
    return line_fields(lines, header, keep=("file_name", "line_no"))


def faces_by_color_text(lines: DataFrame) -> DataFrame:
    """Total faces per raw field-0 text over headerless lines.

    The key is field 0 verbatim ('' when empty); field 15 blank counts 0 and
    any text that is not an integer stops the job.  Totals are 64-bit.
    """
    fields = split_fields(lines)
    keyed = fields.select(field(L.COLOR).alias("color"), parse_or_zero(field(L.FACES), "bigint").alias("faces"))
    return group_sum(keyed, "color", "faces", "total_faces")


def rating_by_language_text(lines: DataFrame, header: str = L.HEADER_LINE) -> DataFrame:
    """Mean rating per raw field-19 text over eligible lines, blank ratings 0."""
    rows = eligible_lines(line_fields(lines, header))
    keyed = rows.select(field(L.LANGUAGE).alias("language"), _number(L.RATING).alias("rating"))
    return group_mean(keyed, "language", "rating", "avg_rating")


def top_directors_text(lines: DataFrame, header: str = L.HEADER_LINE, k: int = TOP) -> DataFrame:
    """The ``k`` best directors (trimmed names) by composite score.

    Ranked on the exact total; the reported total is then rounded to cents
    with halves going up.
    """
    best = top_by_score(text_score_inputs(line_fields(lines, header)), "director_name", k)
    return best.select("rank", "director_name", round_score("total_score").alias("total_score"))


def director_rankings_text(lines: DataFrame, header: str = L.HEADER_LINE) -> DataFrame:
    """Every director (trimmed name) with an eligible line, ranked 1..n.

    Ranked on the exact composite total, descending with NULL last, then by
    name; the reported total is rounded to cents like the top ten's.  The
    first ten rows are ``top_directors_text``.
    """
    totals = score_components(text_score_inputs(line_fields(lines, header)), "director_name")
    ranked = global_rank(totals.select("director_name", "total_score"), leaderboard_order("director_name"))
    return ranked.select("rank", "director_name", round_score("total_score").alias("total_score"))


def director_component_scores_long(lines: DataFrame, header: str = L.HEADER_LINE) -> DataFrame:
    """Each director's five scaled components as rows (director, component, score)."""
    wide = score_components(text_score_inputs(line_fields(lines, header)), "director_name")
    return stack_columns(wide, ["director_name"], COMPONENT_LABELS, "component", "score")


def validate_movie_lines(lines: DataFrame, header: str = L.HEADER_LINE) -> DataFrame:
    """Lines that break the 28-field layout, with the first failing reason.

    Reasons in order: ``empty`` (no text), ``short`` / ``long`` (fewer or
    more than 28 fields), ``bad_number`` (a count, money or likes field that
    is not an optional minus and digits, or a rating that is not a plain
    decimal number; padding counts as text).  Header lines are never
    reported, and lines that pass give no row.
    """
    fields = line_fields(lines, header, keep=("file_name", "line_no", "value"))
    n = F.size("fields")
    bad = F.lit(False)
    for i in CHECKED_INTEGER_FIELDS:
        bad = bad | ((field(i) != "") & exact_integer(field(i)).isNull())
    for i in CHECKED_DECIMAL_FIELDS:
        bad = bad | ((field(i) != "") & exact_decimal(field(i)).isNull())
    reason = (
        F.when(F.col("value") == "", F.lit("empty"))
        .when(n < L.FIELD_COUNT, F.lit("short"))
        .when(n > L.FIELD_COUNT, F.lit("long"))
        .when(bad, F.lit("bad_number"))
    )
    return fields.select("file_name", "line_no", reason.alias("reason")).filter(F.col("reason").isNotNull())


def parse_movie_lines(lines: DataFrame, header: str = L.HEADER_LINE) -> DataFrame:
    """Raw lines to typed records, marking the lines that cannot be parsed.

    Header and empty lines are dropped.  Quoted fields lose their quotes
    (doubled quotes become one); other fields stay verbatim.  Empty and
    missing fields are NULL.  A line with more than 28 fields, or with a
    non-empty numeric field that does not parse, gets ``parsed = false``.
    Columns: file_name, line_no, the 28 record fields, value, parsed.
    """
    rows = drop_header_lines(lines, header).filter(F.col("value") != "")
    split = split_fields(rows, fields_col="raw", keep=("file_name", "line_no", "value"))
    clean = split.select(
        "file_name",
        "line_no",
        "value",
        F.size("raw").alias("_n"),
        F.transform("raw", lambda x: F.nullif(unquote_field(x), F.lit(""))).alias("_f"),
    )
    cols, failures = [], [F.col("_n") > L.FIELD_COUNT]
    for i, (name, kind) in enumerate(L.MOVIE_FIELDS):
        text = F.get(F.col("_f"), i)
        if kind == "bigint":
            value = exact_integer(text)
        elif kind == "double":
            value = exact_decimal(text)
        else:
            value = text
        if kind != "string":
            failures.append(text.isNotNull() & value.isNull())
        cols.append(value.alias(name))
    unparsed = failures[0]
    for f in failures[1:]:
        unparsed = unparsed | f
    return clean.select("file_name", "line_no", *cols, "value", (~unparsed).alias("parsed"))


# ---------------------------------------------------------------- jobs on stored tables


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movie_lines")


def movie_line_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Field arrays of the lines in ``<folder>/movie_lines.parquet``."""
    return movie_line_fields(_lines(spark, folder))


def faces_by_color_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Faces per color key over ``<folder>/movie_bare_lines.parquet``."""
    return faces_by_color_text(read_table(spark, folder, "movie_bare_lines"))


def rating_by_language_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per language over ``<folder>/movie_lines.parquet``."""
    return rating_by_language_text(_lines(spark, folder))


def top_directors_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best directors over ``<folder>/movie_lines.parquet``."""
    return top_directors_text(_lines(spark, folder))


def director_rankings_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The full director leaderboard over ``<folder>/movie_lines.parquet``."""
    return director_rankings_text(_lines(spark, folder))


def director_component_scores_long_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score components, one row each, over ``<folder>/movie_lines.parquet``."""
    return director_component_scores_long(_lines(spark, folder))


def validate_movie_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Layout problems of the lines in ``<folder>/movie_lines.parquet``."""
    return validate_movie_lines(_lines(spark, folder))


def movie_lines_to_table_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse raw lines into a typed movie table, setting aside bad lines.

    One pass over the lines writes both outcomes as one Parquet table
    partitioned by ``status``: ``parsed`` rows hold the typed records
    (file_name, line_no and the 28 fields) and ``quarantined`` rows hold the
    lines that could not be parsed (file_name, line_no, value).  Returns the
    parsed records; ``quarantined_lines(spark, out)`` returns the others.
    """
    out = out or new_work_folder(spark, "movie-lines-table")
    # With a file open for each of the two outcomes, rows needn't be sorted by
    # outcome first.  The setting is made on a session of its own.
    writing = spark.newSession()
    writing.conf.set("spark.sql.maxConcurrentOutputFileWriters", "2")
    parsed = parse_movie_lines(_lines(writing, folder))
    record_cols = [F.when(F.col("parsed"), F.col(c)).alias(c) for c in L.MOVIE_COLUMNS]
    staged = parsed.select(
        "file_name",
        "line_no",
        *record_cols,
        F.when(~F.col("parsed"), F.col("value")).alias("value"),
        F.when(F.col("parsed"), F.lit("parsed")).otherwise(F.lit("quarantined")).alias("status"),
    )
    staged.write.partitionBy("status").parquet(out)
    return _stored_lines(spark, out, "parsed").select("file_name", "line_no", *L.MOVIE_COLUMNS)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines ``movie_lines_to_table_job`` set aside under ``out``."""
    return _stored_lines(spark, out, "quarantined").select("file_name", "line_no", "value")


# Schema of the table movie_lines_to_table_job writes, status last.
_STORED_LINES = (
    "file_name string, line_no bigint, "
    + ", ".join(f"{name} {kind}" for name, kind in L.MOVIE_FIELDS)
    + ", value string, status string"
)


def _stored_lines(spark: SparkSession, out: str, status: str) -> DataFrame:
    # Reading with the known schema works even when one outcome has no rows
    # (and so no folder); the status filter prunes to one folder.
    return spark.read.schema(_STORED_LINES).parquet(out).filter(F.col("status") == status)
