"""The record layout agrees with the stored tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.plans.layout import FIELD_COUNT, HEADER_LINE, MOVIE_COLUMNS, MOVIE_SCHEMA, field_index, positional_name
from marquee.sources.tables import read_table


def test_layout_shape():
    assert FIELD_COUNT == 28 == len(MOVIE_COLUMNS) == len(MOVIE_SCHEMA.fields)
    assert HEADER_LINE.split(",") == list(MOVIE_COLUMNS)
    assert field_index("num_faces") == 15 and positional_name("language") == "_c19"


def test_header_is_the_first_line_of_every_file(spark, small_dir):
    lines = read_table(spark, small_dir, "movie_lines")
    firsts = lines.filter(F.col("line_no") == 1).select("value").distinct().collect()
    assert [r.value for r in firsts] == [HEADER_LINE]


def test_typed_table_has_the_layout_schema(spark, small_dir):
    movies = read_table(spark, small_dir, "movie_metadata")
    assert [(f.name, f.dataType) for f in movies.schema.fields] == [(f.name, f.dataType) for f in MOVIE_SCHEMA.fields]
    records = read_table(spark, small_dir, "movie_fields")
    assert records.columns == [f"_c{i}" for i in range(FIELD_COUNT)]
