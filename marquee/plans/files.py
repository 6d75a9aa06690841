"""Movie jobs that start from files on storage rather than stored tables.

* Headerless CSV files read positionally as text (``_c0`` .. ``_c27``).
* CSV files with a header, read with names from the header and types
  inferred from the text.
* Plain text files of CSV lines with header lines, read one row per line.

Each reads the files with Spark's own readers and hands the DataFrame to
the same job that runs on the stored tables, so the answers agree.  Large
files are split between tasks.  Where quoted values hold line breaks, pass
``multi_line=True``: each file is then read by one task.  Further options
go to the CSV reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import catalog
from marquee.plans import lines as text_jobs
from marquee.plans import movies as table_jobs
from marquee.plans.layout import MOVIE_FIELDS, TEXT_COLUMNS
from marquee.session import new_work_folder
from marquee.sources.csv import csv_header_scan, csv_positional_scan
from marquee.sources.tables import write_table
from marquee.sources.text import text_line_scan


def movies_from_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """A movie table from CSV files with a header: names from the header, types
    inferred from the text of all files, then brought to the layout's types -
    numbers widened or read leniently, the text fields kept as text whatever
    they look like."""
    return table_jobs.conform_types(csv_header_scan(spark, path, text_columns=TEXT_COLUMNS, **options))


def faces_by_color_from_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Faces per color from headerless CSV files read positionally as text."""
    return table_jobs.faces_by_color(csv_positional_scan(spark, path, columns=len(MOVIE_FIELDS), **options))


def rating_by_language_from_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Mean rating per language from CSV files with a header."""
    return table_jobs.rating_by_language(movies_from_csv(spark, path, **options))


def top_directors_from_csv(spark: SparkSession, path: str, k: int = table_jobs.TOP, **options) -> DataFrame:
    """The ``k`` best directors from CSV files with a header."""
    return table_jobs.top_directors(movies_from_csv(spark, path, **options), k)


def top_directors_from_text_files(spark: SparkSession, path: str, k: int = table_jobs.TOP) -> DataFrame:
    """The ``k`` best directors from plain text files of CSV lines with headers."""
    return text_jobs.top_directors_text(text_line_scan(spark, path), k=k)


def faces_by_color_from_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Faces per color from plain text files of CSV lines without headers."""
    return text_jobs.faces_by_color_text(text_line_scan(spark, path))


def rating_by_language_from_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Mean rating per language from plain text files of CSV lines with headers."""
    return text_jobs.rating_by_language_text(text_line_scan(spark, path))


def catalog_report_from_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """All three answers from one delivery of CSV files with a header.  The files are
    parsed once into a stored table, which the three questions read."""
    return catalog.catalog_report(write_table(movies_from_csv(spark, path, **options), new_work_folder(spark, "delivery")))
