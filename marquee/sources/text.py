"""Raw text lines: reading them, removing header lines, splitting into fields
and writing them back out as plain text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def text_line_scan(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per line of the text files under ``path``, column ``value``.

    Lines may end in ``\\n``, ``\\r\\n`` or ``\\r``.  With ``line_sep`` they end
    there only, so a stray carriage return stays part of its line.
    """
    reader = spark.read
    return (reader.option("lineSep", line_sep) if line_sep else reader).text(path)


def without_return(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Drop the carriage return that lines of files with ``\\r\\n`` ends keep
    when they are split at ``\\n``."""
    return lines.withColumn(value_col, F.regexp_replace(value_col, r"\r\z", ""))


def read_line_files(spark: SparkSession, path: str, file_col: str = "file_name", line_sep: str = "\n") -> DataFrame:
    """Read line files written by ``write_line_files``: one row per line,
    with the source file's name (``file_col``) kept as text and the line
    as ``value``."""
    schema = f"value string, `{file_col}` string"
    return spark.read.schema(schema).option("lineSep", line_sep).text(path).select(file_col, "value")


def drop_header_lines(lines: DataFrame, header: str | None = None, value_col: str = "value") -> DataFrame:
    """Drop every line whose text equals ``header``, wherever it occurs.

    Files that were concatenated keep their header lines in the middle; all
    of them go.  Pass the header when it is known (the movie jobs do), so no
    action runs on the driver.  Without it, the first line of ``lines`` is
    fetched (one row) and taken as the header; that is only meaningful when
    the input has a defined first line, such as one file read in order.
    """
    if header is None:
        first = lines.select(value_col).first()
        if first is None:
            return lines
        header = first[0]
    return lines.filter(F.col(value_col) != F.lit(header))


# Characters that mark separating commas inside ``split_line``; the first one
# a line does not contain is used.
_MARKS = ("\u0000", "\u001e", "\u001f")


def _quote_segments(c: Column) -> Column:
    """The line's segments between double quotes, last first, each with a flag
    saying whether its commas separate fields.

    Taken from the end, segment ``r`` has ``r`` quotes after it, so its commas
    separate fields exactly when ``r`` is even.  The flag depends only on the
    element's own position, so each segment is looked at once.
    """
    reversed_segments = F.reverse(F.split(c, '"', -1))
    return F.transform(reversed_segments, lambda seg, r: F.struct(seg.alias("text"), (r % 2 == 0).alias("sep")))


def _split_with_mark(c: Column, mark: str) -> Column:
    # Replace the separating commas by ``mark``, put the line back together
    # and cut it at the marks.
    marked = F.transform(
        _quote_segments(c),
        lambda s: F.when(s["sep"], F.replace(s["text"], F.lit(","), F.lit(mark))).otherwise(s["text"]),
    )
    return F.split(F.array_join(F.reverse(marked), '"'), mark, -1)


def _split_by_walking(c: Column) -> Column:
    # For a line holding every mark: walk the segments in order, extending the
    # current field or starting new ones at separating commas.
    def add(acc: Column, s: Column) -> Column:
        text = F.concat(F.when(acc["started"], F.lit('"')).otherwise(F.lit("")), s["text"])
        pieces = F.when(s["sep"], F.split(text, ",", -1)).otherwise(F.array(text))
        fields = acc["fields"]
        done = F.slice(fields, 1, F.size(fields) - 1)
        current = F.concat(F.element_at(fields, -1), F.get(pieces, 0))
        new = F.slice(pieces, 2, F.size(pieces) - 1)
        return F.struct(F.concat(done, F.array(current), new).alias("fields"), F.lit(True).alias("started"))

    start = F.struct(F.array(F.lit("")).alias("fields"), F.lit(False).alias("started"))
    return F.aggregate(F.reverse(_quote_segments(c)), start, add, lambda acc: acc["fields"])


def split_line(c: Column | str) -> Column:
    """The fields of one CSV line: the pieces between commas outside quotes.

    Each piece is kept verbatim (quotes, doubled quotes and spaces stay),
    empty pieces are kept including trailing ones, and an empty line gives
    one empty field.  A comma separates fields when an even number of double
    quotes follows it up to the end of the line.

    A line without quotes is split at every comma.  Otherwise the line is cut
    at its quotes into segments; a segment's commas separate fields when an
    even number of quotes follows the segment.  Those commas are replaced by
    a character the line does not contain, and the line is split there.
    Everything is Spark's own string and array functions, in time linear in
    the line length.
    """
    c = F.col(c) if isinstance(c, str) else c
    quoted = _split_by_walking(c)
    for mark in reversed(_MARKS):
        quoted = F.when(~c.contains(mark), _split_with_mark(c, mark)).otherwise(quoted)
    return F.when(~c.contains('"'), F.split(c, ",", -1)).otherwise(quoted)


def split_fields(
    lines: DataFrame, value_col: str = "value", fields_col: str = "fields", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Turn a table of lines into ``keep`` columns plus ``fields`` (array<string>).

    The split runs once per line inside a one-row generator.  Filters that
    read the fields then stay above it and reuse the split, instead of being
    pushed below and splitting the line again for every field they test.
    """
    row = F.struct(*[F.col(k) for k in keep], split_line(value_col).alias(fields_col))
    return lines.select(F.inline(F.array(row)))


def write_line_files(
    lines: DataFrame,
    path: str,
    file_col: str = "file_name",
    order_col: str = "line_no",
    value_col: str = "value",
    mode: str = "errorifexists",
    line_sep: str = "\n",
) -> None:
    """Write each source file's lines as plain text, in line order.

    Lines are written byte for byte (empty lines kept, nothing quoted), each
    followed by ``line_sep``, under ``<path>/<file_col>=<name>/``.  Each task gets a range of
    files and line numbers, so a large source file is spread over several
    tasks, and its part files read in order of their names give its lines in
    order.
    """
    (
        lines.repartitionByRange(file_col, order_col)
        .sortWithinPartitions(file_col, order_col)
        .select(file_col, value_col)
        .write.mode(mode)
        .option("lineSep", line_sep)
        .partitionBy(file_col)
        .text(path)
    )
