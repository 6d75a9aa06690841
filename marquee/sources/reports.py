"""Printed result lines and the text-folder sink.

The movie jobs print each result row as one line of text in one of a few
fixed layouts.  ``report_lines`` builds those lines as a column, so they are
made in parallel; ``write_text_report`` stores them as a folder of text
files, the form in which a person or another program picks them up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import java_number_text

# Printed layouts of a (key, value) result row.
KEY_VALUE = "key_value"  # Key is: <k> value is: <v>
TUPLE = "tuple"  # (<k>,<v>)
ROW = "row"  # [<k>,<v>]
LEADERBOARD = "leaderboard"  # DIRECTOR NAME: <k>, TOTAL SCORE: <v>


def report_line(layout: str, key: Column, value_text: Column, null_key: str = "null") -> Column:
    """One printed line for a key and its already formatted value text.

    A NULL key prints as ``null_key``.  Use ``java_number_text`` or
    ``plain_decimal_text`` to format numbers.
    """
    k = F.coalesce(key.cast("string"), F.lit(null_key))
    if layout == KEY_VALUE:
        return F.concat(F.lit("Key is: "), k, F.lit(" value is: "), value_text)
    if layout == TUPLE:
        return F.concat(F.lit("("), k, F.lit(","), value_text, F.lit(")"))
    if layout == ROW:
        return F.concat(F.lit("["), k, F.lit(","), value_text, F.lit("]"))
    if layout == LEADERBOARD:
        return F.concat(F.lit("DIRECTOR NAME: "), k, F.lit(", TOTAL SCORE: "), value_text)
    raise ValueError(f"unknown report layout: {layout}")


def report_lines(
    df: DataFrame,
    layout: str,
    key: str,
    value: str,
    keep: Sequence[str] = (),
    line_col: str = "line",
    null_key: str = "null",
) -> DataFrame:
    """Render every row of ``df`` as a printed line (column ``line``).

    Numbers print as a JVM prints them (``6.5``, ``1.0E7``, ``17``) and NULL
    values as ``null``.
    """
    line = report_line(layout, F.col(key), java_number_text(F.col(value)), null_key)
    return df.select(*keep, line.alias(line_col))


def write_text_report(
    df: DataFrame, path: str, line_col: str = "line", order: Sequence[Column] | None = None, mode: str = "errorifexists"
) -> None:
    """Write the ``line`` column as a folder of text files, one line per row.

    Without ``order`` every task writes its own part file (rows unordered).
    With ``order`` (for short reports such as a top ten) the lines are
    written in that order into a single file.
    """
    out = df
    if order is not None:
        out = out.orderBy(*order).coalesce(1)
    out.select(line_col).write.mode(mode).option("lineSep", "\n").text(path)
