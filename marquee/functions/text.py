"""Text helpers: key trimming, CSV field unquoting and printed number forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marquee.functions.numbers import CONTROL_AND_SPACE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_key(c: Column | str) -> Column:
    """Strip every character from U+0000 to U+0020 from both ends.

    Tabs, line breaks and other control characters go as well as spaces;
    inner white space, case and other Unicode (such as U+00A0) stay.
    NULL stays NULL.
    """
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def unquote_field(c: Column | str) -> Column:
    """Remove CSV quoting from one raw field.

    A field wrapped in double quotes loses them and each doubled quote
    inside becomes one.  Any other field is returned as it is.
    """
    c = _col(c)
    inner = F.substring(c, F.lit(2), F.length(c) - 2)
    return F.when(
        (F.length(c) >= 2) & c.startswith('"') & c.endswith('"'),
        F.replace(inner, F.lit('""'), F.lit('"')),
    ).otherwise(c)


def java_number_text(c: Column | str) -> Column:
    """A number as Java prints it (``6.5``, ``10.0``, ``1.0E7``); NULL as ``null``.

    Spark's cast of a double to string follows the same rules, so the
    printed report lines look exactly like the values a JVM program prints.
    """
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def plain_decimal_text(c: Column | str, places: int = 2) -> Column:
    """A number already rounded to ``places`` decimals, in plain notation.

    Shortest form with at least one digit after the point and no exponent at
    any size: 305.56, 64.4, 10.0, -12.5.  NULL is written as ``null``.
    """
    c = _col(c)
    fixed = F.format_string(f"%.{places}f", c.cast("double"))
    # Drop trailing zeros of the fraction but keep one digit after the point.
    plain = F.regexp_replace(fixed, r"(\.[0-9]*?[0-9])0+$", "$1")
    return F.when(c.isNull(), F.lit("null")).otherwise(plain)
