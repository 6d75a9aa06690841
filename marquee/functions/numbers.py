"""Reading numbers out of text columns.

Three policies are offered, because movie data arrives in three shapes:

* ``whole_number`` / ``decimal_number``: lenient.  Text that is a number,
  possibly padded with white space, becomes that number; anything else
  becomes NULL.  Used for positional text records and typed re-reads.
* ``parse_or_zero``: strict with a default.  Blank text is 0, a number is
  itself, and any other text stops the job with an error naming the text.
  Used by the raw-line jobs, which must not silently drop bad input.
* ``exact_integer`` / ``exact_decimal``: no padding allowed; used to check
  and type raw CSV fields.

Everything is built from Spark's own expressions (``rlike``,
``regexp_extract``, ``try_cast``, ``raise_error``), so it stays inside
whole-stage code generation and behaves the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z, since $ also matches before a final line break.
# White space allowed around a number (Java's \s: space, \t, \n, \x0B, \f, \r).
_PAD = r"\s*"

# An optional sign followed by decimal digits.
WHOLE_PATTERN = r"[+-]?[0-9]+"
# A decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
# A decimal number that may carry an exponent (what the raw-line jobs accept).
FLOAT_PATTERN = DECIMAL_PATTERN + r"(?:[eE][+-]?[0-9]+)?"
# Raw CSV fields: integers are an optional minus and digits, nothing else.
EXACT_INTEGER_PATTERN = r"-?[0-9]+"
EXACT_DECIMAL_PATTERN = r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"

BLANK_PATTERN = r"^\s*\z"

# Every character from U+0000 to U+0020: the set stripped from keys and
# from around numbers in raw fields.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def whole_number(c: Column | str) -> Column:
    """Padded whole number to bigint; anything else (or overflow) is NULL."""
    digits = F.regexp_extract(_col(c), rf"^{_PAD}({WHOLE_PATTERN}){_PAD}\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def decimal_number(c: Column | str) -> Column:
    """Padded plain decimal number to double; anything else is NULL."""
    text = F.regexp_extract(_col(c), rf"^{_PAD}({DECIMAL_PATTERN}){_PAD}\z", 1)
    return F.when(text != "", text.try_cast("double"))


def exact_integer(c: Column | str) -> Column:
    """Unpadded optional-minus integer to bigint; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(rf"^{EXACT_INTEGER_PATTERN}\z"), c.try_cast("bigint"))


def exact_decimal(c: Column | str) -> Column:
    """Unpadded decimal number to double; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(rf"^{EXACT_DECIMAL_PATTERN}\z"), c.try_cast("double"))


def cast_numeric(c: Column | str, kind: str = "bigint", strict: bool = False) -> Column:
    """Text to a number with no default.

    Lenient (the default) gives NULL for text that is not a number of the
    requested kind, like SQL's ``try_cast`` on padded text.  ``strict=True``
    stops the job on such text instead; NULL stays NULL.
    """
    c = _col(c)
    value = whole_number(c) if kind in ("bigint", "long", "int") else decimal_number(c)
    if not strict:
        return value
    return F.when(c.isNull(), F.lit(None).cast(value_type(kind))).when(
        value.isNotNull(), value
    ).otherwise(F.raise_error(F.concat(F.lit(f"not a {kind} number: "), c)))


def value_type(kind: str) -> str:
    return "bigint" if kind in ("bigint", "long", "int") else "double"


def parse_or_zero(c: Column | str, kind: str = "bigint") -> Column:
    """Text to a number where blank text counts as 0 and bad text fails.

    ``kind="bigint"`` accepts an optional sign and digits with no padding;
    ``kind="double"`` accepts a decimal number with an optional exponent,
    padded or not.  NULL, empty and white-space-only text give 0.  Any other
    text raises an error that names it, so malformed input cannot slip
    through as zero.
    """
    c = _col(c)
    if value_type(kind) == "bigint":
        ok = c.rlike(rf"^{WHOLE_PATTERN}\z")
        value = c.try_cast("bigint")
        zero = F.lit(0).cast("bigint")
    else:
        trimmed = F.btrim(c, F.lit(CONTROL_AND_SPACE))
        ok = trimmed.rlike(rf"^{FLOAT_PATTERN}\z")
        value = trimmed.try_cast("double")
        zero = F.lit(0.0)
    bad = F.raise_error(F.concat(F.lit(f"not a {kind} number: "), c))
    return (
        F.when(is_blank(c), zero)
        .when(ok & value.isNotNull(), value)
        .otherwise(bad)
    )

