"""Column helpers: number reading, key trimming, CSV splitting and printing."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions import (
    cast_numeric,
    decimal_number,
    exact_decimal,
    exact_integer,
    parse_or_zero,
    plain_decimal_text,
    profit_ratio,
    round_score,
    scale_to_max,
    trim_key,
    unquote_field,
    whole_number,
)
from marquee.functions.text import java_number_text
from marquee.sources.text import split_line
from tests.movie_rows import plain_split


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def values_of(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_whole_number(spark):
    df = one_column(spark, ["12", " 7 ", "\t-3\n", "+4", "1.5", "n/a", "-", "", "   ", None, "99999999999999999999"])
    assert values_of(df, whole_number("v")) == [12, 7, -3, 4, None, None, None, None, None, None, None]


def test_decimal_number(spark):
    df = one_column(spark, ["7.5", " 8 ", ".5", "5.", "1e3", "x", None])
    assert values_of(df, decimal_number("v")) == [7.5, 8.0, 0.5, 5.0, None, None, None]


def test_exact_numbers_reject_padding(spark):
    df = one_column(spark, ["12", " 12", "-4", "+4", "1.5", ""])
    assert values_of(df, exact_integer("v")) == [12, None, -4, None, None, None]
    assert values_of(df, exact_decimal("v")) == [12.0, None, -4.0, None, 1.5, None]


def test_parse_or_zero_blank_is_zero(spark):
    df = one_column(spark, ["", "   ", None, "15", "-2", "+3"])
    assert values_of(df, parse_or_zero("v", "bigint")) == [0, 0, 0, 15, -2, 3]
    df = one_column(spark, ["", " 6.5 ", "1e2", None])
    assert values_of(df, parse_or_zero("v", "double")) == [0.0, 6.5, 100.0, 0.0]


@pytest.mark.parametrize("bad", ["n/a", " 5", "1.5", "5x"])
def test_parse_or_zero_fails_on_bad_integer(spark, bad):
    with pytest.raises(Exception, match="not a bigint number"):
        one_column(spark, ["1", bad]).select(parse_or_zero("v", "bigint")).collect()


def test_cast_numeric_lenient_and_strict(spark):
    df = one_column(spark, ["3", "x", None])
    assert values_of(df, cast_numeric("v")) == [3, None, None]
    with pytest.raises(Exception, match="not a bigint number"):
        df.select(cast_numeric("v", strict=True)).collect()
    assert values_of(one_column(spark, ["3", None]), cast_numeric("v", strict=True)) == [3, None]


def test_trim_key_strips_control_characters_only(spark):
    df = one_column(spark, [" Ann ", "\tAnn\n", "\x00Ann\x1f", "Ann ", "A n", None, "   "])
    assert values_of(df, trim_key("v")) == ["Ann", "Ann", "Ann", "Ann ", "A n", None, ""]


def test_unquote_field(spark):
    df = one_column(spark, ['"Cy, Jr."', '"say ""hi"""', '""', '"', 'plain', ' "x" '])
    assert values_of(df, unquote_field("v")) == ["Cy, Jr.", 'say "hi"', "", '"', "plain", ' "x" ']


def test_profit_ratio_and_scaling(spark):
    df = spark.createDataFrame([(300, 100), (50, 0), (0, 200)], "g long, b long")
    assert values_of(df, profit_ratio("g", "b")) == [2.0, 0.0, -1.0]
    df = spark.createDataFrame([(5.0, 10.0), (5.0, 0.0), (-3.0, -6.0)], "v double, m double")
    assert values_of(df, scale_to_max("v", "m")) == [50.0, 0.0, 50.0]
    assert values_of(df, scale_to_max("v", "m", zero_max_is_null=True)) == [50.0, None, 50.0]


def test_round_score_halves_up(spark):
    df = one_column(spark, [-0.125, 2.675, 305.5556, 64.4444, 0.5], "double")
    assert values_of(df, round_score("v")) == [-0.12, 2.68, 305.56, 64.44, 0.5]


def test_printed_numbers(spark):
    df = one_column(spark, [305.56, 64.4, 10.0, -12.5, 0.05, None], "double")
    assert values_of(df, plain_decimal_text("v")) == ["305.56", "64.4", "10.0", "-12.5", "0.05", "null"]
    assert values_of(one_column(spark, [1e30, 1e18, 0.0], "double"), plain_decimal_text("v")) == ["1" + "0" * 30 + ".0", "1" + "0" * 18 + ".0", "0.0"]
    df = one_column(spark, [6.5, 1e7, 0.0005, None], "double")
    assert values_of(df, java_number_text("v")) == ["6.5", "1.0E7", "5.0E-4", "null"]


# ---------------------------------------------------------------- splitting




CASES = [
    "",
    'x\x00,"y,z"',
    '\x00\x1e\x1f,"a,b",c',
    "a",
    "a,b,,",
    'x,"y, z",""q""',
    '"',
    '""',
    'a,"b,c',
    '"a,b",c',
    'a,b"',
    ",,",
    '"x ""y"", z",q',
    'a"b"c,d',
    '"",""',
    '"a,"b,"c',
    ',"',
    '",',
]


def test_split_line_cases(spark):
    df = one_column(spark, CASES)
    got = values_of(df, split_line("v"))
    assert got == [plain_split(c) for c in CASES]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet='ab ,"', max_size=24), min_size=1, max_size=25))
def test_split_line_matches_counting_quotes(spark, lines):
    df = one_column(spark, lines)
    fast = values_of(df, split_line("v"))
    assert fast == [plain_split(line) for line in lines]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet='a ,"\x00\x1e\x1f', max_size=20), min_size=1, max_size=25))
def test_split_line_with_marker_characters(spark, lines):
    df = one_column(spark, lines)
    fast = values_of(df, split_line("v"))
    assert fast == [plain_split(line) for line in lines]


# ---------------------------------------------------------------- brute force


def python_whole(text):
    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*", text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else None


def python_exact_integer(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" +-0123456789a.\t", max_size=12)), min_size=1, max_size=30))
def test_number_reading_matches_its_definition(spark, texts):
    df = one_column(spark, texts)
    assert values_of(df, whole_number("v")) == [python_whole(t) for t in texts]
    assert values_of(df, exact_integer("v")) == [python_exact_integer(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=-10**8, max_value=10**8), min_size=1, max_size=30))
def test_cents_print_in_shortest_form(spark, cents):
    values = [c / 100 for c in cents]
    df = one_column(spark, values, "double")
    assert values_of(df, plain_decimal_text("v")) == [repr(v) for v in values]


def test_line_breaks_are_not_part_of_exact_numbers(spark):
    texts = ["5\r", "5\n", "5\r\n", "5"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert values_of(df, exact_integer("v")) == [None, None, None, 5]
    assert values_of(df, exact_decimal("v")) == [None, None, None, 5.0]
    for text in texts[:3]:
        with pytest.raises(Exception, match="not a bigint number"):
            df.where(F.col("v") == text).select(parse_or_zero("v")).collect()
