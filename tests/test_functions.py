"""Tokenizing and number parsing rules, checked one line at a time."""

import math

import pytest
from pyspark.sql import functions as F

from tally.functions.numbers import parse_double, parse_int, parse_int_whole, parse_long
from tally.functions.text import first_token, token_count, tokens


def one(spark, expr, line):
    df = spark.createDataFrame([(line,)], "line string")
    return df.select(expr("line").alias("x")).first()["x"]


@pytest.mark.parametrize("line, want", [
    ("  a  b ", ["a", "b"]),
    ("a\fb\tc", ["a", "b", "c"]),
    ("A a a,", ["A", "a", "a,"]),
    ("a\u000bb", ["a\u000bb"]),
    ("a\u00a0b", ["a\u00a0b"]),
    ("a\r\nb", ["a", "b"]),
    ("", []),
    (" \t", []),
    ("cafe\u0301 caf\u00e9", ["cafe\u0301", "caf\u00e9"]),
])
def test_tokens(spark, line, want):
    assert one(spark, tokens, line) == want
    assert one(spark, token_count, line) == len(want)


def test_null_line_has_no_tokens(spark):
    assert one(spark, token_count, None) == 0
    assert one(spark, first_token, None) is None


@pytest.mark.parametrize("line, want", [("x y", "x"), ("  7 kg", "7"), ("", None), (" \t ", None)])
def test_first_token(spark, line, want):
    assert one(spark, first_token, line) == want


@pytest.mark.parametrize("line, want", [
    ("02", 2), ("+5", 5), ("-0", 0), ("12 kg", 12), ("5\t9", 5), (" 7 ", 7),
    ("9223372036854775807", 9223372036854775807),
    ("-9223372036854775808", -9223372036854775808),
    ("1.5", None), ("1e3", None), ("9223372036854775808", None), ("\u0663", None),
    ("\uff11", None), ("0x1F", None), ("1,5", None), ("abc", None), ("", None), ("+", None),
])
def test_parse_long(spark, line, want):
    assert one(spark, parse_long, line) == want


@pytest.mark.parametrize("line, want", [
    ("2147483647", 2147483647), ("-2147483648", -2147483648), ("2147483648", None),
    ("007", 7), ("3\tx", 3),
])
def test_parse_int(spark, line, want):
    assert one(spark, parse_int, line) == want


@pytest.mark.parametrize("line, want", [
    ("42", 42), ("+42", 42), (" 42", None), ("42 ", None), ("4 2", None), ("42\r", None),
    ("2147483648", None),
])
def test_parse_int_whole_line(spark, line, want):
    assert one(spark, parse_int_whole, line) == want


@pytest.mark.parametrize("line, want", [
    ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("1d", 1.0), ("2.5F", 2.5), ("0x1p3", 8.0),
    ("-Infinity", -math.inf), ("+Infinity", math.inf), ("12.50 kg", 12.5), ("1.8e+01", 18.0),
    ("nan", None), ("inf", None), ("infinity", None), ("1,5", None), ("INFINITY", None),
    ("0x1F", None), ("", None), ("e5", None), (".", None),
])
def test_parse_double(spark, line, want):
    assert one(spark, parse_double, line) == want


def test_parse_double_nan(spark):
    assert math.isnan(one(spark, parse_double, "NaN"))
    assert math.isnan(one(spark, parse_double, "-NaN"))


def test_text_order_is_utf8_byte_order(spark):
    df = spark.createDataFrame([(w,) for w in ["2", "10", "02", "a", "B", "é", "z"]], "w string")
    assert [r["w"] for r in df.orderBy("w").collect()] == ["02", "10", "2", "B", "a", "z", "é"]


def test_parsers_stay_inside_the_jvm(spark):
    df = spark.createDataFrame([("1",)], "line string").select(
        parse_long("line"), parse_double("line"), F.size(tokens("line")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
