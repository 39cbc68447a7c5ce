"""Strict number parsing for line-oriented number files.

Each parser returns a typed value or null; null means the line is invalid.
A bare cast would trim padding and accept spellings such as ``inf``, so every
cast is guarded by a pattern of the accepted grammar first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.functions.text import first_token

# Optional sign then ASCII digits only, anchored at both ends.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Floating-point literals accepted by the JDK's double parser: decimal with
# optional point, exponent and d/D/f/F suffix; hexadecimal with a binary
# exponent; or exactly NaN / Infinity, each with an optional sign.
DOUBLE_PATTERN = (
    r"\A[+-]?("
    r"NaN|Infinity"
    r"|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
    r")\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _guarded_integer(text: Column, sql_type: str) -> Column:
    # try_cast is null on overflow, which makes out-of-range values invalid.
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def parse_long(line) -> Column:
    """First token as a signed 64-bit integer, else null."""
    return _guarded_integer(first_token(line), "bigint")


def parse_int(line) -> Column:
    """First token as a signed 32-bit integer, else null."""
    return _guarded_integer(first_token(line), "int")


def parse_int_whole(line) -> Column:
    """The whole line (no padding, no second token) as a 32-bit integer, else null."""
    return _guarded_integer(_col(line), "int")


def parse_double(line) -> Column:
    """First token as a double (NaN and infinities allowed), else null."""
    token = first_token(line)
    return F.when(token.rlike(DOUBLE_PATTERN), token.try_cast("double"))


def long_literal_ok(line) -> Column:
    return F.coalesce(parse_long(line).isNotNull(), F.lit(False))


def double_literal_ok(line) -> Column:
    return F.coalesce(parse_double(line).isNotNull(), F.lit(False))
