"""Tokenizing rules.

A token is a maximal run of characters other than the five separators of the
classic whitespace tokenizer: space, tab, line feed, carriage return and form
feed. Everything else, vertical tab and no-break space included, belongs to a
token; case, punctuation and Unicode form are kept as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separators are space, \t, \n, \r and \f (Java regex syntax).
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(line) -> Column:
    """Array of the tokens of ``line`` in order; empty for blank lines, null for null."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)


def first_token(line) -> Column:
    """The first token of ``line``, or null when the line is null or blank."""
    return F.regexp_substr(_col(line), F.lit(TOKEN_PATTERN))


def has_token(line) -> Column:
    """True when the line holds at least one token (false for null)."""
    return F.coalesce(_col(line).rlike(TOKEN_PATTERN), F.lit(False))


def token_count(line) -> Column:
    """Number of tokens of the line; 0 for null and blank lines."""
    return F.coalesce(F.size(tokens(line)), F.lit(0)).cast("long")


def char_length(line) -> Column:
    """Length in Unicode code points (null stays null)."""
    return F.length(_col(line))
