"""Column expressions shared by every job: tokenizing, number parsing and
file-name rules. All are built from Spark's own expressions so they stay
inside whole-stage code generation."""

from tally.functions.names import is_visible, strip_one_slash
from tally.functions.numbers import (
    double_literal_ok,
    long_literal_ok,
    parse_double,
    parse_int,
    parse_int_whole,
    parse_long,
)
from tally.functions.text import (
    TOKEN_PATTERN,
    char_length,
    first_token,
    has_token,
    token_count,
    tokens,
)

__all__ = [
    "TOKEN_PATTERN", "tokens", "first_token", "has_token", "token_count",
    "char_length", "parse_long", "parse_int", "parse_int_whole",
    "parse_double", "long_literal_ok", "double_literal_ok", "is_visible",
    "strip_one_slash",
]
