"""Strict text-to-number parsing that yields null instead of failing.

Spark's casts accept forms a change feed must reject (a `d` suffix on
doubles, for example) and their leniency depends on ANSI mode, so each
parse first checks the text's shape with a whole-value pattern."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-value patterns: \A and \z anchor the full text, so a trailing newline
# never matches, and [0-9] accepts ASCII digits only.
INT_TEXT = r"\A\s*[+-]?[0-9]+\s*\z"
DECIMAL_TEXT = (
    r"\A\s*(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|NaN|[+-]?Infinity)\s*\z"
)


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"\A\s+|\s+\z", "")


def whole_match(c, pattern: str) -> Column:
    """True when the entire value matches ``pattern`` (a regex without
    anchors); null stays null."""
    return _col(c).rlike(r"\A(?:" + pattern + r")\z")


def parse_int_text(c) -> Column:
    """A whole number in INT range with optional sign and surrounding white
    space; anything else, including '2.5', '2.0' and '1e1', gives null."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), _strip(c).try_cast("int"))


def parse_decimal_text(c) -> Column:
    """A decimal number with optional sign, fraction and exponent, or NaN or
    Infinity, as DOUBLE; currency signs, thousands separators and units give
    null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), _strip(c).try_cast("double"))
