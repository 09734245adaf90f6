"""Column expressions shared by the operators. All are built-in Spark
functions composed in Python, so they stay inside whole-stage codegen."""

from tidewater.functions.changes import is_upsert, is_valid_change, op_priority
from tidewater.functions.dates import sale_day
from tidewater.functions.parse import parse_decimal_text, parse_int_text, whole_match

__all__ = [
    "is_upsert",
    "is_valid_change",
    "op_priority",
    "parse_decimal_text",
    "parse_int_text",
    "sale_day",
    "whole_match",
]
