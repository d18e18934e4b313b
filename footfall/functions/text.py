"""Formatting of ids and numbers for text reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_replace,
    replace,
    transform,
    when,
)

_ESCAPES = (("\\", "\\\\"), ("'", "\\'"), ("\n", "\\n"), ("\r", "\\r"))


def quoted(text: Column) -> Column:
    """Wrap `text` in single quotes, escaped so that it stays on one line and can be parsed back."""
    for character, escaped in _ESCAPES:
        text = replace(text, lit(character), lit(escaped))
    return concat(lit("'"), text, lit("'"))


def format_quoted_list(values: Column) -> Column:
    """Format an array of strings as `'a', 'b'`."""
    return array_join(transform(values, quoted), ", ")


def format_quoted_tuple(values: Column) -> Column:
    """Format an array of strings as `('a', 'b')`."""
    return concat(lit("("), format_quoted_list(values), lit(")"))


def format_plain_decimal(number: Column) -> Column:
    """Format a double without scientific notation: `12000000.0` instead of Spark's `1.2E7`."""
    default_text = number.cast("string")
    padded = default_text.try_cast("decimal(38, 18)").cast("string")
    trimmed = regexp_replace(padded, r"(\.\d+?)0*$", "$1")
    return coalesce(when(default_text.contains("E"), trimmed), default_text)
