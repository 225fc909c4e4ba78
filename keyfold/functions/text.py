"""Small expression helpers shared by the casts and readers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, btrim, get, lit, regexp_extract_all, transform

ASCII_WHITESPACE = " \t\n\r\x0b\x0c"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how many times `body` references it.

    Spark does not eliminate common subexpressions across the condition and branches of a `when`,
    so without this a payload would be parsed once per reference.
    """
    return get(transform(array(value), body), 0)


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match of `pattern`, or null (not an empty string) if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace from `text`."""
    return btrim(text, lit(ASCII_WHITESPACE))
