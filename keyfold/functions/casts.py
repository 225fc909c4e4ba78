"""Safe casts from strings. Each returns null for invalid input instead of failing the job.

Spark's built-in casts are too permissive (`1.5f`, `NaN`, a bare year, a time of day) and slow on
invalid input, so each is guarded by a format check. None of them depends on the session's
time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_parse_json, try_variant_get, when

from keyfold.functions.dates import (
    parse_formatted_timestamp,
    freeform_timestamp,
    iso_timestamp,
)
from keyfold.functions.payloads import compact_json
from keyfold.functions.text import regexp_extract_or_null
from keyfold.spec import CastRules

# Accepted boolean strings, matched case-insensitively (ASCII only).
TRUE_STRINGS = ("true", "t", "yes", "y", "on", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")

INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
FRACTION_PATTERN = r"\A\s*([+-]?\d+)(?:\.\d*)?\s*\z"
NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def to_integer(text: Column, fractions: str = "error") -> Column:
    """Cast optionally signed ASCII digits to a 64-bit integer. `truncate` rounds fractions toward zero."""
    if fractions == "truncate":
        return regexp_extract_or_null(text, FRACTION_PATTERN).try_cast("bigint")
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def to_number(text: Column) -> Column:
    """Cast decimal or scientific notation to the nearest double, or null if the result is not finite."""
    double_value = text.try_cast("double")
    return when(
        text.rlike(NUMBER_PATTERN) & (F.abs(double_value) < float("inf")), double_value
    )


def to_decimal(text: Column, precision: int = 38, scale: int = 9) -> Column:
    """Cast text directly to a decimal, rounding half away from zero, with no floating-point precision loss."""
    decimal_type = f"decimal({precision},{scale})"
    double_value = to_number(text)
    # Short-circuit zero: rescaling a decimal such as 1e-999999999 would take minutes.
    return when(double_value == 0, lit(0).cast(decimal_type)).when(
        double_value.isNotNull(), text.try_cast(decimal_type)
    )


def to_boolean(text: Column, mode: str = "strict") -> Column:
    """Cast text to a boolean. With `equals_true`, any text other than `true` (case-insensitive) is false."""
    if mode == "equals_true":
        return text.rlike(r"\A(?i)true\z")
    is_true, is_false = (
        text.rlike(rf"\A\s*(?i:{'|'.join(literals)})\s*\z")
        for literals in (TRUE_STRINGS, FALSE_STRINGS)
    )
    return when(is_true, True).when(is_false, False)


def to_timestamp(
    text: Column, formats: tuple[str, ...] = (), freeform: bool = False
) -> Column:
    """Parse a UTC timestamp, trying ISO 8601, then each of `formats`, then free-form parsing if enabled."""
    candidates = [
        iso_timestamp(text),
        *(parse_formatted_timestamp(text, pattern) for pattern in formats),
    ]
    if freeform:
        candidates.append(freeform_timestamp(text))
    return coalesce(*candidates)


def unwrap_json_string(json_str: Column) -> Column:
    """Decode double-encoded JSON, or return null if it is invalid. Non-string values pass through unchanged."""
    content = try_variant_get(try_parse_json(json_str), "$", "string")
    return when(json_str.startswith('"'), compact_json(content)).otherwise(json_str)


def to_declared_type(
    text: Column, field_type: str, rules: CastRules = CastRules()
) -> Column:
    """Cast a payload field's extracted text to its declared type."""
    match field_type:
        case "integer":
            return to_integer(text, rules.fractions)
        case "number":
            return to_number(text)
        case "boolean":
            return to_boolean(text, rules.booleans)
        case "timestamp":
            return to_timestamp(text, rules.timestamp_formats, rules.freeform_dates)
        case "json" if rules.objects == "reparse":
            return unwrap_json_string(text)
        case _:
            return text


def can_cast_fail(field_type: str, rules: CastRules = CastRules()) -> bool:
    """Return whether a cast to the declared type can fail."""
    return field_type not in ("string", "json") or (
        field_type == "json" and rules.objects == "reparse"
    )
