"""Parse dates and times as UTC `timestamp_ntz`, regardless of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    btrim,
    coalesce,
    concat,
    expr,
    length,
    lit,
    make_dt_interval,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rlike,
    split,
    substring,
    substring_index,
    timestamp_add,
    transform,
    try_to_timestamp,
    unix_micros,
    when,
)

from keyfold.functions.text import (
    ASCII_WHITESPACE,
    let,
    regexp_extract_or_null,
    strip_whitespace,
)

ISO_8601_PATTERN = r"\A\s*+(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\s*\z"

# English month and weekday names, full or abbreviated.
_MONTHS = (
    "jan(?:uary)?",
    "feb(?:ruary)?",
    "mar(?:ch)?",
    "apr(?:il)?",
    "may",
    "june?",
    "july?",
    "aug(?:ust)?",
    "sep(?:t(?:ember)?)?",
    "oct(?:ober)?",
    "nov(?:ember)?",
    "dec(?:ember)?",
)
_WEEKDAY = r"\b(?:mon|tues?|wed(?:nes)?|thu(?:rs?)?|fri|sat(?:ur)?|sun)(?:day)?\b"

# RFC 5322 time zone abbreviations and their UTC offsets in hours.
_TIMEZONE_OFFSET_HOURS = {
    "est": -5,
    "edt": -4,
    "cst": -6,
    "cdt": -5,
    "mst": -7,
    "mdt": -6,
    "pst": -8,
    "pdt": -7,
}

_MONTH = f"(?:{'|'.join(_MONTHS)})"
_AM_PM = r"\s*([ap])\.?m\b\.?"
_FILLER = rf"(?i){_WEEKDAY}|\b(?:the|of|at|on)\b|(?<=\d)(?:st|nd|rd|th)\b"
_BASIC_TIME = r"(?i)(?<=\b\d{8})[t ]?(\d\d)(\d\d)(\d\d)(?!\d)"
# Groups: hour, minute, second, fraction, a or p, zone name, offset sign, offset hours, offset minutes.
_TIME = (
    r"(?i)(?:(?<=\d)t|(?<![\d:.+-]))(\d\d?)(?=:\d|\s*[ap]\.?m\b)(?::(\d\d)(?::(\d\d)(?:[.,](\d{1,6})\d*)?)?)?(?!\d)"
    rf"(?:{_AM_PM})?(?:\s*(z|utc?|gmt|{'|'.join(_TIMEZONE_OFFSET_HOURS)})\b)?"
    r"(?:\s*([+-])(2[0-3]|[01]?\d):?([0-5]\d)?(?!\d))?(?:(?<=\d)\s*\([a-z ]+\)\s*\z)?"
)


def _null_if_year_out_of_range(timestamp: Column) -> Column:
    return let(timestamp, lambda value: when(F.year(value).between(1, 9999), value))


def iso_timestamp(text: Column) -> Column:
    """Parse `YYYY-MM-DD` with optional `HH:MM:SS`, fractional seconds and `Z` or `+HH:MM`.

    Fractional seconds are truncated to microseconds, and the time zone defaults to UTC. The date and
    time must be valid, with a year from 1 to 9999 both before and after conversion to UTC.
    """
    trimmed = btrim(text, lit(f"Z{ASCII_WHITESPACE}"))
    # The time contains two colons, so a third indicates a UTC offset.
    has_offset = substring_index(text, ":", 3) != text
    local_timestamp = F.left(trimmed, length(trimmed) - 6).try_cast("timestamp_ntz")
    utc_timestamp = local_timestamp - substring(trimmed, -6, 6).try_cast(
        "interval hour to minute"
    )
    timestamp = when(~has_offset, trimmed.try_cast("timestamp_ntz")).when(
        F.year(utc_timestamp).between(1, 9999), utc_timestamp
    )
    return when(text.rlike(ISO_8601_PATTERN), timestamp)


def _format_to_regex(pattern: str) -> str:
    """Build a regex enforcing a pattern's numeric field widths. Spark alone accepts 005 for d, or +02024."""

    def token_to_regex(token: re.Match) -> str:
        token_text, letter = token[0], token[1]
        if not letter:
            return {"[": "(?:", "]": ")?"}.get(token_text) or (
                ".*?" if token_text[0] == "'" else re.escape(token_text)
            )
        if letter in "dMLHhKkms" and len(token_text) <= 2:
            return rf"\d{{{len(token_text)},2}}"
        if letter == "y" and len(token_text) in (2, 4):
            return rf"\d{{{len(token_text)}}}"
        return r"\D+" if letter in "MLEa" else ".+?"

    tokens = re.finditer(r"'(?:[^']|'')*'|([A-Za-z])\1*|.", pattern, re.DOTALL)
    return rf"\A\s*+{''.join(map(token_to_regex, tokens))}\s*\z"


def parse_formatted_timestamp(text: Column, pattern: str) -> Column:
    """Parse text that fully matches a Spark datetime pattern. The time zone defaults to UTC."""
    text = when(text.rlike(_format_to_regex(pattern)), strip_whitespace(text))
    if not re.search("[VzOXxZ]", re.sub("'[^']*'", "", pattern)):
        text = concat(text, lit(" Z"))
        pattern = f"{pattern} X"
    micros = unix_micros(try_to_timestamp(text, lit(pattern)))
    return _null_if_year_out_of_range(
        timestamp_add("MICROSECOND", micros, expr("TIMESTAMP_NTZ '1970-01-01'"))
    )


def freeform_timestamp(text: Column) -> Column:
    """Parse a date in a common English or numeric format, with an optional time and time zone.

    Supports `Feb 12 2024 9pm`, `Monday, the 5th of January 2024`, `5-Jan-24`, `2024.01.05`,
    `20240105T101500Z` and `Fri, 05 Jan 2024 10:15:00 +0200`. Numeric dates are month-first unless
    the first number cannot be a month, and two-digit years map to 1969 through 2068.

    Missing parts are not inferred: returns null if the year, month or day is missing, or if unparsed
    text remains. This includes `yesterday`, a bare year or time, epoch numbers and negative years.
    """

    def parse_timestamp(normalized: Column) -> Column:
        date_text = array_join(split(normalized, _TIME, 2), " ")
        return _parse_date(date_text).cast("timestamp_ntz") + _parse_time_of_day(
            normalized
        )

    return _null_if_year_out_of_range(
        let(regexp_replace(text, _BASIC_TIME, " $1:$2:$3"), parse_timestamp)
    )


def _parse_date(text: Column) -> Column:
    """Parse a date consisting of a year, month and day in any common order."""
    normalized = regexp_replace(
        regexp_replace(text, _FILLER, " "), r"\b(\d{4})(\d\d)(\d\d)\b", "$1 $2 $3"
    )
    part_pattern = rf"(?:\d{{4}}(?!\d)|\d\d?(?!\d)|{_MONTH}(?![a-z]))"
    date_pattern = rf"(?i)\A[\s,.]*+({part_pattern}(?:(?:\s*+-\s++|[\s,./']++|-)?{part_pattern}){{2}})[\s,.]*+\z"
    return let(
        regexp_extract_all(
            regexp_extract_or_null(normalized, date_pattern), lit(r"\d+|[A-Za-z]+"), 0
        ),
        _date_from_parts,
    )


def _date_from_parts(parts: Column) -> Column:
    year_first = parts[0].rlike(r"\d{4}")
    year = when(year_first, parts[0]).otherwise(parts[2])
    left = when(year_first, parts[1]).otherwise(parts[0])
    right = when(year_first, parts[2]).otherwise(parts[1])
    day_first = right.rlike(r"\D") | (~year_first & left.rlike(r"1[3-9]|[23]\d"))
    month = when(day_first, right).otherwise(left)
    day = when(day_first, left).otherwise(right)

    month_patterns = array(*(lit(f"(?i){pattern}") for pattern in _MONTHS))
    month_from_name = array_position(
        transform(month_patterns, lambda pattern: rlike(month, pattern)), True
    )
    expanded_year = (
        1969 + (regexp_extract_or_null(year, r"\A(\d\d)\z").cast("int") + 31) % 100
    )
    date_text = concat(
        coalesce(
            regexp_extract_or_null(year, r"(?!0000)(\d{4})"),
            expanded_year.cast("string"),
        ),
        lit("-"),
        coalesce(
            regexp_extract_or_null(month, r"(\d+)"), month_from_name.cast("string")
        ),
        lit("-"),
        regexp_extract_or_null(day, r"(\d+)"),
    )
    return date_text.try_cast("date")


def _parse_time_of_day(text: Column) -> Column:
    """Parse the time in `text` as an interval from midnight UTC, or return null if it is invalid."""

    def extract_group(index: int) -> Column:
        return regexp_extract(text, _TIME, index)

    def extract_int(index: int) -> Column:
        return concat(lit("0"), extract_group(index)).cast("int")

    hour = extract_int(1)
    minute = extract_int(2)
    second = extract_int(3)
    am_pm = extract_group(5)
    hour_of_day = when(am_pm == "", when(hour < 24, hour)).when(
        hour.between(1, 12), hour % 12 + when(am_pm.isin("p", "P"), 12).otherwise(0)
    )
    zone_hours = coalesce(
        *(
            when(extract_group(6).rlike(f"(?i){name}"), hours)
            for name, hours in _TIMEZONE_OFFSET_HOURS.items()
        ),
        lit(0),
    )
    offset_minutes = when(extract_group(7) == "-", -1).otherwise(1) * (
        extract_int(8) * 60 + extract_int(9)
    )
    seconds = concat(second, lit("."), extract_group(4)).cast("decimal(8,6)")
    return when(
        (minute < 60) & (second < 60),
        make_dt_interval(
            lit(0), hour_of_day - zone_hours, minute - offset_minutes, seconds
        ),
    )
