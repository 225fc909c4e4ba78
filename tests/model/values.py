"""Parse and cast individual payloads, values and dump lines."""

import json
import math
import re
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Context, Decimal

WHITESPACE = " \t\n\r\x0b\x0c"
EXACT_DECIMAL_CONTEXT = Context(prec=5000)
USER_FIELD_TYPES = {
    "id": "integer",
    "first_name": "string",
    "age": "integer",
    "ltv": "number",
    "updated_at": "timestamp",
    "address": "json",
}


@dataclass(frozen=True)
class JsonNumber:
    """A JSON number that preserves its original text."""

    token: str

    def plain(self) -> str:
        value = Decimal(self.token).normalize(EXACT_DECIMAL_CONTEXT)
        return format(value, "f") if value else "0"

    def compact(self) -> str:
        mantissa, exponent = re.fullmatch(r"([^eE]*)(.*)", self.token).groups()
        return JsonNumber(mantissa).plain() + exponent


def parse_json(text):
    """Parse a single strict JSON value, raising `ValueError` for invalid JSON or duplicate keys."""

    def reject(message):
        raise ValueError(message)

    def require_unique_keys(pairs):
        return (
            dict(pairs) if len(dict(pairs)) == len(pairs) else reject("repeated name")
        )

    return json.loads(
        text,
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=reject,
        object_pairs_hook=require_unique_keys,
    )


def readable(text):
    """Parse a payload into a dict, or return None if it is not a valid JSON object."""
    try:
        value = parse_json(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def compact(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{compact(name)}:{compact(value[name])}" for name in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value.compact()
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def kind(value) -> str:
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
    }
    return json_types.get(type(value), "null")


def to_text(value):
    if value is None or isinstance(value, str):
        return value
    return value.plain() if isinstance(value, JsonNumber) else compact(value)


def integer(text, truncate=False):
    match = re.fullmatch(
        r"([+-]?[0-9]+)" + (r"(\.[0-9]*)?" if truncate else ""),
        (text or "").strip(WHITESPACE),
    )
    return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None


def number(text):
    text = (text or "").strip(WHITESPACE)
    match = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    return float(text) if match and math.isfinite(float(text)) else None


def boolean(text):
    literals = dict.fromkeys("true t yes y on 1".split(), True) | dict.fromkeys(
        "false f no n off 0".split(), False
    )
    return literals.get((text or "").strip(WHITESPACE).lower())


def timestamp(text):
    pattern = r"(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(?:\.(\d+))?(?:Z|([+-])(\d\d):(\d\d))?)?"
    match = re.fullmatch(pattern, (text or "").strip(WHITESPACE), re.ASCII)
    if not match:
        return None
    *parts, fraction, sign, hours, minutes = match.groups("0")
    if int(hours) > 23 or int(minutes) > 59:
        return None
    offset = timedelta(hours=int(hours), minutes=int(minutes)) * (
        -1 if sign == "-" else 1
    )
    try:
        return datetime(*map(int, parts), int(fraction.ljust(6, "0")[:6])) - offset
    except (ValueError, OverflowError):
        return None


def cast_value(value, field_type, truncate=False):
    if value is None:
        return None
    if field_type == "json":
        return compact(value)
    if field_type == "integer":
        return integer(to_text(value), truncate)
    return {
        "number": number,
        "boolean": boolean,
        "timestamp": timestamp,
        "string": str,
    }[field_type](to_text(value))


def nulls_first_key(value):
    return (value is not None, value)


class RawRecord:
    """A raw row parsed against a declared schema. Columns are exposed as attributes without the leading underscore."""

    def __init__(
        self,
        row,
        fields=USER_FIELD_TYPES,
        key=("id",),
        cursor="updated_at",
        truncate=False,
    ):
        self.row = row
        self.raw_id = row["_raw_id"]
        self.data = row["_data"]
        self.extracted_at = row["_extracted_at"]
        self.loaded_at = row.get("_loaded_at")
        self.sync_no = row.get("sync_no")
        self.pending = self.loaded_at is None
        payload = readable(self.data)
        self.readable = payload is not None
        self.members = payload or {}
        self.values = {
            name: cast_value(self.members.get(name), field_type, truncate)
            for name, field_type in fields.items()
        }
        self.invalid = [
            name
            for name in fields
            if self.members.get(name) is not None and self.values[name] is None
        ]
        self.meta = compact(
            {"errors": [f"Problem with `{name}`" for name in self.invalid]}
        )
        self.typed = (*self.values.values(), self.meta, self.raw_id, self.extracted_at)
        self.key, self.cursor = (
            tuple(self.values[name] for name in key),
            self.values[cursor],
        )
        self.keyed = None not in self.key
        self.tombstone = self.members.get("_deleted_at") is not None
        self.version = (
            nulls_first_key(self.cursor),
            self.extracted_at,
            self.raw_id,
            "record",
        )


class StoredRecord:
    """An existing row in the users final table, used as a merge candidate."""

    keyed, tombstone = True, False

    def __init__(self, row):
        self.row, self.typed = row, tuple(row.values())
        self.key = (row["id"],)
        self.raw_id = row["_raw_id"]
        self.version = (
            nulls_first_key(row["updated_at"]),
            row["_extracted_at"],
            self.raw_id,
            "",
        )


def parse_relaxed_json(text):
    """Parse a relaxed JSON object by normalizing it to strict JSON. Return None if it is invalid."""

    def normalize_token(token):
        if token["single"] is not None:
            replacements = {"\\'": "'", '"': '\\"'}
            return (
                '"'
                + re.sub(
                    r'\\.|"',
                    lambda match: replacements.get(match[0], match[0]),
                    token["single"],
                )
                + '"'
            )
        return f'"{token["bare"]}"' if token["bare"] else token[0]

    token_pattern = (
        r""""(?:[^"\\]|\\.)*"|'(?P<single>(?:[^'\\]|\\.)*)'|(?P<bare>\w+)(?=\s*:)"""
    )
    return readable(re.sub(token_pattern, normalize_token, text or "", flags=re.ASCII))


def split_dump_line(line):
    """Return the first four fields of a dump line, with None for missing or empty fields."""
    fields = [""]
    pos = 0
    in_quotes = False
    at_field_start = True
    while pos < len(line):
        char = line[pos]
        is_first_char = at_field_start
        at_field_start = False
        if in_quotes and line[pos : pos + 2] == "||":
            fields[-1] += "|"
            pos += 1
        elif char == "|" and (in_quotes or is_first_char):
            in_quotes = not in_quotes
        elif char == "\t" and not in_quotes:
            fields.append("")
            at_field_start = True
        else:
            fields[-1] += char
        pos += 1
    return [field or None for field in (fields + [""] * 4)[:4]]


def parse_dump_line(line):
    """Parse a dump line and return the record with its first validation error, or None as the error if valid."""
    raw_id, data, extracted_at, loaded_at = split_dump_line(line)
    row = {
        "_raw_id": raw_id,
        "_data": data,
        "_extracted_at": timestamp(extracted_at),
        "_loaded_at": timestamp(loaded_at),
    }
    record = RawRecord(row)
    checks = {
        "no_raw_id": raw_id,
        "bad_payload": record.readable,
        "bad_time": record.extracted_at,
    }
    return record, next((error for error, passed in checks.items() if not passed), None)


def parse_common_date(text):
    """Parse a date in a common format, preferring month-first when ambiguous. Return None if no format matches."""
    weekday_pattern = r"(?:(?:mon|tue|wed|thu|fri|sat|sun|(?:mon|tues|wednes|thurs|fri|satur|sun)day),? )?"
    time_pattern = (
        r"(\d\d?)(?::(\d\d)(?::(\d\d)(?:\.(\d+))?)?|(?= ?[ap]))(?: ?([ap])(?:m|\.m\.))?"
    )
    zone_pattern = r"(?: ?(?:z|utc|gmt|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?))?"
    normalized = " ".join((text or "").lower().split())
    match = re.fullmatch(
        rf"{weekday_pattern}(.*?)(?:(?<=\d)(?:t|,? | at ){time_pattern}{zone_pattern})?",
        normalized,
        re.ASCII,
    )
    date, hour, minute, second, fraction, am_pm, sign, *offset_parts = match.groups("0")
    date = re.sub(
        r"(?<=\d)(?:st|nd|rd|th)\b|(?<=[a-z])\.|,(?= \d{4}$)| of|(?<=\bsep)t\b",
        "",
        date,
    )
    numeric_formats = ("%Y/%m/%d", "%m/%d/%Y", "%d/%m/%Y", "%m/%d/%y", "%d/%m/%y")
    formats = [
        fmt.replace("/", separator) for separator in "/-." for fmt in numeric_formats
    ] + ["%Y%m%d"] * (len(date) == 8)
    month_name_formats = ("%b %d %Y", "%d %b %Y", "%d-%b-%Y", "%d-%b-%y")
    formats += [
        fmt.replace("b", month_code)
        for month_code in "bB"
        for fmt in month_name_formats
    ]
    if am_pm != "0" and not 1 <= int(hour) <= 12:
        return None
    hour = int(hour) if am_pm == "0" else int(hour) % 12 + 12 * (am_pm == "p")
    offset = timedelta(hours=int(offset_parts[0]), minutes=int(offset_parts[1])) * (
        -1 if sign == "-" else 1
    )
    for fmt in formats:
        with suppress(ValueError):
            date_parts = datetime.strptime(date, fmt).timetuple()[:3]
            return (
                datetime(
                    *date_parts,
                    hour,
                    int(minute),
                    int(second),
                    int(fraction.ljust(6, "0")[:6]),
                )
                - offset
            )
    return None
