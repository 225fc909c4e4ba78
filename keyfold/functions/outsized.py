"""Fallback parser for the rare JSON inputs that Spark cannot parse or serialize correctly.

Spark's parser rejects nesting 1,000 levels deep and very long strings, keys and numbers, and it sorts
keys by UTF-16 code unit. The functions here use an explicit stack and have no such limits.
Callers pass null for inputs that Spark has handled, so only the remaining ones are sent to Python.
"""

import json
import re
import sys
from collections import Counter
from collections.abc import Callable, Container, Iterator, Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need keyfold installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:(?P<mark>[\[\]{},:])|(?P<string>"(?:[^"\\]++|\\.)*+")|'(?P<single>(?:[^'\\]++|\\.)*+)'"""
    r"""|(?P<bare>\w++)(?=\s*+:)|(?P<word>true|false|null|-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"""
    r"""|(?P<end>\Z)|(?P<junk>.))""",
    re.ASCII | re.DOTALL,
)
_ESCAPE = re.compile(r"\\(?:u(....)|.)")
_JSON_KINDS = {
    dict: "object",
    list: "array",
    str: "string",
    b"true": "boolean",
    b"false": "boolean",
    b"null": "null",
}

# A parsed JSON value. Numbers, true, false and null are stored as their source bytes.
_JsonValue = dict | list | str | bytes


def compact_json(text: Column, relaxed: bool = False) -> Column:
    """Normalize a single JSON value to compact JSON. Return null for any other input."""
    return _make_parser_udf(_to_compact_json, pa.string(), relaxed)(text)


def extract_field_texts(
    payload: Column, field_names: Sequence[str], as_json: Container[str]
) -> Column:
    """Extract the named fields as an array of compact JSON or plain text, or null if the payload is unreadable."""
    serializers = [
        (name, _to_compact_json if name in as_json else _to_plain_text)
        for name in field_names
    ]

    def serialize_fields(value: _JsonValue) -> list | None:
        if isinstance(value, dict):
            return [
                None if value.get(name, b"null") == b"null" else serialize(value[name])
                for name, serialize in serializers
            ]
        return None

    return _make_parser_udf(serialize_fields, pa.list_(pa.string()))(payload)


def make_member_reader() -> Callable[[Column], Column]:
    """Build a UDF that maps payload keys to their values' `kind` and plain `text`. Unreadable payloads yield null."""

    def extract_members(value: _JsonValue) -> list | None:
        if isinstance(value, dict):
            return [
                (key, {"kind": _get_json_kind(member), "text": _to_plain_text(member)})
                for key, member in value.items()
            ]
        return None

    return _make_parser_udf(
        extract_members,
        pa.map_(pa.string(), pa.struct({"kind": pa.string(), "text": pa.string()})),
    )


def count_json_paths(text: Column) -> Column:
    """Return an array of nested JSON value counts, grouped by relative `path`, `json_kind` and `depth`."""

    def count_paths(value: _JsonValue) -> list:
        counts, stack = Counter(), [("", 0, value)]
        while stack:
            path, depth, value = stack.pop()
            counts[path, _get_json_kind(value), depth] += 1
            if isinstance(value, dict):
                stack += (
                    (f"{path}[{_to_compact_json(key)}]", depth + 1, member)
                    for key, member in value.items()
                )
            elif isinstance(value, list):
                stack += ((f"{path}[*]", depth + 1, element) for element in value)
        return [
            (*group_key, total) for group_key, total in counts.items() if group_key[0]
        ]

    fields = {
        "path": pa.string(),
        "json_kind": pa.string(),
        "depth": pa.int64(),
        "value_count": pa.int64(),
    }
    return _make_parser_udf(count_paths, pa.list_(pa.struct(fields)))(text)


def _make_parser_udf(
    transform: Callable[[_JsonValue], object],
    return_type: pa.DataType,
    relaxed: bool = False,
) -> Callable:
    def try_parse(text: bytes | None) -> object:
        try:
            return text and transform(
                _parse(_tokenize(text.decode(errors="replace"), relaxed))
            )
        except ValueError:
            return None

    def read_outsized(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), return_type)
        return pa.array(
            [
                try_parse(text or None)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ],
            return_type,
        )

    return arrow_udf(read_outsized, from_arrow_type(return_type))


def _tokenize(text: str, relaxed: bool) -> Iterator[tuple[str, _JsonValue | None]]:
    """Yield `(kind, value)` tokens. Punctuation uses its character as the kind; only scalars have a value."""
    for token in _TOKEN.finditer(text):
        kind = token.lastgroup
        token_text = token[token.lastgroup]
        if relaxed and kind in ("single", "bare"):
            escaped = re.sub(
                r'\\.|"',
                lambda match: {"\\'": "'", '"': '\\"'}.get(match[0], match[0]),
                token_text,
            )
            kind, token_text = "string", f'"{escaped}"'
        if kind == "string":
            yield kind, json.loads(token_text).encode(errors="replace").decode()
        else:
            yield token_text if kind == "mark" else kind, (
                token_text.encode() if kind == "word" else None
            )


def _parse(tokens: Iterator[tuple[str, _JsonValue | None]]) -> _JsonValue:
    """Parse tokens into exactly one JSON value. Raise `ValueError` on malformed input or duplicate keys."""
    root: list[_JsonValue] = []
    stack = [(root, "end")]
    for kind, value in tokens:
        container, closing_token = stack[-1]
        if kind == closing_token:
            stack.pop()
            if stack:
                continue
            break
        if container:
            _require_well_formed(kind == "," and container is not root)
            kind, value = next(tokens)
        if isinstance(container, dict):
            _require_well_formed(
                kind == "string" and value not in container and next(tokens)[0] == ":"
            )
            key, (kind, value) = value, next(tokens)
        if kind in ("{", "["):
            value = {} if kind == "{" else []
            stack.append((value, "}" if kind == "{" else "]"))
        _require_well_formed(value is not None)
        if isinstance(container, dict):
            container[key] = value
        else:
            container.append(value)
    _require_well_formed(len(root) == 1)
    return root[0]


def _require_well_formed(is_well_formed: bool) -> None:
    if not is_well_formed:
        raise ValueError("Not one strict JSON value")


def _get_json_kind(value: _JsonValue) -> str:
    return _JSON_KINDS.get(value if isinstance(value, bytes) else type(value), "number")


def _to_compact_json(value: _JsonValue) -> str:
    chunks, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            parts = [
                part for key in sorted(value) for part in (b",", key, b":", value[key])
            ]
            stack += reversed([b"{", *parts[1:], b"}"])
        elif isinstance(value, list):
            parts = [part for element in value for part in (b",", element)]
            stack += reversed([b"[", *parts[1:], b"]"])
        elif isinstance(value, str):
            chunks.append(
                _ESCAPE.sub(
                    _normalize_unicode_escape, json.dumps(value, ensure_ascii=False)
                )
            )
        else:
            chunks.append(_strip_trailing_zeros(value.decode()))
    return "".join(chunks)


def _normalize_unicode_escape(escape: re.Match) -> str:
    return f"\\u{escape[1].upper()}" if escape[1] else escape[0]


def _to_plain_text(value: _JsonValue) -> str | None:
    """Return strings unquoted, numbers in plain notation unless the exponent is huge, and others as compact JSON."""
    if isinstance(value, bytes) and re.search(rb"\d[eE][+-]?0*\d{1,3}\Z", value):
        return _strip_trailing_zeros(format(Decimal(value.decode()), "f"))
    return (
        value
        if isinstance(value, str)
        else None if value == b"null" else _to_compact_json(value)
    )


def _strip_trailing_zeros(literal: str) -> str:
    mantissa, exponent = re.fullmatch(r"([^eE]*)(.*)", literal).groups()
    mantissa = mantissa.rstrip("0").rstrip(".") if "." in mantissa else mantissa
    return ("0" if mantissa == "-0" else mantissa) + exponent
