"""Strict, lossless JSON parsing built on Spark's variant type.

A payload is *readable* if it is exactly one JSON object with no duplicate keys at any level.
*Compact JSON* has no whitespace, sorted keys, and numbers without trailing
fractional zeros.

This module works around three behaviours of Spark's variant parser that would corrupt data:

* It ignores trailing content after the first value. The input is therefore parsed as the
  first element of an array whose second element must be a known sentinel.
* It parses *wide* numbers, those with an exponent or more than 38 digits, as doubles. To preserve
  precision, they are encoded as tagged strings before parsing and restored afterwards.
* It rejects deeply nested or very long values, and sorts some keys incorrectly. Only inputs that
  may be affected are reparsed by the fallback parser in `outsized`.
"""

import json
import re
import secrets
from collections.abc import Container, Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    from_json,
    greatest,
    is_variant_null,
    length,
    lit,
    octet_length,
    overlay,
    regexp_extract,
    regexp_replace,
    repeat,
    schema_of_variant,
    struct,
    substring,
    to_json,
    transform,
    transform_values,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from keyfold.columns import quoted
from keyfold.functions import outsized
from keyfold.functions.text import let

# Generated randomly per process to avoid collisions with input data.
_SENTINEL = f"kf~{secrets.token_hex(8)}~"
# Inputs shorter than this cannot reach any of the parser's limits.
_ALWAYS_PARSED_BYTES = 1000

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_DOUBLE_QUOTED = r'"(?:[^"\\]++|\\[^\x27])*+"'
_SINGLE_QUOTED = r"'(?:[^'\\]++|\\.)*+'"
_STRING = f"{_DOUBLE_QUOTED}|{_SINGLE_QUOTED}"

_MAY_HOLD_WIDE_NUMBER = r"\d(?:[eE]|[\d.]{38})"
_WIDE_NUMBER = rf"(?=-?(?:(?:\d\.?){{39}}|[\d.]++[eE])){_NUMBER}(?=\s*+(?:[,\]}}]|\z))"
# Skips entire strings and other tokens, so that only a number in value position is captured.
_NEXT_WIDE_NUMBER = (
    rf"""\G((?:{_STRING}|(?!{_WIDE_NUMBER})[\w.+-]++|[^"'\w.+-]++)*+)({_WIDE_NUMBER})"""
)
_TAGGED_NUMBER = rf'"?{_SENTINEL}(-?\d++(?:\.\d*[1-9])?)\.?0*+([eE][+-]?\d++)?"?'

# Tokens allowed in relaxed JSON. Structural validation is left to the parser.
_RELAXED_TOKENS = rf"\A(?:[\s{{}}\[\],:]++|{_STRING}|\w++\s*+:|(?>{_NUMBER}|true|false|null)(?=\s*+[,\]}}]))*+\z"
_RELAXED_OPTIONS = {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true"}


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(f',"{_SENTINEL}"]'))


def _has_sentinel(wrapped: Column) -> Column:
    return try_variant_get(wrapped, "$[1]", "string") == _SENTINEL


def _unwrap_value(parsed: Column, as_type: str) -> Column:
    return let(
        parsed,
        lambda wrapped: when(
            _has_sentinel(wrapped), try_variant_get(wrapped, "$[0]", as_type)
        ),
    )


def _tag_wide_numbers(text: Column) -> Column:
    return regexp_replace(text, _NEXT_WIDE_NUMBER, f'$1"{_SENTINEL}$2"')


def _preserve_number_precision(text: Column) -> Column:
    return when(text.rlike(_MAY_HOLD_WIDE_NUMBER), _tag_wide_numbers(text)).otherwise(
        text
    )


def _untag_json(text: Column) -> Column:
    return when(
        text.contains(_SENTINEL), regexp_replace(text, _TAGGED_NUMBER, "$1$2")
    ).otherwise(text)


def _untag_text(text: Column) -> Column:
    """Like `_untag_json`, but expand a standalone number to plain notation, so `1e3` is a valid integer."""
    number_pattern = rf"\A{_SENTINEL}(-?)(\d+)\.?(\d*)(?:[eE]([+-]?0*\d{{1,3}}))?\z"
    sign, integer_part, fraction, exponent = (
        regexp_extract(text, number_pattern, group) for group in (1, 2, 3, 4)
    )
    shift = coalesce(exponent.try_cast("int"), lit(0))
    digits = concat(
        repeat(lit("0"), -shift), integer_part, fraction, repeat(lit("0"), shift)
    )
    padded_decimal = overlay(
        digits, lit("."), length(integer_part) + greatest(shift, lit(0)) + 1, 0
    )
    plain_decimal = concat(
        sign, regexp_replace(padded_decimal, r"\A0+(?=\d)|\.?0*\z", "")
    )
    return when(
        text.startswith(_SENTINEL) & text.rlike(number_pattern), plain_decimal
    ).otherwise(_untag_json(text))


def may_exceed_parser_limits(text: Column, parsed: Column) -> Column:
    """Return whether parsing may have failed only because of the input's size or nesting depth."""
    return (octet_length(text) > _ALWAYS_PARSED_BYTES) & parsed.isNull()


def _may_differ_in_key_order(json_str: Column) -> Column:
    """Return whether JSON text contains both character ranges that sort differently in UTF-16 and UTF-8."""
    return (
        json_str.contains('":')
        & json_str.rlike(r"[\uE000-\uFFFF]")
        & json_str.rlike(r"[\x{10000}-\x{10FFFF}]")
    )


def _to_compact_json(text: Column, parsed: Column, relaxed: bool = False) -> Column:
    """Serialize `parsed` as compact JSON, using the fallback parser on `text` where Spark's result may be wrong."""
    serialized = json_text(parsed)
    may_need_fallback = (octet_length(text) > _ALWAYS_PARSED_BYTES) | text.rlike(
        r"[\uE000-\uFFFF]|\\u[eEfF]"
    )
    needs_fallback = may_need_fallback & let(
        serialized,
        lambda json_str: json_str.isNull() | _may_differ_in_key_order(json_str),
    )
    return coalesce(
        outsized.compact_json(when(needs_fallback, text), relaxed), serialized
    )


def parse_json(text: Column, as_type: str = "variant", exact: bool = True) -> Column:
    """Parse exactly one strict JSON value as `as_type`. Return null if it is invalid or exceeds parser limits.

    Use `may_exceed_parser_limits` to check for the latter, and `json_text` or `plain_text` to read the
    resulting variants. If only the structure matters, `exact=False` skips the scan for wide numbers.
    """
    return _unwrap_value(
        try_parse_json(
            _wrap_with_sentinel(_preserve_number_precision(text) if exact else text)
        ),
        as_type,
    )


def compact_relaxed_json(text: Column) -> Column:
    """Like `compact_json`, but allow unquoted keys and single-quoted keys and strings."""
    parsed = from_json(
        _wrap_with_sentinel(_preserve_number_precision(text)),
        "variant",
        _RELAXED_OPTIONS,
    )
    return _to_compact_json(
        text,
        when(text.rlike(_RELAXED_TOKENS), _unwrap_value(parsed, "variant")),
        relaxed=True,
    )


def has_strict_syntax(relaxed: Column) -> Column:
    """Return whether valid relaxed JSON uses neither unquoted keys nor single quotes."""
    return relaxed.rlike(rf"""\A(?:{_DOUBLE_QUOTED}\s*+:?|[^"':]++)*+\z""")


def json_text(value: Column) -> Column:
    """Serialize a variant as compact JSON. Strings keep their quotes and JSON null becomes the text `null`."""
    return let(to_json(value), _untag_json)


def plain_text(value: Column) -> Column:
    """Convert a variant to text: strings unquoted, JSON null as null, and other values as compact JSON."""
    return let(try_variant_get(value, "$", "string"), _untag_text)


def json_kind(json_str: Column) -> Column:
    """Return the type name of a compact JSON value: `object`, `array`, `string`, `number`, `boolean` or `null`."""
    first_char = substring(json_str, 1, 1)
    return (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .when(first_char.isNotNull(), "number")
    )


def variant_kind(value: Column) -> Column:
    """Return the `json_kind` of a variant without serializing it."""
    kind_by_spark_type = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    kind_map = create_map(
        *(lit(name) for pair in kind_by_spark_type.items() for name in pair)
    )
    wide_number_kind = when(
        try_variant_get(value, "$", "string").startswith(_SENTINEL), "number"
    )
    scalar_kind = try_element_at(kind_map, schema_of_variant(value))
    return coalesce(container_kind(value), wide_number_kind, scalar_kind, lit("number"))


def container_kind(value: Column) -> Column:
    """Return `object` or `array` for a container variant, or null for a scalar."""
    as_object, as_array = (
        try_variant_get(value, "$", schema)
        for schema in ("struct<>", "array<struct<>>")
    )
    return when(as_object.isNotNull(), "object").when(as_array.isNotNull(), "array")


def compact_json(text: Column) -> Column:
    """Normalize any strict JSON value to compact JSON. Return null for invalid input."""
    return _to_compact_json(text, parse_json(text))


def as_json_string(text: Column) -> Column:
    """Encode text as a JSON string."""
    return when(text.isNotNull(), btrim(to_json(array(text)), lit("[]")))


def object_or_null(json_str: Column) -> Column:
    """Return compact JSON unchanged if it is an object, otherwise null."""
    return let(json_str, lambda text: when(text.startswith("{"), text))


def is_readable(payload: Column) -> Column:
    """Whether a payload is one strict JSON object without repeated names. Never null."""
    parsed = parse_json(payload, "struct<>", exact=False)
    fallback = outsized.extract_field_texts(
        when(may_exceed_parser_limits(payload, parsed), payload), (), ()
    )
    return parsed.isNotNull() | fallback.isNotNull()


def members(payload: Column, with_text: bool = True) -> Column:
    """Map a payload's top-level keys to their values' `kind` and plain `text`. Return null if it is unreadable."""

    def describe_member(_key: Column, value: Column) -> Column:
        text = plain_text(value) if with_text else lit(None).cast("string")
        return struct(variant_kind(value).alias("kind"), text.alias("text"))

    parsed = parse_json(payload, "map<string,variant>", exact=with_text)
    fallback = outsized.make_member_reader()(
        when(
            may_exceed_parser_limits(payload, parsed)
            | _may_differ_in_key_order(payload),
            payload,
        )
    )
    return coalesce(fallback, transform_values(parsed, describe_member))


def register_payload_field_function(spark: SparkSession) -> None:
    """Register the SQL function `payload_field(payload, name)`, which extracts a top-level field as a string."""
    spark.udf.register("keyfold_members", outsized.make_member_reader())
    parsed = "try_variant_get(try_parse_json(payload), '$', 'map<string,variant>')"
    may_be_rounded = f"schema_of_variant({parsed}[name]) RLIKE 'DOUBLE|OBJECT'"
    fallback = (
        f"keyfold_members(IF({parsed} IS NULL OR {may_be_rounded}, payload, NULL))"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION payload_field(payload STRING, name STRING) RETURNS STRING "
        f"RETURN coalesce({fallback}[name].text, try_variant_get({parsed}[name], '$', 'string'))"
    )


def build_field_projections(
    payload: Column,
    field_names: Sequence[str],
    as_json: Container[str],
    exact: Container[str],
) -> list[dict[str, Column]]:
    """Build projections that extract the named fields into `_texts` when applied in order with `withColumns`.

    `_texts` is an array in the order of `field_names`, or null if the payload is unreadable. Fields in
    `as_json` are returned as compact JSON and the others as `plain_text`. Missing fields and JSON null
    both become null. Wide numbers are only guaranteed to keep their precision in the `exact` fields.

    This is the hot path of every job. Separate projections keep it in codegen with one parse
    per payload, and the final `explode` prevents Spark from inlining that parse into downstream
    filters. Scanning for wide numbers costs as much as parsing, so a payload is only scanned
    and reparsed if an `exact` field may have been serialized from a double.
    """
    field_types = ["variant" if name in as_json else "string" for name in field_names]
    named_schema = ",".join(
        f"{quoted(name)}:{field_type}"
        for name, field_type in zip(field_names, field_types, strict=True)
    )
    positional_schema = ",".join(
        f"m{position}:{field_type}" for position, field_type in enumerate(field_types)
    )

    def extract_fields(wrapped: Column) -> Column:
        return try_variant_get(wrapped, "$[0]", f"struct<{named_schema}>").cast(
            f"struct<{positional_schema}>"
        )

    def serialize_fields(fields: Column) -> Column:
        texts = []
        for position, field_type in enumerate(field_types):
            member = fields[f"m{position}"]
            texts.append(
                when(~is_variant_null(member), to_json(member))
                if field_type == "variant"
                else member
            )
        return when(fields.isNotNull(), array(*texts))

    texts_col = col("_texts")
    reparsed_col = col("_reparsed")
    exact_fields_text = concat_ws(
        "",
        *(
            texts_col[position]
            for position, name in enumerate(field_names)
            if name in exact
        ),
    )
    may_be_rounded = (
        exact_fields_text.contains(".") | exact_fields_text.contains("Infinity")
    ) & payload.rlike(_MAY_HOLD_WIDE_NUMBER)
    restored_texts = transform(serialize_fields(reparsed_col), _untag_text)
    fallback_texts = outsized.extract_field_texts(
        col("_in_doubt"), field_names, as_json
    )
    return [
        {"_texts": try_parse_json(_wrap_with_sentinel(payload))},
        {"_texts": when(_has_sentinel(texts_col), extract_fields(texts_col))},
        {"_texts": serialize_fields(texts_col)},
        {
            "_reparsed": when(
                may_be_rounded,
                extract_fields(
                    try_parse_json(_wrap_with_sentinel(_tag_wide_numbers(payload)))
                ),
            ),
            "_in_doubt": when(
                may_exceed_parser_limits(payload, texts_col)
                | _may_differ_in_key_order(exact_fields_text),
                payload,
            ),
        },
        {"_texts": explode(array(coalesce(fallback_texts, restored_texts, texts_col)))},
    ]


def may_have_member_sql(payload: str, name: str) -> str:
    """Build a SQL predicate matching every payload with a non-null member `name`, with few false positives.

    This text-only prefilter avoids parsing most payloads. The key may contain escape
    sequences, in which case the payload always counts as a possible match.
    """

    def to_sql_literal(text: str) -> str:
        return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

    json_key = json.dumps(name, ensure_ascii=False)
    non_null_pattern = re.escape(json_key) + r"\s*+:\s*+[^n]"
    code_units = sorted(set(re.findall("....", name.encode("utf-16-be").hex())))
    escape_pattern = rf"\\u(?i:{'|'.join(code_units)})" + (
        r"|\\/" if "/" in name else ""
    )
    return (
        f"(contains({payload}, {to_sql_literal(json_key)}) AND {payload} RLIKE {to_sql_literal(non_null_pattern)}"
        f" OR contains({payload}, '\\\\') AND {payload} RLIKE {to_sql_literal(escape_pattern)})"
    )
