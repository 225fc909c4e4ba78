"""Convert raw records to typed rows: batch selection, field extraction and cast error tracking.

A *typed row* holds a record's declared fields cast to their types, followed by `_meta`, `_raw_id` and
`_extracted_at`. A value that cannot be cast to its declared type becomes null and is reported in `_meta`;
the row itself is never dropped.
"""

import json
import operator
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, expr, lit, when

from keyfold.columns import RAW_COLUMNS, is_pending, utc_literal
from keyfold.functions.casts import can_cast_fail, to_declared_type
from keyfold.functions.ids import random_id
from keyfold.functions.payloads import build_field_projections, may_have_member_sql
from keyfold.runtime import cache_per_context
from keyfold.spec import StreamSpec

# Template for the `_meta` error message of a field with an invalid value.
ERROR_MESSAGE = "Problem with `{}`"


class FieldParser:
    """Extracts selected fields and the delete marker of a stream, parsing each payload once.

    Call it on a DataFrame that has `_data`, then select its columns from the result::

        parser = get_field_parser(spec)
        parser(raw).select("_raw_id", parser.value["age"], parser.is_tombstone)

    Attributes:
        text: each field's untyped text: a string's content, or any other value's compact JSON.
        value: each field's typed value, or null if it is missing, JSON null or invalid.
    """

    def __init__(self, spec: StreamSpec, field_names: tuple[str, ...], verbatim: bool):
        self._spec = spec
        fields = [spec.field(name) for name in field_names]
        marker = () if spec.delete_marker is None else (spec.delete_marker,)
        extracted = list(dict.fromkeys((*field_names, *marker) or spec.key))
        self.text = {name: expr(f"_texts[{i}]") for i, name in enumerate(extracted)}
        self.value = {name: expr(f"_value{i}") for i, name in enumerate(field_names)}
        casts = {
            f"_value{i}": to_declared_type(
                self.text[field.name], field.type, spec.rules
            )
            for i, field in enumerate(fields)
        }
        json_names = {field.name for field in fields if field.type == "json"}
        exact = (
            extracted
            if verbatim
            else {
                field.name
                for field in fields
                if field.type not in ("number", "timestamp")
            }
        )
        self._steps = [
            *build_field_projections(col("_data"), extracted, json_names, exact),
            casts,
        ]

    def __call__(self, records: DataFrame) -> DataFrame:
        return reduce(
            lambda df, projection: df.withColumns(projection), self._steps, records
        )

    @cached_property
    def columns(self) -> list[Column]:
        """The typed values, aliased to their declared names."""
        return [value.alias(name) for name, value in self.value.items()]

    @cached_property
    def key_columns(self) -> list[Column]:
        """The typed key values, aliased to their declared names."""
        return [self.value[name].alias(name) for name in self._spec.key]

    @cached_property
    def is_readable(self) -> Column:
        """Whether the payload is one strict JSON object without repeated names."""
        return expr("_texts IS NOT NULL")

    @cached_property
    def is_tombstone(self) -> Column:
        """Whether the record is a delete. Any marker value other than JSON null counts, including `false`."""
        return self.text.get(self._spec.delete_marker, lit(None)).isNotNull()

    @cached_property
    def is_keyed(self) -> Column:
        """Whether every key field has a valid value."""
        return reduce(
            operator.and_, (self.value[name].isNotNull() for name in self._spec.key)
        )

    @cached_property
    def is_invalid(self) -> dict[str, Column]:
        """For each field, whether it is present but cannot be cast to its declared type."""
        return {
            name: self.text[name].isNotNull() & value.isNull()
            for name, value in self.value.items()
        }

    @cached_property
    def meta(self) -> Column:
        """The record's `_meta`. The parser must include every field whose cast can fail."""
        return build_error_meta(self._spec, self.is_invalid)

    @cached_property
    def typed_row(self) -> list[Column]:
        """The columns of the final table."""
        return [
            *self.columns,
            self.meta.alias("_meta"),
            col("_raw_id"),
            col("_extracted_at"),
        ]


_cached_parser = cache_per_context(FieldParser)


def get_field_parser(
    spec: StreamSpec, names: Sequence[str] | None = None, *, verbatim: bool = False
) -> FieldParser:
    """Return a cached parser for the named fields (default: all). Each field adds cost, so request only those needed.

    Typed values are always exact. Set `verbatim` to preserve the `text` of number and timestamp fields,
    which may otherwise be rounded to a double.
    """
    return _cached_parser(
        spec, spec.names if names is None else tuple(dict.fromkeys(names)), verbatim
    )


def build_error_meta(spec: StreamSpec, is_invalid: Mapping[str, Column]) -> Column:
    """Build `_meta`: `{"errors":[...]}` with one message per invalid field, in declaration order."""
    messages = [
        when(is_invalid[name], _message_json(name))
        for name in fallible_field_names(spec)
    ]
    return concat(lit('{"errors":['), concat_ws(",", *messages), lit("]}"))


def has_field_error(meta: Column, field_name: str) -> Column:
    """Return whether a stored `_meta` contains an error for the given field."""
    return meta.contains(_message_json(field_name))


def _message_json(field_name: str) -> str:
    return json.dumps(ERROR_MESSAGE.format(field_name), ensure_ascii=False)


def _may_be_tombstone_sql(spec: StreamSpec) -> str:
    return (
        "false"
        if spec.delete_marker is None
        else may_have_member_sql("_data", spec.delete_marker)
    )


def may_be_in_batch_sql(spec: StreamSpec) -> str:
    """Return a SQL prefilter that matches at least all pending records and tombstones, without parsing payloads."""
    return f"_loaded_at IS NULL OR {_may_be_tombstone_sql(spec)}"


def select_pending(raw: DataFrame) -> DataFrame:
    """Return the raw rows that have not been merged yet."""
    return raw.filter(is_pending())


def select_tombstones(raw: DataFrame, spec: StreamSpec) -> DataFrame:
    """Return the raw rows that are tombstones. Only payloads that may contain the delete marker are parsed."""
    parser = get_field_parser(spec, ())
    candidates = raw.filter(_may_be_tombstone_sql(spec))
    return parser(candidates).filter(parser.is_tombstone).select(raw.columns)


def select_batch(raw: DataFrame, spec: StreamSpec) -> DataFrame:
    """Return the next merge's input: pending records, plus loaded tombstones to suppress late-arriving updates."""
    return select_pending(raw).unionByName(
        select_tombstones(raw.filter(~is_pending()), spec)
    )


def select_settled(raw: DataFrame, spec: StreamSpec) -> DataFrame:
    """Return the complement of `select_batch`: loaded non-tombstone records, which no merge needs."""
    parser = get_field_parser(spec, ())
    loaded = raw.filter(~is_pending())
    may_be_tombstone = expr(_may_be_tombstone_sql(spec))
    return loaded.filter(~may_be_tombstone).union(
        parser(loaded.filter(may_be_tombstone))
        .filter(~parser.is_tombstone)
        .select(raw.columns)
    )


def extract_fields(
    records: DataFrame, spec: StreamSpec, field_names: Sequence[str] | None = None
) -> DataFrame:
    """Return each record's `_raw_id` and `is_readable`, plus the given fields and delete marker as untyped text."""
    parser = get_field_parser(spec, field_names, verbatim=True)
    text_columns = [text.alias(name) for name, text in parser.text.items()]
    return parser(records).select(
        "_raw_id", parser.is_readable.alias("is_readable"), *text_columns
    )


def type_records(records: DataFrame, spec: StreamSpec) -> DataFrame:
    """Convert every record to a typed row, without filtering or deduplicating."""
    parser = get_field_parser(spec)
    return parser(records).select(parser.typed_row)


def type_batch(raw: DataFrame, spec: StreamSpec) -> DataFrame:
    """Return the typed rows of `select_batch`, with `is_pending` and `is_tombstone`, in one scan and one parse."""
    parser = get_field_parser(spec)
    return (
        parser(raw.filter(may_be_in_batch_sql(spec)))
        .filter(is_pending() | parser.is_tombstone)
        .select(
            *parser.typed_row,
            is_pending().alias("is_pending"),
            parser.is_tombstone.alias("is_tombstone"),
        )
    )


def fallible_field_names(spec: StreamSpec) -> list[str]:
    """Return the names of the fields whose cast can fail, and so can appear in `_meta`."""
    return [
        field.name for field in spec.fields if can_cast_fail(field.type, spec.rules)
    ]


def collect_cast_errors(records: DataFrame, spec: StreamSpec) -> DataFrame:
    """Return each record's `_raw_id`, its count of `invalid_values`, and the `_meta` that lists them."""
    parser = get_field_parser(spec, fallible_field_names(spec))
    return parser(records).select(
        "_raw_id",
        count_invalid(parser).alias("invalid_values"),
        parser.meta.alias("_meta"),
    )


def count_invalid(parser: FieldParser) -> Column:
    """Count how many of the parser's fields are invalid in each record."""
    return sum(
        (is_invalid.cast("bigint") for is_invalid in parser.is_invalid.values()),
        expr("0L"),
    )


def wrap_records(
    payloads: DataFrame, extracted_at: datetime | None = None
) -> DataFrame:
    """Wrap the JSON payloads in `_data` as pending raw rows, each with a new random id."""
    return as_pending(
        payloads.select(
            random_id().alias("_raw_id"),
            "_data",
            utc_literal(extracted_at).alias("_extracted_at"),
        )
    )


def as_pending(records: DataFrame) -> DataFrame:
    """Convert incoming records to pending raw rows, with a null `_loaded_at`."""
    return records.selectExpr(
        "_raw_id", "_data", "_extracted_at", "CAST(NULL AS TIMESTAMP_NTZ) AS _loaded_at"
    )


def mark_loaded(raw: DataFrame, now: datetime | None = None) -> DataFrame:
    """Set `_loaded_at` to the run time on pending rows, preserving existing timestamps."""
    return raw.withColumn("_loaded_at", coalesce("_loaded_at", utc_literal(now)))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by raw id. Source retries deliver exact duplicates, so any one can be kept."""
    return records.dropDuplicates(["_raw_id"])


def change_prefix(df: DataFrame, old: str = "", new: str = "") -> DataFrame:
    """Rename the system columns for compatibility with tools that prefix them, e.g. `_etl_raw_id`."""
    return df.withColumnsRenamed(
        {f"{old}{name}": f"{new}{name}" for name in (*RAW_COLUMNS, "_meta")}
    )
