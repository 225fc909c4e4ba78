"""Stream specs: the fields, primary key, cursor and cast rules that configure every job."""

import hashlib
from collections import Counter
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from keyfold.columns import SYSTEM_COLUMNS, SYSTEM_SCHEMA, quoted
from keyfold.errors import DeclarationError

DELETE_MARKER = "_deleted_at"

# Maps each declared type to the Spark type used to store it in final tables.
STORED_TYPES: dict[str, DataType] = {
    "integer": LongType(),
    "number": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampNTZType(),
    "string": StringType(),
    "json": StringType(),
}


def _require_one_of(label: str, value: object, choices: tuple) -> None:
    if value not in choices:
        raise DeclarationError(f"{label} must be one of {choices}, not {value!r}")


@dataclass(frozen=True)
class Field:
    """A top-level payload field that becomes a column of the final table."""

    name: str
    type: str
    description: str | None = None

    def __post_init__(self) -> None:
        _require_one_of(f"The type of {self.name!r}", self.type, tuple(STORED_TYPES))

    @property
    def stored(self) -> StructField:
        """The `StructField` for the final table, with the description as its column comment."""
        metadata = {} if self.description is None else {"comment": self.description}
        return StructField(self.name, STORED_TYPES[self.type], metadata=metadata)


@dataclass(frozen=True)
class CastRules:
    """Casting options for edge cases that warehouses handle differently.

    Attributes:
        fractions: whether `31.9` in an integer field is an error or is truncated to 31.
        booleans: `strict` accepts common boolean literals and reports anything else as an error;
            `equals_true` casts everything except `true` to false.
        objects: `keep` stores a string value in a JSON field as a JSON string;
            `reparse` parses its content as JSON and reports an error if it is invalid.
        timestamp_formats: Spark datetime patterns to try on text that is not ISO 8601.
        freeform_dates: whether to fall back to common free-form date formats as a last resort.
    """

    fractions: Literal["error", "truncate"] = "error"
    booleans: Literal["strict", "equals_true"] = "strict"
    objects: Literal["keep", "reparse"] = "keep"
    timestamp_formats: tuple[str, ...] = ()
    freeform_dates: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "timestamp_formats", tuple(self.timestamp_formats))
        _require_one_of("fractions", self.fractions, ("error", "truncate"))
        _require_one_of("booleans", self.booleans, ("strict", "equals_true"))
        _require_one_of("objects", self.objects, ("keep", "reparse"))


@dataclass(frozen=True)
class StreamSpec:
    """The definition of a stream: a named collection of records that produces one final table.

    Deduplication keeps the record with the highest cursor for each key. Ties are broken by the latest
    extraction time, then the highest `tie_fields`, then the highest `tie_break`.

    Attributes:
        fields: the declared fields, in column order.
        key: the primary key field names.
        cursor: the name of the field that holds the record's version in the source.
        delete_marker: the payload field that marks a record as a delete when it is not null. Use `None`
            for a source without deletes.
        null_cursor: whether null cursors rank `first` or `last`. Ranking them last prevents a
            corrupt cursor from blocking later updates to a key.
        tie_break: raw columns used as the final tiebreaker. Add `_data` when raw ids are random or
            may repeat, as in dump files, so that the result depends only on the records.
        tie_fields: declared fields used as tiebreakers before `tie_break`, with nulls ranked lowest.
        by_day: whether the stream's tables are partitioned by extraction date when created.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    cursor: str
    delete_marker: str | None = DELETE_MARKER
    null_cursor: Literal["last", "first"] = "last"
    tie_break: tuple[str, ...] = ("_raw_id",)
    rules: CastRules = CastRules()
    tie_fields: tuple[str, ...] = ()
    by_day: bool = False

    def __post_init__(self) -> None:
        for attribute in ("fields", "key", "tie_break", "tie_fields"):
            value = getattr(self, attribute)
            object.__setattr__(
                self, attribute, (value,) if isinstance(value, str) else tuple(value)
            )
        _require_one_of("null_cursor", self.null_cursor, ("last", "first"))
        _require_one_of(
            "tie_break",
            self.tie_break,
            (("_raw_id",), ("_raw_id", "_data"), ("_data", "_raw_id")),
        )
        if not self.key:
            raise DeclarationError(f"Stream {self.name!r} has no key field")
        if undeclared := [
            name for name in self.version_names if name not in self.names
        ]:
            raise DeclarationError(
                f"Stream {self.name!r} does not declare {undeclared}"
            )
        name_counts = Counter(name.lower() for name in (*self.names, *SYSTEM_COLUMNS))
        if duplicates := [name for name, count in name_counts.items() if count > 1]:
            raise DeclarationError(
                f"Stream {self.name!r} has columns that differ at most in case: {duplicates}"
            )

    @property
    def names(self) -> tuple[str, ...]:
        """The declared field names, in column order."""
        return tuple(field.name for field in self.fields)

    @property
    def version_names(self) -> tuple[str, ...]:
        """The names of the key, cursor and tiebreaker fields, which together identify a record version."""
        return tuple(dict.fromkeys((*self.key, self.cursor, *self.tie_fields)))

    @property
    def version_digest(self) -> str:
        """A short hash of the settings that determine a record's key, rank and delete flag."""
        types = [self.field(name).type for name in self.version_names]
        ordering = (
            self.key,
            self.cursor,
            self.null_cursor,
            self.tie_fields,
            self.tie_break,
        )
        return hashlib.sha256(
            repr((ordering, types, self.delete_marker, self.rules)).encode()
        ).hexdigest()[:12]

    @property
    def content_names(self) -> tuple[str, ...]:
        """The declared field names, excluding the key and cursor."""
        return tuple(
            name for name in self.names if name not in (*self.key, self.cursor)
        )

    @property
    def key_columns(self) -> list[str]:
        """The primary key column names, quoted for `select`, `groupBy` and window specs."""
        return [quoted(name) for name in self.key]

    @property
    def final_schema(self) -> StructType:
        """The declared fields followed by `_meta`, `_raw_id` and `_extracted_at`."""
        return StructType([*(field.stored for field in self.fields), *SYSTEM_SCHEMA])

    def field(self, name: str) -> Field:
        """Return the declared field with the given name (case-sensitive)."""
        return self.fields[self.names.index(name)]

    def with_field(self, field: Field) -> "StreamSpec":
        """Return a copy of the spec with `field` replacing the field of the same name, or appended if it is new."""
        fields_by_name = {declared.name: declared for declared in (*self.fields, field)}
        return replace(self, fields=tuple(fields_by_name.values()))
