"""A connection's catalog: the table that declares its streams, one row per field."""

from collections.abc import Iterable, Mapping
from dataclasses import fields as attributes_of
from dataclasses import replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from keyfold.errors import DeclarationError
from keyfold.runtime import create_local_df
from keyfold.spec import CastRules, Field, StreamSpec

# The catalog is configuration that is held in driver memory and broadcast, so its size is capped.
MAX_CATALOG_FIELDS = 200_000

CATALOG_SCHEMA = """field_id bigint, stream_name string, field_name string, field_type string,
                    is_key boolean, is_cursor boolean, description string"""

# Overrides of the default settings, keyed by stream name.
Settings = Mapping[str, Mapping[str, Any]]
_STREAM_SETTINGS = {"delete_marker", "null_cursor", "tie_break", "tie_fields", "by_day"}
_RULE_SETTINGS = {rule.name for rule in attributes_of(CastRules)}


class CatalogEntry(NamedTuple):
    """A single field declaration. Columns are ordered by ascending `field_id`."""

    field_id: int
    stream_name: str
    field_name: str
    field_type: str
    is_key: bool = False
    is_cursor: bool = False
    description: str | None = None


class Catalog:
    """Validated stream declarations for a connection.

    `rules` apply to all streams. `settings` provide per-stream overrides for `delete_marker`, `null_cursor`,
    `tie_break`, `tie_fields` or `by_day` (see `StreamSpec`), or any of the `CastRules`.

    Attributes:
        specs: the valid streams: those with a key, exactly one cursor, only supported types
            and no duplicate column names (case-insensitive).
        rejected: the validation error for each invalid stream, keyed by stream name.
    """

    def __init__(
        self,
        entries: Iterable[CatalogEntry],
        rules: CastRules = CastRules(),
        settings: Settings | None = None,
    ):
        self.specs: list[StreamSpec] = []
        self.rejected: dict[str, str] = {}
        self._streams: dict[str, list[CatalogEntry]] = {}
        for entry in sorted(entries, key=lambda entry: entry.field_id):
            self._streams.setdefault(entry.stream_name, []).append(entry)
        for name, stream_entries in self._streams.items():
            try:
                self.specs.append(
                    _to_spec(
                        name, stream_entries, rules, (settings or {}).get(name, {})
                    )
                )
            except DeclarationError as error:
                self.rejected[name] = str(error)

    @classmethod
    def from_table(
        cls,
        fields_df: DataFrame,
        rules: CastRules = CastRules(),
        settings: Settings | None = None,
    ) -> "Catalog":
        """Build a catalog from a DataFrame with the columns of `CatalogEntry`."""
        rows = fields_df.selectExpr(*CatalogEntry._fields).take(MAX_CATALOG_FIELDS + 1)
        if len(rows) > MAX_CATALOG_FIELDS:
            raise DeclarationError(
                f"A catalog can declare at most {MAX_CATALOG_FIELDS} fields; split the connection"
            )
        return cls((CatalogEntry(*row) for row in rows), rules, settings)

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        path: str,
        rules: CastRules = CastRules(),
        settings: Settings | None = None,
    ) -> "Catalog":
        """Read a catalog stored as Parquet or, if the path ends in `.json` or `.jsonl`, as JSON Lines."""
        file_format = "json" if path.endswith((".json", ".jsonl")) else "parquet"
        return cls.from_table(
            spark.read.load(path, file_format, CATALOG_SCHEMA, mode="FAILFAST"),
            rules,
            settings,
        )

    def spec(self, name: str) -> StreamSpec:
        """Return a stream's spec, or raise `DeclarationError` with the reason if it is invalid or unknown."""
        for spec in self.specs:
            if spec.name == name:
                return spec
        raise DeclarationError(
            self.rejected.get(name, f"Stream {name!r} is not in the catalog")
        )

    @property
    def stream_names(self) -> list[str]:
        """The names of all declared streams, including invalid ones."""
        return list(self._streams)

    def field_names(self, spark: SparkSession) -> DataFrame:
        """Return the `stream_name` and `field_name` of every entry."""
        rows = (
            (name, entry.field_name)
            for name, stream_entries in self._streams.items()
            for entry in stream_entries
        )
        return create_local_df(spark, rows, "stream_name string, field_name string")

    @property
    def distinct_rules(self) -> list[CastRules]:
        """The distinct cast rules used by the valid streams."""
        return list(dict.fromkeys(spec.rules for spec in self.specs)) or [CastRules()]

    def valid_fields(self, spark: SparkSession) -> DataFrame:
        """Return the fields of valid streams, with `field_type`, `is_key` and `rules_no` (see `distinct_rules`)."""
        rules = self.distinct_rules
        rows = (
            (
                spec.name,
                field.name,
                field.type,
                field.name in spec.key,
                rules.index(spec.rules),
            )
            for spec in self.specs
            for field in spec.fields
        )
        schema = "stream_name string, field_name string, field_type string, is_key boolean, rules_no int"
        return create_local_df(spark, rows, schema)


def _to_spec(
    name: str,
    entries: list[CatalogEntry],
    rules: CastRules,
    settings: Mapping[str, Any],
) -> StreamSpec:
    if unknown_settings := sorted(settings.keys() - _STREAM_SETTINGS - _RULE_SETTINGS):
        raise DeclarationError(
            f"Stream {name!r} has unknown settings: {unknown_settings}"
        )
    cursors = [entry.field_name for entry in entries if entry.is_cursor]
    if len(cursors) != 1:
        raise DeclarationError(
            f"Stream {name!r} needs exactly one cursor, not {len(cursors)}"
        )
    fields = tuple(
        Field(entry.field_name, entry.field_type, entry.description)
        for entry in entries
    )
    key_columns = tuple(entry.field_name for entry in entries if entry.is_key)
    rules = replace(
        rules, **{rule: settings[rule] for rule in settings.keys() & _RULE_SETTINGS}
    )
    options = {
        option: settings[option] for option in settings.keys() & _STREAM_SETTINGS
    }
    return StreamSpec(name, fields, key_columns, cursors[0], rules=rules, **options)
