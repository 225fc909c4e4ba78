"""Merge conflict resolution: compare raw records with stored rows and select one winner per key.

Both kinds of *candidate* share one schema, whose column names cannot collide with declared fields:

* `_key0`, ..., `_cursor`, `_tie0`, ..., `_raw_id`, `_extracted_at`, `_is_keyed` and `_is_tombstone`;
* `_data`, `_loaded_at` and `_cursor_is_invalid`, populated for a raw record;
* `_stored`, the full typed row, populated for a row of the final table.

Records are ranked before their payloads are cast. Most versions are superseded, so most are never fully typed.
A *keyed row* is a raw row that a merge stored together with its key, cursor and delete flag, so
later merges do not need to parse them again.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import BooleanType, StructField, StructType

from keyfold.columns import RAW_COLUMNS, RAW_SCHEMA, quoted
from keyfold.operators.records import (
    as_pending,
    build_error_meta,
    get_field_parser,
    may_be_in_batch_sql,
)
from keyfold.operators.versions import keep_max_per_group, version_order
from keyfold.runtime import cache_per_context
from keyfold.spec import StreamSpec


class WinnerSelector:
    """Builds merge candidates for one stream, selects the winners and converts them back to table rows."""

    def __init__(self, spec: StreamSpec):
        self._spec = spec
        self.key = [f"_key{i}" for i in range(len(spec.key))]
        self.ties_on_payload = "_data" in spec.tie_break
        self._ties = [f"_tie{i}" for i in range(len(spec.tie_fields))]
        aliases = (*self.key, "_cursor", *self._ties)
        self._field_in = dict(
            zip(aliases, (*spec.key, spec.cursor, *spec.tie_fields), strict=True)
        )
        version_fields = (
            StructField(alias, spec.field(name).stored.dataType)
            for alias, name in self._field_in.items()
        )
        flag_fields = (
            StructField(flag, BooleanType())
            for flag in ("_cursor_is_invalid", "_is_tombstone")
        )
        self.keyed_schema = StructType([*RAW_SCHEMA, *version_fields, *flag_fields])

    @cached_property
    def _record_columns(self) -> list[Column]:
        parser = get_field_parser(self._spec, self._spec.version_names)
        return [
            *(
                parser.value[name].alias(alias)
                for alias, name in self._field_in.items()
            ),
            parser.is_invalid[self._spec.cursor].alias("_cursor_is_invalid"),
            parser.is_keyed.alias("_is_keyed"),
            parser.is_tombstone.alias("_is_tombstone"),
            *map(col, RAW_COLUMNS),
            lit(None).cast(self._spec.final_schema).alias("_stored"),
        ]

    @cached_property
    def _keyed_columns(self) -> list[Column]:
        exprs = (
            *self._field_in,
            "_cursor_is_invalid",
            "true AS _is_keyed",
            "_is_tombstone",
            *RAW_COLUMNS,
        )
        return [
            *map(expr, exprs),
            lit(None).cast(self._spec.final_schema).alias("_stored"),
        ]

    @cached_property
    def _final_columns(self) -> list[Column]:
        """The columns of a winner's typed row, reusing the key and cursor already parsed for ranking."""
        spec, stored = self._spec, col("_stored")
        parser = get_field_parser(spec, spec.content_names)
        is_invalid = {
            spec.cursor: col("_cursor_is_invalid"),
            **dict.fromkeys(spec.key, lit(False)),
        }
        parsed = {
            **dict(
                zip(
                    (spec.cursor, *spec.key),
                    map(col, ("_cursor", *self.key)),
                    strict=True,
                )
            ),
            **parser.value,
            "_meta": build_error_meta(spec, is_invalid | parser.is_invalid),
            "_raw_id": col("_raw_id"),
            "_extracted_at": col("_extracted_at"),
        }
        is_raw = stored.isNull()
        return [
            when(is_raw, parsed[name]).otherwise(stored[name]).alias(name)
            for name in spec.final_schema.names
        ]

    def from_raw(self, raw: DataFrame, *, all_loaded: bool = False) -> DataFrame:
        """Build candidates from pending records and previously loaded tombstones with a valid key.

        With `all_loaded`, loaded live records are included too. This is required when the payload is a
        tie-breaker: they replace their stored rows, which have no payload to compare.
        """
        if all_loaded:
            return self._parsed(raw).filter("_loaded_at IS NULL OR _is_keyed")
        candidates = self._parsed(raw.filter(may_be_in_batch_sql(self._spec)))
        return candidates.filter("_loaded_at IS NULL OR _is_keyed AND _is_tombstone")

    def from_keyed(self, keyed_rows: DataFrame) -> DataFrame:
        """Build candidates from keyed rows: only tombstones, or all rows if the payload is a tie-breaker."""
        is_keyed = " AND ".join(f"{alias} IS NOT NULL" for alias in self.key)
        candidates = keyed_rows.filter(
            is_keyed if self.ties_on_payload else f"{is_keyed} AND _is_tombstone"
        )
        return candidates.select(self._keyed_columns)

    def keyed(self, raw: DataFrame) -> DataFrame:
        """Convert raw rows to keyed rows, without filtering."""
        return self._parsed(raw).selectExpr(*self.keyed_schema.names)

    def _parsed(self, raw: DataFrame) -> DataFrame:
        return get_field_parser(self._spec, self._spec.version_names)(raw).select(
            self._record_columns
        )

    def from_final(self, final: DataFrame) -> DataFrame:
        """Build candidates from final table rows, treating them all as live."""
        return final.selectExpr(
            *(f"{quoted(name)} AS {alias}" for alias, name in self._field_in.items()),
            "false AS _cursor_is_invalid",
            "true AS _is_keyed",
            "false AS _is_tombstone",
            "_raw_id",
            "CAST(NULL AS STRING) AS _data",
            "_extracted_at",
            "CAST(NULL AS TIMESTAMP_NTZ) AS _loaded_at",
            "struct(*) AS _stored",
        )

    @property
    def declared_key(self) -> list[Column]:
        """A candidate's key columns, aliased to their declared names."""
        return [
            col(alias).alias(name)
            for alias, name in zip(self.key, self._spec.key, strict=True)
        ]

    def winners(self, candidates: DataFrame) -> DataFrame:
        """Return the latest candidate for each key, plus every distinct keyless record.

        On an exact tie, a raw record takes precedence over the stored row, which may have been edited, and
        a loaded record takes precedence over its redelivered duplicate.
        """
        group_cols = [
            *self.key,
            expr("IF(_is_keyed, NULL, struct(_raw_id, _extracted_at, _data))"),
        ]
        order = version_order(self._spec, expr("_cursor"), fields=self._ties)
        return keep_max_per_group(
            candidates,
            group_cols,
            [*order, expr("_stored IS NULL"), expr("_loaded_at")],
        )

    def final_rows(self, winners: DataFrame) -> DataFrame:
        """Return the typed rows of the live winners. Keys whose winner is a tombstone are omitted."""
        live_winners = winners.filter("_is_keyed AND NOT _is_tombstone")
        return get_field_parser(self._spec, self._spec.content_names)(
            live_winners
        ).select(self._final_columns)

    def winning_records(self, winners: DataFrame) -> DataFrame:
        """Return the winning raw records, including tombstones, as keyed rows with their raw columns intact."""
        return winners.filter("_is_keyed AND _stored IS NULL").selectExpr(
            *self.keyed_schema.names
        )

    def raw_rows(self, winners: DataFrame, keyed_rows: DataFrame) -> DataFrame:
        """Return each winner's keyed row: the existing one for a stored row or redelivery, else the record's own."""
        join_keys = [*self.key, "_raw_id"]
        joined = winners.filter("_is_keyed").join(
            keyed_rows.selectExpr(*join_keys, "struct(*) AS _old"), join_keys, "left"
        )
        use_existing = "_stored IS NOT NULL OR _old._data = _data AND _old._extracted_at = _extracted_at"
        columns = (
            f"IF({use_existing}, _old.{name}, {name}) AS {name}"
            for name in self.keyed_schema.names
        )
        return joined.filter("_stored IS NULL OR _old IS NOT NULL").selectExpr(*columns)

    def records_named_by(self, winners: DataFrame, raw: DataFrame) -> DataFrame:
        """Look up the raw records that winning stored rows reference by raw id, and give them those rows' keys.

        Works on tables in any state. Duplicates are removed after the join. If different records share an id, the
        one matching the row's version is preferred. Records that are winners themselves are not returned again.
        """
        spec = self._spec
        parser = get_field_parser(self._spec, self._spec.version_names)
        id_has_raw_winner = (
            "bool_or(_stored IS NULL) OVER (PARTITION BY _raw_id) AS _id_has_won"
        )
        references = winners.filter("_is_keyed").selectExpr(
            "_raw_id",
            *self._field_in,
            "_extracted_at AS _typed_at",
            "_stored IS NOT NULL AS _is_stored",
            id_has_raw_winner,
        )
        matched = raw.join(references.filter("_is_stored"), "_raw_id")
        matched = parser(
            matched.filter(f"NOT (_id_has_won AND ({may_be_in_batch_sql(spec)}))")
        )
        version_matches = [
            parser.value[name].eqNullSafe(col(alias))
            for alias, name in self._field_in.items()
        ]
        order = [
            *version_matches,
            expr("_extracted_at = _typed_at"),
            ~parser.is_tombstone,
            col("_loaded_at"),
        ]
        deduped = keep_max_per_group(matched, ["_raw_id", *self.key], order)
        return deduped.selectExpr(
            *RAW_COLUMNS,
            *self._field_in,
            "false AS _cursor_is_invalid",
            "false AS _is_tombstone",
        )


# Cache each stream's selector, since every merge of the stream needs the same expressions.
get_winner_selector = cache_per_context(WinnerSelector)


def current_rows(
    records: DataFrame, spec: StreamSpec, as_of: Column | None = None
) -> DataFrame:
    """Build the final table from these records alone: the typed row of every live winner.

    Keyless records are skipped. With `as_of`, only records whose cursor is at most that value
    are considered, which gives a point-in-time snapshot of the source.
    """
    selector = get_winner_selector(spec)
    candidates = selector.from_raw(as_pending(records)).filter("_is_keyed")
    if as_of is not None:
        candidates = candidates.filter(col("_cursor") <= as_of)
    return selector.final_rows(selector.winners(candidates))
