"""Maintenance and repair operations for a stream's tables."""

import json
import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, lit, when

from keyfold.columns import RAW_COLUMNS, RECORD_COLUMNS, SYSTEM_COLUMNS, is_pending
from keyfold.errors import DeclarationError, IncompleteRawError
from keyfold.functions.ids import random_id
from keyfold.functions.payloads import as_json_string, compact_json
from keyfold.operators.keys import with_key_error_reason
from keyfold.operators.records import (
    as_pending,
    deduplicate_records,
    build_error_meta,
    fallible_field_names,
    get_field_parser,
    has_field_error,
    mark_loaded,
    select_pending,
    select_settled,
    select_tombstones,
    type_records,
)
from keyfold.operators.versions import drop_superseded
from keyfold.operators.winners import get_winner_selector
from keyfold.runtime import cached, discarding_intermediates, materialize
from keyfold.sources.files import FileSet
from keyfold.sources.table import Table
from keyfold.sources.warehouse import StreamTables
from keyfold.spec import STORED_TYPES, Field, StreamSpec

_log = logging.getLogger(__name__)

_Selection = Callable[[DataFrame, StreamSpec], DataFrame]

# Metadata key on both tables: the raw version whose pending records were last appended.
_APPENDED_FROM = "appended_from_raw_version"
# Metadata key on the raw table: live records extracted before this date have been deleted.
_EXPIRED_BEFORE = "expired_before"


def append_typed(tables: StreamTables, now: datetime | None = None) -> None:
    """Append pending records to the final table as typed rows, without deduplication, and mark them as loaded.

    Unlike a merge, an append is not idempotent. Both tables therefore record the processed raw version.
    If the versions differ, the run first marks the interrupted run's records as loaded.
    """
    last_appended_version = tables.final.snapshot().notes.get(_APPENDED_FROM)
    if last_appended_version != tables.raw.snapshot().notes.get(_APPENDED_FROM):
        _mark_version_loaded(tables.raw, last_appended_version, now)
    raw = tables.raw.snapshot()
    typed_df = type_records(
        select_pending(tables.pending_files(raw).rows_to_parse()), tables.spec
    )
    tables.final.publish(
        tables.final.draft(typed_df), notes={_APPENDED_FROM: raw.version}
    )
    _mark_version_loaded(tables.raw, raw.version, now)


def _mark_version_loaded(raw: Table, version: int, now: datetime | None) -> None:
    version_files = set(raw.snapshot(version).files)
    stale_files = (
        raw.snapshot().only(lambda file: file in version_files).holding(select_pending)
    )
    raw.publish(
        raw.draft(mark_loaded(stale_files.rows, now)),
        stale_files,
        notes={_APPENDED_FROM: version},
    )


def quarantine_pending(tables: StreamTables) -> None:
    """Move pending records with missing keys from raw to quarantine so they no longer block the stream."""
    batch = tables.pending_files(tables.raw.snapshot())
    validated_df = with_key_error_reason(
        select_pending(batch.rows_to_parse()), tables.spec
    )
    with cached(validated_df.filter("reason IS NOT NULL")) as rejected_df:
        if rejected_df.count():
            tables.set_aside(rejected_df)
            retained_df = (
                validated_df.filter("reason IS NULL")
                .drop("reason")
                .union(batch.rows.filter(~is_pending()))
            )
            tables.raw.publish(tables.raw.draft(retained_df), batch)


def release_quarantine(
    tables: StreamTables, repair: Callable[[Column], Column] = lambda payload: payload
) -> None:
    """Apply `repair` to quarantined payloads and move records with valid keys back to raw as pending.

    Without `repair`, this releases records that are valid under an updated stream spec. Raw is written first:
    after a crash between the two writes, a retry releases the records again and the merge deduplicates them.
    """
    snapshot = tables.quarantine.snapshot()
    repaired_df = snapshot.rows.selectExpr(
        "struct(*) AS _held", *RECORD_COLUMNS
    ).withColumn("_data", repair(col("_data")))
    with cached(with_key_error_reason(repaired_df, tables.spec)) as df:
        tables.raw.append(as_pending(df.filter("reason IS NULL")))
        tables.quarantine.publish(
            tables.quarantine.draft(df.filter("reason IS NOT NULL").select("_held.*")),
            snapshot,
        )


def rebuild_final(tables: StreamTables, force: bool = False) -> int:
    """Rebuild the final table from raw alone, using the current stream spec. Raw is not modified.

    Returns the number of records skipped for missing keys. After `expire_raw`, a rebuild would lose
    the rows of expired records, so it raises `IncompleteRawError` unless `force` is set.
    """
    selector = get_winner_selector(tables.spec)
    raw = tables.raw.snapshot()
    if (expired_before := raw.notes.get(_EXPIRED_BEFORE)) and not force:
        raise IncompleteRawError(
            f"{tables.spec.name}: raw records from before {expired_before} have expired, and a rebuild would lose "
            "their rows; backfill instead, or force it"
        )
    with discarding_intermediates(tables.spark):
        winners = materialize(
            selector.winners(selector.from_raw(as_pending(raw.rows_to_parse())))
        )
        skipped = winners.filter("NOT _is_keyed").count()
        tables.create().final.overwrite(
            selector.final_rows(winners), tables.spec.final_schema
        )
    _log.log(
        logging.WARNING if skipped else logging.INFO,
        "%s: skipped %d keyless records",
        tables.spec.name,
        skipped,
    )
    return skipped


def dedupe_final(tables: StreamTables) -> DataFrame:
    """Keep only the latest row per key. Returns the retained rows with each key's `removed_rows` count."""
    final = tables.final.snapshot()
    deduplicated_files = tables.final.draft(drop_superseded(final.rows, tables.spec))
    tables.final.publish(deduplicated_files, final)
    return deduplicated_files.rows


def backfill_column(
    tables: StreamTables, field: Field
) -> tuple[StreamTables, DataFrame]:
    """Add a field or change its type, and backfill its column from the raw payloads.

    Returns the tables with the updated spec, and the new rows with a `backfill` status column: `filled`,
    `absent`, `invalid` or `no_raw`. A row whose raw record no longer exists keeps its old value, if any,
    parsed like a source value: 12.0 is a valid integer, while 12.5 records an error in `_meta`.
    """
    if field.name in tables.spec.version_names:
        raise DeclarationError(
            f"Retyping {field.name!r} can change which record wins; rebuild the final table"
        )
    spec = tables.spec.with_field(field)
    final = tables.final.snapshot()
    parser = get_field_parser(spec, (*fallible_field_names(spec), field.name))
    stored_df = deduplicate_records(final.rows).selectExpr(
        "_raw_id", "struct(*) AS _stored"
    )
    payloads_df = deduplicate_records(tables.raw.read().select("_raw_id", "_data"))

    columns = {name: col("_stored")[name] for name in final.schema.names}
    joined_df = stored_df.join(payloads_df, "_raw_id", "left").withColumn(
        "_has_source", expr("_data IS NOT NULL")
    )
    has_source = col("_has_source")
    old_meta = columns["_meta"]
    if field.name in columns:
        old_payload = _build_payload(columns[field.name], tables.spec.field(field.name))
        joined_df = joined_df.withColumn("_data", coalesce("_data", old_payload))
    error_flags = {name: has_field_error(old_meta, name) for name in spec.names} | {
        field.name: lit(True)
    }
    fallback_meta = when(
        parser.is_invalid[field.name], build_error_meta(spec, error_flags)
    ).otherwise(old_meta)
    columns["_meta"] = when(has_source, parser.meta).otherwise(fallback_meta)
    columns[field.name] = parser.value[field.name]
    columns["backfill"] = (
        when(~has_source, "no_raw")
        .when(parser.text[field.name].isNull(), "absent")
        .when(parser.is_invalid[field.name], "invalid")
        .otherwise("filled")
    )
    backfilled_df = parser(joined_df).select(
        [value.alias(name) for name, value in columns.items()]
    )
    new_files = tables.final.draft(backfilled_df, spec.final_schema)
    tables.final.publish(
        new_files, final, schema=spec.final_schema, only_after=final.version
    )
    return replace(tables, spec=spec), new_files.rows


def backfill_declared(tables: StreamTables) -> list[str]:
    """Migrate the final table to its spec by backfilling each new or retyped field. Returns their names."""
    stored_types = {
        column.name: column.dataType
        for column in tables.final.snapshot().schema[: -len(SYSTEM_COLUMNS)]
    }
    if tuple(stored_types) != tables.spec.names[: len(stored_types)]:
        raise DeclarationError(
            f"{tables.spec.name}: a backfill cannot drop or move columns; declare new fields last"
        )
    changed_fields = [
        field
        for field in tables.spec.fields
        if stored_types.get(field.name) != field.stored.dataType
    ]
    spark_to_field_type = {
        column_type: name for name, column_type in reversed(STORED_TYPES.items())
    }
    stored_fields = [
        (
            replace(field, type=spark_to_field_type[stored_types[field.name]])
            if field in changed_fields
            else field
        )
        for field in tables.spec.fields[: len(stored_types)]
    ]
    tables = replace(tables, spec=replace(tables.spec, fields=stored_fields))
    for field in changed_fields:
        tables, _ = backfill_column(tables, field)
    return [field.name for field in changed_fields]


def _build_payload(value: Column, field: Field) -> Column:
    """Serialize a stored value as a single-field JSON payload."""
    json_value = as_json_string(value.cast("string"))
    if field.type not in ("string", "timestamp"):
        json_value = coalesce(compact_json(value.cast("string")), json_value)
    return concat(lit(f"{{{json.dumps(field.name)}:"), json_value, lit("}"))


def regenerate_raw_ids(raw: Table) -> DataFrame:
    """Assign new IDs to pending rows to avoid collisions if the same file is loaded again.

    Only files with pending rows are rewritten. Returns the whole table with each row's `old_raw_id`
    and a `changed` flag.
    """
    snapshot = raw.snapshot()
    stale_files = snapshot.holding(select_pending)

    def with_old_id(df: DataFrame) -> DataFrame:
        return df.selectExpr("_raw_id AS old_raw_id", *RAW_COLUMNS)

    new_id = when(is_pending(), random_id()).otherwise(col("_raw_id"))
    new_files = raw.draft(with_old_id(stale_files.rows).withColumn("_raw_id", new_id))
    raw.publish(new_files, stale_files)
    unchanged_df = with_old_id(snapshot.without(stale_files).rows)
    return new_files.rows.union(unchanged_df).withColumn(
        "changed", expr("old_raw_id != _raw_id")
    )


def expire_raw(tables: StreamTables, today: date, retention_days: int) -> None:
    """Delete loaded live records extracted more than `retention_days` ago.

    Pending records and tombstones are retained regardless of age, so later merges produce the same
    final table. Only files with expired records are rewritten, and if raw is partitioned by day, only
    expired partitions are read. Once records have been deleted, `rebuild_final` fails unless forced.
    """
    cutoff_date = today - timedelta(days=retention_days)
    _remove_expired(
        tables,
        cutoff_date,
        select_settled,
        select_tombstones,
        {_EXPIRED_BEFORE: str(cutoff_date)},
    )


def purge_tombstones(tables: StreamTables, today: date, retention_days: int) -> None:
    """Delete loaded tombstones extracted more than `retention_days` ago.

    Every merge reads all tombstones, so purging bounds that cost. The trade-off is that an older update arriving
    after the purge resurrects its deleted key; `history.evaluate_tombstone_retention` measures that risk.
    """
    _remove_expired(
        tables,
        today - timedelta(days=retention_days),
        select_tombstones,
        select_settled,
        {},
    )


def _remove_expired(
    tables: StreamTables,
    cutoff_date: date,
    delete_filter: _Selection,
    retain_filter: _Selection,
    notes: dict[str, str],
) -> None:
    """Delete loaded rows before `cutoff_date` that match `delete_filter`. `retain_filter` must be its complement."""
    cutoff = cutoff_date.isoformat()
    is_expired = expr(
        f"_loaded_at IS NOT NULL AND _extracted_at < TIMESTAMP_NTZ '{cutoff}'"
    )
    candidate_files = tables.raw.snapshot().of_days(lambda day: day < cutoff)
    new_files = replaced_files = FileSet(tables.spark, candidate_files.schema)
    for select_files, draft in (
        (tables.keyed_files, tables.draft_keyed),
        (tables.loose_files, tables.raw.draft),
    ):
        stale = select_files(candidate_files).holding(
            lambda df: delete_filter(df.filter(is_expired), tables.spec)
        )
        if stale.files:
            retained_df = retain_filter(
                stale.rows.filter(is_expired), tables.spec
            ).union(stale.rows.filter(~is_expired))
            new_files = new_files.plus(draft(retained_df))
            replaced_files = replaced_files.plus(stale)
    if replaced_files.files:
        tables.raw.publish(new_files, replaced_files, notes=notes)
