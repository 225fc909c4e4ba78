"""The jobs against their SQL statements, run by DuckDB on the generated tables."""

import pytest

from keyfold.queries import (
    casts,
    casts_sql,
    connections,
    connections_sql,
    extraction,
    extraction_sql,
    histories,
    histories_sql,
    merges,
    merges_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    syncs,
    syncs_sql,
    upkeep,
    upkeep_sql,
)
from tests.model.data import assert_matches_sql

SQL_BY_JOB = {
    merges.type_and_dedupe: merges_sql.MERGED_FINAL,
    merges.compact_raw: merges_sql.COMPACTED_RAW,
    merges.merge_touched_keys: merges_sql.TOUCHED_KEY_ACTIONS,
    merges.recover_failed_sync: merges_sql.RECOVERED_FINAL,
    merges.drain_backlog: merges_sql.BACKLOG_WEEKS,
    merges.append_typed: merges_sql.APPENDED_FINAL,
    merges.count_missing_keys: merges_sql.MISSING_KEY_COUNT,
    merges.apply_cdc_deletes: merges_sql.UNDELETED_ROWS,
    merges.mark_loaded: merges_sql.STAMPED_RAW,
    syncs.sync_batches: syncs_sql.FINAL_BEFORE_FIRST_KEYLESS,
    syncs.sync_run_report: syncs_sql.SYNC_RUN_COUNTS,
    syncs.sync_with_quarantine: syncs_sql.FINAL_OF_FEED,
    syncs.full_refresh: syncs_sql.FINAL_OF_FEED,
    syncs.out_of_order_delete: syncs_sql.DELETED_KEYS,
    syncs.reinsert_after_delete: syncs_sql.RESTORED_ROWS,
    syncs.repair_quarantine: syncs_sql.FINAL_OF_UNWRAPPED_FEED,
    syncs.quarantine_keyless_records: syncs_sql.QUARANTINE,
    connections.catalog_sync: connections_sql.FINAL_ROWS_OF_ALL_STREAMS,
    connections.validate_keys: connections_sql.KEY_CHECKS,
    connections.undeclared_fields: connections_sql.UNDECLARED_MEMBERS,
    connections.suggest_field_types: connections_sql.SUGGESTED_TYPES,
    connections.composite_key_sync: connections_sql.MEMBERSHIPS_FINAL,
    connections.drop_deleted_rows: connections_sql.DEVICES_FINAL,
    upkeep.write_partitioned_final: upkeep_sql.FINAL_BY_DAY,
    upkeep.write_partitioned_raw: upkeep_sql.RAW_PARTITION_BACKLOG,
    upkeep.expire_raw_partitions: upkeep_sql.UNEXPIRED_RAW,
    upkeep.purge_tombstones: upkeep_sql.UNPURGED_RAW,
    upkeep.drop_superseded: upkeep_sql.DEDUPLICATED_FINAL,
    upkeep.rebuild_final_from_raw: upkeep_sql.REBUILT_FINAL,
    upkeep.add_column_backfill: upkeep_sql.BACKFILLED_FINAL,
    upkeep.retype_column: upkeep_sql.RETYPED_FINAL,
    upkeep.prepare_raw_table: upkeep_sql.ALL_RAW_ROWS,
    upkeep.table_counts: upkeep_sql.TABLE_COUNTS,
    upkeep.reset_tables: upkeep_sql.COUNTS_AROUND_RESET,
    upkeep.export_raw_csv: upkeep_sql.ALL_RAW_ROWS,
    upkeep.bulk_file_audit: upkeep_sql.DUMP_FILE_COUNTS,
    extraction.select_pending: extraction_sql.PENDING_ROWS,
    extraction.select_tombstones: extraction_sql.TOMBSTONE_ROWS,
    extraction.select_batch: extraction_sql.BATCH_ROWS,
    extraction.type_records: extraction_sql.TYPED_BATCH,
    extraction.collect_cast_errors: extraction_sql.ERRORS_PER_RECORD,
    extraction.extract_fields: extraction_sql.FIELD_TEXTS,
    casts.cast_integers: casts_sql.INTEGERS,
    casts.cast_numbers: casts_sql.NUMBERS,
    casts.cast_booleans: casts_sql.BOOLEANS,
    casts.cast_timestamps: casts_sql.TIMESTAMPS,
    casts.cast_json: casts_sql.JSON_VALUES,
    histories.rank_versions: histories_sql.VERSION_RANKS,
    histories.version_history: histories_sql.VERSION_PERIODS,
    histories.state_as_of: histories_sql.PAST_STATE,
    histories.field_changes: histories_sql.CHANGED_FIELDS,
    histories.late_update: histories_sql.LATE_UPDATES,
    histories.sync_change_feed: histories_sql.NET_CHANGES,
    histories.tombstone_retention: histories_sql.RETENTION_OUTCOMES,
    reports.cursor_conflicts: reports_sql.CURSOR_CONFLICTS,
    reports.future_cursor_pins: reports_sql.PINNED_KEYS,
    reports.compare_null_cursor_order: reports_sql.NULL_ORDER_DIFFERENCES,
    reports.resent_payloads: reports_sql.RESENT_PAYLOADS,
    reports.hot_keys: reports_sql.HOTTEST_KEYS,
    reports.reconcile_raw_final: reports_sql.RAW_FINAL_DISAGREEMENTS,
    reports.check_object_columns: reports_sql.NON_OBJECT_ADDRESSES,
    reports.daily_field_quality: reports_sql.DAILY_FIELD_COUNTS,
    reports.nested_path_profile: reports_sql.PATH_COUNTS,
    streams.sync_stream: syncs_sql.FINAL_OF_FEED,
    streams.stream_append_raw: streams_sql.LANDED_RAW,
    streams.stream_catalog_sync: streams_sql.COUNTS_PER_STREAM,
    streams.stream_change_events: streams_sql.CHANGE_EVENTS,
    streams.stream_type_records: streams_sql.TYPED_CHANGE_LOG,
    streams.stream_error_counts: streams_sql.HOURLY_ERROR_COUNTS,
}


@pytest.fixture(scope="module")
def running(start_jobs, sample_data):
    return start_jobs(sample_data.folder)


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(running, sample_data, job):
    assert_matches_sql(running[job].result(), SQL_BY_JOB[job], sample_data.folder)
