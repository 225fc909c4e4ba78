"""Jobs that run a source's syncs against stored tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from keyfold.operators import history
from keyfold.plans import maintenance, merge, sync
from keyfold.queries.inputs import (
    RUN_TIME,
    USERS,
    load,
    new_warehouse,
    scan,
    load_users_tables,
)
from keyfold.runtime import create_local_df
from keyfold.sources.warehouse import StreamTables
from keyfold.spec import CastRules


def sync_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all syncs and return the final table. A run is rejected if any pending record is missing its key."""
    tables = new_warehouse(spark).stream(USERS)
    sync.sync_feed(tables, scan(spark, data_dir, "users_feed"))
    return tables.final.read()


def sync_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key validation result and the output tables' row counts after each sync."""
    tables = new_warehouse(spark).stream(USERS)
    report_rows = []
    for run in sync.run_syncs(tables, scan(spark, data_dir, "users_feed")):
        counts = tables.counts().drop("quarantined").first()
        report_rows.append(
            (
                run.sync_no,
                run.appended.rows.count(),
                run.missing_keys,
                run.succeeded,
                *counts,
            )
        )
    schema = """sync_no bigint, appended bigint, missing_keys bigint, succeeded boolean,
                raw_rows bigint, pending_rows bigint, final_rows bigint, error_rows bigint"""
    return create_local_df(spark, report_rows, schema)


def _synced_with_quarantine(spark: SparkSession, data_dir: str) -> StreamTables:
    tables = new_warehouse(spark).stream(USERS)
    sync.sync_feed(tables, scan(spark, data_dir, "users_feed"), keyless="quarantine")
    return tables


def sync_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all syncs and return the final table, quarantining keyless records so they do not block a run."""
    return _synced_with_quarantine(spark, data_dir).final.read()


def out_of_order_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the feed and return the deleted ids, with counts of the stale updates ignored after each delete."""
    raw_df = _synced_with_quarantine(spark, data_dir).raw.read()
    return history.count_updates_blocked_by_deletes(
        load(spark, data_dir, "users_feed"), raw_df, USERS
    )


def reinsert_after_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the feed and return the rows that were reinserted by a version newer than their tombstone."""
    final_df = _synced_with_quarantine(spark, data_dir).final.read()
    return history.find_restored_rows(
        load(spark, data_dir, "users_feed"), final_df, USERS
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the stored tables, reload them from the feed and return the new final table."""
    tables = load_users_tables(spark, data_dir)
    sync.full_refresh(tables, scan(spark, data_dir, "users_feed"), RUN_TIME)
    return tables.final.read()


def relaxed_json_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a relaxed JSON source, truncating fractional values in integer fields instead of reporting errors."""
    tables = new_warehouse(spark).stream(
        replace(USERS, rules=CastRules(fractions="truncate"))
    )
    sync.sync_relaxed_json(tables, load(spark, data_dir, "users_relaxed"), RUN_TIME)
    return tables.final.read()


def sync_typed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync an already typed events table and return the latest event per user and event type."""
    events = scan(spark, data_dir, "events")
    key_columns = ("user_id", "event_type")
    return sync.sync_typed_table(
        new_warehouse(spark), "events", events, key_columns, "ts", RUN_TIME
    ).final.read()


def append_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's payloads to the stored raw table with new raw ids and return the full table."""
    tables = load_users_tables(spark, data_dir, final=False)
    sync.append_payloads(tables, scan(spark, data_dir, "users_feed"), RUN_TIME)
    return tables.raw.read()


def quarantine_keyless_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into raw and quarantine tables and return the quarantined records with rejection reasons."""
    warehouse = new_warehouse(spark)
    quarantine_table = warehouse.table("feed_quarantine")
    sync.append_keyed_records(
        warehouse.stream(USERS), scan(spark, data_dir, "users_feed"), quarantine_table
    )
    return quarantine_table.read()


def repair_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unwrap and merge quarantined payloads that arrived inside a JSON array, then return the final table."""
    tables = new_warehouse(spark).stream(USERS)
    sync.full_refresh(tables, scan(spark, data_dir, "users_feed"), RUN_TIME)
    maintenance.release_quarantine(
        tables, lambda payload: regexp_extract(payload, r"(?s)\A\[(.*)\]\z", 1)
    )
    merge.merge_pending(tables, RUN_TIME)
    return tables.final.read()
