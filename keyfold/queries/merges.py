"""Jobs that merge the users stream's stored raw table into its final table."""

from contextlib import suppress
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from keyfold.errors import RunStopped
from keyfold.operators import keys, records, versions
from keyfold.plans import maintenance, merge, sync
from keyfold.queries.inputs import RUN_TIME, USERS, load, scan, load_users_tables
from keyfold.runtime import create_local_df


def type_and_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main merge job and return the final table: the latest typed row for each non-deleted id."""
    tables = load_users_tables(spark, data_dir)
    merge.type_and_dedupe(tables, RUN_TIME)
    return tables.final.read()


def compact_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main merge job and return the compacted raw table.

    The table retains the latest record per id, including tombstones, with every row marked as loaded.
    """
    tables = load_users_tables(spark, data_dir)
    merge.type_and_dedupe(tables, RUN_TIME)
    return tables.raw.read()


def merge_touched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge only the ids that have pending records and report the action taken for each."""
    return merge.merge_touched_keys(
        load_users_tables(spark, data_dir), RUN_TIME, keyless="quarantine"
    )


def recover_failed_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a merge between its two commits, then recover from persisted state an hour later.

    Returns the final table with the `_loaded_at` timestamp of each row's raw record.
    """
    tables = load_users_tables(spark, data_dir)
    with suppress(RunStopped):
        merge.type_and_dedupe(
            tables, RUN_TIME, keyless="quarantine", should_stop=lambda: True
        )
    tables = tables.reopen()
    merge.type_and_dedupe(tables, RUN_TIME + timedelta(hours=1), keyless="quarantine")
    loaded_at_df = tables.raw.read().select("_raw_id", "_loaded_at")
    return (
        tables.final.read()
        .join(loaded_at_df, "_raw_id", "left")
        .select(*USERS.final_schema.names, "_loaded_at")
    )


def drain_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending records in weekly batches and report row counts after each commit."""
    weekly_stats = sync.drain_backlog(load_users_tables(spark, data_dir))
    rows = [(round_no, *stats) for round_no, stats in enumerate(weekly_stats, start=1)]
    schema = "round_no bigint, week_start date, taken_rows bigint, pending_rows bigint, final_rows bigint"
    return create_local_df(spark, rows, schema)


def append_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the typed pending records to the final table, keeping every version."""
    tables = load_users_tables(spark, data_dir)
    maintenance.append_typed(tables, RUN_TIME)
    return tables.final.read()


def count_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the key check: count pending records and those whose missing primary key would fail a merge."""
    return keys.count_missing_keys(load(spark, data_dir, "users_raw"), USERS)


def apply_cdc_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the delete step: return the stored rows of ids not deleted by a newer, loaded tombstone."""
    loaded_df = load(spark, data_dir, "users_raw").filter("_loaded_at IS NOT NULL")
    return versions.apply_cdc_deletes(
        scan(spark, data_dir, "users_stored"), loaded_df, USERS
    )


def mark_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the last step: return the raw table with `_loaded_at` set on its pending rows."""
    return records.mark_loaded(scan(spark, data_dir, "users_raw"), RUN_TIME)
