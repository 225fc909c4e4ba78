"""Streaming jobs that replay the input tables. Each job returns its output once all input is processed."""

from pyspark.sql import DataFrame, SparkSession

from keyfold.plans.connection import count_streams
from keyfold.queries.inputs import (
    USERS,
    load_feed_catalog,
    load_stream,
    new_run,
    new_warehouse,
    scan,
)
from keyfold.streaming import monitor, sync
from keyfold.streaming.replay import build_range_predicates, replay_in_order


def sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge the feed into the final table, with no cutoff for late-arriving records."""
    tables = new_warehouse(spark).stream(USERS)
    sync.sync_stream(
        tables, load_stream(spark, data_dir, "users_feed", batches=3), new_run(spark)
    )
    return tables.final.read()


def stream_append_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the at-least-once feed into a raw table partitioned by day, deduplicating by raw id."""
    tables = new_warehouse(spark).stream(USERS)
    sync.land_stream(
        tables, load_stream(spark, data_dir, "users_feed", batches=3), new_run(spark)
    )
    return tables.raw.read()


def stream_catalog_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the multi-stream feed into one typed table per declared stream and return per-stream row counts."""
    warehouse = new_warehouse(spark)
    feed = load_stream(spark, data_dir, "streams_feed", batches=2)
    streams = sync.sync_catalog_stream(
        warehouse, load_feed_catalog(spark, data_dir), feed, new_run(spark)
    )
    counts = count_streams(warehouse, streams)
    return counts.select(
        "stream_name", "quarantined", "raw_rows", "final_rows", "error_rows"
    )


def stream_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an insert, update or delete event for each incoming record that changes the current row for its id.

    Records arrive ordered by `sync_no`, `_extracted_at` and `_raw_id`. Applying the events in that order to
    an empty table reproduces the final table.
    """
    warehouse = new_warehouse(spark)
    run = new_run(spark)
    feed = scan(spark, data_dir, "users_feed")
    tables = warehouse.stream(USERS)
    events_table = warehouse.table("users_events")
    for stream in replay_in_order(feed, build_range_predicates(feed, "sync_no", 2)):
        sync.sync_stream_with_events(
            tables, stream, run, events_table, arrival=["sync_no"]
        )
    return events_table.read()


def stream_type_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incoming records to their declared types and append every version, with its errors, to a change log."""
    feed = load_stream(spark, data_dir, "users_feed", batches=1)
    run = new_run(spark)
    changes, _ = monitor.log_typed_records(feed, USERS, run, f"{run.folder}/log")
    return changes


def stream_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, deletes, missing keys and cast errors per extraction hour, updating on each micro-batch."""
    return monitor.count_errors_by_hour(
        load_stream(spark, data_dir, "users_raw", batches=2), USERS, new_run(spark)
    )
