"""Streaming ingestion into the raw and final tables.

State is stored in the tables, not in the streaming query, so it is not bounded by executor memory and
batch jobs can share it. Every step is idempotent, so restarts and redeliveries do not affect the result.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from keyfold.columns import RECORD_COLUMNS, extracted_day, quoted
from keyfold.operators.history import build_change_events
from keyfold.operators.records import as_pending, deduplicate_records, select_tombstones
from keyfold.operators.versions import select_key_versions
from keyfold.plans.bulk import load_dump
from keyfold.plans.connection import UNROUTED, create_tables, merge_routed, with_route
from keyfold.plans.merge import merge_pending
from keyfold.runtime import discarding_intermediates
from keyfold.sources.catalog import Catalog
from keyfold.sources.dumps import Dialect
from keyfold.sources.folders import escape_glob
from keyfold.sources.table import Table
from keyfold.sources.warehouse import StreamTables, Warehouse
from keyfold.streaming.inbox import DEFAULT_ROUTE, Batch, StreamRun, consume
from keyfold.streaming.replay import UNLIMITED_FILE_AGE

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _merge_batch(tables: StreamTables, batch: Batch) -> None:
    tables.raw.publish(batch.files.part(DEFAULT_ROUTE))
    merge_pending(tables, keyless="quarantine")


def sync_stream(tables: StreamTables, records: DataFrame, run: StreamRun) -> None:
    """Merge each micro-batch of a record stream. Records without a key are quarantined and do not fail the query."""
    tables.create()
    consume(
        records.select(*RECORD_COLUMNS), run, lambda batch: _merge_batch(tables, batch)
    )


def land_stream(tables: StreamTables, records: DataFrame, run: StreamRun) -> None:
    """Append an at-least-once stream to the raw table as pending records, deduplicated by raw id.

    Duplicates share an extraction time, so each batch is checked only against the raw table's matching
    day partitions. This needs no streaming state and handles duplicates that arrive arbitrarily late.
    """
    tables.create(by_day=True)

    def append_new_records(batch: Batch) -> None:
        batch_days = {
            day.isoformat()
            for (day,) in batch.files.rows.select(extracted_day()).distinct().collect()
        }
        existing_df = tables.raw.snapshot().of_days(lambda day: day in batch_days).rows
        tables.raw.append(
            as_pending(
                deduplicate_records(batch.files.rows).join(
                    existing_df, "_raw_id", "left_anti"
                )
            )
        )

    consume(records.select(*RECORD_COLUMNS), run, append_new_records)


def sync_stream_with_events(
    tables: StreamTables,
    records: DataFrame,
    run: StreamRun,
    events: Table,
    arrival: Sequence[str] = (),
) -> None:
    """Like `sync_stream`, but also append a change event to `events` for every insert, update and delete.

    Within a batch, records are ordered by the `arrival` columns, then by extraction time. Each
    batch's events are published exactly once, before the batch is merged.
    """
    spec = tables.spec
    tables.create()
    schema = records.select(
        lit("").alias("action"), lit("").alias("old_raw_id"), *arrival
    ).schema
    events.create(StructType([schema[0], *spec.final_schema, *schema[1:]]))

    def publish_then_merge(batch: Batch) -> None:
        loaded_df = tables.batch_files(tables.raw.snapshot()).rows.filter(
            "_loaded_at IS NOT NULL"
        )
        live_df = tables.final.read().selectExpr(
            *map(quoted, spec.version_names),
            "false AS is_tombstone",
            "_extracted_at",
            "_raw_id"
        )
        current_df = select_key_versions(
            select_tombstones(loaded_df, spec), spec
        ).unionByName(live_df, allowMissingColumns=True)
        with discarding_intermediates(tables.spark):
            events.append(
                build_change_events(current_df, batch.files.rows, spec, arrival),
                once_for=batch.name,
            )
        _merge_batch(tables, batch)

    consume(records.select(*RECORD_COLUMNS, *arrival), run, publish_then_merge)


def sync_dump_folder(
    tables: StreamTables,
    path: str,
    run: StreamRun,
    dialect: Dialect = Dialect(),
    files_per_batch: int = 1000,
) -> None:
    """Watch a folder for dump files, and load and merge each new file once. Source files are left in place.

    The stream contains only the paths of new files. Their contents are read by the bulk loader, which
    can split large files and identify each file's first line. Files may reuse a raw id for different
    records, so the payload is the final tie-breaker. Move a file into the folder only after it is
    fully written. A backlog is processed in batches of `files_per_batch` until no files remain.
    """
    tables = replace(
        tables.create(), spec=replace(tables.spec, tie_break=("_raw_id", "_data"))
    )
    reader = tables.spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    files_df = reader.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, maxFilesPerTrigger=files_per_batch
    )

    def load_and_merge(batch: Batch) -> None:
        paths = [escape_glob(path) for (path,) in batch.files.rows.collect()]
        load_dump(tables, paths, dialect=dialect, once_for=batch.name)
        merge_pending(tables, keyless="quarantine")

    consume(files_df.select("path"), run, load_and_merge)


def sync_catalog_stream(
    warehouse: Warehouse, catalog: Catalog, feed: DataFrame, run: StreamRun
) -> list[StreamTables]:
    """Route a multiplexed stream to the tables of each valid catalog stream, and return those tables.

    Records without a key go to their stream's quarantine table. Records from unknown or invalid
    streams go to the warehouse's `unrouted` table.
    """
    streams = create_tables(warehouse, catalog)
    routed_df = with_route(feed, catalog)
    unrouted_table = warehouse.table("unrouted").create(routed_df.drop("route").schema)

    def dispatch(batch: Batch) -> None:
        unrouted_part = batch.files.part(UNROUTED)
        if unrouted_part.files:
            unrouted_table.append_new(unrouted_part.rows)
        merge_routed(streams, batch.files, "quarantine")

    consume(routed_df, run, dispatch)
    return streams
