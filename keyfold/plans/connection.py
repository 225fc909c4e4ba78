"""Connection-level sync: load every stream in a catalog from a single multiplexed feed."""

import logging
import uuid
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from keyfold.columns import RECORD_COLUMNS, SYSTEM_COLUMNS
from keyfold.errors import DeclarationError, MissingKeyError
from keyfold.plans.merge import Keyless, merge_pending
from keyfold.runtime import concurrently, create_local_df
from keyfold.sources.catalog import Catalog
from keyfold.sources.files import FileSet, Layout
from keyfold.sources.warehouse import StreamTables, Warehouse

_log = logging.getLogger(__name__)

# The route for records whose stream has no valid declaration.
UNROUTED = "none"

MergeFailure = MissingKeyError | DeclarationError


def create_tables(
    warehouse: Warehouse, catalog: Catalog, by_day: bool = False
) -> list[StreamTables]:
    """Create any missing tables for each valid stream. Existing tables keep their rows."""
    for name, reason in catalog.rejected.items():
        _log.warning("Skipping stream %r: %s", name, reason)
    return concurrently(
        warehouse.spark,
        *(partial(warehouse.stream(spec).create, by_day) for spec in catalog.specs),
    )


def describe_final_tables(warehouse: Warehouse, catalog: Catalog) -> DataFrame:
    """Return the stored schema of each stream's final table, one row per column."""
    rows = (
        (
            spec.name,
            ordinal,
            column.name,
            column.dataType.simpleString(),
            column.name in SYSTEM_COLUMNS,
            comment,
        )
        for spec in catalog.specs
        for ordinal, column in enumerate(
            warehouse.stream(spec).final.snapshot().schema, start=1
        )
        for comment in [column.metadata.get("comment")]
    )
    schema = "stream_name string, ordinal bigint, column_name string, column_type string, is_system boolean"
    return create_local_df(warehouse.spark, rows, f"{schema}, description string")


def count_streams(warehouse: Warehouse, streams: Sequence[StreamTables]) -> DataFrame:
    """Return one row per stream with the row counts of its stored tables."""
    counts = concurrently(
        warehouse.spark, *(tables.counts().first for tables in streams)
    )
    rows = (
        (tables.spec.name, *row) for tables, row in zip(streams, counts, strict=True)
    )
    schema = "raw_rows bigint, pending_rows bigint, final_rows bigint, error_rows bigint, quarantined bigint"
    return create_local_df(warehouse.spark, rows, f"stream_name string, {schema}")


def with_route(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Add a `route` to each feed record: its stream's index in `catalog.specs`, or `UNROUTED`."""
    route_rows = ((spec.name, str(i)) for i, spec in enumerate(catalog.specs))
    routes = create_local_df(
        feed.sparkSession, route_rows, "stream_name string, route string"
    )
    routed = feed.select("stream_name", *RECORD_COLUMNS).join(
        broadcast(routes), "stream_name", "left"
    )
    return routed.fillna(UNROUTED, "route")


def merge_routed(
    streams: Sequence[StreamTables],
    routed: FileSet,
    keyless: Keyless,
    now: datetime | None = None,
) -> list[MergeFailure | None]:
    """Publish each stream's files as pending raw rows without copying them, and merge the streams concurrently.

    Returns each stream's merge error, or None on success. A failed stream's records stay pending.
    """

    def merge_stream(route: int, tables: StreamTables) -> MergeFailure | None:
        incoming = routed.part(str(route))
        if incoming.files:
            tables.raw.publish(incoming)
        try:
            if incoming.files or tables.has_pending():
                merge_pending(tables, now, keyless=keyless)
        except (MissingKeyError, DeclarationError) as error:
            _log.error("%s", error)
            return error
        return None

    return concurrently(
        routed.spark, *(partial(merge_stream, *args) for args in enumerate(streams))
    )


def sync_catalog(
    warehouse: Warehouse,
    catalog: Catalog,
    feed: DataFrame,
    now: datetime | None = None,
    *,
    keyless: Keyless = "fail",
) -> DataFrame:
    """Sync every valid stream from a feed with a `stream_name` column. Merge failures are isolated per stream.

    The feed is read once, regardless of the number of streams.

    Returns:
        The sync report, also saved as the table `sync_report`: each stream's `status` (synced,
        failed or skipped), `delivered_rows`, `missing_keys`, and `problem`, if any.
    """
    streams = create_tables(warehouse, catalog)
    routed = Layout.by_column("route").write(
        with_route(feed, catalog), f"{warehouse.path}/landed/{uuid.uuid4().hex}"
    )
    errors = merge_routed(streams, routed, keyless, now)

    outcomes = [
        (name, "skipped", 0, reason) for name, reason in catalog.rejected.items()
    ]
    for spec, error in zip(catalog.specs, errors, strict=True):
        missing_keys = error.count if isinstance(error, MissingKeyError) else 0
        outcomes.append(
            (spec.name, "failed", missing_keys, str(error))
            if error
            else (spec.name, "synced", 0, None)
        )
    report = (
        create_local_df(
            warehouse.spark,
            outcomes,
            "stream_name string, status string, missing_keys bigint, problem string",
        )
        .join(routed.rows.groupBy("stream_name").count(), "stream_name", "full")
        .selectExpr(
            "stream_name",
            "nvl(status, 'skipped') AS status",
            "nvl(count, 0) AS delivered_rows",
            "nvl(missing_keys, 0) AS missing_keys",
            "IF(status IS NULL, 'The stream is not in the catalog', problem) AS problem",
        )
    )
    return warehouse.save("sync_report", report).read()
