"""The command line: the jobs that a scheduler runs against a warehouse."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql.types import StringType, StructField, StructType

from keyfold.columns import RECORD_SCHEMA
from keyfold.errors import DeclarationError, IncompleteRawError, MissingKeyError
from keyfold.operators.audits import reconcile
from keyfold.plans import bulk, connection, maintenance, merge, native
from keyfold.plans.sql import SqlNames
from keyfold.session import get_session
from keyfold.sources.catalog import Catalog
from keyfold.sources.dumps import export_raw
from keyfold.sources.table import Table
from keyfold.sources.warehouse import StreamTables, Warehouse
from keyfold.streaming.inbox import StreamRun
from keyfold.streaming.replay import watch_parquet
from keyfold.streaming.sync import sync_catalog_stream

_log = logging.getLogger("keyfold")

_FEED_SCHEMA = StructType([StructField("stream_name", StringType()), *RECORD_SCHEMA])
_MAX_DISPLAY_ROWS = 200


def _get_stream_tables(
    warehouse: Warehouse, catalog: Catalog, options: argparse.Namespace
) -> StreamTables:
    return warehouse.stream(catalog.spec(options.stream)).create()


def _sync(warehouse: Warehouse, catalog: Catalog, options: argparse.Namespace) -> bool:
    """Sync every stream of the catalog from a Parquet feed."""
    feed = warehouse.spark.read.schema(_FEED_SCHEMA).parquet(options.feed)
    report = connection.sync_catalog(warehouse, catalog, feed, keyless=options.keyless)
    report.orderBy("status", "stream_name").show(_MAX_DISPLAY_ROWS, truncate=False)
    return report.filter("status = 'failed'").isEmpty()


def _watch(warehouse: Warehouse, catalog: Catalog, options: argparse.Namespace) -> bool:
    """Sync every stream from the Parquet files that arrive in a folder."""
    feed = watch_parquet(warehouse.spark, options.feed, _FEED_SCHEMA)
    sync_catalog_stream(
        warehouse,
        catalog,
        feed,
        StreamRun(f"{warehouse.path}/watch", every=options.every),
    )
    return True


def _load(warehouse: Warehouse, catalog: Catalog, options: argparse.Namespace) -> bool:
    """Append tab-separated dump files to a stream's raw table as pending records."""
    bulk.load_dump(
        _get_stream_tables(warehouse, catalog, options),
        options.paths,
        fresh_ids=options.fresh_ids,
    )
    return True


def _merge(warehouse: Warehouse, catalog: Catalog, options: argparse.Namespace) -> bool:
    """Type and deduplicate a stream's pending records."""
    tables = _get_stream_tables(warehouse, catalog, options)
    merge.merge_pending(
        tables, keyless=options.keyless, touched_only=options.touched_only
    )
    return True


def _rebuild(
    warehouse: Warehouse, catalog: Catalog, options: argparse.Namespace
) -> bool:
    """Rebuild a stream's final table from its raw table, under the current declaration."""
    maintenance.rebuild_final(
        _get_stream_tables(warehouse, catalog, options), options.force
    )
    return True


def _backfill(
    warehouse: Warehouse, catalog: Catalog, options: argparse.Namespace
) -> bool:
    """Fill the columns that the catalog has added or retyped, keeping every row of the final table."""
    _log.info(
        "Backfilled %s",
        maintenance.backfill_declared(_get_stream_tables(warehouse, catalog, options))
        or "nothing",
    )
    return True


def _sql(warehouse: Warehouse, catalog: Catalog, options: argparse.Namespace) -> bool:
    """Answer an SQL query. A final table has its stream's name, and a raw table that name plus _raw."""
    result = SqlNames(
        warehouse.spark, connection.create_tables(warehouse, catalog)
    ).sql(options.statement)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return True


def _publish(
    warehouse: Warehouse, catalog: Catalog, options: argparse.Namespace
) -> bool:
    """Store a stream's final table at a path, with native JSON columns."""
    tables = _get_stream_tables(warehouse, catalog, options)
    native.store_native(
        tables.final.read(),
        tables.spec,
        Table(warehouse.spark, options.path),
        options.description,
    )
    return True


def _check(warehouse: Warehouse, catalog: Catalog, options: argparse.Namespace) -> bool:
    """Count the keys on which a stream's final and raw tables disagree."""
    tables = _get_stream_tables(warehouse, catalog, options)
    problems = (
        reconcile(tables.raw.read(), tables.final.read(), tables.spec)
        .groupBy("problem")
        .count()
        .collect()
    )
    for problem, keys in sorted(problems):
        print(f"{problem}: {keys} keys")
    return not problems


def _export(
    warehouse: Warehouse, catalog: Catalog, options: argparse.Namespace
) -> bool:
    """Write a stream's raw table to a new folder of tab-separated files."""
    export_raw(_get_stream_tables(warehouse, catalog, options).raw.read(), options.path)
    return True


def _status(
    warehouse: Warehouse, catalog: Catalog, options: argparse.Namespace
) -> bool:
    """Show the row counts of every stream's tables."""
    streams = connection.create_tables(warehouse, catalog)
    connection.count_streams(warehouse, streams).orderBy("stream_name").show(
        len(streams), truncate=False
    )
    return True


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "keyfold", description="Turn raw JSON records into typed, deduplicated tables."
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--catalog",
        required=True,
        help="the streams' fields, as Parquet or as JSON lines (.json)",
    )
    parser.add_argument(
        "--settings",
        type=Path,
        help="a JSON file with each stream's own settings, by stream name",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(job: Callable, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        for name in positionals:
            added.add_argument(name)
        return added

    syncing = command(_sync, "feed")
    watching = command(_watch, "feed")
    merging = command(_merge, "stream")
    for merges in (syncing, merging):
        merges.add_argument(
            "--keyless",
            choices=("fail", "quarantine"),
            default="fail",
            help="what keyless records do",
        )
    watching.add_argument(
        "--every", help="keep running with this trigger interval, such as '1 minute'"
    )
    merging.add_argument(
        "--touched-only",
        action="store_true",
        help="do not repair keys without a pending record",
    )
    loading = command(_load, "stream")
    loading.add_argument("paths", nargs="+")
    loading.add_argument(
        "--fresh-ids", action="store_true", help="replace the files' raw ids"
    )
    command(_export, "stream", "path")
    command(_rebuild, "stream").add_argument(
        "--force", action="store_true", help="even if raw records have expired"
    )
    command(_backfill, "stream")
    command(_sql, "statement").add_argument(
        "--out", help="write the whole result to this new Parquet folder"
    )
    command(_publish, "stream", "path").add_argument(
        "--description", help="what the table holds"
    )
    command(_check, "stream")
    command(_status)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0 on success, and 1 if a check failed or a job refused to run."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    spark = get_session(dict(setting.split("=", 1) for setting in options.conf))
    try:
        settings = json.loads(options.settings.read_text()) if options.settings else {}
        catalog = Catalog.read(spark, options.catalog, settings=settings)
        if strangers := sorted(settings.keys() - set(catalog.stream_names)):
            raise DeclarationError(
                f"The settings name streams that are not in the catalog: {strangers}"
            )
        return (
            0
            if options.job(Warehouse(spark, options.warehouse), catalog, options)
            else 1
        )
    except (DeclarationError, IncompleteRawError, MissingKeyError) as refusal:
        _log.error("%s", refusal)
        return 1
