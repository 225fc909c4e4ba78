"""Jobs for a multi-stream connection, defined by a catalog and delivered in a single feed."""

from collections.abc import Iterator
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from keyfold.columns import utc_literal
from keyfold.operators import discovery, feeds, versions
from keyfold.plans import connection, merge, sync
from keyfold.plans.sql import SqlNames
from keyfold.queries.inputs import (
    DEVICES,
    MEMBERSHIPS,
    RUN_TIME,
    load,
    load_feed_catalog,
    new_warehouse,
    scan,
)
from keyfold.runtime import create_local_df
from keyfold.sources.catalog import Catalog
from keyfold.sources.warehouse import StreamTables
from keyfold.spec import StreamSpec

SECOND_RUN_FROM = datetime(2024, 2, 1)

STREAM_SETTINGS = {
    "users": {"delete_marker": "signed_up", "by_day": True},
    "devices": {"delete_marker": None},
    "invoice_lines": {"null_cursor": "first", "by_day": True},
    "memberships": {"fractions": "truncate"},
}

USER_OVERVIEW = """
    WITH device_counts AS (SELECT user_id AS id, count(*) AS device_count FROM devices GROUP BY user_id),
    team_counts AS (SELECT user_id AS id, count(*) AS team_count FROM memberships GROUP BY user_id),
    emails AS (SELECT _raw_id, payload_field(_data, 'email') AS email FROM users_raw)
    SELECT id, first_name, updated_at, email, nvl(device_count, 0) AS device_count, nvl(team_count, 0) AS team_count
    FROM users LEFT JOIN emails USING (_raw_id) LEFT JOIN device_counts USING (id) LEFT JOIN team_counts USING (id)"""


def create_final_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create empty tables for each valid stream and return the final tables' stored schemas."""
    warehouse = new_warehouse(spark)
    catalog = load_feed_catalog(spark, data_dir)
    connection.create_tables(warehouse, catalog)
    return connection.describe_final_tables(warehouse, catalog)


def catalog_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync each stream into its own typed table and return the union of the final tables' system columns."""
    warehouse = new_warehouse(spark)
    catalog = load_feed_catalog(spark, data_dir)
    connection.sync_catalog(
        warehouse, catalog, scan(spark, data_dir, "streams_feed"), RUN_TIME
    )
    empty_df = create_local_df(
        spark,
        [],
        "stream_name string, _raw_id string, _extracted_at timestamp_ntz, _meta string",
    )
    final_dfs = {
        spec.name: warehouse.stream(spec).final.read() for spec in catalog.specs
    }
    labelled_dfs = (
        df.select(lit(name), *empty_df.columns[1:]) for name, df in final_dfs.items()
    )
    return reduce(DataFrame.union, labelled_dfs, empty_df)


def _sync_in_two_runs(
    spark: SparkSession, data_dir: str, catalog: Catalog
) -> Iterator[list[StreamTables]]:
    """Sync the feed into a new warehouse in two runs split at `SECOND_RUN_FROM`, yielding the tables after each."""
    warehouse = new_warehouse(spark)
    feed_df = scan(spark, data_dir, "streams_feed")
    in_first_run = col("_extracted_at") < utc_literal(SECOND_RUN_FROM)
    for run_filter in (in_first_run, ~in_first_run):
        connection.sync_catalog(
            warehouse,
            catalog,
            feed_df.filter(run_filter),
            RUN_TIME,
            keyless="quarantine",
        )
        yield [warehouse.stream(spec) for spec in catalog.specs]


def query_synced_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the synced tables for each user's email, device count and team count.

    The tables are registered in SQL after the first sync and joined after the second.
    """
    runs = _sync_in_two_runs(spark, data_dir, load_feed_catalog(spark, data_dir))
    sql_names = SqlNames(spark, next(runs))
    next(runs)
    return sql_names.sql(USER_OVERVIEW)


def sync_with_stream_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync with per-stream settings and return the rows of all final tables.

    The settings override the delete marker, null cursor ordering, fraction handling or partitioning.
    """
    _, streams = _sync_in_two_runs(
        spark, data_dir, load_feed_catalog(spark, data_dir, STREAM_SETTINGS)
    )
    schema = "stream_name string, _raw_id string, _extracted_at timestamp_ntz, _meta string, extracted_day date"

    def read_system_columns(tables: StreamTables) -> DataFrame:
        final_df = (
            tables.final.read_partitioned()
            if tables.spec.by_day
            else tables.final.read()
        )
        partition_col = col("extracted_day") if tables.spec.by_day else lit(None)
        return final_df.select(
            lit(tables.spec.name), "_raw_id", "_extracted_at", "_meta", partition_col
        )

    return reduce(
        DataFrame.union,
        map(read_system_columns, streams),
        create_local_df(spark, [], schema),
    )


def validate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the primary keys of each stream's incoming records without writing any data."""
    return feeds.validate_keys(
        load(spark, data_dir, "streams_feed"), load_feed_catalog(spark, data_dir)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null, invalid, valid and approximate distinct counts for every declared column."""
    return feeds.profile_columns(
        scan(spark, data_dir, "streams_feed"), load_feed_catalog(spark, data_dir)
    )


def undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: payload fields missing from the catalog and therefore dropped from the final tables."""
    return discovery.find_undeclared_fields(
        load(spark, data_dir, "streams_feed"), load_feed_catalog(spark, data_dir)
    )


def suggest_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a draft catalog by inferring each payload field's type from its values."""
    return discovery.suggest_field_types(scan(spark, data_dir, "streams_feed"))


def _sync_single_stream(
    spark: SparkSession, data_dir: str, spec: StreamSpec
) -> DataFrame:
    tables = new_warehouse(spark).stream(spec)
    sync.append_records(
        tables,
        scan(spark, data_dir, "streams_feed").filter(col("stream_name") == spec.name),
    )
    merge.merge_pending(tables, RUN_TIME, keyless="quarantine")
    return tables.final.read()


def composite_key_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the memberships stream, which has a two-column composite primary key."""
    return _sync_single_stream(spark, data_dir, MEMBERSHIPS)


def drop_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the devices stream and drop its deleted rows.

    The stream has a string key, an integer cursor and a delete marker declared as a column.
    """
    active_df = versions.drop_deleted_rows(
        _sync_single_stream(spark, data_dir, DEVICES), DEVICES
    )
    return active_df.withColumnsRenamed(
        {"os.version": "os_version", "battery level": "battery_level"}
    )
