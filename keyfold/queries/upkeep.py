"""Maintenance jobs that partition, repair, export and reset stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, expr, lit, try_variant_get, when

from keyfold.plans import maintenance, native
from keyfold.queries.inputs import (
    RUN_TIME,
    USERS,
    empty_tables,
    load,
    new_warehouse,
    scan,
    load_users_tables,
)
from keyfold.runtime import scratch_path
from keyfold.sources import dumps
from keyfold.spec import Field

RETENTION_DAYS = 45


def write_partitioned_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final table partitioned by extraction day and clustered by key and extraction time; read it back."""
    final_table = empty_tables(spark, by_day=True).final
    final_table.overwrite(scan(spark, data_dir, "users_stored"))
    return final_table.read_partitioned()


def store_native_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the final table with native JSON columns and a description, then read nested values back by path."""
    table = new_warehouse(spark).table("users")
    native.store_native(
        scan(spark, data_dir, "users_stored"), USERS, table, "users table"
    )
    latitude = native.stored_member("address", "geo", "lat")
    df = table.read().select(
        "id",
        "_raw_id",
        *(native.stored_json(name).alias(name) for name in ("address", "_meta")),
        *(
            native.stored_member("address", name).text.alias(name)
            for name in ("city", "zip")
        ),
        when(latitude.kind == "number", latitude.text.try_cast("double")).alias("lat"),
        array_size(try_variant_get("_meta", "$.errors", "array<variant>"))
        .cast("bigint")
        .alias("error_count"),
    )
    return df.distinct().withColumn(
        "table_description", lit(native.get_table_description(table))
    )


def write_partitioned_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table partitioned by extraction day and clustered by load time; report per-partition backlog."""
    raw_table = empty_tables(spark, by_day=True).raw
    raw_table.overwrite(scan(spark, data_dir, "users_raw"))
    return (
        raw_table.read_partitioned()
        .groupBy("extracted_day")
        .agg(
            expr("count(*) AS raw_rows"),
            expr("count_if(_loaded_at IS NULL) AS pending_rows"),
            expr("sum(octet_length(_data)) AS payload_bytes"),
            expr(
                "min(_extracted_at) FILTER (WHERE _loaded_at IS NULL) AS oldest_pending"
            ),
            expr("max(_loaded_at) AS last_loaded_at"),
        )
    )


def expire_raw_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire raw partitions past the retention period, keeping pending rows and tombstones, and return the table."""
    tables = empty_tables(spark, by_day=True)
    tables.raw.overwrite(scan(spark, data_dir, "users_raw"))
    maintenance.expire_raw(tables, RUN_TIME.date(), RETENTION_DAYS)
    return tables.raw.read()


def purge_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge tombstones older than the retention period and return the raw table."""
    tables = load_users_tables(spark, data_dir, final=False)
    maintenance.purge_tombstones(tables, RUN_TIME.date(), RETENTION_DAYS)
    return tables.raw.read()


def drop_superseded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the final table and report the number of rows removed per id."""
    return maintenance.dedupe_final(load_users_tables(spark, data_dir, raw=False))


def rebuild_final_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost final table from the raw table alone."""
    tables = load_users_tables(spark, data_dir, final=False)
    maintenance.rebuild_final(tables)
    return tables.final.read()


def add_column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `is_active` to the final table and backfill it from the raw payloads."""
    _, backfilled_df = maintenance.backfill_column(
        load_users_tables(spark, data_dir), Field("is_active", "boolean")
    )
    return backfilled_df


def retype_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change `age` from integer to number and backfill previously rejected fractional values from the raw table."""
    _, backfilled_df = maintenance.backfill_column(
        load_users_tables(spark, data_dir), Field("age", "number")
    )
    return backfilled_df


def regenerate_raw_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new ids to the pending raw rows and return the table with each row's previous id."""
    return maintenance.regenerate_raw_ids(
        load_users_tables(spark, data_dir, final=False).raw
    )


def prepare_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun table creation on an existing raw table, as every sync does. Existing rows are preserved."""
    return load_users_tables(spark, data_dir, final=False).reopen().create().raw.read()


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts used to validate a load."""
    return load_users_tables(spark, data_dir).counts()


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the raw and final tables for a reload and return their row counts before and after."""
    tables = load_users_tables(spark, data_dir)
    counts_before = tables.counts().selectExpr("'before' AS moment", "*")
    tables.reset()
    return counts_before.union(tables.counts().selectExpr("'after'", "*"))


def export_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table as tab-separated files, and read them back."""
    path = scratch_path(spark, "export")
    dumps.export_raw(load(spark, data_dir, "users_raw"), path)
    return dumps.read_export(spark, path)


def bulk_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines, and invalid lines by error reason, for each dump file."""
    return dumps.audit_lines(load(spark, data_dir, "bulk_lines"), USERS)
