"""Input tables and stream specs for the built-in jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keyfold.runtime import scratch_path
from keyfold.sources.catalog import CATALOG_SCHEMA, Catalog, Settings
from keyfold.sources.files import FileSet
from keyfold.sources.folders import Folder, escape_glob
from keyfold.sources.warehouse import StreamTables, Warehouse
from keyfold.spec import Field, StreamSpec
from keyfold.streaming.inbox import StreamRun
from keyfold.streaming.replay import replay

RUN_TIME = datetime(2024, 3, 2)

USERS = StreamSpec(
    "users",
    fields=(
        Field("id", "integer"),
        Field("first_name", "string"),
        Field("age", "integer"),
        Field("ltv", "number"),
        Field("updated_at", "timestamp"),
        Field("address", "json"),
    ),
    key=("id",),
    cursor="updated_at",
)

MEMBERSHIPS = StreamSpec(
    "memberships",
    fields=(
        Field("team", "string"),
        Field("user_id", "integer"),
        Field("role", "string"),
        Field("seats", "integer"),
        Field("is_admin", "boolean"),
        Field("updated_at", "timestamp"),
    ),
    key=("team", "user_id"),
    cursor="updated_at",
)

DEVICES = StreamSpec(
    "devices",
    fields=(
        Field("serial", "string"),
        Field("revision", "integer"),
        Field("user_id", "integer"),
        Field("os.version", "string"),
        Field("battery level", "number"),
        Field("settings", "json"),
        Field("_deleted_at", "string"),
    ),
    key=("serial",),
    cursor="revision",
)

SCHEMAS = {
    # The raw and final tables of the users stream, as written by previous runs.
    "users_raw": "_raw_id string, _data string, _extracted_at timestamp_ntz, _loaded_at timestamp_ntz",
    "users_stored": USERS.final_schema,
    # All records delivered by the users source, tagged with their sync number.
    "users_feed": "_raw_id string, sync_no bigint, _data string, _extracted_at timestamp_ntz",
    # A connection's catalog and its multi-stream feed.
    "stream_fields": CATALOG_SCHEMA,
    "streams_feed": "_raw_id string, stream_name string, _data string, _extracted_at timestamp_ntz",
    # Dump file lines, relaxed JSON records, and fields staged as strings.
    "bulk_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "users_relaxed": "record_id bigint, body string, emitted_at timestamp_ntz",
    "users_text": (
        "row_id bigint, id string, first_name string, age string, ltv string, "
        "is_active string, updated_at string, address string"
    ),
    "dates_text": "row_id bigint, updated_at string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def scan(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its schema from `SCHEMAS`, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(escape_glob(table_path(data_dir, name)))


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with enough partitions to parallelize parsing across all cores."""
    df = scan(spark, data_dir, name)
    path = table_path(data_dir, name)
    has_many_files = (
        Folder(spark, path).file_count() > 4 * spark.sparkContext.defaultParallelism
    )
    return df if has_many_files else FileSet.at(spark, path, df.schema).rows_to_parse()


def load_stream(
    spark: SparkSession, data_dir: str, name: str, batches: int
) -> DataFrame:
    """Replay an input table as a stream of at least `batches` micro-batches."""
    return replay(
        spark, table_path(data_dir, name), scan(spark, data_dir, name).schema, batches
    )


def load_feed_catalog(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> Catalog:
    """Load the catalog for the multi-stream feed."""
    return Catalog.from_table(scan(spark, data_dir, "stream_fields"), settings=settings)


def new_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch space."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def new_run(spark: SparkSession) -> StreamRun:
    """Create a streaming run that starts from the beginning and stops once all available input is processed."""
    return StreamRun(scratch_path(spark, "stream"))


def empty_tables(
    spark: SparkSession, spec: StreamSpec = USERS, by_day: bool = False
) -> StreamTables:
    """Create empty tables for a stream in a new warehouse."""
    return new_warehouse(spark).stream(spec).create(by_day)


def load_users_tables(
    spark: SparkSession, data_dir: str, *, raw: bool = True, final: bool = True
) -> StreamTables:
    """Initialize the users stream's tables from `users_raw` and `users_stored` without copying the data."""
    tables = empty_tables(spark)
    if raw:
        tables.raw.adopt(table_path(data_dir, "users_raw"))
    if final:
        tables.final.adopt(table_path(data_dir, "users_stored"))
    return tables
