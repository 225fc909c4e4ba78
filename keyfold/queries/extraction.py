"""Jobs that select raw records, extract their fields and cast them to the declared types."""

from pyspark.sql import DataFrame, SparkSession

from keyfold.operators import records
from keyfold.queries.inputs import USERS, load, scan
from keyfold.sources import relaxed


def select_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have not been merged yet."""
    return records.select_pending(scan(spark, data_dir, "users_raw"))


def select_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that represent deletes."""
    return records.select_tombstones(load(spark, data_dir, "users_raw"), USERS)


def select_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows in the next merge batch: pending records and loaded tombstones."""
    return records.select_batch(scan(spark, data_dir, "users_raw"), USERS)


def type_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the next merge batch to the declared types, recording cast errors on each row."""
    return records.type_batch(load(spark, data_dir, "users_raw"), USERS)


def collect_cast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's invalid value count and the `_meta` its typed row would have."""
    return records.collect_cast_errors(load(spark, data_dir, "users_raw"), USERS)


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each distinct record's declared fields and delete marker as strings, preserving numeric precision."""
    return records.extract_fields(
        records.deduplicate_records(scan(spark, data_dir, "users_feed")), USERS
    )


def ingest_relaxed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert records with unquoted keys and single quotes to strict JSON, flagging those that fail to parse."""
    converted_df = relaxed.ingest_relaxed_json(
        load(spark, data_dir, "users_relaxed"), "body"
    )
    return converted_df.select("record_id", "status", "payload")
