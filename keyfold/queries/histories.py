"""Jobs that derive per-key history from a change log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from keyfold.columns import utc_literal
from keyfold.operators import history, versions, winners
from keyfold.queries.inputs import USERS, load, new_warehouse

RETENTION_CHOICES = (7, 14, 28, 35)


def rank_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each id's records from newest to oldest."""
    return versions.rank_versions(load(spark, data_dir, "users_raw"), USERS)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table of every version and its validity period, including those compaction discards."""
    history_df = history.build_version_history(
        load(spark, data_dir, "users_feed"), USERS
    )
    return new_warehouse(spark).save("users_history", history_df).read()


def state_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2024, 2, 1)
) -> DataFrame:
    """Return a typed snapshot of the source as of `moment`, including late-arriving records."""
    return winners.current_rows(
        load(spark, data_dir, "users_feed"), USERS, as_of=utc_literal(moment)
    )


def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the typed fields changed by each version."""
    return history.field_changes(load(spark, data_dir, "users_raw"), USERS)


def late_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that arrived in a later sync than a newer version, along with the retained version."""
    return history.find_late_updates(load(spark, data_dir, "users_feed"), USERS)


def sync_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the net inserts, updates and deletes of each sync for downstream replicas."""
    changes_df = history.compute_net_changes_per_sync(
        load(spark, data_dir, "users_feed"), USERS
    )
    return new_warehouse(spark).save("users_changes", changes_df).read()


def tombstone_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purgeable tombstones and the deleted ids that would reappear under each candidate retention period."""
    return history.evaluate_tombstone_retention(
        load(spark, data_dir, "users_feed"), USERS, RETENTION_CHOICES
    )
