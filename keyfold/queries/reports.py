"""Audits, data quality reports and approximate statistics for the stored raw table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from keyfold.operators import audits, discovery, quality, sketches
from keyfold.queries.inputs import USERS, empty_tables, load, new_warehouse, scan

FIRST_SCORED_DAY = date(2024, 2, 15)
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 0


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "users_raw")


def cursor_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that have conflicting records for the same cursor value."""
    return audits.cursor_conflicts(_raw(spark, data_dir), USERS)


def future_cursor_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids whose latest record has a future-dated cursor and count the updates and deletes it blocks."""
    return audits.find_future_cursors(_raw(spark, data_dir), USERS)


def compare_null_cursor_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids whose latest record differs between NULLS FIRST and NULLS LAST cursor ordering."""
    return audits.compare_null_cursor_order(_raw(spark, data_dir), USERS)


def resent_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payloads that the source delivered under different raw ids."""
    return audits.find_duplicate_payloads(_raw(spark, data_dir), USERS)


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 ids with the most raw records."""
    return audits.hot_keys(_raw(spark, data_dir), USERS, top=100)


def reconcile_raw_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the final table against the loaded raw records and return the mismatched ids."""
    return audits.reconcile(
        _raw(spark, data_dir), scan(spark, data_dir, "users_stored"), USERS
    )


def cast_error_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of all cast errors, with the raw value and failure reason for each."""
    return (
        new_warehouse(spark)
        .save("users_errors", quality.cast_error_details(_raw(spark, data_dir), USERS))
        .read()
    )


def check_object_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose `address` is not a JSON object, recovering objects that were encoded as strings."""
    return quality.check_object_column(_raw(spark, data_dir), USERS, "address")


def daily_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absent, null, valid and invalid values per day and declared field."""
    return quality.daily_field_quality(_raw(spark, data_dir), USERS)


def flag_unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each field's baseline error rate from the earlier days, then flag anomalies on later days."""
    warehouse = new_warehouse(spark)
    counts_df = quality.daily_error_counts(
        _raw(spark, data_dir), USERS, ("age", "ltv", "updated_at")
    )
    daily_df = warehouse.save("daily_errors", counts_df).read()
    baseline_df = warehouse.save(
        "error_rates", quality.fit_error_rates(daily_df, before=FIRST_SCORED_DAY)
    ).read()
    return quality.score_error_rates(daily_df, baseline_df, since=FIRST_SCORED_DAY)


def nested_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed payload schema: every JSON path and value type, at any depth."""
    return discovery.profile_nested_paths(_raw(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct id counts."""
    return sketches.approx_distinct_keys(_raw(spark, data_dir), USERS)


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the lag between a source change and its extraction."""
    return sketches.approx_lag_quantiles(_raw(spark, data_dir), USERS)


def approx_touched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored id may be affected by the pending batch."""
    stored_counts_df = (
        scan(spark, data_dir, "users_stored")
        .groupBy("id")
        .agg(count("*").alias("stored_rows"))
    )
    return sketches.flag_maybe_touched(stored_counts_df, _raw(spark, data_dir), USERS)


def sample_key_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full history of about 10% of ids to a raw table and return total and sampled counts for every id."""
    raw_df = _raw(spark, data_dir)
    sample_table = empty_tables(spark).raw
    sample_table.append(
        sketches.sample_key_histories(raw_df, USERS, SAMPLE_FRACTION, SAMPLE_SEED)
    )
    return (
        sketches.count_records_per_key(raw_df, USERS)
        .withColumn(
            "sampled",
            sketches.is_sampled(USERS.key_columns, SAMPLE_FRACTION, SAMPLE_SEED),
        )
        .join(
            sketches.count_records_per_key(
                sample_table.read(), USERS, "sample_records"
            ),
            "id",
            "left",
        )
        .fillna(0, "sample_records")
    )
