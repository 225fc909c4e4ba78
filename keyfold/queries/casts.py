"""Jobs that cast string columns staged by a flat-file source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from keyfold.functions.payloads import json_kind
from keyfold.operators import casting
from keyfold.queries.inputs import load, scan

# Known source date formats, in addition to ISO 8601.
SOURCE_DATE_FORMATS = (
    "MM/dd/yyyy",
    "MM/dd/yyyy HH:mm:ss",
    "yyyy/MM/dd",
    "d MMM yyyy",
    "MMMM d, yyyy",
)


def _load_staged(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load(spark, data_dir, "users_text").selectExpr("row_id", *columns)


def cast_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast `id` and `age` to 64-bit integers. `age_truncated` truncates fractions instead of rejecting them."""
    df = casting.cast_integers(
        _load_staged(spark, data_dir, "id", "age", "age AS age_truncated"),
        ["id", "age"],
    )
    return casting.cast_integers(df, ["age_truncated"], fractions="truncate").drop(
        "age_truncated_failed"
    )


def cast_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast `ltv` to a double and to an exact decimal."""
    df = casting.cast_numbers(
        _load_staged(spark, data_dir, "ltv", "ltv AS ltv_exact"), ["ltv"]
    )
    return casting.cast_decimals(df, ["ltv_exact"]).selectExpr(
        "row_id", "ltv", "ltv_exact", "ltv_failed AS failed"
    )


def cast_booleans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast `is_active` to a boolean in two modes: invalid values as null, and anything other than "true" as false."""
    df = casting.cast_booleans(
        _load_staged(spark, data_dir, "is_active", "is_active AS equals_true"),
        ["is_active"],
    )
    df = casting.cast_booleans(df, ["equals_true"], mode="equals_true")
    return df.selectExpr(
        "row_id", "is_active", "equals_true", "is_active_failed AS failed"
    )


def cast_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse `updated_at` as a UTC timestamp, both strictly (ISO only) and leniently (also `SOURCE_DATE_FORMATS`)."""
    df = _load_staged(spark, data_dir, "updated_at", "updated_at AS updated_at_lenient")
    df = casting.cast_timestamps(df, ["updated_at"])
    df = casting.cast_timestamps(df, ["updated_at_lenient"], SOURCE_DATE_FORMATS)
    return df.selectExpr(
        "row_id",
        "updated_at",
        "updated_at_lenient",
        "updated_at_lenient_failed AS failed",
    )


def cast_freeform_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-form `updated_at` values as UTC timestamps, keeping the original in `sent_text`."""
    df = _load_staged(spark, data_dir, "updated_at AS sent_text", "updated_at")
    return casting.cast_timestamps(df, ["updated_at"], freeform=True).withColumnRenamed(
        "updated_at_failed", "failed"
    )


def cast_everyday_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mixed-format dates in `dates_text` as UTC timestamps, keeping the original in `sent_text`."""
    df = load(spark, data_dir, "dates_text").selectExpr(
        "row_id", "updated_at AS sent_text", "updated_at"
    )
    return casting.cast_timestamps(df, ["updated_at"], freeform=True).withColumnRenamed(
        "updated_at_failed", "failed"
    )


def cast_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast `address` to compact JSON and report its JSON type."""
    df = casting.cast_json(_load_staged(spark, data_dir, "address"), ["address"])
    kind = json_kind(col("address")).alias("json_kind")
    return df.select("row_id", "address", kind, expr("address_failed AS failed"))


def cast_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast stored numeric and timestamp columns back to strings for a flat-file destination."""
    typed_columns = ["id", "age", "ltv", "updated_at"]
    return casting.cast_strings(
        scan(spark, data_dir, "users_stored").select("_raw_id", *typed_columns),
        typed_columns,
    )
