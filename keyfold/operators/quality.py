"""Data quality checks for source values: cast errors, their causes and error rates over time."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    json_object_keys,
    least,
    lit,
    size,
    sqrt,
    struct,
    when,
)

from keyfold.columns import extracted_day
from keyfold.functions.casts import (
    FRACTION_PATTERN,
    NUMBER_PATTERN,
    to_integer,
    unwrap_json_string,
)
from keyfold.functions.dates import ISO_8601_PATTERN
from keyfold.functions.payloads import json_kind, object_or_null
from keyfold.operators.records import (
    count_invalid,
    fallible_field_names,
    get_field_parser,
)
from keyfold.spec import StreamSpec


def _cast_error_reason(text: Column, field_type: str) -> Column:
    """Return an error message for text that is already known to be invalid for `field_type`."""
    reason = when(text.rlike(r"\A\s*\z"), "The text is empty")
    match field_type:
        case "integer":
            return (
                reason.when(
                    to_integer(text, "truncate").isNotNull(),
                    "An integer cannot have a decimal point",
                )
                .when(
                    text.rlike(FRACTION_PATTERN),
                    "Overflow: the value does not fit in 64 bits",
                )
                .otherwise("Bad syntax: expected digits with an optional sign")
            )
        case "number":
            overflow = reason.when(
                text.rlike(NUMBER_PATTERN),
                "Overflow: the value is too large for a double",
            )
            return overflow.otherwise(
                "Bad syntax: expected a decimal number without symbols or separators"
            )
        case "timestamp":
            out_of_range = reason.when(
                text.rlike(ISO_8601_PATTERN), "No such date or time exists"
            )
            return out_of_range.otherwise(
                "Bad syntax: expected YYYY-MM-DD from year 1, with an optional time and zone"
            )
        case "boolean":
            return reason.otherwise("Bad syntax: expected a word for true or false")
        case _:
            return reason.otherwise("Bad syntax: expected exactly one JSON value")


def cast_error_details(records: DataFrame, spec: StreamSpec) -> DataFrame:
    """Return one row per invalid value, with its raw id, field name, key, `expected_type`, `sent_text` and `message`."""
    parser = get_field_parser(
        spec, (*spec.key, *fallible_field_names(spec)), verbatim=True
    )

    def build_error(field_name: str) -> Column:
        field_type = spec.field(field_name).type
        text = parser.text[field_name]
        details = struct(
            lit(field_name).alias("field_name"),
            lit(field_type).alias("expected_type"),
            text.alias("sent_text"),
            _cast_error_reason(text, field_type).alias("message"),
        )
        return when(parser.is_invalid[field_name], details)

    return (
        parser(records)
        .select(
            "_raw_id",
            *parser.key_columns,
            explode(array(*map(build_error, parser.value))).alias("_error"),
        )
        .filter("_error IS NOT NULL")
        .select("*", "_error.*")
        .select(
            "_raw_id",
            "field_name",
            *spec.key_columns,
            "expected_type",
            "sent_text",
            "message",
        )
    )


def check_object_column(
    records: DataFrame, spec: StreamSpec, field_name: str
) -> DataFrame:
    """Return records whose JSON field `field_name` is not an object, with any string-encoded object in `recovered`."""
    parser = get_field_parser(spec, (*spec.key, field_name))
    text = parser.text[field_name]
    return (
        parser(records)
        .filter(~text.startswith("{"))
        .select(
            "_raw_id",
            *parser.key_columns,
            json_kind(text).alias("json_kind"),
            text.alias(field_name),
            object_or_null(unwrap_json_string(text)).alias("recovered"),
        )
    )


def _count_per_day_and_field(
    df: DataFrame,
    field_names: Sequence[str],
    get_conditions: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Count the rows matching each condition per day and field, unpivoting fields only after the daily aggregation."""

    def build_counts(field_name: str) -> Column:
        counts = (
            count_if(condition).alias(label)
            for label, condition in get_conditions(field_name).items()
        )
        return struct(
            lit(field_name).alias("field_name"), count("*").alias("records"), *counts
        )

    return df.groupBy(extracted_day()).agg(
        inline(array(*map(build_counts, field_names)))
    )


def daily_field_quality(records: DataFrame, spec: StreamSpec) -> DataFrame:
    """Count absent, null, valid and invalid values in parseable records, per day and declared field."""
    parser = get_field_parser(spec)
    # Absent and null fields both parse as null, so JSON keys are only needed for records with a null field.
    has_null = size(
        array_compact(array(*(parser.text[name] for name in spec.names)))
    ) < len(spec.names)
    df = (
        parser(records)
        .filter(parser.is_readable)
        .withColumn("_names", when(has_null, json_object_keys("_data")))
    )

    def get_conditions(field_name: str) -> dict[str, Column]:
        is_present = array_contains("_names", field_name)
        return {
            "absent_values": ~is_present,
            "null_values": is_present & parser.text[field_name].isNull(),
            "valid_values": parser.value[field_name].isNotNull(),
            "invalid_values": parser.is_invalid[field_name],
        }

    counts = _count_per_day_and_field(df, spec.names, get_conditions)
    return counts.withColumn("invalid_share", expr("invalid_values / records"))


def daily_error_counts(
    records: DataFrame, spec: StreamSpec, field_names: Sequence[str]
) -> DataFrame:
    """Count parseable `records` and `invalid_values` per day for each of the given fields."""
    parser = get_field_parser(spec, field_names)
    parsed = parser(records).filter(parser.is_readable)
    return _count_per_day_and_field(
        parsed, field_names, lambda name: {"invalid_values": parser.is_invalid[name]}
    )


def hourly_error_counts(records: DataFrame, spec: StreamSpec) -> DataFrame:
    """Count records, tombstones, missing keys and cast errors per extraction hour. Supports streaming DataFrames."""
    parser = get_field_parser(spec, (*spec.key, *fallible_field_names(spec)))
    invalid_count = count_invalid(parser)
    hour_sql = "CAST(CAST(_extracted_at AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(_extracted_at))"
    return (
        parser(records)
        .groupBy(expr(f"{hour_sql} AS hour_start"))
        .agg(
            count("*").alias("records"),
            count(when(parser.is_tombstone, True)).alias("tombstones"),
            count(when(~parser.is_keyed, True)).alias("keyless"),
            count(when(invalid_count > 0, True)).alias("error_records"),
            F.sum(invalid_count).alias("invalid_values"),
        )
    )


def fit_error_rates(daily_counts: DataFrame, before: date) -> DataFrame:
    """Estimate each field's baseline error rate from the `daily_error_counts` prior to `before`.

    `daily_spread` estimates the standard deviation of the daily rate from the interquartile range
    (1.349 standard deviations for a normal distribution), so past outliers do not mask
    future anomalies.
    """
    percentile_sql = "percentile(invalid_values / records, {})".format
    return (
        daily_counts.filter(col("extracted_day") < before.isoformat())
        .groupBy("field_name")
        .agg(
            expr("sum(invalid_values) / sum(records) AS expected_share"),
            expr(
                f"({percentile_sql(0.75)} - {percentile_sql(0.25)}) / 1.349 AS daily_spread"
            ),
        )
    )


def score_error_rates(
    daily_counts: DataFrame, baseline: DataFrame, since: date, z_threshold: float = 4.0
) -> DataFrame:
    """Flag the days from `since` onward whose invalid value count is anomalous relative to `baseline`.

    `is_unusual` is true when the error rate is more than `z_threshold` standard deviations above the
    baseline, using the larger of the sampling error and the daily spread. Two bounds apply: a flagged
    day must have at least five errors and exceed 1.5 times the baseline rate, and the threshold is
    capped at 2.5 times the baseline rate plus four percentage points.
    """
    expected_rate = col("expected_share")
    record_count = col("records")
    stddev = sqrt(
        greatest(
            expected_rate * (1 - expected_rate) / record_count, col("daily_spread") ** 2
        )
    )
    max_rate = greatest(
        1.5 * expected_rate,
        least(expected_rate + z_threshold * stddev, 2.5 * expected_rate + 0.04),
    )
    return (
        daily_counts.filter(col("extracted_day") >= since.isoformat())
        .join(baseline, "field_name", "left")
        .fillna(0.0, ["expected_share", "daily_spread"])
        .withColumn(
            "is_unusual",
            col("invalid_values") > greatest(lit(4), max_rate * record_count),
        )
        .select(
            "extracted_day",
            "field_name",
            "records",
            "invalid_values",
            "expected_share",
            "is_unusual",
        )
    )
