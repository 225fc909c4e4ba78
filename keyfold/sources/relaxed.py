"""Ingestion of *relaxed JSON*, which allows unquoted field names and single-quoted names and strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from keyfold.columns import quoted
from keyfold.functions.payloads import (
    compact_relaxed_json,
    has_strict_syntax,
    object_or_null,
)


def ingest_relaxed_json(df: DataFrame, column_name: str) -> DataFrame:
    """Normalize the text in `column_name` to compact strict JSON, adding `payload` and `status` columns.

    The status is `missing` for null, `strict` if the text was already a valid payload, `relaxed`
    if it required conversion, and `broken` otherwise. The payload is null for missing and broken rows.
    """
    raw_json = col(quoted(column_name))
    status = (
        when(raw_json.isNull(), "missing")
        .when(expr("payload IS NULL"), "broken")
        .when(has_strict_syntax(raw_json), "strict")
        .otherwise("relaxed")
    )
    return df.withColumn(
        "payload", object_or_null(compact_relaxed_json(raw_json))
    ).withColumn("status", status)
