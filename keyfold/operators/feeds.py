"""Pre-sync validation and profiling of a feed containing records from multiple streams.

The catalog is joined as a DataFrame, so the feed is scanned once regardless of the number of streams.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    element_at,
    expr,
    format_string,
    hll_sketch_estimate,
    lit,
    try_element_at,
    when,
)

from keyfold.errors import MissingKeyError
from keyfold.functions.casts import to_declared_type
from keyfold.functions.payloads import as_json_string, build_field_projections, members
from keyfold.operators.records import deduplicate_records
from keyfold.operators.sketches import distinct_sketch
from keyfold.sources.catalog import Catalog
from keyfold.spec import STORED_TYPES


def _canonical_value(text: Column, catalog: Catalog) -> Column:
    """Cast `text` to the row's `field_type` and return its canonical string form, or null if invalid."""
    casts = {
        f"field_type = '{type_name}' AND rules_no = {rules_no}": to_declared_type(
            text, type_name, rules
        )
        for rules_no, rules in enumerate(catalog.distinct_rules)
        for type_name in STORED_TYPES
    }
    return coalesce(
        *(
            when(expr(condition), value.cast("string"))
            for condition, value in casts.items()
        )
    )


def _explode_declared_fields(
    feed: DataFrame, fields: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return one row per record and declared field of its stream, with the source `_text` and parsed `_value`."""
    member = try_element_at("_members", "field_name")
    is_json_string = (col("field_type") == "json") & (member.kind == "string")
    return (
        feed.select("stream_name", "_raw_id", members(col("_data")).alias("_members"))
        .join(broadcast(fields), "stream_name")
        .withColumn(
            "_text",
            when(is_json_string, as_json_string(member.text)).otherwise(member.text),
        )
        .withColumn("_value", _canonical_value(col("_text"), catalog))
    )


def _explode_key_fields(
    feed: DataFrame, key_fields: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return one row per record and key field of its stream, with the parsed `_value`. Other fields are skipped."""
    key_names = list(
        dict.fromkeys(name for spec in catalog.specs for name in spec.key)
    ) or [""]
    for projection in build_field_projections(
        col("_data"), key_names, as_json=(), exact=key_names
    ):
        feed = feed.withColumns(projection)
    positions = key_fields.withColumn(
        "_place", array_position(lit(key_names), col("field_name")).cast("int")
    )
    joined = feed.select("stream_name", "_raw_id", "_texts").join(
        broadcast(positions), "stream_name"
    )
    return joined.withColumn(
        "_value", _canonical_value(element_at("_texts", col("_place")), catalog)
    )


def validate_keys(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Count distinct records and missing keys for each valid catalog stream, and report whether it `passed`."""
    key_fields = catalog.valid_fields(feed.sparkSession).filter("is_key")
    counts = (
        _explode_key_fields(feed, key_fields, catalog)
        .groupBy("stream_name", "_raw_id")
        .agg(expr("bool_or(_value IS NULL) AS _is_keyless"))
        .groupBy("stream_name")
        .agg(
            expr("count(*) AS pending_rows"),
            expr("count_if(_is_keyless) AS missing_keys"),
        )
    )
    passed = expr("missing_keys = 0")
    message = when(~passed, format_string(MissingKeyError.TEMPLATE, "missing_keys"))
    streams = key_fields.select("stream_name").distinct()
    return (
        streams.join(counts, "stream_name", "left")
        .fillna(0)
        .withColumns({"passed": passed, "message": message})
    )


def profile_columns(feed: DataFrame, catalog: Catalog) -> DataFrame:
    """Profile the fields of valid catalog streams: exact null, invalid and valid counts, and estimated cardinality."""
    fields = catalog.valid_fields(feed.sparkSession)
    group_keys = ["stream_name", "field_name"]
    counts = (
        _explode_declared_fields(deduplicate_records(feed), fields, catalog)
        .groupBy(group_keys)
        .agg(
            expr("count(*) - count(_text) AS null_values"),
            expr("count(_text) - count(_value) AS invalid_values"),
            expr("count(_value) AS valid_values"),
            hll_sketch_estimate(distinct_sketch(col("_value"))).alias(
                "distinct_values"
            ),
        )
    )
    return fields.select(group_keys).join(counts, group_keys, "left").fillna(0)
