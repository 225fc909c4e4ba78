"""Schema discovery for payloads: undeclared fields, type inference and nested path profiling."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from keyfold.functions import outsized
from keyfold.functions.casts import to_declared_type
from keyfold.functions.payloads import (
    container_kind,
    json_text,
    may_exceed_parser_limits,
    members,
    parse_json,
    variant_kind,
)
from keyfold.operators.records import deduplicate_records
from keyfold.runtime import materialize
from keyfold.sources.catalog import Catalog
from keyfold.spec import DELETE_MARKER

# Types whose casts can fail, ordered from narrowest to widest.
_TYPE_INFERENCE_ORDER = ("integer", "number", "boolean", "timestamp")
# Nesting levels to explode in each pass. Later passes have fewer rows, so they explode more levels.
_LEVELS_PER_PASS = (2, 4, 8)


def find_undeclared_fields(
    feed: DataFrame, catalog: Catalog, delete_marker: str = DELETE_MARKER
) -> DataFrame:
    """Return each stream's top-level fields missing from the catalog, with counts and first and last seen times.

    Declared fields are filtered out before any shuffle.
    """
    declared = catalog.field_names(feed.sparkSession)
    fields = feed.select(
        "stream_name",
        "_raw_id",
        "_extracted_at",
        explode(members(col("_data"), with_text=False)),
    )
    return (
        fields.filter(col("key") != delete_marker)
        .selectExpr(
            "stream_name",
            "key AS field_name",
            "_raw_id",
            "_extracted_at",
            "value.kind = 'null' AS _null",
        )
        .join(broadcast(declared), ["stream_name", "field_name"], "left_anti")
        .distinct()
        .groupBy("stream_name", "field_name")
        .agg(
            col("stream_name").isin(catalog.stream_names).alias("stream_declared"),
            expr("count(*) AS records"),
            expr("count_if(NOT _null) AS filled_records"),
            expr("min(_extracted_at) AS first_seen"),
            expr("max(_extracted_at) AS last_seen"),
        )
    )


def suggest_field_types(
    feed: DataFrame, delete_marker: str = DELETE_MARKER, min_valid_percent: int = 90
) -> DataFrame:
    """Infer a type for each stream's top-level fields and count the values that would fail to cast to it.

    Picks the first of integer, number, boolean and timestamp that fits at least `min_valid_percent` of the
    non-null values. Falls back to json if most values are objects or arrays, and to string otherwise.
    """
    values = (
        deduplicate_records(feed)
        .select(
            "stream_name", explode(members(col("_data"))).alias("field_name", "_value")
        )
        .filter((col("field_name") != delete_marker) & expr("_value.kind != 'null'"))
        .withColumn(
            "_scalar", expr("IF(_value.kind IN ('object', 'array'), NULL, _value.text)")
        )
    )
    counts = values.groupBy("stream_name", "field_name").agg(
        expr("count(*) AS filled_values"),
        expr("count_if(_scalar IS NULL) AS _containers"),
        *(
            count(to_declared_type(col("_scalar"), name)).alias(f"_{name}")
            for name in _TYPE_INFERENCE_ORDER
        ),
    )
    when_clauses = " ".join(
        f"WHEN _{name} * 100 >= filled_values * {min_valid_percent:d} THEN ('{name}', filled_values - _{name})"
        for name in _TYPE_INFERENCE_ORDER
    )
    suggestion = expr(
        f"CASE {when_clauses} ELSE (IF(_containers * 2 > filled_values, 'json', 'string'), 0L) END"
    )
    return counts.select(
        "stream_name",
        "field_name",
        "filled_values",
        suggestion["col1"].alias("suggested_type"),
        suggestion["col2"].alias("invalid_values"),
    )


def profile_nested_paths(records: DataFrame) -> DataFrame:
    """Return value and record counts for every path and JSON type in the parseable payloads, at any depth.

    A path is `$` followed by `["name"]` for an object field and `[*]` for an array element. Each pass
    explodes a few levels and materializes the result, and the next pass continues from the remaining
    objects and arrays. Values nested deeper than the last pass, and payloads too large for Spark's
    parser, are fully traversed row by row.
    """
    payload = col("_data")
    parsed = col("_unopened")
    oversized_payload = when(
        may_exceed_parser_limits(payload, parsed) & payload.rlike(r"\A\s*\{"), payload
    )
    frontier = (
        records.select(
            "_raw_id", "_data", explode(array(parse_json(payload))).alias("_unopened")
        )
        .withColumn("_refused", oversized_payload)
        .filter((container_kind(parsed) == "object") | col("_refused").isNotNull())
        .withColumns(
            {"_steps": expr("CAST(array() AS ARRAY<STRING>)"), "_in_array": lit(False)}
        )
    )
    # A path outside an array occurs at most once per record, so its raw id need not be materialized or shuffled.
    raw_id_if_needed = expr(
        "IF(_in_array OR _unopened IS NOT NULL OR _refused IS NOT NULL, _raw_id, NULL)"
    )
    pass_results = []
    for levels in _LEVELS_PER_PASS:
        if pass_results and frontier.isEmpty():
            break
        pass_results.append(
            materialize(
                _explode_levels(frontier, levels).withColumn(
                    "_raw_id", raw_id_if_needed
                )
            )
        )
        frontier = pass_results[-1].filter("_unopened IS NOT NULL")

    path_sql = "concat_ws('', '$', transform(_steps, name -> IF(name IS NULL, '[*]', to_json(array(name)))))"
    remaining = frontier.union(pass_results[0].filter("_refused IS NOT NULL"))
    traversed = remaining.select(
        "*",
        explode(
            outsized.count_json_paths(coalesce("_refused", json_text(parsed)))
        ).alias("below"),
    )
    exploded = reduce(DataFrame.union, pass_results).filter("_refused IS NULL")
    # Pre-aggregate by path segments before formatting them as a path string.
    path_counts = exploded.groupBy(
        "_steps", expr("IF(_in_array, _raw_id, NULL) AS _record"), "json_kind"
    ).count()
    return (
        path_counts.selectExpr(
            "_steps",
            "_record",
            "'' AS _below",
            "json_kind",
            "0L AS _deeper",
            "count AS _values",
        )
        .union(traversed.select("_steps", "_raw_id", "below.*"))
        .groupBy(
            expr(f"{path_sql} || _below AS path"),
            "json_kind",
            expr("size(_steps) + _deeper AS depth"),
        )
        .agg(
            expr("sum(_values) AS value_count"),
            expr(
                "count(DISTINCT _record) + sum(IF(_record IS NULL, _values, 0)) AS record_count"
            ),
        )
    )


def _explode_levels(containers: DataFrame, levels: int) -> DataFrame:
    """Explode containers into one row per value, up to `levels` deep. Only the deepest remain in `_unopened`.

    `_steps` holds the path segments of each value: a field name for an object, or null for an array.
    """
    tvf = containers.sparkSession.tvf
    kind = when(col("_opens"), variant_kind(col("value"))).otherwise(col("json_kind"))
    df = containers.withColumn("json_kind", lit(None).cast("string"))
    for level in range(levels):
        # Emit two rows for each container found in this pass: one to count and one to explode.
        fan_out_sql = "explode(IF(_unopened IS NULL, array(false), array(false, true)))"
        df = (
            df.withColumn("_opens", expr(fan_out_sql if level else "_refused IS NULL"))
            .withColumn("_unopened", expr("IF(_opens, _unopened, NULL)"))
            .lateralJoin(tvf.variant_explode_outer(col("_unopened").outer()))
            .filter("pos IS NOT NULL OR NOT _opens")
            .withColumn("json_kind", kind)
            .selectExpr(
                "_raw_id",
                "_refused",
                "IF(_opens, concat(_steps, array(key)), _steps) AS _steps",
                "json_kind",
                "_in_array OR _opens AND key IS NULL AS _in_array",
                "IF(json_kind IN ('object', 'array'), value, NULL) AS _unopened",
            )
        )
    return df
