"""Deduplication audits: cursor anomalies, duplicate payloads, hot keys and raw-to-final reconciliation."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    lit,
    make_dt_interval,
    row_number,
    sha2,
    struct,
    unhex,
    when,
)

from keyfold.columns import RECORD_COLUMNS, is_pending, quoted
from keyfold.functions.payloads import compact_json
from keyfold.operators.records import get_field_parser
from keyfold.operators.skew import salted_join
from keyfold.operators.versions import select_key_versions, version_struct
from keyfold.runtime import materialize
from keyfold.spec import StreamSpec


def cursor_conflicts(records: DataFrame, spec: StreamSpec) -> DataFrame:
    """Return the (key, cursor) pairs with conflicting contents, which only the tie-breaker resolves.

    `undecided` is true if the contents still differ among the most recently extracted records.
    """
    version_columns = [quoted(name) for name in spec.version_names]
    content_stats = (
        select_key_versions(records, spec, fields=spec.content_names)
        .filter(f"{quoted(spec.cursor)} IS NOT NULL")
        .groupBy(*version_columns, "is_tombstone", *map(quoted, spec.content_names))
        .agg(
            count("*").alias("_records"),
            F.max(struct("_extracted_at", *spec.tie_break)).alias("_last"),
        )
    )
    # Pick the lowest raw id among the most recently extracted contents; it matches the kept id only if there is no tie.
    min_tied_raw_id = "min_by(_last._raw_id, (TIMESTAMP_NTZ '1970-01-01' - _last._extracted_at, _last))"
    return (
        content_stats.groupBy(*version_columns)
        .agg(
            expr("sum(_records) AS records"),
            expr("count(*) AS contents"),
            expr("max(_last)._raw_id AS kept_raw_id"),
            expr(f"max(_last)._raw_id != {min_tied_raw_id} AS undecided"),
        )
        .filter("contents > 1")
    )


def find_future_cursors(
    records: DataFrame, spec: StreamSpec, tolerance: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return the latest versions whose timestamp cursor is more than `tolerance` after their extraction time.

    Such a version blocks real updates until the clock passes its cursor. `blocked_records` counts the
    key's records extracted after it, and `blocked_deletes` counts the tombstones among them.
    """
    versions = materialize(select_key_versions(records, spec))
    latest = col("_pin")
    future_versions = (
        versions.groupBy(spec.key_columns)
        .agg(F.max(version_struct(spec, "is_tombstone")).alias("_pin"))
        .filter(
            latest[spec.cursor] - latest["_extracted_at"]
            > make_dt_interval(secs=lit(tolerance.total_seconds()))
        )
    )
    return (
        salted_join(versions, future_versions, spec.key)
        .groupBy(*spec.key_columns, "_pin")
        .agg(
            expr("count_if(_extracted_at > _pin._extracted_at) AS blocked_records"),
            expr(
                "count_if(_extracted_at > _pin._extracted_at AND is_tombstone) AS blocked_deletes"
            ),
        )
        .select(
            *spec.key_columns,
            *(
                latest[name].alias(name)
                for name in ("_raw_id", spec.cursor, "_extracted_at", "is_tombstone")
            ),
            "blocked_records",
            "blocked_deletes",
        )
    )


def compare_null_cursor_order(records: DataFrame, spec: StreamSpec) -> DataFrame:
    """Return keys whose latest version changes if null cursors rank first, with the `effect` on the final table."""
    latest_version_aggs = [
        F.max(
            version_struct(replace(spec, null_cursor=null_order), "is_tombstone")
        ).alias(f"_nulls_{null_order}")
        for null_order in ("last", "first")
    ]
    return (
        select_key_versions(records, spec)
        .groupBy(spec.key_columns)
        .agg(*latest_version_aggs)
        .filter("_nulls_last._raw_id != _nulls_first._raw_id")
        .selectExpr(
            *spec.key_columns,
            "_nulls_last._raw_id AS nulls_last_raw_id",
            "_nulls_first._raw_id AS nulls_first_raw_id",
            """CASE WHEN _nulls_last.is_tombstone AND _nulls_first.is_tombstone THEN 'none'
                    WHEN _nulls_last.is_tombstone THEN 'revived'
                    WHEN _nulls_first.is_tombstone THEN 'deleted'
                    ELSE 'replaced' END AS effect""",
        )
    )


def find_duplicate_payloads(records: DataFrame, spec: StreamSpec) -> DataFrame:
    """Return one row per payload delivered under multiple raw ids, ignoring whitespace and field order.

    Payloads are grouped by the SHA-256 of their compact JSON to avoid shuffling the payload text.
    """
    parser = get_field_parser(spec, spec.key)
    return (
        parser(records)
        .filter(parser.is_readable)
        .groupBy(
            unhex(sha2(compact_json(col("_data")), 256)).alias("_digest"),
            *parser.columns,
        )
        .agg(
            expr("min(struct(_extracted_at, _raw_id)) AS _first"),
            expr("count(*) AS copies"),
            expr("max(_extracted_at) AS last_seen"),
        )
        .filter("copies > 1")
        .selectExpr(
            "_first._raw_id AS first_raw_id",
            *spec.key_columns,
            "copies",
            "_first._extracted_at AS first_seen",
            "last_seen",
        )
    )


def hot_keys(raw: DataFrame, spec: StreamSpec, top: int = 100) -> DataFrame:
    """Return the `top` keys by record count, with their rank (`place`) and their share of all keyed records."""
    parser = get_field_parser(spec, spec.key)
    key_columns = spec.key_columns
    # The grand total is computed in the same pass, as a row with a null key that sorts first.
    sort_order = [desc("records"), *key_columns]
    top_counts = (
        parser(raw)
        .filter(parser.is_keyed)
        .select(
            *parser.columns,
            parser.is_tombstone.alias("_is_tombstone"),
            "_data",
            "_loaded_at",
        )
        .groupingSets([key_columns, []], *key_columns)
        .agg(
            expr("count(*) AS records"),
            expr("count_if(_loaded_at IS NULL) AS pending_records"),
            expr("count_if(_is_tombstone) AS tombstones"),
            expr("sum(octet_length(_data)) AS payload_bytes"),
        )
        .orderBy(*sort_order)
        .limit(top + 1)
    )
    rank_window = Window.orderBy(*sort_order)
    return top_counts.select(
        *key_columns,
        (row_number().over(rank_window) - 1).cast("bigint").alias("place"),
        "records",
        "pending_records",
        "tombstones",
        "payload_bytes",
        (col("records") / first("records").over(rank_window)).alias("record_share"),
    ).filter("place > 0")


def reconcile(raw: DataFrame, final: DataFrame, spec: StreamSpec) -> DataFrame:
    """Compare the final table with the loaded raw records and return one row per key and `problem`.

    * `duplicate`: the key has multiple rows.
    * `missing`: its latest version is live, but it has no row.
    * `undeleted`: its latest version is a tombstone, but it has a row.
    * `orphan`: one of its rows references a raw id that matches no loaded, keyed record.
    * `differs`: one of its rows differs from the referenced record in a non-JSON field.
    """
    compared_fields = [field.name for field in spec.fields if field.type != "json"]
    values = struct(*map(quoted, compared_fields))
    loaded = materialize(
        select_key_versions(raw.filter(~is_pending()), spec, fields=compared_fields)
    )
    expected = loaded.groupBy(spec.key_columns).agg(
        F.max(version_struct(spec, "is_tombstone"))["is_tombstone"].alias("_deleted")
    )
    actual = (
        final.groupBy(*spec.key_columns, "_raw_id", values.alias("_stored"))
        .agg(count("*").alias("_copies"))
        .join(loaded.select("_raw_id", values.alias("_sent")), "_raw_id", "left")
        .groupBy(spec.key_columns)
        .agg(
            expr("sum(_copies) AS _rows"),
            expr("bool_or(_sent IS NULL) AS _orphan"),
            expr("bool_or(_sent != _stored) AS _differs"),
        )
    )
    checks = {
        "duplicate": "_rows > 1",
        "missing": "NOT _deleted AND _rows IS NULL",
        "undeleted": "_deleted AND _rows IS NOT NULL",
        "orphan": "_orphan",
        "differs": "_differs",
    }
    problems = array_compact(
        array(*(when(expr(condition), name) for name, condition in checks.items()))
    )
    return expected.join(actual, list(spec.key), "full").select(
        *spec.key_columns,
        explode(problems).alias("problem"),
        expr("nvl(_rows, 0) AS stored_rows"),
    )


def count_final_rows_per_record(
    raw: DataFrame, final: DataFrame, spec: StreamSpec
) -> DataFrame:
    """Return each record of a compacted raw table with its key, `is_loaded` and the key's `final_rows` count."""
    parser = get_field_parser(spec, spec.key)
    latest_records = parser(raw).select(
        *parser.columns, *RECORD_COLUMNS, (~is_pending()).alias("is_loaded")
    )
    final_counts = final.groupBy(spec.key_columns).agg(count("*").alias("final_rows"))
    return latest_records.join(final_counts, list(spec.key), "left").fillna(
        0, "final_rows"
    )
