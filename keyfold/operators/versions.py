"""Order each key's versions and deduplicate to the latest.

The winner for a key is the version with the greatest cursor, then extraction time, then tie-breaker.
Taking the maximum is associative, commutative and idempotent, so the winner does not depend on
batching, arrival order or duplicate delivery.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lit, max_by, row_number, struct

from keyfold.columns import quoted
from keyfold.operators.records import get_field_parser, select_tombstones
from keyfold.operators.skew import SkewAwareWindow
from keyfold.spec import StreamSpec


def version_order(
    spec: StreamSpec,
    cursor: Column | None = None,
    ties: Sequence[str] | None = None,
    fields: Sequence[str] = (),
) -> list[Column]:
    """Return the columns that sort versions from oldest to latest, assuming nulls sort first.

    `cursor` and the tie-break `fields` default to their declared columns. Typed rows have no payload, so
    order them with `ties=["_raw_id"]`.
    """
    cursor = col(quoted(spec.cursor)) if cursor is None else cursor
    null_order = [cursor.isNull()] if spec.null_cursor == "first" else []
    tie_breakers = (
        "_extracted_at",
        *map(quoted, fields or spec.tie_fields),
        *(ties or spec.tie_break),
    )
    return [*null_order, cursor, *map(expr, tie_breakers)]


def version_struct(spec: StreamSpec, *extra_cols: str) -> Column:
    """Build a sortable version struct, so that `max` returns the latest version along with its `extra_cols`."""
    return struct(*version_order(spec), *extra_cols)


def keep_max_per_group(
    df: DataFrame, group_cols: Sequence[Column | str], order: Sequence[Column]
) -> DataFrame:
    """Keep the greatest row of each group by `order`, with nulls ranked lowest.

    Spark keeps one row per group and task before the shuffle, so skewed groups add no extra cost.
    """
    window = Window.partitionBy(*group_cols).orderBy(
        *(column.desc_nulls_last() for column in order)
    )
    return (
        df.withColumn("_place", row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def select_key_versions(
    records: DataFrame, spec: StreamSpec, *extra_cols: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Project records with a valid key to key and ordering columns, `is_tombstone`, `extra_cols` and typed `fields`."""
    parser = get_field_parser(spec, (*spec.version_names, *fields))
    passthrough_cols = dict.fromkeys(("_extracted_at", *spec.tie_break, *extra_cols))
    return (
        parser(records)
        .filter(parser.is_keyed)
        .select(
            *parser.columns,
            parser.is_tombstone.alias("is_tombstone"),
            *passthrough_cols,
        )
    )


def rank_versions(records: DataFrame, spec: StreamSpec) -> DataFrame:
    """Rank records with a valid key, adding `version_rank` (1 is the latest) and the key's count of `versions`."""
    numbered = SkewAwareWindow(
        select_key_versions(records, spec), spec.key, version_order(spec)
    ).with_number("_number", "versions")
    return numbered.select(
        "_raw_id",
        *map(quoted, spec.version_names),
        "_extracted_at",
        "is_tombstone",
        expr("versions - _number + 1 AS version_rank"),
        "versions",
    )


def drop_superseded(typed_rows: DataFrame, spec: StreamSpec) -> DataFrame:
    """Deduplicate to the latest typed row per key, kept intact, and add the count of `removed_rows`."""
    latest_row = max_by(struct("*"), struct(*version_order(spec, ties=["_raw_id"])))
    return (
        typed_rows.groupBy(spec.key_columns)
        .agg(latest_row.alias("_newest"), expr("count(*) - 1 AS removed_rows"))
        .select("_newest.*", "removed_rows")
    )


def apply_cdc_deletes(
    typed_rows: DataFrame, raw: DataFrame, spec: StreamSpec
) -> DataFrame:
    """Remove the typed rows whose key was deleted by a tombstone in `raw`.

    A tombstone applies only if it is the latest version of its key, so reinserted keys are kept.
    """
    deletes = select_key_versions(select_tombstones(raw, spec), spec).drop("_data")
    versions = (
        typed_rows.withColumn("is_tombstone", lit(False))
        .select(*map(quoted, deletes.columns))
        .union(deletes)
    )
    order = [*version_order(spec, ties=["_raw_id"]), col("is_tombstone")]
    deleted_keys = (
        keep_max_per_group(versions, spec.key_columns, order)
        .filter("is_tombstone")
        .select(spec.key_columns)
    )
    return typed_rows.join(deleted_keys, list(spec.key), "left_anti").select(
        *map(quoted, typed_rows.columns)
    )


def drop_deleted_rows(typed_rows: DataFrame, spec: StreamSpec) -> DataFrame:
    """Filter deletes out of deduplicated rows. The stream must declare its delete marker as a string or JSON.

    The marker column is also dropped, since it is null in every remaining row.
    """
    if spec.field(spec.delete_marker).type not in ("string", "json"):
        raise ValueError(
            f"Declare {spec.delete_marker!r} as a string: other types read some markers as null"
        )
    return typed_rows.filter(col(quoted(spec.delete_marker)).isNull()).drop(
        spec.delete_marker
    )
