"""Per-key change history: validity periods, change events, late arrivals, deletes and restores.

These operators read a *feed*: the uncompacted log of every record a source delivered. Some also need
`sync_no`, the number of the sync that delivered each record. Records without a valid key are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    struct,
    when,
)

from keyfold.columns import quoted
from keyfold.operators.records import deduplicate_records, get_field_parser
from keyfold.operators.skew import SkewAwareWindow, salted_join
from keyfold.operators.versions import (
    keep_max_per_group,
    select_key_versions,
    version_order,
    version_struct,
)
from keyfold.runtime import materialize
from keyfold.spec import StreamSpec


def change_action() -> Column:
    """Derive the change `action` from `old_raw_id` and `new_raw_id`, where a null id means the row does not exist."""
    return expr("""CASE WHEN old_raw_id <=> new_raw_id THEN 'none'
                WHEN old_raw_id IS NULL THEN 'insert'
                WHEN new_raw_id IS NULL THEN 'delete'
                ELSE 'update' END AS action""")


def build_version_history(feed: DataFrame, spec: StreamSpec) -> DataFrame:
    """Build an SCD Type 2 history: one typed row per live version, with its `valid_to` cursor and `is_current`.

    Records with the same key and cursor are deduplicated with the standard tie-breaker. A tombstone closes
    the previous period but produces no row. Records without a valid cursor cannot be ordered and are excluded.
    """
    parser = get_field_parser(spec)
    cursor = col(quoted(spec.cursor))
    tie_breakers = [col(name) for name in ("_extracted_at", *spec.tie_break)]
    valid = parser(feed).filter(parser.is_keyed & parser.value[spec.cursor].isNotNull())
    typed = valid.select(
        *parser.typed_row,
        parser.is_tombstone.alias("_is_tombstone"),
        struct(*tie_breakers).alias("_ties"),
    )
    versions = keep_max_per_group(
        typed, [*spec.key_columns, cursor], [col("_ties")]
    ).drop("_ties")
    return (
        SkewAwareWindow(versions, spec.key, [cursor])
        .with_next("valid_to", cursor)
        .filter("NOT _is_tombstone")
        .drop("_is_tombstone")
        .withColumn("is_current", expr("valid_to IS NULL"))
    )


def field_changes(records: DataFrame, spec: StreamSpec) -> DataFrame:
    """Return the `changed_fields` between consecutive live versions of each key, omitting unchanged versions."""
    cursor = col(quoted(spec.cursor))
    versions = select_key_versions(records, spec, fields=spec.content_names).filter(
        cursor.isNotNull()
    )
    content = struct("_raw_id", "is_tombstone", *map(quoted, spec.content_names))
    previous = col("_before")
    changed_fields = [
        when(~previous[name].eqNullSafe(col(quoted(name))), name)
        for name in spec.content_names
    ]
    return (
        SkewAwareWindow(versions, spec.key, version_order(spec))
        .with_previous("_before", content)
        .filter("NOT is_tombstone AND NOT _before.is_tombstone")
        .select(
            "_raw_id",
            *map(quoted, spec.version_names),
            previous["_raw_id"].alias("previous_raw_id"),
            concat_ws(",", *changed_fields).alias("changed_fields"),
        )
        .filter("changed_fields != ''")
    )


def find_late_updates(feed: DataFrame, spec: StreamSpec) -> DataFrame:
    """Return live records already superseded by a live version from an earlier sync, along with that version."""
    versions = select_key_versions(feed, spec, "sync_no").distinct()
    version = version_struct(spec, "sync_no", "is_tombstone")
    latest_prior = col("_kept")
    # Rows are sorted oldest first within a sync, so a preceding row with a higher version is from an earlier sync.
    return (
        SkewAwareWindow(versions, spec.key, ["sync_no", *version_order(spec)])
        .with_greatest_before("_kept", version)
        .filter(
            expr("NOT is_tombstone AND NOT _kept.is_tombstone")
            & (latest_prior > version)
        )
        .select(
            "_raw_id",
            *spec.key_columns,
            "sync_no",
            quoted(spec.cursor),
            latest_prior["_raw_id"].alias("kept_raw_id"),
            latest_prior["sync_no"].alias("kept_sync_no"),
            latest_prior[spec.cursor].alias(f"kept_{spec.cursor}"),
        )
    )


def compute_net_changes_per_sync(feed: DataFrame, spec: StreamSpec) -> DataFrame:
    """Compute, in a single pass, the net insert, update or delete that each sync applies to each key's final row.

    Each key is first reduced to its latest version per sync, so the window sees at most one row per sync.
    """
    latest_version = F.max(version_struct(spec, "is_tombstone")).alias("_best")
    sync_window = Window.partitionBy(*spec.key_columns).orderBy("sync_no")
    return (
        select_key_versions(feed, spec, "sync_no")
        .groupBy(*spec.key_columns, "sync_no")
        .agg(latest_version)
        .withColumn("_winner", F.max("_best").over(sync_window))
        .withColumn(
            "new_raw_id", expr("IF(_winner.is_tombstone, NULL, _winner._raw_id)")
        )
        .withColumn("old_raw_id", lag("new_raw_id").over(sync_window))
        .select(
            "sync_no", *spec.key_columns, change_action(), "old_raw_id", "new_raw_id"
        )
        .filter("action != 'none'")
    )


def build_change_events(
    state: DataFrame, batch: DataFrame, spec: StreamSpec, order_by: Sequence[str]
) -> DataFrame:
    """Build a change event for each incoming record that changes its key's current row.

    Args:
        state: the latest version of each key so far, with the schema returned by `select_key_versions`.
        batch: incoming records, applied in order of the `order_by` columns, then extraction time.

    Returns:
        The `action`, the record's typed row, the `old_raw_id` of the row it replaces, and the `order_by` columns.
    """
    incoming = materialize(
        select_key_versions(deduplicate_records(batch), spec, "_data", *order_by)
    )
    existing = state.join(
        incoming.select(spec.key_columns).distinct(), list(spec.key), "left_semi"
    )
    combined = incoming.withColumn("_is_new", lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    version = version_struct(spec, "is_tombstone")
    parser = get_field_parser(spec)
    changes = (
        SkewAwareWindow(
            combined, spec.key, ["_is_new", *order_by, "_extracted_at", "_raw_id"]
        )
        .with_greatest_before("_before", version)
        .filter(col("_is_new") & coalesce(version > col("_before"), lit(True)))
        .withColumn(
            "old_raw_id", expr("IF(_before.is_tombstone, NULL, _before._raw_id)")
        )
        .withColumn("new_raw_id", expr("IF(is_tombstone, NULL, _raw_id)"))
        .select(
            change_action(),
            "old_raw_id",
            "_raw_id",
            "_data",
            "_extracted_at",
            *order_by,
        )
        .filter("action != 'none'")
    )
    return parser(changes).select("action", *parser.typed_row, "old_raw_id", *order_by)


def count_updates_blocked_by_deletes(
    feed: DataFrame, compacted_raw: DataFrame, spec: StreamSpec
) -> DataFrame:
    """For each key with a tombstone in the compacted raw table, count the later updates that it blocked.

    `blocked_same_sync` counts live records extracted after the tombstone in the same sync, and
    `blocked_later_syncs` counts live records from later syncs.
    """
    versions = materialize(select_key_versions(feed, spec, "sync_no").distinct())
    tombstones = (
        versions.filter("is_tombstone")
        .join(compacted_raw, "_raw_id", "left_semi")
        .select(*spec.key_columns, version_struct(spec, "sync_no").alias("_delete"))
    )
    tombstone = col("_delete")
    same_sync = expr(
        "NOT is_tombstone AND sync_no = _delete.sync_no AND _extracted_at > _delete._extracted_at"
    )
    later_sync = expr("NOT is_tombstone AND sync_no > _delete.sync_no")
    return (
        salted_join(versions, tombstones, spec.key)
        .groupBy(*spec.key_columns, "_delete")
        .agg(
            count_if(same_sync).alias("blocked_same_sync"),
            count_if(later_sync).alias("blocked_later_syncs"),
        )
        .select(
            *spec.key_columns,
            tombstone["_raw_id"].alias("tombstone_raw_id"),
            tombstone["sync_no"].alias("sync_no"),
            tombstone[spec.cursor].alias(spec.cursor),
            "blocked_same_sync",
            "blocked_later_syncs",
        )
    )


def find_restored_rows(
    feed: DataFrame, final: DataFrame, spec: StreamSpec
) -> DataFrame:
    """Return final rows restored after a delete, with the latest tombstone and whether it came in the `same_sync`."""
    version = version_struct(spec, "sync_no")
    tombstoned_keys = (
        select_key_versions(feed, spec, "sync_no")
        .groupBy(spec.key_columns)
        .agg(
            F.max(version).alias("_winner"),
            F.max(when(col("is_tombstone"), version)).alias("_delete"),
        )
        .filter("_delete IS NOT NULL")
    )
    return final.join(tombstoned_keys, list(spec.key)).selectExpr(
        *map(quoted, final.columns),
        "_delete._raw_id AS tombstone_raw_id",
        "_delete.sync_no = _winner.sync_no AS same_sync",
    )


def evaluate_tombstone_retention(
    feed: DataFrame, spec: StreamSpec, retention_days: Sequence[int]
) -> DataFrame:
    """For each retention period, count the current `tombstones`, the `purgeable` ones and the keys `revived`.

    A tombstone expires that many days after its extraction. It is purgeable once the feed's latest
    extraction time is past the expiry. Purging it would restore the key if a live record was extracted after expiry.
    """
    deleted_keys = (
        select_key_versions(feed, spec)
        .groupBy(spec.key_columns)
        .agg(
            F.max(version_struct(spec, "is_tombstone")).alias("_winner"),
            expr("max(IF(is_tombstone, NULL, _extracted_at)) AS _last_live"),
        )
        .filter("_winner.is_tombstone")
        .withColumn("_now", feed.select(F.max("_extracted_at")).scalar())
    )

    def build_retention_metrics(days: int) -> Column:
        expiry = expr(f"_winner._extracted_at + INTERVAL {days:d} DAYS")
        return struct(
            lit(days).cast("bigint").alias("retention_days"),
            count("*").alias("tombstones"),
            count_if(expiry < col("_now")).alias("purgeable"),
            count_if(expiry < col("_last_live")).alias("revived"),
        )

    return deleted_keys.select(
        inline(array(*map(build_retention_metrics, retention_days)))
    )
