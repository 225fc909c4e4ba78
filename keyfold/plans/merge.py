"""Type and deduplicate: merge a stream's pending records into its final table.

A merge validates keys, selects the winning record per key, replaces the final table's rows, and compacts
raw to the winners, marked as loaded. Winning tombstones stay in raw so that a late-arriving older update
cannot undo a delete. Both tables are range-partitioned by key, and raw rows store their typed key, so
a later batch only needs to rewrite the files that contain its keys.

The two tables cannot be committed atomically, so the final table is always published first. A crash
between the commits leaves the records pending, and the next run selects the same winners.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import datetime
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from keyfold.columns import RECORD_COLUMNS, is_pending, quoted, utc_literal
from keyfold.errors import DeclarationError, MissingKeyError, RunStopped
from keyfold.operators.history import change_action
from keyfold.operators.keys import with_key_error_reason
from keyfold.operators.records import mark_loaded, select_pending
from keyfold.operators.versions import keep_max_per_group
from keyfold.operators.winners import get_winner_selector
from keyfold.runtime import (
    HASHED_ROW_BYTES,
    broadcast_if_small,
    cached,
    concurrently,
    discarding_intermediates,
    materialize,
    estimate_task_count,
)
from keyfold.sources.files import FileSet, Layout
from keyfold.sources.warehouse import StreamTables

Keyless = Literal["fail", "quarantine"]

# These thresholds affect only the plan, not the result. Tables are fully rewritten if they are small or the batch
# is a large share of their size. For large tables, winners are materialized instead of cached.
SMALL_TABLE_BYTES = 16 << 20
LARGE_BATCH_SHARE = 0.125
LARGE_TABLE_BYTES = 1 << 30

# Metadata key on both tables: the spec digest and final table version of the last merge that left them consistent.
_MERGED_AT = "settled_at"


def type_and_dedupe(
    tables: StreamTables,
    now: datetime | None = None,
    *,
    keyless: Keyless = "fail",
    extracted_before: datetime | None = None,
    should_stop: Callable[[], bool] = lambda: False,
) -> None:
    """Merge pending records and fully deduplicate both tables to one row per key.

    Tables modified only by merges and new records are *settled*: keys without a pending record need
    no repair. For settled tables, a small batch rewrites only the files containing its keys, and an
    empty batch is a no-op. Incremental and full merges produce the same rows.

    Args:
        now: the load timestamp, in UTC. Defaults to the current time.
        keyless: how to handle pending records with missing keys: `fail` with `MissingKeyError`
            before any table is written, or move them to `quarantine`.
        extracted_before: merge only records extracted before this time. The rest stay pending,
            and files containing only deferred records are not rewritten.
        should_stop: called after the final table is published. If it returns true, the run aborts
            with `RunStopped`, leaving the same state as a shutdown at that point.
    """
    run = _MergeRun(tables, now, keyless, extracted_before, should_stop)
    existing_bytes = run.final.size + run.keyed.size
    is_small_batch = (
        existing_bytes >= SMALL_TABLE_BYTES
        and run.loose.size <= LARGE_BATCH_SHARE * existing_bytes
    )
    if not run.loose.files and run.is_settled:
        return
    with discarding_intermediates(tables.spark):
        if is_small_batch and run.is_settled:
            run.merge_touched_keys()
        else:
            run.merge_all_keys()


def merge_touched_keys(
    tables: StreamTables,
    now: datetime | None = None,
    *,
    keyless: Keyless = "fail",
    extracted_before: datetime | None = None,
) -> DataFrame:
    """Incrementally merge keys with pending records. Other rows, including duplicates, are left unchanged.

    Only key columns are scanned to find the files containing affected keys, and only those files are
    rewritten. Small files from earlier runs are compacted too. See `type_and_dedupe` for the options.

    Returns:
        One row per affected key, with the `old_raw_id` and `new_raw_id` of its final row (null if
        absent) and the `action`: insert, update, delete or none.
    """
    selector = get_winner_selector(tables.spec)
    stored_df, winners = _MergeRun(
        tables, now, keyless, extracted_before
    ).merge_touched_keys()
    before_df = selector.winners(stored_df).selectExpr(
        *selector.key, "_raw_id AS old_raw_id"
    )
    after_df = winners.selectExpr(
        *selector.key, "IF(_is_tombstone, NULL, _raw_id) AS new_raw_id"
    )
    changes_df = after_df.join(before_df, selector.key, "left")
    return changes_df.select(
        *selector.declared_key, change_action(), "old_raw_id", "new_raw_id"
    )


def merge_pending(
    tables: StreamTables,
    now: datetime | None = None,
    *,
    keyless: Keyless = "fail",
    extracted_before: datetime | None = None,
    touched_only: bool = False,
) -> None:
    """Run `type_and_dedupe`, or `merge_touched_keys` if `touched_only` is set, discarding its change report."""
    merge = merge_touched_keys if touched_only else type_and_dedupe
    with discarding_intermediates(tables.spark):
        merge(tables, now, keyless=keyless, extracted_before=extracted_before)


class _MergeRun:
    """A single merge over snapshots of the raw and final tables taken at the start of the run."""

    def __init__(
        self,
        tables: StreamTables,
        now: datetime | None,
        keyless: Keyless,
        extracted_before: datetime | None,
        should_stop: Callable[[], bool] = lambda: False,
    ):
        self._tables = tables
        self._now = now
        self._keyless = keyless
        self._should_stop = should_stop
        self._contest = get_winner_selector(tables.spec)
        # Snapshot final first, so a concurrent merge that commits after this line is detected before publishing.
        self.final = tables.final.snapshot()
        self._raw = tables.raw.snapshot()
        if self.final.schema.simpleString() != tables.spec.final_schema.simpleString():
            raise DeclarationError(
                f"{tables.spec.name}: the final table has other columns than declared; backfill them, or rebuild it"
            )
        self.keyed, self.loose = tables.keyed_files(self._raw), tables.loose_files(
            self._raw
        )
        self._waits = lit(False)
        self._some_wait = extracted_before is not None
        if self._some_wait:
            self._waits = is_pending() & (
                col("_extracted_at") >= utc_literal(extracted_before)
            )
            self.loose = self.loose.holding(lambda df: df.filter(~self._waits))

    @cached_property
    def is_settled(self) -> bool:
        """Whether the only changes since the last consistent merge are new pending records and expired raw rows."""
        markers = {self.final.notes.get(_MERGED_AT), self._raw.notes.get(_MERGED_AT)}
        is_empty = not self.final.files and not self.keyed.files
        return (
            is_empty or markers == {self._settled_note(self.final.version)}
        ) and not self._has_loose_loaded

    @cached_property
    def _has_loose_loaded(self) -> bool:
        return (
            bool(self.loose.files)
            and not self.loose.rows.filter(~is_pending()).isEmpty()
        )

    def merge_all_keys(self) -> None:
        """Run a full merge: rank the records of every key once and rewrite both tables."""
        selector = self._contest
        spark = self._tables.spark
        loose = (
            self.loose
            if selector.ties_on_payload
            else self._tables.batch_files(self.loose)
        )
        keyed = (
            self.keyed
            if selector.ties_on_payload
            else self._tables.batch_files(self.keyed)
        )
        candidates = selector.from_raw(
            loose.rows_to_parse().filter(~self._waits),
            all_loaded=selector.ties_on_payload,
        )
        if keyed.files:
            candidates = candidates.union(selector.from_keyed(keyed.rows))
        if self.final.files:
            candidates = candidates.union(selector.from_final(self.final.rows))

        total_bytes = self.final.size + self.keyed.size + self.loose.size
        num_partitions = estimate_task_count(
            spark, total_bytes, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

        def partition_for_write(df: DataFrame) -> DataFrame:
            is_small = total_bytes < SMALL_TABLE_BYTES
            return (
                df.coalesce(estimate_task_count(spark, total_bytes))
                if is_small
                else _range_partition_and_sort(df, selector.key, num_partitions)
            )

        winners = partition_for_write(selector.winners(candidates))
        with (
            cached(winners)
            if total_bytes < LARGE_TABLE_BYTES
            else nullcontext(materialize(winners))
        ) as winners:
            self._check_keys(winners, winners.filter("NOT _is_keyed").count())
            raw_df = selector.winning_records(winners)
            if self.final.files and not selector.ties_on_payload:
                if self.is_settled:
                    raw_df = partition_for_write(
                        selector.raw_rows(winners, self.keyed.rows)
                    )
                else:
                    referenced_df = selector.records_named_by(
                        winners, self.loose.plus(self.keyed).rows.filter(~self._waits)
                    )
                    raw_df = raw_df.union(partition_for_write(referenced_df))
            self._commit(
                selector.final_rows(winners),
                self.final,
                raw_df,
                self.keyed,
                settles=True,
            )

    def merge_touched_keys(self) -> tuple[DataFrame, DataFrame]:
        """Rewrite the files containing the batch's keys. Returns the existing rows and the winners for those keys."""
        selector = self._contest
        key = self._tables.spec.key
        pending_df = select_pending(
            self._tables.batch_files(self.loose).rows_to_parse()
        ).filter(~self._waits)
        batch_winners = materialize(selector.winners(selector.from_raw(pending_df)))
        touched = _TouchedKeys(batch_winners, selector.key)
        self._check_keys(batch_winners, touched.keyless)

        stale_final, stale_raw = concurrently(
            self._tables.spark,
            lambda: self.final.holding(lambda df: touched.matching(df, key)).plus(
                self.final.small_files()
            ),
            lambda: self.keyed.holding(
                lambda df: touched.matching(df, selector.key)
            ).plus(self.keyed.small_files()),
        )
        loaded_df = stale_raw.rows
        if self._has_loose_loaded:
            loaded_df = loaded_df.union(
                selector.keyed(self.loose.rows.filter(~is_pending()))
            )
        matched_final = touched.matching(stale_final.rows, key)
        matched_raw = touched.matching(loaded_df, selector.key)
        matched_final = selector.from_final(matched_final)
        candidates = (
            batch_winners.filter("_is_keyed")
            .union(matched_final)
            .union(selector.from_keyed(matched_raw))
        )
        winners = materialize(selector.winners(candidates))

        final_df = touched.others(stale_final.rows, key).union(
            selector.final_rows(winners)
        )
        raw_df = selector.raw_rows(winners, matched_raw)
        if not self.is_settled:
            raw_df = keep_max_per_group(
                raw_df, selector.key, [col("_cursor"), col("_loaded_at")]
            )
        raw_df = touched.others(loaded_df, selector.key).union(raw_df)
        num_final_files = math.ceil(
            (stale_final.size + self.loose.size) / self.final.usual_file_size()
        )
        num_raw_files = math.ceil(
            (stale_raw.size + self.loose.size) / self.keyed.usual_file_size()
        )
        final_df = _range_partition_and_sort(final_df, key, num_final_files)
        raw_df = _range_partition_and_sort(raw_df, selector.key, num_raw_files)
        self._commit(final_df, stale_final, raw_df, stale_raw, settles=self.is_settled)
        return matched_final, winners

    def _check_keys(self, winners: DataFrame, missing_key_count: int) -> None:
        """Fail on records with missing keys or quarantine them, depending on the `keyless` policy."""
        if missing_key_count:
            if self._keyless != "quarantine":
                raise MissingKeyError(self._tables.spec.name, missing_key_count)
            rejected_df = winners.filter("NOT _is_keyed").select(*RECORD_COLUMNS)
            self._tables.set_aside(
                with_key_error_reason(rejected_df, self._tables.spec)
            )

    def _commit(
        self,
        final_df: DataFrame,
        stale_final: FileSet,
        raw_df: DataFrame,
        stale_keyed: FileSet,
        settles: bool,
    ) -> None:
        """Write replacements for the stale and loose files, then publish the final table followed by raw."""
        tables, spark = self._tables, self._tables.spark
        new_final, new_raw = concurrently(
            spark,
            lambda: tables.final.draft(final_df, in_order=True),
            lambda: tables.draft_keyed(mark_loaded(raw_df, self._now)),
        )
        if self._some_wait:
            time_layout = Layout(cluster_by=("_extracted_at",))
            new_raw = new_raw.plus(
                time_layout.write(
                    self.loose.rows.filter(self._waits), tables.raw.new_data_folder()
                )
            )
        notes = {
            _MERGED_AT: self._settled_note(self.final.version + 1) if settles else None
        }
        tables.final.publish(
            new_final, stale_final, notes=notes, only_after=self.final.version
        )
        if self._should_stop():
            raise RunStopped(
                f"{tables.spec.name}: stopped before the raw table was compacted and stamped"
            )
        tables.raw.publish(new_raw, stale_keyed.plus(self.loose), notes=notes)

    def _settled_note(self, final_version: int) -> str:
        return f"{self._tables.spec.version_digest}:{final_version}"


class _TouchedKeys:
    """The keys of a batch's materialized winners, with their min/max range and the `keyless` record count."""

    def __init__(self, batch_winners: DataFrame, key: Sequence[str]):
        has_range = dict(batch_winners.dtypes)[key[0]] in ("bigint", "string")
        self.keyless, estimated_bytes, *self._range = batch_winners.selectExpr(
            "count_if(NOT _is_keyed)",
            f"nvl(sum({HASHED_ROW_BYTES} + octet_length(concat_ws('', {', '.join(key)}))), 0)",
            *(f"{agg}({key[0]})" for agg in ("min", "max") if has_range),
        ).first()
        self._keys = broadcast_if_small(
            batch_winners.filter("_is_keyed").select(*key), estimated_bytes
        )

    def matching(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return rows whose key is in the batch. The key range is pushed down to the scan to skip row groups."""
        if self._range:
            df = df.filter(col(quoted(join_keys[0])).between(*map(lit, self._range)))
        return self._join(df, join_keys, "left_semi")

    def others(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return rows whose key is not in the batch."""
        return self._join(df, join_keys, "left_anti")

    def _join(self, df: DataFrame, join_keys: Sequence[str], how: str) -> DataFrame:
        return df.join(self._keys.toDF(*join_keys), list(join_keys), how).select(
            *map(quoted, df.columns)
        )


def _range_partition_and_sort(
    df: DataFrame, key: Sequence[str], count: int
) -> DataFrame:
    columns = [quoted(name) for name in key]
    return df.repartitionByRange(max(1, count), *columns).sortWithinPartitions(*columns)
