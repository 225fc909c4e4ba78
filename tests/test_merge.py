"""Tests for merge guarantees on the raw and final tables, covering both merge strategies."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from keyfold import (
    Field,
    append_payloads,
    merge_touched_keys,
    type_and_dedupe,
    type_records,
)
from keyfold.columns import RAW_COLUMNS
from keyfold.errors import (
    DeclarationError,
    MissingKeyError,
    RunStopped,
    WriteConflictError,
)
from keyfold.plans import merge as merging
from keyfold.queries.inputs import USERS, load_users_tables
from tests.helpers import (
    SimulatedCrash,
    sorted_values,
    crash,
    day,
    make_raw_df,
    make_record,
)
from tests.model import results
from tests.model.data import assert_rows_equal, final_table, collect_rows, winners
from tests.model.values import RawRecord


@pytest.fixture
def tables(warehouse):
    return warehouse.stream(USERS).create()


@pytest.fixture(params=[type_and_dedupe, merge_touched_keys])
def merge(request):
    return request.param


def append_raw_rows(tables, *rows):
    tables.raw.append(make_raw_df(tables.spark, rows).coalesce(1))


def snapshot_tables(tables):
    return sorted_values(tables.raw), sorted_values(tables.final)


def test_merge_handles_upserts_cast_errors_deletes_and_duplicate_keys(tables, merge):
    append_raw_rows(
        tables,
        *(make_record(f"a{key}", key, 1, age=30 + key) for key in (1, 2, 3)),
        make_record("a4", 4, 1, ltv=1e-13),
    )
    merge(tables, day(11))
    assert snapshot_tables(tables) == (["a1", "a2", "a3", "a4"],) * 2

    append_raw_rows(
        tables,
        make_record("b1", 1, 2, age=39),
        make_record("b2", 2, 2, address={"zip": "1"}),
        make_record("b3", 3, 2, age="forty"),
    )
    merge(tables, day(12))
    assert snapshot_tables(tables) == (["a4", "b1", "b2", "b3"],) * 2

    append_raw_rows(
        tables,
        make_record("c2", 2, 3, deleted=True),
        *(make_record(f"c5{age}", 5, age, age=age) for age in (40, 42, 41)),
    )
    merge(tables, day(13))
    assert_rows_equal(
        tables.raw.read().select("_raw_id", "_loaded_at"),
        [
            ("a4", day(11)),
            ("b1", day(12)),
            ("b3", day(12)),
            ("c2", day(13)),
            ("c542", day(13)),
        ],
    )
    valid_meta = '{"errors":[]}'
    error_meta = '{"errors":["Problem with `age`"]}'
    assert_rows_equal(
        tables.final.read().select("id", "age", "ltv", "_meta"),
        [
            (1, 39, None, valid_meta),
            (3, None, None, error_meta),
            (4, None, 1e-13, valid_meta),
            (5, 42, None, valid_meta),
        ],
    )


def test_tombstones_block_late_updates_but_not_newer_ones(tables, merge):
    tombstones = [
        make_record(f"delete{key}", key, 5, deleted=True) for key in (1, 2, 3, 4)
    ]
    append_raw_rows(
        tables,
        *tombstones,
        make_record("late1", 1, 4, extracted=2),
        make_record("back2", 2, 6, extracted=2),
    )
    merge(tables)
    assert snapshot_tables(tables) == (
        ["back2", "delete1", "delete3", "delete4"],
        ["back2"],
    )

    merge(tables)
    append_raw_rows(
        tables,
        make_record("late3", 3, 4, extracted=9),
        make_record("back4", 4, 6),
        make_record("stale2", 2, 1, deleted=True),
    )
    merge(tables)
    assert snapshot_tables(tables) == (
        ["back2", "back4", "delete1", "delete3"],
        ["back2", "back4"],
    )


def test_ties_are_broken_by_latest_extraction_then_highest_raw_id(tables):
    append_raw_rows(
        tables,
        make_record("z", 1, 1),
        make_record("a", "1", 1, extracted=2),
        make_record("m", 2, 1),
        make_record("n", 2, 1),
    )
    type_and_dedupe(tables)
    assert snapshot_tables(tables) == (["a", "n"],) * 2


def test_missing_key_fails_merge_before_any_write(tables, merge, tmp_path):
    # The truncated payload is synthetic.
    truncated_row = ("cut", '{"id":2', day(1), None)
    append_raw_rows(
        tables,
        make_record("ok", 1, 1),
        make_record("null", None, 1),
        make_record("word", "abc", 1),
        truncated_row,
    )
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(MissingKeyError) as exc_info:
        merge(tables)
    assert exc_info.value.count == 3
    assert set(tmp_path.rglob("*")) == files_before

    merge(tables, keyless="quarantine")
    assert snapshot_tables(tables) == (["ok"], ["ok"])
    expected_reasons = [("null", "missing"), ("word", "invalid"), ("cut", "unreadable")]
    assert_rows_equal(
        tables.quarantine.read().select("_raw_id", "reason"), expected_reasons
    )


def test_redelivered_batch_leaves_rows_and_load_timestamps_unchanged(tables, merge):
    batch = [
        make_record("live", 1, 1),
        make_record("live", 1, 1),
        make_record("delete", 2, 1, deleted=True),
        make_record("lost", None, 1),
    ]
    table_states = []
    for run_day in (5, 6):
        append_raw_rows(tables, *batch)
        merge(tables, day(run_day), keyless="quarantine")
        table_states.append(
            [
                sorted(collect_rows(table.read()))
                for table in (tables.raw, tables.final, tables.quarantine)
            ]
        )
    assert table_states[0] == table_states[1]
    assert [len(rows) for rows in table_states[0]] == [2, 1, 1]


@pytest.mark.parametrize("dies_at", ["final", "raw"])
def test_rerun_recovers_from_crash_at_either_commit(
    tables, merge, dies_at, monkeypatch
):
    append_raw_rows(tables, make_record("a1", 1, 1), make_record("a2", 2, 1))
    type_and_dedupe(tables, day(5))
    append_raw_rows(
        tables,
        make_record("b1", 1, 2),
        make_record("b2", 2, 2, deleted=True),
        make_record("lost", None, 2),
    )
    monkeypatch.setattr(getattr(tables, dies_at), "publish", crash)
    with pytest.raises(SimulatedCrash):
        merge(tables, day(6), keyless="quarantine")

    tables = tables.reopen()
    assert sorted_values(tables.final) == (
        ["a1", "a2"] if dies_at == "final" else ["b1"]
    )
    assert tables.counts().first().pending_rows == 3
    merge(tables, day(7), keyless="quarantine")
    assert snapshot_tables(tables) == (["b1", "b2"], ["b1"])
    assert sorted_values(tables.raw, "_loaded_at") == [day(7)] * 2
    assert sorted_values(tables.quarantine) == ["lost"]


def test_merge_can_be_stopped_between_commits(tables):
    append_raw_rows(tables, make_record("a", 1, 1))
    with pytest.raises(RunStopped):
        type_and_dedupe(tables, should_stop=lambda: True)
    assert sorted_values(tables.final) == ["a"] and tables.has_pending()


def test_merge_tolerates_cache_eviction_and_concurrent_appends(
    spark, tables, merge, monkeypatch
):
    original_concurrently = merging.concurrently
    appended_rows = []

    def clear_cache_and_append(*args):
        spark.catalog.clearCache()
        appended_rows.append((f"meanwhile {len(appended_rows)}", None))
        append_raw_rows(tables.reopen(), make_record(appended_rows[-1][0], 1, 9))
        return original_concurrently(*args)

    append_raw_rows(tables, make_record("a", 1, 1), make_record("b", 1, 2))
    monkeypatch.setattr(merging, "concurrently", clear_cache_and_append)
    merge(tables, day(5))
    assert_rows_equal(
        tables.raw.read().select("_raw_id", "_loaded_at"),
        [("b", day(5)), *appended_rows],
    )
    assert appended_rows and sorted_values(tables.final) == ["b"]


@pytest.mark.parametrize("by_day", [False, True])
def test_result_is_independent_of_batching_order_and_merge_strategy(
    warehouse, odd_data, by_day
):
    tables = warehouse.stream(USERS).create(by_day)
    rng = random.Random(by_day)
    rows = [
        (record.raw_id, record.data, record.extracted_at, None)
        for record in odd_data.deliveries
    ]
    rng.shuffle(rows)
    for i, merge in enumerate(
        [merge_touched_keys, type_and_dedupe, merge_touched_keys]
    ):
        append_raw_rows(tables, *rows[i::3])
        merge(tables, keyless="quarantine")
    records = [RawRecord(dict(zip(RAW_COLUMNS, row, strict=True))) for row in rows]
    assert_rows_equal(tables.final.read(), final_table(records))
    assert sorted_values(tables.raw) == sorted(
        record.raw_id for record in winners(records)
    )


def test_payload_breaks_ties_across_runs_with_same_raw_id(warehouse, merge):
    tables = warehouse.stream(replace(USERS, tie_break=("_raw_id", "_data"))).create()
    append_raw_rows(
        tables,
        make_record("same", 1, 1, age=2),
        make_record("same", 2, 1, age=2),
        make_record("same", 3, 1, age=2),
    )
    merge(tables)
    append_raw_rows(
        tables, make_record("same", 1, 1, age=1), make_record("same", 2, 1, age=3)
    )
    merge(tables)
    assert_rows_equal(tables.final.read().select("id", "age"), [(1, 2), (2, 3), (3, 2)])
    assert sorted_values(tables.raw, "_data") == [
        make_record("same", key, 1, age=age)[1] for key, age in ((1, 2), (2, 3), (3, 2))
    ]


def test_latest_tombstone_is_preserved_when_live_record_shares_raw_id(tables, merge):
    append_raw_rows(tables, make_record("same", 1, 1), make_record("same", 2, 5, age=2))
    merge(tables)
    tombstone = make_record("same", 1, 5, deleted=True)
    append_raw_rows(tables, tombstone, make_record("same", 2, 1, age=1))
    tables.final.overwrite(tables.final.read())
    merge(tables)
    assert sorted_values(tables.raw, "_data") == [
        tombstone[1],
        make_record("same", 2, 5, age=2)[1],
    ]
    append_raw_rows(tables, make_record("late", 1, 3))
    merge(tables)
    assert sorted_values(tables.final, "id") == [2]


def test_result_is_independent_of_table_size_thresholds(spark, odd_data, monkeypatch):
    second_batch = [
        (record.raw_id, record.data, record.extracted_at, None)
        for record in odd_data.deliveries[:150]
    ]
    outcomes = []
    for small_table_bytes, large_table_bytes in ((1 << 40, 1 << 40), (0, 0)):
        monkeypatch.setattr(merging, "SMALL_TABLE_BYTES", small_table_bytes)
        monkeypatch.setattr(merging, "LARGE_TABLE_BYTES", large_table_bytes)
        monkeypatch.setattr(merging, "LARGE_BATCH_SHARE", 1000)
        tables, table_states = load_users_tables(spark, odd_data.folder), []
        for batch in ([], second_batch):
            append_raw_rows(tables, *batch)
            merging.merge_pending(tables, day(90), keyless="quarantine")
            table_states += [
                Counter(collect_rows(table.read()))
                for table in (tables.raw, tables.final)
            ]
        outcomes.append(table_states)
    assert outcomes[0] == outcomes[1]
    assert outcomes[0][1] == Counter(results.type_and_dedupe(odd_data))


def test_small_batch_of_adjacent_keys_rewrites_few_files(
    spark, tables, configure, monkeypatch
):
    def sync_batch(keys_df, cursor):
        deleted_expr = "IF(id % 10 = 0, 'true', 'null')"
        payload_expr = f"""format_string('{{"id":%d,"updated_at":"{cursor}","_deleted_at":%s}}', id, {deleted_expr}) AS _data"""
        append_payloads(tables, keys_df.selectExpr(payload_expr))
        merging.merge_pending(tables)
        return [set(table.snapshot().files) for table in (tables.raw, tables.final)]

    monkeypatch.setattr(merging, "SMALL_TABLE_BYTES", 1 << 20)
    configure("spark.sql.shuffle.partitions", "32")
    files_before = sync_batch(spark.range(200_000), "2024-01-01")
    files_after = sync_batch(spark.range(70_000, 70_200), "2024-01-02")
    for old_files, new_files in zip(files_before, files_after, strict=True):
        assert len(old_files) >= 32 and len(old_files & new_files) > 0.9 * len(
            old_files
        )
    assert tuple(tables.counts().first())[:3] == (200_000, 0, 180_000)
    assert tables.final.read().filter("day(updated_at) = 2").count() == 180


def test_repeated_merge_is_noop_until_table_is_modified(tables):
    append_raw_rows(tables, make_record("a", 1, 1))
    type_and_dedupe(tables)
    snapshots_before = (tables.raw.snapshot(), tables.final.snapshot())
    type_and_dedupe(tables.reopen())
    assert (tables.raw.snapshot(), tables.final.snapshot()) == snapshots_before
    tables.final.append(tables.final.read())
    type_and_dedupe(tables)
    assert snapshot_tables(tables) == (["a"], ["a"])


def test_stream_definition_change_invalidates_stored_keys(warehouse, tables):
    append_raw_rows(tables, make_record("a", 1, 5, deleted=True))
    type_and_dedupe(tables)
    tables_without_deletes = warehouse.stream(replace(USERS, delete_marker=None))
    assert not tables_without_deletes.keyed_files(tables.raw.snapshot()).files


def test_merge_preserves_payload_nested_1500_levels_deep(tables, merge):
    address = '{"a":[' * 750 + "1" + "]}" * 750
    append_raw_rows(
        tables, ("deep", f'{{"address": {address}, "id": 7}}', day(1), None)
    )
    merge(tables)
    assert_rows_equal(tables.final.read().select("id", "address"), [(7, address)])


def test_merge_touched_keys_matches_reference_model_with_broadcast_disabled(
    spark, odd_data, configure
):
    configure("spark.keyfold.maxBroadcastBytes", "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    tables = load_users_tables(spark, odd_data.folder)
    assert_rows_equal(
        merge_touched_keys(tables, keyless="quarantine"),
        results.merge_touched_keys(odd_data),
    )
    touched_keys = {record.key for record in odd_data.raw if record.pending}
    merged_rows = final_table(
        record
        for record in odd_data.stored + odd_data.batch
        if record.key in touched_keys
    )
    assert_rows_equal(
        tables.final.read(),
        merged_rows
        + [row.typed for row in odd_data.stored if row.key not in touched_keys],
    )
    assert not tables.has_pending()


def test_merge_touched_keys_compacts_small_files(spark, tables, monkeypatch):
    monkeypatch.setattr("keyfold.sources.files.MAX_SMALL_FILES", 4)
    existing_df = make_raw_df(
        spark, [make_record(f"old{key}", key, 1) for key in range(20)]
    )
    tables.final.publish(
        tables.final.draft(
            type_records(existing_df, USERS).repartition(8), in_order=True
        )
    )
    append_raw_rows(tables, make_record("new", 20, 1))
    merge_touched_keys(tables)
    assert (
        sorted_values(tables.final, "id") == list(range(21))
        and len(tables.final.snapshot().files) <= 2
    )


def test_concurrent_merge_raises_write_conflict(tables, monkeypatch):
    original_concurrently = merging.concurrently

    def run_competing_merge(*args):
        monkeypatch.undo()
        type_and_dedupe(tables.reopen())
        return original_concurrently(*args)

    append_raw_rows(tables, make_record("a", 1, 1))
    monkeypatch.setattr(merging, "concurrently", run_competing_merge)
    with pytest.raises(WriteConflictError):
        type_and_dedupe(tables)
    assert snapshot_tables(tables) == (["a"], ["a"])


def test_merge_raises_on_final_table_schema_mismatch(warehouse, tables):
    with pytest.raises(DeclarationError):
        type_and_dedupe(warehouse.stream(USERS.with_field(Field("email", "string"))))
