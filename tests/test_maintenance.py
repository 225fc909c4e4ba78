from datetime import date

import pytest
from pyspark.sql.functions import regexp_replace

from keyfold import (
    DeclarationError,
    Field,
    IncompleteRawError,
    full_refresh,
    type_and_dedupe,
)
from keyfold.plans import maintenance
from keyfold.plans.sync import append_keyed_records, drain_backlog
from keyfold.queries.inputs import USERS
from tests.helpers import (
    SimulatedCrash,
    sorted_values,
    crash,
    day,
    make_raw_df,
    make_record,
)
from tests.model.data import assert_rows_equal


def create_populated_tables(warehouse, *rows, by_day=False):
    tables = warehouse.stream(USERS).create(by_day)
    tables.raw.append(make_raw_df(warehouse.spark, rows))
    return tables


def test_append_typed_is_idempotent_after_crash_before_raw_commit(
    warehouse, monkeypatch
):
    tables = create_populated_tables(
        warehouse,
        make_record("old", 1, 1, loaded=2),
        make_record("a", 1, 2),
        make_record("b", 1, 3, deleted=True),
    )
    monkeypatch.setattr(tables.raw, "publish", crash)
    with pytest.raises(SimulatedCrash):
        maintenance.append_typed(tables, day(5))
    tables = create_populated_tables(warehouse, make_record("c", None, 4))
    for run_day in (6, 7):
        maintenance.append_typed(tables, day(run_day))
    assert sorted_values(tables.final) == ["a", "b", "c"]
    assert sorted_values(tables.raw, "_loaded_at") == [day(2), day(6), day(6), day(6)]


@pytest.mark.parametrize("by_day", [True, False])
def test_expire_raw_retains_tombstones_and_pending_records(warehouse, by_day):
    tombstone = make_record("delete", 2, 5, extracted=2, deleted=True)
    initial_rows = [
        make_record("old", 1, 5),
        tombstone,
        make_record("new", 3, 5, extracted=10),
    ]
    type_and_dedupe(create_populated_tables(warehouse, *initial_rows, by_day=by_day))
    tables = create_populated_tables(
        warehouse,
        make_record("late1", 1, 4, extracted=3),
        make_record("late2", 2, 4, extracted=3),
    )
    recent_files = {
        file for file in tables.raw.snapshot().files if file.partition == "2024-01-10"
    }
    maintenance.expire_raw(tables, date(2024, 1, 20), retention_days=10)
    assert sorted_values(tables.raw) == ["delete", "late1", "late2", "new"]
    assert (
        recent_files <= set(tables.raw.snapshot().files)
        and bool(recent_files) == by_day
    )
    snapshot_after_expiry = tables.raw.snapshot()
    maintenance.expire_raw(tables, date(2024, 1, 20), retention_days=10)
    assert tables.raw.snapshot() == snapshot_after_expiry
    type_and_dedupe(tables)
    assert sorted_values(tables.final) == ["new", "old"]


def test_rebuild_after_expiry_raises_unless_forced(warehouse):
    tables = create_populated_tables(
        warehouse, make_record("old", 1, 1), make_record("new", 2, 1, extracted=15)
    )
    type_and_dedupe(tables)
    maintenance.expire_raw(tables, date(2024, 1, 20), retention_days=10)
    with pytest.raises(IncompleteRawError):
        maintenance.rebuild_final(tables.reopen())
    assert (
        sorted_values(tables.final) == ["new", "old"]
        and not tables.loose_files(tables.raw.snapshot()).files
    )
    maintenance.rebuild_final(tables, force=True)
    assert sorted_values(tables.final) == ["new"]


def test_narrowing_to_integer_keeps_integral_values_and_reports_cast_errors(warehouse):
    fields_by_raw_id = {
        "whole": {"ltv": 12.0},
        "large": {"ltv": 1e10},
        "fraction": {"ltv": 12.5, "age": "x"},
        "none": {},
    }
    tables = create_populated_tables(
        warehouse,
        *(
            make_record(raw_id, key, 1, **fields_by_raw_id[raw_id])
            for key, raw_id in enumerate(fields_by_raw_id)
        )
    )
    type_and_dedupe(tables)
    tables.raw.truncate()
    tables, _ = maintenance.backfill_column(tables, Field("ltv", "integer"))
    valid_meta = '{"errors":[]}'
    error_meta = '{"errors":["Problem with `age`","Problem with `ltv`"]}'
    assert_rows_equal(
        tables.final.read().select("_raw_id", "ltv", "_meta"),
        [
            ("whole", 12, valid_meta),
            ("large", 10**10, valid_meta),
            ("fraction", None, error_meta),
            ("none", None, valid_meta),
        ],
    )


def test_drain_backlog_resumes_after_interruption(warehouse):
    pending_rows = [
        make_record("a", 1, 9),
        make_record("older", 1, 2, extracted=8),
        make_record("b", 2, 1, extracted=22),
    ]
    tables = create_populated_tables(
        warehouse, *pending_rows, make_record("keyless", None, 1, extracted=15)
    )
    assert next(drain_backlog(tables)) == (date(2024, 1, 1), 1, 2, 1)
    assert (sorted_values(tables.raw), sorted_values(tables.quarantine)) == (
        ["a", "b", "older"],
        ["keyless"],
    )
    assert list(drain_backlog(tables.reopen())) == [
        (date(2024, 1, 8), 1, 1, 1),
        (date(2024, 1, 22), 1, 0, 2),
    ]


def test_merge_uses_new_schema_after_adding_column(spark, warehouse):
    tables = create_populated_tables(warehouse, make_record("a", 1, 1, email="first"))
    type_and_dedupe(tables)
    raw_before = tables.raw.snapshot()
    tables, _ = maintenance.backfill_column(tables, Field("email", "string"))
    assert tables.raw.snapshot() == raw_before
    tables.raw.append(make_raw_df(spark, [make_record("b", 2, 1, email="second")]))
    type_and_dedupe(tables)
    assert sorted_values(tables.final, "email") == ["first", "second"]


def test_backfill_rejects_key_column_type_change(warehouse):
    with pytest.raises(DeclarationError, match="rebuild"):
        maintenance.backfill_column(
            warehouse.stream(USERS).create(), Field("id", "string")
        )


def test_release_quarantine_moves_only_repaired_records(warehouse):
    unrepairable_row = make_record("hopeless", "user-x", 1)
    tables = create_populated_tables(
        warehouse, make_record("mended", "user-7", 1), unrepairable_row
    )
    maintenance.quarantine_pending(tables)
    maintenance.release_quarantine(
        tables, lambda payload: regexp_replace(payload, "user-", "")
    )
    assert_rows_equal(tables.raw.read(), [make_record("mended", "7", 1)])
    assert_rows_equal(tables.quarantine.read(), [(*unrepairable_row[:3], "invalid")])


def test_rebuild_returns_skipped_count_and_leaves_raw_unchanged(warehouse):
    tables = create_populated_tables(
        warehouse,
        make_record("a", 1, 2, loaded=3),
        make_record("b", 1, 1),
        make_record("c", None, 1, loaded=3),
    )
    raw_before = tables.raw.snapshot()
    assert maintenance.rebuild_final(tables) == 1
    assert sorted_values(tables.final) == ["a"] and tables.raw.snapshot() == raw_before


def test_dedupe_final_is_idempotent(warehouse):
    tables = create_populated_tables(
        warehouse,
        make_record("a", 1, 1),
        make_record("b", 1, 2),
        make_record("b", 1, 2),
    )
    maintenance.append_typed(tables)
    for expected_removed in (2, 0):
        assert_rows_equal(
            maintenance.dedupe_final(tables).select("_raw_id", "removed_rows"),
            [("b", expected_removed)],
        )
    assert tables.final.read().columns == USERS.final_schema.names


def test_full_refresh_clears_tombstones_and_drop_resets_schema(spark, warehouse):
    tables = create_populated_tables(
        warehouse, make_record("delete", 1, 9, deleted=True, loaded=9)
    )
    full_refresh(tables, make_raw_df(spark, [make_record("again", 1, 1)]))
    assert sorted_values(tables.final) == ["again"]
    evolved_tables = warehouse.stream(USERS.with_field(Field("email", "string")))
    evolved_tables.reset(drop=True)
    assert (
        sorted_values(evolved_tables.final, "email")
        == sorted_values(evolved_tables.raw)
        == []
    )


def test_every_distinct_record_is_either_accepted_or_quarantined(spark, warehouse):
    tables = warehouse.stream(USERS)
    quarantine = warehouse.table("refused")
    append_keyed_records(
        tables,
        make_raw_df(
            spark, [make_record("a", 1, 1, age="x"), make_record("b", "x", 1)] * 2
        ),
        quarantine,
    )
    assert (sorted_values(tables.raw), sorted_values(quarantine)) == (["a"], ["b"])
    assert tables.has_pending()
