from dataclasses import replace
from datetime import datetime

import pytest

from keyfold import (
    CastRules,
    Field,
    MissingKeyError,
    StreamSpec,
    current_rows,
    type_records,
)
from keyfold.operators import records
from keyfold.operators.keys import require_keys
from keyfold.operators.versions import apply_cdc_deletes, drop_deleted_rows
from keyfold.queries.inputs import USERS
from keyfold.runtime import create_local_df
from keyfold.sources.typed import to_json_payloads, infer_stream_spec
from tests.helpers import sorted_values, day, make_raw_df, make_record
from tests.model.data import collect_rows

NO_ERRORS_META = '{"errors":[]}'


def typed(spark, spec, *payloads):
    typed_df = type_records(
        make_raw_df(
            spark, [(f"{i:03}", text, day(1), None) for i, text in enumerate(payloads)]
        ),
        spec,
    )
    return sorted(typed_df.toArrow().to_pylist(), key=lambda row: row["_raw_id"])


def test_invalid_values_become_null_and_are_reported_in_schema_order(spark):
    invalid_row, missing_age_row, null_age_row = typed(
        spark,
        USERS,
        '{"updated_at":"-2020-01-02T00:00:00Z","age":"forty","id":1}',
        '{"id":2}',
        '{"id":3,"age":null}',
    )
    assert (invalid_row["id"], invalid_row["age"], invalid_row["updated_at"]) == (
        1,
        None,
        None,
    )
    assert (
        invalid_row["_meta"]
        == '{"errors":["Problem with `age`","Problem with `updated_at`"]}'
    )
    assert missing_age_row["_meta"] == null_age_row["_meta"] == NO_ERRORS_META


@pytest.mark.parametrize(
    ("fractions", "ages"),
    [("error", [None, -1, None, 40, None]), ("truncate", [0, -1, None, 40, 31])],
)
def test_integer_cast_handles_fractions_negatives_and_overflow(spark, fractions, ages):
    raw_ages = ("0.1", "-1", "9" * 38 + "00000", "4.0e1", "3.175e1")
    rows = typed(
        spark,
        replace(USERS, rules=CastRules(fractions=fractions)),
        *(f'{{"age":{age}}}' for age in raw_ages),
    )
    assert [row["age"] for row in rows] == ages
    assert [row["_meta"] == NO_ERRORS_META for row in rows] == [
        age is not None for age in ages
    ]


def test_string_in_json_field_is_preserved_or_reparsed(spark):
    payloads = (
        '{"address":"foo"}',
        '{"address":"{\\"b\\":1, \\"a\\":2}"}',
        '{"address":[1]}',
    )
    assert typed(spark, USERS, *payloads)[0]["address"] == '"foo"'
    rows = typed(spark, replace(USERS, rules=CastRules(objects="reparse")), *payloads)
    assert [row["address"] for row in rows] == [None, '{"a":2,"b":1}', "[1]"]
    assert rows[0]["_meta"] == '{"errors":["Problem with `address`"]}'


def test_lenient_booleans_and_dates(spark):
    rules = CastRules(
        booleans="equals_true", timestamp_formats=("dd/MM/yyyy",), freeform_dates=True
    )
    spec = replace(USERS.with_field(Field("active", "boolean")), rules=rules)
    payloads = (
        '{"active":"TRUE","updated_at":"02/01/2024"}',
        '{"active":"yes","updated_at":"Jan 3 2024"}',
    )
    rows = typed(spark, spec, *payloads)
    assert [(row["active"], row["updated_at"], row["_meta"]) for row in rows] == [
        (True, day(2), NO_ERRORS_META),
        (False, day(3), NO_ERRORS_META),
    ]


@pytest.mark.parametrize(
    ("null_cursor", "winner"), [("last", "dated"), ("first", "undated")]
)
def test_null_cursor_ordering(spark, null_cursor, winner):
    raw_df = make_raw_df(
        spark, [make_record("dated", 1, 5), make_record("undated", 1, None)]
    )
    assert sorted_values(
        current_rows(raw_df, replace(USERS, null_cursor=null_cursor))
    ) == [winner]


def test_custom_delete_marker(spark):
    rows = [
        make_record("a", 1, 1, deleted=True),
        make_record("b", 2, 1, gone=False),
        make_record("c", 3, 1, gone=None),
    ]
    raw_df = make_raw_df(spark, rows)
    assert sorted_values(
        current_rows(raw_df, replace(USERS, delete_marker="gone"))
    ) == ["a", "c"]


def test_timestamp_delete_marker_still_deletes(spark):
    spec = USERS.with_field(Field("_deleted_at", "timestamp"))
    raw_df = make_raw_df(
        spark, [make_record("a", 1, 1, deleted=True), make_record("b", 2, 1)]
    )
    assert sorted_values(current_rows(raw_df, spec)) == ["b"]
    with pytest.raises(ValueError, match="as a string"):
        drop_deleted_rows(type_records(raw_df, spec), spec)


def test_stream_without_delete_marker_has_no_deletes(spark):
    raw_df = make_raw_df(spark, [make_record("a", 1, 1, deleted=True)])
    spec = replace(USERS, delete_marker=None)
    assert (
        sorted_values(current_rows(raw_df, spec)) == ["a"]
        and sorted_values(records.select_tombstones(raw_df, spec)) == []
    )


def test_drops_rows_with_non_null_delete_marker(spark):
    spec = USERS.with_field(Field("_deleted_at", "string"))
    markers = {"null": None, "false": False, "empty": "", "time": "2024-01-01"}
    raw_df = make_raw_df(
        spark,
        [
            make_record("absent", 1, 1),
            *(make_record(n, 2, 1, _deleted_at=v) for n, v in markers.items()),
        ],
    )
    active_df = drop_deleted_rows(type_records(raw_df, spec), spec)
    assert (
        sorted_values(active_df) == ["absent", "null"]
        and active_df.columns == USERS.final_schema.names
    )


def test_cdc_delete_applies_only_when_tombstone_is_latest_version(spark):
    stored = [
        make_record("older", 1, 4),
        make_record("came back", 2, 6),
        make_record("its past", 2, 1),
        make_record("untouched", 3, 1),
    ]
    deletes = [
        make_record(f"delete{key}", key, 5, deleted=True, loaded=9)
        for key in (1, 2, 4, None)
    ]
    active_df = apply_cdc_deletes(
        type_records(make_raw_df(spark, stored), USERS),
        make_raw_df(spark, deletes),
        USERS,
    )
    assert sorted_values(active_df) == ["came back", "its past", "untouched"]


def test_spec_inferred_from_typed_source_preserves_values(spark):
    source_df = spark.sql(
        "SELECT 1S AS `k.1`, DATE '2024-01-02' AS day, -0.0D AS zero, 0.1F AS single, 1.10BD AS price, true AS flag,"
        " array(1, NULL) AS list, 'yes' AS _deleted_at"
    )
    spec = infer_stream_spec("source", source_df.schema, "k.1", "day")
    (row,) = collect_rows(
        current_rows(records.wrap_records(to_json_payloads(source_df)), spec)
    )
    assert repr(row[:9]) == repr(
        (
            1,
            day(2),
            -0.0,
            0.10000000149011612,
            "1.10",
            True,
            "[1,null]",
            "yes",
            NO_ERRORS_META,
        )
    )


def test_only_pending_records_require_primary_key(spark):
    require_keys(
        make_raw_df(
            spark, [make_record("old", None, 1, loaded=2), make_record("new", 1, 1)]
        ),
        USERS,
    )
    with pytest.raises(
        MissingKeyError, match="users: Raw table has 1 rows missing a primary key"
    ):
        require_keys(make_raw_df(spark, [make_record("new", "abc", 1)]), USERS)


def test_typed_source_rows_round_trip_through_raw(spark):
    row = (2**60 + 1, "Zoë", None, 0.1, datetime(2024, 3, 10, 2, 30, 0, 1))
    source_df = create_local_df(spark, [row], USERS.final_schema[:5])
    (actual,) = collect_rows(
        type_records(records.wrap_records(to_json_payloads(source_df), day(9)), USERS)
    )
    assert (actual[:5], actual[-1]) == (row, day(9))


def test_system_columns_support_custom_prefix(spark):
    raw_df = make_raw_df(spark, [])
    prefixed_df = records.change_prefix(raw_df, new="_etl")
    assert prefixed_df.columns == [
        "_etl_raw_id",
        "_etl_data",
        "_etl_extracted_at",
        "_etl_loaded_at",
    ]
    assert records.change_prefix(prefixed_df, old="_etl").columns == raw_df.columns


def test_casts_records_with_wide_schema(spark):
    types = ("integer", "timestamp", "string", "number")
    spec = StreamSpec(
        "wide", [Field(f"f{i}", types[i % 4]) for i in range(200)], "f0", "f1"
    )
    (row,) = typed(spark, spec, '{"f0":1,"f197":"2024-01-02","f199":"x"}')
    assert (row["f0"], row["f197"], row["_meta"]) == (
        1,
        day(2),
        '{"errors":["Problem with `f199`"]}',
    )
