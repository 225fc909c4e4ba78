"""Test jobs that return estimates, random IDs or free-form text, using exact checks where possible and bounds otherwise."""

import math
import uuid
from collections import Counter
from datetime import date, timedelta

import pytest

from keyfold.queries import casts, connections, reports, syncs, upkeep
from tests.model import results, values
from tests.model.data import (
    assert_rows_equal,
    group_by_key,
    final_table,
    group_by,
    collect_rows,
)


@pytest.fixture(params=["odd_data", "sample_data"])
def data(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_distinct_uuids(ids):
    assert len(set(ids)) == len(ids)
    assert all(
        str(uuid.UUID(value)) == value and uuid.UUID(value).variant == uuid.RFC_4122
        for value in ids
    )


def by_day(records):
    return group_by(records, lambda record: record.extracted_at.date())


def test_append_raw_assigns_new_id_to_each_payload(spark, data):
    rows = collect_rows(syncs.append_raw(spark, data.folder))
    old_ids = {record.raw_id for record in data.raw}
    assert_distinct_uuids([row[0] for row in rows])
    assert_rows_equal(
        [row for row in rows if row[0] in old_ids], results.prepare_raw_table(data)
    )
    expected_new_rows = [
        (record.data, results.RUN_TIME, None) for record in data.deliveries
    ]
    assert_rows_equal(
        [row[1:] for row in rows if row[0] not in old_ids], expected_new_rows
    )


def test_regenerate_raw_ids_changes_only_pending_ids(spark, data):
    result_df = upkeep.regenerate_raw_ids(spark, data.folder)
    rows = collect_rows(result_df)
    assert_rows_equal(
        [(row[0], *row[2:]) for row in rows],
        [(*record.row.values(), record.pending) for record in data.raw],
    )
    assert_distinct_uuids(
        [row[0] for row in rows] + [row[1] for row in rows if row[-1]]
    )
    assert_rows_equal(result_df, rows)


def test_relaxed_json_sync_breaks_ties_by_latest_record(spark, data):
    records = [
        values.RawRecord(
            {
                "_raw_id": row["record_id"],
                "_data": values.compact(members),
                "_extracted_at": row["emitted_at"],
            },
            truncate=True,
        )
        for row in data.table("users_relaxed")
        if (members := values.parse_relaxed_json(row["body"])) is not None
    ]
    rows = collect_rows(syncs.relaxed_json_sync(spark, data.folder))
    assert_rows_equal(
        [row[:7] + row[8:] for row in rows],
        [row[:7] + row[8:] for row in final_table(records)],
    )
    assert_distinct_uuids([row[7] for row in rows])


def test_cast_error_details_lists_every_invalid_value(spark, data):
    rows = collect_rows(reports.cast_error_details(spark, data.folder))
    expected = [
        (
            record.raw_id,
            name,
            *record.key,
            values.USER_FIELD_TYPES[name],
            values.to_text(record.members[name]),
        )
        for record in data.raw
        for name in record.invalid
    ]
    assert_rows_equal([row[:5] for row in rows], expected)
    for *_, declared_type, raw_value, message in rows:
        assert message
        if declared_type == "integer":
            assert message.startswith("Overflow") == (
                raw_value.isascii() and raw_value.lstrip("+-").isdigit()
            )


def test_cast_strings_round_trips(spark, data):
    parsers = (str, values.integer, values.integer, values.number, values.timestamp)
    rows = collect_rows(casts.cast_strings(spark, data.folder))
    names = ("_raw_id", "id", "age", "ltv", "updated_at")
    assert_rows_equal(
        [
            tuple(parse(text) for parse, text in zip(parsers, row, strict=True))
            for row in rows
        ],
        [tuple(stored.row[name] for name in names) for stored in data.stored],
    )


def test_freeform_dates_match_known_formats(spark, data):
    expected_by_id = {row[0]: row[2] for row in results.cast_timestamps(data)}
    rows = collect_rows(casts.cast_freeform_dates(spark, data.folder))
    assert len(rows) == len(expected_by_id)
    for row_id, raw_value, timestamp, failed in rows:
        assert expected_by_id[row_id] in (None, timestamp), raw_value
        assert failed == (raw_value is not None and timestamp is None)


def test_parses_common_date_formats(spark, data):
    rows = collect_rows(casts.cast_everyday_dates(spark, data.folder))
    assert len(rows) == len(data.table("dates_text"))
    assert not [
        (raw_value, timestamp)
        for _, raw_value, timestamp, _ in rows
        if values.parse_common_date(raw_value) not in (None, timestamp)
    ]


def test_typed_source_sync_preserves_latest_row_per_key(spark, data):
    def to_expected_row(event):
        is_invalid = event["value"] is not None and not math.isfinite(event["value"])
        errors = values.compact({"errors": ["Problem with `value`"] * is_invalid})
        return (*(event | {"value": None} if is_invalid else event).values(), errors)

    def sort_key(row):
        return [values.nulls_first_key(row[i]) for i in (1, 0, 4, 5)]

    versions_by_key = group_by(
        (
            row
            for row in map(to_expected_row, data.table("events"))
            if None not in row[2:4]
        ),
        lambda row: row[2:4],
    )
    rows = collect_rows(syncs.sync_typed_source(spark, data.folder))
    assert_rows_equal(
        [row[:6] for row in rows],
        [max(versions, key=sort_key)[:6] for versions in versions_by_key.values()],
    )
    assert all(
        row[:7] in versions_by_key[row[2:4]] and row[8] == results.RUN_TIME
        for row in rows
    )
    assert_distinct_uuids([row[7] for row in rows])


def test_approx_distinct_keys_is_within_five_percent(spark, data):
    records_by_day = by_day(record for record in data.raw if record.keyed)
    seen_keys = set()
    rows = sorted(collect_rows(reports.approx_distinct_keys(spark, data.folder)))
    assert [row[:2] for row in rows] == sorted(
        (day, len(records)) for day, records in records_by_day.items()
    )
    for day, _, daily_estimate, cumulative_estimate in rows:
        seen_keys |= group_by_key(records_by_day[day]).keys()
        assert is_close(daily_estimate, len(group_by_key(records_by_day[day])))
        assert is_close(cumulative_estimate, len(seen_keys))


def test_approx_lag_quantiles_are_within_rank_tolerance(spark, data):
    records_by_day = by_day(record for record in data.raw if record.cursor)
    rows = collect_rows(reports.approx_lag_quantiles(spark, data.folder))
    assert sorted(row[0] for row in rows) == sorted(records_by_day)
    for day, count, *estimates, max_lag in rows:
        lags = sorted(
            (record.extracted_at - record.cursor) // timedelta(microseconds=1)
            for record in records_by_day[day]
        )
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = [rank for rank, lag in enumerate(lags, start=1) if lag == estimate]
            assert any(
                abs(rank - quantile * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_approx_touched_rows_has_no_false_negatives(spark, data):
    pending_keys = {record.values["id"] for record in data.raw if record.pending}
    rows = collect_rows(reports.approx_touched_rows(spark, data.folder))
    assert_rows_equal(
        [row[:2] for row in rows],
        [(*key, len(stored)) for key, stored in group_by_key(data.stored).items()],
    )
    assert all(is_flagged for key, _, is_flagged in rows if key in pending_keys)
    false_positive_flags = [
        is_flagged for key, _, is_flagged in rows if key not in pending_keys
    ]
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 5


def test_approx_column_profile_has_exact_counts_and_cardinality_within_tolerance(
    spark, data
):
    rows = collect_rows(connections.approx_column_profile(spark, data.folder))
    declared_fields = [
        (stream, row["field_name"])
        for stream, fields in data.catalog.items()
        for row in fields
    ]
    assert_rows_equal([row[:2] for row in rows], declared_fields)
    for stream, name, null_count, invalid_count, valid_count, estimate in rows:
        records = data.stream(stream)
        valid_values = [
            record.values[name] for record in records if record.values[name] is not None
        ]
        assert (valid_count, invalid_count) == (
            len(valid_values),
            sum(name in record.invalid for record in records),
        )
        assert null_count == len(records) - valid_count - invalid_count
        assert is_close(estimate, len(set(valid_values))) and (
            valid_values or estimate == 0
        )


def test_sample_contains_full_history_for_ten_percent_of_keys(spark, data):
    rows = collect_rows(reports.sample_key_histories(spark, data.folder))
    assert_rows_equal(
        [row[:2] for row in rows],
        [(*key, len(records)) for key, records in group_by_key(data.raw).items()],
    )
    assert all(
        written_count == (record_count if is_sampled else 0)
        for _, record_count, is_sampled, written_count in rows
    )
    assert (
        abs(sum(row[2] for row in rows) - len(rows) / 10)
        <= 1.5 * math.sqrt(len(rows)) + 1
    )


def test_anomaly_baseline_uses_only_earlier_days(spark, data):
    scoring_start = date(2024, 2, 15)
    names = ("age", "ltv", "updated_at")
    records_by_day = by_day(record for record in data.raw if record.readable)
    training_records = [
        record
        for day, records in records_by_day.items()
        if day < scoring_start
        for record in records
    ]
    error_counts = Counter(
        name for record in training_records for name in record.invalid
    )
    rows = collect_rows(reports.flag_unusual_days(spark, data.folder))
    expected = [
        (day, name, len(records), sum(name in record.invalid for record in records))
        for day, records in records_by_day.items()
        for name in names
        if day >= scoring_start
    ]
    assert_rows_equal([row[:4] for row in rows], expected)
    for _, name, record_count, invalid_count, expected_rate, is_anomaly in rows:
        baseline_rate = error_counts[name] / max(1, len(training_records))
        assert expected_rate == pytest.approx(baseline_rate)
        if (
            invalid_count >= 20
            and invalid_count / record_count > 3 * baseline_rate + 0.05
        ):
            assert is_anomaly
        if invalid_count <= 1.1 * baseline_rate * record_count + 1:
            assert is_anomaly is False
