"""Test restarts, crash recovery and redelivery in the streaming jobs."""

import os
import re
from pathlib import Path

import pytest

from keyfold import StreamRun, sync_stream
from keyfold.columns import RAW_SCHEMA, RECORD_SCHEMA
from keyfold.queries.inputs import USERS
from keyfold.streaming import monitor, sync
from keyfold.streaming.inbox import consume
from keyfold.streaming.replay import replay, watch_parquet
from tests.helpers import (
    SimulatedCrash,
    sorted_values,
    crash,
    day,
    make_raw_df,
    make_record,
)
from tests.model.data import assert_rows_equal


class MicroBatchSource:
    """A streaming file source in which each `deliver` call adds one micro-batch."""

    def __init__(self, spark, path):
        self.spark, self.path = spark, str(path)

    def deliver(self, *rows):
        make_raw_df(self.spark, rows).coalesce(1).write.mode("append").parquet(
            self.path
        )
        return watch_parquet(self.spark, self.path, RECORD_SCHEMA, files_per_batch=1)


@pytest.fixture
def source(spark, tmp_path):
    return MicroBatchSource(spark, tmp_path / "source")


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "run"))


@pytest.fixture
def tables(warehouse):
    return warehouse.stream(USERS)


def test_batch_is_redelivered_only_after_handler_failure(spark, source, run):
    source.deliver(make_record("a", 1, 1))
    stream_df = source.deliver(make_record("b", 2, 1))
    seen_batches = []

    def handle_batch(batch):
        seen_batches.append((batch.name, sorted_values(batch.files.rows)))
        if len(seen_batches) == 2:
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        consume(stream_df, run, handle_batch)
    consume(stream_df, run, handle_batch)
    consume(stream_df, run, handle_batch)
    assert [ids for _, ids in seen_batches] == [["a"], ["b"], ["b"]] and seen_batches[
        1
    ] == seen_batches[2]
    assert not spark.streams.active


def test_clock_skew_does_not_drop_batches(tables, source, run):
    sync_stream(tables, source.deliver(make_record("a", 1, 1)), run)
    # Simulate a first run on a host whose clock was years ahead.
    offsets = Path(run.checkpoint, "offsets", "0")
    offsets.write_text(re.sub(r'(?<="batchTimestampMs":)\d', "3", offsets.read_text()))
    offsets.with_name(".0.crc").unlink()
    for path in Path(run.folder).rglob("*"):
        os.utime(path, (3 * 10**9, 3 * 10**9))
    sync_stream(tables, source.deliver(make_record("b", 2, 1)), run)
    assert sorted_values(tables.final) == ["a", "b"]


def test_keeps_single_progress_marker_across_batches(spark, source, run):
    raw_df = make_raw_df(spark, [make_record(f"{i:02}", i, 1) for i in range(12)])
    seen_batches = []
    raw_df.write.option("maxRecordsPerFile", 1).parquet(source.path)
    consume(
        source.deliver(),
        run,
        lambda batch: seen_batches.append(sorted_values(batch.files.rows)),
    )
    assert sorted(seen_batches) == [[f"{i:02}"] for i in range(12)]
    assert len(list(Path(run.folder).glob("next-batch-*"))) == 1


def test_dump_file_backlog_is_loaded_in_bounded_batches(
    tables, run, tmp_path, monkeypatch
):
    (tmp_path / "dumps").mkdir()
    for key in range(3):
        (tmp_path / "dumps" / f"{key}.tsv").write_text(
            "header\n" + "\t".join(map(str, make_record("id", key, 1)[:3]))
        )
    batch_sizes, load_dump = [], sync.load_dump

    def load_dump_spy(tables, paths, **options):
        batch_sizes.append(len(paths))
        load_dump(tables, paths, **options)

    monkeypatch.setattr(sync, "load_dump", load_dump_spy)
    sync.sync_dump_folder(tables, str(tmp_path / "dumps"), run, files_per_batch=2)
    assert batch_sizes == [2, 1] and sorted_values(tables.final, "id") == [0, 1, 2]


def test_continuous_sync_stops_on_request_and_resumes_from_checkpoint(
    tables, source, run
):
    first_batch = (
        make_record("a", 1, 1),
        make_record("delete", 2, 5, deleted=True),
        make_record("keyless", None, 1),
    )
    tables.create()
    run_until_merged = StreamRun(
        run.folder,
        "100 milliseconds",
        should_stop=lambda: bool(tables.final.snapshot().files),
    )
    sync_stream(tables, source.deliver(*first_batch), run_until_merged)
    load_timestamps = sorted_values(tables.raw, "_loaded_at")

    sync_stream(
        tables.reopen(),
        source.deliver(*first_batch, make_record("late", 2, 4, extracted=30)),
        run,
    )
    assert (sorted_values(tables.raw), sorted_values(tables.final)) == (
        ["a", "delete"],
        ["a"],
    )
    assert sorted_values(tables.quarantine) == ["keyless"]
    assert sorted_values(tables.raw, "_loaded_at") == load_timestamps


def test_land_stream_deduplicates_by_raw_id_regardless_of_lateness(tables, source, run):
    original_record = make_record("a", 1, 1)
    same_payload_record = make_record("twin", 1, 1)
    sync.land_stream(
        tables,
        source.deliver(
            original_record, original_record, make_record("b", 1, 2, extracted=400)
        ),
        run,
    )
    sync.land_stream(tables, source.deliver(original_record, same_payload_record), run)
    assert sorted_values(tables.raw) == ["a", "b", "twin"]
    assert {file.partition for file in tables.raw.snapshot().files} == {
        "2024-01-01",
        "2025-02-03",
    }


def test_change_events_are_published_exactly_once_after_crash(
    warehouse, tables, source, run, monkeypatch
):
    events = warehouse.table("events")
    tombstone = make_record("c", 1, 4, extracted=3, deleted=True)
    stream_df = source.deliver(
        make_record("a", 1, 1), make_record("b", 1, 3, extracted=2), tombstone
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(sync, "merge_pending", crash)
        sync.sync_stream_with_events(tables, stream_df, run, events)
    stream_df = source.deliver(
        make_record("late", 1, 2, extracted=4), make_record("back", 1, 5, extracted=5)
    )
    sync.sync_stream_with_events(tables, stream_df, run, events)
    expected = [
        ("insert", "a", None),
        ("update", "b", "a"),
        ("delete", "c", "b"),
        ("insert", "back", None),
    ]
    assert_rows_equal(events.read().select("action", "_raw_id", "old_raw_id"), expected)
    assert sorted_values(tables.final) == ["back"]


def test_sync_dump_folder_loads_each_file_once_regardless_of_age(tables, run, tmp_path):
    folder = tmp_path / "dumps"
    folder.mkdir()
    rows_by_filename = {
        "first wave [1] 100%.tsv": make_record("delete", 1, 5, deleted=True),
        "2.tsv": make_record("late", 1, 4),
    }
    for name, row in rows_by_filename.items():
        # The last line of each file is intentionally malformed.
        (folder / name).write_text(f"header\n{row[0]}\t{row[1]}\t{row[2]}\ncut")
        if row[0] == "late":
            os.utime(folder / name, (10**9, 10**9))
        sync.sync_dump_folder(tables, str(folder), run)
    assert (sorted_values(tables.raw), sorted_values(tables.final)) == (["delete"], [])
    assert sorted_values(tables.rejected_lines, "line_text") == ["cut", "cut"]


def test_typed_log_does_not_drop_or_duplicate_rows_on_restart(source, run, tmp_path):
    log_path = str(tmp_path / "log")
    # The truncated payload is synthetic.
    monitor.log_typed_records(
        source.deliver(make_record("a", 1, 1), ("cut", "{", day(1), None)),
        USERS,
        run,
        log_path,
    )
    changes_df, malformed_df = monitor.log_typed_records(
        source.deliver(make_record("a", 1, 1)), USERS, run, log_path
    )
    assert sorted_values(changes_df) == ["a", "a"]
    assert_rows_equal(malformed_df, [("cut", "{", day(1))])


def test_hourly_counts_include_late_records_after_restart(source, run):
    monitor.count_errors_by_hour(
        source.deliver(make_record("a", 1, 1), make_record("b", 1, 1, extracted=300)),
        USERS,
        run,
    )
    counts_df = monitor.count_errors_by_hour(
        source.deliver(make_record("c", "x", 1, age="x", deleted=True)), USERS, run
    )
    assert_rows_equal(counts_df, [(day(1), 2, 1, 1, 1, 2), (day(300), 1, 0, 0, 0, 0)])


@pytest.mark.parametrize(("rows", "files"), [(3, 1), (100, 1), (100, 4)])
def test_replay_delivers_each_row_once_and_meets_min_batch_count(
    spark, run, tmp_path, rows, files
):
    raw_df = make_raw_df(spark, [make_record(f"{i:03}", i, 1) for i in range(rows)])
    raw_df.repartition(files).write.parquet(str(tmp_path / "table"))
    batches = []
    consume(
        replay(spark, str(tmp_path / "table"), RAW_SCHEMA, 3),
        run,
        lambda batch: batches.append(batch.files.rows),
    )
    assert len(batches) >= 3
    assert sorted(
        raw_id for batch in batches for raw_id in sorted_values(batch)
    ) == sorted_values(raw_df)
