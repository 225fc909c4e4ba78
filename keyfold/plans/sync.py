"""Syncs: ingest source records into raw, then merge them. All state is stored in the stream's tables."""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from keyfold.columns import RECORD_COLUMNS
from keyfold.errors import MissingKeyError
from keyfold.functions.ids import sequenced_id
from keyfold.operators.keys import with_key_error_reason
from keyfold.operators.records import (
    as_pending,
    deduplicate_records,
    select_pending,
    wrap_records,
)
from keyfold.plans.maintenance import quarantine_pending
from keyfold.plans.merge import Keyless, merge_pending
from keyfold.sources.files import FileSet, Layout
from keyfold.sources.relaxed import ingest_relaxed_json
from keyfold.sources.table import Table
from keyfold.sources.typed import to_json_payloads, infer_stream_spec
from keyfold.sources.warehouse import StreamTables, Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncRun:
    """The result of one sync. If `missing_keys` is nonzero, the merge failed and the records remain pending."""

    sync_no: int
    appended: FileSet
    missing_keys: int

    @property
    def succeeded(self) -> bool:
        """Whether the sync's records were merged into the final table."""
        return self.missing_keys == 0


class BacklogWeek(NamedTuple):
    """Row counts for one committed weekly batch of `drain_backlog`."""

    week_start: date
    taken_rows: int
    pending_rows: int
    final_rows: int


def append_payloads(
    tables: StreamTables, payloads: DataFrame, extracted_at: datetime | None = None
) -> None:
    """Append the JSON payloads in `_data` to raw as pending records, each with a new raw ID."""
    tables.create().raw.append(wrap_records(payloads, extracted_at))


def append_records(tables: StreamTables, records: DataFrame) -> FileSet:
    """Deduplicate records that already have `_raw_id` and `_extracted_at`, and append them to raw as pending."""
    return tables.create().raw.append(deduplicate_records(as_pending(records)))


def append_keyed_records(
    tables: StreamTables, records: DataFrame, quarantine: Table
) -> None:
    """Append records with valid keys to raw. The rest go to `quarantine` with all their columns and a `reason`."""
    validated_df = with_key_error_reason(
        deduplicate_records(records.drop("_loaded_at")), tables.spec
    )
    valid_files, rejected_files = write_valid_and_rejected(tables, validated_df)
    quarantine.create(validated_df.schema).append_new(rejected_files.rows)
    tables.raw.publish(valid_files)


def write_valid_and_rejected(
    tables: StreamTables, validated_df: DataFrame
) -> tuple[FileSet, FileSet]:
    """Write two file sets in one pass: valid rows (null `reason`), ready to publish to raw, and rejected rows."""
    new_files = Layout("is_accepted", "reason IS NULL").write(
        validated_df, tables.create().raw.new_data_folder()
    )
    return new_files.part("true"), new_files.part("false")


def try_merge(
    tables: StreamTables, now: datetime | None = None, *, keyless: Keyless = "fail"
) -> int:
    """Merge pending records and return 0. On `MissingKeyError`, log it and return the missing key count."""
    try:
        merge_pending(tables, now, keyless=keyless)
    except MissingKeyError as error:
        _log.error("%s", error)
        return error.count
    return 0


def run_syncs(
    tables: StreamTables, feed: DataFrame, *, keyless: Keyless = "fail"
) -> Iterator[SyncRun]:
    """Run a feed's syncs in ascending `sync_no` order, yielding after each so the caller can inspect the tables.

    The feed is read once and written partitioned by `sync_no`. Each sync then appends its own files to raw.
    """
    records = feed.select("sync_no", *RECORD_COLUMNS).distinct()
    staged_files = Layout.by_column("sync_no").write(
        records, tables.create().raw.new_data_folder()
    )
    for sync_no in sorted({int(file.partition) for file in staged_files.files}):
        sync_files = staged_files.part(str(sync_no))
        tables.create().raw.publish(sync_files)
        yield SyncRun(sync_no, sync_files, try_merge(tables, keyless=keyless))


def sync_feed(
    tables: StreamTables, feed: DataFrame, *, keyless: Keyless = "fail"
) -> list[SyncRun]:
    """Run all of a feed's syncs."""
    return list(run_syncs(tables, feed, keyless=keyless))


def full_refresh(
    tables: StreamTables, records: DataFrame, now: datetime | None = None
) -> None:
    """Truncate both tables and load `records`, so existing rows and tombstones cannot affect the result."""
    tables.create().reset()
    tables.raw.append(as_pending(records))
    merge_pending(tables, now, keyless="quarantine")


def sync_relaxed_json(
    tables: StreamTables, source_df: DataFrame, now: datetime | None = None
) -> None:
    """Sync a source with relaxed JSON in `body`, an increasing `record_id` and an `emitted_at` timestamp.

    Records are written to raw as strict JSON with new IDs that increase with `record_id`, so ties
    resolve to the later record. Malformed bodies and records with missing keys are quarantined.
    """
    normalized_df = ingest_relaxed_json(source_df, "body").select(
        sequenced_id(col("record_id")).alias("_raw_id"),
        expr("nvl(payload, body) AS _data"),
        expr("emitted_at AS _extracted_at"),
        expr("IF(payload IS NULL, 'unreadable', NULL) AS reason"),
    )
    valid_files, malformed_files = write_valid_and_rejected(tables, normalized_df)
    if malformed_files.files:
        tables.set_aside(malformed_files.rows)
    tables.raw.publish(valid_files)
    merge_pending(tables, now, keyless="quarantine")


def sync_typed_table(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    key: Sequence[str],
    cursor: str,
    now: datetime | None = None,
) -> StreamTables:
    """Sync a typed table as stream `name`, inferring the spec from its schema. Rows missing keys are quarantined."""
    tables = warehouse.stream(infer_stream_spec(name, df.schema, key, cursor))
    append_payloads(tables, to_json_payloads(df), now)
    merge_pending(tables, now, keyless="quarantine")
    return tables


def drain_backlog(tables: StreamTables) -> Iterator[BacklogWeek]:
    """Merge a large backlog in batches by extraction week, oldest first, yielding after each commit.

    Records with missing keys are quarantined first. Load timestamps track progress, so a restart
    resumes from the earliest pending week. Only the first week's merge repairs the whole table;
    later merges are incremental and process only the affected keys.
    """
    quarantine_pending(tables)
    week_start_col = expr(
        "date_sub(CAST(_extracted_at AS DATE), weekday(CAST(_extracted_at AS DATE)))"
    )
    weekly_counts = sorted(
        select_pending(tables.raw.read()).groupBy(week_start_col).count().collect()
    )
    for week_start, row_count in weekly_counts:
        is_last = week_start == weekly_counts[-1][0]
        week_end = (
            None
            if is_last
            else datetime.combine(week_start, time()) + timedelta(weeks=1)
        )
        merge_pending(
            tables,
            extracted_before=week_end,
            touched_only=week_start != weekly_counts[0][0],
        )
        counts = tables.counts().first()
        yield BacklogWeek(week_start, row_count, counts.pending_rows, counts.final_rows)
