"""The rows that each job with an exact result should return. Functions are named after their jobs."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import pairwise

from tests.model import values
from tests.model.data import (
    group_by_key,
    distinct,
    final_table,
    group_by,
    live_winners,
    version,
    winners,
)
from tests.model.values import USER_FIELD_TYPES, RawRecord, compact, kind, to_text

RUN_TIME = datetime(2024, 3, 2)
CONTENT_FIELDS = ("first_name", "age", "ltv", "address")


def _to_raw_row(record, stamp=None):
    return (record.raw_id, record.data, record.extracted_at, record.loaded_at or stamp)


def _get_extraction_date(record):
    return record.extracted_at.date()


def _classify_change(old, new):
    return (
        "none"
        if old == new
        else "insert" if old is None else "delete" if new is None else "update"
    )


def _get_live_raw_id(winner):
    return None if winner is None or winner.tombstone else winner.raw_id


def type_and_dedupe(data):
    return final_table(data.stored + data.batch)


def compact_raw(data):
    kept = {winner.raw_id for winner in winners(data.stored + data.batch)}
    return [
        _to_raw_row(record, RUN_TIME) for record in data.raw if record.raw_id in kept
    ]


def merge_touched_keys(data):
    touched = {record.key for record in data.raw if record.pending}
    stored = group_by_key(data.stored)
    for winner in winners(data.stored + data.batch):
        if winner.key in touched:
            old = stored[winner.key][-1].raw_id if winner.key in stored else None
            new = _get_live_raw_id(winner)
            yield (*winner.key, _classify_change(old, new), old, new)


def recover_failed_sync(data):
    stamps = {
        record.raw_id: record.loaded_at or RUN_TIME + timedelta(hours=1)
        for record in data.raw
    }
    return [
        (*winner.typed, stamps.get(winner.raw_id))
        for winner in live_winners(data.stored + data.batch)
    ]


def drain_backlog(data):
    waiting = [record for record in data.raw if record.pending and record.keyed]
    candidates = data.stored + [record for record in data.batch if not record.pending]
    left = len(waiting)
    weeks = group_by(
        waiting,
        lambda record: _get_extraction_date(record)
        - timedelta(days=_get_extraction_date(record).weekday()),
    )
    for number, monday in enumerate(sorted(weeks), start=1):
        candidates = candidates + weeks[monday]
        left = left - len(weeks[monday])
        yield (number, monday, len(weeks[monday]), left, len(live_winners(candidates)))


def append_typed(data):
    return [row.typed for row in data.stored] + [
        record.typed for record in data.raw if record.pending
    ]


def count_missing_keys(data):
    pending = [record for record in data.raw if record.pending]
    return [(len(pending), sum(not record.keyed for record in pending))]


def apply_cdc_deletes(data):
    standing = data.stored + [
        record for record in data.raw if record.tombstone and not record.pending
    ]
    deleted = {winner.key for winner in winners(standing) if winner.tombstone}
    return [row.typed for row in data.stored if row.key not in deleted]


def mark_loaded(data):
    return [_to_raw_row(record, RUN_TIME) for record in data.raw]


def sync_batches(data):
    blocked_from = min(
        (record.sync_no for record in data.feed if not record.keyed),
        default=float("inf"),
    )
    return final_table(record for record in data.feed if record.sync_no < blocked_from)


def sync_run_report(data):
    loaded, pending = [], []
    for sync_no, records in sorted(
        group_by(data.feed, lambda record: record.sync_no).items()
    ):
        pending += records
        missing = sum(not record.keyed for record in pending)
        if not missing:
            loaded, pending = winners(loaded + pending), []
        final = live_winners(loaded)
        counts = (
            len(loaded + pending),
            len(pending),
            len(final),
            sum(bool(record.invalid) for record in final),
        )
        yield (sync_no, len(records), missing, not missing, *counts)


def sync_with_quarantine(data):
    return final_table(data.feed)


full_refresh = sync_stream = sync_with_quarantine


def out_of_order_delete(data):
    for key, (*older, last) in group_by_key(data.feed).items():
        if last.tombstone:
            live = [record for record in older if not record.tombstone]
            same = sum(
                record.sync_no == last.sync_no
                and record.extracted_at > last.extracted_at
                for record in live
            )
            later = sum(record.sync_no > last.sync_no for record in live)
            yield (*key, last.raw_id, last.sync_no, last.cursor, same, later)


def reinsert_after_delete(data):
    for *older, last in group_by_key(data.feed).values():
        deletes = [record for record in older if record.tombstone]
        if deletes and not last.tombstone:
            yield (*last.typed, deletes[-1].raw_id, deletes[-1].sync_no == last.sync_no)


def quarantine_keyless_records(data):
    for record in data.feed:
        if not record.keyed:
            reason = "missing" if record.members.get("id") is None else "invalid"
            reason = reason if record.readable else "unreadable"
            yield (
                record.raw_id,
                record.sync_no,
                record.data,
                record.extracted_at,
                reason,
            )


def repair_quarantine(data):
    wrapped = (
        record.row
        for record in data.feed
        if record.data.startswith("[") and record.data.endswith("]")
    )
    return final_table(
        data.feed + [RawRecord(row | {"_data": row["_data"][1:-1]}) for row in wrapped]
    )


def create_final_tables(data):
    stored = {
        "integer": "bigint",
        "number": "double",
        "timestamp": "timestamp_ntz",
        "json": "string",
    }
    system = [
        ("_meta", "string"),
        ("_raw_id", "string"),
        ("_extracted_at", "timestamp_ntz"),
    ]
    for stream, rows in data.catalog.items():
        for at, row in enumerate(rows, start=1):
            column_type = stored.get(row["field_type"], row["field_type"])
            yield (
                stream,
                at,
                row["field_name"],
                column_type,
                False,
                row["description"],
            )
        for at, column in enumerate(system, start=len(rows) + 1):
            yield (stream, at, *column, True, None)


def catalog_sync(data):
    for stream in data.catalog:
        if all(record.keyed for record in data.stream(stream)):
            for winner in live_winners(data.stream(stream)):
                yield (stream, winner.raw_id, winner.extracted_at, winner.meta)


def validate_keys(data):
    for stream in data.catalog:
        missing = sum(not record.keyed for record in data.stream(stream))
        message = (
            f"Raw table has {missing} rows missing a primary key" if missing else None
        )
        yield (stream, len(data.stream(stream)), missing, not missing, message)


def _group_payload_fields(data):
    sent = (
        (row["stream_name"], name, value, row["_extracted_at"])
        for row in data.mixed
        for name, value in (values.readable(row["_data"]) or {}).items()
        if name != "_deleted_at"
    )
    return group_by(sent, lambda member: member[:2])


def undeclared_fields(data):
    declared = {
        (row["stream_name"], row["field_name"]) for row in data.table("stream_fields")
    }
    for (stream, name), sent in _group_payload_fields(data).items():
        if (stream, name) not in declared:
            times = [member[3] for member in sent]
            filled = sum(member[2] is not None for member in sent)
            yield (
                stream,
                name,
                stream in dict(declared),
                len(sent),
                filled,
                min(times),
                max(times),
            )


def suggest_field_types(data):
    for field, sent in _group_payload_fields(data).items():
        filled = [member[2] for member in sent if member[2] is not None]
        mostly_nested = 2 * sum(
            isinstance(value, dict | list) for value in filled
        ) > len(filled)
        choices = [
            (name, sum(values.cast_value(value, name) is None for value in filled))
            for name in (
                "integer",
                "number",
                "boolean",
                "timestamp",
                "json" if mostly_nested else "string",
            )
        ]
        if filled:
            yield (
                *field,
                len(filled),
                *next(choice for choice in choices if 10 * choice[1] <= len(filled)),
            )


def composite_key_sync(data):
    return final_table(data.stream("memberships"))


def drop_deleted_rows(data):
    return [row[:6] + row[7:] for row in final_table(data.stream("devices"))]


def write_partitioned_final(data):
    return [(*row.typed, row.row["_extracted_at"].date()) for row in data.stored]


def write_partitioned_raw(data):
    for day, records in group_by(data.raw, _get_extraction_date).items():
        waiting = [record.extracted_at for record in records if record.pending]
        stamps = [record.loaded_at for record in records if not record.pending]
        size = sum(len(record.data.encode()) for record in records)
        yield (
            day,
            len(records),
            len(waiting),
            size,
            min(waiting, default=None),
            max(stamps, default=None),
        )


def expire_raw_partitions(data):
    cutoff = datetime(2024, 1, 17)
    return [
        _to_raw_row(one)
        for one in data.raw
        if one.pending or one.tombstone or one.extracted_at >= cutoff
    ]


def drop_superseded(data):
    return [
        (*rows[-1].typed, len(rows) - 1) for rows in group_by_key(data.stored).values()
    ]


def rebuild_final_from_raw(data):
    return final_table(data.raw)


def _backfill_column(data, name, declared):
    sources = {
        record.raw_id: RawRecord(record.row, USER_FIELD_TYPES | {name: declared})
        for record in data.raw
    }
    for row in distinct(data.stored):
        if source := sources.get(row.raw_id):
            value = source.values[name]
            outcome = (
                "invalid"
                if name in source.invalid
                else "absent" if value is None else "filled"
            )
            yield (*(row.row | {"_meta": source.meta, name: value}).values(), outcome)
        else:
            kept = (
                None
                if row.row.get(name) is None
                else values.cast_value(str(row.row[name]), declared)
            )
            yield (*(row.row | {name: kept}).values(), "no_raw")


def add_column_backfill(data):
    return _backfill_column(data, "is_active", "boolean")


def retype_column(data):
    return _backfill_column(data, "age", "number")


def purge_tombstones(data):
    cutoff = datetime(2024, 1, 17)
    return [
        _to_raw_row(one)
        for one in data.raw
        if one.pending or not one.tombstone or one.extracted_at >= cutoff
    ]


def prepare_raw_table(data):
    return [_to_raw_row(record) for record in data.raw]


export_raw_csv = prepare_raw_table


def table_counts(data):
    with_errors = sum("Problem" in row.row["_meta"] for row in data.stored)
    return [
        (
            len(data.raw),
            sum(record.pending for record in data.raw),
            len(data.stored),
            with_errors,
            0,
        )
    ]


def reset_tables(data):
    return [("before", *table_counts(data)[0]), ("after", 0, 0, 0, 0, 0)]


def bulk_file_audit(data):
    lines = group_by(data.dump_lines, lambda line: line[0])
    for name in {row["file_name"] for row in data.table("bulk_lines")}:
        problems = Counter(problem for _, _, problem in lines.get(name, []))
        whole = [record for _, record, problem in lines.get(name, []) if not problem]
        classes = (
            problems[problem]
            for problem in (None, "no_raw_id", "bad_payload", "bad_time")
        )
        stamped = sum(not one.pending for one in whole)
        keyless = sum(not one.keyed for one in whole)
        yield (name, problems.total(), *classes, stamped, keyless)


def select_pending(data):
    return [_to_raw_row(record) for record in data.raw if record.pending]


def select_tombstones(data):
    return [_to_raw_row(record) for record in data.raw if record.tombstone]


def select_batch(data):
    return [_to_raw_row(record) for record in data.batch]


def type_records(data):
    return [(*record.typed, record.pending, record.tombstone) for record in data.batch]


def collect_cast_errors(data):
    return [(record.raw_id, len(record.invalid), record.meta) for record in data.raw]


def extract_fields(data):
    for record in data.feed:
        texts = {
            name: to_text(record.members.get(name))
            for name in (*USER_FIELD_TYPES, "_deleted_at")
        }
        yield (
            record.raw_id,
            record.readable,
            *(texts | {"address": record.values["address"]}).values(),
        )


def ingest_relaxed_json(data):
    for row in data.table("users_relaxed"):
        members = values.parse_relaxed_json(row["body"])
        if members is None:
            yield (
                row["record_id"],
                "missing" if row["body"] is None else "broken",
                None,
            )
        else:
            yield (
                row["record_id"],
                "relaxed" if values.readable(row["body"]) is None else "strict",
                compact(members),
            )


def _failed(text, value):
    return text is not None and value is None


def cast_integers(data):
    for row in data.table("users_text"):
        key = values.integer(row["id"])
        age = values.integer(row["age"])
        cut = values.integer(row["age"], True)
        yield (
            row["row_id"],
            key,
            age,
            cut,
            _failed(row["id"], key),
            _failed(row["age"], age),
        )


def cast_numbers(data):
    for row in data.table("users_text"):
        nearest, exact = values.number(row["ltv"]), None
        if nearest is not None:
            exact = Decimal(row["ltv"] if nearest else 0).quantize(
                Decimal("1e-9"), ROUND_HALF_UP, values.EXACT_DECIMAL_CONTEXT
            )
            exact = exact if exact.copy_abs() < 10**29 else None
        yield (row["row_id"], nearest, exact, _failed(row["ltv"], nearest))


def cast_booleans(data):
    for row in data.table("users_text"):
        text = row["is_active"]
        value = values.boolean(row["is_active"])
        yield (
            row["row_id"],
            value,
            None if text is None else text.lower() == "true",
            _failed(text, value),
        )


def _parse_formatted_timestamp(text):
    """The moment that one of the source's formats prints as exactly this text."""
    text = (text or "").strip(values.WHITESPACE).lower()
    for pattern in (
        "%m/%d/%Y",
        "%m/%d/%Y %H:%M:%S",
        "%Y/%m/%d",
        "%d %b %Y",
        "%B %d, %Y",
    ):
        try:
            moment = datetime.strptime(text, pattern)
        except ValueError:
            continue
        pattern = pattern.replace("%Y", f"{moment.year:04}")
        spellings = (
            (pattern,)
            if "/" in pattern
            else (pattern, pattern.replace("%d", str(moment.day)))
        )
        if text in (moment.strftime(spelling).lower() for spelling in spellings):
            return moment
    return None


def cast_timestamps(data):
    for row in data.table("users_text"):
        strict = values.timestamp(row["updated_at"])
        lenient = strict or _parse_formatted_timestamp(row["updated_at"])
        yield (row["row_id"], strict, lenient, _failed(row["updated_at"], lenient))


def cast_json(data):
    for row in data.table("users_text"):
        try:
            value = values.parse_json(row["address"] or "")
            yield (row["row_id"], compact(value), kind(value), False)
        except ValueError:
            yield (row["row_id"], None, None, row["address"] is not None)


def rank_versions(data):
    for key, records in group_by_key(data.raw).items():
        for rank, one in enumerate(reversed(records), start=1):
            yield (
                one.raw_id,
                *key,
                one.cursor,
                one.extracted_at,
                one.tombstone,
                rank,
                len(records),
            )


def _group_records_with_cursor(records):
    return group_by_key(record for record in records if record.cursor is not None)


def version_history(data):
    for records in _group_records_with_cursor(data.feed).values():
        versions = list({record.cursor: record for record in records}.values())
        for one, following in pairwise([*versions, None]):
            if not one.tombstone:
                yield (*one.typed, following and following.cursor, following is None)


def state_as_of(data):
    return final_table(
        record
        for record in data.feed
        if record.cursor and record.cursor <= datetime(2024, 2, 1)
    )


def field_changes(data):
    for key, records in _group_records_with_cursor(data.raw).items():
        for old, new in pairwise(records):
            changed = [
                name for name in CONTENT_FIELDS if old.values[name] != new.values[name]
            ]
            if changed and not old.tombstone and not new.tombstone:
                yield (new.raw_id, *key, new.cursor, old.raw_id, ",".join(changed))


def _get_latest_before_sync(records, sync_no):
    return max(
        (record for record in records if record.sync_no < sync_no),
        key=version,
        default=None,
    )


def late_update(data):
    for key, records in group_by_key(data.feed).items():
        for sync_no, arrived in group_by(
            records, lambda record: record.sync_no
        ).items():
            kept = _get_latest_before_sync(records, sync_no)
            for late in arrived:
                if (
                    _get_live_raw_id(kept)
                    and not late.tombstone
                    and kept.version > late.version
                ):
                    yield (
                        late.raw_id,
                        *key,
                        sync_no,
                        late.cursor,
                        kept.raw_id,
                        kept.sync_no,
                        kept.cursor,
                    )


def sync_change_feed(data):
    for key, records in group_by_key(data.feed).items():
        for sync_no in {record.sync_no for record in records}:
            old = _get_live_raw_id(_get_latest_before_sync(records, sync_no))
            new = _get_live_raw_id(_get_latest_before_sync(records, sync_no + 1))
            if old != new:
                yield (sync_no, *key, _classify_change(old, new), old, new)


def tombstone_retention(data):
    deleted = [
        records for records in group_by_key(data.feed).values() if records[-1].tombstone
    ]
    now = max((record.extracted_at for record in data.feed), default=None)
    for days in (7, 14, 28, 35):
        expiries = [
            (records[-1].extracted_at + timedelta(days=days), records)
            for records in deleted
        ]
        revived = sum(
            any(not one.tombstone and one.extracted_at > at for one in records)
            for at, records in expiries
        )
        yield (days, len(deleted), sum(at < now for at, _ in expiries), revived)


def cursor_conflicts(data):
    def contents(records):
        return len(
            {
                (record.tombstone, *(record.values[name] for name in CONTENT_FIELDS))
                for record in records
            }
        )

    for key, records in _group_records_with_cursor(data.raw).items():
        for cursor, tied in group_by(records, lambda record: record.cursor).items():
            latest = [
                record
                for record in tied
                if record.extracted_at == tied[-1].extracted_at
            ]
            if contents(tied) > 1:
                yield (
                    *key,
                    cursor,
                    len(tied),
                    contents(tied),
                    tied[-1].raw_id,
                    contents(latest) > 1,
                )


def future_cursor_pins(data):
    for key, (*older, pin) in group_by_key(data.raw).items():
        if pin.cursor and pin.cursor - pin.extracted_at > timedelta(hours=1):
            blocked = [
                record.tombstone
                for record in older
                if record.extracted_at > pin.extracted_at
            ]
            yield (
                *key,
                pin.raw_id,
                pin.cursor,
                pin.extracted_at,
                pin.tombstone,
                len(blocked),
                sum(blocked),
            )


def compare_null_cursor_order(data):
    effects = {
        (False, False): "replaced",
        (False, True): "deleted",
        (True, False): "revived",
        (True, True): "none",
    }
    for key, records in group_by_key(data.raw).items():
        undated = [record for record in records if record.cursor is None]
        last = records[-1]
        if undated and last.cursor is not None:
            yield (
                *key,
                last.raw_id,
                undated[-1].raw_id,
                effects[last.tombstone, undated[-1].tombstone],
            )


def resent_payloads(data):
    for copies in group_by(
        (one for one in data.raw if one.readable),
        lambda record: compact(record.members),
    ).values():
        first = min(copies, key=lambda record: (record.extracted_at, record.raw_id))
        if len(copies) > 1:
            yield (
                first.raw_id,
                *first.key,
                len(copies),
                first.extracted_at,
                max(one.extracted_at for one in copies),
            )


def hot_keys(data):
    total = sum(record.keyed for record in data.raw)
    leaders = sorted(
        group_by_key(data.raw).items(), key=lambda entry: (-len(entry[1]), entry[0])
    )[:100]
    for place, (key, records) in enumerate(leaders, start=1):
        pending = sum(one.pending for one in records)
        tombstones = sum(one.tombstone for one in records)
        size = sum(len(record.data.encode()) for record in records)
        yield (
            *key,
            place,
            len(records),
            pending,
            tombstones,
            size,
            len(records) / total,
        )


def reconcile_raw_final(data):
    loaded = {
        record.raw_id: record
        for record in data.raw
        if record.keyed and not record.pending
    }
    best = {winner.key: winner for winner in winners(loaded.values())}
    stored = group_by_key(data.stored)
    for key in best.keys() | stored.keys():
        rows = stored.get(key, [])
        problems = {
            "duplicate": len(rows) > 1,
            "missing": key in best and not best[key].tombstone and not rows,
            "undeleted": key in best and best[key].tombstone and rows,
            "orphan": any(row.raw_id not in loaded for row in rows),
            "differs": any(
                row.raw_id in loaded and row.typed[:5] != loaded[row.raw_id].typed[:5]
                for row in rows
            ),
        }
        yield from (
            (*key, problem, len(rows))
            for problem, applies in problems.items()
            if applies
        )


def check_object_columns(data):
    for record in data.raw:
        sent = record.members.get("address")
        if sent is not None and not isinstance(sent, dict):
            inner = values.readable(sent) if isinstance(sent, str) else None
            yield (
                record.raw_id,
                *record.key,
                kind(sent),
                compact(sent),
                None if inner is None else compact(inner),
            )


def daily_field_quality(data):
    for day, records in group_by(
        (record for record in data.raw if record.readable), _get_extraction_date
    ).items():
        for name in USER_FIELD_TYPES:
            absent = sum(name not in record.members for record in records)
            valid = sum(record.values[name] is not None for record in records)
            invalid = sum(name in record.invalid for record in records)
            nulls = len(records) - absent - valid - invalid
            yield (
                day,
                name,
                len(records),
                absent,
                nulls,
                valid,
                invalid,
                invalid / len(records),
            )


def _walk_json_paths(value, path="$", depth=1):
    children = []
    if isinstance(value, dict):
        children = [(compact(name), child) for name, child in value.items()]
    elif isinstance(value, list):
        children = [("*", child) for child in value]
    for step, child in children:
        yield (f"{path}[{step}]", kind(child), depth)
        yield from _walk_json_paths(child, f"{path}[{step}]", depth + 1)


def nested_path_profile(data):
    found = [list(_walk_json_paths(record.members)) for record in data.raw]
    value_counts = Counter(node for nodes in found for node in nodes)
    record_counts = Counter(node for nodes in found for node in set(nodes))
    return [(*node, count, record_counts[node]) for node, count in value_counts.items()]


def stream_append_raw(data):
    return [_to_raw_row(record) for record in data.feed]


def stream_catalog_sync(data):
    for stream in data.catalog:
        records = data.stream(stream)
        final, keyless = live_winners(records), sum(
            not record.keyed for record in records
        )
        yield (
            stream,
            keyless,
            len(winners(records)),
            len(final),
            sum(bool(record.invalid) for record in final),
        )


def stream_change_events(data):
    standing = {}
    for record in sorted(
        data.feed,
        key=lambda record: (record.sync_no, record.extracted_at, record.raw_id),
    ):
        before = standing.get(record.key)
        if record.keyed and (before is None or record.version > before.version):
            standing[record.key] = record
            if _get_live_raw_id(before) != _get_live_raw_id(record):
                yield (
                    _classify_change(
                        _get_live_raw_id(before), _get_live_raw_id(record)
                    ),
                    *record.typed,
                    _get_live_raw_id(before),
                    record.sync_no,
                )


def stream_type_records(data):
    return [
        (*record.typed, record.sync_no, record.tombstone)
        for record in data.deliveries
        if record.readable
    ]


def stream_error_counts(data):
    hours = group_by(
        data.raw,
        lambda record: record.extracted_at.replace(minute=0, second=0, microsecond=0),
    )
    for hour, records in hours.items():
        errors = [len(record.invalid) for record in records if record.invalid]
        tombstones = sum(one.tombstone for one in records)
        keyless = sum(not one.keyed for one in records)
        yield (hour, len(records), tombstones, keyless, len(errors), sum(errors))


def query_synced_tables(data):
    devices, teams = (
        Counter(row.values["user_id"] for row in live_winners(data.stream(name)))
        for name in ("devices", "memberships")
    )
    for user in live_winners(data.stream("users")):
        (key,), email = user.key, to_text(user.members.get("email"))
        yield (
            key,
            user.values["first_name"],
            user.cursor,
            email,
            devices[key],
            teams[key],
        )


def sync_with_stream_settings(data):
    for stream in data.catalog:
        marker = {"users": "signed_up", "devices": None}.get(stream, "_deleted_at")
        for versions in group_by_key(
            data.stream(stream, stream == "memberships")
        ).values():
            undated = [
                one
                for one in versions
                if one.cursor is None and stream == "invoice_lines"
            ]
            winner = (undated or versions)[-1]
            if winner.members.get(marker) is None:
                day = (
                    _get_extraction_date(winner)
                    if stream in ("users", "invoice_lines")
                    else None
                )
                yield (stream, winner.raw_id, winner.extracted_at, winner.meta, day)


def store_native_json(data):
    def stored(text):
        try:
            return None if text is None else values.parse_json(text)
        except ValueError:
            return text

    def at(value, *path):
        for name in path:
            value = value.get(name) if isinstance(value, dict) else None
        return value

    for row in distinct(data.stored):
        address, meta = stored(row.row["address"]), stored(row.row["_meta"])
        latitude = at(address, "geo", "lat")
        errors = at(meta, "errors")
        yield (
            *row.key,
            row.raw_id,
            *(None if value is None else compact(value) for value in (address, meta)),
            *(to_text(at(address, name)) for name in ("city", "zip")),
            float(latitude.token) if kind(latitude) == "number" else None,
            len(errors) if kind(errors) == "array" else None,
            "users table",
        )
