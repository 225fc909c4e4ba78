"""DuckDB reference queries for the jobs in `merges`."""

from keyfold.queries.sql_fragments import (
    KEYED_RAW,
    RAW,
    TYPED_ROW,
    change_action,
    newest_first,
    winners,
)

_CANDIDATES = f"""(
    SELECT {TYPED_ROW}, is_tombstone, true AS is_record, _loaded_at IS NULL AS is_pending
    FROM {KEYED_RAW} WHERE _loaded_at IS NULL OR is_tombstone
    UNION ALL SELECT {TYPED_ROW}, false, false, false FROM users_stored)"""
_ORDER = newest_first(ties="_raw_id DESC, is_record DESC")
_WINNERS = winners(_CANDIDATES, order=_ORDER)

MERGED_FINAL = f"SELECT {TYPED_ROW} FROM {_WINNERS} WHERE NOT is_tombstone"

STAMPED_RAW = "SELECT * REPLACE (coalesce(_loaded_at, TIMESTAMP '2024-03-02') AS _loaded_at) FROM users_raw"

COMPACTED_RAW = f"{STAMPED_RAW} WHERE _raw_id IN (SELECT _raw_id FROM {_WINNERS})"

TOUCHED_KEY_ACTIONS = f"""
    SELECT id, {change_action("old_raw_id", "new_raw_id")} AS action, old_raw_id, new_raw_id
    FROM (SELECT id, CASE WHEN NOT is_tombstone THEN _raw_id END AS new_raw_id FROM {_WINNERS})
    LEFT JOIN (SELECT id, _raw_id AS old_raw_id FROM {winners("users_stored")}) USING (id)
    WHERE id IN (SELECT id FROM {KEYED_RAW} WHERE _loaded_at IS NULL)"""

RECOVERED_FINAL = f"""
    SELECT {TYPED_ROW}, _loaded_at FROM ({MERGED_FINAL}) LEFT JOIN (
        SELECT _raw_id, coalesce(_loaded_at, TIMESTAMP '2024-03-02 01:00:00') AS _loaded_at FROM users_raw
    ) USING (_raw_id)"""

BACKLOG_WEEKS = f"""
    WITH candidates AS MATERIALIZED (SELECT *, date_trunc('week', _extracted_at)::DATE AS week FROM {_CANDIDATES}),
    weeks AS (SELECT week AS week_start, count(*) AS taken_rows FROM candidates WHERE is_pending GROUP BY ALL),
    so_far AS (SELECT * FROM weeks JOIN candidates ON NOT is_pending OR week <= week_start)
    SELECT row_number() OVER (ORDER BY week_start) AS round_no, week_start, taken_rows,
        (sum(taken_rows) OVER (ORDER BY week_start DESC) - taken_rows)::BIGINT AS pending_rows,
        count(*) FILTER (NOT is_tombstone) AS final_rows
    FROM {winners("so_far", "week_start, id", _ORDER)} GROUP BY week_start, taken_rows"""

APPENDED_FINAL = f"SELECT * FROM users_stored UNION ALL SELECT {TYPED_ROW} FROM {RAW} WHERE _loaded_at IS NULL"

MISSING_KEY_COUNT = f"""
    SELECT count(*) AS pending_rows, count(*) FILTER (NOT is_keyed) AS missing_keys
    FROM {RAW} WHERE _loaded_at IS NULL"""

UNDELETED_ROWS = f"""
    WITH standing AS (FROM {_CANDIDATES} WHERE NOT is_pending)
    SELECT * FROM users_stored
    WHERE id NOT IN (SELECT id FROM {winners("standing", order=_ORDER)} WHERE is_tombstone)"""
