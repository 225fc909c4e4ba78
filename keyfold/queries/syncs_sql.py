"""DuckDB reference queries for the jobs in `syncs`."""

from keyfold.queries.sql_fragments import (
    FEED,
    KEYED_FEED,
    TYPED_ROW,
    final_table,
    parsed_records,
    winners,
)

_UNBLOCKED_SYNC_CTES = f"""
    WITH feed AS MATERIALIZED {FEED},
    merged AS (SELECT * FROM feed WHERE sync_no < ALL (SELECT sync_no FROM feed WHERE NOT is_keyed))"""

FINAL_BEFORE_FIRST_KEYLESS = f"{_UNBLOCKED_SYNC_CTES} {final_table('merged')}"

SYNC_RUN_COUNTS = f"""
    {_UNBLOCKED_SYNC_CTES},
    runs AS (
        SELECT sync_no AS run, count(*) AS appended,
            sum(count(*) FILTER (NOT is_keyed)) OVER (ORDER BY sync_no)::BIGINT AS missing_keys
        FROM feed GROUP BY sync_no),
    so_far AS (SELECT run, merged.* FROM runs JOIN merged ON sync_no <= run),
    waiting AS (SELECT *, sum(if(missing_keys > 0, appended, 0)) OVER (ORDER BY run)::BIGINT AS pending FROM runs)
    SELECT run AS sync_no, appended, missing_keys, missing_keys = 0 AS succeeded, pending + count(id) AS raw_rows,
        pending AS pending_rows, count(*) FILTER (NOT is_tombstone) AS final_rows,
        count(*) FILTER (NOT is_tombstone AND len(errors) > 0) AS error_rows
    FROM waiting LEFT JOIN {winners("so_far", "run, id")} USING (run) GROUP BY run, appended, missing_keys, pending"""

FINAL_OF_FEED = final_table(KEYED_FEED)

DELETED_KEYS = f"""
    WITH feed AS MATERIALIZED {KEYED_FEED}
    SELECT id, winner._raw_id AS tombstone_raw_id, winner.sync_no, winner.updated_at,
        count(*) FILTER (live.sync_no = winner.sync_no AND live._extracted_at > winner._extracted_at)
            AS blocked_same_sync,
        count(*) FILTER (live.sync_no > winner.sync_no) AS blocked_later_syncs
    FROM {winners("feed")} AS winner LEFT JOIN (FROM feed WHERE NOT is_tombstone) AS live USING (id)
    WHERE winner.is_tombstone GROUP BY ALL"""

RESTORED_ROWS = f"""
    WITH feed AS MATERIALIZED {KEYED_FEED}, deletes AS (FROM feed WHERE is_tombstone)
    SELECT {TYPED_ROW}, tombstone_raw_id, sync_no = deleted_in AS same_sync
    FROM {winners("feed")}
    JOIN (SELECT id, _raw_id AS tombstone_raw_id, sync_no AS deleted_in FROM {winners("deletes")}) USING (id)
    WHERE NOT is_tombstone"""

QUARANTINE = f"""
    SELECT _raw_id, sync_no, _data, _extracted_at,
        CASE WHEN doc IS NULL THEN 'unreadable' WHEN "sent id" IS NULL THEN 'missing' ELSE 'invalid' END AS reason
    FROM {FEED} WHERE NOT is_keyed"""

_UNWRAPPED = "(SELECT * REPLACE (if(_data LIKE '[%]', _data[2:-2], _data) AS _data) FROM users_feed)"

FINAL_OF_UNWRAPPED_FEED = final_table(
    f"(FROM {parsed_records(_UNWRAPPED)} WHERE is_keyed)"
)
