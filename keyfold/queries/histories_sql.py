"""DuckDB reference queries for the jobs in `histories`."""

from keyfold.queries.inputs import USERS
from keyfold.queries.sql_fragments import (
    KEYED_FEED,
    KEYED_RAW,
    TYPED_ROW,
    change_action,
    final_table,
    newest_first,
    winners,
)

VERSION_RANKS = f"""
    SELECT _raw_id, id, updated_at, _extracted_at, is_tombstone,
        row_number() OVER (PARTITION BY id ORDER BY {newest_first()}) AS version_rank,
        count(*) OVER (PARTITION BY id) AS versions
    FROM {KEYED_RAW}"""

VERSION_PERIODS = f"""
    SELECT {TYPED_ROW}, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to,
        valid_to IS NULL AS is_current
    FROM {winners(KEYED_FEED, "id, updated_at")} WHERE updated_at IS NOT NULL QUALIFY NOT is_tombstone"""

PAST_STATE = final_table(
    f"(FROM {KEYED_FEED} WHERE updated_at <= TIMESTAMP '2024-02-01')"
)

_CHANGED = (
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER older THEN '{name}' END"
    for name in USERS.content_names
)

CHANGED_FIELDS = f"""
    SELECT _raw_id, id, updated_at, lag(_raw_id) OVER older AS previous_raw_id,
        concat_ws(',', {", ".join(_CHANGED)}) AS changed_fields
    FROM {KEYED_RAW} WHERE updated_at IS NOT NULL
    WINDOW older AS (PARTITION BY id ORDER BY updated_at, _extracted_at, _raw_id)
    QUALIFY NOT is_tombstone AND NOT lag(is_tombstone) OVER older AND changed_fields != ''"""

# For each id and each sync that contains it: the latest record `before` and `after` that sync.
_BEFORE_AFTER_SYNC_CTES = f"""
    WITH feed AS MATERIALIZED {KEYED_FEED},
    pairs AS (SELECT * FROM (SELECT DISTINCT id, sync_no AS run FROM feed) JOIN feed USING (id)),
    before AS {winners("(FROM pairs WHERE sync_no < run)", "id, run")},
    after AS {winners("(FROM pairs WHERE sync_no <= run)", "id, run")}"""

LATE_UPDATES = f"""
    {_BEFORE_AFTER_SYNC_CTES}
    SELECT late._raw_id, late.id, late.sync_no, late.updated_at,
        kept._raw_id AS kept_raw_id, kept.sync_no AS kept_sync_no, kept.updated_at AS kept_updated_at
    FROM feed AS late JOIN before AS kept ON late.id = kept.id AND late.sync_no = kept.run
    WHERE NOT late.is_tombstone AND NOT kept.is_tombstone
        AND (coalesce(kept.updated_at, '-infinity'), kept._extracted_at, kept._raw_id)
            > (coalesce(late.updated_at, '-infinity'), late._extracted_at, late._raw_id)"""

NET_CHANGES = f"""
    {_BEFORE_AFTER_SYNC_CTES}
    SELECT run AS sync_no, id, {change_action("old_raw_id", "new_raw_id")} AS action, old_raw_id, new_raw_id
    FROM (SELECT run, id, _raw_id AS old_raw_id FROM before WHERE NOT is_tombstone)
    FULL JOIN (SELECT run, id, _raw_id AS new_raw_id FROM after WHERE NOT is_tombstone) USING (run, id)
    WHERE old_raw_id IS DISTINCT FROM new_raw_id"""

RETENTION_OUTCOMES = f"""
    WITH feed AS MATERIALIZED {KEYED_FEED},
    deleted AS (
        SELECT _extracted_at, last_live, (SELECT max(_extracted_at) FROM users_feed) AS now FROM {winners("feed")}
        LEFT JOIN (SELECT id, max(_extracted_at) AS last_live FROM feed WHERE NOT is_tombstone GROUP BY id) USING (id)
        WHERE is_tombstone)
    SELECT days::BIGINT AS retention_days, count(_extracted_at) AS tombstones,
        count(*) FILTER (_extracted_at + to_days(days) < now) AS purgeable,
        count(*) FILTER (_extracted_at + to_days(days) < last_live) AS revived
    FROM (VALUES (7), (14), (28), (35)) AS choices(days) LEFT JOIN deleted ON true GROUP BY days"""
