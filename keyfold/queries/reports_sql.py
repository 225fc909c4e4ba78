"""DuckDB reference queries for the jobs in `reports` that return exact results."""

from keyfold.queries.inputs import USERS
from keyfold.queries.sql_fragments import (
    KEYED_RAW,
    RAW,
    compact,
    kind,
    payload,
    winners,
)

CURSOR_CONFLICTS = f"""
    SELECT id, updated_at, count(*) AS records, count(DISTINCT content) AS contents,
        first(_raw_id ORDER BY _extracted_at DESC, _raw_id DESC) AS kept_raw_id,
        count(DISTINCT content) FILTER (is_latest) > 1 AS undecided
    FROM (
        SELECT *, row(first_name, age, ltv, address, is_tombstone) AS content,
            _extracted_at = max(_extracted_at) OVER (PARTITION BY id, updated_at) AS is_latest
        FROM {KEYED_RAW} WHERE updated_at IS NOT NULL)
    GROUP BY id, updated_at HAVING contents > 1"""

PINNED_KEYS = f"""
    WITH raw AS MATERIALIZED {KEYED_RAW}
    SELECT id, pin._raw_id, pin.updated_at, pin._extracted_at, pin.is_tombstone,
        count(*) FILTER (raw._extracted_at > pin._extracted_at) AS blocked_records,
        count(*) FILTER (raw._extracted_at > pin._extracted_at AND raw.is_tombstone) AS blocked_deletes
    FROM {winners("raw")} AS pin JOIN raw USING (id)
    WHERE pin.updated_at > pin._extracted_at + INTERVAL 1 HOUR GROUP BY ALL"""

NULL_ORDER_DIFFERENCES = f"""
    WITH raw AS MATERIALIZED {KEYED_RAW}
    SELECT id, low._raw_id AS nulls_last_raw_id, high._raw_id AS nulls_first_raw_id,
        CASE WHEN low.is_tombstone THEN if(high.is_tombstone, 'none', 'revived')
            ELSE if(high.is_tombstone, 'deleted', 'replaced') END AS effect
    FROM {winners("raw")} AS low
    JOIN {winners("raw", order="updated_at DESC NULLS FIRST, _extracted_at DESC, _raw_id DESC")} AS high USING (id)
    WHERE low._raw_id != high._raw_id"""

RESENT_PAYLOADS = f"""
    SELECT first(_raw_id ORDER BY _extracted_at, _raw_id) AS first_raw_id, id, count(*) AS copies,
        min(_extracted_at) AS first_seen, max(_extracted_at) AS last_seen
    FROM {RAW} WHERE doc IS NOT NULL GROUP BY doc, id HAVING copies > 1"""

HOTTEST_KEYS = f"""
    SELECT id, row_number() OVER (ORDER BY count(*) DESC, id) AS place, count(*) AS records,
        count(*) - count(_loaded_at) AS pending_records, count(*) FILTER (is_tombstone) AS tombstones,
        sum(strlen(_data))::BIGINT AS payload_bytes, count(*) / sum(count(*)) OVER () AS record_share
    FROM {KEYED_RAW} GROUP BY id QUALIFY place <= 100"""

RAW_FINAL_DISAGREEMENTS = f"""
    WITH loaded AS MATERIALIZED (FROM {KEYED_RAW} WHERE _loaded_at IS NOT NULL),
    sizes AS (SELECT id, count(*) AS size FROM users_stored GROUP BY id),
    problems AS (
        SELECT id, 'duplicate' AS problem FROM sizes WHERE size > 1
        UNION SELECT id, 'missing' FROM {winners("loaded")} ANTI JOIN sizes USING (id) WHERE NOT is_tombstone
        UNION SELECT id, 'undeleted' FROM {winners("loaded")} JOIN sizes USING (id) WHERE is_tombstone
        UNION SELECT id, 'orphan' FROM users_stored ANTI JOIN loaded USING (_raw_id)
        UNION SELECT id, 'differs' FROM (
            SELECT _raw_id, id, first_name, age, ltv, updated_at FROM users_stored SEMI JOIN loaded USING (_raw_id)
            EXCEPT SELECT _raw_id, id, first_name, age, ltv, updated_at FROM loaded))
    SELECT id, problem, coalesce(size, 0) AS stored_rows FROM problems LEFT JOIN sizes USING (id)"""

NON_OBJECT_ADDRESSES = f"""
    SELECT _raw_id, id, {kind("address")} AS json_kind, address, {compact(payload("content"))} AS recovered
    FROM (SELECT *, CASE WHEN address[1] = '"' THEN address ->> '$' END AS content FROM {RAW})
    WHERE address[1] != '{{'"""

_FIELD_COUNTS = (
    f"""SELECT _extracted_at::DATE AS extracted_day, '{name}' AS field_name, count(*) AS records,
        count(*) FILTER (json_type(doc, '/{name}') IS NULL) AS absent_values,
        count(*) FILTER (json_type(doc, '/{name}') = 'NULL') AS null_values,
        count({name}) AS valid_values, count("sent {name}") - count({name}) AS invalid_values
    FROM readable GROUP BY 1"""
    for name in USERS.names
)

DAILY_FIELD_COUNTS = f"""
    WITH readable AS MATERIALIZED (FROM {RAW} WHERE doc IS NOT NULL)
    SELECT *, invalid_values / records AS invalid_share FROM ({" UNION ALL ".join(_FIELD_COUNTS)})"""

PATH_COUNTS = f"""
    WITH RECURSIVE nodes AS (
        SELECT _raw_id, '$' AS path, 0::BIGINT AS depth, {payload("_data")}::VARCHAR AS node FROM users_raw
        UNION ALL
        SELECT _raw_id, nodes.path || '[' || if(node[1] = '[', '*', to_json(child.key)::VARCHAR) || ']', depth + 1,
            coalesce(child.value::VARCHAR, 'null')
        FROM nodes, json_each(node) AS child WHERE node[1] IN ('[', '{{'))
    SELECT path, {kind("spelled")} AS json_kind, depth, count(*) AS value_count, count(DISTINCT _raw_id) AS record_count
    FROM (SELECT *, {compact("node")} AS spelled FROM nodes WHERE depth > 0) GROUP BY ALL"""
