"""DuckDB reference queries for the jobs in `connections`."""

from keyfold.queries.inputs import DEVICES, MEMBERSHIPS
from keyfold.queries.sql_fragments import (
    compact,
    newest_first,
    payload,
    plain,
    parsed_records,
    typed,
    winners,
)
from keyfold.spec import StreamSpec

_PARSED = (
    f"SELECT *, {payload('_data')} AS doc FROM (SELECT DISTINCT * FROM streams_feed)"
)
_POINTER = "('/' || replace(replace(field_name, '~', '~0'), '/', '~1'))"
_SCALAR_TYPES = ("integer", "number", "boolean", "timestamp")
_AS_TEXT = plain(f"doc ->> {_POINTER}")
_AS_JSON = compact(f"nullif((doc -> {_POINTER})::VARCHAR, 'null')")
_CAST_EXPRESSIONS = [
    *(
        f"CASE WHEN field_type = '{name}' THEN {typed('sent', name)} END"
        for name in _SCALAR_TYPES
    ),
    "CASE WHEN field_type IN ('string', 'json') THEN sent END",
]

# `streams`: streams with a valid declaration. `typed_records`: their records. `newest`: the latest record per key.
CATALOG_RECORDS = f"""
    WITH streams AS (
        SELECT stream_name FROM stream_fields GROUP BY ALL
        HAVING bool_or(is_key) AND count(*) FILTER (is_cursor) = 1 AND count(DISTINCT lower(field_name)) = count(*)
            AND bool_and(field_type IN ('integer', 'number', 'boolean', 'timestamp', 'string', 'json'))
            AND NOT bool_or(lower(field_name) IN ('_meta', '_raw_id', '_extracted_at'))),
    parsed AS MATERIALIZED ({_PARSED}),
    cells AS (
        SELECT *, if(field_type = 'json', {_AS_JSON}, {_AS_TEXT}) AS sent
        FROM streams JOIN parsed USING (stream_name) JOIN stream_fields USING (stream_name)),
    typed_cells AS (
        SELECT *, row({", ".join(_CAST_EXPRESSIONS)}) AS value,
            {" OR ".join(f"{cast_expr} IS NOT NULL" for cast_expr in _CAST_EXPRESSIONS)} AS is_valid
        FROM cells),
    typed_records AS MATERIALIZED (
        SELECT stream_name, _raw_id, _extracted_at, bool_and(is_valid OR NOT is_key) AS is_keyed,
            list(value ORDER BY field_id) FILTER (is_key) AS key,
            any_value(value) FILTER (is_cursor AND is_valid) AS version,
            concat('{{"errors":[', string_agg(to_json('Problem with `' || field_name || '`'), ',' ORDER BY field_id)
                FILTER (sent IS NOT NULL AND NOT is_valid), ']}}') AS _meta
        FROM typed_cells GROUP BY ALL),
    newest AS {winners("(FROM typed_records WHERE is_keyed)", "stream_name, key", newest_first("version"))}"""

FINAL_ROWS_OF_ALL_STREAMS = f"""
    {CATALOG_RECORDS}
    SELECT stream_name, _raw_id, newest._extracted_at, _meta FROM newest JOIN parsed USING (stream_name, _raw_id)
    WHERE (doc ->> '/_deleted_at') IS NULL
        AND stream_name NOT IN (SELECT stream_name FROM typed_records WHERE NOT is_keyed)"""

KEY_CHECKS = f"""
    {CATALOG_RECORDS}
    SELECT stream_name, count(_raw_id) AS pending_rows, count(*) FILTER (NOT is_keyed) AS missing_keys,
        missing_keys = 0 AS passed,
        CASE WHEN NOT passed THEN 'Raw table has ' || missing_keys || ' rows missing a primary key' END AS message
    FROM streams LEFT JOIN typed_records USING (stream_name) GROUP BY stream_name"""

_MEMBERS = f"""(
    SELECT *, {_AS_TEXT} AS sent, json_type(doc, {_POINTER}) IN ('OBJECT', 'ARRAY') AS is_nested
    FROM (SELECT *, unnest(json_keys(doc)) AS field_name FROM ({_PARSED})) WHERE field_name != '_deleted_at')"""

UNDECLARED_MEMBERS = f"""
    SELECT stream_name, field_name, stream_name IN (SELECT stream_name FROM stream_fields) AS stream_declared,
        count(*) AS records, count(sent) AS filled_records,
        min(_extracted_at) AS first_seen, max(_extracted_at) AS last_seen
    FROM {_MEMBERS} ANTI JOIN stream_fields USING (stream_name, field_name) GROUP BY stream_name, field_name"""

SUGGESTED_TYPES = f"""
    SELECT stream_name, field_name, filled_values, coalesce(fit.name, fallback) AS suggested_type,
        coalesce(filled_values - fit.valid, 0) AS invalid_values
    FROM (
        SELECT *, list_filter(tried, lambda one: 10 * one.valid >= 9 * filled_values)[1] AS fit
        FROM (
            SELECT stream_name, field_name, count(*) AS filled_values,
                if(2 * count(*) FILTER (is_nested) > count(*), 'json', 'string') AS fallback,
                [{", ".join(f"{{'name': '{name}', 'valid': count({typed('sent', name)})}}" for name in _SCALAR_TYPES)}]
                    AS tried
            FROM {_MEMBERS} WHERE sent IS NOT NULL GROUP BY stream_name, field_name))"""


def _live_winners(spec: StreamSpec) -> str:
    source = parsed_records(
        f"(FROM streams_feed WHERE stream_name = '{spec.name}')", spec
    )
    latest_records = winners(
        f"(FROM {source} WHERE is_keyed)",
        ", ".join(spec.key),
        newest_first(spec.cursor),
    )
    return f"{latest_records} WHERE NOT is_tombstone"


MEMBERSHIPS_FINAL = f"SELECT {', '.join(MEMBERSHIPS.final_schema.names)} FROM {_live_winners(MEMBERSHIPS)}"

DEVICES_FINAL = f"""
    SELECT serial, revision, user_id, "os.version" AS os_version, "battery level" AS battery_level, settings,
        _meta, _raw_id, _extracted_at
    FROM {_live_winners(DEVICES)}"""
