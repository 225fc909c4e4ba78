"""DuckDB reference queries for the final output of the jobs in `streams`."""

from keyfold.queries.connections_sql import CATALOG_RECORDS
from keyfold.queries.sql_fragments import (
    KEYED_FEED,
    RAW,
    TYPED_ROW,
    change_action,
    newest_first,
    parsed_records,
)

LANDED_RAW = "SELECT DISTINCT _raw_id, _data, _extracted_at, NULL::TIMESTAMP AS _loaded_at FROM users_feed"

COUNTS_PER_STREAM = f"""
    {CATALOG_RECORDS},
    live AS (FROM newest JOIN parsed USING (stream_name, _raw_id) WHERE (doc ->> '/_deleted_at') IS NULL)
    SELECT stream_name,
        (SELECT count(*) FROM typed_records WHERE stream_name = streams.stream_name AND NOT is_keyed) AS quarantined,
        (SELECT count(*) FROM newest WHERE stream_name = streams.stream_name) AS raw_rows,
        (SELECT count(*) FROM live WHERE stream_name = streams.stream_name) AS final_rows,
        (SELECT count(*) FROM live WHERE stream_name = streams.stream_name AND _meta LIKE '%Problem%') AS error_rows
    FROM streams"""

CHANGE_EVENTS = f"""
    WITH ranked AS (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY {newest_first()}) AS place,
            CASE WHEN NOT is_tombstone THEN _raw_id END AS visible
        FROM {KEYED_FEED}),
    arrivals AS (
        SELECT *, min({{'place': place, 'visible': visible}}) OVER (
            PARTITION BY id ORDER BY sync_no, _extracted_at, _raw_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS standing
        FROM ranked)
    SELECT {change_action("standing.visible", "visible")} AS action, {TYPED_ROW}, standing.visible AS old_raw_id, sync_no
    FROM arrivals WHERE coalesce(place < standing.place, true) AND standing.visible IS DISTINCT FROM visible"""

TYPED_CHANGE_LOG = f"SELECT {TYPED_ROW}, sync_no, is_tombstone FROM {parsed_records('users_feed')} WHERE doc IS NOT NULL"

HOURLY_ERROR_COUNTS = f"""
    SELECT date_trunc('hour', _extracted_at) AS hour_start, count(*) AS records,
        count(*) FILTER (is_tombstone) AS tombstones, count(*) FILTER (NOT is_keyed) AS keyless,
        count(*) FILTER (len(errors) > 0) AS error_records, sum(len(errors))::BIGINT AS invalid_values
    FROM {RAW} GROUP BY ALL"""
