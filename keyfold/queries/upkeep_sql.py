"""DuckDB reference queries for the jobs in `upkeep`."""

from keyfold.queries.inputs import USERS
from keyfold.queries.sql_fragments import (
    KEYED_RAW,
    RAW,
    RAW_ROW,
    final_table,
    parsed_records,
    typed,
    winners,
)
from keyfold.spec import Field

ALL_RAW_ROWS = f"SELECT {RAW_ROW} FROM users_raw"

FINAL_BY_DAY = "SELECT *, _extracted_at::DATE AS extracted_day FROM users_stored"

RAW_PARTITION_BACKLOG = """
    SELECT _extracted_at::DATE AS extracted_day, count(*) AS raw_rows, count(*) - count(_loaded_at) AS pending_rows,
        sum(strlen(_data))::BIGINT AS payload_bytes, min(_extracted_at) FILTER (_loaded_at IS NULL) AS oldest_pending,
        max(_loaded_at) AS last_loaded_at
    FROM users_raw GROUP BY ALL"""

UNEXPIRED_RAW = f"SELECT {RAW_ROW} FROM {RAW} WHERE _loaded_at IS NULL OR is_tombstone OR _extracted_at >= '2024-01-17'"

UNPURGED_RAW = f"""
    SELECT {RAW_ROW} FROM {RAW} WHERE _loaded_at IS NULL OR NOT is_tombstone OR _extracted_at >= DATE '2024-01-17'"""

DEDUPLICATED_FINAL = f"""
    SELECT * FROM {winners("(SELECT *, count(*) OVER (PARTITION BY id) - 1 AS removed_rows FROM users_stored)")}"""

REBUILT_FINAL = final_table(KEYED_RAW)

BACKFILLED_FINAL = f"""
    SELECT stored.* REPLACE (coalesce(source._meta, stored._meta) AS _meta), is_active,
        CASE WHEN _data IS NULL THEN 'no_raw' WHEN "sent is_active" IS NULL THEN 'absent'
            WHEN is_active IS NULL THEN 'invalid' ELSE 'filled' END AS backfill
    FROM (SELECT DISTINCT * FROM users_stored) AS stored
    LEFT JOIN {parsed_records("users_raw", USERS.with_field(Field("is_active", "boolean")))} AS source USING (_raw_id)"""

RETYPED_FINAL = f"""
    SELECT stored.* REPLACE (
            if(_data IS NULL, stored.age, source.age) AS age, coalesce(source._meta, stored._meta) AS _meta),
        CASE WHEN _data IS NULL THEN 'no_raw' WHEN "sent age" IS NULL THEN 'absent'
            WHEN source.age IS NULL THEN 'invalid' ELSE 'filled' END AS backfill
    FROM (SELECT DISTINCT * FROM users_stored) AS stored
    LEFT JOIN {parsed_records("users_raw", USERS.with_field(Field("age", "number")))} AS source USING (_raw_id)"""

TABLE_COUNTS = """
    SELECT count(*) AS raw_rows, count(*) - count(_loaded_at) AS pending_rows,
        (SELECT count(*) FROM users_stored) AS final_rows,
        (SELECT count(*) FROM users_stored WHERE json_array_length(_meta, '/errors') > 0) AS error_rows,
        0::BIGINT AS quarantined
    FROM users_raw"""

COUNTS_AROUND_RESET = f"SELECT 'before' AS moment, * FROM ({TABLE_COUNTS}) UNION ALL SELECT 'after', 0, 0, 0, 0, 0"

_CELLS = r"""
    SELECT file_name, list_transform(
        regexp_extract_all(chr(9) || line_text, '\t((?:\|(?:[^|]|\|\|)*\|?)?[^\t]*)', 1),
        lambda cell: nullif(if(cell[1] = '|',
            replace(regexp_extract(cell, '^\|((?:[^|]|\|\|)*)', 1), '||', '|')
                || regexp_replace(cell, '^\|(?:[^|]|\|\|)*\|?', ''), cell), '')) AS cells
    FROM bulk_lines
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id) > 1 AND line_text != ''"""

_CELLS_AS_RAW = f"""(
    SELECT file_name, cells[1] AS _raw_id, cells[2] AS _data, {typed("cells[3]", "timestamp")} AS _extracted_at,
        {typed("cells[4]", "timestamp")} AS _loaded_at
    FROM ({_CELLS}))"""

# One parsed record per data line in the dump files, with the error reason in `problem`.
DUMP_RECORDS = f"""(
    SELECT *, CASE WHEN _raw_id IS NULL THEN 'no_raw_id' WHEN doc IS NULL THEN 'bad_payload'
        WHEN _extracted_at IS NULL THEN 'bad_time' ELSE 'none' END AS problem
    FROM {parsed_records(_CELLS_AS_RAW)})"""

DUMP_FILE_COUNTS = f"""
    SELECT file_name, count(problem) AS data_lines, count(*) FILTER (problem = 'none') AS whole_lines,
        count(*) FILTER (problem = 'no_raw_id') AS no_raw_id, count(*) FILTER (problem = 'bad_payload') AS bad_payload,
        count(*) FILTER (problem = 'bad_time') AS bad_time,
        count(_loaded_at) FILTER (problem = 'none') AS stamped_lines,
        count(*) FILTER (problem = 'none' AND NOT is_keyed) AS keyless_lines
    FROM (SELECT DISTINCT file_name FROM bulk_lines) LEFT JOIN {DUMP_RECORDS} USING (file_name) GROUP BY ALL"""
