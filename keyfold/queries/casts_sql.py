"""DuckDB SQL equivalents of the jobs in `casts`."""

from keyfold.queries.sql_fragments import (
    compact,
    normalized_json,
    kind,
    stripped,
    typed,
)

_AGE_WITHOUT_FRACTION = rf"regexp_replace({stripped('staged.age')}, '\.\d*$', '')"

INTEGERS = f"""
    SELECT row_id, {typed("staged.id", "integer")} AS id, {typed("staged.age", "integer")} AS age,
        {typed(_AGE_WITHOUT_FRACTION, "integer")} AS age_truncated,
        staged.id IS NOT NULL AND {typed("staged.id", "integer")} IS NULL AS id_failed,
        staged.age IS NOT NULL AND {typed("staged.age", "integer")} IS NULL AS age_failed
    FROM users_text AS staged"""

NUMBERS = f"""
    SELECT row_id, nearest AS ltv,
        CASE WHEN nearest IS NOT NULL THEN TRY_CAST(if(nearest = 0, '0', sent) AS DECIMAL(38, 9)) END AS ltv_exact,
        sent IS NOT NULL AND nearest IS NULL AS failed
    FROM (SELECT row_id, {stripped("ltv")} AS sent, {typed("ltv", "number")} AS nearest FROM users_text)"""

BOOLEANS = f"""
    SELECT row_id, {typed("sent", "boolean")} AS is_active, lower(sent) = 'true' AS equals_true,
        sent IS NOT NULL AND is_active IS NULL AS failed
    FROM (SELECT row_id, is_active AS sent FROM users_text)"""

TIMESTAMPS = rf"""
    SELECT row_id, {typed("sent", "timestamp")} AS updated_at,
        coalesce(updated_at, CASE WHEN contains(sent, '0000') THEN NULL
            WHEN regexp_full_match(sent, '\d\d/\d\d/\d{{4}}') THEN try_strptime(sent, '%m/%d/%Y')
            WHEN regexp_full_match(sent, '\d\d/\d\d/\d{{4}} \d\d:\d\d:\d\d')
                THEN try_strptime(sent, '%m/%d/%Y %H:%M:%S')
            WHEN regexp_full_match(sent, '\d{{4}}/\d\d/\d\d') THEN try_strptime(sent, '%Y/%m/%d')
            WHEN regexp_full_match(sent, '\d\d? [A-Za-z]{{3}} \d{{4}}') THEN try_strptime(sent, '%d %b %Y')
            WHEN regexp_full_match(sent, '[A-Za-z]+ \d\d?, \d{{4}}') THEN try_strptime(sent, '%B %d, %Y')
        END) AS updated_at_lenient,
        sent IS NOT NULL AND updated_at_lenient IS NULL AS failed
    FROM (SELECT row_id, {stripped("updated_at")} AS sent FROM users_text)"""

JSON_VALUES = f"""
    SELECT row_id, address, {kind("address")} AS json_kind, sent IS NOT NULL AND address IS NULL AS failed
    FROM (SELECT *, {compact(normalized_json("sent"))} AS address FROM (SELECT row_id, address AS sent FROM users_text))"""
