"""DuckDB SQL fragments that the `*_sql` modules use to build reference queries for the built-in jobs.

No job runs this SQL. It is an independent, declarative implementation that the tests compare job
results against. Numbers in scientific notation are expanded only if they fit in a decimal.
"""

from keyfold.queries.inputs import USERS
from keyfold.spec import StreamSpec

_STRING = r'"(?:[^"\\]|\\.)*"'
_NUMBER_MARK = "~number~"


def normalized_json(expr: str) -> str:
    """Return SQL that normalizes strict JSON, yielding null for any other input.

    Object keys are sorted, and numbers are encoded as tagged strings to preserve their precision.
    """
    pattern = rf"({_STRING})|(-?\d+(?:\.\d*[1-9])?)\.?0*([eE][+-]?\d+)?"
    tagged = rf"""replace(regexp_replace({expr}, '{pattern}', '\1"{_NUMBER_MARK}\2\3"', 'g'), '"{_NUMBER_MARK}"', '')"""
    tagged = f"""replace({tagged}, '{_NUMBER_MARK}-0"', '{_NUMBER_MARK}0"')"""
    is_non_strict = rf"""regexp_matches(regexp_replace({expr}, '{_STRING}', '0', 'g'), '(?i),\s*[\]}}]|nan|inf')"""
    # Casting to VARIANT drops duplicate object keys, so a shorter result means the input had duplicates.
    return f"""CASE WHEN json_valid({expr}) AND NOT {is_non_strict} THEN
        list_filter([json_normalize({tagged})], lambda doc: len(doc) = len(json_normalize(
            coalesce(doc::JSON::VARIANT::JSON, 'null'))))[1] END"""


def payload(expr: str) -> str:
    """Return SQL that parses a payload with `normalized_json`, yielding null unless it is a valid JSON object."""
    return f"list_filter([{normalized_json(expr)}], lambda value: value[1] = '{{')[1]"


def compact(expr: str) -> str:
    """Return SQL that converts tagged strings in a `normalized_json` fragment back to numbers."""
    return rf"""regexp_replace({expr}, '"?{_NUMBER_MARK}([-+.\deE]+)"?', '\1', 'g')"""


def plain(expr: str) -> str:
    """Return SQL that untags a `normalized_json` field extracted as text, expanding scientific notation."""
    token = rf"regexp_extract({expr}, '^{_NUMBER_MARK}(.*[eE](\+?\d\d?|-1?\d))$', 1)"
    return rf"coalesce(regexp_replace(TRY_CAST({token} AS DECIMAL(38, 18))::VARCHAR, '\.?0*$', ''), {compact(expr)})"


def kind(expr: str) -> str:
    """Return SQL that yields the JSON type name of a compact JSON value."""
    return f"""CASE WHEN {expr} IS NOT NULL THEN CASE {expr}[1] WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
        WHEN '"' THEN 'string' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
        ELSE 'number' END END"""


def stripped(expr: str) -> str:
    """Return SQL that trims leading and trailing ASCII whitespace."""
    return rf"regexp_replace({expr}, '^[\s\v]+|[\s\v]+$', '', 'g')"


def typed(expr: str, field_type: str) -> str:
    """Return SQL that casts a string to `field_type`, yielding null for invalid values."""
    trimmed = stripped(expr)
    if field_type == "integer":
        return rf"CASE WHEN regexp_full_match({trimmed}, '[+-]?\d+') THEN TRY_CAST({trimmed} AS BIGINT) END"
    if field_type == "number":
        return rf"""CASE WHEN regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(TRY_CAST({trimmed} AS DOUBLE)) THEN TRY_CAST({trimmed} AS DOUBLE) END"""
    if field_type == "boolean":
        return f"""CASE WHEN lower({trimmed}) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true
            WHEN lower({trimmed}) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END"""
    if field_type == "timestamp":
        hh_mm_pattern = r"([01]\d|2[0-3]):[0-5]\d"
        iso_pattern = rf"\d{{4}}-\d\d-\d\d([T ]{hh_mm_pattern}:[0-5]\d(\.\d+)?(Z|[+-]{hh_mm_pattern})?)?"
        local_ts = rf"TRY_CAST(regexp_replace({trimmed}, 'Z$|[+-]\d\d:\d\d$', '') AS TIMESTAMP)"
        offset = rf"TRY_CAST(ltrim(regexp_extract({trimmed}, '[+-]\d\d:\d\d$'), '+') AS INTERVAL)"
        return f"""CASE WHEN regexp_full_match({trimmed}, '{iso_pattern}') AND {trimmed} >= '0001' THEN list_filter(
            [{local_ts} - coalesce({offset}, INTERVAL 0 HOUR)], lambda utc: year(utc) BETWEEN 1 AND 9999)[1] END"""
    return expr


def parsed_records(source: str, spec: StreamSpec = USERS) -> str:
    """Return a subquery that parses and casts the records in `source`.

    Adds `doc`, each typed field and its raw `sent <name>` text, `errors`, `_meta`, `is_tombstone` and `is_keyed`.
    """
    extract_exprs, cast_exprs, errors = [], [], []
    for field in spec.fields:
        col, raw_col = f'"{field.name}"', f'"sent {field.name}"'
        if field.type == "json":
            extract_exprs.append(
                compact(f"nullif((doc -> '/{field.name}')::VARCHAR, 'null')")
                + f" AS {raw_col}"
            )
        else:
            extract_exprs.append(plain(f"doc ->> '/{field.name}'") + f" AS {raw_col}")
        cast_exprs.append(f"{typed(raw_col, field.type)} AS {col}")
        errors.append(
            f"""CASE WHEN {raw_col} IS NOT NULL AND {col} IS NULL THEN '"Problem with `{field.name}`"' END"""
        )
    has_key = " AND ".join(f'"{col}" IS NOT NULL' for col in spec.key)
    return f"""(
        WITH parsed AS MATERIALIZED (SELECT *, {payload("_data")} AS doc FROM {source}),
        extracted AS (SELECT *, {", ".join(extract_exprs)} FROM parsed),
        cast_values AS MATERIALIZED (SELECT *, {", ".join(cast_exprs)} FROM extracted)
        SELECT *, list_filter([{", ".join(errors)}], lambda error: error IS NOT NULL) AS errors,
            concat('{{"errors":[', array_to_string(errors, ','), ']}}') AS _meta,
            (doc ->> '/_deleted_at') IS NOT NULL AS is_tombstone, {has_key} AS is_keyed
        FROM cast_values)"""


def newest_first(cursor: str = "updated_at", ties: str = "_raw_id DESC") -> str:
    """Return ORDER BY expressions that sort a key's versions newest first, with `ties` as the tiebreaker."""
    return f"{cursor} DESC NULLS LAST, _extracted_at DESC, {ties}"


def winners(source: str, key: str = "id", order: str = newest_first()) -> str:
    """Return a subquery that deduplicates `source` to the latest row per key."""
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"


def final_table(source: str) -> str:
    """Return a query that builds the users final table from records with valid primary keys."""
    return f"SELECT {TYPED_ROW} FROM {winners(source)} WHERE NOT is_tombstone"


def change_action(old_raw_id: str, new_raw_id: str) -> str:
    """Return SQL that classifies a change in a key's current raw id as insert, update, delete or none."""
    return f"""CASE WHEN {old_raw_id} IS NOT DISTINCT FROM {new_raw_id} THEN 'none' WHEN {old_raw_id} IS NULL THEN 'insert'
        WHEN {new_raw_id} IS NULL THEN 'delete' ELSE 'update' END"""


RAW_ROW = "_raw_id, _data, _extracted_at, _loaded_at"
TYPED_ROW = ", ".join(USERS.final_schema.names)

RAW = parsed_records("users_raw")
KEYED_RAW = f"(SELECT * FROM {RAW} WHERE is_keyed)"
FEED = parsed_records("(SELECT DISTINCT * FROM users_feed)")
KEYED_FEED = f"(SELECT * FROM {FEED} WHERE is_keyed)"
