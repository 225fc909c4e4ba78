"""DuckDB reference queries for the jobs in `extraction`."""

from keyfold.queries.inputs import USERS
from keyfold.queries.sql_fragments import FEED, RAW, RAW_ROW, TYPED_ROW, compact

PENDING_ROWS = f"SELECT {RAW_ROW} FROM users_raw WHERE _loaded_at IS NULL"

TOMBSTONE_ROWS = f"SELECT {RAW_ROW} FROM {RAW} WHERE is_tombstone"

BATCH_ROWS = f"{TOMBSTONE_ROWS} OR _loaded_at IS NULL"

TYPED_BATCH = f"""
    SELECT {TYPED_ROW}, _loaded_at IS NULL AS is_pending, is_tombstone FROM {RAW} WHERE is_pending OR is_tombstone"""

ERRORS_PER_RECORD = f"SELECT _raw_id, len(errors) AS invalid_values, _meta FROM {RAW}"

FIELD_TEXTS = f"""
    SELECT _raw_id, doc IS NOT NULL AS is_readable, {", ".join(f'"sent {name}" AS {name}' for name in USERS.names)},
        {compact("doc ->> '/_deleted_at'")} AS _deleted_at
    FROM {FEED}"""
