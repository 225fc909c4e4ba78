"""Fixed schemas for raw, final and quarantine tables, and column helpers."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

RAW_SCHEMA = StructType(
    [
        StructField("_raw_id", StringType()),
        StructField("_data", StringType()),
        StructField("_extracted_at", TimestampNTZType()),
        StructField("_loaded_at", TimestampNTZType()),
    ]
)
RAW_COLUMNS = tuple(RAW_SCHEMA.names)

# Source record schema: the raw schema without the load timestamp.
RECORD_SCHEMA = RAW_SCHEMA[:3]
RECORD_COLUMNS = tuple(RECORD_SCHEMA.names)

QUARANTINE_SCHEMA = StructType([*RECORD_SCHEMA, StructField("reason", StringType())])

# System columns appended after the declared fields in every final table.
SYSTEM_SCHEMA = StructType(
    [
        StructField("_meta", StringType()),
        RAW_SCHEMA["_raw_id"],
        RAW_SCHEMA["_extracted_at"],
    ]
)
SYSTEM_COLUMNS = tuple(SYSTEM_SCHEMA.names)


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def is_pending() -> Column:
    """Return true for raw rows that have not been merged yet."""
    return expr("_loaded_at IS NULL")


def extracted_day() -> Column:
    """Return the UTC date on which a row was extracted from its source."""
    return expr("CAST(_extracted_at AS DATE) AS extracted_day")


def utc_literal(timestamp: datetime | None = None) -> Column:
    """Return a UTC `timestamp_ntz` literal. A naive `timestamp` is treated as UTC; `None` means now."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")
