"""Helpers for building test records and inspecting results."""

import json
from datetime import datetime, timedelta

from pyspark.sql.functions import col

from keyfold.columns import RAW_SCHEMA
from keyfold.runtime import create_local_df
from tests.model.data import collect_rows


def day(number):
    """Return midnight on the given day of January 2024."""
    return datetime(2024, 1, 1) + timedelta(days=number - 1)


def make_record(
    raw_id, key, cursor, *, extracted=1, loaded=None, deleted=False, **fields
):
    """Build a raw row for the users stream. `cursor`, `extracted` and `loaded` are day numbers."""
    payload = {
        "id": key,
        "updated_at": cursor and f"{day(cursor).isoformat()}Z",
        **fields,
    }
    if deleted:
        payload["_deleted_at"] = True
    return (raw_id, json.dumps(payload), day(extracted), loaded and day(loaded))


def make_raw_df(spark, rows):
    return create_local_df(spark, rows, RAW_SCHEMA)


def sorted_values(table, column="_raw_id"):
    """Return the sorted values of one column of a table or DataFrame."""
    df = table.read() if hasattr(table, "snapshot") else table
    return sorted(value for (value,) in collect_rows(df.select(column)))


def evaluate(spark, column_fn, texts):
    """Map each text to a column function's result, evaluated in tasks rather than by the optimizer."""
    df = create_local_df(spark, [(text,) for text in texts], "text string").repartition(
        2
    )
    return dict(collect_rows(df.select("text", column_fn(col("text")).alias("value"))))


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash(*_arguments, **_options):
    raise SimulatedCrash
