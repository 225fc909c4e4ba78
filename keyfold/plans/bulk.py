"""Bulk loads from dump files. The files are left in place and can be reloaded."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from keyfold.functions.ids import random_id
from keyfold.functions.payloads import compact_json
from keyfold.plans.sync import write_valid_and_rejected, try_merge
from keyfold.runtime import HASHED_ROW_BYTES, broadcast_if_small
from keyfold.sources.dumps import Dialect, find_header_positions, read_lines
from keyfold.sources.files import Layout
from keyfold.sources.warehouse import StreamTables
from keyfold.spec import StreamSpec

_log = logging.getLogger(__name__)

REJECTED_LINE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("file_name", "line_text", "reason")]
)


def with_payload_tie_break(spec: StreamSpec) -> StreamSpec:
    """Return a copy of the spec that breaks exact ties by payload text, so random ids never determine a value."""
    return replace(spec, tie_break=("_data", "_raw_id"))


def load_dump(
    tables: StreamTables,
    paths: Sequence[str],
    *,
    keep_stamps: bool = False,
    compact_payloads: bool = False,
    fresh_ids: bool = False,
    dialect: Dialect = Dialect(),
    once_for: str | None = None,
) -> None:
    """Append the valid lines of dump files to the raw table, and malformed lines to `tables.rejected_lines`.

    The data is read once and written once, without caching. Headers are detected afterwards from two
    narrow columns. They are almost always among the rejected lines; an output file is rewritten only
    if it contains a header that parses as valid data.

    Args:
        keep_stamps: preserve the files' `_loaded_at`, e.g. to restore a backup, instead of marking all rows pending.
        compact_payloads: store payloads as compact JSON instead of verbatim.
        fresh_ids: generate new raw ids, so that loading a file twice cannot produce duplicate ids.
        once_for: an idempotency key for this load, so that retries do not append duplicates.
    """
    lines = read_lines(tables.spark, paths, dialect)
    if compact_payloads:
        lines = lines.withColumn("_data", compact_json(col("_data")))
    if fresh_ids:
        lines = lines.withColumn("_raw_id", random_id())
    valid, rejected = write_valid_and_rejected(
        tables, lines if keep_stamps else lines.drop("_loaded_at")
    )

    headers = find_header_positions(valid.plus(rejected).rows)
    file_count, any_header_looks_valid = headers.selectExpr(
        "count(*)", "bool_or(looks_whole)"
    ).first()
    headers = broadcast_if_small(
        headers.select("_position"), file_count * HASHED_ROW_BYTES
    )
    if any_header_looks_valid:
        files_with_headers = valid.holding(
            lambda df: df.join(headers, "_position", "left_semi")
        )
        data_rows = files_with_headers.rows.join(headers, "_position", "left_anti")
        valid = valid.without(files_with_headers).plus(
            Layout().write(data_rows, tables.raw.new_data_folder())
        )
    malformed = rejected.rows.filter(r"line_text NOT IN ('', '\r')").join(
        headers, "_position", "left_anti"
    )
    tables.rejected_lines.create(REJECTED_LINE_SCHEMA).append(malformed, once_for)
    tables.raw.publish_once(valid, once_for)


def seed_from_dump(
    tables: StreamTables, paths: Sequence[str], dialect: Dialect = Dialect()
) -> int:
    """Truncate a stream's tables, load dump files with new raw ids, and merge.

    Returns the number of keyless records. If there are any, the final table stays empty.
    """
    tables.create().reset()
    load_dump(tables, paths, fresh_ids=True, dialect=dialect)
    _log.info(
        "%s after the load: %s", tables.spec.name, tables.counts().first().asDict()
    )
    return try_merge(replace(tables, spec=with_payload_tie_break(tables.spec)))
