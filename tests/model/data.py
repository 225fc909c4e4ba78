"""In-memory input tables and helpers for building expected results."""

from collections import Counter, defaultdict
from functools import cache, cached_property
from operator import attrgetter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from tests.model.values import RawRecord, StoredRecord, parse_dump_line

TYPES = {"integer", "number", "boolean", "timestamp", "string", "json"}
version = attrgetter("version")


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def group_by_key(records):
    """Group records by key in ascending version order, skipping records without a key."""
    return group_by(
        sorted((record for record in records if record.keyed), key=version),
        attrgetter("key"),
    )


def winners(records):
    return [versions[-1] for versions in group_by_key(records).values()]


def live_winners(records):
    return [record for record in winners(records) if not record.tombstone]


def final_table(records):
    return [record.typed for record in live_winners(records)]


def distinct(records):
    return list({record.raw_id: record for record in records}.values())


def collect_rows(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows_equal(result, expected):
    """Assert that a DataFrame or list contains exactly the expected rows, in any order."""
    actual = Counter(result if isinstance(result, list) else collect_rows(result))
    expected = Counter(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df, query, data_dir):
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    ), expected.schema
    assert_rows_equal(
        *(
            [tuple(row.values()) for row in table.to_pylist()]
            for table in (actual, expected)
        )
    )


class InputTables:
    """Lazily loaded, cached Parquet tables from one input directory."""

    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def raw(self):
        return [RawRecord(row) for row in self.table("users_raw")]

    @cached_property
    def stored(self):
        return [StoredRecord(row) for row in self.table("users_stored")]

    @cached_property
    def deliveries(self):
        return [RawRecord(row) for row in self.table("users_feed")]

    @cached_property
    def feed(self):
        return distinct(self.deliveries)

    @cached_property
    def batch(self):
        return [record for record in self.raw if record.pending or record.tombstone]

    @cached_property
    def mixed(self):
        return list(
            {row["_raw_id"]: row for row in self.table("streams_feed")}.values()
        )

    @cached_property
    def catalog(self):
        """Catalog rows grouped by stream name, excluding streams with an invalid schema."""

        def is_valid_schema(rows):
            names = [row["field_name"].lower() for row in rows] + [
                "_meta",
                "_raw_id",
                "_extracted_at",
            ]
            return (
                any(row["is_key"] for row in rows)
                and sum(row["is_cursor"] for row in rows) == 1
                and all(row["field_type"] in TYPES for row in rows)
                and len(set(names)) == len(names)
            )

        sorted_fields = sorted(
            self.table("stream_fields"), key=lambda row: row["field_id"]
        )
        streams = group_by(sorted_fields, lambda row: row["stream_name"])
        return {name: rows for name, rows in streams.items() if is_valid_schema(rows)}

    @cache
    def stream(self, name, truncate=False):
        catalog_rows = self.catalog[name]
        fields = {row["field_name"]: row["field_type"] for row in catalog_rows}
        key = [row["field_name"] for row in catalog_rows if row["is_key"]]
        cursor = next(row["field_name"] for row in catalog_rows if row["is_cursor"])
        return [
            RawRecord(row, fields, key, cursor, truncate)
            for row in self.mixed
            if row["stream_name"] == name
        ]

    @cached_property
    def dump_lines(self):
        """A (file name, record, parse error) tuple per data line, skipping headers and empty lines."""
        sorted_lines = sorted(
            self.table("bulk_lines"), key=lambda row: (row["line_no"], row["line_id"])
        )
        files = group_by(sorted_lines, lambda row: row["file_name"]).values()
        data_lines = (row for rows in files for row in rows[1:] if row["line_text"])
        return [
            (row["file_name"], *parse_dump_line(row["line_text"])) for row in data_lines
        ]
