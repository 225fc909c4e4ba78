"""Per-stream tables and the warehouse directory that stores them."""

from dataclasses import dataclass, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from keyfold.columns import QUARANTINE_SCHEMA, RAW_SCHEMA
from keyfold.operators.records import may_be_in_batch_sql, select_pending
from keyfold.operators.winners import get_winner_selector
from keyfold.sources.files import FileSet, Layout
from keyfold.sources.folders import Folder
from keyfold.sources.table import Snapshot, Table
from keyfold.spec import StreamSpec


@dataclass(frozen=True)
class StreamTables:
    """The tables that hold all of a stream's state.

    Attributes:
        raw: records as ingested. Holds pending records and, after a merge, the winning
            record for each key, including tombstones.
        final: one typed row per non-deleted key.
        quarantine: records that cannot be merged, with the rejection reason.
        rejected_lines: dump file lines that could not be loaded. Created by the first load.
    """

    spec: StreamSpec
    raw: Table
    final: Table
    quarantine: Table
    rejected_lines: Table

    def reopen(self) -> "StreamTables":
        """Reopen the tables without cached state, as a new process would."""
        tables = (self.raw, self.final, self.quarantine, self.rejected_lines)
        return StreamTables(
            self.spec, *(Table(self.spark, table.path) for table in tables)
        )

    @property
    def spark(self) -> SparkSession:
        """The session that reads and writes these tables."""
        return self.raw.spark

    @property
    def _merge_layout(self) -> Layout:
        return Layout("may_be_in_batch", may_be_in_batch_sql(self.spec))

    def create(self, by_day: bool = False) -> "StreamTables":
        """Create any missing tables; existing tables keep their rows.

        By default, the final table is clustered by key, and the raw table stores pending records and
        tombstones in a separate partition so that a merge can find its batch without scanning every payload.
        If `by_day` is set here or in the spec, both tables are partitioned by extraction date instead, with
        final clustered by key and raw by load timestamp.
        """
        by_day = by_day or self.spec.by_day
        final_layout = (
            Layout.by_day(*self.spec.key, "_extracted_at")
            if by_day
            else Layout(cluster_by=self.spec.key)
        )
        self.final.create(self.spec.final_schema, final_layout)
        self.raw.create(
            RAW_SCHEMA, Layout.by_day("_loaded_at") if by_day else self._merge_layout
        )
        self.quarantine.create(QUARANTINE_SCHEMA)
        return self

    def reset(self, drop: bool = False) -> None:
        """Truncate the raw and final tables for a full reload.

        Truncating only one would lose rows or retain stale deletes. With `drop`, the final table's
        schema is also replaced with the one from the current spec.
        """
        self.raw.truncate()
        self.final.truncate(self.spec.final_schema if drop else None)

    @property
    def _keyed_label(self) -> str:
        return f"-keyed-{self.spec.version_digest}"

    def draft_keyed(self, keyed_df: DataFrame) -> FileSet:
        """Stage loaded raw rows along with the key, cursor and delete flag derived from the current spec."""
        return self.raw.draft(keyed_df, label=self._keyed_label)

    def keyed_files(self, raw: Snapshot) -> Snapshot:
        """Return the files in `raw` written by `draft_keyed` under the current spec, including the derived columns."""
        return replace(
            raw.without(self.loose_files(raw)),
            schema=get_winner_selector(self.spec).keyed_schema,
        )

    def loose_files(self, raw: Snapshot) -> Snapshot:
        """Return the files in `raw` that are not keyed under the current spec. These contain all pending records."""
        keyed_suffix = f"{self._keyed_label}/"
        return raw.only(
            lambda file: not (
                file.path.startswith(self.raw.path) and keyed_suffix in file.path
            )
        )

    def pending_files(self, raw: Snapshot) -> FileSet:
        """Return the files in `raw` that may contain pending records."""
        return self.batch_files(self.loose_files(raw))

    def batch_files(self, raw: Snapshot) -> FileSet:
        """Return the files in `raw` that may contain pending records or tombstones."""
        return (
            raw.only(lambda file: file.partition != "false")
            if raw.layout == self._merge_layout
            else raw
        )

    def set_aside(self, rejected_df: DataFrame) -> None:
        """Append rejected records and their `reason` to the quarantine table, skipping duplicates."""
        self.quarantine.append_new(rejected_df)

    def has_pending(self) -> bool:
        """Return whether any records are waiting to be merged."""
        candidates = self.pending_files(self.raw.snapshot())
        return bool(candidates.files) and not select_pending(candidates.rows).isEmpty()

    def counts(self, distinct_ids: bool = False) -> DataFrame:
        """Return one row of current counts: `raw_rows`, `pending_rows`, `final_rows`, `error_rows` and `quarantined`.

        `distinct_ids` adds `distinct_raw_ids`, which requires shuffling the ids.
        """
        flags_df = (
            self.raw.read()
            .selectExpr("'raw' AS source", "_loaded_at IS NULL AS flagged", "_raw_id")
            .union(
                self.final.read().selectExpr(
                    "'final'", """_meta != '{"errors":[]}'""", "NULL"
                )
            )
            .union(self.quarantine.read().selectExpr("'quarantine'", "false", "NULL"))
        )
        return flags_df.selectExpr(
            "count_if(source = 'raw') AS raw_rows",
            "count_if(source = 'raw' AND flagged) AS pending_rows",
            "count_if(source = 'final') AS final_rows",
            "count_if(source = 'final' AND flagged) AS error_rows",
            "count_if(source = 'quarantine') AS quarantined",
            *(["count(DISTINCT _raw_id) AS distinct_raw_ids"] if distinct_ids else []),
        )


class Warehouse:
    """A namespace of streams, backed by a directory on shared storage that is created if missing."""

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        folder.create()
        self.spark = spark
        self.path = folder.path

    def table(self, name: str) -> Table:
        """Return a standalone table that is not tied to a stream, such as a report."""
        return Table(self.spark, f"{self.path}/{name}")

    def save(self, name: str, df: DataFrame) -> Table:
        """Overwrite a standalone table with `df`, creating the table if needed."""
        table = self.table(name).create(df.schema)
        table.overwrite(df, df.schema)
        return table

    def stream(self, spec: StreamSpec) -> StreamTables:
        """Return a stream's tables, which may not exist yet."""
        folder = f"stream-{quote(spec.name, safe='')}"
        table_names = ("raw", "final", "quarantine", "rejected_lines")
        return StreamTables(
            spec, *(self.table(f"{folder}/{name}") for name in table_names)
        )
