"""Versioned Parquet tables with atomic commits and snapshot isolation.

Plain Parquet cannot be updated in place or overwritten while it is being read. Spark therefore writes
each change to a new directory, and a small versioned JSON manifest lists the files that make up the
table::

    <table>/versions/7.json
    <table>/data/<write id>/[<partition>=<value>/]part-*.parquet

A write that fails before its manifest is committed leaves the table unchanged. Data files are never
modified or deleted, so a reader always sees the snapshot it started with.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Self
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, regexp_extract
from pyspark.sql.types import StructType

from keyfold.columns import quoted
from keyfold.errors import WriteConflictError
from keyfold.sources.files import DataFile, FileSet, Layout
from keyfold.sources.folders import Folder

# Per-session mapping of view name to table path for the temp views registered by `Table.show_as`.
_views: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()


@dataclass(frozen=True)
class Snapshot(FileSet):
    """A single version of a table. `notes` holds the metadata committed with it."""

    version: int = 0
    layout: Layout = Layout()
    notes: Mapping[str, str | int | None] = field(default_factory=dict)

    def of_days(self, date_filter: Callable[[str], bool]) -> Self:
        """Prune files by `YYYY-MM-DD` extraction date. Files that are not partitioned by day are always kept."""
        if self.layout.partition_sql != Layout.by_day().partition_sql:
            return self
        return self.only(
            lambda file: file.partition is None or date_filter(file.partition)
        )


class Table:
    """A versioned Parquet table. Appends can run concurrently with a merge; two rewrites of the same file conflict."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._latest: Snapshot | None = None

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self._latest is not None or self._folder.has("versions/1.json")

    def create(self, schema: StructType, layout: Layout = Layout()) -> "Table":
        """Create an empty table if it does not exist. An existing table keeps its rows and layout."""
        if not self.exists():
            self._commit(Snapshot(self.spark, schema, version=1, layout=layout))
        return self

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at `version`, or the latest snapshot by default."""
        if version is not None:
            return self._load(version)
        # Versions are contiguous, so an exponential search finds the latest without listing the directory.
        version = self._latest.version if self._latest else 1
        step = 1
        while step:
            found = self._folder.has(f"versions/{version + step}.json")
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        if self._latest is None or self._latest.version != version:
            self._latest = self._load(version)
        return self._latest

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.snapshot().rows

    def read_partitioned(self) -> DataFrame:
        """Read the table with the partition value as the last column. Filtering on it prunes partitions."""
        snapshot = self.snapshot()
        layout = snapshot.layout
        unpartitioned = snapshot.only(lambda file: file.partition is None)
        computed_df = unpartitioned.rows.withColumn(
            layout.partition_name, expr(layout.partition_sql)
        )
        if unpartitioned.files == snapshot.files:
            return computed_df
        df = snapshot.without(unpartitioned).rows
        partition_col = regexp_extract(
            df.metadataColumn("_metadata")["file_path"], "=([^/=]*)/[^/]*$", 1
        )
        return computed_df.union(
            df.select(
                "*",
                partition_col.cast(computed_df.schema[layout.partition_name].dataType),
            )
        )

    def show_as(self, view_name: str) -> None:
        """Register the table as a temp view that is refreshed after every commit made by this process."""
        self.read().createOrReplaceTempView(quoted(view_name))
        _views.setdefault(self.spark, {})[view_name.lower()] = self.path

    def draft(
        self,
        df: DataFrame,
        schema: StructType | None = None,
        *,
        in_order: bool = False,
        label: str = "",
    ) -> FileSet:
        """Stage `df` in the table's layout without making it visible to readers; see `publish`.

        `df` must contain the columns of `schema`, which defaults to the table's schema. Extra columns
        can only be read from the staged files. Set `in_order` for presorted rows to skip clustering,
        unless the table is partitioned. `label` is appended to the staging directory's name.
        """
        snapshot = self.snapshot()
        input_types = {col.name: col.dataType for col in df.schema}
        mismatched_cols = [
            col.name
            for col in schema or snapshot.schema
            if input_types.get(col.name) != col.dataType
        ]
        if mismatched_cols:
            raise ValueError(
                f"Columns {mismatched_cols} are missing or have another type than in {self.path}"
            )
        layout = (
            Layout()
            if in_order and not snapshot.layout.partition_name
            else snapshot.layout
        )
        return layout.write(df, self.new_data_folder() + label)

    def new_data_folder(self) -> str:
        """Return a unique directory path for new data files of this table."""
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def publish(
        self,
        added: FileSet | None = None,
        replacing: FileSet | None = None,
        *,
        schema: StructType | None = None,
        notes: Mapping[str, str | int | None] | None = None,
        only_after: int | None = None,
    ) -> None:
        """Atomically commit a version that adds the files in `added` and removes those in `replacing`.

        Files appended since `replacing` was read are retained. If `only_after` is set, the commit fails
        unless the table is still at that version. Files already in the table are not added twice.
        """
        removed_paths = {file.path for file in replacing.files} if replacing else set()
        while True:
            snapshot = self.snapshot()
            files_by_path = {file.path: file for file in snapshot.files}
            if not removed_paths <= files_by_path.keys() or only_after not in (
                None,
                snapshot.version,
            ):
                raise WriteConflictError(f"{self.path} was rewritten by another job")
            files_by_path = {
                path: file
                for path, file in files_by_path.items()
                if path not in removed_paths
            }
            files_by_path.update(
                (file.path, file) for file in (added.files if added else ())
            )
            next_snapshot = replace(
                snapshot,
                version=snapshot.version + 1,
                files=tuple(files_by_path.values()),
                schema=schema or snapshot.schema,
                notes={**snapshot.notes, **(notes or {})},
            )
            if self._commit(next_snapshot):
                return

    def append(self, df: DataFrame, once_for: str | None = None) -> FileSet:
        """Append `df`, matching columns by name, and return the files written. See `publish_once` for `once_for`."""
        staged_files = self.draft(df.select(*map(quoted, self.snapshot().schema.names)))
        self.publish_once(staged_files, once_for)
        return staged_files

    def publish_once(self, added: FileSet, batch_name: str | None) -> None:
        """Commit a batch's files. If `batch_name` matches the last named batch, skip the commit as a retry."""
        if batch_name is None:
            self.publish(added)
        elif self.snapshot().notes.get("last_batch") != batch_name:
            self.publish(added, notes={"last_batch": batch_name})

    def append_new(self, df: DataFrame) -> None:
        """Deduplicate `df` and append the rows that are not already in the table."""
        snapshot = self.snapshot()
        distinct_df = df.select(*map(quoted, snapshot.schema.names)).distinct()
        self.append(
            distinct_df.subtract(snapshot.rows) if snapshot.files else distinct_df
        )

    def overwrite(self, df: DataFrame, schema: StructType | None = None) -> None:
        """Overwrite the table with `df`, matching columns by name. If given, `schema` replaces the table's schema."""
        snapshot = self.snapshot()
        schema = schema or snapshot.schema
        self.publish(
            self.draft(df.select(*map(quoted, schema.names)), schema),
            snapshot,
            schema=schema,
        )

    def truncate(self, schema: StructType | None = None) -> None:
        """Remove all rows and clear `notes`. The layout is preserved, as is the schema unless a new one is given."""
        snapshot = self.snapshot()
        self.publish(
            replacing=snapshot, schema=schema, notes=dict.fromkeys(snapshot.notes)
        )

    def adopt(self, path: str) -> None:
        """Register existing Parquet files with the table without copying them. The files are never modified."""
        self.publish(FileSet.at(self.spark, path, self.snapshot().schema))

    def obsolete_files(self, keep_versions: int = 2) -> list[str]:
        """List the table-owned data files referenced only by versions older than the last `keep_versions`.

        They are safe to delete once no reader uses those versions. The table itself never deletes files.
        """
        latest_version = self.snapshot().version
        oldest_retained = max(1, latest_version - max(1, keep_versions) + 1)

        def get_paths(versions: Iterable[int]) -> set[str]:
            return {
                file.path for version in versions for file in self._load(version).files
            }

        obsolete_paths = get_paths(range(1, oldest_retained)) - get_paths(
            range(oldest_retained, latest_version + 1)
        )
        return sorted(
            path for path in obsolete_paths if path.startswith(f"{self.path}/")
        )

    def _load(self, version: int) -> Snapshot:
        if not self._folder.has(f"versions/{version}.json"):
            raise FileNotFoundError(
                f"There is no version {version} of a table at {self.path}"
            )
        manifest = json.loads(self._folder.read_text(f"versions/{version}.json"))
        files = tuple(
            DataFile(
                f"{self.path}/{path}" if path.startswith("data/") else path,
                size,
                partition,
            )
            for path, size, partition in manifest["files"]
        )
        schema = StructType.fromJson(manifest["schema"])
        return Snapshot(
            self.spark,
            schema,
            files,
            version,
            Layout(**manifest["layout"]),
            manifest["notes"],
        )

    def _commit(self, snapshot: Snapshot) -> bool:
        """Write the snapshot's manifest. Return `False` if another writer committed that version first."""
        manifest = {
            "schema": snapshot.schema.jsonValue(),
            "layout": asdict(snapshot.layout),
            "notes": snapshot.notes,
            "files": [
                file._replace(path=file.path.removeprefix(f"{self.path}/"))
                for file in snapshot.files
            ],
        }
        manifest_path = f"versions/{snapshot.version}.json"
        if self._folder.put_text(manifest_path, json.dumps(manifest)):
            self._latest = snapshot
            for view_name, path in list(_views.get(self.spark, {}).items()):
                if path == self.path:
                    self.show_as(view_name)
            return True
        if not self._folder.has(manifest_path):
            raise OSError(f"Could not write {self.path}/{manifest_path}")
        return False
