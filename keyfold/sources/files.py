"""Parquet file sets and their partitioning and clustering layouts."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.types import StructType

from keyfold.columns import quoted
from keyfold.runtime import create_local_df, estimate_task_count
from keyfold.sources.folders import Folder, uri_to_path, read_parquet

# Spark's minimum file split size under the default configuration.
_MIN_SPLIT_BYTES = 4 << 20

_SMALL_FILE_BYTES = 4 << 20
_LARGE_FILE_BYTES = 128 << 20
MAX_SMALL_FILES = 128


class DataFile(NamedTuple):
    """A table's Parquet data file. `partition` is `None` if the file may contain rows from any partition."""

    path: str
    size: int
    partition: str | None = None


@dataclass(frozen=True)
class FileSet:
    """Parquet files that are read together: a table snapshot, a subset of one, or the output of a write."""

    spark: SparkSession
    schema: StructType
    files: tuple[DataFile, ...] = ()

    @classmethod
    def at(cls, spark: SparkSession, path: str, schema: StructType) -> "FileSet":
        """Create a file set from an existing Parquet file or directory."""
        return cls(
            spark,
            schema,
            tuple(
                DataFile(*entry) for entry in Folder(spark, path).data_files().items()
            ),
        )

    @property
    def size(self) -> int:
        """The total size of the files in bytes."""
        return sum(file.size for file in self.files)

    @cached_property
    def rows(self) -> DataFrame:
        """A DataFrame over exactly these files, unaffected by later writes."""
        if not self.files:
            return create_local_df(self.spark, [], self.schema)
        return read_parquet(self.spark, self.schema, (file.path for file in self.files))

    def rows_to_parse(self) -> DataFrame:
        """Return the rows, repartitioned if a skewed split would otherwise leave most cores idle.

        Parsing a payload costs far more than shuffling it. Input that already has enough balanced splits,
        as any large table does, is not repartitioned.
        """
        num_tasks = min(
            estimate_task_count(self.spark, self.size),
            self.spark.sparkContext.defaultParallelism,
        )
        skew_threshold = 2 * self.size / num_tasks
        largest = max(self.files, key=lambda file: file.size, default=None)
        if largest is None or largest.size <= skew_threshold:
            return self.rows
        split_size = max(
            _MIN_SPLIT_BYTES,
            largest.size / max(1, Folder(self.spark, largest.path).row_groups()),
        )
        return (
            self.rows.repartition(num_tasks)
            if split_size > skew_threshold
            else self.rows
        )

    def usual_file_size(self) -> int:
        """Return the target file size for rewrites: the largest file's size, clamped to a fixed range."""
        largest_size = max((file.size for file in self.files), default=0)
        return min(max(largest_size, 2 * _SMALL_FILE_BYTES), _LARGE_FILE_BYTES)

    def small_files(self) -> Self:
        """Return compaction candidates: small files in partitions with more than `MAX_SMALL_FILES` of them."""
        candidates = self.only(lambda file: file.size < _SMALL_FILE_BYTES)
        counts_by_partition = Counter(file.partition for file in candidates.files)
        return candidates.only(
            lambda file: counts_by_partition[file.partition] > MAX_SMALL_FILES
        )

    def only(self, predicate: Callable[[DataFile], bool]) -> Self:
        """Return the files that match `predicate`."""
        return replace(self, files=tuple(filter(predicate, self.files)))

    def without(self, other: "FileSet") -> Self:
        """Return the files that are not in `other`."""
        excluded = set(other.files)
        return self.only(lambda file: file not in excluded)

    def plus(self, other: "FileSet") -> Self:
        """Return the union of this file set and `other`."""
        return replace(self, files=tuple(dict.fromkeys((*self.files, *other.files))))

    def part(self, partition: str) -> "FileSet":
        """Return one partition's files, clearing the partition value so a table with any layout can use them."""
        files = (
            file._replace(partition=None)
            for file in self.files
            if file.partition == partition
        )
        return FileSet(self.spark, self.schema, tuple(files))

    def holding(self, row_filter: Callable[[DataFrame], DataFrame]) -> Self:
        """Return the files with rows matching `row_filter`, a filter or semi join. Reads only the columns it uses."""
        if not self.files:
            return self
        matches = row_filter(
            self.rows.withColumn(
                "_source_file", self.rows.metadataColumn("_metadata")["file_path"]
            )
        )
        paths = {
            uri_to_path(row[0])
            for row in matches.select("_source_file").distinct().collect()
        }
        files_by_path = {file.path: file for file in self.files}
        return replace(self, files=tuple(files_by_path[path] for path in sorted(paths)))


@dataclass(frozen=True)
class Layout:
    """A table's partitioning and clustering configuration.

    Attributes:
        partition_name: the partition column name used in directory paths.
        partition_sql: the SQL expression that computes a row's partition value.
        cluster_by: the columns used to range-partition and sort rows within a partition.
    """

    partition_name: str | None = None
    partition_sql: str | None = None
    cluster_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "cluster_by", tuple(self.cluster_by))

    @classmethod
    def by_day(cls, *cluster_by: str) -> "Layout":
        """Create a layout partitioned by UTC extraction date."""
        return cls("extracted_day", "CAST(_extracted_at AS DATE)", cluster_by)

    @classmethod
    def by_column(cls, name: str) -> "Layout":
        """Create a layout partitioned by a column, which is omitted from the data files."""
        return cls(name, quoted(name))

    def write(self, df: DataFrame, path: str) -> FileSet:
        """Write `df` to a new Parquet directory using this layout and return the written files."""
        partition_cols = [self.partition_name] if self.partition_name else []
        spark = df.sparkSession
        schema = StructType(
            [field for field in df.schema if field.name not in partition_cols]
        )
        if partition_cols:
            df = df.withColumn(self.partition_name, expr(self.partition_sql))
        if self.cluster_by:
            sort_cols = [quoted(name) for name in (*partition_cols, *self.cluster_by)]
            # Salt the range key with the input partition id so that even heavily skewed keys are split.
            df = (
                df.withColumn("_input_partition", spark_partition_id())
                .repartitionByRange(*sort_cols, "_input_partition")
                .drop("_input_partition")
                .sortWithinPartitions(*sort_cols)
            )
        df.write.partitionBy(*partition_cols).parquet(path)
        sizes = Folder(spark, path).data_files()
        files = (
            DataFile(
                file, size, parse_partition_value(file) if partition_cols else None
            )
            for file, size in sizes.items()
        )
        return FileSet(spark, schema, tuple(files))


def parse_partition_value(path: str) -> str:
    """Extract the partition value from the name of a file's parent directory."""
    return path.split("/")[-2].partition("=")[2]
