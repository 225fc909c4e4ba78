"""Replay stored records as a stream, to backfill a streaming job or test it on historical data."""

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from keyfold.runtime import scratch_path, estimate_task_count
from keyfold.sources.files import FileSet
from keyfold.sources.folders import Folder, escape_glob

# By default, Spark ignores new files that are more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def watch_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read existing and newly arriving Parquet files at `path` as a stream."""
    reader = spark.readStream.schema(schema).option("maxFileAge", UNLIMITED_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source only accepts a single file if its path is a glob pattern.
    parent, _, name = escape_glob(Folder(spark, path).path).rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")


def replay(
    spark: SparkSession, path: str, schema: StructType, min_batches: int
) -> DataFrame:
    """Stream a Parquet table in at least `min_batches` micro-batches, provided it has that many rows.

    A table with enough files is streamed in place. Otherwise, it is first split into more files in a scratch directory.
    """
    table = FileSet.at(spark, path, schema)
    if len(table.files) < min_batches:
        path = scratch_path(spark, "replay")
        file_count = min_batches * estimate_task_count(spark, table.size // min_batches)
        table.rows.write.option(
            "maxRecordsPerFile", max(1, int(table.rows.count() / (file_count - 0.5)))
        ).parquet(path)
        table = FileSet.at(spark, path, schema)
    # Cap the files per batch so that the last batch is not empty.
    max_files = (
        (len(table.files) - 1) // (min_batches - 1)
        if min_batches > 1
        else len(table.files)
    )
    return watch_parquet(
        spark,
        path,
        schema,
        max(1, min(max_files, math.ceil(len(table.files) / min_batches))),
    )


def build_range_predicates(
    df: DataFrame, column_name: str, num_ranges: int
) -> list[Column]:
    """Build predicates that split an integer column's values into `num_ranges` ascending, equal-width ranges."""
    min_value, max_value = df.select(F.min(column_name), F.max(column_name)).first()
    if min_value is None:
        return [lit(True)]
    bounds = sorted(
        {
            min_value + (max_value - min_value + 1) * i // num_ranges
            for i in range(num_ranges + 1)
        }
    )
    return [
        col(column_name).between(start, end - 1)
        for start, end in zip(bounds, bounds[1:], strict=False)
    ]


def replay_in_order(df: DataFrame, predicates: Sequence[Column]) -> Iterator[DataFrame]:
    """For each predicate in order, append the matching rows to the same directory and yield a stream over it."""
    path = scratch_path(df.sparkSession, "replay")
    for predicate in predicates:
        df.filter(predicate).write.mode("append").parquet(path)
        yield watch_parquet(df.sparkSession, path, df.schema)
