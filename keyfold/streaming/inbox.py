"""Exactly-once stream ingestion that dispatches micro-batches to jobs that rewrite tables.

Spark's checkpointed Parquet sink writes each micro-batch and records its files in the sink's metadata log.
While the query keeps ingesting, the calling thread processes the committed batches in batch id order. Its
only state is the next batch id, so it does not rely on clocks and each poll checks a single log entry.
A slow merge never blocks the source, and the landed files are used as pending raw rows without being copied.
"""

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keyfold.sources.files import DataFile, FileSet, parse_partition_value
from keyfold.sources.folders import Folder, uri_to_path

# The route assigned to all files when the stream has no `route` column.
DEFAULT_ROUTE = "all"

_POLL_SECONDS = 0.1
# The high-water mark is an empty file whose name ends in the next batch id.
_HIGH_WATER_MARK_PREFIX = "next-batch-"
_COMPACT_INTERVAL = "spark.sql.streaming.fileSink.log.compactInterval"
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    Attributes:
        folder: the directory on shared storage that holds the checkpoint. Reuse it when restarting.
        every: the trigger interval, such as `"1 minute"`. If unset, the job processes all
            available data and stops.
        should_stop: polled between batches; the job stops when it returns `True`.
    """

    folder: str
    every: str | None = None
    should_stop: Callable[[], bool] = lambda: False

    @property
    def checkpoint(self) -> str:
        """The streaming query's checkpoint location."""
        return f"{self.folder}/checkpoint"

    def start(
        self, writer: DataStreamWriter, path: str | None = None
    ) -> StreamingQuery:
        """Start a query with this run's trigger and checkpoint."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", self.checkpoint)
            .start(path)
        )

    def follow(
        self, query: StreamingQuery, on_progress: Callable[[], None] = lambda: None
    ) -> None:
        """Call `on_progress` at the start and after every batch, until the query terminates or a stop is requested."""
        try:
            previous_progress = "nothing yet"
            while not self.should_stop():
                terminated = query.awaitTermination(_POLL_SECONDS)
                progress = query.lastProgress
                current_progress = progress and (
                    progress.batchId,
                    progress.numInputRows,
                )
                if terminated or current_progress != previous_progress:
                    previous_progress = current_progress
                    on_progress()
                if terminated:
                    return
        finally:
            query.stop()


@dataclass(frozen=True)
class Batch:
    """A committed micro-batch. `name` is stable across retries, and each file's partition value is its route."""

    name: str
    files: FileSet


def consume(
    stream_df: DataFrame, run: StreamRun, handler: Callable[[Batch], None]
) -> None:
    """Call `handler` for each micro-batch of `stream_df`, in batch id order.

    A `route` column partitions each batch's files. The high-water mark advances when `handler` returns.
    After a crash, the batch at the high-water mark is redelivered, so `handler` must be idempotent.
    """
    spark, schema = stream_df.sparkSession, stream_df.drop("route").schema
    folder = Folder(spark, run.folder)
    if not folder.first_match(f"{_HIGH_WATER_MARK_PREFIX}*[0-9]"):
        folder.put_text(f"{_HIGH_WATER_MARK_PREFIX}0", "")
    batch_id = int(
        folder.first_match(f"{_HIGH_WATER_MARK_PREFIX}*[0-9]").removeprefix(
            _HIGH_WATER_MARK_PREFIX
        )
    )

    def process_committed_batches() -> None:
        nonlocal batch_id
        while (
            not run.should_stop()
            and (files := _committed_files(folder, batch_id)) is not None
        ):
            if files:
                handler(Batch(f"{query.id}/{batch_id}", FileSet(spark, schema, files)))
            folder.rename(
                f"{_HIGH_WATER_MARK_PREFIX}{batch_id}",
                f"{_HIGH_WATER_MARK_PREFIX}{batch_id + 1}",
            )
            batch_id += 1

    routed_df = (
        stream_df
        if "route" in stream_df.columns
        else stream_df.withColumn("route", lit(DEFAULT_ROUTE))
    )
    with _disable_log_compaction(spark):
        query = run.start(
            routed_df.writeStream.format("parquet").partitionBy("route"),
            f"{folder.path}/landed",
        )
    run.follow(query, process_committed_batches)


def _committed_files(folder: Folder, batch_id: int) -> tuple[DataFile, ...] | None:
    """Return the files the sink committed for a batch, excluding failed attempts, or `None` if not yet committed."""
    log_path = f"landed/_spark_metadata/{batch_id}"
    if not folder.has(log_path):
        if folder.has(f"{log_path}.compact"):
            raise RuntimeError(
                f"{folder.path} was written by another kind of query; start in a new folder"
            )
        return None
    _version, *lines = folder.read_text(log_path).split("\n")
    file_sizes = {
        uri_to_path(file["path"]): file["size"]
        for file in map(json.loads, filter(None, lines))
    }
    return tuple(
        DataFile(path, size, parse_partition_value(path))
        for path, size in sorted(file_sizes.items())
    )


@contextmanager
def _disable_log_compaction(spark: SparkSession) -> Iterator[None]:
    """Disable log compaction for sinks started in this block, as it would lose the file-to-batch mapping."""
    with _query_start_lock:
        original_interval = spark.conf.get(_COMPACT_INTERVAL)
        spark.conf.set(_COMPACT_INTERVAL, 2**31 - 1)
        try:
            yield
        finally:
            spark.conf.set(_COMPACT_INTERVAL, original_interval)
