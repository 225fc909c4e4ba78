"""Session-level helpers for shared scratch space, lineage truncation, caching and small DataFrames."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, lru_cache
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyfold.sources.folders import escape_glob

MAX_BROADCAST_SETTING = "spark.keyfold.maxBroadcastBytes"
_DEFAULT_MAX_BROADCAST_BYTES = 256 << 20
# Per-row overhead in a broadcast hash table, excluding the row's values.
HASHED_ROW_BYTES = 64

MAX_CONCURRENT_JOBS = 8

# Compressed input size per task: the minimum that justifies a task, and the target maximum.
_MIN_TASK_BYTES = 192 << 10
_MAX_TASK_BYTES = 64 << 20

_Result = TypeVar("_Result")
_materialized: ContextVar[list[str]] = ContextVar("materialized")


@cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="keyfold-", ignore_cleanup_errors=True)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that nothing uses yet, inside the shared folder named by `spark.checkpoint.dir`.

    A local session may leave the setting unset and gets a temporary folder. A cluster may not,
    since its executors cannot see each other's disks.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = "file:" + _local_scratch().name
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch space and read them back.

    This truncates the lineage, so the result can be reused without recomputation and
    survives executor loss.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    _materialized.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the directories that `materialize` created inside the block.

    Intended for recurring work that writes its results to tables, such as streaming micro-batches.
    """
    created_paths: list[str] = []
    token = _materialized.set(created_paths)
    try:
        yield
    finally:
        _materialized.reset(token)
        for path in created_paths:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for reuse across several writes and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_task_count(
    spark: SparkSession, size_in_bytes: int, slots: int | None = None
) -> int:
    """Estimate a task count from the stored size: one per core or slot, fewer for small inputs, more for large."""
    parallelism = min(
        slots or spark.sparkContext.defaultParallelism, size_in_bytes // _MIN_TASK_BYTES
    )
    return max(1, parallelism, size_in_bytes // _MAX_TASK_BYTES)


def cache_per_context(builder: Callable[..., _Result]) -> Callable[..., _Result]:
    """Memoize `builder` per SparkContext, since the expressions it returns are tied to that context."""
    memoized = lru_cache(maxsize=1024)(lambda _sc, *args: builder(*args))
    return lambda *args: memoized(SparkContext.getOrCreate(), *args)


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a hash table that a job may broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)))


def broadcast_if_small(rows: DataFrame, size_in_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit; otherwise allow a shuffle join."""
    return (
        broadcast(rows)
        if size_in_bytes <= max_broadcast_bytes(rows.sparkSession)
        else rows
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a local relation from a small set of driver-side rows, such as a run report."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def concurrently(spark: SparkSession, *jobs: Callable[[], _Result]) -> list[_Result]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
