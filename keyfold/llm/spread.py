"""Partitioning and skew-handling helpers that keep a source, shard or duplicate group from overloading one task."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    pmod,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from keyfold.llm.arrays import flatten, batch_by_weight
from keyfold.runtime import HASHED_ROW_BYTES, broadcast_if_small, materialize

# Per-row overhead added to the text size, which limits the row count in batches of very short texts.
_ROW_BYTES = 256
# An id or digest shared by more rows than this is a hot key, and is not hash-partitioned to a single task.
HOT_KEY_THRESHOLD = 64


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(text) if isinstance(text, str) else text, lit("")).cast(
        "binary"
    )


def map_texts(
    text: Column | str,
    func: Callable[[np.ndarray, np.ndarray], pa.Array],
    return_type: str,
    batch_bytes: int = 1 << 20,
) -> Column:
    """Compute a column by applying `func(data, offsets)` to batches of whole texts, without a shuffle.

    Only the text is sent to Python. Task memory scales with `batch_bytes` or the longest text.
    """

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        weights = np.diff(flatten(texts)[1]) + _ROW_BYTES
        return pa.concat_arrays(
            [
                func(*flatten(texts[batch]))
                for batch in batch_by_weight(weights, batch_bytes)
            ]
        )

    return arrow_udf(apply_in_batches, return_type)(encode_utf8(text))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_buckets(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return how many buckets of `bucket_size` cover `total_size`, with at least one per shuffle partition."""
    return max(get_shuffle_partitions(spark), -(-total_size // bucket_size))


def hash_bucket(n_buckets: int | Column, *cols: Column | str) -> Column:
    """Hash `cols` to a bucket id below `n_buckets`. The result is deterministic, so it is stable across task retries."""
    return pmod(xxhash64(*cols), lit(n_buckets)).cast("int")


def row_digest() -> Column:
    """Return a SHA-256 digest of all columns, used to join a plan built without the texts back to its rows."""
    # JSON truncates timestamps to milliseconds by default, so rows differing only in microseconds would collide.
    timestamp_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    json_options = {
        "timestampFormat": timestamp_format + "XXX",
        "timestampNTZFormat": timestamp_format,
    }
    return unhex(sha2(to_json(struct("*"), json_options), 256))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared `keys` columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], salt_by: Sequence[str]
) -> DataFrame:
    """Left-join a potentially skewed `df` to a `lookup` table with one row per join key.

    `df` is salted, and each lookup row is replicated only to the salt values that occur with its key.
    """
    salted = df.withColumn(
        "_salt", hash_bucket(4 * get_shuffle_partitions(df.sparkSession), *salt_by)
    )
    salted_lookup = null_safe_join(
        salted.select(*keys, "_salt").distinct(), lookup, keys
    )
    return null_safe_join(salted, salted_lookup, [*keys, "_salt"], "left").drop("_salt")


def find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the `key` values, including null, with more than `HOT_KEY_THRESHOLD` rows, or `None` if there are none.

    The result is broadcast if small enough. The size estimate assumes short keys.
    """
    hot_keys = materialize(
        df.groupBy(key).count().filter(col("count") > HOT_KEY_THRESHOLD).select(key)
    )
    count = hot_keys.count()
    return broadcast_if_small(hot_keys, count * 2 * HASHED_ROW_BYTES) if count else None


def join_documents(plan: DataFrame, docs: DataFrame, digest_col: str) -> DataFrame:
    """Join `plan` to `docs` on `row_digest`, adding the matching document as a `doc` struct.

    Duplicate rows share a digest. Hot digests are salted by the plan's other columns to spread them across tasks.
    """
    docs = docs.select(row_digest().alias(digest_col), struct("*").alias("doc"))
    hot_keys = find_hot_keys(plan, digest_col)
    join_keys = [digest_col]
    if hot_keys is None:
        return docs.dropDuplicates(join_keys).join(plan, join_keys)
    regular_docs, hot_docs = (
        docs.join(hot_keys, join_keys, how).dropDuplicates(join_keys)
        for how in ("left_anti", "left_semi")
    )
    hot_joined = salted_left_join(
        plan.join(hot_keys, join_keys, "left_semi"), hot_docs, join_keys, plan.columns
    )
    return regular_docs.join(
        plan.join(hot_keys, join_keys, "left_anti"), join_keys
    ).unionByName(hot_joined)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    weight: Column,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    max_groups: int = 1,
) -> DataFrame:
    """Add `output_col`, the sum of `weight` over the preceding rows of each `group_by` group.

    `max_groups` is an upper bound on the number of groups.

    A plain window would process each group in a single task. Instead, rows are range-partitioned and
    summed per partition, and only the partition totals are combined. The partitions are materialized
    because their bounds are sampled, and both passes must see the same ones.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = df.withColumn("_weight", weight).repartitionByRange(
        *group_by, *order_by
    )
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    keys = ["_range", *group_by]

    def sum_preceding(window) -> Column:
        return F.sum("_weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("_weight")

    totals = partitioned.groupBy(*keys).agg(F.sum("_weight").alias("_weight"))
    offsets = totals.select(
        *keys,
        sum_preceding(Window.partitionBy(*group_by).orderBy("_range")).alias("_offset"),
    )
    offsets = broadcast_if_small(
        offsets, (n_partitions + max_groups) * 4 * HASHED_ROW_BYTES
    )
    local_sums = null_safe_join(
        partitioned.withColumn(
            output_col, sum_preceding(Window.partitionBy(*keys).orderBy(*order_by))
        ),
        offsets,
        keys,
    )
    return local_sums.withColumn(output_col, col(output_col) + col("_offset")).drop(
        "_range", "_weight", "_offset"
    )
