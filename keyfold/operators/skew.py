"""Skew-aware ordered windows and joins that stay parallel when one key holds much of the data.

Selecting a key's latest version needs no skew handling: Spark reduces each key to one row per task
before the shuffle. Numbering or comparing *all* versions of a key does, because a plain window
or join would send them to a single task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    from_json,
    get,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from keyfold.columns import quoted
from keyfold.runtime import materialize

MAX_SLICES = 8192
_SLICES_PER_PARTITION = 16
_MIN_SLICE_ROWS = 50
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _rows_per_slice(df: DataFrame) -> int:
    """Return a slice size that gives each shuffle partition several slices, with at most `MAX_SLICES` in total."""
    num_slices = min(
        MAX_SLICES,
        _SLICES_PER_PARTITION
        * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(_MIN_SLICE_ROWS, df.count() // num_slices + 1)


class SkewAwareWindow:
    """Window functions over each key's rows in ascending order, exact for keys of any size.

    At most `MAX_SLICES` rows are randomly sampled. A key sampled more than once is hot, and its
    sampled rows become *boundaries* that split it into slices of roughly equal size. Windows are partitioned
    by key and slice, and hot-key results are combined using one summary row per slice, so at most
    two rows per boundary are broadcast. The boundaries affect only how work is distributed, never the result.

    `order` must be unique within a key; nulls sort first.
    """

    def __init__(
        self, df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
    ):
        df = materialize(df)
        self._columns = [quoted(name) for name in df.columns]
        self._key = list(key)
        self._key_columns = [quoted(name) for name in key]
        self._order = _positional_struct(order)
        self._in_slice = Window.partitionBy(*self._key_columns, "_slice").orderBy(
            *order
        )

        position = struct(
            _positional_struct(self._key_columns).alias("key"),
            self._order.alias("order"),
        )
        positioned = df.withColumn("_position", position)
        boundaries = _SliceBoundaries(positioned)
        self._rows = boundaries.with_slice(positioned)
        self._rows_of_hot_keys = boundaries.with_slice(
            boundaries.of_hot_keys(positioned)
        )

    def with_number(self, number_col: str, count_col: str) -> DataFrame:
        """Add each row's 1-based row number within its key, and the key's row count."""
        slice_window = self._across_slices
        df = self._stitch(
            count("*"),
            _before=F.sum("_summary").over(
                slice_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            _total=F.sum("_summary").over(_unbounded_window(slice_window)),
        )
        row_number = coalesce("_before", lit(0)) + F.row_number().over(self._in_slice)
        row_count = coalesce(
            "_total", count("*").over(_unbounded_window(self._in_slice))
        )
        return df.select(
            *self._columns, row_number.alias(number_col), row_count.alias(count_col)
        )

    def with_previous(self, name: str, value: Column) -> DataFrame:
        """Add the previous row's `value` (lag); null for a key's first row. `value` must not be null."""
        return self._with_neighbour(name, value, lag, max_by)

    def with_next(self, name: str, value: Column) -> DataFrame:
        """Add the next row's `value` (lead); null for a key's last row. `value` must not be null."""
        return self._with_neighbour(name, value, lead, min_by)

    def with_greatest_before(self, name: str, value: Column) -> DataFrame:
        """Add the maximum `value` over the key's preceding rows; null for its first row."""
        preceding = (Window.unboundedPreceding, -1)
        df = self._stitch(
            F.max(value),
            _carried=F.max("_summary").over(
                self._across_slices.rowsBetween(*preceding)
            ),
        )
        running_max = greatest(
            F.max(value).over(self._in_slice.rowsBetween(*preceding)), col("_carried")
        )
        return df.select(*self._columns, running_max.alias(name))

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, edge_agg: Callable
    ) -> DataFrame:
        df = self._stitch(
            edge_agg(value, self._order),
            _carried=offset_fn("_summary").over(self._across_slices),
        )
        return df.select(
            *self._columns,
            coalesce(offset_fn(value).over(self._in_slice), "_carried").alias(name),
        )

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._key_columns).orderBy("_slice")

    def _stitch(self, slice_agg: Column, **cross_slice_cols: Column) -> DataFrame:
        """Aggregate each hot-key slice, compute the cross-slice columns, and join them back to the rows."""
        summaries = self._rows_of_hot_keys.groupBy(*self._key_columns, "_slice").agg(
            slice_agg.alias("_summary")
        )
        return self._rows.join(
            broadcast(summaries.withColumns(cross_slice_cols)),
            [*self._key, "_slice"],
            "left",
        )


def _positional_struct(columns: Sequence[Column | str]) -> Column:
    fields = (col(column) if isinstance(column, str) else column for column in columns)
    return struct(*(field.alias(f"c{i}") for i, field in enumerate(fields)))


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class _SliceBoundaries:
    """Slice boundaries sampled from hot keys, embedded in plans as literals so every task sees the same ones."""

    def __init__(self, positioned: DataFrame):
        self._type = positioned.schema["_position"].dataType
        sampled = (
            positioned.select("_position")
            .sample(1 / _rows_per_slice(positioned), seed=0)
            .limit(MAX_SLICES)
        )
        hot_samples = sampled.withColumn(
            "_draws", expr("count(*) OVER (PARTITION BY _position.key)")
        ).filter("_draws > 1")
        self._sorted, self._keys = hot_samples.select(
            transform(
                sort_array(collect_list("_position")),
                lambda boundary: to_json(boundary, _JSON_TIMESTAMP_OPTIONS),
            ),
            collect_set(to_json("_position.key", _JSON_TIMESTAMP_OPTIONS)),
        ).first()

    def of_hot_keys(self, positioned: DataFrame) -> DataFrame:
        """Return the rows of hot keys. With no hot keys, the empty relation lets Spark prune the cross-slice join."""
        if not self._keys:
            return positioned.limit(0)
        key_column = explode(
            _array_literal(self._keys, self._type["key"].dataType)
        ).alias("_hot_key")
        hot_keys = positioned.sparkSession.range(1, numPartitions=1).select(key_column)
        return positioned.join(
            broadcast(hot_keys), expr("_position.key = _hot_key"), "left_semi"
        )

    def with_slice(self, positioned: DataFrame) -> DataFrame:
        """Add `_slice`, the number of boundaries at or before the row's position.

        Uses a binary search that resolves one bit per projection, most significant first. Each projection
        embeds only the boundaries that its step can compare against.
        """
        df = positioned.withColumn("_slice", lit(0))
        slice_index = col("_slice")
        for bit in reversed(range(len(self._sorted).bit_length())):
            midpoints = _array_literal(
                self._sorted[(1 << bit) - 1 :: 2 << bit], self._type
            )
            in_upper_half = get(midpoints, slice_index) <= col("_position")
            df = df.withColumn(
                "_slice", 2 * slice_index + when(in_upper_half, 1).otherwise(0)
            )
        return df


def _array_literal(json_values: Sequence[str], element_type: DataType) -> Column:
    return from_json(
        lit(f"[{','.join(json_values)}]"),
        ArrayType(element_type),
        _JSON_TIMESTAMP_OPTIONS,
    )


def salted_join(records: DataFrame, lookup: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner join records to a table with one row per key, salting hot keys to spread them across tasks.

    Each key gets one salt bucket per slice's worth of records. The number of keys that need several buckets
    cannot exceed the number of slices, which bounds both the broadcast and the replication of `lookup` rows.
    `records` must have unique `_raw_id`s and is scanned more than once, so pass a stored table.
    """
    join_keys = list(key)
    hot_keys = broadcast(
        records.groupBy(*map(quoted, key))
        .agg(ceil(count("*") / _rows_per_slice(records)).alias("_pieces"))
        .filter("_pieces > 1")
    )
    left = records.join(hot_keys, join_keys, "left").withColumn(
        "_salt", expr("pmod(xxhash64(_raw_id), nvl(_pieces, 1))")
    )
    right = lookup.join(hot_keys, join_keys, "left").withColumn(
        "_salt", expr("explode(sequence(0L, nvl(_pieces, 1) - 1))")
    )
    return (
        left.drop("_pieces")
        .join(right.drop("_pieces"), [*join_keys, "_salt"])
        .drop("_salt")
    )
