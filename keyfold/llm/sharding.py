"""Partition similar documents into shards of roughly equal byte size, using a k-d tree over their metadata.

All nodes of a level are split together, each at the exact weighted median of its widest dimension.
Medians are found by iterative histogram refinement, so building the tree scans a metadata table without
shuffling its rows. Only split points and bounded-size histograms are collected to the driver.
"""

import json
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    floor,
    from_json,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from keyfold.llm.arrays import run_offsets
from keyfold.llm.spread import (
    row_digest,
    encode_utf8,
    join_documents,
    with_exclusive_prefix_sum,
)
from keyfold.runtime import HASHED_ROW_BYTES, broadcast_if_small, materialize

# Identical texts are co-located unless their total size exceeds both this fraction of a shard and the largest document.
_GROUP_SHARE = 0.02
# Total histogram bins across the nodes of a level, and the minimum per node.
_HISTOGRAM_CELLS = 1 << 14
_MIN_CELLS = 16


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    order: Sequence[Column] = (),
    carry: Sequence[Column] = (),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return a manifest with one row per input row: the id, `size`, `shard`, `slot` and the named `carry` columns.

    Nodes are split until leaves reach `target_bytes`; passing `shards` instead sets the target to the total
    size divided by `shards`. A row's size is its text's UTF-8 length plus one, so null and empty texts have
    size 1. For each level that cannot be split evenly, a shard deviates from the target by at most the
    largest document or 2% of the target, whichever is greater. Slots are numbered from 0 within each shard,
    sorted by `order`, then by id.

    Numeric and temporal dimensions are compared by value and other types by hash. Nulls are treated as the
    minimum, and ties are broken by text hash. Identical texts are co-located unless they would skew a shard.
    Duplicate rows and rows with a null id each get their own slot. Other columns are ignored. Small inputs
    may leave some shards empty, and empty input gives an empty manifest. The result is deterministic
    regardless of partitioning, except that rows equal in id, text, dimensions and `order` may be swapped.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "Give at least one dimension, and either a positive shards or a positive target_bytes"
        )
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    rows = docs.select(
        monotonically_increasing_id().alias("row"),
        col(id_col).alias("id"),
        struct(col(id_col), *carry).alias("carried"),
        struct(
            *(
                key.alias(f"key_{index}")
                for index, key in enumerate([*order, col(id_col)])
            )
        ).alias("order"),
        (length(encode_utf8(text_col)).cast("long") + 1).alias("size"),
        xxhash64(text_col).alias("content"),
        *(
            _dimension_to_coordinate(docs, dimension).alias(axis)
            for dimension, axis in zip(dimensions, axes, strict=True)
        ),
    )
    rows = materialize(rows)
    bounds = [struct(F.min(axis), F.max(axis)) for axis in axes]
    total_bytes, max_doc_bytes, *ranges = rows.agg(
        F.sum("size"), F.max("size"), *bounds
    ).first()
    shards = shards or max(1, -(-(total_bytes or 0) // target_bytes))
    rows = rows.withColumns(
        {
            axis: _min_max_scale(axis, *extent)
            for axis, extent in zip(axes, ranges, strict=True)
        }
    )

    max_group_bytes = max(
        max_doc_bytes or 0, _GROUP_SHARE * (total_bytes or 0) / shards
    )
    sharded = _build_kd_tree(
        materialize(
            _as_points(rows, axes, max_group_bytes, int(shards / _GROUP_SHARE))
        ),
        shards,
    )
    manifest = with_exclusive_prefix_sum(
        sharded, "slot", lit(1), ["order", "content", "row"], ["shard"], shards
    )
    return manifest.select("carried.*", "size", "shard", "slot")


def shard_documents(docs: DataFrame, dimensions: Sequence[str], **options) -> DataFrame:
    """Return the documents with `shard` and `slot`, range-partitioned and sorted by both for writing.

    See `assign_shards` for options and edge cases. Input columns named `shard` or `slot` are replaced.
    """
    docs = docs.drop("shard", "slot")
    manifest = assign_shards(
        docs, dimensions, carry=[row_digest().alias("_identity")], **options
    )
    sharded = join_documents(
        manifest.select("_identity", "shard", "slot"), docs, "_identity"
    )
    return sharded.select("doc.*", "shard", "slot").orderBy("shard", "slot")


def _dimension_to_coordinate(docs: DataFrame, dimension: str) -> Column:
    data_type = docs.schema[dimension].dataType
    value = col(dimension)
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType):
        return when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))
    return when(value.isNotNull(), xxhash64(value).cast("double"))


def _min_max_scale(axis: str, low: float | None, high: float | None) -> Column:
    """Scale a coordinate to [0, 1] so that widths are comparable across dimensions."""
    return (
        lit(0.0)
        if low == high
        else coalesce((col(axis) - low) / (high - low), lit(0.0))
    )


def _as_points(
    rows: DataFrame,
    axes: Sequence[str],
    max_group_bytes: float,
    max_oversized_groups: int,
) -> DataFrame:
    """Replace the axes with a `point` and a `tie` key, shared by identical texts unless their group is oversized.

    Rows in an oversized group are numbered in value order, so a split can fall deterministically between any two.
    """
    group_sizes = rows.groupBy("content").agg(F.sum("size").alias("size"))
    oversized_groups = materialize(
        group_sizes.filter(col("size") > max_group_bytes).select("content")
    )
    oversized_keys = broadcast_if_small(
        oversized_groups, max_oversized_groups * HASHED_ROW_BYTES
    )
    min_coordinates = {
        axis: F.min(axis).over(Window.partitionBy("content")) for axis in axes
    }
    points = rows.join(oversized_keys, "content", "left_anti").withColumns(
        min_coordinates | {"copy": lit(0)}
    )
    if not oversized_groups.isEmpty():
        duplicates = rows.join(oversized_keys, "content", "left_semi")
        order = ["id", *axes, "order", "row"]
        points = points.unionByName(
            with_exclusive_prefix_sum(
                duplicates, "copy", lit(1), order, ["content"], max_oversized_groups
            )
        )
    tiebreaker = (pmod("content", lit(2**38)) + col("copy")) % 2**38
    return points.withColumns({"point": array(*axes), "tie": tiebreaker}).drop(
        "copy", *axes
    )


def _build_kd_tree(points: DataFrame, shards: int) -> DataFrame:
    """Assign each point a `shard`. Each level's nodes are numbered from 0, and each has a target leaf count."""
    points = points.withColumn("node", lit(0))
    leaf_counts = np.array([shards])
    while leaf_counts.max() > 1:
        sizes, widest_axes = _compute_node_stats(points, len(leaf_counts))
        # Sort key on the node's widest axis: a 24-bit coordinate followed by a 38-bit tiebreaker.
        sort_key = floor(
            col("point")[_lookup_by_node(widest_axes).cast("int")] * (2**24 - 1)
        ) * 2**38 + col("tie")
        points = points.withColumn("place", sort_key)
        splits = _find_weighted_medians(
            points, sizes * (leaf_counts // 2) / np.maximum(leaf_counts, 1)
        )
        points = points.withColumn(
            "node",
            2 * col("node") + (col("place") >= _lookup_by_node(splits)).cast("int"),
        )
        leaf_counts = np.column_stack(
            (leaf_counts // 2, leaf_counts - leaf_counts // 2)
        ).ravel()
    return points.withColumn(
        "shard", _lookup_by_node(np.cumsum(leaf_counts) - leaf_counts).cast("int")
    ).drop("point", "tie", "place")


def _compute_node_stats(
    points: DataFrame, num_nodes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's total size in bytes and its widest axis."""
    coordinates = points.select(
        "node", "size", posexplode("point").alias("axis", "value")
    )
    extents = coordinates.groupBy("node", "axis").agg(
        F.sum("size"), F.max("value") - F.min("value")
    )
    node, axis, size, width = _collect_columns(extents)
    sizes = np.zeros(num_nodes)
    widths = np.zeros((num_nodes, axis.max(initial=0) + 1))
    sizes[node], widths[node, axis] = size, width
    return sizes, widths.argmax(axis=1)


def _find_weighted_medians(points: DataFrame, left_bytes: np.ndarray) -> np.ndarray:
    """Return the split point for each node that brings its left side closest to `left_bytes`.

    Each pass builds a size-weighted histogram of the remaining range and narrows it to the bin containing the split.
    """
    remaining_bytes = left_bytes.copy()
    splits = np.zeros(len(left_bytes), np.int64)
    low = np.zeros_like(splits)
    high = np.where(remaining_bytes > 0, 2**62, -1)
    num_bins = max(_MIN_CELLS, _HISTOGRAM_CELLS // len(splits))
    while (low <= high).any():
        offset = col("place") - _lookup_by_node(low)
        bin_width = _lookup_by_node(np.maximum(high - low, 0) // num_bins + 1)
        bin_id = when(
            offset.between(0, _lookup_by_node(high - low)),
            call_function("div", offset, bin_width),
        )
        binned = points.groupBy("node", bin_id.otherwise(-1).alias("cell"))
        node, bin_id, size, min_key, max_key = _collect_columns(
            binned.agg(F.sum("size"), F.min("place"), F.max("place"))
        )
        order = np.lexsort((bin_id, node))
        order = order[bin_id[order] >= 0]
        for start, end in pairwise(run_offsets(node[order])):
            node_id = node[order[start]]
            cumulative_bytes = np.cumsum(size[order[start:end]])
            split_index = min(
                np.searchsorted(cumulative_bytes, remaining_bytes[node_id]),
                end - start - 1,
            )
            split_row = order[start + split_index]
            remaining_bytes[node_id] -= cumulative_bytes[split_index] - size[split_row]
            low[node_id], high[node_id] = min_key[split_row], max_key[split_row]
            if min_key[split_row] == max_key[split_row]:
                splits[node_id], high[node_id] = (
                    min_key[split_row]
                    + (size[split_row] / 2 < remaining_bytes[node_id]),
                    -1,
                )
    return splits


def _lookup_by_node(values: np.ndarray) -> Column:
    """Look up each row's entry in `values`, which holds one integer per node of the current level."""
    return from_json(lit(json.dumps(values.tolist())), "array<long>")[col("node")]


def _collect_columns(aggregated: DataFrame) -> list[np.ndarray]:
    """Collect an aggregate's columns as NumPy arrays. Its size must be bounded by the number of nodes."""
    parallelism = aggregated.sparkSession.sparkContext.defaultParallelism
    return [
        column.to_numpy()
        for column in aggregated.coalesce(parallelism).toArrow().columns
    ]
