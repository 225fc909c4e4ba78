"""Exact top-k inner products by norm-bucketed retrieval (LEMP: Teflioudi, Gemulla and Mykytiuk, 2015).

Candidates are partitioned into shards and queries into blocks. Each task processes one shard and one block,
so neither side is broadcast or collected. A task buckets its candidates by norm and scans the buckets in
descending order. A query's current k-th best score, divided by its norm and the bucket's maximum norm, gives
the cosine threshold for that bucket. Above 1 the bucket is skipped; near 1 candidates are pruned by
individual coordinates, and otherwise by norm. Inner products of the remaining candidates are computed exactly.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    explode,
    floor,
    forall,
    least,
    lit,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from keyfold.llm.arrays import expand_ranges
from keyfold.llm.spread import hash_bucket, find_hot_keys

_BUCKET_SIZE = 512
_MIN_BUCKET_SIZE = 32
# Start a new bucket when norms fall below this fraction of the current bucket's maximum.
_BUCKET_SPREAD = 0.9
_QUERY_BATCH_SIZE = 512
# At or above this cosine threshold, coordinate pruning eliminates enough candidates to justify its cost.
_COORDINATE_PRUNING_COSINE = 0.9
_FOCUS_COORDINATES = 4
# Bounds are widened by this much, so that rounding cannot prune a true result or a tie.
_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x). Return null for a null vector or any null or non-finite component."""
    is_valid = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(is_valid, transform(vector, lambda x: floor(x.cast("double") * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    exclude_self: bool = True,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    task_values: int = 1 << 22,
) -> DataFrame:
    """Return each query's top `k` inner products over integer vectors as `query_id`, `rank`, `id_col` and `score`.

    Ties are broken by ascending id. If there are fewer than `k` candidates, all are returned. Rows with a
    null id, vector or component are dropped. Vectors of different dimensions are zero-padded. Duplicate
    candidates get consecutive ranks, and queries that share an id use the lexicographically smallest
    vector. Scores are clamped to the int64 range. Other columns are ignored, and the result is empty if
    either input is. Each task holds about `task_values` vector components from each side.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def select_valid_vectors(rows: DataFrame) -> DataFrame:
        rows = rows.select(
            col(id_col).cast("long"), col(vector_col).cast("array<long>")
        ).toDF("id", "vector")
        return rows.filter(
            col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
        )

    def compute_num_partitions(rows: DataFrame) -> int:
        count, max_dim = rows.agg(F.count("*"), F.max(size("vector"))).first()
        return max(1, -(-count * max(max_dim or 0, k) // task_values))

    def group_by_task(
        rows: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        replica_ids = explode(sequence(lit(0), lit(n_replicas - 1)))
        replicated = rows.select(
            "*",
            hash_bucket(n_partitions, "id", "vector").alias(partition_col),
            replica_ids.alias(replica_col),
        )
        return replicated.groupBy("shard", "block")

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        dims = [
            pc.max(pc.list_value_length(table["vector"])).as_py() or 1
            for table in (block, shard)
        ]
        top_k = search_top_k(
            _to_vectors(block, max(dims)),
            _to_vectors(shard, max(dims)),
            k,
            exclude_self,
        )
        return top_k.as_table()

    queries = (
        select_valid_vectors(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    )
    candidates = drop_excess_duplicates(select_valid_vectors(candidates), k)
    n_blocks = compute_num_partitions(queries)
    n_shards = max(
        compute_num_partitions(candidates),
        2 * queries.sparkSession.sparkContext.defaultParallelism,
    )
    tasks = group_by_task(queries, "block", n_blocks, "shard", n_shards)
    tasks = tasks.cogroup(
        group_by_task(candidates, "shard", n_shards, "block", n_blocks)
    )
    local_top_k = tasks.applyInArrow(search_shard, "query_id long, id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return local_top_k.select(
        "query_id", rank.alias("rank"), col("id").alias(id_col), "score"
    ).filter(col("rank") <= k)


def drop_excess_duplicates(candidates: DataFrame, k: int) -> DataFrame:
    """Keep at most `k` rows per (`id`, `vector`) for hot ids. Extra copies cannot reach the top k and would cause skew."""
    hot_ids = find_hot_keys(candidates, "id")
    if hot_ids is None:
        return candidates
    duplicate_counts = (
        candidates.join(hot_ids, "id", "left_semi").groupBy("id", "vector").count()
    )
    copies = explode(array_repeat("vector", least("count", lit(k)).cast("int")))
    return candidates.join(hot_ids, "id", "left_anti").union(
        duplicate_counts.select("id", copies)
    )


class Vectors(NamedTuple):
    """Integer vectors with their ids and L2 norms (`lengths`)."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "Vectors":
        return cls(ids, values, np.linalg.norm(values, axis=1))

    def take(self, indexer: np.ndarray | slice) -> "Vectors":
        return Vectors(*(column[indexer] for column in self))

    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]


class TopKAccumulator:
    """Running top `k` candidates for each query. `verified` counts the inner products computed."""

    def __init__(self, query_ids: np.ndarray, k: int, exclude_self: bool):
        self.query_ids = query_ids
        self.k = k
        self.exclude_self = exclude_self
        self.scores = np.full((len(query_ids), k), _INT64_INFO.min)
        self.ids = np.full((len(query_ids), k), _INT64_INFO.max)
        self.filled = np.zeros((len(query_ids), k), bool)
        self.verified = 0

    def offer(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge scored candidates into the top `k` of the queries indexed by `rows`."""
        kth_score = self.scores[rows, -1]
        kth_id = self.ids[rows, -1]
        qualifies = (scores > kth_score) | ((scores == kth_score) & (ids <= kth_id))
        if self.exclude_self:
            qualifies &= ids != self.query_ids[rows]
        affected_rows = np.unique(rows[qualifies])
        is_filled = self.filled[affected_rows]
        rows = np.concatenate(
            (rows[qualifies], np.repeat(affected_rows, is_filled.sum(axis=1)))
        )
        ids = np.concatenate((ids[qualifies], self.ids[affected_rows][is_filled]))
        scores = np.concatenate(
            (scores[qualifies], self.scores[affected_rows][is_filled])
        )
        order = np.lexsort((ids, ~scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_indices = order[ranks < self.k]
        slots = rows[top_indices], ranks[ranks < self.k]
        self.scores[slots], self.ids[slots], self.filled[slots] = (
            scores[top_indices],
            ids[top_indices],
            True,
        )

    def as_table(self) -> pa.Table:
        query_ids = np.repeat(self.query_ids, self.filled.sum(axis=1))
        return pa.table(
            {
                "query_id": query_ids,
                "id": self.ids[self.filled],
                "score": self.scores[self.filled],
            }
        )


def search_top_k(
    queries: Vectors, candidates: Vectors, k: int, exclude_self: bool
) -> TopKAccumulator:
    """Find each query's top `k` candidates within one task, scanning buckets in descending order of norm."""
    candidates = candidates.take(np.lexsort((candidates.ids, -candidates.lengths)))
    negated_norms = -candidates.lengths
    top_k = TopKAccumulator(queries.ids, k, exclude_self)
    start = 0
    while start < len(negated_norms):
        n_similar_norms = (
            np.searchsorted(
                negated_norms, negated_norms[start] * _BUCKET_SPREAD, "right"
            )
            - start
        )
        bucket = candidates.take(
            slice(
                start, start + np.clip(n_similar_norms, _MIN_BUCKET_SIZE, _BUCKET_SIZE)
            )
        )
        start += len(bucket.ids)
        cosines = (
            top_k.scores[:, -1] / np.maximum(queries.lengths * bucket.lengths[0], 0.5)
            - _TOLERANCE
        )
        length_pruning_rows = np.flatnonzero(cosines < _COORDINATE_PRUNING_COSINE)
        coordinate_pruning_rows = np.flatnonzero(
            (cosines >= _COORDINATE_PRUNING_COSINE) & (cosines <= 1)
        )
        if not len(length_pruning_rows) + len(coordinate_pruning_rows):
            break
        for prune, query_indices in (
            (_prune_by_length, length_pruning_rows),
            (_prune_by_coordinates, coordinate_pruning_rows),
        ):
            for batch_start in range(0, len(query_indices), _QUERY_BATCH_SIZE):
                rows = query_indices[batch_start : batch_start + _QUERY_BATCH_SIZE]
                prune(top_k, rows, queries.take(rows), cosines[rows], bucket)
    return top_k


def _prune_by_length(
    leaders: TopKAccumulator,
    rows: np.ndarray,
    queries: Vectors,
    cosines: np.ndarray,
    bucket: Vectors,
):
    """Score the candidates whose norm is large enough to reach the lowest query threshold."""
    bucket = bucket.take(bucket.lengths >= cosines.min() * bucket.lengths[0])
    dtype = _select_exact_dtype(queries, bucket)
    scores = _clip_to_int64(
        queries.values.astype(dtype) @ bucket.values.astype(dtype).T
    )
    leaders.verified += scores.size
    query_indices, candidate_indices = np.nonzero(scores >= leaders.scores[rows, -1:])
    leaders.offer(
        rows[query_indices],
        bucket.ids[candidate_indices],
        scores[query_indices, candidate_indices],
    )


def _prune_by_coordinates(
    leaders: TopKAccumulator,
    rows: np.ndarray,
    queries: Vectors,
    cosines: np.ndarray,
    bucket: Vectors,
):
    """Score the candidates whose unit vectors are within the angular bounds on each of the query's largest coordinates."""
    unit_queries = queries.directions()
    unit_candidates = bucket.directions()
    focus_dims = np.argsort(-np.abs(unit_queries), axis=1)[:, :_FOCUS_COORDINATES]
    angles = np.arccos(np.take_along_axis(unit_queries, focus_dims, axis=1).clip(-1, 1))
    max_angles = np.arccos(cosines)[:, None]
    lower = np.cos(np.minimum(angles + max_angles, np.pi)) - _TOLERANCE
    upper = np.cos(np.maximum(angles - max_angles, 0)) + _TOLERANCE
    candidate_coords = unit_candidates.T[focus_dims]
    feasible = (
        (candidate_coords >= lower[:, :, None])
        & (candidate_coords <= upper[:, :, None])
    ).all(axis=1)
    pairs = np.argwhere(feasible)
    dtype = _select_exact_dtype(queries, bucket)
    leaders.verified += len(pairs)
    for batch_start in range(0, len(pairs), 8 * _BUCKET_SIZE):
        query_indices, candidate_indices = pairs[
            batch_start : batch_start + 8 * _BUCKET_SIZE
        ].T
        scores = (
            queries.values[query_indices].astype(dtype)
            * bucket.values[candidate_indices].astype(dtype)
        ).sum(axis=1)
        leaders.offer(
            rows[query_indices], bucket.ids[candidate_indices], _clip_to_int64(scores)
        )


def _select_exact_dtype(queries: Vectors, bucket: Vectors) -> type:
    """Return the fastest dtype in which no partial sum of the inner products is rounded or overflows."""
    bound = queries.lengths.max(initial=0) * bucket.lengths.max(initial=0)
    return np.float64 if bound < 2.0**52 else np.int64 if bound < 2.0**62 else object


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    ).astype(np.int64)


def _to_vectors(rows: pa.Table, dim: int) -> Vectors:
    values = np.zeros(len(rows) * dim, np.int64)
    sizes = pc.list_value_length(rows["vector"]).to_numpy()
    values[expand_ranges(np.arange(len(rows)) * dim, sizes)] = pc.list_flatten(
        rows["vector"]
    ).to_numpy()
    return Vectors.of(rows["id"].to_numpy(), values.reshape(len(rows), dim))
