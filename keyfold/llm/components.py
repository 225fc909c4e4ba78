"""Distributed connected components."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    posexplode,
)

from keyfold.llm.spread import hash_bucket, compute_num_buckets, salted_left_join
from keyfold.runtime import HASHED_ROW_BYTES, materialize, max_broadcast_bytes

EDGE_SCHEMA = "node long, root long"
_EDGES_PER_BUCKET = 1 << 20


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract one task's edges into star graphs that link each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    children = np.flatnonzero(parents != np.arange(len(nodes)))
    return nodes[children], nodes[parents[children]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from a `node` to a smaller `root`.

    The smallest node of each component has no output row. Each iteration applies pointer jumping, which
    halves long chains, then buckets the edges by node and contracts each bucket locally. Iterations
    are materialized, so losing an executor only recomputes its share of one iteration.
    """
    spark = edges.sparkSession

    def contract_bucket(table: pa.Table) -> pa.Table:
        return pa.table(
            list(contract_to_stars(table["node"].to_numpy(), table["root"].to_numpy())),
            ["node", "root"],
        )

    while True:
        edges = materialize(edges)
        num_edges, num_conflicts = _count_edges_and_conflicts(edges)
        if not num_conflicts:
            return edges
        parents = (
            edges.groupBy("node")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("node", "root")
        )
        if num_edges * HASHED_ROW_BYTES <= max_broadcast_bytes(spark):
            relinked = edges.join(broadcast(parents), "root", "left")
        else:
            relinked = salted_left_join(edges, parents, ["root"], ["node"])
        bucket = hash_bucket(
            compute_num_buckets(spark, num_edges, _EDGES_PER_BUCKET), "node"
        ).alias("cell")
        relinked = relinked.select(
            "node", coalesce("above", "root").alias("root"), bucket
        )
        edges = relinked.groupBy("cell").applyInArrow(contract_bucket, EDGE_SCHEMA)


def _count_edges_and_conflicts(edges: DataFrame) -> tuple[int, int]:
    """Count the edges, and the nodes that have multiple roots or are both a root and a child."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count_if(col("side") == 0).alias("up"), count("*").alias("all")
    )
    num_edges, num_conflicts = degrees.agg(
        F.sum("up"), count_if((col("up") > 0) & (col("all") > 1))
    ).first()
    return num_edges or 0, num_conflicts
