"""Near-duplicate detection with SimHash, using Golay-code blocking keys to find similar fingerprints.

Fingerprints are deduplicated before the search, then grouped by blocking key, and every candidate pair is
verified by Hamming distance. Hot keys are split into tiles that are distributed across tasks. Each task
emits only a spanning forest of the edges it finds, rather than all matching pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    min_by,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from keyfold.llm.arrays import (
    ASCII_LOWER,
    IS_NON_WHITESPACE,
    expand_ranges,
    find_word_boundaries,
    lengths_to_offsets,
    offsets_to_segment_ids,
    batch_by_weight,
)
from keyfold.llm.components import EDGE_SCHEMA, contract_to_stars, connected_components
from keyfold.llm.golay import (
    MAX_DISTANCE,
    TYPICAL_KEYS_PER_FINGERPRINT,
    generate_blocking_keys,
)
from keyfold.llm.spread import (
    hash_bucket,
    compute_num_buckets,
    map_texts,
    salted_left_join,
)
from keyfold.runtime import HASHED_ROW_BYTES, broadcast_if_small, materialize

_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_ENTRIES_PER_BUCKET = 1 << 19
_BLOCK_PAIRS = 1 << 20


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, including duplicates. A text with fewer than
    `shingle_words` words forms a single shingle. Null texts and texts without words return 0.
    """

    def compute_fingerprints(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        in_word = IS_NON_WHITESPACE.take(data)
        starts, ends, word_offsets = find_word_boundaries(in_word, offsets)
        byte_offsets = lengths_to_offsets(ends - starts + 1)
        normalized = np.insert(
            ASCII_LOWER.take(data[in_word]), np.cumsum(ends - starts), ord(" ")
        ).tobytes()

        n_words = np.diff(word_offsets)
        widths = np.minimum(n_words, shingle_words)
        n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
        first_words = expand_ranges(word_offsets[:-1], n_shingles)
        rows = offsets_to_segment_ids(lengths_to_offsets(n_shingles))
        bounds = zip(
            byte_offsets[first_words].tolist(),
            (byte_offsets[first_words + widths[rows]] - 1).tolist(),
            strict=True,
        )
        hashes = np.array(
            [xxh64_intdigest(normalized[start:end], _SEED) for start, end in bounds],
            "<u8",
        )

        bit_counts = [
            np.bincount(rows * 256 + byte, minlength=len(n_shingles) * 256).reshape(
                -1, 256
            )
            @ _BYTE_TO_BITS
            for byte in hashes.view(np.uint8).reshape(-1, 8).T
        ]
        return pa.array(
            np.packbits(
                2 * np.hstack(bit_counts) > n_shingles[:, None], bitorder="little"
            ).view("<i8")
        )

    return map_texts(text, compute_fingerprints, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the smallest id in its connected component).

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and empty texts
    have fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with a null id are
    matched too but cannot label a component, so one with only null ids has a null `component_id`. Other
    columns are ignored, and empty input produces an empty result.
    """
    fingerprints = docs.select(
        col(id_col).alias("id"), simhash(text_col, shingle_words).alias("fingerprint")
    )
    return group_fingerprints(
        materialize(fingerprints), max_distance
    ).withColumnRenamed("id", id_col)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are always kept.
    """
    groups = find_near_duplicate_groups(
        docs, shingle_words, max_distance, id_col=id_col, text_col=text_col
    )
    by_id = groups.filter(col(id_col).isNotNull()).groupBy(col(id_col).alias("id"))
    id_stats = by_id.agg(
        bool_or(col(id_col) == col("component_id")).alias("stays"),
        count("*").alias("rows"),
    )
    affected_ids = materialize(id_stats.filter(~col("stays") | (col("rows") > 1)))
    n_affected_ids, n_tied_ids = affected_ids.agg(count("*"), count_if("stays")).first()

    keyed_docs = docs.select(col(id_col).alias("id"), struct("*").alias("doc"))
    deduplicated = keyed_docs.join(
        broadcast_if_small(affected_ids, n_affected_ids * HASHED_ROW_BYTES),
        "id",
        "left_anti",
    )
    if n_tied_ids:
        tied_docs = keyed_docs.join(
            broadcast_if_small(
                affected_ids.filter("stays"), n_tied_ids * HASHED_ROW_BYTES
            ),
            "id",
            "left_semi",
        )
        first_doc = min_by("doc", coalesce(col("doc")[text_col], lit("")))
        deduplicated = deduplicated.union(tied_docs.groupBy("id").agg(first_doc))
    return deduplicated.select("doc.*")


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, tile_size: int = 1024
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of `id` and `fingerprint`.

    Each tile compares about `tile_size` squared pairs.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys find every link only for distances from 0 to {MAX_DISTANCE}"
        )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    roots = connected_components(
        _build_edges(
            distinct_fingerprints.select("fingerprint"), max_distance, tile_size
        )
    )
    with_roots = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled = salted_left_join(
        with_roots, component_ids, ["root"], ["fingerprint"]
    ).select("fingerprint", "component_id")
    return salted_left_join(fingerprints, labeled, ["fingerprint"], ["id"])


def _build_edges(
    distinct_fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Build a reduced edge list with the same connected components as all pairs within `max_distance`."""

    def add_blocking_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                list(generate_blocking_keys(batch[0].to_numpy())),
                ["fingerprint", "key", "at_home"],
            )

    def join_and_verify(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("tile")
        tiles, fingerprints, is_build_side = (
            bucket[name].to_numpy() for name in ("tile", "fingerprint", "at_home")
        )
        build_tiles = tiles[is_build_side]
        build_fingerprints = fingerprints[is_build_side]
        starts = np.searchsorted(build_tiles, tiles)
        counts = np.searchsorted(build_tiles, tiles, "right") - starts
        nodes = roots = fingerprints[:0]
        for batch in batch_by_weight(counts, _BLOCK_PAIRS):
            left = np.repeat(fingerprints[batch], counts[batch])
            right = build_fingerprints[expand_ranges(starts[batch], counts[batch])]
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ) & (left != right)
            nodes, roots = contract_to_stars(
                np.append(nodes, left[is_match]), np.append(roots, right[is_match])
            )
        return pa.table({"node": nodes, "root": roots})

    n_buckets = compute_num_buckets(
        distinct_fingerprints.sparkSession,
        distinct_fingerprints.count() * TYPICAL_KEYS_PER_FINGERPRINT,
        _ENTRIES_PER_BUCKET,
    )
    repartitioned = distinct_fingerprints.repartition(n_buckets, "fingerprint")
    tiled = _assign_tiles(
        repartitioned.mapInArrow(
            add_blocking_keys, "fingerprint long, key long, at_home boolean"
        ),
        tile_size,
    )
    return (
        tiled.withColumn("cell", hash_bucket(n_buckets, "tile"))
        .groupBy("cell")
        .applyInArrow(join_and_verify, EDGE_SCHEMA)
    )


def _assign_tiles(entries: DataFrame, tile_size: int) -> DataFrame:
    """Assign each entry the `tile` in which it is compared. This is its blocking key, unless the key is hot.

    A hot key is split into a grid of tiles. Each build-side (`at_home`) entry is replicated across one
    grid row, and every entry probes one grid column, so it is still compared with the whole build side.
    """
    grid_sizes = entries.groupBy("key").agg(
        ceil(count_if("at_home") / tile_size).alias("rows"),
        ceil(count("*") / tile_size).alias("columns"),
    )
    hot_keys = materialize(grid_sizes.filter(col("columns") > 1))
    entries = entries.join(
        broadcast_if_small(hot_keys, hot_keys.count() * HASHED_ROW_BYTES), "key", "left"
    )

    def make_assignment(row: Column, column: Column, is_build_side: bool) -> Column:
        tile = xxhash64("key", row.cast("long"), column.cast("long"))
        return struct(tile.alias("tile"), lit(is_build_side).alias("at_home"))

    def index_range(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    build_tiles = transform(
        index_range("columns"),
        lambda column: make_assignment(
            hash_bucket(col("rows"), "fingerprint"), column, True
        ),
    )
    probe_tiles = transform(
        index_range("rows"),
        lambda row: make_assignment(
            row, hash_bucket(col("columns"), "fingerprint"), False
        ),
    )
    assignments = (
        when(col("rows").isNull(), array(struct(col("key").alias("tile"), "at_home")))
        .when(col("at_home"), concat(build_tiles, probe_tiles))
        .when(col("rows") > 0, probe_tiles)
    )
    return entries.select("fingerprint", inline(assignments))
