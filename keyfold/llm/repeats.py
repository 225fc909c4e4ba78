"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of `min_length` bytes. Shuffling every suffix would move many times the corpus
size, so each window is keyed by an *anchor* (its minimizer): the minimum hash of its shorter substrings.
Equal windows have equal anchors, and adjacent windows usually share one. Documents are partitioned into
blocks and anchors into shards, and the two exchange packed arrays:

1. Blocks count their anchors, and shards report which occur more than once in the corpus.
2. Blocks send the text for those anchors to the shards, deduplicating the pieces locally first. Even a
   passage shared by a third of the corpus therefore costs only one piece per block. To avoid skew, the
   windows of a hot anchor are partitioned by their own hashes.
3. Each shard sorts its suffixes by bucket-pointer refinement. A final bucket holds equal windows, and
   all except those from its earliest document are duplicates.
4. Blocks remove the duplicates.

Hashes are used only for partitioning. Windows are compared by their bytes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, explode, least, lit, sequence

from keyfold.llm.arrays import (
    as_binary,
    sliding_uint64,
    expand_ranges,
    flatten,
    group_values_by_row,
    merge_ranges,
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    batch_by_weight,
    run_offsets,
    mix64,
)
from keyfold.llm.spread import (
    hash_bucket,
    compute_num_buckets,
    find_hot_keys,
    null_safe_join,
    encode_utf8,
)
from keyfold.llm.suffixes import build_suffix_array

_MAX_ID = np.iinfo(np.int64).max
# Per-row overhead added to the text size, which bounds the row count in a block of empty texts.
_ROW_BYTES = 8
# Batch size for hashing and suffix sorting. Both need dozens of bytes of memory per input byte.
_STEP_BYTES = 1 << 17
# Text pieces dominate the shuffle, and Spark's own codec compresses short, unrelated strings poorly.
_CODEC = "zstd"

# Element types of the arrays exchanged between blocks and shards.
_ARRAY_TYPES = {
    "anchor": np.uint32,
    "count": np.uint32,
    "crowded": np.bool_,
    "lane": np.uint8,
    "doc_id": np.int64,
    "start": np.uint32,
    "windows": np.uint32,
}


def remove_repeats(
    docs: DataFrame,
    min_length: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also occurs under a smaller id.

    Returns one row per input row: the id, `n_bytes`, `spans` (the maximal removed byte ranges, end
    exclusive) and `kept`, the remaining bytes. `kept` is binary because a span may split a character.

    Substrings are matched against the original input and never cross documents. Null texts are treated as
    empty, and texts shorter than `min_length` are unchanged. Duplicates within a document, or between rows
    with the same id, are retained. Null ids sort last. Other columns are ignored, and empty input gives an
    empty result. A task needs memory of about twenty times `block_bytes`, or its longest text, regardless
    of how many rows share an id.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), encode_utf8(text_col).alias("text")
    )
    total_bytes = texts.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 0
    num_buckets = compute_num_buckets(docs.sparkSession, total_bytes, block_bytes)
    search = _RepeatSearch(
        min_length,
        num_buckets,
        crowd=max(64, total_bytes // num_buckets // (4 * min_length)),
    )
    texts = assign_blocks(texts, num_buckets)

    def group_by_block():
        return texts.toDF(*texts.columns).groupBy("block")

    def apply_per_shard(step: Callable, messages: DataFrame, schema: str) -> DataFrame:
        return messages.groupBy("shard").applyInArrow(
            lambda key, rows: step(key, rows), schema
        )

    def apply_per_block(step: Callable, messages: DataFrame, schema: str) -> DataFrame:
        cogrouped = group_by_block().cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda key, block, rows: step(key, block, rows), schema
        )

    counts = group_by_block().applyInArrow(
        lambda key, block: search.count_anchors(key, block),
        _build_message_schema("anchor", "count"),
    )
    shared_anchors = apply_per_shard(
        search.shared_anchors, counts, _build_message_schema("anchor", "crowded")
    )
    pieces = apply_per_block(
        search.cut_pieces,
        shared_anchors,
        _build_message_schema("lane", "doc_id", "start", "windows", "text", "settled"),
    )
    repeats = apply_per_shard(
        search.find_repeats, pieces, "block int, start binary, windows binary"
    )
    result_schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return apply_per_block(search.cut_out, repeats, result_schema).withColumnRenamed(
        "doc_id", id_col
    )


def assign_blocks(texts: DataFrame, num_blocks: int) -> DataFrame:
    """Add `block` and `copies` (the number of input rows represented) to rows of `doc_id` and `text`.

    Rows are hash-partitioned by id. Rows with a hot id are partitioned by text as well, and identical rows
    are collapsed into at most one per block.
    """
    bucketed_by_id = texts.withColumns(
        {"copies": lit(1).cast("long"), "block": hash_bucket(num_blocks, "doc_id")}
    )
    hot_ids = find_hot_keys(texts, "doc_id")
    if hot_ids is None:
        return bucketed_by_id
    row_count, salt = col("count"), col("turn")
    hot_rows = (
        null_safe_join(texts, hot_ids, ["doc_id"], "left_semi")
        .groupBy("doc_id", "text")
        .count()
    )
    hot_rows = hot_rows.withColumn(
        "turn", explode(sequence(lit(0), least(row_count, lit(num_blocks)) - 1))
    )
    copies = call_function("div", row_count - salt + num_blocks - 1, lit(num_blocks))
    block = ((hash_bucket(num_blocks, "doc_id", "text") + salt) % num_blocks).cast(
        "int"
    )
    return null_safe_join(bucketed_by_id, hot_ids, ["doc_id"], "left_anti").union(
        hot_rows.select("doc_id", "text", copies, block)
    )


class _Block(NamedTuple):
    """A block's concatenated texts, sorted so that every pass sees the same byte offsets."""

    ids: pa.Array
    copies: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table) -> "_Block":
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(
            docs["doc_id"].combine_chunks(),
            docs["copies"].to_numpy(),
            *flatten(docs["text"]),
        )

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.ids.fill_null(_MAX_ID).to_numpy()[self.rows_at(positions)]


class _Runs(NamedTuple):
    """Runs of adjacent windows with the same route: a shard number in the high bits and a hash in the low 32."""

    start: np.ndarray
    windows: np.ndarray
    route: np.ndarray

    def take(self, selector: np.ndarray) -> "_Runs":
        return _Runs(*(column[selector] for column in self))

    @classmethod
    def concat(cls, runs: list["_Runs"]) -> "_Runs":
        return cls(
            *map(np.concatenate, zip(*runs, [np.zeros(0, np.int64)] * 3, strict=True))
        )


@dataclass(frozen=True)
class _RepeatSearch:
    """The alternating block and shard stages of substring deduplication."""

    length: int
    shards: int
    crowd: int

    def count_anchors(self, key: tuple, docs: pa.Table) -> pa.Table:
        """Block stage: send this block's anchor counts to their shards."""
        routes = np.sort(self._anchored_runs(_Block.of(docs)).route)
        offsets = run_offsets(routes)
        routes = routes[offsets[:-1]]
        return _pack(
            "shard",
            routes >> 32,
            {"block": key[0]},
            anchor=routes,
            count=np.diff(offsets),
        )

    def shared_anchors(self, key: tuple, counts: pa.Table) -> pa.Table:
        """Shard stage: send each block its anchors that occur more than once, flagging hot ones as `crowded`."""
        anchors = _unpack(counts, "anchor")
        anchor_indices = np.unique(anchors, return_inverse=True)[1]
        totals = np.bincount(anchor_indices, _unpack(counts, "count"))[anchor_indices]
        is_shared = totals > 1
        source_blocks = _expand_labels(counts, "block", "anchor")[is_shared]
        return _pack(
            "block",
            source_blocks,
            {"shard": key[0]},
            anchor=anchors[is_shared],
            crowded=totals[is_shared] > self.crowd,
        )

    def cut_pieces(
        self, key: tuple, docs: pa.Table, shared_anchors: pa.Table
    ) -> pa.Table:
        """Block stage: send the text for shared anchors. Duplicates found locally are sent as `settled` ranges."""
        block = _Block.of(docs)
        routes = _expand_labels(shared_anchors, "shard", "anchor").astype(
            np.int64
        ) << 32 | _unpack(shared_anchors, "anchor")
        runs, duplicates = self._first_of_each(
            block, self._anchored_runs(block, among=np.sort(routes))
        )
        is_hot = np.isin(runs.route, routes[_unpack(shared_anchors, "crowded")])
        hot_windows, hot_duplicates = self._first_of_each(
            block, self._single_windows(block, runs.take(is_hot))
        )
        runs = _Runs.concat([runs.take(~is_hot), hot_windows])
        duplicates = _Runs.concat([duplicates, hot_duplicates])
        runs = runs.take(np.argsort(runs.route >> 32, kind="stable"))

        arrays = {
            "lane": runs.route,
            "doc_id": block.ids_at(runs.start),
            "start": runs.start,
            "windows": runs.windows,
        }
        message = _pack("shard", runs.route >> 32, {"block": key[0]}, **arrays)
        data, offsets = self._texts(block, runs)
        bounds = pairwise(offsets[run_offsets(runs.route >> 32)])
        text = pa.array(
            [
                pa.compress(data[start:end], _CODEC, asbytes=True)
                for start, end in bounds
            ],
            pa.binary(),
        )
        # Local duplicate ranges pass through the shards and back, split evenly across the message rows.
        ranges = np.column_stack(
            merge_ranges(duplicates.start, duplicates.start + duplicates.windows)
        ).astype(np.uint32)
        range_chunks = as_binary(
            ranges.ravel(),
            2 * np.linspace(0, len(ranges), len(message) + 1).astype(np.int64),
        )
        return message.append_column("text", text).append_column(
            "settled", range_chunks.cast(pa.binary())
        )

    def find_repeats(self, _key: tuple, pieces: pa.Table) -> pa.Table:
        """Shard stage: send each block the ranges of its windows that also occur under a smaller id."""
        window_counts, ids, lanes = (
            _unpack(pieces, name).astype(np.int64)
            for name in ("windows", "doc_id", "lane")
        )
        global_starts = _expand_labels(pieces, "block", "start").astype(
            np.int64
        ) << 32 | _unpack(pieces, "start")
        sizes = window_counts + self.length - 1
        payload_sizes = np.diff(lengths_to_offsets(sizes)[flatten(pieces["lane"])[1]])
        payloads = (
            pa.decompress(text.as_buffer(), size, _CODEC)
            for text, size in zip(pieces["text"], payload_sizes)
        )
        texts = as_binary(
            np.frombuffer(b"".join(payloads), np.uint8), lengths_to_offsets(sizes)
        )

        local_duplicates, offsets = flatten(pieces["settled"])
        source_blocks = (
            pieces["block"]
            .to_numpy()
            .astype(np.int64)[offsets_to_segment_ids(offsets // 8)]
        )
        repeat_ranges = [
            tuple(
                source_blocks << 32 | local_duplicates.view(np.uint32).reshape(-1, 2).T
            )
        ]
        # Equal windows share a lane (a hash sub-partition), so each batch of lanes can be sorted independently.
        for batch in batch_by_weight(
            np.bincount(lanes, sizes).astype(np.int64), 4 * _STEP_BYTES
        ):
            indices = np.flatnonzero((lanes >= batch.start) & (lanes < batch.stop))
            is_repeat = self._earliest_ids(
                texts.take(indices), ids[indices]
            ) < np.repeat(ids[indices], window_counts[indices])
            repeats = expand_ranges(global_starts[indices], window_counts[indices])[
                is_repeat
            ]
            repeat_ranges.append(merge_ranges(repeats, repeats + 1))
        starts, ends = merge_ranges(
            *map(np.concatenate, zip(*repeat_ranges, strict=True))
        )
        return _pack("block", starts >> 32, {}, start=starts, windows=ends - starts)

    def cut_out(self, _key: tuple, docs: pa.Table, repeats: pa.Table) -> pa.Table:
        """Block stage: remove the bytes covered by duplicate windows."""
        block = _Block.of(docs)
        starts = _unpack(repeats, "start").astype(np.int64)
        # A one-byte gap between texts prevents ranges from merging across adjacent documents.
        starts += block.rows_at(starts)
        starts, ends = merge_ranges(
            starts, starts + _unpack(repeats, "windows") + self.length - 1
        )
        padded_offsets = block.offsets + np.arange(len(block.offsets))
        rows = np.searchsorted(padded_offsets, starts, "right") - 1
        spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[rows], ends - padded_offsets[rows]],
            ["start", "end"],
        )

        boundaries = np.concatenate(
            (
                [0],
                np.column_stack((starts - rows, ends - rows)).ravel(),
                [len(block.data)],
            )
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        sizes = np.diff(block.offsets)
        removed_sizes = np.bincount(rows, ends - starts, len(sizes)).astype(np.int64)
        deduplicated = as_binary(
            block.data[keep_mask], lengths_to_offsets(sizes - removed_sizes)
        ).cast(pa.binary())
        columns = [
            block.ids,
            sizes,
            group_values_by_row(rows, spans, len(sizes)),
            deduplicated,
        ]
        return pa.table(columns, ["doc_id", "n_bytes", "spans", "kept"]).take(
            offsets_to_segment_ids(lengths_to_offsets(block.copies))
        )

    def _earliest_ids(self, texts: pa.Array, ids: np.ndarray) -> np.ndarray:
        """For each window of each text, return the minimum id among the texts that contain it."""
        encoded = texts.dictionary_encode()
        text_indices = encoded.indices.to_numpy()
        data, offsets = flatten(encoded.dictionary)
        window_counts = np.diff(offsets) - self.length + 1
        _, pointers = build_suffix_array(data, self.length)
        window_doc_ids = np.repeat(
            _min_id_per_group(text_indices, ids, len(window_counts)), window_counts
        )
        min_ids = _min_id_per_group(
            pointers[expand_ranges(offsets[:-1], window_counts)],
            window_doc_ids,
            len(data),
        )
        return min_ids[
            pointers[expand_ranges(offsets[text_indices], window_counts[text_indices])]
        ]

    def _anchored_runs(self, block: _Block, among: np.ndarray | None = None) -> _Runs:
        """Group the block's windows into runs by anchor, optionally filtered to the sorted routes in `among`."""
        batches = self._steps(block)
        if among is not None:
            among = np.append(among, _MAX_ID)
            batches = (
                runs.take(among[np.searchsorted(among, runs.route)] == runs.route)
                for runs in batches
            )
        return _Runs.concat(list(batches))

    def _steps(self, block: _Block) -> Iterator[_Runs]:
        anchor_length = max(8, self.length * 5 // 8)
        # Runs break where a text starts and where its windows would extend past its end.
        boundaries = np.sort(
            np.concatenate((block.offsets, block.offsets - self.length + 1))
        )
        for base in range(0, len(block.data) - self.length + 1, _STEP_BYTES):
            hashes = _hash_substrings(
                block.data[base : base + _STEP_BYTES + self.length - 1], anchor_length
            )
            anchors = _sliding_minimum(hashes, self.length - anchor_length + 1)
            is_start = is_run_start(anchors)
            is_start[
                boundaries[
                    slice(*np.searchsorted(boundaries, (base, base + len(anchors))))
                ]
                - base
            ] = True
            starts = np.flatnonzero(is_start)
            runs = _Runs(
                starts + base,
                np.diff(starts, append=len(anchors)),
                self._routes(anchors[starts]),
            )
            yield runs.take(
                runs.start + self.length <= block.offsets[block.rows_at(runs.start) + 1]
            )

    def _single_windows(self, block: _Block, runs: _Runs) -> _Runs:
        """Split `runs` into individual windows, each routed by its own content hash."""
        data, offsets = self._texts(block, runs)
        hashes = _hash_substrings(data, self.length)[
            expand_ranges(offsets[:-1], runs.windows)
        ]
        return _Runs(
            expand_ranges(runs.start, runs.windows),
            np.ones(len(hashes), np.int64),
            self._routes(hashes),
        )

    def _first_of_each(self, block: _Block, runs: _Runs) -> tuple[_Runs, _Runs]:
        """Split runs into first occurrences (those with the minimum id for their text) and duplicates."""
        text_indices = (
            as_binary(*self._texts(block, runs)).dictionary_encode().indices.to_numpy()
        )
        ids = block.ids_at(runs.start)
        is_first = ids == _min_id_per_group(text_indices, ids, len(ids))[text_indices]
        return runs.take(is_first), runs.take(~is_first)

    def _texts(self, block: _Block, runs: _Runs) -> tuple[np.ndarray, np.ndarray]:
        sizes = runs.windows + self.length - 1
        chunks = [
            block.data[expand_ranges(runs.start[batch], sizes[batch])]
            for batch in batch_by_weight(sizes, _STEP_BYTES)
        ]
        return np.concatenate([block.data[:0], *chunks]), lengths_to_offsets(sizes)

    def _routes(self, hashes: np.ndarray) -> np.ndarray:
        mixed = (mix64(mix64(hashes)) >> np.uint64(1)).astype(np.int64)
        return (mixed >> 32) % self.shards << 32 | mixed & 0xFFFFFFFF


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes by prefix doubling. `length` must be at least 8."""
    hashes = mix64(sliding_uint64(data)[:-7])
    covered = 8
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _min_id_per_group(
    groups: np.ndarray, ids: np.ndarray, num_groups: int
) -> np.ndarray:
    min_ids = np.full(num_groups, _MAX_ID)
    np.minimum.at(min_ids, groups, ids)
    return min_ids


def _build_message_schema(*array_names: str) -> str:
    return ", ".join(
        ["block int", "shard int", *(f"{name} binary" for name in array_names)]
    )


def _pack(
    receiver_col: str,
    receivers: np.ndarray,
    sender: dict[str, pa.Scalar],
    **arrays: np.ndarray,
) -> pa.Table:
    """Build one row per run of equal receivers, with its slice of each array serialized as bytes."""
    offsets = run_offsets(receivers)
    columns = {receiver_col: receivers[offsets[:-1]].astype(np.int32)}
    columns |= {
        name: pa.repeat(value, len(offsets) - 1) for name, value in sender.items()
    }
    for name, values in arrays.items():
        columns[name] = as_binary(values.astype(_ARRAY_TYPES[name]), offsets).cast(
            pa.binary()
        )
    return pa.table(columns)


def _unpack(rows: pa.Table, array_name: str) -> np.ndarray:
    return flatten(rows[array_name])[0].view(_ARRAY_TYPES[array_name])


def _expand_labels(rows: pa.Table, label_col: str, array_name: str) -> np.ndarray:
    """Repeat each row's block or shard number once per element of its packed array."""
    return rows[label_col].to_numpy()[
        offsets_to_segment_ids(
            flatten(rows[array_name])[1] // np.dtype(_ARRAY_TYPES[array_name]).itemsize
        )
    ]
