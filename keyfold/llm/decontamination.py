"""Detect and remove training documents that overlap with a benchmark.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every suffix
of every benchmark item is binary-searched in it, one word at a time. The ranges remaining at the window
length are the hits, and the last depth with a non-empty range is the length of the longest exact match.
The corpus is never shuffled; the benchmark is broadcast in parts of bounded size.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    min_by,
    octet_length,
    sha2,
    size,
    struct,
)

from keyfold.llm.arrays import (
    ASCII_LOWER,
    extract_words,
    expand_ranges,
    find_word_boundaries,
    flatten,
    group_values_by_row,
    lengths_to_offsets,
    offsets_to_segment_ids,
    batch_by_weight,
)
from keyfold.llm.spread import (
    null_safe_join,
    map_texts,
    encode_utf8,
    with_exclusive_prefix_sum,
)
from keyfold.llm.suffixes import batch_lower_bound, build_suffix_array

_IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
_SHARD_BYTES = 2 << 20
_PART_BYTES = 8 << 20
# Token id for the end of a text and for out-of-vocabulary words. No benchmark suffix matches it.
_SEPARATOR_ID = 0


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_bytes: int = _PART_BYTES,
) -> DataFrame:
    """Find where each document contains `window` consecutive words of a benchmark item (`item_id`, `text`).

    Returns one row per input row: the id, `n_words`, `hit_words` (the sorted, zero-based indices of the
    words covered by any match) and `item_ids` (the matched items, as sorted, distinct strings).

    An item shorter than `window` must match in full. Null and empty texts have no words, in either input. Items
    that share an id are listed once, and an item with a null id matches but is not listed. Duplicate rows and null
    document ids get no special handling, and other columns are ignored. An empty benchmark matches nothing. A
    benchmark larger than `part_bytes` requires one pass over the documents per part.
    """
    docs_with_hits = _with_hits(
        docs.select(id_col, text_col), benchmark, window, id_col, text_col, part_bytes
    )
    return docs_with_hits.select(
        col("doc")[id_col].alias(id_col), "n_words", "hit_words", "item_ids"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_bytes: int = _PART_BYTES,
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds a hit, preserving all columns."""
    docs_with_hits = _with_hits(docs, benchmark, window, id_col, text_col, part_bytes)
    return docs_with_hits.filter(size("hit_words") == 0).select("doc.*")


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_bytes: int = _PART_BYTES,
) -> DataFrame:
    """For each suffix of each benchmark item, locate its longest prefix that occurs in the corpus.

    Returns `item_id`, `item_word` (where the suffix starts), `length` in words, the document's id and
    `doc_word`. Ties are broken by smallest id, nulls last, and then by earliest word. A suffix is omitted
    if its first word does not occur in the corpus.
    """
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), encode_utf8(text_col).alias("text")
    )

    def find_shard_matches(part: Broadcast) -> DataFrame:
        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in batch_by_weight(
                    pc.binary_length(batch["text"]).to_numpy(), _SHARD_BYTES
                ):
                    shard = batch[row_slice].sort_by("doc_id")
                    yield _ShardIndex(
                        *flatten(shard["text"]), _EncodedBenchmark(*part.value)
                    ).longest(shard["doc_id"])

        return texts.mapInArrow(
            search_partition,
            "item_id string, item_word long, length long, doc_id long, doc_word long",
        )

    matches = reduce(
        DataFrame.union,
        map(find_shard_matches, _broadcast_parts(benchmark, part_bytes)),
    )
    sort_key = struct(-col("length"), isnull("doc_id"), "doc_id", "doc_word")
    best_match = min_by(
        struct("length", col("doc_id").alias(id_col), "doc_word"), sort_key
    )
    return (
        matches.groupBy("item_id", "item_word")
        .agg(best_match.alias("best"))
        .select("item_id", "item_word", "best.*")
    )


def _with_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    id_col: str,
    text_col: str,
    part_bytes: int,
) -> DataFrame:
    """Wrap each row in a `doc` struct and add its hits, merged across all benchmark parts."""
    if window < 1:
        raise ValueError("A window needs at least one word")

    def find_hits(part: Broadcast) -> DataFrame:
        hits = map_texts(
            text_col,
            lambda data, offsets: _ShardIndex(
                data, offsets, _EncodedBenchmark(*part.value)
            ).hits(window),
            "struct<n_words: long, hit_words: array<int>, item_ids: array<string>>",
            _SHARD_BYTES,
        )
        return docs.select(struct("*").alias("doc"), hits.alias("hits")).select(
            "doc", "hits.*"
        )

    docs_with_hits, *other_results = map(
        find_hits, _broadcast_parts(benchmark, part_bytes)
    )
    if not other_results:
        return docs_with_hits

    def merge_arrays(name: str) -> Column:
        return array_sort(array_union(name, coalesce(f"more_{name}", name)))

    array_cols = ("hit_words", "item_ids")
    join_keys = {"id": col("doc")[id_col], "digest": sha2(col("doc")[text_col], 256)}
    extra_hits = (
        reduce(DataFrame.union, other_results)
        .filter(size("hit_words") > 0)
        .withColumns(join_keys)
    )
    extra_hits = extra_hits.groupBy(*join_keys).agg(
        *(F.flatten(collect_set(name)).alias(f"more_{name}") for name in array_cols)
    )
    docs_with_hits = null_safe_join(
        docs_with_hits.withColumns(join_keys), extra_hits, list(join_keys), "left"
    )
    return docs_with_hits.select(
        "doc", "n_words", *(merge_arrays(name).alias(name) for name in array_cols)
    )


class _EncodedBenchmark(NamedTuple):
    """Benchmark items encoded as token ids starting at 1, with a separator after each item."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray


def _broadcast_parts(benchmark: DataFrame, part_bytes: int) -> Iterator[Broadcast]:
    """Encode and broadcast the benchmark in one or more parts, each at most `part_bytes` of text plus one item."""
    items = benchmark.select(
        col("item_id").cast("string"), encode_utf8("text").alias("text")
    )
    item_bytes = F.length("text") + coalesce(octet_length("item_id"), lit(0)) + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    parts = [items]
    if total_bytes > part_bytes:
        with_offsets = with_exclusive_prefix_sum(
            items, "at", item_bytes, ["item_id", "text"]
        )
        parts = [
            with_offsets.filter(col("at").between(start, start + part_bytes - 1))
            for start in range(0, total_bytes, part_bytes)
        ]
    for part in parts:
        table = part.toArrow()
        words, word_offsets = _tokenize(*flatten(table["text"]))
        encoded = words.dictionary_encode()
        token_ids, offsets = _insert_separators(
            encoded.indices.to_numpy() + 1, word_offsets
        )
        fields = (
            table["item_id"].combine_chunks(),
            encoded.dictionary,
            token_ids,
            offsets,
        )
        yield benchmark.sparkSession.sparkContext.broadcast(fields)


def _tokenize(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    starts, ends, word_offsets = find_word_boundaries(_IS_WORD_BYTE.take(data), offsets)
    return extract_words(ASCII_LOWER.take(data), starts, ends), word_offsets


def _insert_separators(
    token_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(token_ids, offsets[1:], _SEPARATOR_ID), offsets + np.arange(
        len(offsets)
    )


class _ShardIndex:
    """Word-level suffix array over a shard of documents, sorted up to the length of the longest benchmark item."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, items: _EncodedBenchmark):
        words, word_offsets = _tokenize(data, offsets)
        token_ids = pc.index_in(words, items.vocabulary).fill_null(-1).to_numpy() + 1
        self.items = items
        self.item_of = offsets_to_segment_ids(items.offsets)
        self.symbols, self.offsets = _insert_separators(token_ids, word_offsets)
        self.suffix_array, _ = build_suffix_array(
            self.symbols, int(np.diff(items.offsets).max(initial=1)), _SEPARATOR_ID
        )

    def descend(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each match length, starting at 1, with the item suffixes still matching and their suffix array ranges."""
        suffixes = np.flatnonzero(self.items.symbols != _SEPARATOR_ID)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.suffix_array))
        depth = 0
        while len(suffixes):
            query_tokens = self.items.symbols[suffixes + depth]
            low = batch_lower_bound(
                self.symbols, self.suffix_array, low, high, depth, query_tokens
            )
            high = batch_lower_bound(
                self.symbols, self.suffix_array, low, high, depth, query_tokens + 1
            )
            matched = (low < high) & (query_tokens != _SEPARATOR_ID)
            suffixes = suffixes[matched]
            low = low[matched]
            high = high[matched]
            depth = depth + 1
            yield depth, suffixes, low, high

    def hits(self, window: int) -> pa.Array:
        """Return each document's word count, matched word indices and matched item ids."""
        window_lengths = np.minimum(np.diff(self.items.offsets) - 1, window)
        is_hit = np.zeros(len(self.symbols), bool)
        pairs = [
            pa.table({"row": pa.array([], pa.int64()), "item_id": self.items.ids[:0]})
        ]
        for length, suffixes, low, high in self.descend():
            is_full_match = window_lengths[self.item_of[suffixes]] == length
            if is_full_match.any():
                # Identical windows share a suffix array range, so deduplicate to read each range once.
                starts, first_indices, range_ids = np.unique(
                    low[is_full_match], return_index=True, return_inverse=True
                )
                counts = high[is_full_match][first_indices] - starts
                positions = self.suffix_array[expand_ranges(starts, counts)]
                for i in range(length):
                    is_hit[positions + i] = True
                rows = pa.table(
                    {
                        "range": offsets_to_segment_ids(lengths_to_offsets(counts)),
                        "row": self._rows_at(positions),
                    }
                )
                items = pa.table(
                    {
                        "range": range_ids,
                        "item_id": self.items.ids.take(
                            self.item_of[suffixes[is_full_match]]
                        ),
                    }
                )
                pairs.append(
                    _drop_duplicates(rows)
                    .join(_drop_duplicates(items), "range", use_threads=False)
                    .drop_columns("range")
                )
            if length == window:
                break

        row_items = _drop_duplicates(pa.concat_tables(pairs).drop_null()).sort_by(
            [("row", "ascending"), ("item_id", "ascending")]
        )
        positions = np.flatnonzero(is_hit)
        n_words = np.diff(self.offsets) - 1
        rows = self._rows_at(positions)
        hit_words = group_values_by_row(
            rows, pa.array(positions - self.offsets[rows], pa.int32()), len(n_words)
        )
        item_ids = group_values_by_row(
            row_items["row"].to_numpy(),
            row_items["item_id"].combine_chunks(),
            len(n_words),
        )
        return pa.StructArray.from_arrays(
            [n_words, hit_words, item_ids], ["n_words", "hit_words", "item_ids"]
        )

    def longest(self, doc_ids: pa.Array) -> pa.RecordBatch:
        """Return the longest match in this shard for each item suffix, breaking ties by earliest position."""
        lengths, starts, ends = np.zeros((3, len(self.items.symbols)), np.int64)
        for length, suffixes, low, high in self.descend():
            lengths[suffixes], starts[suffixes], ends[suffixes] = length, low, high
        suffixes = np.flatnonzero(lengths)
        suffixes = suffixes[np.argsort(starts[suffixes])]
        bounds = np.column_stack((starts[suffixes], ends[suffixes])).ravel()
        positions = np.minimum.reduceat(np.append(self.suffix_array, 0), bounds)[::2]
        items = self.item_of[suffixes]
        rows = self._rows_at(positions)
        return pa.record_batch(
            {
                "item_id": self.items.ids.take(items),
                "item_word": suffixes - self.items.offsets[items],
                "length": lengths[suffixes],
                "doc_id": doc_ids.take(rows),
                "doc_word": positions - self.offsets[rows],
            }
        )

    def _rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
