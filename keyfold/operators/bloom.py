"""A Bloom filter for pre-filtering a large table by a set of keys without shuffling it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr

from keyfold.columns import quoted
from keyfold.runtime import HASHED_ROW_BYTES, broadcast_if_small, materialize

# Each key sets five bits of one 64-bit word. At four keys per word, the false positive rate is about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5
_WORDS_PER_BLOCK = 64
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + HASHED_ROW_BYTES


class BloomFilter:
    """A Bloom filter that uses about two bytes per key, built in parallel and stored as a DataFrame of blocks.

    `key_count` is an upper bound on the row count of `keys`. The blocks are broadcast if they are
    small enough; otherwise a regular join is used.
    """

    def __init__(self, keys: DataFrame, key_count: int):
        self._block_count = key_count // (_KEYS_PER_WORD * _WORDS_PER_BLOCK) + 1
        words = (
            keys.select(self._probe(keys.columns))
            .groupBy("_block", "_word")
            .agg(bit_or("_mask").alias("_bits"))
        )
        blocks = (
            words.groupBy("_block")
            .agg(expr("map_from_entries(collect_list((_word, _bits))) AS _set"))
            .selectExpr(
                "_block",
                f"transform(sequence(0, {_WORDS_PER_BLOCK - 1}), at -> nvl(_set[at], 0)) AS _words",
            )
        )
        self._blocks = broadcast_if_small(
            materialize(blocks), self._block_count * _BLOCK_BYTES
        )

    def mark(
        self, df: DataFrame, key_names: Sequence[str], flag_name: str
    ) -> DataFrame:
        """Add the boolean column `flag_name`, which is false only if the row's key is definitely not in the filter."""
        return (
            df.select("*", *self._probe(key_names))
            .join(self._blocks, "_block", "left")
            .select(
                *map(quoted, df.columns),
                expr("(_words[_word] & _mask) <=> _mask").alias(flag_name),
            )
        )

    def _probe(self, key_names: Sequence[str]) -> list[Column]:
        key_sql = ", ".join(map(quoted, key_names))
        word, *bits = (
            f"CAST((xxhash64(0, {key_sql}) >> {6 * i}) & 63 AS INT)"
            for i in range(_BITS_PER_KEY + 1)
        )
        return [
            expr(f"pmod(xxhash64({key_sql}), {self._block_count}) AS _block"),
            expr(f"{word} AS _word"),
            expr(" | ".join(f"shiftleft(1L, {bit})" for bit in bits)).alias("_mask"),
        ]
