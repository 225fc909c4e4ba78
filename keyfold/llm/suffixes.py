"""Per-shard suffix array construction using bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from keyfold.llm.arrays import is_run_start


def build_suffix_array(
    symbols: np.ndarray, depth: int, separator: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first `depth` symbols, which must be non-negative integers.

    Returns the suffix array and each position's bucket pointer, the suffix array index at which its
    bucket starts. Two suffixes of at least `depth` symbols share a pointer if and only if their first
    `depth` symbols match. The input is zero-padded at the end. If a `separator` is given, the sort order
    past a separator is unspecified.

    Suffixes are first bucketed by their leading q-gram. Each bucket is then sorted and split by the
    pointers of the suffixes at a fixed offset. Each pass uses the pointers from the previous pass, so
    the sorted depth doubles. Singleton buckets are excluded from later passes.
    """
    n_symbols = len(symbols)
    bits_per_symbol = max(1, int(symbols.max(initial=0)).bit_length())
    sorted_depth = min(depth, 64 // bits_per_symbol)
    padded = np.concatenate((symbols, np.zeros(sorted_depth, symbols.dtype))).astype(
        np.uint64
    )
    keys = np.zeros(n_symbols, np.uint64)
    has_separator = np.zeros(n_symbols, bool)
    for offset in range(sorted_depth):
        keys <<= np.uint64(bits_per_symbol)
        keys |= padded[offset : offset + n_symbols]
        if separator is not None:
            has_separator |= padded[offset : offset + n_symbols] == separator

    suffix_array = np.arange(n_symbols)
    ranks = np.arange(n_symbols)
    suffixes = np.arange(n_symbols)
    pointers = np.full(n_symbols + depth, -1)
    while len(ranks):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_bucket_start = is_run_start(keys[order])
        suffix_array[ranks] = suffixes
        pointers[suffixes] = np.maximum.accumulate(ranks * is_bucket_start)
        if sorted_depth == depth:
            break
        unresolved = np.flatnonzero(
            ~(
                (is_bucket_start & np.append(is_bucket_start[1:], True))
                | has_separator[suffixes]
            )
        )
        ranks = ranks[unresolved]
        suffixes = suffixes[unresolved]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes] * (n_symbols + 1) + pointers[suffixes + offset] + 1
        sorted_depth += offset
    return suffix_array, pointers[:n_symbols]


def batch_lower_bound(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    depth: int,
    targets: np.ndarray,
) -> np.ndarray:
    """Binary-search multiple suffix array ranges at once, each with a common prefix of `depth` symbols.

    Returns the first index in each range whose next symbol is at least that range's target.
    """
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        below_target = symbols[suffix_array[middle] + depth] < targets[active]
        low[active[below_target]] = middle[below_target] + 1
        high[active[~below_target]] = middle[~below_target]
        active = active[low[active] < high[active]]
    return low
