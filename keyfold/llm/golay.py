"""Blocking keys for fuzzy matching of 64-bit fingerprints, based on the perfect binary Golay code (23, 12, 7).

Every 23-bit word is within Hamming distance 3 of exactly one codeword, its nearest codeword. A word at
distance 3 from it is also at distance 4 from five other codewords. If two words differ in one bit, the
nearest codeword of each is therefore among the up to six codewords near the other.

A fingerprint is split into three segments. If two fingerprints differ in at most four bits, then either
one segment is equal, or two segments differ in one bit each. A fingerprint's *index keys* are its segments
and the nearest codewords of each pair of segments, and its *probe keys* are the other pairs of nearby
codewords. For any two such fingerprints, an index key of one matches an index or probe key of the other.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4
# Average per fingerprint: six index keys and about forty probe keys.
TYPICAL_KEYS_PER_FINGERPRINT = 48

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0xC75
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Build a table of each syndrome's error patterns of up to four bits, sorted by Hamming weight and padded with -1."""
    subsets = (
        bits for weight in range(5) for bits in combinations(range(_WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in subsets])
    patterns = patterns[np.argsort(_compute_syndromes(patterns), kind="stable")]
    syndromes = _compute_syndromes(patterns)
    table = np.full((1 << _CHECK_BITS, 6), -1, np.int32)
    table[
        syndromes, np.arange(len(patterns)) - np.searchsorted(syndromes, syndromes)
    ] = patterns
    return table


_ERROR_PATTERNS = _build_error_patterns()


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit indices of the codewords within four bits of each word, nearest first, padded with -1."""
    errors = _ERROR_PATTERNS[_compute_syndromes(words)]
    return np.where(errors >= 0, (words[:, None] ^ errors) >> _CHECK_BITS, -1)


def generate_blocking_keys(
    fingerprints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate all blocking keys for signed 64-bit fingerprints, as parallel (fingerprint, key, is_index_key) arrays."""
    segments = [
        fingerprints >> offset & (1 << width) - 1 for offset, width in _SEGMENTS
    ]
    tables = [
        (fingerprints, segment, np.ones(len(segment), bool)) for segment in segments
    ]
    for left, right in combinations(map(nearby_codewords, segments), 2):
        keys = (left[:, :, None] << _INDEX_BITS | right[:, None, :]).reshape(
            len(fingerprints), 36
        )
        # Close fingerprints would probe each other, so only the one with the lower index key does. Padding is negative.
        rows, columns = np.nonzero(keys >= keys[:, :1])
        tables.append((fingerprints[rows], keys[rows, columns], columns == 0))
    prefixed_tables = [
        (fps, keys | table_id << 2 * _INDEX_BITS, is_index_key)
        for table_id, (fps, keys, is_index_key) in enumerate(tables)
    ]
    return tuple(map(np.concatenate, zip(*prefixed_tables, strict=True)))
