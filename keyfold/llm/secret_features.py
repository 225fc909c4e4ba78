"""Tokenization and feature extraction for the secret tagger: word shape, context words and file type.

A *token* is a run of letters and digits, or any other single non-whitespace character. A *value* is a run of
tokens with no whitespace or delimiter between them, such as `sk-live-4f9a`. Its left context is the two
preceding words.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from keyfold.llm.arrays import (
    ASCII_LOWER,
    IS_NON_WHITESPACE,
    extract_words,
    lengths_to_offsets,
    offsets_to_segment_ids,
)


def _build_byte_class_table(*classes: bytes) -> np.ndarray:
    """Build a lookup table from each byte to a bitmask of the classes that contain it."""
    return np.uint8(
        [
            sum(1 << bit for bit, members in enumerate(classes) if byte in members)
            for byte in range(256)
        ]
    )


# Character classes that make up a word's shape. Hex letters have their own classes.
_WORD_CLASSES = _build_byte_class_table(
    b"abcdef",
    b"ghijklmnopqrstuvwxyz",
    b"ABCDEF",
    b"GHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    bytes(range(0x80, 0x100)),
)
_CASES = _build_byte_class_table(
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
)
# Delimiters that end a value: assignment operators, quotes and other separators.
_DELIMITERS = _build_byte_class_table(b":=", b"\"'`", b"()[]{}<>,;|")
_ASSIGNMENT_BIT = 1
_LENGTH_BINS = np.digitize(np.arange(66), [2, 4, 6, 9, 13, 17, 24, 32, 41, 65])
_SWITCH_COUNT_BINS = np.digitize(np.arange(13), [1, 2, 4, 7, 12])
_LENGTHS, _SWITCHES, _SHAPES = 11, 6, 64


class Tokens(NamedTuple):
    """A tokenized batch of texts: token byte ranges, per-text token offsets and lowercased tokens."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    lowered: pa.Array


def tokenize(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Split texts into tokens."""
    in_word = _WORD_CLASSES.take(data) > 0
    is_non_whitespace = IS_NON_WHITESPACE.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_non_whitespace & ~continues_word[:-1])
    ends = np.flatnonzero(is_non_whitespace & ~continues_word[1:]) + 1
    return Tokens(
        starts,
        ends,
        np.searchsorted(starts, offsets),
        extract_words(ASCII_LOWER.take(data), starts, ends),
    )


def extract_token_features(
    data: np.ndarray, tokens: Tokens, lexicon: pa.Array
) -> tuple[list[np.ndarray], int]:
    """Return one array of feature ids per template, and the total feature count. Requires at least one token."""
    starts, ends = tokens.starts, tokens.ends
    text_ids = offsets_to_segment_ids(tokens.offsets)
    vocab_size = len(lexicon) + 2
    vocab_ids = pc.index_in(tokens.lowered, lexicon).fill_null(-1).to_numpy() + 2
    shape = np.bitwise_or.reduceat(_WORD_CLASSES.take(data), starts)
    delimiter = _DELIMITERS.take(data[starts])
    adjoins_prev = np.append(
        False, (starts[1:] == ends[:-1]) & (text_ids[1:] == text_ids[:-1])
    )

    is_value_start = ~adjoins_prev | (delimiter > 0) | (np.roll(delimiter, 1) > 0)
    first_tokens = np.flatnonzero(is_value_start)
    value_ids = np.cumsum(is_value_start) - 1
    last_tokens = np.append(first_tokens[1:], len(starts)) - 1
    boundary_flags = 2 * is_value_start + np.roll(is_value_start, -1)
    cases = _CASES.take(data)
    switch_offsets = (
        np.flatnonzero((cases[1:] != cases[:-1]) & (cases[1:] > 0) & (cases[:-1] > 0))
        + 1
    )
    switch_tokens = np.searchsorted(starts, switch_offsets, "right") - 1
    switch_counts = np.bincount(
        value_ids[switch_tokens[starts[switch_tokens] != switch_offsets]],
        minlength=len(first_tokens),
    )
    length_bin = _LENGTH_BINS.take(
        ends[last_tokens] - starts[first_tokens], mode="clip"
    )
    length_switch_bin = length_bin * _SWITCHES + _SWITCH_COUNT_BINS.take(
        switch_counts, mode="clip"
    )

    word_tokens = np.concatenate(([-1, -1], np.flatnonzero(shape)))
    words_before = lengths_to_offsets(shape > 0)[first_tokens]
    text_start = tokens.offsets[text_ids[first_tokens]]
    prev_word = word_tokens[words_before + 1]
    second_prev_word = word_tokens[words_before]
    separator_start = np.maximum(prev_word + 1, text_start)
    prev_delimiters = [
        delimiter.take(first_tokens - lag, mode="clip")
        * (first_tokens - lag >= separator_start)
        for lag in (1, 2, 3)
    ]
    separator_flags = (
        2 * np.bitwise_or.reduce(prev_delimiters).astype(np.int64)
        + adjoins_prev[first_tokens]
    )
    next_vocab_ids = vocab_ids.take(last_tokens + 1, mode="clip") * (
        last_tokens + 1 < tokens.offsets[text_ids[first_tokens] + 1]
    )

    # Classify each file as prose, code or configuration by its fraction of assignment tokens.
    assignment_counts = np.bincount(
        text_ids[delimiter == _ASSIGNMENT_BIT], minlength=len(tokens.offsets) - 1
    )
    file_type = np.digitize(
        assignment_counts / np.maximum(np.diff(tokens.offsets), 1), [0.06, 0.12]
    )

    word_shape = shape.astype(np.int64) * _LENGTHS + _LENGTH_BINS.take(
        ends - starts, mode="clip"
    )
    token_features = [
        (np.where(shape > 0, 256 + word_shape, data[starts]), 256 + _SHAPES * _LENGTHS),
        (
            ((data[starts] * (shape == 0)).astype(np.int64) * 4 + boundary_flags) * 4
            + 2 * adjoins_prev
            + np.roll(adjoins_prev, -1),
            256 * 16,
        ),
        (vocab_ids, vocab_size),
    ]
    value_features = [
        (length_switch_bin, _LENGTHS * _SWITCHES),
        (
            length_switch_bin * _SHAPES + np.bitwise_or.reduceat(shape, first_tokens),
            _LENGTHS * _SWITCHES * _SHAPES,
        ),
        (
            np.roll(length_switch_bin, 1) * adjoins_prev[first_tokens],
            _LENGTHS * _SWITCHES,
        ),
        (vocab_ids[first_tokens], vocab_size),
        (vocab_ids[prev_word] * (prev_word >= text_start), vocab_size),
        (vocab_ids[second_prev_word] * (second_prev_word >= text_start), vocab_size),
        (next_vocab_ids, vocab_size),
        (separator_flags * _LENGTHS + length_bin, 16 * _LENGTHS),
        (file_type[text_ids[first_tokens]] * _LENGTHS + length_bin, 3 * _LENGTHS),
    ]
    template_offsets = lengths_to_offsets(
        [size for _, size in token_features + value_features]
    )
    template_codes = [codes for codes, _ in token_features] + [
        codes[value_ids] for codes, _ in value_features
    ]
    return [
        codes + offset
        for codes, offset in zip(template_codes, template_offsets, strict=False)
    ], int(template_offsets[-1])
