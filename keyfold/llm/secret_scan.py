"""Secret detection with a conditional random field (CRF) tagger and a baseline of fixed regex patterns.

The tagger is fitted on a bounded number of examples and broadcast. Scanning requires no shuffle.
"""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from keyfold.llm.arrays import as_binary, expand_ranges, flatten, group_values_by_row
from keyfold.llm.crf import BEGIN, INSIDE, OUTSIDE, LinearChainCRF, fit_crf, viterbi
from keyfold.llm.secret_features import extract_token_features, tokenize
from keyfold.llm.spread import map_texts, encode_utf8

# Patterns that are always reported, as (regex, minimum secret length). The secret is the last capture group.
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED = "tagged"
_KINDS = [*BASE_PATTERNS, TAGGED]

_LEXICON_SIZE = 2000
_LEXICON_MIN_COUNT = 6


class SecretTagger(NamedTuple):
    """A fitted tagger's token vocabulary and CRF weights."""

    lexicon: pa.Array
    weights: np.ndarray
    transitions: np.ndarray


def fit_tagger(examples: DataFrame, max_examples: int = 4000) -> SecretTagger:
    """Fit the tagger on up to `max_examples` rows, each with a short `text` and its secret `spans` in code points."""
    sample = examples.select(encode_utf8("text").alias("text"), "spans").orderBy(
        xxhash64("text"), "spans"
    )
    table = sample.limit(max_examples).toArrow().sort_by("text")
    data, offsets = flatten(table["text"])
    tokens = tokenize(data, offsets)
    if not len(tokens.starts):
        raise ValueError("The examples hold no text to learn from")

    spans = table["spans"].combine_chunks()
    char_offsets = _code_point_offsets(data)
    text_starts = np.searchsorted(char_offsets, offsets)[
        pc.list_parent_indices(spans).to_numpy()
    ]
    start_tokens, end_tokens = (
        np.searchsorted(
            tokens.starts,
            char_offsets[text_starts + spans.flatten().field(bound).to_numpy()],
        )
        for bound in ("start", "end")
    )
    tags = np.full(len(tokens.starts), OUTSIDE)
    tags[expand_ranges(start_tokens, end_tokens - start_tokens)] = INSIDE
    tags[start_tokens[end_tokens > start_tokens]] = BEGIN

    counts = pa.Table.from_struct_array(pc.value_counts(tokens.lowered)).sort_by(
        [("counts", "descending")]
    )
    lexicon = counts.filter(pc.field("counts") >= _LEXICON_MIN_COUNT)["values"][
        :_LEXICON_SIZE
    ].combine_chunks()
    features, feature_count = extract_token_features(data, tokens, lexicon)
    return SecretTagger(
        lexicon, *fit_crf(features, tags, tokens.offsets, feature_count)
    )


def find_secret_spans(
    spark: SparkSession,
    tagger: SecretTagger,
    text: Column | str,
    whole_matches: bool = False,
) -> Column:
    """Return the secrets in the full text as an array of `kind`, `start` and `end` (code points, end exclusive).

    `kind` is a key of `BASE_PATTERNS`, or `tagged` for model predictions. Pattern matches are leftmost and do
    not overlap within a kind. Spans are sorted by start, then by kind. Null and empty texts have no spans.

    An assignment's span covers only its value. With `whole_matches` it covers the full match, including the name.
    """
    broadcast_tagger = spark.sparkContext.broadcast(tuple(tagger))

    def scan_batch(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        spans_by_kind = [
            *_find_pattern_spans(data, offsets, whole_matches),
            _predict_spans(data, offsets, SecretTagger(*broadcast_tagger.value)),
        ]
        spans = np.concatenate(spans_by_kind)
        kinds = np.repeat(
            np.arange(len(spans_by_kind)),
            [len(kind_spans) for kind_spans in spans_by_kind],
        )
        order = np.argsort(spans[:, 0], kind="stable")
        rows = np.searchsorted(offsets, spans[order, 0], "right") - 1
        char_offsets = _code_point_offsets(data)
        starts, ends = np.searchsorted(char_offsets, spans[order].T) - np.searchsorted(
            char_offsets, offsets[rows]
        )
        fields = [pa.array(_KINDS).take(kinds[order]), starts, ends]
        return group_values_by_row(
            rows,
            pa.StructArray.from_arrays(fields, ["kind", "start", "end"]),
            len(offsets) - 1,
        )

    return map_texts(
        text, scan_batch, "array<struct<kind: string, start: long, end: long>>", 1 << 19
    )


def scan_secrets(
    docs: DataFrame,
    tagger: SecretTagger,
    text_col: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace a `secrets` column using `find_secret_spans`. All rows are preserved, including duplicates."""
    return docs.withColumn(
        "secrets", find_secret_spans(docs.sparkSession, tagger, text_col, whole_matches)
    )


def _predict_spans(
    data: np.ndarray, offsets: np.ndarray, tagger: SecretTagger
) -> np.ndarray:
    tokens = tokenize(data, offsets)
    if not len(tokens.starts):
        return np.zeros((0, 2), np.int64)
    features, _ = extract_token_features(data, tokens, tagger.lexicon)
    emissions = LinearChainCRF(tagger.weights, tagger.transitions).emissions(features)
    tags = viterbi(emissions, tokens.offsets, tagger.transitions)
    is_span_end = (tags != OUTSIDE) & (np.append(tags[1:], OUTSIDE) != INSIDE)
    return np.column_stack((tokens.starts[tags == BEGIN], tokens.ends[is_span_end]))


def _find_pattern_spans(
    data: np.ndarray, offsets: np.ndarray, whole_matches: bool
) -> list[np.ndarray]:
    """Return the byte ranges matched by each base pattern. Prefilters texts with Arrow, which is faster than `re`."""
    texts = as_binary(data, offsets)
    spans_by_kind = []
    for pattern, min_length in BASE_PATTERNS.values():
        rows = np.flatnonzero(
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
        )
        compiled = re.compile(pattern.encode())
        matches = (
            match
            for row in rows
            for match in compiled.finditer(data, offsets[row], offsets[row + 1])
        )
        secret_group = compiled.groups
        valid_matches = (
            match
            for match in matches
            if match.end(secret_group) - match.start(secret_group) >= min_length
        )
        spans_by_kind.append(
            np.array(
                [
                    match.span(0 if whole_matches else secret_group)
                    for match in valid_matches
                ],
                np.int64,
            ).reshape(-1, 2)
        )
    return spans_by_kind


def _code_point_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 code point, followed by the total length."""
    return np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
