"""A k-nearest-neighbour text quality classifier in a latent semantic space.

Each text is represented as a bag of terms: hashed words, word shapes, line endings, repetition rates
and length. A truncated SVD of the labelled texts' TF-IDF matrix defines the space. The labelled
vectors are broadcast, documents are compared with all of them in blocks, and each document's nearest
neighbours vote, weighted by cosine similarity. Scoring requires no shuffle.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, xxhash64

from keyfold.llm.arrays import (
    ASCII_LOWER,
    IS_NON_WHITESPACE,
    as_binary,
    sliding_uint64,
    find_word_boundaries,
    flatten,
    is_run_start,
    offsets_to_segment_ids,
    mix64,
)
from keyfold.llm.spread import map_texts
from keyfold.runtime import HASHED_ROW_BYTES, broadcast_if_small

# Character classes for word shape features. Lowercase letters and all non-ASCII bytes are class 0.
_CHAR_CLASSES = (
    "",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0123456789",
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES)
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        )
        for byte in range(256)
    ]
)

_NUM_WORD_BUCKETS = 512
_NUM_LENGTH_CLASSES = 8
_NUM_TERMS = (
    _NUM_WORD_BUCKETS
    + _NUM_CHAR_CLASSES**3
    + _NUM_CHAR_CLASSES
    + 2
    + _NUM_LENGTH_CLASSES
)

# Votes are weighted by cosine similarity to this power, so distant examples cannot outvote a few close ones of a rare type.
SIMILARITY_EXPONENT = 8
# Coordinates are quantized to multiples of this, so float32 dot products are exact in any summation order.
_QUANTIZATION_STEP = 2.0**-11
_BLOCK_PRODUCTS = 1 << 20


class QualityModel(NamedTuple):
    """The projection from terms into the latent space, plus the training examples' unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    dimensions: int = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityModel:
    """Fit the latent space on at most `max_examples` labelled documents, which also serve as the k-NN examples.

    `max_examples` bounds the data collected (3 kB per example) and broadcast. Examples are sampled by a
    hash of their id, so reruns are deterministic. Labels are 0 or 1. Null labels and labels without a
    matching document are ignored, and multiple labels for the same id are averaged.
    """
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    valid_labels = labels.select(
        col(id_col).alias("id"), col(label_col).cast("double").alias("label")
    ).dropna()
    valid_labels = (
        valid_labels.groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts, "id", "left_semi")
    )
    sampled_labels = valid_labels.orderBy(xxhash64("id"), "id").limit(max_examples)
    examples = texts.join(
        broadcast_if_small(sampled_labels, max_examples * 2 * HASHED_ROW_BYTES), "id"
    )
    examples = examples.withColumn(
        "terms", map_texts("text", _pack_term_features, "binary")
    )
    table = (
        examples.groupBy("id", "label")
        .agg(F.max("terms").alias("terms"))
        .toArrow()
        .sort_by("id")
    )

    term_features = flatten(table["terms"])[0].view(np.float32).reshape(-1, _NUM_TERMS)
    idf = 1 + np.log(
        (1 + len(term_features)) / (1 + np.count_nonzero(term_features, axis=0))
    )
    tfidf = _l2_normalize(term_features * idf)
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, ::-1][:, :dimensions]
    return QualityModel(
        projection, _embed(term_features, projection), table["label"].to_numpy()
    )


def quality_score(
    spark: SparkSession, model: QualityModel, text: Column | str, neighbours: int = 10
) -> Column:
    """Score each full text from 0 to 1 as the similarity-weighted mean label of its nearest examples.

    Examples tied with the k-th neighbour also vote, so the score depends only on the text.
    Null is scored as an empty string. A text with no similar examples gets the mean training label,
    and a model without examples returns 0.5.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def score_batch(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        local_model = QualityModel(*broadcast_model.value)
        return pa.array(
            compute_knn_scores(
                _embed(_compute_term_features(data, offsets), local_model.projection),
                local_model,
                neighbours,
            )
        )

    return map_texts(text, score_batch, "double")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """Return the rows whose `quality_score` is at least `threshold`, preserving all columns and duplicates."""
    return docs.filter(quality_score(docs.sparkSession, model, text_col) >= threshold)


def compute_knn_scores(
    vectors: np.ndarray, model: QualityModel, neighbours: int
) -> np.ndarray:
    """Compute k-NN scores from exact cosine similarities between `vectors` and all examples, in blocks of rows."""
    n_examples = len(model.labels)
    if not n_examples:
        return np.full(len(vectors), 0.5)
    scores = np.full(len(vectors), model.labels.mean())
    kth_index = max(0, n_examples - neighbours)
    block_size = max(1, _BLOCK_PRODUCTS // n_examples)
    for start in range(0, len(vectors), block_size):
        similarities = vectors[start : start + block_size] @ model.vectors.T
        min_similarity = np.maximum(
            np.partition(similarities, kth_index, axis=1)[:, kth_index],
            _QUANTIZATION_STEP**2,
        )
        row_ids, neighbour_ids = np.divmod(
            np.flatnonzero(similarities >= min_similarity[:, None]), n_examples
        )
        weights = (
            similarities[row_ids, neighbour_ids].astype(np.float64)
            ** SIMILARITY_EXPONENT
        )
        total_weights = np.bincount(row_ids, weights, len(similarities))
        positive_weights = np.bincount(
            row_ids, weights * model.labels[neighbour_ids], len(similarities)
        )
        np.divide(
            positive_weights,
            total_weights,
            out=scores[start : start + block_size],
            where=total_weights > 0,
        )
    return scores


def _compute_term_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each text's relative term frequencies, square-root scaled so common terms do not dominate."""
    starts, ends, word_offsets = find_word_boundaries(
        IS_NON_WHITESPACE.take(data), offsets
    )
    n_words = np.diff(word_offsets)
    row_ids = offsets_to_segment_ids(word_offsets)
    lengths = ends - starts
    n_texts = len(n_words)

    def compute_frequencies(
        term_row_ids: np.ndarray, term_ids: np.ndarray, n_terms: int
    ) -> np.ndarray:
        counts = np.bincount(
            term_row_ids * n_terms + term_ids, minlength=n_texts * n_terms
        ).reshape(n_texts, n_terms)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    byte_ngrams = sliding_uint64(ASCII_LOWER.take(data))
    excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    word_hashes = mix64(
        mix64(
            mix64(byte_ngrams[starts] << excess_bits)
            + (byte_ngrams[np.maximum(starts, ends - 8)] << excess_bits)
        )
    )
    first_class, middle_class, last_class = (
        _BYTE_TO_CHAR_CLASS[data[positions]]
        for positions in (starts, starts + lengths // 2, ends - 1)
    )
    ends_line = (ends == offsets[row_ids + 1]) | (
        data[np.minimum(ends, len(data) - 1)] == ord("\n")
    )

    is_same_row = row_ids[1:] == row_ids[:-1]
    repeated_word_rows = row_ids[1:][
        is_same_row & (word_hashes[1:] == word_hashes[:-1])
    ]
    bigram_hashes = (
        (mix64(word_hashes[:-1]) + word_hashes[1:]) >> np.uint64(24)
    ).astype(np.int64)
    bigram_keys = np.sort((row_ids[1:] << 40 | bigram_hashes)[is_same_row])
    repeated_bigram_rows = bigram_keys[~is_run_start(bigram_keys)] >> 40
    repeat_counts = np.column_stack(
        [
            np.bincount(rows, minlength=n_texts)
            for rows in (repeated_word_rows, repeated_bigram_rows)
        ]
    )
    length_class = np.minimum(
        np.ceil(np.log2(n_words + 1) / 2), _NUM_LENGTH_CLASSES - 1
    ).astype(np.int64)

    # Style predicts quality better than topic does, so downweight the word, line ending and length features.
    feature_groups = (
        compute_frequencies(
            row_ids,
            (word_hashes >> np.uint64(32)).astype(np.int64) % _NUM_WORD_BUCKETS,
            _NUM_WORD_BUCKETS,
        )
        / 4,
        compute_frequencies(
            row_ids,
            (first_class * _NUM_CHAR_CLASSES + middle_class) * _NUM_CHAR_CLASSES
            + last_class,
            _NUM_CHAR_CLASSES**3,
        ),
        compute_frequencies(
            row_ids[ends_line], last_class[ends_line], _NUM_CHAR_CLASSES
        )
        / 64,
        repeat_counts / np.maximum(n_words, 1)[:, None],
        compute_frequencies(np.arange(n_texts), length_class, _NUM_LENGTH_CLASSES)
        / 256,
    )
    return np.sqrt(np.hstack(feature_groups), dtype=np.float32)


def _pack_term_features(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return as_binary(
        _compute_term_features(data, offsets).ravel(),
        np.arange(len(offsets)) * _NUM_TERMS,
    ).cast(pa.binary())


def _embed(term_features: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return (
        np.round(_l2_normalize(term_features @ projection) / _QUANTIZATION_STEP)
        * _QUANTIZATION_STEP
    ).astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
