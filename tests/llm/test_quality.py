import numpy as np
import pytest

from keyfold.llm.quality import (
    SIMILARITY_EXPONENT,
    QualityModel,
    fit_quality_model,
    filter_by_quality,
    quality_score,
    compute_knn_scores,
)
from keyfold.runtime import create_local_df
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_dicts,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

# Synthetic low-quality text: every fourth document is deliberately corrupted by one of these transforms.
NOISE_TRANSFORMS = (
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: text.replace(" ", " | "),
    lambda text: " ".join(word for word in text.split()[:8] for _ in range(12)),
)
TEXTS = [
    (
        NOISE_TRANSFORMS[n % 3](generate_text(n, 90))
        if n % 4 == 0
        else generate_text(n, 20 + n)
    )
    for n in range(240)
]
LABELS = [(n, int(n % 4 != 0)) for n in range(120)]


def labels(spark, rows=LABELS):
    return create_local_df(spark, rows, "doc_id long, quality int")


def scores(docs, model):
    return collect_by_id(
        docs.withColumn("score", quality_score(docs.sparkSession, model, "text")),
        "score",
    )


def test_quality_filter_generalizes_to_unlabelled_documents(spark):
    docs = with_clashing_columns(make_documents_df(spark, TEXTS))
    filtered_df = filter_by_quality(
        docs.union(docs),
        fit_quality_model(docs.union(docs), with_clashing_columns(labels(spark))),
    )
    assert filtered_df.columns == docs.columns
    assert sorted(row["doc_id"] for row in collect_dicts(filtered_df)) == sorted(
        [n for n in range(240) if n % 4] * 2
    )


def test_knn_scores_match_brute_force_including_ties():
    rng = np.random.default_rng(0)
    examples, query_vectors = (
        np.float32(rng.integers(-4, 5, (num_rows, 3)) / 8) for num_rows in (300, 5000)
    )
    model = QualityModel(np.eye(3), examples, rng.integers(0, 2, 300).astype(float))
    for vector, score in zip(
        query_vectors, compute_knn_scores(query_vectors, model, 7)
    ):
        cosines = examples.astype(float) @ vector
        weights = np.where(
            (cosines >= np.sort(cosines)[-7]) & (cosines > 0),
            cosines**SIMILARITY_EXPONENT,
            0,
        )
        assert score == pytest.approx(
            weights @ model.labels / weights.sum()
            if weights.any()
            else model.labels.mean()
        )


def test_score_depends_only_on_text_and_sample_size_is_capped(spark):
    docs = make_documents_df(spark, TEXTS + EDGE_CASE_TEXTS)
    model = fit_quality_model(
        docs, labels(spark, [*LABELS, (1, None), (None, 0), (9999, 0)]), max_examples=50
    )
    actual = scores(docs, model)
    assert len(model.labels) == 50 and actual == scores(docs.repartition(7), model)
    assert (
        all(0 <= score <= 1 for score in actual.values()) and actual[240] == actual[241]
    )


def test_without_labels_or_documents(spark):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    assert set(scores(docs, fit_quality_model(docs, labels(spark, []))).values()) == {
        0.5
    }
    assert (
        scores(
            make_documents_df(spark, []),
            fit_quality_model(make_documents_df(spark, []), labels(spark)),
        )
        == {}
    )
