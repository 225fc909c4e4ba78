from itertools import product

import numpy as np
import pytest

from keyfold.llm.crf import INSIDE, OUTSIDE, forward_backward, viterbi
from keyfold.llm.secret_examples import generate_synthetic_examples
from keyfold.llm.secret_scan import TAGGED, fit_tagger, scan_secrets
from tests.llm.brute_force import find_base_secrets
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_dicts,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)

# All credentials in this file are synthetic test data.
HEX = "0123456789abcdef9a8b7c6d5e4f3a2b"
BASE_CASES = [
    f"é😀 token = \"{HEX}\" and API_KEY:'short' PassWord\":  'hunter2=x'",
    f"secret=token=abcdefgh AKIA{'Q7' * 8} AKIA{'Q' * 15} x{HEX[:24]}x {HEX[:23]} {HEX.upper()}",
    f"apikey=AKIA{'Z9' * 9} toKen=abcdefgh passwd\t=abcdefgh token=abc token=abcdef",
    HEX[:12],
    HEX[12:],
]
EXTENDED_CASES = [
    ("curl -H Authorization: Bearer {} to call it", "Zk3vQ9xLm2Pw8RtY5nBc7HdJ4sGf"),
    ("I pasted {} here by mistake", "ghp_" + "x7Kq2LmZ9vB4nR8tW1cY6dF3hJ5sP0aE"),
    ("host: localhost\npwd: Tiger2031!\nport: 5432", "Tiger2031!"),
]


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(
        generate_synthetic_examples(
            make_documents_df(spark, [generate_text(n, 40) for n in range(3000)])
        )
    )


def path_scores(emissions, transitions):
    paths = np.array(list(product(range(3), repeat=len(emissions))))
    padded_paths = np.pad(paths, ((0, 0), (1, 1)), constant_values=OUTSIDE)
    transition_scores = transitions[padded_paths[:, :-1], padded_paths[:, 1:]].sum(
        axis=1
    )
    return (
        paths,
        emissions[np.arange(len(emissions)), paths].sum(axis=1) + transition_scores,
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    transitions = rng.normal(size=(3, 3))
    offsets = np.cumsum([0, *rng.integers(0, 7, 30)])
    transitions[OUTSIDE, INSIDE] = -200
    emissions = rng.normal(size=(offsets[-1], 3)) * rng.choice([1, 8], (offsets[-1], 1))
    tags = viterbi(emissions, offsets, transitions)
    for start, end in zip(offsets, offsets[1:]):
        if end > start:
            paths, scores = path_scores(emissions[start:end], transitions)
            assert list(tags[start:end]) == list(paths[scores.argmax()])


def test_forward_backward_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    marginals, transition_counts = forward_backward(
        emissions, [np.array([0, 3]), np.array([1, 4]), np.array([2])], transitions
    )
    for sequence in (slice(0, 3), slice(3, 5)):
        paths, scores = path_scores(emissions[sequence], transitions)
        assert marginals[sequence] == pytest.approx(
            np.average(np.eye(3)[paths], 0, np.exp(scores))
        )
    assert transition_counts.sum() == pytest.approx(7)


def test_exact_span_precision_and_recall_on_held_out_secrets(spark, tagger):
    held_out_df = generate_synthetic_examples(
        make_documents_df(
            spark, [generate_text(-n, 40) + " unseen" for n in range(500)]
        ),
        500,
    )
    expected, predicted = set(), set()
    for row in collect_dicts(scan_secrets(held_out_df, tagger)):
        expected |= {(row["text"], span["start"], span["end"]) for span in row["spans"]}
        predicted |= {
            (row["text"], span["start"], span["end"])
            for span in row["secrets"]
            if span["kind"] == TAGGED
        }
    assert len(expected & predicted) >= 0.93 * max(len(expected), len(predicted))


def test_tagger_detects_secrets_missed_by_patterns_without_false_positives(
    spark, tagger
):
    texts = [template.format(secret) for template, secret in EXTENDED_CASES]
    texts += [
        generate_text("clean", 20_000),
        "Keep your password safe.",
        f"commit {HEX}",
        *EDGE_CASE_TEXTS,
    ]
    spans_by_id = collect_by_id(
        scan_secrets(make_documents_df(spark, texts), tagger), "secrets"
    )
    tagged = [
        text[s["start"] : s["end"]]
        for n, text in enumerate(texts)
        for s in spans_by_id[n]
        if s["kind"] == TAGGED
    ]
    assert tagged == [secret for _, secret in EXTENDED_CASES]


def test_base_spans_match_reference_code_point_offsets(spark, tagger):
    docs = with_clashing_columns(
        make_documents_df(spark, BASE_CASES + EDGE_CASE_TEXTS)
    ).coalesce(1)
    rows = collect_dicts(scan_secrets(docs.union(docs), tagger))
    assert len(rows) == 2 * len(BASE_CASES + EDGE_CASE_TEXTS)
    for row in rows:
        assert [
            tuple(span.values()) for span in row["secrets"] if span["kind"] != TAGGED
        ] == find_base_secrets(row["text"])


def test_training_and_scanning_handle_empty_corpus(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        scan_secrets(
            empty_df, fit_tagger(generate_synthetic_examples(empty_df, 200))
        ).collect()
        == []
    )
