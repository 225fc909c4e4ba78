"""A linear-chain conditional random field (CRF) for BIO tagging, vectorized over batches of sequences."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from keyfold.llm.arrays import find_word_boundaries

OUTSIDE, BEGIN, INSIDE = range(3)
# Score that rules out the invalid OUTSIDE -> INSIDE transition.
_FORBIDDEN_SCORE = -200.0


class LinearChainCRF(NamedTuple):
    """Per-tag feature weights and tag transition scores. Sequences are implicitly padded with OUTSIDE tags."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Compute emission scores per token and tag, given one array of feature ids per template."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)


def viterbi(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tags for the sequences delimited by `offsets`.

    A token whose OUTSIDE margin exceeds any possible gain from its neighbours is OUTSIDE on every optimal
    path. This prunes nearly all tokens in a corpus, and exact decoding runs only on the remaining spans.
    """
    tags = np.full(len(emissions), OUTSIDE, np.int8)
    margin = emissions[:, OUTSIDE] - np.maximum(
        emissions[:, BEGIN], emissions[:, INSIDE]
    )
    # Retagging a token changes its two transitions, and a third if the next token must then begin a span.
    margin[:-1] -= np.maximum(emissions[1:, INSIDE] - emissions[1:, BEGIN], 0)
    starts, ends, _ = find_word_boundaries(
        margin <= _max_transition_gain(transitions), offsets
    )
    steps = _steps(starts, ends)
    if not steps:
        return tags

    scores = transitions[OUTSIDE] + emissions[steps[0]].astype(np.float64)
    backpointers = []
    for tokens in steps[1:]:
        path_scores = scores[: len(tokens), :, None] + transitions
        backpointers.append(path_scores.argmax(axis=1))
        scores[: len(tokens)] = path_scores.max(axis=1) + emissions[tokens]
    state = (scores + transitions[:, OUTSIDE]).argmax(axis=1)
    for tokens, prev_tags in zip(
        reversed(steps[1:]), reversed(backpointers), strict=True
    ):
        tags[tokens] = state[: len(tokens)]
        state[: len(tokens)] = prev_tags[np.arange(len(tokens)), tags[tokens]]
    tags[steps[0]] = state
    return tags


def fit_crf(
    features: Sequence[np.ndarray],
    tags: np.ndarray,
    offsets: np.ndarray,
    num_features: int,
    num_epochs: int = 40,
) -> LinearChainCRF:
    """Maximise the regularised conditional likelihood of `tags` with Adam, using forward-backward gradients."""
    learning_rate, l2_penalty = 0.25, 0.05
    steps = _steps(offsets[:-1], offsets[1:])
    one_hot_tags = np.eye(3)[tags]
    padded_tags = np.insert(tags, np.unique(offsets), OUTSIDE)
    observed_counts = np.bincount(
        3 * padded_tags[:-1] + padded_tags[1:], minlength=9
    ).reshape(3, 3)
    parameters = np.zeros((num_features + 3, 3))
    model = LinearChainCRF(parameters[:-3], parameters[-3:])
    model.transitions[OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for epoch in range(1, num_epochs + 1):
        marginals, expected_counts = forward_backward(
            model.emissions(features), steps, model.transitions
        )
        gradient = l2_penalty * parameters
        for tag, errors in enumerate(
            np.ascontiguousarray((marginals - one_hot_tags).T)
        ):
            gradient[:-3, tag] += sum(
                np.bincount(feature_ids, errors, num_features)
                for feature_ids in features
            )
        gradient[-3:] += expected_counts - observed_counts
        moment1 = 0.8 * moment1 + 0.2 * gradient
        moment2 = 0.95 * moment2 + 0.05 * gradient**2
        parameters -= (
            learning_rate
            * moment1
            / (1 - 0.8**epoch)
            / (np.sqrt(moment2 / (1 - 0.95**epoch)) + 0.1)
        )
        model.transitions[OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
    return LinearChainCRF(model.weights.astype(np.float32), model.transitions.copy())


def forward_backward(
    emissions: np.ndarray, steps: list[np.ndarray], transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    boundary = np.tile(np.eye(3)[OUTSIDE], (len(steps[0]), 1))
    alphas = [boundary]
    for tokens in steps:
        alphas.append(
            _normalize_rows(
                alphas[-1][: len(tokens)] @ exp_transitions * exp_emissions[tokens]
            )
        )

    marginals = np.zeros_like(exp_emissions)
    expected_counts = np.zeros((3, 3))
    messages = boundary.copy()
    for tokens, alpha in zip(reversed([None, *steps]), reversed(alphas), strict=True):
        next_messages = messages[: len(alpha)]
        beta = next_messages @ exp_transitions.T
        scaled_alpha = alpha / (alpha * beta).sum(axis=1, keepdims=True)
        expected_counts += exp_transitions * (scaled_alpha.T @ next_messages)
        if tokens is not None:
            marginals[tokens] = scaled_alpha * beta
            messages[: len(alpha)] = _normalize_rows(exp_emissions[tokens] * beta)
    return marginals, expected_counts


def _steps(starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Group the token indices of all sequences by time step, longest sequence first."""
    order = np.argsort(starts - ends, kind="stable")
    starts, negated_lengths = starts[order], (starts - ends)[order]
    batch_sizes = np.searchsorted(
        negated_lengths, -np.arange(-negated_lengths.min(initial=0))
    )
    return [starts[:batch_size] + step for step, batch_size in enumerate(batch_sizes)]


def _max_transition_gain(transitions: np.ndarray) -> float:
    """Return the maximum transition score gained by keeping a token in a span instead of tagging it OUTSIDE."""
    prev_tag, tag, next_tag, after_next = np.indices((3, 2, 3, 3))
    tag = tag + 1
    new_next = np.minimum(next_tag, BEGIN)
    span_score = (
        transitions[prev_tag, tag]
        + transitions[tag, next_tag]
        + transitions[next_tag, after_next]
    )
    return (
        span_score
        - transitions[prev_tag, OUTSIDE]
        - transitions[OUTSIDE, new_next]
        - transitions[new_next, after_next]
    ).max()


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
