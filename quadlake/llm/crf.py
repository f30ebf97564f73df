"""A linear-chain conditional random field, vectorized over batches of sequences.

Sequences are sorted by length and interleaved in time-major order, so time step ``t`` of the batch
is one slice and each Viterbi or forward-backward step takes a few array operations. Each token is
represented by its type, a row of feature hashes in ``kinds``. Its emission score for a label sums
the weights of its own features and those of up to ``CONTEXT_RADIUS`` tokens on either side.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from quadlake.llm import arrays

CONTEXT_RADIUS = 2

_FORBIDDEN_SCORE = -1e4


@dataclass(frozen=True)
class Sequences:
    """Tokens as indices into ``kinds``, split at ``offsets``. The last token type is padding."""

    kinds: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray

    def interleaved(self) -> tuple[np.ndarray, list[int], np.ndarray]:
        """Return time-major token indices, time step offsets and each token's context window."""
        lengths = np.diff(self.offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        step_offsets = arrays.lengths_to_offsets(batch_sizes)
        sequence_ids = longest_first[
            arrays.ranges(np.zeros_like(batch_sizes), batch_sizes)
        ]
        order = self.offsets[sequence_ids] + arrays.offsets_to_segment_ids(step_offsets)
        padded = np.insert(
            self.tokens, np.repeat(self.offsets, CONTEXT_RADIUS), len(self.kinds) - 1
        )
        window_starts = order + CONTEXT_RADIUS * sequence_ids
        contexts = np.stack(
            [
                padded[position:].take(window_starts)
                for position in range(2 * CONTEXT_RADIUS + 1)
            ]
        )
        return order, step_offsets.tolist(), contexts


@dataclass(frozen=True)
class Crf:
    """Parameters of a linear-chain CRF.

    ``weights`` is indexed by window position, feature and label; unknown features map to index 0.
    ``transitions`` is indexed by label and next label. Sequences start with a transition from label 0.
    """

    features: arrays.HashTable
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, token_types: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """Compute the emission score of each token for each label."""
        type_scores = self.weights[
            :, self.features.get(token_types.ravel()).reshape(token_types.shape)
        ].sum(2)
        return sum(
            scores.take(type_ids, axis=0)
            for scores, type_ids in zip(type_scores, contexts)
        )

    def decode(self, sequences: Sequences, label_zero_bias: float = 0.0) -> np.ndarray:
        """Return each token's label on its sequence's best path, using Viterbi decoding.

        ``label_zero_bias`` is added to every token's score for label 0, trading recall for precision.
        """
        order, step_offsets, contexts = sequences.interleaved()
        scores = np.ascontiguousarray(self.emissions(sequences.kinds, contexts).T)
        scores[0] += label_zero_bias
        transitions = self.transitions[:, :, None]
        for step, (start, end) in enumerate(pairwise(step_offsets)):
            if step:
                prev_scores = scores[
                    :,
                    None,
                    step_offsets[step - 1] : step_offsets[step - 1] + end - start,
                ]
                scores[:, start:end] += (prev_scores + transitions).max(
                    axis=0
                ) - prev_scores[0]
            else:
                scores[:, start:end] += transitions[0]
        labels = np.zeros(len(order), np.int64)
        next_labels = np.zeros(0, np.int64)
        for end, start in pairwise(reversed(step_offsets)):
            scores[:, start : start + len(next_labels)] += self.transitions.take(
                next_labels, axis=1
            )
            labels[order[start:end]] = next_labels = scores[:, start:end].argmax(axis=0)
        return labels


def fit(
    sequences: Sequences,
    labels: np.ndarray,
    allowed_transitions: np.ndarray,
    l2: float = 0.05,
    num_iterations: int = 120,
) -> Crf:
    """Maximize the L2-regularized log-likelihood of ``labels`` with full-batch AdaGrad.

    ``allowed_transitions`` is a mask of valid label transitions. The objective also includes a
    per-token likelihood based on emissions alone, so a label continues only while the emissions
    support it, even in sequences far longer than any training example. With no training tokens,
    the model always predicts label 0.
    """
    hashes, feature_ids = np.unique(sequences.kinds, return_inverse=True)
    model = Crf(
        arrays.HashTable(hashes, np.arange(1, len(hashes) + 1), 0),
        np.zeros(
            (2 * CONTEXT_RADIUS + 1, len(hashes) + 1, len(allowed_transitions)),
            np.float32,
        ),
        np.where(allowed_transitions, 0, _FORBIDDEN_SCORE).astype(np.float32),
    )
    order, step_offsets, contexts = sequences.interleaved()
    prev_labels = np.roll(labels, 1)
    prev_labels[sequences.offsets[:-1][np.diff(sequences.offsets) > 0]] = 0
    observed_transitions = np.zeros(allowed_transitions.shape)
    np.add.at(observed_transitions, (prev_labels, labels), 1)
    squared_grad_sums = [
        np.ones(model.weights.shape),
        np.ones(allowed_transitions.shape),
    ]
    for _ in range(num_iterations if len(order) else 0):
        emissions = model.emissions(sequences.kinds, contexts)
        errors, expected_transitions = compute_marginals(
            emissions, model.transitions, step_offsets
        )
        errors += arrays.softmax(emissions)
        errors[np.arange(len(order)), labels[order]] -= 2
        type_gradients = (
            _sum_by_group(type_ids, errors, len(sequences.kinds))
            for type_ids in contexts
        )
        feature_gradients = [
            _sum_by_group(
                feature_ids.ravel() + 1,
                np.repeat(type_gradient, feature_ids.shape[1], 0),
                len(hashes) + 1,
            )
            for type_gradient in type_gradients
        ]
        gradients = (
            np.stack(feature_gradients) + l2 * model.weights,
            (expected_transitions - observed_transitions + l2 * model.transitions)
            * allowed_transitions,
        )
        for params, gradient, squared_grad_sum in zip(
            (model.weights, model.transitions), gradients, squared_grad_sums
        ):
            squared_grad_sum += gradient**2
            params -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return model


def compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, step_offsets: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts using forward-backward."""
    potentials = np.exp(
        (emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64)
    )
    transition_potentials = np.exp(transitions.astype(np.float64))
    forward = np.empty_like(potentials)
    prev_forward = np.zeros_like(potentials)
    prev_forward[: step_offsets[1], 0] = 1
    for step, (start, end) in enumerate(pairwise(step_offsets)):
        if step:
            prev_forward[start:end] = forward[step_offsets[step - 1] :][: end - start]
        predicted = prev_forward[start:end] @ transition_potentials
        potentials[start:end] /= (predicted * potentials[start:end]).sum(
            axis=1, keepdims=True
        )
        forward[start:end] = predicted * potentials[start:end]
    backward = np.ones_like(potentials)
    for step in range(len(step_offsets) - 2, 0, -1):
        weighted_backward = (
            potentials[step_offsets[step] : step_offsets[step + 1]]
            * backward[step_offsets[step] : step_offsets[step + 1]]
        )
        backward[step_offsets[step - 1] :][: len(weighted_backward)] = (
            weighted_backward @ transition_potentials.T
        )
    return forward * backward, transition_potentials * (
        prev_forward.T @ (potentials * backward)
    )


def _sum_by_group(
    group_ids: np.ndarray, rows: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in rows.T]
    )
