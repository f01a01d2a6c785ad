"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from typing import NamedTuple

import numpy as np

from stayput.llm.adam import minimize

STEPS, RATE, WEIGHT_DECAY = 200, 0.2, 1e-4


class ChainCrf(NamedTuple):
    """A CRF with emission score ``features @ weights`` for label 1 and transition scores ``transitions[a, b]``.

    Sequences are concatenated along the rows of ``features``; ``is_first`` marks the start of each sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties resolve to label 0.

        With two labels, it is enough to track the score margin of the best path ending in 1 over that ending in 0.
        """
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        margins = (features @ self.weights).tolist()
        start_flags = is_first.tolist()
        for i, is_start in enumerate(start_flags):
            if not is_start:
                prev_margin = margins[i - 1]
                margins[i] += max(trans_01, prev_margin + trans_11) - max(
                    trans_00, prev_margin + trans_10
                )

        labels, threshold = [], 0.0
        for margin, is_start in zip(reversed(margins), reversed(start_flags)):
            labels.append(margin > threshold)
            threshold = (
                0.0
                if is_start
                else trans_01 - trans_11 if labels[-1] else trans_00 - trans_10
            )
        return np.array(labels[::-1], bool)

    def expectations(
        self, features: np.ndarray, is_first: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward to get each item's marginal probability of label 1 and expected transition counts."""
        indices = np.arange(len(features))
        timesteps = indices - np.maximum.accumulate(indices * is_first)
        rows_by_timestep = np.split(
            np.argsort(timesteps, kind="stable"), np.cumsum(np.bincount(timesteps))[:-1]
        )[1:]
        emissions = np.column_stack([np.zeros(len(indices)), features @ self.weights])
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for rows in rows_by_timestep:
            forward[rows] += np.logaddexp.reduce(
                forward[rows - 1, :, None] + self.transitions, axis=1
            )
        for rows in reversed(rows_by_timestep):
            suffix_scores = emissions[rows] + backward[rows]
            backward[rows - 1] = np.logaddexp.reduce(
                self.transitions + suffix_scores[:, None, :], axis=2
            )

        log_z = np.logaddexp.reduce(forward + backward, axis=1, keepdims=True)
        next_idx = indices[~is_first]
        pair_logp = (
            forward[next_idx - 1, :, None]
            + self.transitions
            + (emissions + backward - log_z)[next_idx, None, :]
        )
        return np.exp(forward + backward - log_z)[:, 1], np.exp(pair_logp).sum(axis=0)


def fit_chain_crf(
    features: np.ndarray, is_first: np.ndarray, labels: np.ndarray
) -> ChainCrf:
    """Fit a CRF by maximising the conditional likelihood of the labels. Empty input yields all-zero weights."""
    init_params = np.zeros(features.shape[1]), np.zeros((2, 2))
    if not len(labels):
        return ChainCrf(*init_params)
    next_idx = np.flatnonzero(~is_first)
    observed_counts = np.bincount(
        2 * labels[next_idx - 1] + labels[next_idx], minlength=4
    ).reshape(2, 2)

    def compute_gradients(
        weights: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        marginals, expected_counts = ChainCrf(weights, transitions).expectations(
            features, is_first
        )
        return (
            (marginals - labels) @ features / len(labels) + WEIGHT_DECAY * weights,
            (expected_counts - observed_counts) / len(labels)
            + WEIGHT_DECAY * transitions,
        )

    return ChainCrf(*minimize(compute_gradients, init_params, STEPS, RATE))
