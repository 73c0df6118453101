"""A binary linear-chain conditional random field (CRF), vectorised across sequences.

See Lafferty, McCallum and Pereira (2001), "Conditional Random Fields".
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from gridomen.llm.arrays import lengths_to_offsets, segment_ids

FeatureSequence = list[list[str]]


@dataclass(frozen=True)
class ChainModel:
    """A CRF model: feature weights for the positive label and transition scores between labels."""

    weights: dict[str, float]
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        sequences: list[FeatureSequence],
        labels: list[bool],
        l2_penalty: float = 1.0,
    ) -> "ChainModel":
        """Maximise the L2-regularised conditional likelihood. ``labels`` is flattened across sequences."""
        items = [item for sequence in sequences for item in sequence]
        feature_names = sorted({name for item in items for name in item})
        feature_to_id = {name: index for index, name in enumerate(feature_names)}
        feature_ids = np.array(
            [feature_to_id[name] for item in items for name in sorted(item)], np.int64
        )
        item_ids = segment_ids(np.array([len(item) for item in items], np.int64))
        steps = _TimeSteps(sequences)
        targets = np.array(labels, np.int64)
        observed_transitions = np.bincount(
            2 * targets[steps.later - 1] + targets[steps.later], minlength=4
        )

        def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = np.bincount(item_ids, params[4:][feature_ids], len(items))
            log_partition, probs, expected_transitions = steps.marginals(
                scores, params[:4].reshape(2, 2)
            )
            loss = log_partition - scores @ targets - params[:4] @ observed_transitions
            gradient = np.append(
                expected_transitions - observed_transitions,
                np.bincount(
                    feature_ids, (probs - targets)[item_ids], len(feature_names)
                ),
            )
            return (
                loss + l2_penalty * params @ params / 2,
                gradient + l2_penalty * params,
            )

        fitted_params = _minimise_lbfgs(
            compute_loss_and_gradient, np.zeros(4 + len(feature_names))
        )
        return cls(
            dict(zip(feature_names, fitted_params[4:].tolist())),
            fitted_params[:4].reshape(2, 2),
        )

    def decode(self, sequences: list[FeatureSequence]) -> np.ndarray:
        """Return the most likely labels by Viterbi decoding, flattened across sequences. Ties resolve to False."""
        get_weight = self.weights.get
        scores = [
            sum([get_weight(name, 0.0) for name in item])
            for sequence in sequences
            for item in sequence
        ]
        steps = _TimeSteps(sequences)
        best_scores = np.outer(scores, [0.0, 1.0])
        backpointers = np.zeros(best_scores.shape, np.int64)
        for indices in steps.columns:
            path_scores = best_scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(steps.columns):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels.astype(bool)


class _TimeSteps:
    """Flat item indices by time step: ``columns[n]`` indexes item ``n + 1`` of every sequence that has one."""

    def __init__(self, sequences: list[FeatureSequence]) -> None:
        self.lengths = np.array(
            [len(sequence) for sequence in sequences if sequence], np.int64
        )
        offsets = lengths_to_offsets(self.lengths)
        self.lasts, self.columns = offsets[1:] - 1, []
        indices, last_indices = offsets[:-1], self.lasts
        while (has_next := indices < last_indices).any():
            indices = indices[has_next] + 1
            last_indices = last_indices[has_next]
            self.columns.append(indices)
        self.later = np.concatenate([indices[:0], *self.columns])

    def marginals(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Run forward-backward. Return the log partition function, per-item P(True) and expected transition counts."""
        emissions = np.outer(scores, [0.0, 1.0])
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for indices in self.columns:
            forward[indices] += np.logaddexp.reduce(
                forward[indices - 1, :, None] + transitions, axis=1
            )
        for indices in reversed(self.columns):
            backward[indices - 1] = np.logaddexp.reduce(
                transitions + (emissions[indices] + backward[indices])[:, None], axis=2
            )
        log_partitions = np.logaddexp.reduce(forward[self.lasts], axis=1)
        backward -= np.repeat(log_partitions, self.lengths)[:, None]
        pair_log_probs = (
            forward[self.later - 1, :, None]
            + transitions
            + (emissions + backward)[self.later, None]
        )
        return (
            log_partitions.sum(),
            np.exp(forward + backward)[:, 1],
            np.exp(pair_log_probs).sum(axis=0).ravel(),
        )


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, max_iterations: int = 100
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=20)
    for _ in range(max_iterations):
        if np.linalg.norm(gradient) <= 1e-3 * max(1.0, np.linalg.norm(params)):
            break
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        step, grad_delta = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        if direction @ (trial[1] - gradient) <= 0:
            break
        history.append((direction, trial[1] - gradient))
        params, (loss, gradient) = params + direction, trial
    return params
