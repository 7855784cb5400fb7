"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001).

A batch consists of a matrix of feature IDs, with one row per position and all chains concatenated,
and the chain lengths. Computation is vectorized across chains, so the number of NumPy steps per
batch equals the length of its longest chain.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.texts import counts_to_offsets, offsets_to_group_ids, concat_ranges

_LBFGS_HISTORY_SIZE = 8


def shift_within_chains(
    values: np.ndarray, lengths: np.ndarray, offset: int, outside: int
) -> np.ndarray:
    """Return the value at `offset` from each position, filling with `outside` past chain boundaries."""
    shifted = np.roll(values, -offset, axis=0)
    bounds = counts_to_offsets(lengths)
    pad_lengths = np.minimum(lengths, abs(offset))
    shifted[
        concat_ranges(
            bounds[:-1] if offset < 0 else bounds[1:] - pad_lengths, pad_lengths
        )
    ] = outside
    return shifted


@dataclass(frozen=True)
class ChainModel:
    """A CRF with emission scores `weights[feature, label]` and `transitions[label, next label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        weights_shape: tuple[int, int],
        l2: float,
        max_iterations: int = 60,
    ) -> "ChainModel":
        """Fit a model by maximising the L2-regularised log-likelihood of `labels`."""
        feature_count, label_count = weights_shape
        steps = _Steps(lengths)
        prev_labels = shift_within_chains(labels, lengths, -1, outside=-1)
        observed_transitions = np.zeros((label_count, label_count))
        np.add.at(
            observed_transitions,
            (prev_labels[prev_labels >= 0], labels[prev_labels >= 0]),
            1,
        )
        # Many positions have identical features, so deduplicate the rows to score and count each once.
        unique_rows, inverse = np.unique(
            features[steps.order], axis=0, return_inverse=True
        )

        def compute_counts(
            label_probs: np.ndarray, transition_counts: np.ndarray
        ) -> np.ndarray:
            counts_by_row = [
                np.bincount(inverse, probs, len(unique_rows)) for probs in label_probs.T
            ]
            counts_by_feature = [
                np.bincount(
                    unique_rows.ravel(),
                    counts.repeat(unique_rows.shape[1]),
                    feature_count,
                )
                for counts in counts_by_row
            ]
            return np.vstack(
                [np.transpose(counts_by_feature), transition_counts]
            ).ravel()

        def build_model(parameters: np.ndarray) -> "ChainModel":
            return cls(*np.split(parameters.reshape(-1, label_count), [feature_count]))

        observed_counts = compute_counts(
            np.eye(label_count)[labels[steps.order]], observed_transitions
        )

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(parameters)
            *expected, log_partition = model._forward_backward(
                model._scores(unique_rows)[inverse], steps
            )
            loss = (
                log_partition
                - parameters @ observed_counts
                + l2 / 2 * parameters @ parameters
            )
            return loss, compute_counts(*expected) - observed_counts + l2 * parameters

        best_parameters = _minimize(
            loss_and_gradient, np.zeros(len(observed_counts)), max_iterations
        )
        return build_model(best_parameters.astype(np.float32))

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the label probabilities at each position, using the forward-backward algorithm."""
        steps = _Steps(lengths)
        return self._forward_backward(self._scores(features)[steps.order], steps)[0][
            steps.places
        ]

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely label sequence for each chain, using the Viterbi algorithm."""
        steps = _Steps(lengths)
        path_scores = np.ascontiguousarray(
            self._scores(features).take(steps.order, axis=0).T
        )
        transitions = self.transitions[:, :, None]
        for prev, curr in steps.links:
            path_scores[:, curr] += (path_scores[:, None, prev] + transitions).max(
                axis=0
            )
        labels = path_scores.argmax(axis=0)
        for prev, curr in reversed(steps.links):
            labels[prev] = (
                path_scores[:, prev] + self.transitions[:, labels[curr]]
            ).argmax(axis=0)
        return labels[steps.places]

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(features), len(self.transitions)), self.weights.dtype)
        for column in features.T:
            scores += self.weights.take(column, axis=0)
        return scores

    def _forward_backward(
        self, scores: np.ndarray, steps: "_Steps"
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the marginals, expected transition counts, and summed log partition functions."""
        max_scores = scores.max(axis=1, keepdims=True)
        emissions = np.exp(scores - max_scores, dtype=np.float64)
        exp_transitions = np.exp(self.transitions, dtype=np.float64)

        scale = emissions.sum(axis=1, keepdims=True)
        forward = emissions / scale
        for prev, curr in steps.links:
            unscaled_forward = forward[prev] @ exp_transitions * emissions[curr]
            scale[curr] = unscaled_forward.sum(axis=1, keepdims=True)
            forward[curr] = unscaled_forward / scale[curr]

        emissions /= scale
        backward = np.ones_like(forward)
        pairwise_sums = np.zeros_like(exp_transitions)
        for prev, curr in reversed(steps.links):
            weighted_backward = emissions[curr] * backward[curr]
            backward[prev] = weighted_backward @ exp_transitions.T
            pairwise_sums += forward[prev].T @ weighted_backward
        return (
            forward * backward,
            pairwise_sums * exp_transitions,
            np.log(scale).sum() + max_scores.sum(),
        )


class _Steps:
    """A time-major batch layout, longest chain first, in which each time step is a contiguous slice.

    `order` permutes positions into this layout and `places` is the inverse permutation. `links`
    holds a (previous, current) pair of slices over the same chains for each step after the first.
    """

    def __init__(self, lengths: np.ndarray):
        chain_offsets = counts_to_offsets(lengths)
        chain_ids = offsets_to_group_ids(chain_offsets)
        time_steps = np.arange(len(chain_ids)) - chain_offsets[chain_ids]
        step_offsets = counts_to_offsets(np.bincount(time_steps))
        self.places = (
            step_offsets[time_steps]
            + np.argsort(np.argsort(-lengths, kind="stable"))[chain_ids]
        )
        self.order = np.empty_like(self.places)
        self.order[self.places] = np.arange(len(chain_ids))
        bounds = step_offsets.tolist()
        self.links = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(bounds, bounds[1:], bounds[2:])
        ]


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    point: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise a strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(point)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        if np.linalg.norm(gradient) < 1e-5 * max(1.0, loss):
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= np.linalg.norm(gradient)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (trial := objective(point + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        if trial[0] >= loss:
            break
        history.append((direction, trial[1] - gradient))
        point, (loss, gradient) = point + direction, trial
    return point
