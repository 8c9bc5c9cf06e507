"""Ordinal regression with the cumulative logit link: ``P(grade > k) = sigmoid(score - threshold[k])``."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from starmill.llm.arrays import offsets_to_parent_indices


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Row ``i`` holds the entries in ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(
            offsets_to_parent_indices(self.bounds),
            self.values * weights[self.columns],
            len(self.bounds) - 1,
        )

    def weighted_sum(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the sum of the rows, weighted by ``row_weights``."""
        return np.bincount(
            self.columns,
            self.values * np.repeat(row_weights, np.diff(self.bounds)),
            n_columns,
        )


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(grade >= k)`` for each score, from 1 for the lowest grade to a trailing 0 past the highest."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    return 0.5 + 0.5 * np.tanh((scores[:, None] - cutpoints) / 2)


def fit_cumulative_link(
    blocks: Sequence[SparseRows],
    labels: np.ndarray,
    n_columns: int,
    ridge: float,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit shared weights and thresholds by maximum likelihood. ``labels`` must be consecutive integers from 0.

    The thresholds are parameterized as the first threshold and the log of each gap, which keeps them ordered. Rows
    are processed in blocks, so working memory scales with the largest block.
    """
    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    init_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    row_indices = np.arange(len(labels))
    block_ends = np.cumsum([len(block.bounds) - 1 for block in blocks])

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:n_columns], np.cumsum(
            [params[n_columns], *np.exp(params[n_columns + 1 :])]
        )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(params)
        tail_probs = tail_probabilities(
            np.concatenate([block.times(weights) for block in blocks]), thresholds
        )
        p_at_least = tail_probs[row_indices, labels]
        p_above = tail_probs[row_indices, labels + 1]
        likelihood = np.maximum(p_at_least - p_above, 1e-300)
        score_grads = np.split(p_at_least + p_above - 1, block_ends)
        weight_grad = ridge * weights + sum(
            block.weighted_sum(grad, n_columns)
            for block, grad in zip(blocks, score_grads)
        )
        upper_grade_term = np.bincount(
            labels, p_at_least * (1 - p_at_least) / likelihood
        )[1:]
        lower_grade_term = np.bincount(labels, p_above * (1 - p_above) / likelihood)[
            :-1
        ]
        gap_grad = np.cumsum((upper_grade_term - lower_grade_term)[::-1])[
            ::-1
        ] * np.append(1.0, np.diff(thresholds))
        return ridge * (weights @ weights) / 2 - np.log(
            likelihood
        ).sum(), np.concatenate([weight_grad, gap_grad])

    return unpack(
        _minimize_lbfgs(
            loss_and_grad,
            np.concatenate(
                [
                    np.zeros(n_columns),
                    init_thresholds[:1],
                    np.log(np.diff(init_thresholds)),
                ]
            ),
            max_steps,
        )
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params = params + step
        improvement = loss - trial[0]
        loss, gradient = trial
        if improvement <= 1e-4 * loss:
            break
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append((step @ result) / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - (grad_diff @ result) / (step @ grad_diff)) * step
    return result
