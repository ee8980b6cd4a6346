"""Cumulative-link ordinal regression (McCullagh 1980) and an L-BFGS optimizer for fitting it.

Given ascending thresholds, the probability of grade k or higher is
`sigmoid(score - thresholds[k - 1])`. Grades are 0-based in this module.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 10


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade >= k) for each score and each grade k."""
    return _sigmoid(scores[:, None] - np.append(-np.inf, thresholds))


def nll_and_gradients(
    scores: np.ndarray, grades: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log-likelihood and its gradients w.r.t. the scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_margin = scores - edges[grades]
    upper_margin = edges[grades + 1] - scores
    # P(grade) = sigmoid(lower_margin) * sigmoid(upper_margin) * gap_factor, avoiding cancellation.
    gap_factor = -np.expm1(-np.diff(edges))[grades]
    loss = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(gap_factor)
    ).sum()
    p_below = _sigmoid(-lower_margin)
    p_above = _sigmoid(-upper_margin)
    gap_term = 1 / gap_factor - 1
    edge_grad = np.bincount(grades, p_below + gap_term, len(edges))
    edge_grad -= np.bincount(grades + 1, p_above + gap_term, len(edges))
    return float(loss), p_above - p_below, edge_grad[1:-1]


def ordered_thresholds(params: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to thresholds: the first value, then softplus increments."""
    return np.cumsum(np.append(params[:1], np.logaddexp(0, params[1:])))


def backprop_thresholds(params: np.ndarray, threshold_grad: np.ndarray) -> np.ndarray:
    """Backpropagate the threshold gradient through `ordered_thresholds`."""
    return np.cumsum(threshold_grad[::-1])[::-1] * np.append(1, _sigmoid(params[1:]))


def init_threshold_params(counts: np.ndarray) -> np.ndarray:
    """Return `ordered_thresholds` parameters that reproduce these grade frequencies at score 0."""
    cumulative_counts = np.cumsum(counts)[:-1]
    thresholds = np.log(cumulative_counts / (counts.sum() - cumulative_counts))
    return np.append(thresholds[:1], np.log(np.expm1(np.diff(thresholds))))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_evaluations: int,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Run L-BFGS until a step improves the loss by at most `tolerance` times the initial loss."""
    loss, grad = objective(params)
    min_improvement = tolerance * loss
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    step = -grad / max(np.linalg.norm(grad), 1)
    for _ in range(max_evaluations):
        new_loss, new_grad = objective(params + step)
        if not new_loss <= loss + 1e-4 * (grad @ step):
            step = step / 4
            continue
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        improvement = loss - new_loss
        params = params + step
        loss = new_loss
        grad = new_grad
        if improvement <= min_improvement:
            break
        step = -_apply_inverse_hessian(grad, history)
    return params


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply a gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append((step @ grad) / (step @ grad_diff))
        grad = grad - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        grad = grad * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        grad = grad + (alpha - (grad_diff @ grad) / (step @ grad_diff)) * step
    return grad


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
