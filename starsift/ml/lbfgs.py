"""L-BFGS optimizer (Liu and Nocedal, 1989) for the linear models, implemented as a coroutine.

It yields the points to evaluate instead of calling a loss function, so the caller can advance
many optimizations with one pass over the data.
"""

from collections import deque
from collections.abc import Callable, Generator
from typing import NamedTuple

import numpy as np

_MEMORY = 10
_SUFFICIENT_DECREASE = 1e-4
_MAX_BACKTRACKS = 30
_MIN_SETTLING_STEPS = 10

Preconditioner = Callable[[np.ndarray], np.ndarray]


class Solution(NamedTuple):
    """An optimization result, with a guaranteed `lower_bound` on the minimum.

    `stopped_by` is 'bound' (within tolerance of the lower bound), 'settled' (the objective
    plateaued), 'limit' (reached the iteration limit) or 'stalled' (found no descent step).
    """

    point: np.ndarray
    objective: float
    lower_bound: float
    iterations: int
    stopped_by: str

    @property
    def converged(self) -> bool:
        return self.stopped_by in ("bound", "settled")

    @property
    def proven_gap(self) -> float:
        """An upper bound on the relative optimality gap."""
        return (
            max(0.0, 1 - self.lower_bound / self.objective) if self.objective else 0.0
        )


Search = Generator[np.ndarray, tuple[float, np.ndarray], Solution]


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS threads, which cost more than they save at this size."""
    return float(np.einsum("i,i", left, right))


def minimize(
    size: int, precondition: Preconditioner, max_iterations: int, tolerance: float
) -> Search:
    """Minimize |w|^2/2 + loss(w) from w = 0. Yields points; send back (loss, gradient) for each.

    Stops when the objective is within relative `tolerance` of a lower bound on the minimum, which
    holds for any convex loss. The bound relies only on the L2 penalty, so it is loose when the loss
    over millions of rows dominates. The optimizer therefore also stops when the objective plateaus.
    """
    point = np.zeros(size)
    value, gradient = yield point
    lower_bound, center = _quadratic_lower_bound(point, value, gradient)
    history: deque = deque(maxlen=_MEMORY)
    values = [value]

    def get_convergence_reason() -> str | None:
        if value <= lower_bound * (1 + tolerance):
            return "bound"
        return "settled" if _has_settled(values, tolerance) else None

    stopped_early = True
    for iteration in range(1, max_iterations + 1):
        direction = _compute_search_direction(gradient, history, precondition)
        slope = dot(gradient, direction)
        if slope >= 0:
            break
        # No step can lower a non-negative objective by more than its value.
        step_size = 1.0 if history else min(1.0, value / -slope)
        for _ in range(_MAX_BACKTRACKS):
            trial = point + step_size * direction
            loss, loss_gradient = yield trial
            trial_value = loss + dot(trial, trial) / 2
            trial_gradient = loss_gradient + trial
            if trial_value < value + _SUFFICIENT_DECREASE * step_size * slope:
                break
            backtrack_factor = (
                -slope * step_size / (2 * (trial_value - value - slope * step_size))
            )
            step_size *= min(0.5, max(0.1, backtrack_factor))
        else:
            break

        point_delta = trial - point
        gradient_delta = trial_gradient - gradient
        history.append((point_delta, gradient_delta, dot(point_delta, gradient_delta)))
        point, value, gradient = trial, trial_value, trial_gradient
        lower_bound, center = _best_blend(
            lower_bound, center, *_quadratic_lower_bound(point, value, gradient)
        )
        values.append(value)
        if get_convergence_reason():
            break
    else:
        stopped_early = False
    stopped_by = get_convergence_reason() or (
        _get_stall_reason(values, tolerance) if stopped_early else "limit"
    )
    return Solution(
        point, float(value), max(0.0, float(lower_bound)), iteration, stopped_by
    )


def _get_stall_reason(values: list[float], tolerance: float) -> str:
    """Classify a stall as 'settled' if the objective had plateaued, otherwise as 'stalled'.

    A fast-converging run can reach the precision limit in too few steps for `_has_settled`.
    """
    has_plateaued = len(values) > 2 and values[-3] <= values[-1] * (1 + tolerance / 10)
    return "settled" if has_plateaued else "stalled"


def _has_settled(values: list[float], tolerance: float) -> bool:
    """Check if the relative improvement over the last quarter of steps is within tolerance / 10."""
    window_size = max(_MIN_SETTLING_STEPS, len(values) // 4)
    return len(values) > window_size and values[-1 - window_size] <= values[-1] * (
        1 + tolerance / 10
    )


def _compute_search_direction(
    gradient: np.ndarray, history: deque, precondition: Preconditioner
) -> np.ndarray:
    direction, alphas = -gradient, []
    for point_delta, gradient_delta, curvature in reversed(history):
        alphas.append(dot(point_delta, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    direction = precondition(direction)
    if history:
        _, gradient_delta, curvature = history[-1]
        direction *= curvature / dot(gradient_delta, precondition(gradient_delta))
    for (point_delta, gradient_delta, curvature), alpha in zip(
        history, reversed(alphas)
    ):
        direction += (alpha - dot(gradient_delta, direction) / curvature) * point_delta
    return direction


def _quadratic_lower_bound(
    point: np.ndarray, value: float, gradient: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the minimum and center of the quadratic lower bound implied by the L2 penalty."""
    return value - dot(gradient, gradient) / 2, point - gradient


def _best_blend(
    bound: float, center: np.ndarray, other_bound: float, other_center: np.ndarray
) -> tuple[float, np.ndarray]:
    """Average two quadratic lower bounds to maximize the minimum (Drusvyatskiy et al., 2018)."""
    center_delta = center - other_center
    squared_distance = dot(center_delta, center_delta)
    if squared_distance == 0:
        return max(bound, other_bound), center
    weight = min(1.0, max(0.0, 0.5 + (bound - other_bound) / squared_distance))
    averaged_bound = other_bound + weight * (
        bound - other_bound + (1 - weight) * squared_distance / 2
    )
    return averaged_bound, other_center + weight * center_delta
