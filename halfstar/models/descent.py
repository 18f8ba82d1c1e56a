"""Batched minimisation of convex losses, where each evaluation requires a full table scan.

Each model uses limited-memory BFGS (Liu and Nocedal, 1989), which also handles the nonsmooth points of
an absolute loss (Lewis and Overton, 2013). On evenly distributed data such a loss is nearly quadratic and
converges in a few passes. Duplicate rows create sharp kinks, whose directions only the step history captures.
"""

import logging
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

logger = logging.getLogger(__name__)

HISTORY_SIZE = 100

# Predicted improvement is too low at a kink, so the convergence check also counts this fraction of the latest passes.
RECENT_WEIGHT = 0.15

# Steps whose change in slope is below this threshold give no usable curvature information.
MIN_CURVATURE = 1e-12


class Trial(NamedTuple):
    """Each model's parameters, with the objective and gradient there. `extras` are passed through to the caller."""

    point: np.ndarray
    objective: np.ndarray
    gradient: np.ndarray
    extras: np.ndarray


@dataclass
class CurvatureHistory:
    """L-BFGS state approximating the Hessian. The history of one model can warm-start many."""

    steps: deque = field(default_factory=lambda: deque(maxlen=HISTORY_SIZE))
    curvature: np.ndarray | float = 1.0


def minimise(
    evaluate: Callable[[np.ndarray, np.ndarray], Trial],
    initial_points: np.ndarray,
    variances: np.ndarray,
    penalty: np.ndarray,
    tolerance: float,
    max_passes: int,
    memory: CurvatureHistory | None = None,
) -> tuple[Trial, bool]:
    """Minimise each model from its row of `initial_points`. Return the best trials and whether all converged.

    `evaluate` takes points and their model indices. A model's initial diagonal Hessian estimate is a
    multiple of `variances` plus its row of `penalty`. A model converges when its recent improvement plus
    the predicted improvement of its next step is below `tolerance`. It is then excluded from later passes.

    `memory` is updated in place. If it already has steps, it and `initial_points` are a warm start from a similar
    loss. Those steps count as previous passes, and no model converges until it has had a step of its own accepted.
    """
    active = np.arange(len(initial_points))
    memory = memory or CurvatureHistory()
    best, history, n_prior_steps = (
        evaluate(initial_points.copy(), active),
        memory.steps,
        len(memory.steps),
    )
    step_size = np.ones((len(initial_points), 1))
    objectives = []
    at_warm_start = np.full((len(initial_points), 1), bool(history))
    curvature = memory.curvature = memory.curvature * step_size
    for n_passes in range(1, max_passes + 1):
        direction = -_apply_inverse_hessian(
            best.gradient, curvature * variances + penalty, history
        )
        objectives.append(best.objective)
        n_recent = min(int((n_prior_steps + n_passes) * RECENT_WEIGHT), n_passes - 1)
        recent_improvement = objectives[-1 - n_recent] - best.objective
        active = active[
            (
                at_warm_start
                | (
                    recent_improvement - rowwise_dot(best.gradient, direction) / 2
                    >= tolerance
                )
            )[active, 0]
        ]
        logger.info(
            "pass %d: %d of %d models have not settled",
            n_passes,
            len(active),
            len(initial_points),
        )
        if not len(active) or n_passes == max_passes:
            break
        trial = Trial(*(values.copy() for values in best))
        for values, evaluated in zip(
            trial,
            evaluate((best.point + step_size * direction)[active], active),
            strict=True,
        ):
            values[active] = evaluated
        step = trial.point - best.point
        grad_diff = trial.gradient - best.gradient
        step_curvature = rowwise_dot(step, grad_diff)
        history.append(
            (
                step,
                grad_diff,
                (step_curvature > MIN_CURVATURE)
                / np.maximum(step_curvature, MIN_CURVATURE),
            )
        )
        observed_curvature = (
            step_curvature - rowwise_dot(penalty * step, step)
        ) / np.maximum(rowwise_dot(variances * step, step), MIN_CURVATURE)
        # Curvature may only decrease after the first, long step: a short step across a kink does not reflect other directions.
        curvature[active] = np.clip(
            observed_curvature, curvature / 2, curvature if len(history) > 1 else None
        )[active]
        improved = trial.objective <= best.objective
        step_size = np.where(improved, 1, step_size / 2)
        at_warm_start = at_warm_start & ~improved
        best = Trial(
            *(
                np.where(improved, new, old)
                for new, old in zip(trial, best, strict=True)
            )
        )
    return best, not len(active)


def rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise dot product of `left` and `right` as a column vector."""
    return np.sum(left * right, axis=-1, keepdims=True)


def _apply_inverse_hessian(
    gradient: np.ndarray,
    diagonal: np.ndarray,
    history: Sequence[tuple[np.ndarray, ...]],
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion to `gradient`, using `diagonal` as the initial Hessian estimate."""
    alphas = []
    for step, grad_diff, rho in reversed(history):
        alphas.append(rho * rowwise_dot(step, gradient))
        gradient = gradient - alphas[-1] * grad_diff
    solution = gradient / diagonal
    for step, grad_diff, rho in history:
        solution += (alphas.pop() - rho * rowwise_dot(grad_diff, solution)) * step
    return solution
