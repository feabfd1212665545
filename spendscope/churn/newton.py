"""L2-regularized logistic regression using Newton's method, fitted on several subsets at once.

Spark ML's solver reaches good predictions quickly, but a few very high-spend customers make the
spend features nearly collinear, so its weights take hundreds of passes to converge, and more as
the portfolio grows. With twenty features the full Hessian is cheap to aggregate in one pass, and
Newton's method converges in ten to twenty passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.churn.passes import sum_arrays, cache_partition_arrays
from spendscope.errors import TrainingDataError
from spendscope.operators.vectors import ScalingStats

MAX_ITERATIONS = 100
WEIGHT_TOLERANCE = 1e-5

# A relative loss increase below this is floating-point noise caused by summation order.
_LOSS_TOLERANCE = 1e-12

# Each task processes its rows in slices to keep temporary arrays small.
_ROWS_PER_SLICE = 2_000


def fit_weights(train_df: DataFrame) -> np.ndarray:
    """Return the intercept and weights minimizing total log loss plus ``||weights||^2 / 2``.

    The first column is the 0/1 label and the remaining columns are features.
    """
    label, *features = train_df.columns
    no_scaling = ScalingStats(
        dict.fromkeys(features, 0.0), dict.fromkeys(features, 1.0), 0
    )
    return fit_subset_weights(train_df, features, label, [F.lit(True)], [no_scaling])[0]


def fit_subset_weights(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    subsets: Sequence[Column],
    scalings: Sequence[ScalingStats],
) -> list[np.ndarray]:
    """Fit weights as in :func:`fit_weights` for each subset filter, sharing passes over the data.

    Each subset must contain both classes and is standardized with its own scaling stats.
    """
    scaling_arrays = [
        np.array(
            [
                [stat[name] for name in features]
                for stat in (stats.means, stats.deviations)
            ]
        )
        for stats in scalings
    ]
    states = [_NewtonState(1 + len(features)) for _ in subsets]
    matrices = cache_partition_arrays(df, [label, *features, *subsets])
    try:
        for _ in range(MAX_ITERATIONS):
            trials = {
                i: state.trial for i, state in enumerate(states) if not state.is_settled
            }
            for i, sums in zip(
                trials, _compute_loss_and_derivatives(matrices, trials, scaling_arrays)
            ):
                states[i].advance(*sums)
            if all(state.is_settled for state in states):
                return [state.trial for state in states]
    finally:
        matrices.unpersist()
    raise TrainingDataError(
        f"The logistic weights did not settle in {MAX_ITERATIONS} passes"
    )


class _NewtonState:
    """Optimizer state for one fit: the best weights so far and the next step to try."""

    def __init__(self, size: int):
        self._penalty = np.diag([0.0] + [1.0] * (size - 1))
        self._weights = np.zeros(size)
        self._step = np.zeros(size)
        self._loss = np.inf
        self.is_settled = False

    @property
    def trial(self) -> np.ndarray:
        return self._weights - self._step

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Accept the trial weights and compute the next step, or halve the step if loss rose."""
        trial, penalty = self.trial, self._penalty
        loss += trial @ penalty @ trial / 2
        if loss > self._loss * (1 + _LOSS_TOLERANCE):
            self._step /= 2
            return
        self._weights, self._loss = trial, loss
        self._step = np.linalg.solve(hessian + penalty, gradient + penalty @ trial)
        self.is_settled = np.abs(self._step).max() < WEIGHT_TOLERANCE


def _compute_loss_and_derivatives(
    matrices: RDD,
    trials: Mapping[int, np.ndarray],
    scaling_arrays: Sequence[np.ndarray],
) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Compute the log loss, gradient and Hessian at each fit's trial weights in a single pass."""
    dim = 1 + scaling_arrays[0].shape[1]
    shape = (len(trials), 1 + dim + dim**2)

    def aggregate_partition(matrix: np.ndarray) -> np.ndarray:
        sums = np.zeros(shape)
        for start in range(0, len(matrix), _ROWS_PER_SLICE):
            rows = matrix[start : start + _ROWS_PER_SLICE]
            for acc, (i, weights) in zip(sums, trials.items()):
                subset, (means, stddevs) = (
                    rows[rows[:, dim + i] == 1],
                    scaling_arrays[i],
                )
                labels = subset[:, 0]
                features = (subset[:, 1:dim] - means) / stddevs
                design = np.column_stack([np.ones(len(labels)), features])
                margins = design @ weights
                probs = (1 + np.tanh(margins / 2)) / 2
                loss = np.sum(np.logaddexp(0, (1 - 2 * labels) * margins))
                hessian = (design.T * (probs * (1 - probs))) @ design
                acc += np.concatenate(
                    [[loss], (probs - labels) @ design, hessian.ravel()]
                )
        return sums

    sums = sum_arrays(matrices.map(aggregate_partition), shape[0] * shape[1])
    return [
        (row[0], row[1 : 1 + dim], row[1 + dim :].reshape(dim, dim)) for row in sums
    ]
