"""L2-regularised linear classifiers over raw term counts.

``pyspark.ml`` optimises in standardised coordinates, where the L2 penalty on a rare word grows with the
corpus, and its line search stalls on the hinge loss when one text is very frequent. It then needs hundreds
or thousands of passes. L-BFGS preconditioned with the Hessian diagonal needs tens at any data size (Nocedal
and Wright, Numerical Optimization, chapter 7), and it supports warm starts.
"""

import logging
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from textsignal.defaults import CLASSES, MAX_ITERATIONS
from textsignal.functions.vectors import CountMatrix, word_vectors
from textsignal.operators.classifiers import validate_and_count_examples
from textsignal.operators.models import LinearModel
from textsignal.operators.passes import MIN_ROWS_PER_TASK, VectorBlocks, vector_blocks

# A fit has converged once no gradient component exceeds this in absolute value.
GRADIENT_TOLERANCE = 5e-5
ITERATIONS_TO_CONVERGE = 1_000
# The hinge loss is smoothed over decreasing widths, with each fit warm-started from the previous one. At the
# smallest width, no row's loss exceeds the exact hinge loss by more than 0.00004.
HINGE_SMOOTHING_WIDTHS = tuple(0.2**power for power in range(6))

_LBFGS_HISTORY_SIZE = 10
_MAX_BACKTRACKS = 30
_LOG = logging.getLogger(__name__)

# Maps class scores and one-hot labels, both of shape (classes, rows), to the total loss and its first and
# second derivatives with respect to each score.
LossFunction = Callable[[np.ndarray, np.ndarray], tuple[float, np.ndarray, np.ndarray]]


def softmax_loss(
    scores: np.ndarray, is_true: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the softmax cross-entropy loss and its derivatives (see ``LossFunction``)."""
    shifted_scores = scores - scores.max(axis=0)
    log_probabilities = shifted_scores - np.log(np.exp(shifted_scores).sum(axis=0))
    probabilities = np.exp(log_probabilities)
    return (
        -log_probabilities[is_true].sum(),
        probabilities - is_true,
        probabilities * (1 - probabilities),
    )


def hinge_loss(
    scores: np.ndarray, is_true: np.ndarray, band: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the one-vs-rest hinge loss, quadratically smoothed over width ``band``, and its derivatives."""
    signs = np.where(is_true, 1.0, -1.0)
    margin_violations = 1 - signs * scores + band / 2
    slopes = np.clip(margin_violations / band, 0, 1)
    return (
        (slopes * (margin_violations - slopes * band / 2)).sum(),
        -signs * slopes,
        (slopes % 1 > 0) / band,
    )


@dataclass(frozen=True, eq=False)
class ObjectiveEvaluation:
    """The objective's value, gradient and per-bucket curvature at ``weights``."""

    weights: np.ndarray
    value: float
    gradient: np.ndarray
    curvature: np.ndarray

    @property
    def is_optimal(self) -> bool:
        """Whether every gradient component is within ``GRADIENT_TOLERANCE`` of zero."""
        return np.abs(self.gradient).max() <= GRADIENT_TOLERANCE


@dataclass(frozen=True, eq=False)
class Objective:
    """The mean loss over labelled blocks, plus the sum of ``penalty / 2 * (weights - anchor) ** 2``.

    ``penalty`` must be positive, and is either a scalar or an array with one value per bucket.
    """

    blocks: VectorBlocks
    loss: LossFunction
    penalty: float | np.ndarray
    anchor: float | np.ndarray = 0.0

    def evaluate(self, weights: np.ndarray) -> ObjectiveEvaluation:
        """Evaluate the objective at ``weights`` in one pass over the blocks."""
        width = weights.shape[1]
        totals = self.blocks.sum(
            partial(_loss_totals, self.loss, weights), shape=(1 + width + weights.size,)
        )
        loss, curvature, gradient = np.split(
            totals / max(self.blocks.n_rows, 1), [1, 1 + width]
        )
        penalty_gradient = self.penalty * (weights - self.anchor)
        value = loss.item() + (penalty_gradient * (weights - self.anchor)).sum() / 2
        return ObjectiveEvaluation(
            weights,
            value,
            gradient.reshape(weights.shape) + penalty_gradient,
            curvature + self.penalty,
        )

    def minimize(
        self, initial_weights: np.ndarray, max_iterations: int
    ) -> ObjectiveEvaluation:
        """Run ``descent`` for at most ``max_iterations`` steps and return the last iterate."""
        return deque(
            islice(self.descent(initial_weights), 1 + max_iterations), maxlen=1
        ).pop()

    def descent(self, initial_weights: np.ndarray) -> Iterator[ObjectiveEvaluation]:
        """Yield the initial point and each L-BFGS iterate, until convergence or the line search fails."""
        if np.min(self.penalty) <= 0:
            raise ValueError("the penalty must be positive")
        current = self.evaluate(initial_weights)
        history = deque(maxlen=_LBFGS_HISTORY_SIZE)
        step_size = 1.0
        yield current
        while not current.is_optimal:
            previous = current
            # Grow the step size gradually: after backtracking, a full step would most likely waste a pass.
            current, step_size = self._backtrack(
                current, _lbfgs_direction(current, history), min(1.0, 2 * step_size)
            )
            if current is previous:
                return
            history.append(
                (
                    current.weights - previous.weights,
                    current.gradient - previous.gradient,
                )
            )
            yield current

    def _backtrack(
        self, start: ObjectiveEvaluation, direction: np.ndarray, step_size: float
    ) -> tuple[ObjectiveEvaluation, float]:
        """Run a backtracking line search with quadratic interpolation until the Armijo condition holds."""
        slope = (start.gradient * direction).sum()
        for _ in range(_MAX_BACKTRACKS):
            candidate = self.evaluate(start.weights + step_size * direction)
            decrease_ratio = (candidate.value - start.value) / (step_size * slope)
            if decrease_ratio > 1e-4:
                return candidate, step_size
            step_size *= max(0.1, 0.5 / (1 - decrease_ratio))
        return start, step_size


def fit_penalised(
    rows: DataFrame,
    width: int,
    penalty: float = 0.01,
    max_iterations: int = ITERATIONS_TO_CONVERGE,
    rows_per_task: int = MIN_ROWS_PER_TASK,
) -> LinearModel:
    """Minimise the mean softmax loss plus ``penalty / 2`` times the sum of squared weights.

    Like the other fit functions, expects ``label`` and ``tweets`` columns. Raises ``ArithmeticError`` if
    the fit does not converge.
    """
    with _example_blocks(rows, width, rows_per_task) as blocks:
        result = Objective(blocks, softmax_loss, penalty).minimize(
            np.zeros((len(CLASSES), width)), max_iterations
        )
    if not result.is_optimal:
        raise ArithmeticError(
            f"the fit with penalty {penalty} did not converge within {max_iterations} iterations"
        )
    return LinearModel(result.weights)


def fit_regularization_path(
    rows: DataFrame,
    width: int,
    penalties: Sequence[float],
    max_iterations: int = MAX_ITERATIONS,
    rows_per_task: int = MIN_ROWS_PER_TASK,
) -> dict[float, LinearModel]:
    """Fit one model per penalty with the same iteration limit, warm-starting from the next larger penalty's fit."""
    weights = np.zeros((len(CLASSES), width))
    models = {}
    with _example_blocks(rows, width, rows_per_task) as blocks:
        for penalty in sorted(penalties, reverse=True):
            result = Objective(blocks, softmax_loss, penalty).minimize(
                weights, max_iterations
            )
            if not result.is_optimal:
                _LOG.warning(
                    "the trial with penalty %s used up its budget before it converged",
                    penalty,
                )
            weights = result.weights
            models[penalty] = LinearModel(weights)
    return models


def fit_svm(
    rows: DataFrame,
    width: int,
    penalty: float = 0.01,
    max_iterations: int = MAX_ITERATIONS,
    rows_per_task: int = MIN_ROWS_PER_TASK,
) -> LinearModel:
    """Fit one-vs-rest linear SVMs, training all classes in the same passes.

    Each minimises the mean hinge loss plus ``penalty / 2`` times the sum of its squared weights.
    ``max_iterations`` is shared across the smoothing widths: the fit moves to the next width once a
    step's improvement is small relative to the current width.
    """
    weights = np.zeros((len(CLASSES), width))
    remaining_iterations = max_iterations
    with _example_blocks(rows, width, rows_per_task) as blocks:
        for band in HINGE_SMOOTHING_WIDTHS:
            iterates = Objective(
                blocks, partial(hinge_loss, band=band), penalty
            ).descent(weights)
            for previous, current in islice(pairwise(iterates), remaining_iterations):
                weights, remaining_iterations = (
                    current.weights,
                    remaining_iterations - 1,
                )
                if previous.value - current.value <= 1e-4 * band:
                    break
    return LinearModel(weights)


def _example_blocks(
    rows: DataFrame, width: int, rows_per_task: int
) -> AbstractContextManager[VectorBlocks]:
    validate_and_count_examples(rows)
    return vector_blocks(
        rows, word_vectors(col("tweets"), width), "label", rows_per_task
    )


def _loss_totals(
    loss: LossFunction, weights: np.ndarray, matrix: CountMatrix, labels: np.ndarray
) -> np.ndarray:
    """Return a block's total loss, per-bucket curvature and per-weight gradient as one flat array."""
    n_classes, width = weights.shape
    value, score_gradients, score_curvatures = loss(
        matrix.dot(weights), np.arange(n_classes)[:, None] == labels
    )
    squared_counts = CountMatrix(matrix.offsets, matrix.buckets, np.square(matrix.tfs))
    gradients = [
        matrix.weighted_sum(class_gradients, width)
        for class_gradients in score_gradients
    ]
    return np.concatenate(
        [
            [value],
            squared_counts.weighted_sum(score_curvatures.mean(axis=0), width),
            *gradients,
        ]
    )


def _lbfgs_direction(
    point: ObjectiveEvaluation, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over recent (weight delta, gradient delta) pairs."""
    direction, alphas = -point.gradient, []
    for step, grad_delta in reversed(history):
        alphas.append((step * direction).sum() / (step * grad_delta).sum())
        direction = direction - alphas[-1] * grad_delta
    direction = direction / point.curvature
    if history:
        step, grad_delta = history[-1]
        direction *= (step * grad_delta).sum() / (
            grad_delta * grad_delta / point.curvature
        ).sum()
    for step, grad_delta in history:
        direction += (
            alphas.pop() - (grad_delta * direction).sum() / (step * grad_delta).sum()
        ) * step
    return direction
