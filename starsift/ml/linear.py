"""One-vs-rest logistic regression and linear SVM.

For each label, both minimize |w|^2/2 + b^2/2 + C x the total one-vs-rest loss.
MLlib has no squared hinge loss, and would scan the data separately for each label and each C. Here
the training vectors stay cached on the executors as sparse blocks, and one pass over them computes
the gradients for every label of every classifier that is still being fitted.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from starsift.ml import kernels, lbfgs
from starsift.ml.blocks import SparseBlockTable, training_blocks
from starsift.ml.conditioning import Scatter
from starsift.ml.dataset import Dataset
from starsift.ml.kernels import gradients_and_losses
from starsift.ml.models import LinearModel

logger = logging.getLogger(__name__)

_LOG_INTERVAL_PASSES = 20


@dataclass(frozen=True)
class LinearClassifier:
    """Base class with the hyperparameters shared by logistic regression and linear SVM.

    With `balanced`, the n positive rows of each one-vs-rest problem get weight N / (K x n) and all
    others weight 1. Fitting stops once the objective is within relative `tolerance` of the minimum.
    """

    C: float = 1.0
    balanced: bool = False
    max_iterations: int = 5_000
    tolerance: float = 1e-3

    loss: ClassVar[kernels.Loss]
    typical_curvature: ClassVar[float]

    def __post_init__(self):
        if not (self.C > 0 and self.max_iterations > 0 and self.tolerance > 0):
            raise ValueError(
                f"C, max_iterations and tolerance must be positive in {self}"
            )

    @property
    def curvature(self) -> float:
        """The approximate contribution of one row to the curvature of the objective."""
        return self.C * self.typical_curvature

    def fit(self, data: Dataset) -> LinearModel:
        """Fit one coefficient vector per training label."""
        return dict(fit_classifiers({"only": self}, data))["only"]


class LogisticRegression(LinearClassifier):
    """A linear classifier with the logistic loss."""

    loss = staticmethod(kernels.logistic_loss)
    typical_curvature = 0.15


class LinearSvm(LinearClassifier):
    """A linear classifier with the squared hinge loss."""

    loss = staticmethod(kernels.squared_hinge_loss)
    typical_curvature = 1.0


class _LabelFit:
    """Optimizer state for one label of one classifier."""

    def __init__(
        self,
        classifier: LinearClassifier,
        data: Dataset,
        label: str,
        preconditioner: lbfgs.Preconditioner,
    ):
        balanced_weight = data.n_train / (len(data.labels) * data.label_rows[label])
        class_weight = balanced_weight if classifier.balanced else 1.0
        self.problem = (classifier.loss, data.labels.index(label), class_weight)
        self.solution: lbfgs.Solution | None = None
        self._strength = classifier.C
        self._search = lbfgs.minimize(
            len(data.vectorizer) + 1,
            preconditioner,
            classifier.max_iterations,
            classifier.tolerance,
        )
        self.point = next(self._search)

    def advance(self, gradient_and_loss: np.ndarray) -> None:
        """Send the optimizer the gradient and loss at `point`, then update `point` or `solution`."""
        scaled = self._strength * gradient_and_loss
        try:
            self.point = self._search.send((scaled[-1], scaled[:-1]))
        except StopIteration as stop:
            self.solution = stop.value


def fit_classifiers(
    classifiers: Mapping[str, LinearClassifier], data: Dataset
) -> Iterator[tuple[str, LinearModel]]:
    """Fit `classifiers` with shared passes over the data, yielding (name, model) as each finishes."""
    if classifiers:
        with training_blocks(data) as blocks:
            yield from start_fits(classifiers, data, blocks)


def start_fits(
    classifiers: Mapping[str, LinearClassifier], data: Dataset, blocks: SparseBlockTable
) -> Iterator[tuple[str, LinearModel]]:
    """Like `fit_classifiers`, but on existing blocks. Setup is eager; training runs lazily."""
    scatter = Scatter.measure(blocks, len(data.vectorizer))
    preconditioners = scatter.preconditioners(c.curvature for c in classifiers.values())
    pending = {
        name: [
            _LabelFit(c, data, label, preconditioners[c.curvature])
            for label in data.labels
        ]
        for name, c in classifiers.items()
    }
    return _run_fits(pending, data, blocks)


def _run_fits(
    pending: dict[str, list[_LabelFit]], data: Dataset, blocks: SparseBlockTable
) -> Iterator[tuple[str, LinearModel]]:
    passes = 1
    while pending:
        _run_training_pass(
            blocks, [f for fits in pending.values() for f in fits if not f.solution]
        )
        passes += 1
        if passes % _LOG_INTERVAL_PASSES == 0:
            logger.info("Pass %d served %s", passes, ", ".join(pending))
        for name, fits in list(pending.items()):
            if all(fit.solution for fit in fits):
                yield name, _to_model(
                    [fit.solution for fit in pending.pop(name)], data, passes
                )


def _run_training_pass(blocks: SparseBlockTable, fits: list[_LabelFit]) -> None:
    """Advance every fit by one pass, deduplicating evaluations of the same problem and point."""
    if not fits:
        return
    fit_groups = defaultdict(list)
    for fit in fits:
        fit_groups[fit.problem, fit.point.tobytes()].append(fit)
    problems = [problem for problem, _ in fit_groups]
    points = np.stack(
        [group[0].point for group in fit_groups.values()], axis=1, dtype=np.float32
    )
    broadcast_points = blocks.rows.sparkSession.sparkContext.broadcast(points)
    try:
        totals = blocks.total(
            lambda partition, idf: gradients_and_losses(
                partition, idf, problems, broadcast_points.value
            ),
            (len(points) + 1, len(problems)),
        )
    finally:
        broadcast_points.destroy()
    for group, gradient_and_loss in zip(fit_groups.values(), totals.T):
        for fit in group:
            fit.advance(gradient_and_loss)


def _to_model(
    solutions: list[lbfgs.Solution], data: Dataset, passes: int
) -> LinearModel:
    points = np.reshape(
        [solution.point for solution in solutions], (-1, len(data.vectorizer) + 1)
    )
    return LinearModel(
        data.vectorizer,
        data.labels,
        coefficients=points[:, :-1],
        intercepts=points[:, -1],
        diagnostics={
            "passes": passes,
            "converged": all(solution.converged for solution in solutions),
            "stopped_by": ",".join(solution.stopped_by for solution in solutions),
            "proven_gap": max(
                (solution.proven_gap for solution in solutions), default=0.0
            ),
            "iterations": max(
                (solution.iterations for solution in solutions), default=0
            ),
            "objective": math.fsum(solution.objective for solution in solutions),
        },
    )
