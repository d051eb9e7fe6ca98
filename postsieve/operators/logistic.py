"""L2-regularised logistic regression on TF-IDF features, without an intercept."""

import logging
import math
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from operator import mul

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.operators.count_matrix import (
    PackedCounts,
    TiledCounts,
    build_count_matrix,
)
from postsieve.operators.features import Vocabulary
from postsieve.operators.scoring import LinearModel
from postsieve.operators.term_stats import TermStats
from postsieve.operators.term_vectors import TermVector, totals

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GradientDescentConfig:
    """Hyperparameters for full-batch gradient descent. The learning rate at iteration t is `step` / sqrt(t)."""

    step: float = 0.005
    l2: float = 0.01
    max_iterations: int = 100
    tolerance: float = 0.001

    def change(
        self, iteration: int, weights: TermVector, loss_gradient: TermVector
    ) -> TermVector:
        """Return the weight update for the given iteration."""
        return (loss_gradient + weights * self.l2) * (-self.step / math.sqrt(iteration))

    def settles(self, iteration: int, update_norm: float, weights_norm: float) -> bool:
        """Return whether the update is small enough to indicate convergence. Always false for the first iteration."""
        return iteration > 1 and update_norm < self.tolerance * max(weights_norm, 1.0)


@dataclass(frozen=True)
class Descent:
    """The state of one gradient descent fit. `idf` is 0 for excluded terms, and `held_out` lists the excluded folds."""

    idf: TermVector
    weights: TermVector
    mails: int
    schedule: GradientDescentConfig = GradientDescentConfig()
    held_out: Sequence[int] = ()
    iterations: int = 0
    settled: bool = False

    @classmethod
    def start(
        cls,
        idf: TermVector,
        mails: int,
        config: GradientDescentConfig = GradientDescentConfig(),
        held_out: Sequence[int] = (),
    ) -> "Descent":
        return cls(idf, idf * 0, mails, config, held_out)

    @property
    def done(self) -> bool:
        return self.settled or self.iterations >= self.schedule.max_iterations

    def advance(self, residual_sums: TermVector) -> "Descent":
        """Return the state after one gradient descent step."""
        iteration = self.iterations + 1
        update = self.schedule.change(
            iteration, self.weights, self.idf * residual_sums / max(self.mails, 1)
        )
        weights = self.weights + update
        converged = self.schedule.settles(
            iteration, *map(math.sqrt, totals([update * update, weights * weights]))
        )
        return replace(self, weights=weights, iterations=iteration, settled=converged)


def init_gradient_descent(
    stats: TermStats,
    vocabulary: Vocabulary,
    config: GradientDescentConfig = GradientDescentConfig(),
) -> Descent:
    stats.sizes.require_both()
    return Descent.start(
        vocabulary.vectors(vocabulary.terms, F.col("idf"))[0], stats.sizes.total, config
    )


def run_gradient_descent(
    bags: DataFrame,
    vocabulary: Vocabulary,
    fits: Sequence[Descent],
    after_step: Callable[[list[Descent]], None] | None = None,
) -> list[Descent]:
    """Run `fits` to completion on the labelled `bags`. All active fits share one pass over the data per iteration."""
    fits = list(fits)
    if all(fit.done for fit in fits):
        return fits
    with build_count_matrix(
        bags.filter(F.col("label").isNotNull()), vocabulary
    ) as matrix:
        while active_fits := {
            index: fit for index, fit in enumerate(fits) if not fit.done
        }:
            for index, fit in zip(
                active_fits, _step_all_fits(matrix, list(active_fits.values()))
            ):
                fits[index] = fit
            if after_step:
                after_step(fits)
    log.info(
        "gradient descent stopped after %s iterations", [fit.iterations for fit in fits]
    )
    return fits


def _step_all_fits(
    matrix: PackedCounts | TiledCounts, fits: Sequence[Descent]
) -> list[Descent]:
    """Advance each fit by one step. The residual sums are released on return, so the next pass need not store them."""
    weights = [fit.weights * fit.idf for fit in fits]
    sums = matrix.residual_sums(
        weights, [0.0] * len(fits), [fit.held_out for fit in fits]
    )
    return [
        fit.advance(residual_sums)
        for fit, residual_sums in zip(fits, sums.times_counts)
    ]


def to_linear_models(
    vocabulary: Vocabulary, fits: Sequence[Descent]
) -> list[LinearModel]:
    """Convert fits to models whose score is the margin w . x. They share one lookup table, so scoring needs one join."""
    weights = {
        f"weight_{index}": fit.weights * fit.idf for index, fit in enumerate(fits)
    }
    table = vocabulary.with_weights(**weights)
    return [LinearModel(table, F.col(name)) for name in weights]


def fit_logistic(
    bags: DataFrame,
    stats: TermStats,
    vocabulary: Vocabulary,
    config: GradientDescentConfig = GradientDescentConfig(),
) -> LinearModel:
    """Fit by gradient descent with early stopping. `stats` must describe the labelled `bags`."""
    return to_linear_models(
        vocabulary,
        run_gradient_descent(
            bags, vocabulary, [init_gradient_descent(stats, vocabulary, config)]
        ),
    )[0]


def fit_lbfgs(
    bags: DataFrame,
    stats: TermStats,
    vocabulary: Vocabulary,
    l2: float = GradientDescentConfig.l2,
    tolerance: float = 4e-4,
) -> tuple[TermVector, float]:
    """Minimise mean log loss + l2 / 2 * |w|^2 with L-BFGS. Return the weights and their objective value.

    The optimality gap is at most |gradient|^2 / (2 * l2), so the fit stops once this bound is within
    the relative `tolerance`. `pyspark.ml` standardises the features first, which makes the penalty
    on rare terms so steep that it needs about ten times as many passes.
    """
    initial_state = init_gradient_descent(stats, vocabulary)
    with build_count_matrix(
        bags.filter(F.col("label").isNotNull()), vocabulary
    ) as matrix:

        def evaluate(weights: TermVector) -> tuple[float, TermVector]:
            sums = matrix.residual_sums([weights * initial_state.idf], [0.0], [()])
            loss = sums.log_losses[0] / initial_state.mails
            loss_gradient = (
                initial_state.idf * sums.times_counts[0] / initial_state.mails
            )
            return (
                float(loss + l2 / 2 * _dot(weights, weights)),
                loss_gradient + l2 * weights,
            )

        return _minimize(evaluate, initial_state.weights, 2 * l2 * tolerance)


def _minimize(
    evaluate: Callable[[TermVector], tuple[float, TermVector]],
    weights: TermVector,
    gradient_tolerance: float,
) -> tuple[TermVector, float]:
    """Run L-BFGS with a backtracking line search until |gradient|^2 <= `gradient_tolerance` * objective."""
    history = deque(maxlen=20)
    objective, gradient = evaluate(weights)
    while (
        gradient_norm_sq := _dot(gradient, gradient)
    ) > gradient_tolerance * objective:
        step = (
            _lbfgs_step(gradient, history)
            if history
            else -gradient * objective / gradient_norm_sq
        )
        slope = _dot(gradient, step)
        while (trial := evaluate(weights + step))[0] >= objective + 1e-4 * slope:
            step, slope = step / 2, slope / 2
            if not objective + slope < objective:
                log.warning(
                    "stopping without proof of the optimum: further gains are lost in rounding"
                )
                return weights, objective
        gradient_delta = trial[1] - gradient
        history.append(
            (
                step,
                gradient_delta,
                totals(
                    [past_step * gradient_delta for past_step, *_ in history]
                    + [step * gradient_delta]
                ),
            )
        )
        weights, (objective, gradient) = weights + step, trial
    return weights, objective


def _lbfgs_step(gradient: TermVector, history: Sequence[tuple]) -> TermVector:
    """Compute the L-BFGS step in two aggregation passes, using the compact form of Byrd, Nocedal and Schnabel (1994).

    Each `history` entry holds a step, the resulting gradient delta, and that delta's dot products with all steps so far.
    """
    steps, gradient_deltas, dot_products = zip(*history)
    upper = np.zeros((len(steps), len(steps)))
    for index, column in enumerate(dot_products):
        upper[: index + 1, index] = column[-index - 1 :]
    *slopes, last_delta_norm_sq = totals(
        [
            *(past_step * gradient for past_step in steps),
            gradient_deltas[-1] * gradient_deltas[-1],
        ]
    )
    delta_coeffs = -np.linalg.solve(upper, slopes)
    step = (gradient + sum(map(mul, gradient_deltas, delta_coeffs))) * (
        -upper[-1, -1] / last_delta_norm_sq
    )
    step_coeffs = np.linalg.solve(
        upper.T,
        np.diag(upper) * delta_coeffs
        - totals([delta * step for delta in gradient_deltas]),
    )
    return step + sum(map(mul, steps, step_coeffs))


def _dot(left: TermVector, right: TermVector) -> float:
    return float(totals([left * right])[0])
