"""Class-balanced, L2-regularised logistic regression on unscaled features, fitted with Newton's method.

Each pass over the data aggregates the derivatives of all fits, so a single fit and a full grid search both take
about seven passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.errors import ConvergenceError
from comeback.functions.numbers import double, log_loss, balanced_sum
from comeback.ml.binning import TrainingView
from comeback.ml.classifier import TRIAL_OUTCOMES_SCHEMA, Classifier, TrainingSet, Trial
from comeback.ml.stages import (
    FittedStage,
    declare_param,
    arrow_to_matrix,
    with_copies,
    add_score_columns,
)
from comeback.operators.splitting import balanced_weight_sql, count_classes
from comeback.sources.tables import create_local_dataframe

TOLERANCE = 1e-10
MAX_NEWTON_PASSES = 100

# Each Newton pass collects a features-by-features Hessian per fit. Above this many elements, fits run sequentially,
# and a single fit that is still too wide falls back to MLlib's L-BFGS. The optimum is unique, so the results agree.
MAX_NEWTON_NUMBERS = 1_000_000
MAX_LBFGS_ITERATIONS = 1_000
LBFGS_TOLERANCE = 1e-8


@dataclass(eq=False)
class BalancedLogistic(Classifier):
    """Minimises half the squared L2 norm of the coefficients plus `c` times the class-balanced log-loss."""

    c: float = 1.0

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        data = TrainingSet(dataset)
        if len(data.names) ** 2 > MAX_NEWTON_NUMBERS:
            return self._fit_wide(data.rows)
        solutions, _ = _NewtonSearch(
            data, [Trial(self, TrainingView(tuple(range(len(data.names)))))]
        ).solve()
        *coefficients, intercept = solutions[0].tolist()
        return LogisticModel(coefficients=coefficients, intercept=intercept)

    def _fit_wide(self, rows: DataFrame) -> LogisticModel:
        class_counts = count_classes(rows, "copies")
        weighted_df = rows.select(
            array_to_vector("features").alias("features"),
            "label",
            F.expr(f"copies * {balanced_weight_sql(class_counts)} AS weight"),
        )
        # MLlib minimises the mean loss, so divide the regularisation strength by the total weight.
        model = LogisticRegression(
            weightCol="weight",
            regParam=1 / (self.c * class_counts.total),
            standardization=False,
            maxIter=MAX_LBFGS_ITERATIONS,
            tol=LBFGS_TOLERANCE,
        ).fit(weighted_df)
        if model.summary.totalIterations >= MAX_LBFGS_ITERATIONS:
            raise ConvergenceError(
                f"Logistic regression did not converge in {MAX_LBFGS_ITERATIONS} iterations"
            )
        return LogisticModel(
            coefficients=model.coefficients.toArray().tolist(),
            intercept=model.intercept,
        )

    def objective(self, model: LogisticModel, encoded_df: DataFrame) -> float:
        """Evaluate the regularised training objective at the model's coefficients."""
        df = with_copies(encoded_df)
        weight_sql = f"copies * {balanced_weight_sql(count_classes(df, 'copies'))}"
        loss = (
            model.transform(df)
            .selectExpr(f"sum({weight_sql} * {log_loss('log_odds', 'label')})")
            .first()[0]
        )
        return (
            sum(coef**2 for coef in model.getOrDefault(model.coefficients)) / 2
            + self.c * loss
        )

    @classmethod
    def score_trials(cls, data: TrainingSet, trials: Sequence[Trial]) -> DataFrame:
        """Return held-out confusion counts per trial, sharing passes over the data unless the Hessians are too big."""
        if len(trials) * len(data.names) ** 2 > MAX_NEWTON_NUMBERS:
            return super().score_trials(data, trials)
        _, confusion_counts = _NewtonSearch(data, trials).solve()
        rows = (
            (trial_idx, *map(round, counts))
            for trial_idx, counts in enumerate(confusion_counts.tolist())
        )
        return create_local_dataframe(
            data.rows.sparkSession, rows, TRIAL_OUTCOMES_SCHEMA
        )


class LogisticModel(FittedStage):
    """Scores rows with a linear function of their features."""

    coefficients = declare_param(
        "coefficients", "log-odds of label 1 per unit of each feature"
    )
    intercept = declare_param(
        "intercept", "log-odds of label 1 when all features are 0"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = (
            f"{double(coef)} * features[{position}]"
            for position, coef in enumerate(self.getOrDefault(self.coefficients))
        )
        return add_score_columns(
            dataset,
            F.expr(balanced_sum([double(self.getOrDefault(self.intercept)), *terms])),
        )


class _TrialStats(NamedTuple):
    """Per-trial aggregates from one pass: loss, gradient, Hessian and held-out confusion counts."""

    loss: np.ndarray
    gradient: np.ndarray
    hessian: np.ndarray
    outcomes: np.ndarray


class _NewtonSearch:
    """Damped Newton solver, vectorised over trials. Each trial's last coefficient is the intercept."""

    def __init__(self, data: TrainingSet, trials: Sequence[Trial]):
        self.rows = data.rows
        self.held_out = np.array(
            [-1 if view.held_out is None else view.held_out for _, view in trials]
        )
        self.used = np.zeros((len(trials), len(data.names) + 1))
        for trial_idx, trial in enumerate(trials):
            self.used[trial_idx, [*trial.view.features, -1]] = 1
        self.penalty = np.outer(
            [1 / trial.classifier.c for trial in trials], [1] * len(data.names) + [0]
        )

        class_counts = np.zeros((2, len(trials)))
        for fold, label, count in (
            data.rows.groupBy("fold", "label").sum("copies").collect()
        ):
            class_counts[label] += count * (self.held_out != fold)
        self.label_weights = class_counts.sum(axis=0) / (
            2 * np.maximum(class_counts, 1)
        )

    def solve(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each trial's optimal coefficients and the resulting held-out tn, fp, fn and tp."""
        coefficients = np.zeros_like(self.used)
        step = np.zeros_like(self.used)
        best_objective = np.full(len(self.used), np.inf)
        for _ in range(MAX_NEWTON_PASSES):
            candidate = coefficients - step
            stats = self._sum_over_rows(candidate)
            objective = stats.loss + (self.penalty * candidate**2).sum(axis=1) / 2
            gradient = (stats.gradient + self.penalty * candidate) * self.used
            hessian = stats.hessian * self.used[:, None] * self.used[:, :, None]
            hessian += self.penalty[:, None] * np.eye(self.used.shape[1])
            newton_step = np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0]
            if np.all((gradient * newton_step).sum(axis=1) <= TOLERANCE * objective):
                return candidate, stats.outcomes
            improved = objective <= best_objective * (1 + TOLERANCE)
            best_objective = np.where(improved, objective, best_objective)
            coefficients = np.where(improved[:, None], candidate, coefficients)
            step = np.where(improved[:, None], newton_step, step / 2)
        raise ConvergenceError(
            f"Logistic regression did not converge in {MAX_NEWTON_PASSES} passes"
        )

    def _sum_over_rows(self, coefficients: np.ndarray) -> _TrialStats:
        held_out = self.held_out
        class_weights = self.label_weights

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = sum(
                _sum_batch(batch, coefficients, held_out, class_weights)
                for batch in batches
            )
            yield pa.record_batch(
                {
                    "slot": np.arange(np.size(total)),
                    "value": np.ravel(total).astype(float),
                }
            )

        totals_df = (
            self.rows.mapInArrow(aggregate_partition, "slot bigint, value double")
            .groupBy("slot")
            .sum("value")
        )
        n_trials, n_coefs = coefficients.shape
        totals = totals_df.toArrow().sort_by("slot")[1].to_numpy().reshape(n_trials, -1)
        loss, gradient, hessian, confusion_counts = np.split(
            totals, [1, 1 + n_coefs, 1 + n_coefs + n_coefs**2], axis=1
        )
        return _TrialStats(
            loss[:, 0],
            gradient,
            hessian.reshape(n_trials, n_coefs, n_coefs),
            confusion_counts,
        )


def _sum_batch(
    batch: pa.RecordBatch,
    coefficients: np.ndarray,
    held_out: np.ndarray,
    class_weights: np.ndarray,
) -> np.ndarray:
    """Aggregate a batch into one row per trial, with the `_TrialStats` fields flattened and concatenated."""
    x = np.column_stack([arrow_to_matrix(batch["features"]), np.ones(batch.num_rows)])
    fold, label, copies = (
        batch[name].to_numpy()[:, None] for name in ("fold", "label", "copies")
    )
    log_odds = x @ coefficients.T
    softplus = np.logaddexp(0, log_odds)
    probability = np.exp(log_odds - softplus)
    weight = copies * (fold != held_out) * class_weights[label[:, 0]]
    confusion_code = np.where(fold == held_out, 2 * label + (log_odds > 0), -1)
    return np.column_stack(
        [
            (weight * (softplus - label * log_odds)).sum(axis=0),
            (weight * (probability - label)).T @ x,
            [
                (x.T * curvature @ x).ravel()
                for curvature in (weight * probability * (1 - probability)).T
            ],
            *((copies * (confusion_code == code)).sum(axis=0) for code in range(4)),
        ]
    )
