"""Classifier interface for model selection: fit and score multiple configurations on a shared training set."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce
from threading import Lock
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from comeback.errors import ComebackError
from comeback.ml.binning import Binning, TrainingView, compute_bin_edges
from comeback.ml.selection import FeatureSubset
from comeback.ml.stages import feature_names, with_copies
from comeback.operators.metrics import count_outcomes
from comeback.workspace import run_concurrently

TRIAL_OUTCOMES_SCHEMA = "trial bigint, tn bigint, fp bigint, fn bigint, tp bigint"


class TrainingSet:
    """Encoded rows with `fold`, `features`, `label` and `copies`, shared by fits that may hold out any of `folds`."""

    def __init__(self, encoded: DataFrame, folds: Sequence[int] = ()):
        fold = "fold" if "fold" in encoded.columns else "0 AS fold"
        self.rows = with_copies(encoded).selectExpr(fold, "features", "label", "copies")
        self.names = feature_names(encoded)
        self._held_out = [None, *folds]
        self._edges: dict[int, Mapping] = {}
        self._lock = Lock()

    def binning(self, view: TrainingView, n_bins: int) -> Binning:
        """Return a binning fitted on the view's training rows. One job computes and caches the edges for all folds."""
        with self._lock:
            if n_bins not in self._edges:
                self._edges[n_bins] = compute_bin_edges(
                    self.rows, self._held_out, n_bins
                )
        return Binning(
            view,
            [
                self._edges[n_bins][view.held_out, position]
                for position in view.features
            ],
        )

    def training_rows(self, view: TrainingView) -> DataFrame:
        """Return the rows outside the held-out fold, restricted to the view's features."""
        rows = (
            self.rows
            if view.held_out is None
            else self.rows.filter(f"fold != {view.held_out}")
        )
        return FeatureSubset(positions=list(view.features)).transform(rows)

    def held_out_rows(self, view: TrainingView) -> DataFrame:
        """Return the held-out rows used for scoring, restricted to the view's features."""
        return FeatureSubset(positions=list(view.features)).transform(
            self.rows.filter(f"fold = {view.held_out}")
        )


class Trial(NamedTuple):
    """A classifier and training view to evaluate during model selection."""

    classifier: Classifier
    view: TrainingView


class Classifier(Estimator):
    """An estimator whose model adds `probability` and `prediction`. Subclasses are dataclasses of hyperparameters."""

    def __post_init__(self):
        Estimator.__init__(self)
        for name, value in asdict(self).items():
            if name != "seed" and value is not None and value <= 0:
                raise ComebackError(f"The setting {name} must be positive, not {value}")

    def fit_view(self, data: TrainingSet, view: TrainingView) -> Model:
        """Fit a model on the training rows and features selected by `view`."""
        return self.fit(data.training_rows(view))

    @classmethod
    def score_trials(cls, data: TrainingSet, trials: Sequence[Trial]) -> DataFrame:
        """Return each `trial` index with its confusion matrix counts on its held-out fold.

        The default implementation fits each trial independently. Subclasses override it when trials can share work.
        """
        fit_tasks = (
            partial(trial.classifier.fit_view, data, trial.view) for trial in trials
        )
        predictions = (
            model.transform(data.held_out_rows(trial.view)).selectExpr(
                f"{index}L AS trial", "label", "prediction", "copies"
            )
            for index, (trial, model) in enumerate(
                zip(trials, run_concurrently(data.rows.sparkSession, fit_tasks))
            )
        )
        return count_outcomes(reduce(DataFrame.union, predictions), ["trial"], "copies")
