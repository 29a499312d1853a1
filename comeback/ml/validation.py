"""Cross-validation and grid search, with the encoder, selector and classifier refitted in every fold.

MLlib's `CrossValidator` would fit the whole pipeline once per fold and candidate. Here the rows are
deduplicated and counted once, a single job scores the features of all folds, and trials are batched by
classifier type.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property, partial, reduce
from itertools import product
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.domains import CONTRIBUTOR
from comeback.functions.columns import array_literal, parse_expressions, quoted
from comeback.ml.binning import TrainingView
from comeback.ml.classifier import Classifier, TrainingSet, Trial
from comeback.ml.encoding import FeatureEncoder
from comeback.ml.selection import (
    FeatureCount,
    FeatureSubset,
    top_k_positions,
    information_scores,
)
from comeback.ml.stages import deduplicate_with_counts
from comeback.operators.metrics import F1, OUTCOMES
from comeback.operators.splitting import N_FOLDS, stratified_folds
from comeback.sources.documents import read_document, write_document
from comeback.workspace import run_concurrently

CANDIDATES_PER_BATCH = 36

FOLD_SCORES_SCHEMA = (
    "candidate int, fold int, tn bigint, fp bigint, fn bigint, tp bigint, f1 double"
)

_COMPLETION_MARKER = "_finished.json"


class Candidate(NamedTuple):
    """A grid search candidate: a classifier to fit on the top `k` features."""

    classifier: Classifier
    k: FeatureCount = "all"


class CrossValidation:
    """Stratified k-fold cross-validation for scoring and fitting candidates.

    The rows are encoded once. Categories that occur only in the held-out fold are excluded from the
    training features, which is equivalent to refitting the encoder for each fold.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str = CONTRIBUTOR,
        encoder: FeatureEncoder | None = None,
        n_folds: int = N_FOLDS,
    ):
        encoder = encoder or FeatureEncoder()
        self.spark = rows.sparkSession
        self.folds = range(n_folds)
        self.rows = stratified_folds(rows, key, n_folds)
        deduplicated_df = deduplicate_with_counts(
            self.rows, ["fold", *encoder.inputs, "label"]
        )
        self.encoder = encoder.fit(deduplicated_df)
        self.data = TrainingSet(self.encoder.transform(deduplicated_df), self.folds)
        by_category = deduplicated_df.groupBy(
            F.expr(f"string({quoted(encoder.category)})")
        )
        single_fold_df = by_category.agg(
            *parse_expressions("min(fold) AS first", "max(fold) AS last")
        ).filter("first = last")
        self._unseen = {
            (fold, self.encoder.categories.index(category))
            for category, fold, _ in single_fold_df.collect()
        }

    def prepare(self, candidates: Collection[Candidate]) -> None:
        """Precompute feature scores if any candidate needs them, so candidates can be fitted concurrently."""
        for candidate in candidates:
            self.view(candidate.k)

    def view(self, k: FeatureCount, held_out: int | None = None) -> TrainingView:
        """Return a training view of the top `k` features, excluding the `held_out` fold if given."""
        seen_indices = [
            index
            for index in range(len(self.data.names))
            if (held_out, index) not in self._unseen
        ]
        if k == "all":
            return TrainingView(tuple(seen_indices), held_out)
        return TrainingView(
            top_k_positions(
                {index: self._scores[held_out, index] for index in seen_indices}, k
            ),
            held_out,
        )

    @cached_property
    def _scores(self) -> dict[tuple[int | None, int], float]:
        held_out_sql = (
            f"explode(array(NULL, {', '.join(map(str, self.folds))})) AS held_out"
        )
        training_df = self.data.rows.selectExpr("*", held_out_sql).filter(
            "NOT fold <=> held_out"
        )
        scores = information_scores(training_df, by=["held_out"]).collect()
        return {(row.held_out, row.position): row.score for row in scores}

    def fit(self, candidate: Candidate, held_out: int | None = None) -> PipelineModel:
        """Fit a candidate on all rows, excluding the `held_out` fold if given."""
        view = self.view(candidate.k, held_out)
        model = candidate.classifier.fit_view(self.data, view)
        return PipelineModel(
            [self.encoder, FeatureSubset(positions=list(view.features)), model]
        )

    def out_of_fold_predictions(self, candidate: Candidate) -> DataFrame:
        """Return each row's out-of-fold prediction, with the `selected_features` of the model that scored it."""
        self.prepare([candidate])
        views = [self.view(candidate.k, fold) for fold in self.folds]
        models = run_concurrently(
            self.spark, (partial(self.fit, candidate, fold) for fold in self.folds)
        )
        prediction_dfs = (
            model.transform(self.rows.filter(f"fold = {view.held_out}")).withColumn(
                "selected_features",
                F.lit(",".join(self.data.names[index] for index in view.features)),
            )
            for view, model in zip(views, models)
        )
        return reduce(DataFrame.union, prediction_dfs).drop("features")

    def fold_scores(self, candidates: Mapping[int, Candidate]) -> DataFrame:
        """Return confusion matrix counts and F1 per candidate ID and fold, matching `FOLD_SCORES_SCHEMA`."""
        trials_by_type: dict[type[Classifier], dict[tuple[int, int], Trial]] = {}
        for (candidate_id, (classifier, k)), fold in product(
            candidates.items(), self.folds
        ):
            trials_by_type.setdefault(type(classifier), {})[candidate_id, fold] = Trial(
                classifier, self.view(k, fold)
            )
        score_dfs = (
            classifier_type.score_trials(self.data, list(trials.values()))
            .withColumn(
                "_of",
                F.get(array_literal(trials, "array<array<int>>"), F.expr("int(trial)")),
            )
            .selectExpr(
                "_of[0] AS candidate", "_of[1] AS fold", *OUTCOMES, f"{F1} AS f1"
            )
            for classifier_type, trials in trials_by_type.items()
        )
        return reduce(DataFrame.union, score_dfs)

    def stored_fold_scores(
        self, candidates: Mapping[int, Candidate], output_dir: str
    ) -> DataFrame:
        """Compute `fold_scores` and write them in batches, so an interrupted search can resume.

        Each batch's path is a hash of its settings and the input rows, so it is never reused for other data.
        """
        candidate_ids = list(candidates)
        data_digest = self._digest_rows()
        batches = {}
        for start in range(0, len(candidate_ids), CANDIDATES_PER_BATCH):
            batch = {
                candidate_id: candidates[candidate_id]
                for candidate_id in candidate_ids[start : start + CANDIDATES_PER_BATCH]
            }
            batches[
                f"{output_dir}/{hashlib.sha256(repr((data_digest, batch)).encode()).hexdigest()[:16]}"
            ] = batch

        def write_batch_scores(path: str) -> None:
            self.fold_scores(batches[path]).write.parquet(path, mode="overwrite")
            write_document(
                self.spark,
                f"{path}/{_COMPLETION_MARKER}",
                {"candidates": list(batches[path])},
            )

        pending_paths = [
            path
            for path in batches
            if not read_document(self.spark, f"{path}/{_COMPLETION_MARKER}")
        ]
        self.prepare(
            [
                candidate
                for path in pending_paths
                for candidate in batches[path].values()
            ]
        )
        run_concurrently(
            self.spark, (partial(write_batch_scores, path) for path in pending_paths)
        )
        return self.spark.read.schema(FOLD_SCORES_SCHEMA).parquet(*batches)

    def _digest_rows(self) -> Sequence:
        return (
            self.data.names,
            self.data.rows.selectExpr("bit_xor(xxhash64(*))").first()[0],
        )


def summarise_folds(
    fold_scores: DataFrame, by: Sequence[str] = ("candidate",)
) -> DataFrame:
    """Return the mean (`mean_f1`) and population standard deviation (`std_f1`) of F1 across folds.

    Scores are summed in sorted order so that floating-point rounding cannot break ties between equal scores.
    """
    scores_df = fold_scores.groupBy(*by).agg(
        F.expr("sort_array(collect_list(f1)) AS scores")
    )
    return scores_df.selectExpr(
        *by,
        "aggregate(scores, 0D, (total, f1) -> total + f1) / size(scores) AS mean_f1",
        "sqrt(aggregate(scores, 0D, (total, f1) -> total + pow(f1 - mean_f1, 2)) / size(scores)) AS std_f1",
    )
