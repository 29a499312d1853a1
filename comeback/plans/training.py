"""Jobs that select, tune, evaluate and save models.

Jobs that read a labelled dataset preprocess it unless `preprocessed` is set.
They raise `TooFewRows` if a class has too few rows to train on.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from comeback.ml import experiments
from comeback.ml.encoding import preprocess
from comeback.ml.grids import CLASSIFIERS, GRIDS, ParamGrid
from comeback.ml.pipeline import fit_pipeline, require_both_labels, split_for_training
from comeback.ml.selection import FeatureCount
from comeback.ml.validation import Candidate, CrossValidation, summarise_folds
from comeback.operators import cohort, metrics
from comeback.operators.splitting import DatasetSplit, count_classes
from comeback.sources.documents import write_report
from comeback.sources.inputs import read_dataset, read_activity_log
from comeback.sources.tables import write_table, write_tables
from comeback.workspace import checkpoint, run_concurrently


def sweep_freeze_point(
    spark: SparkSession,
    source: str,
    output: str,
    ns: Sequence[int] = cohort.CANDIDATE_NS,
    window: timedelta = cohort.DEFAULT_WINDOW,
    min_trusted_rows: int = experiments.MIN_TRUSTED_ROWS,
    log_gap: bool = False,
) -> DataFrame:
    """Sweep the number of observed pull requests and write the baseline's validation `scores` for each value."""
    scores = experiments.sweep_freeze_point(
        read_activity_log(spark, source), ns, window, min_trusted_rows, log_gap
    )
    return write_table(scores, f"{output}/scores")


def compare_models(
    spark: SparkSession,
    source: str,
    output: str,
    k: FeatureCount = 4,
    preprocessed: bool = False,
) -> DataFrame:
    """Compare the three model types on the same cross-validation folds of the training set, and on the test set.

    Writes `fold_scores` and `comparison`.
    """
    split = split_for_training(read_features(spark, source, preprocessed))
    cv = CrossValidation(split.subset("train"))
    candidates = {
        name: Candidate(classifier(), k) for name, classifier in CLASSIFIERS.items()
    }
    cv.prepare(candidates.values())

    def cross_validate(name: str) -> DataFrame:
        return checkpoint(cv.fold_scores({1: candidates[name]}).drop("candidate"))

    def evaluate_on_test(name: str) -> DataFrame:
        return metrics.add_binary_metrics(
            _count_test_outcomes(cv.fit(candidates[name]), split)
        )

    def evaluate_models(evaluate: Callable[[str], DataFrame]) -> DataFrame:
        results = run_concurrently(
            spark, (partial(evaluate, name) for name in candidates)
        )
        named_results = (
            result.select(F.lit(name).alias("model"), "*")
            for name, result in zip(candidates, results)
        )
        return reduce(DataFrame.union, named_results)

    fold_scores, test_metrics = run_concurrently(
        spark,
        (
            partial(evaluate_models, evaluate)
            for evaluate in (cross_validate, evaluate_on_test)
        ),
    )
    joined = summarise_folds(fold_scores, by=["model"]).join(test_metrics, "model")
    comparison = joined.selectExpr(
        "model",
        f"{split.sizes['train'].total}L AS n_train",
        "n_rows AS n_test",
        "mean_f1 AS cv_mean_f1",
        "std_f1 AS cv_std_f1",
        "* EXCEPT (model, n_rows, mean_f1, std_f1)",
    )
    return write_tables(output, fold_scores=fold_scores, comparison=comparison)[
        "comparison"
    ]


def tune_model(
    spark: SparkSession,
    source: str,
    output: str,
    kind: str = "boosted_trees",
    grid: Mapping[str, Sequence] | None = None,
    preprocessed: bool = False,
) -> DataFrame:
    """Grid-search one model type on the training set, refit the best candidate and evaluate it on the test set.

    `grid` overrides the values of individual hyperparameters. Writes `fold_scores` (used to resume an interrupted
    search), `candidates`, and `report.json` with the best hyperparameters and their test metrics.
    """
    split = split_for_training(read_features(spark, source, preprocessed))
    search = _run_grid_search(
        split.subset("train"), GRIDS[kind].with_values(grid), output
    )
    test_metrics = (
        metrics.add_binary_metrics(_count_test_outcomes(search.model, split))
        .first()
        .asDict()
    )
    write_report(spark, output, best=search.best.asDict(), test=test_metrics)
    metric_columns = {
        name: F.lit(test_metrics[name]).cast("bigint") for name in metrics.OUTCOMES
    } | {"test_f1": F.lit(test_metrics["f1"])}
    best_metric_columns = {
        name: F.when(F.col("is_best"), value) for name, value in metric_columns.items()
    }
    return write_table(
        search.candidates.withColumns(best_metric_columns), f"{output}/candidates"
    )


def train_final_model(
    spark: SparkSession,
    source: str,
    output: str,
    grid: Mapping[str, Sequence] | None = None,
    weighted: bool = True,
    preprocessed: bool = False,
) -> DataFrame:
    """Tune boosted trees on the training and validation sets, test the best model once and save it to `model`.

    If `weighted` is set, every fit weights the positive class by the class ratio. Also writes `fold_scores`,
    `candidates`, `test_metrics`, `confusion_matrix`, `classification_report` and `predictions` for all
    contributors. Returns the predictions with the selected hyperparameters.
    """
    split = split_for_training(read_features(spark, source, preprocessed))
    positive_weight = split.sizes["final_train"].ratio if weighted else 1.0
    param_grid = GRIDS["boosted_trees"].with_values(grid)
    search = _run_grid_search(
        split.subset("final_train"), param_grid, output, positive_weight=positive_weight
    )
    predictions, _ = run_concurrently(
        spark,
        [
            lambda: write_table(
                search.model.transform(split.rows).drop("features"),
                f"{output}/predictions",
            ),
            lambda: save_model(search.model, output),
        ],
    )
    outcomes = checkpoint(metrics.count_outcomes(predictions.filter("split = 'test'")))
    write_tables(
        output,
        candidates=search.candidates,
        test_metrics=metrics.add_binary_metrics(outcomes),
        confusion_matrix=metrics.confusion_matrix(outcomes),
        classification_report=metrics.classification_report(outcomes),
    )
    write_report(
        spark, output, positive_weight=positive_weight, best=search.best.asDict()
    )
    best_params = {"positive_weight": positive_weight} | {
        name: search.best[name] for name in param_grid.values
    }
    return predictions.withColumns(
        {name: F.lit(value) for name, value in best_params.items()}
    )


def train_on_all_rows(
    spark: SparkSession,
    source: str,
    output: str,
    kind: str = "boosted_trees",
    k: FeatureCount = 4,
    preprocessed: bool = False,
) -> PipelineModel:
    """Fit a model with default hyperparameters on the full labelled dataset and save it to `model`."""
    dataset = read_features(spark, source, preprocessed)
    require_both_labels(count_classes(dataset))
    model = fit_pipeline(dataset, CLASSIFIERS[kind](), k)
    save_model(model, output)
    return model


def read_features(
    spark: SparkSession, source: str, preprocessed: bool = False, labelled: bool = True
) -> DataFrame:
    """Read a contributor dataset as model input, preprocessing it unless `preprocessed` is set."""
    dataset = read_dataset(spark, source, labelled)
    return dataset if preprocessed else preprocess(dataset)


def save_model(model: PipelineModel, output: str) -> None:
    """Save the fitted pipeline (encoder, selector and classifier) to `model`, overwriting any existing one."""
    model.write().overwrite().save(f"{output}/model")


class _GridSearchResult(NamedTuple):
    candidates: DataFrame
    best: Row
    model: PipelineModel


def _run_grid_search(
    rows: DataFrame, grid: ParamGrid, output: str, **fixed_params
) -> _GridSearchResult:
    """Cross-validate a parameter grid and refit the candidate with the highest mean F1 (the first on ties)."""
    candidates = grid.candidates(**fixed_params)
    cv = CrossValidation(rows)
    fold_scores = cv.stored_fold_scores(candidates, f"{output}/fold_scores")
    cv_results = checkpoint(
        grid.table(rows.sparkSession).join(summarise_folds(fold_scores), "candidate")
    )
    best = cv_results.orderBy(F.desc("mean_f1"), "candidate").first()
    flagged = cv_results.selectExpr("*", f"candidate = {best.candidate} AS is_best")
    return _GridSearchResult(flagged, best, cv.fit(candidates[best.candidate]))


def _count_test_outcomes(model: PipelineModel, split: DatasetSplit) -> DataFrame:
    return checkpoint(metrics.count_outcomes(model.transform(split.subset("test"))))
