"""Jobs that score contributors with saved models and explain the scores."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.domains import CONTRIBUTOR, AVG_DAYS_BETWEEN_PRS
from comeback.errors import ComebackError
from comeback.ml import explain, scoring
from comeback.ml.encoding import NUMERIC_PREFIX
from comeback.ml.pipeline import fit_pipeline, split_for_training
from comeback.ml.selection import FeatureCount
from comeback.ml.tree_learners import BoostedTrees, is_boosted
from comeback.ml.trees import ensemble_to_dataframe, read_ensembles
from comeback.operators import metrics
from comeback.plans.training import read_features, save_model
from comeback.sources.tables import write_table
from comeback.workspace import checkpoint, run_concurrently

GAP_FEATURE = NUMERIC_PREFIX + AVG_DAYS_BETWEEN_PRS

_ATTRIBUTION_COLUMNS = (
    CONTRIBUTOR,
    "feature",
    "feature_value",
    "shap_value",
    "base_value",
)


def score_with_model(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Score contributors with a model saved by a training job and write the results to `scores`."""
    scored = PipelineModel.load(model).transform(
        read_features(spark, source, labelled=False)
    )
    return write_table(
        scored.select(CONTRIBUTOR, "probability", "prediction"), f"{output}/scores"
    )


def score_with_trees(
    spark: SparkSession, source: str, trees: str, output: str
) -> DataFrame:
    """Score contributors with every model in a table of boosted trees and write the results to `scores`."""
    scored = scoring.score(
        read_features(spark, source, labelled=False),
        read_ensembles(spark.read.parquet(trees)),
    )
    columns = ["model_name", CONTRIBUTOR, "log_odds", "probability", "prediction"]
    return write_table(scored.select(*columns), f"{output}/scores")


def tune_threshold(
    spark: SparkSession, source: str, trees: str, output: str
) -> DataFrame:
    """Evaluate all decision thresholds on labelled contributors, for each model in a table of boosted trees.

    Writes all results to `thresholds`. Each model's highest-F1 threshold (the strictest on ties) is written to
    `best`, alongside the metrics at the default threshold of 0.5.
    """
    scored = scoring.score(
        read_features(spark, source), read_ensembles(spark.read.parquet(trees))
    )
    scores = checkpoint(scored.select("model_name", "log_odds", "label", "prediction"))
    curve = checkpoint(
        metrics.add_threshold_metrics(metrics.threshold_curve(scores, ["model_name"]))
    )
    best_positions = curve.groupBy("model_name").agg(
        F.expr("min_by(position, struct(-f1, position)) AS _best")
    )
    # Safe to broadcast: there is only one row per model.
    flagged = curve.join(F.broadcast(best_positions), "model_name").selectExpr(
        "* EXCEPT (_best)", "position = _best AS is_best"
    )
    thresholds = write_table(flagged, f"{output}/thresholds")

    default_metrics = metrics.add_threshold_metrics(
        metrics.count_outcomes(scores, ["model_name"])
    )
    default_metrics = default_metrics.withColumnsRenamed(
        {name: f"{name}_at_half" for name in default_metrics.columns[1:]}
    )
    write_table(
        thresholds.filter("is_best")
        .drop("is_best")
        .join(default_metrics, "model_name"),
        f"{output}/best",
    )
    return thresholds


def attribute_with_trees(
    spark: SparkSession, source: str, trees: str, output: str
) -> DataFrame:
    """Write exact per-feature SHAP values, in log-odds, to `attributions` for every model in `trees`."""
    models = read_ensembles(spark.read.parquet(trees))
    attributions = explain.explode_contributions(
        explain.explain_models(read_features(spark, source, labelled=False), models)
    )
    return write_table(
        attributions.select("model_name", *_ATTRIBUTION_COLUMNS),
        f"{output}/attributions",
    )


def explain_model(
    spark: SparkSession,
    source: str,
    model: str,
    output: str,
    preprocessed: bool = False,
) -> DataFrame:
    """Explain a saved boosted model on the test split of the dataset it was trained on.

    Writes the tables `trees`, `attributions`, `summary`, `importance`, `waterfall` and `dependence` (for the
    mean gap feature).
    """
    split = split_for_training(read_features(spark, source, preprocessed))
    pipeline = PipelineModel.load(model)
    if not is_boosted(pipeline.stages[-1]):
        raise ComebackError(
            f"Only boosted trees can be explained, and {model} holds another kind of model"
        )
    return _write_explanation(pipeline, split.subset("test"), output)


def train_and_explain(
    spark: SparkSession,
    source: str,
    output: str,
    rate: float = 0.1,
    depth: int = 3,
    rounds: int = 100,
    k: FeatureCount = 4,
) -> DataFrame:
    """Fit class-weighted boosted trees with the given hyperparameters, save to `model` and explain the test set."""
    split = split_for_training(read_features(spark, source))
    booster = BoostedTrees(
        rounds, depth, rate, positive_weight=split.sizes["final_train"].ratio
    )
    model = fit_pipeline(split.subset("final_train"), booster, k)
    tasks = [
        partial(_write_explanation, model, split.subset("test"), output),
        partial(save_model, model, output),
    ]
    return run_concurrently(spark, tasks)[0]


def _write_explanation(model: PipelineModel, rows: DataFrame, output: str) -> DataFrame:
    spark, model_name = rows.sparkSession, "trained"
    explained = explain.explain_pipeline(rows, model, model_name)
    attributions = checkpoint(
        explained.select(
            "model_name", CONTRIBUTOR, "log_odds", "base_value", "contributions"
        )
    )
    table_builders = {
        "attributions": lambda: explain.explode_contributions(attributions).select(
            *_ATTRIBUTION_COLUMNS, "log_odds"
        ),
        "trees": lambda: ensemble_to_dataframe(
            spark, model.stages[-1].ensemble, model_name
        ),
        "summary": lambda: explain.summary(attributions),
        "importance": lambda: explain.compute_feature_importance(attributions),
        "waterfall": lambda: explain.compute_waterfall(attributions, CONTRIBUTOR),
        "dependence": lambda: explain.compute_dependence(
            attributions, CONTRIBUTOR, GAP_FEATURE
        ),
    }

    def build_and_write(table_name: str) -> DataFrame:
        return write_table(table_builders[table_name](), f"{output}/{table_name}")

    return run_concurrently(
        spark, (partial(build_and_write, table_name) for table_name in table_builders)
    )[0]
