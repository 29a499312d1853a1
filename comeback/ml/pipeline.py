"""Training pipeline that combines the encoder, feature selector and classifier into one `PipelineModel`."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from comeback.domains import CONTRIBUTOR
from comeback.errors import TooFewRows
from comeback.ml.classifier import Classifier
from comeback.ml.encoding import FeatureEncoder
from comeback.ml.selection import FeatureCount, SelectKBest
from comeback.ml.stages import deduplicate_with_counts
from comeback.operators.splitting import ClassCounts, DatasetSplit, stratified_split

MIN_ROWS_PER_LABEL = 10


def require_both_labels(counts: ClassCounts) -> None:
    """Raise `TooFewRows` if either class has too few rows to train and test a model."""
    if min(counts) < MIN_ROWS_PER_LABEL:
        raise TooFewRows(
            f"Training needs {MIN_ROWS_PER_LABEL} rows of each label, not {counts.negative} and {counts.positive}"
        )


def split_for_training(df: DataFrame, key_col: str = CONTRIBUTOR) -> DatasetSplit:
    """Create a stratified split and validate that both classes have enough rows."""
    split = stratified_split(df, key_col)
    require_both_labels(split.counts)
    return split


def fit_pipeline(
    df: DataFrame,
    classifier: Classifier,
    k: FeatureCount = "all",
    encoder: FeatureEncoder | None = None,
) -> PipelineModel:
    """Fit all three stages on `df` only. The fitted model adds `features`, `probability` and `prediction`."""
    encoder = encoder or FeatureEncoder()
    return Pipeline(stages=[encoder, SelectKBest(k), classifier]).fit(
        deduplicate_with_counts(df, [*encoder.inputs, "label"])
    )


def selected_features(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Apply the encoding and feature selection stages to add the classifier's input `features`."""
    return PipelineModel(model.stages[:-1]).transform(df)
