"""Encode a labelled dataset as named numeric features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.domains import (
    AUTHOR_ASSOCIATION,
    AVG_DAYS_BETWEEN_PRS,
    N_OBSERVED,
    NUMERIC_FEATURES,
)
from comeback.errors import SchemaError
from comeback.functions.columns import array_literal, quoted, require_columns
from comeback.limits import MAX_CATEGORIES
from comeback.ml.stages import FittedStage, feature_names, declare_param, with_features
from comeback.workspace import collect_bounded

# Feature naming convention in saved models: `cat__<column>_<value>` and `remainder__<column>`.
CATEGORY_PREFIX = "cat__"
NUMERIC_PREFIX = "remainder__"
NULL_CATEGORY = "nan"


def preprocess(
    dataset: DataFrame,
    constant_column: str = N_OBSERVED,
    skewed_column: str = AVG_DAYS_BETWEEN_PRS,
) -> DataFrame:
    """Drop the constant column, if present, and apply log1p to the right-skewed column."""
    return dataset.drop(constant_column).withColumn(
        skewed_column, F.log1p(quoted(skewed_column))
    )


class FeatureEncoder(Estimator):
    """Estimator that one-hot encodes a categorical column and appends the numeric columns unscaled.

    Categories are sorted by code point, nulls last. An unseen category encodes as all zeros, or fails the job
    if `strict` is set.
    """

    def __init__(
        self,
        category: str = AUTHOR_ASSOCIATION,
        numeric: Sequence[str] = NUMERIC_FEATURES,
        strict: bool = False,
    ):
        super().__init__()
        self.category = category
        self.numeric = list(numeric)
        self.strict = strict

    @property
    def inputs(self) -> list[str]:
        """The input column names."""
        return [self.category, *self.numeric]

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        require_columns(dataset, self.inputs, "The training data")
        distinct_df = dataset.selectExpr(f"string({quoted(self.category)})").distinct()
        error_context = (
            f"values of {self.category}; merge some, or raise {MAX_CATEGORIES.setting}"
        )
        values = [
            row[0]
            for row in collect_bounded(
                distinct_df, MAX_CATEGORIES.of(dataset.sparkSession), error_context
            )
        ]
        categories = sorted(values, key=lambda value: (value is None, value))
        return FeatureEncoderModel(
            category=self.category,
            vocabulary=categories,
            numeric=self.numeric,
            strict=self.strict,
        )


class FeatureEncoderModel(FittedStage):
    """Fitted encoder that builds a `features` column from the categorical and numeric input columns."""

    category = declare_param("category", "the column to encode")
    vocabulary = declare_param(
        "vocabulary", "its known values, in the order of their features"
    )
    numeric = declare_param("numeric", "the columns that pass through")
    strict = declare_param("strict", "whether an unknown value is an error")

    @property
    def categories(self) -> list[str | None]:
        """The categories seen during fitting, indexed by feature position."""
        return self.getOrDefault(self.vocabulary)

    @property
    def names(self) -> list[str]:
        """The names of all features, in order."""
        prefix = f"{CATEGORY_PREFIX}{self.getOrDefault(self.category)}_"
        one_hot_names = [
            prefix + (NULL_CATEGORY if value is None else value)
            for value in self.categories
        ]
        return one_hot_names + [
            NUMERIC_PREFIX + name for name in self.getOrDefault(self.numeric)
        ]

    def category_report(self, dataset: DataFrame) -> DataFrame:
        """Return each category's row count (`n_rows`) and feature index (`position`, null if unseen)."""
        category = quoted(self.getOrDefault(self.category))
        counts_df = dataset.groupBy(category).agg(F.expr("count(*) AS n_rows"))
        return self._with_position(counts_df).withColumnRenamed("_position", "position")

    def _with_position(self, dataset: DataFrame) -> DataFrame:
        value_expr = f"string({quoted(self.getOrDefault(self.category))})"
        null_position = (
            self.categories.index(None) if None in self.categories else "NULL"
        )
        position_expr = f"if({value_expr} IS NULL, {null_position}, int(nullif(array_position(_known, {value_expr}), 0)) - 1)"
        with_vocabulary_df = dataset.withColumn(
            "_known", array_literal(self.categories, "array<string>")
        )
        return with_vocabulary_df.selectExpr(
            "* EXCEPT (_known)", f"{position_expr} AS _position"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        category = self.getOrDefault(self.category)
        numeric = self.getOrDefault(self.numeric)
        require_columns(dataset, [category, *numeric], "The data to encode")
        numeric_exprs = ", ".join(
            f"coalesce(nanvl(double({quoted(name)}), NULL), raise_error('A numeric feature is missing'))"
            for name in numeric
        )
        n_categories = len(self.categories)
        one_hot_expr = f"array_repeat(0D, _position) || array(1D) || array_repeat(0D, {n_categories - 1} - _position)"
        unseen_expr = f"array_repeat(0D, {n_categories})"
        if self.getOrDefault(self.strict):
            unseen_expr = f"raise_error('Unknown category: ' || coalesce(string({quoted(category)}), 'null'))"
        features = F.expr(
            f"if(_position IS NULL, {unseen_expr}, {one_hot_expr}) || array({numeric_exprs})"
        )
        return with_features(self._with_position(dataset), features, self.names).drop(
            "_position"
        )


def explode_features(encoded_df: DataFrame) -> DataFrame:
    """Explode `features` into rows of `position`, `feature` and `feature_value`, including zero values."""
    exploded_df = encoded_df.selectExpr(
        "* EXCEPT (features)", "posexplode(features) AS (position, feature_value)"
    )
    return exploded_df.withColumn(
        "feature",
        F.get(array_literal(feature_names(encoded_df), "array<string>"), "position"),
    )


def assemble_features_by_name(
    dataset: DataFrame, names: Sequence[str], category: str = AUTHOR_ASSOCIATION
) -> Column:
    """Build the feature array from a saved model's feature names. A null category encodes as all zeros."""
    one_hot_prefix = f"{CATEGORY_PREFIX}{category}_"
    unknown_names = [
        name for name in names if not name.startswith((one_hot_prefix, NUMERIC_PREFIX))
    ]
    if unknown_names:
        raise SchemaError(f"No column gives the features {', '.join(unknown_names)}")
    source_columns = [
        (
            category
            if name.startswith(one_hot_prefix)
            else name.removeprefix(NUMERIC_PREFIX)
        )
        for name in names
    ]
    require_columns(dataset, dict.fromkeys(source_columns), "The data to score")
    feature_columns = (
        (
            F.equal_null(
                quoted(source_column), F.lit(name.removeprefix(one_hot_prefix))
            )
            if name.startswith(one_hot_prefix)
            else F.col(quoted(source_column))
        )
        for name, source_column in zip(names, source_columns)
    )
    return F.array(*(column.cast("double") for column in feature_columns)).cast(
        "array<double>"
    )
