"""Hyperparameter search grids for each model type."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from comeback.errors import ComebackError
from comeback.ml.classifier import Classifier
from comeback.ml.logistic import BalancedLogistic
from comeback.ml.selection import CANDIDATE_KS
from comeback.ml.tree_learners import BoostedTrees, RandomForest
from comeback.ml.validation import Candidate
from comeback.sources.tables import create_local_dataframe

_SETTING_TYPES = {
    "c": "double",
    "rate": "double",
    "depth": "int",
    "rounds": "int",
    "n_trees": "int",
    "k": "string",
}


@dataclass(frozen=True)
class ParamGrid:
    """Cartesian product of hyperparameter values, numbered from 1 with the last parameter varying fastest.

    `k` is the number of features to select. The other parameters are passed to `build`.
    """

    build: Callable[..., Classifier]
    values: Mapping[str, Sequence]

    def with_values(self, overrides: Mapping[str, Sequence] | None) -> ParamGrid:
        """Return a copy of the grid with the values of the given parameters overridden."""
        unknown_params = sorted(set(overrides or {}) - set(self.values))
        if unknown_params:
            raise ComebackError(
                f"The grid has no setting {', '.join(unknown_params)}; it has {', '.join(self.values)}"
            )
        if not all(
            isinstance(values, (list, tuple)) and values
            for values in (overrides or {}).values()
        ):
            raise ComebackError("Each setting of a grid needs a list of values")
        return replace(self, values={**self.values, **(overrides or {})})

    @property
    def settings(self) -> dict[int, dict]:
        """The hyperparameters of each candidate, keyed by candidate ID."""
        combinations = enumerate(product(*self.values.values()), start=1)
        return {
            candidate_id: dict(zip(self.values, combination))
            for candidate_id, combination in combinations
        }

    def candidates(self, **shared_params) -> dict[int, Candidate]:
        """Build the candidates, passing `shared_params` to every classifier."""

        def build_candidate(k, **params) -> Candidate:
            return Candidate(self.build(**params, **shared_params), k)

        return {
            candidate_id: build_candidate(**params)
            for candidate_id, params in self.settings.items()
        }

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per `candidate` and one column per hyperparameter."""
        rows = (
            [candidate_id, *(params | {"k": str(params["k"])}).values()]
            for candidate_id, params in self.settings.items()
        )
        param_schema = ", ".join(
            f"{name} {_SETTING_TYPES[name]}" for name in self.values
        )
        return create_local_dataframe(spark, rows, f"candidate int, {param_schema}")


def _boosted_trees(rounds: int, **settings) -> BoostedTrees:
    return BoostedTrees(n_trees=rounds, **settings)


CLASSIFIERS = {
    "logistic_regression": BalancedLogistic,
    "random_forest": RandomForest,
    "boosted_trees": BoostedTrees,
}

# Default search space for each model type.
GRIDS = {
    "logistic_regression": ParamGrid(
        BalancedLogistic, {"c": (0.01, 0.1, 1, 10, 100), "k": CANDIDATE_KS}
    ),
    "random_forest": ParamGrid(
        RandomForest, {"depth": (5, 10, None), "n_trees": (50, 100), "k": CANDIDATE_KS}
    ),
    "boosted_trees": ParamGrid(
        _boosted_trees,
        {
            "rate": (0.01, 0.1, 0.2),
            "depth": (3, 5, 7),
            "rounds": (50, 100, 200),
            "k": CANDIDATE_KS,
        },
    ),
}
