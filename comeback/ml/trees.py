"""Array-based decision trees, their table serialization, and batch prediction."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.errors import LimitExceededError
from comeback.functions.columns import array_literal, require_columns
from comeback.limits import MAX_TREE_NODES
from comeback.ml.stages import matrix_to_arrow, arrow_to_matrix

LEAF = -1

TREE_SCHEMA = (
    "tree_id bigint, feature array<bigint>, threshold array<double>, left_child array<bigint>,"
    " right_child array<bigint>, cover array<double>, value array<double>"
)


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays with one element per node, starting at the root.

    A row goes to the left child if its feature value is at most the threshold. `feature` is an index into
    the model's features, or `LEAF`. `cover` is the node's training weight.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left_child: np.ndarray
    right_child: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    def outputs(self, rows: np.ndarray) -> np.ndarray:
        """Return the value of the leaf that each row reaches."""
        node_ids = np.zeros(len(rows), dtype=np.int64)
        active_rows = np.arange(len(rows))
        while len(
            active_rows := active_rows[self.feature[node_ids[active_rows]] != LEAF]
        ):
            active_nodes = node_ids[active_rows]
            goes_left = (
                rows[active_rows, self.feature[active_nodes]]
                <= self.threshold[active_nodes]
            )
            node_ids[active_rows] = np.where(
                goes_left, self.left_child[active_nodes], self.right_child[active_nodes]
            )
        return self.value[node_ids]


@dataclass(frozen=True)
class Ensemble:
    """An additive ensemble of decision trees over named features."""

    names: Sequence[str]
    trees: Sequence[Tree]

    def total(self, features: Column) -> Column:
        """Return the sum of the tree outputs."""
        return self.apply(
            features,
            lambda rows: sum(tree.outputs(rows) for tree in self.trees),
            "double",
        )

    def running_totals(self, features: Column) -> Column:
        """Return the cumulative sums of the tree outputs as an array."""
        return self.apply(
            features,
            lambda rows: np.cumsum(
                [tree.outputs(rows) for tree in self.trees], axis=0
            ).T,
            "array<double>",
        )

    def apply(
        self,
        features: Column,
        batch_fn: Callable[[np.ndarray], np.ndarray],
        return_type: str,
    ) -> Column:
        """Evaluate a function of the trees on Arrow batches.

        Rows that fall on the same side of every split threshold are deduplicated and evaluated once per batch.
        """
        thresholds = [
            np.unique(
                np.concatenate(
                    [
                        tree.threshold[tree.feature == feature_index]
                        for tree in self.trees
                    ]
                )
            )
            for feature_index in range(len(self.names))
        ]

        def evaluate(batch: pa.Array) -> pa.Array:
            rows = np.nan_to_num(arrow_to_matrix(batch), nan=np.inf)
            unique_indices = [0]
            group_ids = np.zeros(len(rows), dtype=np.int64)
            for values, feature_thresholds in zip(rows.T, thresholds):
                group_keys = group_ids * (
                    len(feature_thresholds) + 1
                ) + np.searchsorted(feature_thresholds, values)
                _, unique_indices, group_ids = np.unique(
                    group_keys, return_index=True, return_inverse=True
                )
            results = batch_fn(rows[unique_indices])[group_ids]
            return pa.array(results) if results.ndim == 1 else matrix_to_arrow(results)

        return F.arrow_udf(evaluate, return_type)(features)


def validate_node_count(n_nodes: int, max_nodes: int) -> None:
    """Raise `LimitExceededError` if the trees are too large to collect and send to every executor."""
    if n_nodes > max_nodes:
        hint = f"use fewer or shallower ones, or raise {MAX_TREE_NODES.setting}"
        raise LimitExceededError(
            f"The trees have more than {max_nodes:,} nodes; {hint}"
        )


def trees_to_arrow(trees: Sequence[Tree], first_id: int = 0) -> pa.Table:
    """Convert trees to an Arrow table matching `TREE_SCHEMA`, with one row per tree."""
    arrays = {name: list(column) for name, column in zip(Tree._fields, zip(*trees))}
    return pa.table({"tree_id": first_id + np.arange(len(trees)), **arrays})


def collect_trees(trees_df: DataFrame) -> list[Tree]:
    """Collect the trees from a DataFrame matching `TREE_SCHEMA`, ordered by `tree_id`."""
    table = _collect_with_size_check(trees_df, "feature")
    columns = (
        [cell.values.to_numpy(zero_copy_only=False) for cell in table[name]]
        for name in Tree._fields
    )
    return [Tree(*arrays) for arrays in zip(*columns)]


def ensemble_to_dataframe(
    spark: SparkSession, ensemble: Ensemble, model_name: str
) -> DataFrame:
    """Serialize an ensemble to rows of `tree_id`, `model_name` and `nodes`. Leaf nodes have a null feature."""
    trees_df = spark.createDataFrame(trees_to_arrow(ensemble.trees))
    nodes_sql = f"""transform(feature, (position, i) -> struct(
        get(_names, int(position)) AS feature,
        if(position = {LEAF}, NULL, threshold[i]) AS threshold,
        if(position = {LEAF}, NULL, int(left_child[i])) AS left_child,
        if(position = {LEAF}, NULL, int(right_child[i])) AS right_child,
        cover[i] AS cover,
        if(position = {LEAF}, value[i], NULL) AS leaf_value
    ))"""
    return trees_df.withColumn(
        "_names", array_literal(ensemble.names, "array<string>")
    ).select(
        "tree_id",
        F.lit(model_name).alias("model_name"),
        F.expr(f"{nodes_sql} AS nodes"),
    )


def read_ensembles(models_df: DataFrame) -> dict[str, Ensemble]:
    """Deserialize stored trees into ensembles keyed by model name, each with only the features it splits on."""
    require_columns(
        models_df, ["tree_id", "model_name", "nodes"], "The table of models"
    )
    table = _collect_with_size_check(
        models_df.select("tree_id", "model_name", "nodes"), "nodes"
    )
    return {
        name: _build_ensemble_from_nodes(
            table.filter(pc.field("model_name") == name)["nodes"].combine_chunks()
        )
        for name in sorted(table["model_name"].unique().to_pylist())
    }


def _collect_with_size_check(trees_df: DataFrame, node_array_column: str) -> pa.Table:
    """Validate the total node count in `node_array_column`, then collect an Arrow table sorted by `tree_id`."""
    n_nodes = trees_df.selectExpr(
        f"coalesce(sum(size({node_array_column})), 0)"
    ).first()[0]
    validate_node_count(n_nodes, MAX_TREE_NODES.of(trees_df.sparkSession))
    return trees_df.toArrow().sort_by("tree_id")


def _build_ensemble_from_nodes(trees: pa.ListArray) -> Ensemble:
    nodes = trees.flatten()
    names = sorted(nodes.field("feature").drop_null().unique().to_pylist())
    feature_indices = pc.index_in(
        nodes.field("feature"), pa.array(names, pa.string())
    ).fill_null(LEAF)
    fields = ("threshold", "left_child", "right_child", "cover", "leaf_value")
    columns = (
        column.to_numpy()
        for column in (
            feature_indices,
            *(nodes.field(name).fill_null(0) for name in fields),
        )
    )
    offsets = trees.value_lengths().to_numpy().cumsum()[:-1]
    return Ensemble(
        names,
        [
            Tree(*arrays)
            for arrays in zip(*(np.split(column, offsets) for column in columns))
        ],
    )
