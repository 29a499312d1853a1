"""Binary classification metrics.

`count_outcomes` aggregates the predictions once, and the metrics are derived from its four confusion matrix counts.
Label 1 is the positive class. A metric is 0 when its denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.functions.columns import parse_expressions
from comeback.functions.numbers import divide_or_zero, sigmoid
from comeback.operators.ordering import sum_before, sum_overall, add_window_aggregates
from comeback.workspace import checkpoint

# Maps each outcome to its (label, prediction) pair.
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

N_ROWS = "(tn + fp + fn + tp)"
ACCURACY = divide_or_zero("tn + tp", N_ROWS)
F1 = divide_or_zero("2 * tp", "2 * tp + fp + fn")
ALL_POSITIVE_F1 = divide_or_zero("2 * (tp + fn)", f"tp + fn + {N_ROWS}")


def count_outcomes(
    predictions: DataFrame, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Count `tn`, `fp`, `fn` and `tp` per group from the `label` and `prediction` columns."""
    count_exprs = (
        f"coalesce(sum({weight}) FILTER (WHERE label = {label} AND prediction = {prediction}), 0) AS {name}"
        for name, (label, prediction) in OUTCOMES.items()
    )
    return predictions.groupBy(*by).agg(*parse_expressions(*count_exprs))


def sum_counts_by_group(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum outcome counts by the columns of `groups`, returning zeros for groups with no counts."""
    return (
        counts.unionByName(groups, allowMissingColumns=True)
        .groupBy(*groups.columns)
        .agg(
            *parse_expressions(
                *(f"coalesce(sum({name}), 0) AS {name}" for name in OUTCOMES)
            )
        )
    )


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Return `n_rows` by `label` and `prediction` as four rows per group, including zero counts."""
    cells = ", ".join(
        f"{label}, {prediction}, {name}"
        for name, (label, prediction) in OUTCOMES.items()
    )
    return counts.selectExpr(
        *_get_group_columns(counts), f"stack(4, {cells}) AS (label, prediction, n_rows)"
    )


def add_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, positive-class precision, recall and F1, and the F1 of an all-positive baseline."""
    return counts.selectExpr(
        "*",
        f"{N_ROWS} AS n_rows",
        f"{ACCURACY} AS accuracy",
        f"{divide_or_zero('tp', 'tp + fp')} AS precision",
        f"{divide_or_zero('tp', 'tp + fn')} AS recall",
        f"{F1} AS f1",
        f"{ALL_POSITIVE_F1} AS all_positive_f1",
    )


def per_class_metrics(counts: DataFrame) -> DataFrame:
    """Return counts, precision, recall and F1 for each label, as two rows per group."""
    stack_expr = "stack(2, 0, tn + fp, tn + fn, tn, 1, tp + fn, tp + fp, tp)"
    return counts.selectExpr(
        *_get_group_columns(counts),
        f"{stack_expr} AS (label, support, n_predicted, n_correct)",
    ).selectExpr(
        "*",
        f"{divide_or_zero('n_correct', 'n_predicted')} AS precision",
        f"{divide_or_zero('n_correct', 'support')} AS recall",
        f"{divide_or_zero('2 * n_correct', 'support + n_predicted')} AS f1",
    )


def classification_report(counts: DataFrame) -> DataFrame:
    """Return five rows per group: '0', '1', their 'macro' and 'weighted' averages, and 'accuracy' (in `f1`)."""
    # Every item is a weighted average over classes. Accuracy is recall weighted by support.
    stack_expr = """stack(4,
        string(label), 1L, precision, recall, f1,
        'macro', 1L, precision, recall, f1,
        'weighted', support, precision, recall, f1,
        'accuracy', support, double(NULL), double(NULL), recall
    ) AS (item, weight, precision, recall, f1)"""
    average_exprs = (
        f"if(count({name}) = 0, NULL, {divide_or_zero(f'sum(weight * {name})', 'sum(weight)')}) AS {name}"
        for name in ("precision", "recall", "f1")
    )
    group_cols = _get_group_columns(counts)
    return (
        per_class_metrics(counts)
        .selectExpr(*group_cols, "support", stack_expr)
        .groupBy(*group_cols, "item")
        .agg(*parse_expressions(*average_exprs, "sum(support) AS support"))
    )


def threshold_curve(scores: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return outcome counts at each distinct `log_odds` threshold, with its descending rank as `position`.

    Scores at or above the threshold are predicted positive. Log-odds are rounded to nine decimals so that
    floating-point differences caused by summation order do not create separate thresholds.
    """
    counts = scores.groupBy(*by, F.expr("round(log_odds, 9) AS log_odds")).agg(
        *parse_expressions(
            "count_if(label = 0) AS n_negative", "count_if(label = 1) AS n_positive"
        )
    )
    aggregates = {"n_higher": sum_before("1")}
    for name in ("n_negative", "n_positive"):
        aggregates |= {
            f"{name}_higher": sum_before(name),
            f"{name}_overall": sum_overall(name),
        }
    return add_window_aggregates(
        checkpoint(counts), ["-log_odds"], by, **aggregates
    ).selectExpr(
        *by,
        "n_higher + 1 AS position",
        "log_odds",
        f"{sigmoid('log_odds')} AS threshold",
        "n_negative_overall - n_negative_higher - n_negative AS tn",
        "n_negative_higher + n_negative AS fp",
        "n_positive_overall - n_positive_higher - n_positive AS fn",
        "n_positive_higher + n_positive AS tp",
    )


def add_threshold_metrics(counts: DataFrame) -> DataFrame:
    """Add metrics for threshold tuning: positive-class precision, recall and F1, and negative-class recall."""
    metrics_df = add_binary_metrics(counts).drop(
        "n_rows", "accuracy", "all_positive_f1"
    )
    return metrics_df.selectExpr(
        "*", f"{divide_or_zero('tn', 'tn + fp')} AS negative_recall"
    )


def _get_group_columns(counts: DataFrame) -> list[str]:
    return [name for name in counts.columns if name not in OUTCOMES]
