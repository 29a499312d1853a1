from __future__ import annotations

import pytest

from comeback.operators import metrics
from comeback.sources.tables import create_local_dataframe
from tests.helpers import collect_sorted_rows


def make_outcome_counts(spark, tn=0, fp=0, fn=0, tp=0):
    pairs = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    return metrics.count_outcomes(
        create_local_dataframe(spark, pairs, "label int, prediction int")
    )


def test_binary_metrics_use_label_1_as_positive_class(spark):
    actual = metrics.add_binary_metrics(
        make_outcome_counts(spark, 4, 10, 2, 21)
    ).first()
    assert actual == pytest.approx(
        (4, 10, 2, 21, 37, 25 / 37, 21 / 31, 21 / 23, 7 / 9, 23 / 30)
    )


def test_classification_report_includes_per_class_metrics_and_averages(spark):
    report = {
        row[0]: row[1:]
        for row in metrics.classification_report(
            make_outcome_counts(spark, 4, 10, 2, 21)
        ).collect()
    }
    assert report == {
        "0": pytest.approx((0.666667, 0.285714, 0.4, 14), abs=1e-6),
        "1": pytest.approx((0.677419, 0.913043, 0.777778, 23), abs=1e-6),
        "macro": pytest.approx((0.672043, 0.599379, 0.588889, 37), abs=1e-6),
        "weighted": pytest.approx((0.673351, 0.675676, 0.634835, 37), abs=1e-6),
        "accuracy": pytest.approx((None, None, 0.675676, 37), abs=1e-6),
    }


def test_absent_class_scores_zero_and_appears_in_confusion_matrix(spark):
    counts_df = make_outcome_counts(spark, tn=3)
    assert collect_sorted_rows(metrics.confusion_matrix(counts_df)) == [
        (0, 0, 3),
        (0, 1, 0),
        (1, 0, 0),
        (1, 1, 0),
    ]
    assert metrics.add_binary_metrics(counts_df).first()[5:] == (
        1.0,
        0.0,
        0.0,
        0.0,
        0.0,
    )
