from __future__ import annotations

import numpy as np

from comeback.llm.quality_classifier import (
    CoTrainingConfig,
    classify_quality,
    fit_quality,
)
from comeback.sources.tables import read_table, create_local_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    add_conflicting_columns,
)


def make_labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, quality int")


def spam(seed: int) -> str:
    """Generate synthetic spam by appending symbols to words."""
    return generate_text(60, seed).replace(" ", "$$$ ")


def test_holdout_predictions_are_accurate_and_calibrated(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scores = classify_quality(docs, labels.where("doc_id % 3 > 0"))
    held_out = scores.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert scores.count() == docs.count()
    assert (held_out.kept == (held_out.quality == 1)).mean() >= 0.97
    assert held_out.kept[held_out.quality == 1].mean() >= 0.99
    assert abs(held_out.probability.mean() - held_out.quality.mean()) < 0.03


def test_co_training_propagates_pseudo_labels_between_views(spark):
    def generate_digits(seed: int) -> str:
        return " ".join(map(str, np.random.default_rng(seed).integers(10**6, size=60)))

    # Only the first two groups are labelled. The third shares only its host with the spam, the fourth only its style.
    groups = [
        (lambda seed: generate_text(60, seed), "good"),
        (spam, "farm"),
        (generate_digits, "farm"),
        (spam, "new farm"),
    ]
    docs = make_documents(
        spark, [(n, groups[n // 100][0](n), groups[n // 100][1]) for n in range(400)]
    )
    labels = make_labels(
        spark, [(doc_id, int(doc_id < 100)) for doc_id in range(0, 200, 2)]
    )
    unseen_docs = make_documents(
        spark,
        [
            (1, generate_digits(1000), "elsewhere"),
            (2, generate_text(60, 1000), "new farm"),
        ],
    )

    baseline, co_trained = (
        fit_quality(docs, labels, CoTrainingConfig(metadata=["source"], rounds=n))
        for n in (0, 2)
    )
    (digits_before, host_before), (digits_after, host_after) = (
        sorted(model.score(unseen_docs).collect()) for model in (baseline, co_trained)
    )
    assert min(co_trained.n_received.values()) > 0
    assert digits_after.content_probability < 0.1 < digits_before.content_probability
    assert host_after.metadata_probability < 0.1 < host_before.metadata_probability
    assert collect_sorted_rows(co_trained.accepted(docs), "doc_id") == [
        (doc_id,) for doc_id in range(100)
    ]


def test_handles_edge_case_rows_and_labels_with_capped_sample(spark):
    rows = [
        (doc_id, spam(doc_id) if doc_id % 4 == 0 else generate_text(60, doc_id))
        for doc_id in range(200)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 200),
        rows[1],
        (None, generate_text(60, 7)),
        (300, generate_text(50_000, 1)),
    ]
    docs = add_conflicting_columns(make_documents(spark, rows))
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(150)]
    labels = make_labels(
        spark, [*labels, (1, 0), (2, None), (3, 7), (None, 0), (200, 1), (999, 0)]
    )
    config = CoTrainingConfig(max_labelled=80, max_exchanged=10, rounds=1)
    scores, repartitioned_scores = (
        collect_sorted_rows(classify_quality(df, labels, config))
        for df in (docs, docs.repartition(3))
    )
    is_accepted = {row[0]: row[-1] for row in scores}
    assert len(scores) == len(rows)
    assert [is_accepted[doc_id] for doc_id in range(200)] == [
        doc_id % 4 > 0 for doc_id in range(200)
    ]
    assert [is_accepted[doc_id] for doc_id in (200, 201, 202, None, 300)] == [
        False,
        False,
        False,
        True,
        True,
    ]
    np.testing.assert_allclose(
        [row[-2] for row in scores], [row[-2] for row in repartitioned_scores]
    )


def test_accepts_all_nonblank_documents_when_a_class_is_missing(spark):
    docs = add_conflicting_columns(
        make_documents(spark, [(1, "some words"), (2, None), (3, spam(3))])
    )
    model = fit_quality(docs, make_labels(spark, [(1, 0)]))
    assert model.accepted(docs).columns == docs.columns
    assert collect_sorted_rows(model.score(docs), "doc_id", "probability") == [
        (1, 1.0),
        (2, 0.0),
        (3, 1.0),
    ]
    assert (
        classify_quality(make_documents(spark, []), make_labels(spark, [])).count() == 0
    )
