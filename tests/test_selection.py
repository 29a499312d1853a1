from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from comeback.ml import information
from comeback.ml.encoding import FeatureEncoder
from comeback.ml.selection import SelectKBest, top_k_positions
from comeback.ml.stages import feature_names
from comeback.plans.features import select_features
from comeback.queries import features, support
from comeback.sources.tables import create_local_dataframe
from tests import brute_force
from tests.helpers import make_synthetic_cohort, read_report, to_spark, write_frame


def make_sample_cases() -> dict[str, tuple[np.ndarray, np.ndarray]]:
    rng = np.random.default_rng(0)
    y = (rng.random(300) < 0.6).astype(int)
    return {
        "continuous": (rng.normal(y), y),
        "indicator": (1.0 * (rng.random(300) < 0.2 + 0.5 * y), y),
        "many ties": (np.log1p(np.floor(rng.exponential(60 - 45 * y))), y),
        "even spacing": (np.floor(rng.exponential(60 - 45 * y)), y),
        "two of a label": (
            np.array([0.0, 1, 1, 1, 7, 7, 7, 8, 20]),
            np.array([0, 0, 1, 1, 1, 1, 1, 1, 1]),
        ),
        "beside a crowd": (
            np.array([0.0] * 100 + [1, 2.5] + [9] * 100),
            np.array([0] * 97 + [1] * 105),
        ),
    }


def compute_mutual_information(spark, cases) -> dict[str, float]:
    samples_pdf = pd.concat(
        pd.DataFrame(
            {
                "name": name,
                "value": np.asarray(x, float),
                "n_negative": 1 - np.array(y),
                "n_positive": y,
            }
        )
        for name, (x, y) in cases.items()
    )
    counts_df = to_spark(
        spark, samples_pdf.groupby(["name", "value"], as_index=False).sum()
    )
    return dict(information.mutual_information(counts_df, ["name"]).collect())


@pytest.fixture(scope="module")
def scores(spark) -> dict[str, float]:
    return compute_mutual_information(spark, make_sample_cases())


@pytest.mark.parametrize("name", make_sample_cases())
def test_mutual_information_matches_mean_over_tie_breaking_noise(scores, name):
    rng = np.random.default_rng(1)
    estimates = [
        brute_force.mutual_information(*make_sample_cases()[name], rng)
        for _ in range(150)
    ]
    assert scores[name] == pytest.approx(
        np.mean(estimates), abs=4 * np.std(estimates) / np.sqrt(len(estimates)) + 1e-8
    )


def test_mutual_information_is_independent_of_slice_and_block_size(
    spark, scores, tiny_slices, monkeypatch
):
    monkeypatch.setattr(information, "_BLOCK", 8)
    assert compute_mutual_information(spark, make_sample_cases()) == pytest.approx(
        scores, abs=1e-9
    )


def test_mutual_information_is_unchanged_by_chunked_summation(
    spark, scores, monkeypatch
):
    monkeypatch.setattr(information, "_TERMS_PER_ROW", 7)
    assert compute_mutual_information(spark, make_sample_cases()) == pytest.approx(
        scores, abs=1e-9
    )


def test_mutual_information_sums_all_terms_for_100k_tied_neighbours(spark):
    # Two negative rows are tied with many positive rows; the remaining positives have a distant value.
    n_tied, n_distant = 100_000, 300_000
    psi = np.concatenate(
        [
            [np.nan, 0],
            np.cumsum(1 / np.arange(1, n_tied + n_distant + 2, dtype=np.longdouble)),
        ]
    )
    negative_term = 2 * (psi[1] - psi[2] - psi[1 : n_tied + 2].mean())
    positive_term = (
        n_tied * (psi[n_tied] - psi[n_tied + 2])
        - (n_tied + n_distant) * psi[n_tied + n_distant]
    )
    schema = "g int, value double, n_negative bigint, n_positive bigint"
    counts_df = create_local_dataframe(
        spark, [(0, 0.0, 2, n_tied), (0, 9.0, 0, n_distant)], schema
    )
    expected = float(
        psi[-1] + (negative_term + positive_term) / (n_tied + n_distant + 2)
    )
    assert information.mutual_information(
        counts_df, ["g"]
    ).first().score == pytest.approx(expected, abs=2e-10)


def test_mutual_information_matches_known_values(spark):
    cases = {
        "apart": ([0, 1, 3, 7, 100, 101, 103, 107], [0] * 4 + [1] * 4),
        "constant": ([5] * 9, [0] * 4 + [1] * 5),
        "one label": ([1, 2, 3], [1, 1, 1]),
        "a label with one row": ([1, 2, 3, 50], [1, 1, 1, 0]),
    }
    expected = dict.fromkeys(cases, 0) | {"apart": 1 / 4 + 1 / 5 + 1 / 6 + 1 / 7}
    assert compute_mutual_information(spark, cases) == pytest.approx(expected, abs=1e-8)


def test_top_k_breaks_ties_by_higher_position():
    tied_scores = {0: 0.5, 1: 0.1, 2: 0.1, 3: 0.0}
    assert [top_k_positions(tied_scores, k) for k in (2, 9, "all")] == [
        (0, 2),
        (0, 1, 2, 3),
        (0, 1, 2, 3),
    ]


def test_selector_accepts_custom_scoring_function(spark):
    cohort_df = to_spark(spark, make_synthetic_cohort(100))
    encoded_df = FeatureEncoder().fit(cohort_df).transform(cohort_df)
    selector = SelectKBest(
        1,
        lambda _: spark.range(7).selectExpr("id AS position", "-abs(id - 4) AS score"),
    )
    assert feature_names(selector.fit(encoded_df).transform(encoded_df)) == [
        "remainder__frac_merged"
    ]


def test_select_features_writes_informative_feature(spark, tmp_path):
    report_df = select_features(
        spark,
        write_frame(tmp_path / "cohort.parquet", make_synthetic_cohort(2000)),
        str(tmp_path),
        k=1,
    )
    matrix_df = spark.read.parquet(f"{tmp_path}/matrix")
    assert (
        feature_names(matrix_df)
        == read_report(tmp_path)["feature_names"]
        == ["remainder__avg_days_between_prs"]
    )
    assert matrix_df.count() == 2000
    for k, group_pdf in report_df.toPandas().sort_values("position").groupby("k"):
        selected_pdf = group_pdf[group_pdf.is_selected]
        assert selected_pdf.new_position.tolist() == list(
            range(7 if k == "all" else int(k))
        )
        assert (
            group_pdf[~group_pdf.is_selected].score <= selected_pdf.score.min()
        ).all()


def test_select_k_best_query_writes_top_four_features(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(support, "new_folder", lambda *_: str(tmp_path))
    write_frame(tmp_path / "contributor_cohort.parquet", make_synthetic_cohort(2000))
    report_pdf = (
        features.select_k_best(spark, str(tmp_path)).toPandas().sort_values("position")
    )
    assert report_pdf.groupby("k").is_selected.sum().to_dict() == {
        "2": 2,
        "3": 3,
        "4": 4,
        "all": 7,
    }
    top_features = report_pdf.query("k == '4' and is_selected").feature.tolist()
    assert feature_names(spark.read.parquet(f"{tmp_path}/matrix")) == top_features
    assert "remainder__avg_days_between_prs" in top_features


def test_stable_split_preserves_assignments_when_contributors_are_added(
    spark, tmp_path
):
    splits = []
    for n_rows in (1000, 4000):
        write_frame(
            tmp_path / "contributor_cohort.parquet", make_synthetic_cohort(n_rows)
        )
        splits.append(
            dict(
                features.stable_split_approx(spark, str(tmp_path))
                .select("user_id", "split")
                .collect()
            )
        )
    assert splits[0].items() < splits[1].items()
    proportions = pd.Series(splits[1]).value_counts(normalize=True).to_dict()
    assert proportions == pytest.approx(
        {"train": 0.8, "validation": 0.1, "test": 0.1}, abs=0.02
    )
