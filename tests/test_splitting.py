from __future__ import annotations

import itertools
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException

from comeback.operators import splitting
from comeback.operators.splitting import ClassCounts
from comeback.plans import features
from tests.helpers import (
    make_synthetic_cohort,
    get_physical_plan,
    collect_sorted_rows,
    write_frame,
)


def make_labelled_df(spark, n_negative: int, n_positive: int):
    return spark.range(n_negative + n_positive).selectExpr(
        "id * 1000 AS id", f"int(id >= {n_negative}) AS label"
    )


def count_rows_by(df, column: str) -> dict:
    counts_df = df.groupBy(column).pivot("label", [0, 1]).count().fillna(0)
    return {row[0]: row[1:] for row in counts_df.collect()}


def test_sample_counts_use_largest_remainder_method():
    for n_negative, n_positive, divisor in itertools.product(
        range(30), range(1, 30), (2, 5)
    ):
        sample_counts = ClassCounts(n_negative, n_positive).draw(divisor)
        assert sample_counts.total == -(-(n_negative + n_positive) // divisor)
        quotas = [
            Fraction(sample_counts.total * count, n_negative + n_positive)
            for count in (n_negative, n_positive)
        ]
        assert sample_counts.negative == quotas[0] // 1 + (
            0 < quotas[0] % 1 >= quotas[1] % 1
        )


def test_split_sizes_are_exact(spark):
    split = splitting.stratified_split(make_labelled_df(spark, 132, 234), "id")
    assert count_rows_by(split.rows, "split") == {
        "train": (105, 187),
        "validation": (13, 24),
        "test": (14, 23),
    }
    assert (
        split.sizes["final_train"]
        == splitting.count_classes(split.subset("final_train"))
        == (118, 211)
    )
    assert "Exchange" not in get_physical_plan(split.rows)


@pytest.mark.parametrize(
    "counts", [(0, 0), (1, 0), (0, 7), (2, 1), (3, 9), (20_003, 31_004)]
)
def test_splits_and_folds_are_stratified_for_any_input_size(spark, counts):
    split = splitting.stratified_split(make_labelled_df(spark, *counts), "id")
    expected = {
        name: split.sizes[name] for name in splitting.SPLITS if split.sizes[name].total
    }
    assert count_rows_by(split.rows, "split") == expected

    folds_df = splitting.stratified_folds(make_labelled_df(spark, *counts), "id")
    fold_counts = dict.fromkeys(range(5), (0, 0)) | count_rows_by(folds_df, "fold")
    assert len(fold_counts) == 5
    for sizes in (
        *zip(*fold_counts.values()),
        [sum(class_counts) for class_counts in fold_counts.values()],
    ):
        assert max(sizes) - min(sizes) <= 1


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = make_labelled_df(spark, 2000, 3000)
    split_df = splitting.stratified_split(df, "id").rows
    repartitioned_df = df.orderBy(df.id.desc()).repartition(3)
    assert collect_sorted_rows(
        splitting.stratified_split(repartitioned_df, "id").rows
    ) == collect_sorted_rows(split_df)
    assert collect_sorted_rows(
        splitting.stratified_split(df, "id", seed=1).rows
    ) != collect_sorted_rows(split_df)
    assert abs(split_df.selectExpr("corr(id, int(split = 'train'))").first()[0]) < 0.05


@pytest.mark.parametrize("limit", [3, 0])
def test_subdividing_large_buckets_preserves_split(spark, monkeypatch, limit):
    df = make_labelled_df(spark, 2000, 3000)
    expected = collect_sorted_rows(splitting.stratified_split(df, "id").rows)
    monkeypatch.setattr(splitting, "MAX_SORTED_ROWS", limit)
    assert collect_sorted_rows(splitting.stratified_split(df, "id").rows) == expected


def test_rejects_non_binary_labels(spark):
    with pytest.raises(PySparkException, match="Labels must be 0 or 1"):
        splitting.stratified_split(spark.range(3).selectExpr("id", "id AS label"), "id")


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    full_df = splitting.assign_stable_split(make_labelled_df(spark, 20_000, 0), "id")
    assert (
        collect_sorted_rows(
            splitting.assign_stable_split(make_labelled_df(spark, 500, 0), "id")
        )
        == collect_sorted_rows(full_df)[:500]
    )
    proportions = {
        name: counts[0] / 20_000
        for name, counts in count_rows_by(full_df, "split").items()
    }
    assert proportions == pytest.approx(
        {"train": 0.8, "validation": 0.1, "test": 0.1}, abs=0.01
    )


@pytest.mark.parametrize(
    ("counts", "weights"), [((105, 187), [1.390476, 0.780749]), ((0, 5), [1.0])]
)
def test_balanced_class_weights(spark, counts, weights):
    weighted_df = make_labelled_df(spark, *counts).selectExpr(
        "label", splitting.balanced_weight_sql(ClassCounts(*counts))
    )
    assert [
        weight for _, weight in collect_sorted_rows(weighted_df.distinct())
    ] == pytest.approx(weights)


def test_split_partitions_can_be_read_independently(spark, tmp_path):
    source = write_frame(tmp_path / "cohort.parquet", make_synthetic_cohort(100))
    features.split_dataset(spark, source, str(tmp_path))
    features.unite_training_rows(spark, source, str(tmp_path))
    train_df, validation_df, test_df = (
        spark.read.parquet(f"{tmp_path}/splits/split={name}")
        for name in splitting.SPLITS
    )
    assert [train_df.count(), validation_df.count(), test_df.count()] == [80, 10, 10]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/final_train").drop("split")
    ) == collect_sorted_rows(train_df.union(validation_df))
