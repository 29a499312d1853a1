from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from comeback.errors import SchemaError, LimitExceededError
from comeback.limits import MAX_CATEGORIES
from comeback.ml.encoding import FeatureEncoder, assemble_features_by_name
from comeback.ml.stages import feature_names, deduplicate_with_counts
from comeback.plans import features
from comeback.sources.tables import create_local_dataframe
from tests.helpers import (
    make_synthetic_cohort,
    read_report,
    collect_sorted_rows,
    write_frame,
)


def make_contributors(spark, *categories):
    return create_local_dataframe(
        spark,
        [(category, 2.5) for category in categories],
        "`the.kind` string, size double",
    )


def test_encoder_sorts_categories_by_code_point_and_encodes_unseen_as_zeros(spark):
    model = FeatureEncoder("the.kind", ["size"]).fit(
        make_contributors(spark, "a", None, "B", "", "B")
    )
    encoded_df = model.transform(make_contributors(spark, "B", None, "b"))
    assert feature_names(encoded_df) == [
        *(f"cat__the.kind_{name}" for name in ("", "B", "a", "nan")),
        "remainder__size",
    ]
    assert [row.features for row in encoded_df.collect()] == [
        [0, 1, 0, 0, 2.5],
        [0, 0, 0, 1, 2.5],
        [0, 0, 0, 0, 2.5],
    ]


def test_strict_encoder_raises_with_unseen_category_name(spark):
    model = FeatureEncoder("the.kind", ["size"], strict=True).fit(
        make_contributors(spark, "A")
    )
    with pytest.raises(PySparkException, match="Unknown category: Z"):
        model.transform(make_contributors(spark, "A", "Z")).collect()


def test_encoder_rejects_missing_numeric_values_and_too_many_categories(
    spark, set_limit
):
    encoder = FeatureEncoder("the.kind", ["size"])
    df = make_contributors(spark, "A", "B")
    with pytest.raises(PySparkException, match="numeric feature is missing"):
        encoder.fit(df).transform(
            df.selectExpr("`the.kind`", "double('NaN') AS size")
        ).collect()
    set_limit(MAX_CATEGORIES, 1)
    with pytest.raises(LimitExceededError):
        encoder.fit(df)


def test_feature_assembly_raises_on_missing_or_unknown_features(spark):
    with pytest.raises(SchemaError, match="frac_merged"):
        assemble_features_by_name(
            make_contributors(spark), ["remainder__size", "remainder__frac_merged"]
        )
    with pytest.raises(SchemaError, match="mystery"):
        assemble_features_by_name(make_contributors(spark), ["mystery"])


def test_deduplication_counts_rows_and_sums_existing_counts(spark):
    df = spark.range(25_003).selectExpr("least(id, 2) AS value")
    assert collect_sorted_rows(deduplicate_with_counts(df, ["value"])) == [
        (0, 1),
        (1, 1),
        (2, 25_001),
    ]
    assert collect_sorted_rows(
        deduplicate_with_counts(deduplicate_with_counts(df, ["value"]), [])
    ) == [(25_003,)]


def test_strict_encoding_skips_tables_with_unseen_categories(spark, tmp_path):
    cohort = make_synthetic_cohort(200)
    valid_path = write_frame(tmp_path / "known.parquet", cohort)
    invalid_path = write_frame(
        tmp_path / "strange.parquet",
        cohort.drop(columns="label").replace("MEMBER", "OWNER"),
    )
    report_df = features.encode_strictly(
        spark, valid_path, str(tmp_path), {"known": valid_path, "strange": invalid_path}
    )
    assert collect_sorted_rows(
        report_df.filter("position IS NULL"), "table_name", "author_association"
    ) == [("strange", "OWNER")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/encoded").groupBy("table_name").count()
    ) == [("known", 200)]
    assert read_report(tmp_path)["refused_tables"] == ["strange"]
