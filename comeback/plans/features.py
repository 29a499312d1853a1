"""Jobs that split the labelled dataset and write it as feature matrices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comeback.domains import CONTRIBUTOR
from comeback.ml.encoding import FeatureEncoder, preprocess
from comeback.ml.selection import (
    CANDIDATE_KS,
    FeatureCount,
    FeatureSubset,
    top_k_positions,
    score_features,
)
from comeback.ml.stages import feature_names
from comeback.operators.splitting import SEED, stratified_split
from comeback.sources.documents import write_report
from comeback.sources.inputs import read_dataset
from comeback.sources.tables import create_local_dataframe, write_table
from comeback.workspace import checkpoint


def split_dataset(
    spark: SparkSession, source: str, output: str, seed: int = SEED
) -> DataFrame:
    """Split the labelled dataset 80/10/10 by label. Each set is its own folder, `splits/split=<name>`."""
    split = stratified_split(read_dataset(spark, source), CONTRIBUTOR, seed)
    return write_table(split.rows, f"{output}/splits", partition_by=["split"])


def unite_training_rows(
    spark: SparkSession, source: str, output: str, seed: int = SEED
) -> DataFrame:
    """Write the training and validation rows together as `final_train`, and return every set's balance."""
    split = stratified_split(read_dataset(spark, source), CONTRIBUTOR, seed)
    write_table(split.subset("final_train"), f"{output}/final_train")
    return create_local_dataframe(
        spark,
        (
            (name, size.total, size.negative, size.positive, size.ratio)
            for name, size in split.sizes.items()
        ),
        "subset string, n_rows bigint, n_negative bigint, n_positive bigint, class_ratio double",
    )


def write_matrix(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write one row of numeric `features` per contributor as `matrix`, and their names to `report.json`."""
    return _write_feature_matrix(_encode_features(spark, source), output)


def select_features(
    spark: SparkSession,
    source: str,
    output: str,
    k: FeatureCount = 4,
    compare: Sequence[FeatureCount] = CANDIDATE_KS,
) -> DataFrame:
    """Write the `matrix` of the `k` features that tell most about the label.

    Returns every feature's score, and whether and where it is kept for each number in `compare`.
    """
    encoded = _encode_features(spark, source)
    names = feature_names(encoded)
    scores = score_features(encoded)
    _write_feature_matrix(
        FeatureSubset(positions=list(top_k_positions(scores, k))).transform(encoded),
        output,
    )
    rows = []
    for count in compare:
        kept = {
            position: place
            for place, position in enumerate(top_k_positions(scores, count))
        }
        rows += [
            (str(count), i, name, scores[i], i in kept, kept.get(i))
            for i, name in enumerate(names)
        ]
    return create_local_dataframe(
        spark,
        rows,
        "k string, position int, feature string, score double, is_selected boolean, new_position int",
    )


def encode_strictly(
    spark: SparkSession, source: str, output: str, tables: Mapping[str, str]
) -> DataFrame:
    """Encode named tables with the categories of the labelled dataset, refusing any with another category.

    Accepted tables go to `encoded/table_name=<name>`. Returns each table's categories with their counts and
    positions, and whether it was refused.
    """
    encoder = FeatureEncoder(numeric=(), strict=True).fit(read_dataset(spark, source))
    frames = {
        name: read_dataset(spark, location, labelled=False)
        for name, location in tables.items()
    }

    def of_all_tables(step) -> DataFrame:
        parts = (
            step(frame).select(F.lit(name).alias("table_name"), "*")
            for name, frame in frames.items()
        )
        return reduce(DataFrame.union, parts)

    report = checkpoint(of_all_tables(encoder.category_report))
    refused = [
        row.table_name
        for row in report.filter("position IS NULL")
        .select("table_name")
        .distinct()
        .collect()
    ]
    is_refused = F.col("table_name").isin(refused)
    encoded = of_all_tables(
        lambda frame: encoder.transform(frame).select(CONTRIBUTOR, "features")
    )
    write_table(
        encoded.filter(~is_refused), f"{output}/encoded", partition_by=["table_name"]
    )
    write_report(spark, output, feature_names=encoder.names, refused_tables=refused)
    return report.withColumn("is_refused", is_refused)


def _encode_features(spark: SparkSession, source: str) -> DataFrame:
    dataset = preprocess(read_dataset(spark, source))
    return (
        FeatureEncoder()
        .fit(dataset)
        .transform(dataset)
        .select(CONTRIBUTOR, "features", "label")
    )


def _write_feature_matrix(encoded: DataFrame, output: str) -> DataFrame:
    write_report(encoded.sparkSession, output, feature_names=feature_names(encoded))
    return write_table(encoded, f"{output}/matrix")
