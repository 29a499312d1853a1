"""Jobs that build, explore and preprocess the labelled contributor dataset."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from comeback import domains
from comeback.functions.columns import select_dotted_columns
from comeback.ml.encoding import preprocess
from comeback.operators import cohort, profile
from comeback.operators.activity import ActivityLog
from comeback.plans.cleaning import audit_table, clean_table
from comeback.plans.ingest import load_exports
from comeback.sources.csv_tables import write_csv
from comeback.sources.documents import write_report
from comeback.sources.inputs import read_dataset, read_activity_log
from comeback.sources.tables import write_table, write_tables
from comeback.workspace import checkpoint, run_concurrently


def build_dataset(
    spark: SparkSession,
    source: str,
    output: str,
    n: int = cohort.DEFAULT_N,
    window: timedelta = cohort.DEFAULT_WINDOW,
) -> DataFrame:
    """Build one labelled row of early-behaviour features per contributor from the pull request log.

    Writes `dataset.csv`, plus `report.json` with the counts of ignored rows and censored authors.
    """
    return save_dataset(read_activity_log(spark, source), output, n, window)


def save_dataset(log: ActivityLog, output: str, n: int, window: timedelta) -> DataFrame:
    """Build the labelled dataset from any activity log and write it with its report."""
    eligible = checkpoint(
        cohort.outcomes(log, [n], window).select(*cohort.DATASET_COLUMNS, "is_censored")
    )
    dataset = log.roles.rename(cohort.filter_uncensored(eligible).drop("is_censored"))
    totals = eligible.selectExpr(
        "count_if(is_censored) AS n_censored",
        "count(label) AS n_labelled",
        "count_if(label = 1) AS n_positive",
    )
    spark = eligible.sparkSession
    counts, _ = run_concurrently(
        spark, [totals.first, lambda: write_csv(dataset, f"{output}/dataset.csv")]
    )
    write_report(
        spark,
        output,
        n_rows=log.extent.n_rows,
        n_ignored_rows=log.extent.n_ignored_rows,
        **counts.asDict(),
    )
    return dataset


def build_dataset_from_exports(
    spark: SparkSession,
    source: str,
    output: str,
    n: int = cohort.DEFAULT_N,
    window: timedelta = cohort.DEFAULT_WINDOW,
) -> DataFrame:
    """Run the full feature pipeline on raw CSV exports: load, audit, clean, re-audit and label.

    The `raw` and `clean` directories each contain a table, its audit and its quarantine. An invalid timestamp
    only excludes a record if the features depend on that column.
    """
    raw_dir = f"{output}/raw"
    clean_dir = f"{output}/clean"
    load_exports(spark, source, raw_dir)
    cleaned, _ = run_concurrently(
        spark,
        [
            lambda: clean_table(
                spark,
                f"{raw_dir}/loaded",
                clean_dir,
                time_columns=domains.FEATURE_TIMESTAMP_COLUMNS,
            ),
            lambda: audit_table(spark, f"{raw_dir}/loaded", raw_dir),
        ],
    )
    column_types = dict(cleaned.dtypes)
    records = select_dotted_columns(
        cleaned, {name: column_types[name] for name in domains.REQUIRED_FIELDS}
    )
    dataset, _ = run_concurrently(
        spark,
        [
            lambda: save_dataset(
                ActivityLog(records, domains.EXPORTED_PULL_REQUESTS), output, n, window
            ),
            lambda: audit_table(spark, f"{clean_dir}/cleaned", clean_dir),
        ],
    )
    return dataset


def build_datasets(
    spark: SparkSession,
    source: str,
    output: str,
    ns: Sequence[int] = cohort.CANDIDATE_NS,
    window: timedelta = cohort.DEFAULT_WINDOW,
) -> DataFrame:
    """Build a labelled dataset for each observed pull request count in `ns`, in a single pass over the log.

    Each is written to its own partition, `datasets/n=<n>`. Only the partitions in `ns` are overwritten.
    """
    log = read_activity_log(spark, source)
    labelled = cohort.filter_uncensored(cohort.outcomes(log, ns, window)).select(
        "n", "entity", *cohort.FEATURES, "label"
    )
    datasets = checkpoint(log.roles.rename(labelled))
    # Write each partition separately: dynamic partition overwrite would leave stale rows for an n that is now empty.
    write_tables(
        f"{output}/datasets",
        **{f"n={n}": datasets.filter(f"n = {n}").drop("n") for n in ns},
    )
    return datasets


def explore_dataset(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the labelled dataset's shape, statistics, frequencies and gap histogram to `exploration`."""
    report = profile.build_exploration_report(
        read_dataset(spark, source),
        domains.AUTHOR_ASSOCIATION,
        domains.AVG_DAYS_BETWEEN_PRS,
        "association",
    )
    return write_table(report, f"{output}/exploration")


def preprocess_dataset(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Drop the constant feature, log-transform the mean gap and write the result to `processed.csv`."""
    processed = preprocess(read_dataset(spark, source))
    write_csv(processed, f"{output}/processed.csv")
    return processed
