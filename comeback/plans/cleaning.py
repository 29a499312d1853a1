"""Jobs that audit and clean the wide raw table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from comeback.domains import REQUIRED_FIELDS, TEXT_DEFAULTS
from comeback.functions.missing import SPARSE_PERCENT
from comeback.operators import cleaning, profile
from comeback.sources.documents import write_report
from comeback.sources.inputs import read_csv_or_parquet, read_with_inferred_types
from comeback.sources.tables import write_table, write_tables

# Nested field names in raw tables may use dots or underscores as separators.
PROTECTED_COLUMNS = frozenset(REQUIRED_FIELDS) | {
    name.replace(".", "_") for name in REQUIRED_FIELDS
}


def audit_table(
    spark: SparkSession, source: str, output: str, approximate: bool = False
) -> DataFrame:
    """Write each column's type, missing count and distinct count to `audit`.

    Column types are inferred for CSV input. Approximate mode avoids shuffling the input rows.
    """
    df = read_with_inferred_types(spark, source)
    return write_table(
        profile.audit_table_approx(df) if approximate else profile.audit(df),
        f"{output}/audit",
    )


def clean_table(
    spark: SparkSession,
    source: str,
    output: str,
    sparse_percent: float = SPARSE_PERCENT,
    time_columns: Sequence[str] = (),
) -> DataFrame:
    """Drop empty, URL, constant and sparse columns, fill missing strings and parse timestamps.

    Columns required by downstream jobs are never dropped. `time_columns` defaults to every remaining
    column with '_at' in its name. Writes the result to `cleaned`, rows with an unparsable timestamp to
    `quarantine`, and each dropped column with its reason to `report.json`.
    """
    raw_df = read_csv_or_parquet(spark, source)
    decisions = cleaning.judge_columns(
        raw_df, PROTECTED_COLUMNS | set(time_columns), sparse_percent
    )
    pruned_df = cleaning.drop_columns(raw_df, decisions)
    parse_result = cleaning.parse_times(
        pruned_df,
        time_columns or cleaning.columns_containing(pruned_df, cleaning.TIME_MARK),
    )
    output_tables = write_tables(
        output,
        cleaned=cleaning.fill_defaults(parse_result.accepted, TEXT_DEFAULTS),
        quarantine=parse_result.quarantined,
    )
    drop_reasons = {
        decision.column_name: decision.dropped_by
        for decision in decisions
        if decision.dropped_by
    }
    write_report(
        spark, output, n_columns=len(pruned_df.columns), dropped_columns=drop_reasons
    )
    return output_tables["cleaned"]


def parse_time_columns(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse every column with '_at' in its name as a timestamp, and return each one's range and invalid count.

    Writes the parsed table to `parsed`, and rows with an invalid timestamp to `quarantine`.
    """
    raw_df = read_csv_or_parquet(spark, source)
    time_columns = cleaning.columns_containing(raw_df, cleaning.TIME_MARK)
    parse_result = cleaning.parse_times(raw_df, time_columns)
    output_tables = write_tables(
        output,
        parsed=parse_result.accepted,
        quarantine=parse_result.quarantined,
        ranges=cleaning.time_report(raw_df, time_columns),
    )
    return output_tables["ranges"]
