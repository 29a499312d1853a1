"""Command-line interface with one subcommand per job.

Arguments are derived from each job's signature. Parameters without a default, such as paths, are positional.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import re
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from comeback.errors import ComebackError
from comeback.ml.grids import CLASSIFIERS
from comeback.ml.selection import FeatureCount
from comeback.plans import (
    cleaning,
    datasets,
    features,
    ingest,
    profiling,
    refresh,
    scoring,
    signals,
    study,
    training,
)
from comeback.queries import get_query_catalogue
from comeback.session import build_session
from comeback.sources.tables import write_table
from comeback.streaming import audit, cohort, pages, upserts


def run_query(spark: SparkSession, query: str, data_dir: str, output: str) -> DataFrame:
    """Run a named query on a directory of tables and write the `result` table."""
    return write_table(
        get_query_catalogue()[query](spark, data_dir), f"{output}/result"
    )


COMMANDS: dict[str, Callable] = {
    "study": study.run_study,
    "collect": ingest.collect_pages,
    "load-exports": ingest.load_exports,
    "export-csv": ingest.export_csv,
    "audit": cleaning.audit_table,
    "describe": profiling.profile_table,
    "describe-exports": profiling.profile_exports,
    "value-counts": profiling.count_values,
    "history": profiling.list_history,
    "clean": cleaning.clean_table,
    "parse-times": cleaning.parse_time_columns,
    "dataset": datasets.build_dataset,
    "dataset-from-exports": datasets.build_dataset_from_exports,
    "datasets": datasets.build_datasets,
    "explore": datasets.explore_dataset,
    "preprocess": datasets.preprocess_dataset,
    "upsert": refresh.upsert_crawl,
    "refresh": refresh.refresh_dataset,
    "split": features.split_dataset,
    "final-train-set": features.unite_training_rows,
    "matrix": features.write_matrix,
    "encode-strictly": features.encode_strictly,
    "select": features.select_features,
    "sweep": training.sweep_freeze_point,
    "compare": training.compare_models,
    "tune": training.tune_model,
    "train-final": training.train_final_model,
    "train": training.train_on_all_rows,
    "train-and-explain": scoring.train_and_explain,
    "score": scoring.score_with_model,
    "explain": scoring.explain_model,
    "score-with-trees": scoring.score_with_trees,
    "tune-threshold": scoring.tune_threshold,
    "attribute-with-trees": scoring.attribute_with_trees,
    "across-repositories": signals.study_across_repositories,
    "text-signal": signals.study_text_signal,
    "screen": signals.screen_features,
    "stream-pages": pages.collect_pages,
    "stream-upserts": upserts.upsert_deliveries,
    "stream-dataset": cohort.maintain_dataset,
    "stream-scores": cohort.maintain_scores,
    "stream-audit": audit.watch_missing_values,
    "query": run_query,
}


def duration(text: str) -> timedelta:
    """Parse a duration in days (`180` or `180d`) or hours (`8h`)."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([dh]?)", text)
    if not match:
        raise ValueError(text)
    return float(match[1]) * (
        timedelta(hours=1) if match[2] == "h" else timedelta(days=1)
    )


def feature_count(text: str) -> FeatureCount:
    """Parse a feature count: an integer or `all`."""
    return "all" if text == "all" else int(text)


_FLAG = argparse.BooleanOptionalAction

ARGUMENTS = {
    "source": dict(help="the input's location"),
    "sources": dict(nargs="+", help="the inputs' locations; later ones win ties"),
    "output": dict(help="the folder for all that the job writes"),
    "model": dict(help="the folder of a model that a training job saved"),
    "trees": dict(help="a Parquet table of boosted trees"),
    "tables": dict(type=json.loads, help="a JSON object of table names and locations"),
    "query": dict(
        choices=list(get_query_catalogue()), metavar="query", help="one of: %(choices)s"
    ),
    "data_dir": dict(help="a folder with one <table>.parquet per table"),
    "stage": dict(choices=study.STAGES, help="run only this stage"),
    "column": dict(help="the column whose values to count"),
    "login": dict(help="whose pull requests to list"),
    "as_csv": dict(action=_FLAG, help="write CSV rather than Parquet"),
    "approximate": dict(action=_FLAG, help="estimate the distinct counts"),
    "sparse_percent": dict(
        type=float, help="a column is sparse if more of it than this is missing"
    ),
    "time_columns": dict(nargs="+", help="the columns to parse as times"),
    "n": dict(type=int, help="how many early pull requests to observe"),
    "ns": dict(type=int, nargs="+", help="the numbers of early pull requests to try"),
    "window": dict(type=duration, help="the outcome window, such as 180d or 8h"),
    "min_trusted_rows": dict(
        type=int, help="the rows of each label that a score needs to be trusted"
    ),
    "log_gap": dict(
        action=_FLAG, help="log-transform the gap first, as the final models do"
    ),
    "seed": dict(type=int, help="the seed of the split"),
    "k": dict(type=feature_count, help="how many features to keep, or 'all'"),
    "compare": dict(
        type=feature_count, nargs="+", help="the numbers of features to report on"
    ),
    "kind": dict(choices=list(CLASSIFIERS), help="the kind of model"),
    "grid": dict(
        type=json.loads, help='other values to search, as JSON: {"depth": [3, 4]}'
    ),
    "weighted": dict(action=_FLAG, help="weigh label 1 by the ratio of the classes"),
    "preprocessed": dict(
        action=_FLAG, help="the dataset's gap is log-transformed already"
    ),
    "rate": dict(type=float, help="the learning rate"),
    "depth": dict(type=int, help="the depth of the trees"),
    "rounds": dict(type=int, help="the number of boosting rounds"),
    "record_schema": dict(help="the fields to keep of each record, as Spark DDL"),
    "columns": dict(nargs="+", help="the columns to keep current"),
    "files_per_batch": dict(type=int, help="the most files to read in one batch"),
    "follow": dict(action=_FLAG, help="keep running and wait for more files"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="comeback", description="Early-signal retention analysis on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **ARGUMENTS[parameter.name])
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=parameter.default, **ARGUMENTS[parameter.name]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job, reusing the active SparkSession if there is one."""
    job_args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("comeback").setLevel(logging.INFO)
    command = job_args.pop("command")
    try:
        COMMANDS[command](
            SparkSession.getActiveSession() or build_session(f"comeback {command}"),
            **job_args,
        )
    except ComebackError as error:
        raise SystemExit(f"comeback {command}: {error}") from error
