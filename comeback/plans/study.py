"""End-to-end study pipeline, from saved JSON pages to an evaluated, explained and saved model.

Stages exchange data through their directories under `output`. Each writes a progress record there when it
starts, and marks it finished only after its last write. The record includes the stage's settings and the
upstream run ID, so partial or stale output is never treated as finished.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from comeback import domains
from comeback.errors import ComebackError, TooFewRows
from comeback.functions.columns import select_dotted_columns
from comeback.operators import cohort
from comeback.operators.activity import ActivityLog
from comeback.operators.cleaning import parse_times
from comeback.plans import cleaning, datasets, ingest, scoring, training
from comeback.sources.documents import read_document, write_document
from comeback.sources.inputs import read_dataset
from comeback.sources.tables import write_table
from comeback.workspace import run_concurrently

logger = logging.getLogger(__name__)

STAGES = ("collect", "audit", "label", "explore", "preprocess", "train", "explain")

_ACTIVITY_TYPES = {
    "page_id": "bigint",
    "position": "int",
    "id": "bigint",
    "user.id": "bigint",
    "created_at": "string",
    "merged_at": "string",
    domains.AUTHOR_ASSOCIATION: "string",
}


def run_study(
    spark: SparkSession,
    source: str,
    output: str,
    stage: str | None = None,
    n: int = cohort.DEFAULT_N,
    window: timedelta = cohort.DEFAULT_WINDOW,
    grid: Mapping[str, Sequence] | None = None,
    weighted: bool = True,
) -> DataFrame | None:
    """Run the study from its first unfinished stage and return every author with the model's prediction.

    If `stage` is given, runs only that stage, even if it has already finished, and returns None. To ingest
    new pages, run the 'collect' stage and then rerun the study.
    """
    study = Study(spark, source, output, n, window, grid, weighted)
    if stage is not None:
        study.run(stage)
        return None
    for pending_stage in STAGES[len(study.finished()) :]:
        study.run(pending_stage)
    return study.result()


@dataclass(frozen=True)
class Study:
    """Paths and settings for a single study."""

    spark: SparkSession
    source: str
    output: str
    n: int = cohort.DEFAULT_N
    window: timedelta = cohort.DEFAULT_WINDOW
    grid: Mapping[str, Sequence] | None = None
    weighted: bool = True

    def finished(self) -> dict[str, dict]:
        """Return the progress records of all stages before the first unfinished or stale one."""
        records, upstream_run_id = {}, None
        for stage in STAGES:
            record = read_document(self.spark, self._progress(stage)) or {}
            if "run" not in record or record["inputs"] != self._inputs(
                stage, upstream_run_id
            ):
                break
            records[stage], upstream_run_id = record, record["run"]
        return records

    def run(self, stage: str) -> None:
        """Run one stage, invalidating all downstream stages."""
        if stage not in STAGES:
            raise ComebackError(
                f"There is no stage {stage!r}; the stages are {', '.join(STAGES)}"
            )
        finished = self.finished()
        upstream_stages = STAGES[: STAGES.index(stage)]
        if len(finished) < len(upstream_stages):
            raise ComebackError(
                f"The stage {STAGES[len(finished)]!r} must finish before {stage!r}"
            )
        record = {
            "inputs": self._inputs(
                stage, finished[upstream_stages[-1]]["run"] if upstream_stages else None
            )
        }
        logger.info("Running stage %s", stage)
        write_document(self.spark, self._progress(stage), record)
        try:
            self._actions()[stage](self._folder(stage))
        except TooFewRows as exc:
            logger.warning("Stage %s has no model: %s", stage, exc)
            record["skipped"] = str(exc)
        write_document(
            self.spark, self._progress(stage), record | {"run": uuid.uuid4().hex}
        )

    def result(self) -> DataFrame:
        """Return the processed dataset with `split`, `probability` and `prediction` (null if training was skipped)."""
        if "skipped" in self.finished()["train"]:
            return read_dataset(self.spark, self._processed).selectExpr(
                "*",
                "string(NULL) AS split",
                "double(NULL) AS probability",
                "int(NULL) AS prediction",
            )
        return self.spark.read.parquet(f"{self._folder('train')}/predictions").drop(
            "log_odds"
        )

    def _actions(self) -> dict[str, Callable[[str], None]]:
        return {
            "collect": self._collect,
            "audit": self._audit,
            "label": self._label,
            "explore": self._explore,
            "preprocess": self._preprocess,
            "train": self._train,
            "explain": self._explain,
        }

    def _inputs(self, stage: str, upstream_run_id: str | None) -> dict:
        settings = {
            "collect": {"source": self.source},
            "label": {"n": self.n, "window": str(self.window)},
            "train": {
                "grid": json.dumps(self.grid, sort_keys=True),
                "weighted": self.weighted,
            },
        }
        return {"after": upstream_run_id, **settings.get(stage, {})}

    def _folder(self, stage: str) -> str:
        return f"{self.output}/{stage}"

    def _progress(self, stage: str) -> str:
        return f"{self._folder(stage)}/progress.json"

    @property
    def _raw(self) -> str:
        return f"{self._folder('collect')}/raw"

    @property
    def _dataset(self) -> str:
        return f"{self._folder('label')}/dataset.csv"

    @property
    def _processed(self) -> str:
        return f"{self._folder('preprocess')}/processed.csv"

    def _collect(self, stage_dir: str) -> None:
        ingest.collect_pages(self.spark, self.source, stage_dir, as_csv=False)

    def _audit(self, stage_dir: str) -> None:
        cleaning.audit_table(self.spark, self._raw, stage_dir)

    def _label(self, stage_dir: str) -> None:
        parsed = parse_times(
            select_dotted_columns(self.spark.read.parquet(self._raw), _ACTIVITY_TYPES),
            domains.FEATURE_TIMESTAMP_COLUMNS,
        )
        log = ActivityLog(parsed.accepted, domains.CRAWLED_PULL_REQUESTS)
        run_concurrently(
            self.spark,
            [
                lambda: datasets.save_dataset(log, stage_dir, self.n, self.window),
                lambda: write_table(parsed.quarantined, f"{stage_dir}/quarantine"),
            ],
        )

    def _explore(self, stage_dir: str) -> None:
        datasets.explore_dataset(self.spark, self._dataset, stage_dir)

    def _preprocess(self, stage_dir: str) -> None:
        datasets.preprocess_dataset(self.spark, self._dataset, stage_dir)

    def _train(self, stage_dir: str) -> None:
        training.train_final_model(
            self.spark,
            self._processed,
            stage_dir,
            self.grid,
            self.weighted,
            preprocessed=True,
        )

    def _explain(self, stage_dir: str) -> None:
        model_path = f"{self._folder('train')}/model"
        scoring.explain_model(
            self.spark, self._processed, model_path, stage_dir, preprocessed=True
        )
