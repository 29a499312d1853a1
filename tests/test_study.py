from __future__ import annotations

import json

import numpy as np
import pytest

from comeback import cli
from comeback.ml import growing
from comeback.operators.cohort import DEFAULT_WINDOW
from comeback.plans import cleaning, datasets, ingest, training
from comeback.plans.study import STAGES, Study, run_study
from tests import brute_force
from tests.helpers import (
    make_page,
    make_pull_request,
    read_report,
    collect_sorted_rows,
    stopping,
    write_pages,
)

PARAM_GRID = {"rate": [0.2], "depth": [2], "rounds": [3, 6], "k": ["all"]}


def write_synthetic_pages(tmp_path, n_authors: int) -> tuple[str, list[dict]]:
    """Write synthetic API pages in which authors with short PR gaps are retained; return the path and valid PRs."""
    pull_requests = [make_pull_request(0, None, 999)]
    for user in range(1, n_authors + 1):
        gap_days = 1 + user % 9
        pull_requests += [
            make_pull_request(10 * user + i, user, i * gap_days, merged=i or None)
            for i in range(4 if gap_days < 6 else 3)
        ]
    records = [
        {
            "id": row["id"],
            "user": row["user_id"]
            and {"id": row["user_id"], "login": row["user_login"]},
            "author_association": "NONE",
            "title": None,
            "body": "two\nlines",
            **{
                name: row[name] and f"{row[name]:%Y-%m-%dT%H:%M:%SZ}"
                for name in ("created_at", "merged_at")
            },
        }
        for row in pull_requests
    ]
    invalid_timestamp_record = {
        "id": 5,
        "user": {"id": 1},
        "created_at": "2019-01-01T00:00:00Z",
        "merged_at": "yesterday",
    }
    pages = [
        make_page(1, records[::2]),
        make_page(2, "<html>", 502),
        make_page(3, [*records[1::2], invalid_timestamp_record]),
    ]
    return write_pages(tmp_path / "pages.parquet", pages), pull_requests


def test_study_limits_collected_sums_during_grid_search_and_refit(
    spark, tmp_path, monkeypatch, collected_sums
):
    monkeypatch.setattr(growing, "MAX_COLLECTED_SUMS", 250)
    source, _ = write_synthetic_pages(tmp_path, 90)
    predictions_df = run_study(
        spark,
        source,
        str(tmp_path / "out"),
        grid=PARAM_GRID | {"depth": [1], "rounds": [8]},
    )
    assert predictions_df.filter("prediction = label").count() == 90
    assert 0 < sum(collected_sums) <= 2 * growing.MAX_COLLECTED_SUMS


def test_resumed_study_matches_uninterrupted_run(spark, tmp_path):
    source, pull_requests = write_synthetic_pages(tmp_path, 90)
    study = Study(spark, source, str(tmp_path / "stopped"), grid=PARAM_GRID)
    with stopping(training, "write_report"):
        run_study(spark, source, study.output, grid=PARAM_GRID)
    completed_before_resume = study.finished()
    assert tuple(completed_before_resume) == STAGES[: STAGES.index("train")]

    resumed_rows = collect_sorted_rows(
        run_study(spark, source, study.output, grid=PARAM_GRID)
    )
    assert completed_before_resume.items() < study.finished().items()
    assert resumed_rows == collect_sorted_rows(
        run_study(spark, source, str(tmp_path / "unbroken"), grid=PARAM_GRID)
    )
    for row, (
        user,
        frac_merged,
        association,
        avg_gap_days,
        days_to_nth_pr,
        label,
    ) in zip(
        resumed_rows,
        brute_force.compute_retention_rows(pull_requests, study.n, study.window),
        strict=True,
    ):
        assert row[:6] == pytest.approx(
            (
                user,
                frac_merged,
                association,
                np.log1p(avg_gap_days),
                days_to_nth_pr,
                label,
            )
        )
        assert row[-1] == label

    tables_by_stage = {
        "collect": "raw quarantine",
        "audit": "audit",
        "label": "quarantine",
        "explore": "exploration",
        "train": "candidates test_metrics confusion_matrix classification_report",
        "explain": "trees attributions summary importance waterfall dependence",
    }
    for stage, names in tables_by_stage.items():
        assert all(
            spark.read.parquet(f"{study.output}/{stage}/{name}").count()
            for name in names.split()
        )

    assert read_report(tmp_path / "stopped" / "train")["positive_weight"] < 1
    cli.main(
        [
            "study",
            source,
            study.output,
            "--grid",
            json.dumps(PARAM_GRID),
            "--no-weighted",
        ]
    )
    assert read_report(tmp_path / "stopped" / "train")["positive_weight"] == 1


def test_standalone_jobs_build_same_dataset_from_cleaned_table_or_raw_export(
    spark, tmp_path
):
    (source, pull_requests), output = write_synthetic_pages(tmp_path, 12), str(tmp_path)
    expected = brute_force.compute_retention_rows(pull_requests, 3, DEFAULT_WINDOW)
    ingest.collect_pages(spark, source, output)
    cleaning.clean_table(spark, f"{output}/raw.csv", output)
    for dataset_df in (
        datasets.build_dataset(spark, f"{output}/cleaned", output),
        datasets.build_dataset_from_exports(
            spark, f"{output}/raw.csv", f"{output}/from_exports"
        ),
    ):
        assert collect_sorted_rows(dataset_df.drop("n_obs_prs")) == expected
    audit_dfs = (
        spark.read.parquet(f"{output}/from_exports/{stage}/audit")
        for stage in ("raw", "clean")
    )
    assert [
        df.filter("column_name = 'title'").first().n_missing for df in audit_dfs
    ] == [len(pull_requests) + 1, 0]


def test_small_study_skips_training_and_stage_rerun_invalidates_downstream_stages(
    spark, tmp_path
):
    source = write_synthetic_pages(tmp_path, 12)[0]
    output = str(tmp_path / "study")
    with pytest.raises(ValueError, match="'collect' must finish before 'label'"):
        run_study(spark, source, output, stage="label")
    result_df = run_study(spark, source, output)
    assert (
        collect_sorted_rows(result_df, "split", "probability", "prediction")
        == [(None, None, None)] * 12
    )
    assert not (tmp_path / "study" / "train" / "model").exists()
    assert (
        "10 rows of each label"
        in Study(spark, source, output).finished()["train"]["skipped"]
    )

    assert list(Study(spark, source, output, n=2).finished()) == ["collect", "audit"]
    run_study(spark, source, output, stage="label")
    assert list(Study(spark, source, output).finished()) == [
        "collect",
        "audit",
        "label",
    ]
