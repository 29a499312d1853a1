from __future__ import annotations

from datetime import timedelta

import pytest

from comeback import cli
from comeback.queries import get_query_catalogue
from tests.helpers import (
    make_synthetic_cohort,
    make_pull_request,
    read_report,
    collect_sorted_rows,
    write_frame,
    write_log,
)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "output" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("page", "names"),
    [
        ("README.md", set(cli.COMMANDS) - {"query"}),
        ("docs/queries.md", get_query_catalogue()),
    ],
)
def test_commands_and_queries_are_documented(request, page, names):
    text = (request.config.rootpath / page).read_text("utf-8")
    assert [name for name in names if f"`{name}`" not in text] == []


def test_parses_durations():
    assert cli.duration("180") == timedelta(days=180)
    assert cli.duration("1.5d") == cli.duration("36h") == timedelta(hours=36)
    with pytest.raises(ValueError):
        cli.duration("soon")


def test_passes_cli_options_to_job(spark, tmp_path):
    source = write_log(
        tmp_path / "pull_requests.parquet",
        [make_pull_request(i, 1, i / 4) for i in range(5)],
    )
    cli.main(["dataset", source, str(tmp_path), "--n", "2", "--window", "8h"])
    assert read_report(tmp_path)["n_positive"] == 1
    cli.main(["query", "value_counts", str(tmp_path), str(tmp_path)])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        ("NONE", 5, 1)
    ]


def test_profiling_and_history_commands_use_inferred_csv_types(spark, tmp_path):
    source = str(tmp_path / "raw.csv")
    output = str(tmp_path)
    lines = [
        "id,user.login,created_at,draft",
        "10,ann,2020-02,true",
        "9,ann,2020-02,",
        "2,bo,2020,TRUE",
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines))

    def read_output(table: str, *columns: str) -> list[tuple]:
        return collect_sorted_rows(spark.read.parquet(f"{output}/{table}"), *columns)

    cli.main(["audit", source, output])
    expected_types = [
        ("created_at", "string"),
        ("draft", "boolean"),
        ("id", "bigint"),
        ("user.login", "string"),
    ]
    assert read_output("audit", "column_name", "data_type") == expected_types
    cli.main(["describe", source, output])
    assert read_output("profile", "column_name", "n_unique", "mean", "top_value")[
        1:3
    ] == [
        ("draft", 1, None, "true"),
        ("id", 3, 7.0, None),
    ]
    cli.main(["value-counts", source, "user.login", output])
    assert read_output("value_counts") == [("ann", 2, 1), ("bo", 1, 2)]
    cli.main(["history", source, output, "--login", "ann"])
    assert read_output("history", "position", "id") == [(1, 9), (2, 10)]


def test_downstream_jobs_read_upstream_outputs(spark, tmp_path):
    source = write_frame(tmp_path / "cohort.parquet", make_synthetic_cohort(300))
    output = str(tmp_path)
    common_args = [
        f"{output}/processed.csv",
        output,
        "--preprocessed",
        "--kind",
        "random_forest",
    ]
    cli.main(["preprocess", source, output])
    cli.main(
        [
            "tune",
            *common_args,
            "--grid",
            '{"depth": [2, null], "n_trees": [5], "k": ["all"]}',
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/candidates"), "candidate", "depth"
    ) == [(1, 2), (2, None)]
    assert {"accuracy", "precision", "recall", "f1", "all_positive_f1"} <= set(
        read_report(tmp_path)["test"]
    )
    cli.main(["train", *common_args, "--k", "all"])
    cli.main(["score", source, f"{output}/model", output])
    scores_df = spark.read.parquet(f"{output}/scores").join(
        spark.read.parquet(source), "user_id"
    )
    assert scores_df.filter("prediction = label").count() > 290
    with pytest.raises(SystemExit, match="Only boosted trees"):
        cli.main(["explain", source, f"{output}/model", output])


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["dataset"], "lacks the columns created_at, id, merged_at"),
        (["tune", "--grid", '{"depth": 3}'], "needs a list of values"),
        (["tune", "--grid", '{"rounds": [0]}'], "n_trees must be positive"),
        (["select", "--k", "0"], "number of features must be positive"),
    ],
)
def test_invalid_input_exits_with_error_message(spark, tmp_path, arguments, message):
    with pytest.raises(SystemExit, match=message):
        cli.main(
            [
                *arguments,
                write_frame(tmp_path / "cohort.parquet", make_synthetic_cohort(100)),
                str(tmp_path),
            ]
        )
