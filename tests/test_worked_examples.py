"""Check queries against hand-computed results, so that none is verified only by its SQL statement."""

from __future__ import annotations

import math

import pytest

from comeback.ml.trees import Ensemble, ensemble_to_dataframe
from comeback.queries import get_query_catalogue
from comeback.sources.tables import create_local_dataframe
from tests.helpers import computed_ahead, day, make_pull_request, write_log, write_rows
from tests.test_explain import make_leaf, make_tree

# The data horizon is day 400, set by a row with a null author.
EVENT_LOG = [
    # Cutoff on day 20. Covers a duplicate third row, a timestamp tie, and rows at and after the window end.
    *(
        make_pull_request(id_, 1, created)
        for id_, created in ((10, 0), (11, 10), (12, 20), (12, 20), (13, 20))
    ),
    make_pull_request(14, 1, 200, merged=201, title="last in time"),
    make_pull_request(15, 1, 201),
    # Not retained; the window ends exactly at the horizon.
    *(
        make_pull_request(id_, 2, created, association="MEMBER")
        for id_, created in ((20, 219.5), (21, 219.75), (22, 220))
    ),
    # Censored despite having already returned. A later crawl has an updated version of the return event.
    *(make_pull_request(30 + step, 3, 300 + 2 * step) for step in range(4)),
    make_pull_request(33, None, 306, updated=1, fetched=2),
    # Too few rows with a non-null timestamp.
    make_pull_request(40, 4, 5),
    make_pull_request(41, 4, 6),
    make_pull_request(42, 4, None),
    make_pull_request(50, None, 400),
]
COHORT = [
    (1, 3, 0.0, "NONE", 0.0, 0, 1),
    (2, 3, 1.0, "NONE", 10.0, 20, 0),
    (3, 3, 0.5, None, 20.0, 40, 0),
]
COHORT_SCHEMA = (
    "user_id bigint, n_obs_prs bigint, frac_merged double, author_association string,"
    " avg_days_between_prs double, days_to_reach_nth_pr bigint, label int"
)

# Predicts log-odds of 2 if the third pull request was created within five days, otherwise -1.
STUMP = Ensemble(
    ["remainder__days_to_reach_nth_pr"],
    [make_tree((0, 5, 1, 2, 4, 0), make_leaf(1, 2), make_leaf(3, -1))],
)

FIRST_WINDOW = (day(20), day(200))
EXPECTED_ROWS = {
    "eligible_entities": [(1, 7), (2, 3), (3, 4)],
    "retained_entities": [(1, 180)],
    "retention_labels": [(1, 1, 1, day(200)), (2, 0, 0, None)],
    "events_in_window": [(1, 14, day(200), *FIRST_WINDOW)],
    "track_future_events": [
        (1, id_, day(created), *FIRST_WINDOW, id_ == 14)
        for id_, created in ((12, 20), (13, 20), (14, 200), (15, 201))
    ],
    "window_sensitivity": [
        (30, 0, 0, 1, 2, 1 / 3),
        (90, 0, 0, 1, 2, 1 / 3),
        (180, 1, 1, 1, 1, 0.5),
        (365, 2, 1, 1, 0, 1.0),
    ],
    "retention_by_cutoff_month": [
        ("2020-01", "NONE", 1, 1, 1.0),
        ("2020-08", "MEMBER", 1, 0, 0.0),
    ],
    "retention_by_gap_bin": [
        (bin_id, (bin_id - 1) * math.log(11) / 20, bin_id * math.log(11) / 20, *counts)
        for bin_id, counts in enumerate(
            [(1, 0, 0.0), *[(0, 0, None)] * 18, (1, 1, 1.0)], start=1
        )
    ],
    "repeated_pull_requests": [
        (12, 2, 1, 1, day(0), day(0), False),
        (33, 2, 2, 2, day(0), day(2), True),
    ],
    "contributor_history": [
        *(
            (rank, "user1", day(created), None, "no_title")
            for rank, created in enumerate((0, 10, 20, 20, 20), 1)
        ),
        (6, "user1", day(200), day(201), "last in time"),
        (7, "user1", day(201), None, "no_title"),
    ],
    "event_ranks_and_gaps": [
        (user, rank, id_, day(created), gap)
        for user, rows in {
            1: [
                (10, 0, None),
                (11, 10, 10),
                (12, 20, 10),
                (12, 20, 0),
                (13, 20, 0),
                (14, 200, 180),
                (15, 201, 1),
            ],
            2: [(20, 219.5, None), (21, 219.75, 0), (22, 220, 0)],
            3: [(30, 300, None), (31, 302, 2), (32, 304, 2), (33, 306, 2)],
            4: [(40, 5, None), (41, 6, 1)],
        }.items()
        for rank, (id_, created, gap) in enumerate(rows, start=1)
    ],
    "split_observed_future": [
        (user, id_, day(created), phase, n_prs)
        for user, n_prs, phase, rows in [
            (1, 7, "observed", [(10, 0), (11, 10), (12, 20)]),
            (1, 7, "future", [(12, 20), (13, 20), (14, 200), (15, 201)]),
            (2, 3, "observed", [(20, 219.5), (21, 219.75), (22, 220)]),
            (3, 4, "observed", [(30, 300), (31, 302), (32, 304)]),
            (3, 4, "future", [(33, 306)]),
        ]
        for id_, created in rows
    ],
    "event_retention_dataset": [
        (1, 1 / 3, "view", 0.0, 0, 1),
        (2, 0.0, "click", 0.0, 0, 0),
    ],
    "rank_open_contributors": [("stump", 3, 1 / (1 + math.exp(-2)), 1)],
    "backtest_saved_models": [("stump", 2020, 0, 1, 1, 0, 0.0, 2 / 3)],
    # The base value is -0.25, so the three SHAP values are 2.25, -0.75 and -0.75.
    "shap_importance": [("stump", "remainder__days_to_reach_nth_pr", 1.25, 1)],
    "tune_decision_threshold": [
        ("stump", 1, 2.0, 1 / (1 + math.exp(-2)), 2, 0, 0, 1, 1.0, 1.0, 1.0, 1.0, True),
        ("stump", 2, -1.0, 1 / (1 + math.e), 0, 2, 0, 1, 1 / 3, 1.0, 0.5, 0.0, False),
    ],
    "table_info": [
        (1, "id", "bigint", 3, 3),
        (2, "size", "double", 1, 3),
        (3, "title", "string", 2, 3),
    ],
    "grouped_value_counts": [("NONE", 0, 1), ("NONE", 1, 1)],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("examples")
    write_log(data_dir / "pull_requests.parquet", EVENT_LOG)
    cohort_df = create_local_dataframe(spark, COHORT, COHORT_SCHEMA)
    cohort_df.write.parquet(f"{data_dir}/contributor_cohort.parquet")
    cohort_df.drop("label").write.parquet(f"{data_dir}/new_contributors.parquet")
    ensemble_to_dataframe(spark, STUMP, "stump").write.parquet(
        f"{data_dir}/model_trees.parquet"
    )
    raw_rows = [(1, 0.5, ""), (1, math.nan, None), (2, None, "NA")]
    write_rows(
        data_dir / "pr_raw.parquet",
        [dict(zip(("id", "size", "title"), row)) for row in raw_rows],
    )
    # (user, hour, event type). User 1 returns after exactly eight hours; user 2 has events only at their cutoff.
    events = [
        (1, 0, "purchase"),
        (1, 3, "view"),
        (1, 6, None),
        (1, 14, "view"),
        *[(2, 6, "click")] * 4,
        (None, 6, "x"),
    ]
    write_rows(
        data_dir / "events.parquet",
        [
            {"event_id": 1, "user_id": user, "ts": day(hour / 24), "event_type": kind}
            for user, hour, kind in events
        ],
    )

    def run_query(name: str) -> list[tuple]:
        return [
            tuple(row.values())
            for row in get_query_catalogue()[name](spark, str(data_dir))
            .toArrow()
            .to_pylist()
        ]

    with computed_ahead(run_query, zip(EXPECTED_ROWS)) as cached:
        yield cached


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_query_returns_expected_rows(result, name):
    def normalize_rows(rows: list[tuple]) -> list[tuple]:
        rounded = (
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )
        return sorted(
            rounded, key=lambda row: [(value is None, value) for value in row]
        )

    assert normalize_rows(result(name)) == normalize_rows(EXPECTED_ROWS[name])


def test_explore_dataset_returns_expected_statistics(result):
    report = {row[:3]: row[3] for row in result("explore_dataset")}
    gap_stats = {
        "count": 3,
        "mean": 10,
        "std": 10,
        "min": 0,
        "q25": 5,
        "q50": 10,
        "q75": 15,
        "max": 20,
    }
    assert {
        stat: report["describe", "avg_days_between_prs", stat] for stat in gap_stats
    } == gap_stats
    assert {
        key: value
        for key, value in report.items()
        if key[0] not in ("describe", "histogram")
    } == {
        ("shape", "table", "rows"): 3,
        ("shape", "table", "columns"): 7,
        ("label", "0", "count"): 2,
        ("label", "1", "count"): 1,
        ("association", "NONE", "count"): 2,
        ("association_label", "NONE", "0"): 1,
        ("association_label", "NONE", "1"): 1,
    }
    assert [
        bin_id
        for bin_id in range(1, 21)
        if report["histogram", str(bin_id), "count"] == 1
    ] == [1, 11, 20]
