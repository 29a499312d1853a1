from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comeback.domains import ORDERS, PULL_REQUESTS
from comeback.errors import SchemaError
from comeback.operators import activity, cohort, cohort_reports
from comeback.operators.activity import ActivityLog
from comeback.plans import datasets
from comeback.queries.support import read_pull_request_log
from comeback.sources.inputs import read_dataset
from comeback.sources.tables import create_local_dataframe
from tests import brute_force
from tests.helpers import (
    PULL_REQUEST_SCHEMA,
    assert_same_table,
    get_physical_plan,
    make_pull_request,
    read_report,
    collect_sorted_rows,
    write_log,
)

SECOND = 1 / 86_400

# Activity days by author ID. The observation horizon (day 730) is set by a row with a null author.
HISTORIES = {
    3: [0, 1, 2, 182],
    4: [0, 1, 2, 182 + SECOND],
    6: [640, 641, 642, 643],
    7: [548, 549, 550],
    8: [0, 1, None],
    None: [0, 1, 2, 730],
}
BOUNDARY_ROWS = [
    *(make_pull_request(1, 1, 0, merged=1), make_pull_request(2, 1, 10, merged=45)),
    *(
        make_pull_request(3, 1, 30, association="CONTRIBUTOR"),
        make_pull_request(4, 1, 60, association="MEMBER"),
    ),
    *(
        make_pull_request(5, 2, 0.5),
        make_pull_request(6, 2, 1.25, association=""),
        make_pull_request(7, 2, 2, association=None),
    ),
    *(
        make_pull_request(8, 5, 0),
        make_pull_request(9, 5, 1),
        make_pull_request(11, 5, 2, merged=3, association="MEMBER"),
    ),
    make_pull_request(10, 5, 2, association="CONTRIBUTOR"),
    *(
        make_pull_request(20 + i, user, days[i])
        for user, days in HISTORIES.items()
        for i in range(len(days))
    ),
]


def make_activity_log(spark, rows, column_roles=PULL_REQUESTS) -> ActivityLog:
    return ActivityLog(
        spark.createDataFrame(pa.Table.from_pylist(rows, PULL_REQUEST_SCHEMA)),
        column_roles,
    )


@pytest.fixture(scope="module")
def boundary_dataset(spark) -> dict[int, tuple]:
    return {
        row[0]: row[2:]
        for row in collect_sorted_rows(
            cohort.retention_dataset(make_activity_log(spark, BOUNDARY_ROWS))
        )
    }


@pytest.mark.parametrize(
    ("user", "expected"),
    [
        pytest.param(
            1,
            (2 / 3, "CONTRIBUTOR", 15.0, 30, 1),
            id="late merges and unmerged returns count",
        ),
        pytest.param(
            2,
            (0.0, "", 0.0, 1, 0),
            id="gaps are floored first and the last known category wins",
        ),
        pytest.param(
            3, (0.0, "NONE", 1.0, 2, 1), id="a return exactly at the window's end"
        ),
        pytest.param(4, (0.0, "NONE", 1.0, 2, 0), id="a return one second late"),
        pytest.param(
            5, (0.0, "CONTRIBUTOR", 1.0, 2, 0), id="a row tied with the cutoff"
        ),
        pytest.param(6, None, id="censored although returned"),
        pytest.param(
            7, (0.0, "NONE", 1.0, 2, 0), id="a window ending exactly at the horizon"
        ),
        pytest.param(8, None, id="an undated row does not count"),
        pytest.param(None, None, id="no author"),
    ],
)
def test_retention_dataset_boundary_cases(boundary_dataset, user, expected):
    assert boundary_dataset.get(user) == expected


events = st.tuples(
    st.sampled_from([None, 1, 1, 1, 2, 2, 3]),
    st.sampled_from([None, 0, 0, 0.75, 1.5, 2, 2, 5, 7, 12]),
    st.sampled_from([None, 9]),
    st.sampled_from([None, "", "NONE", "MEMBER"]),
)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(events, max_size=40), st.integers(0, 10))
def test_outcomes_match_brute_force_on_generated_logs(
    spark, generated_events, n_duplicates
):
    rows = [
        make_pull_request(-id_, *event) for id_, event in enumerate(generated_events)
    ]
    rows += rows[:n_duplicates]
    window, ns = timedelta(days=5), (1, 2, 3, 5)
    actual = collect_sorted_rows(
        cohort.outcomes(make_activity_log(spark, rows), ns, window),
        "n",
        "entity",
        *cohort.FEATURES,
        "label",
    )
    assert actual == [
        (n, *row)
        for n in ns
        for row in brute_force.compute_retention_rows(rows, n, window)
    ]


def test_pruning_hot_key_with_tied_timestamps_preserves_results(spark, tiny_hot_keys):
    hot_key_rows = [
        make_pull_request(1000 - i // 2, 9, 1, merged=i % 4 // 2 or None)
        for i in range(200)
    ]
    rows = [
        *BOUNDARY_ROWS,
        make_pull_request(99, 9, 0),
        *hot_key_rows,
        make_pull_request(98, 9, 100),
    ]
    outcomes_df = cohort.outcomes(make_activity_log(spark, rows))
    assert "Union" in get_physical_plan(outcomes_df)
    expected = brute_force.compute_retention_rows(rows, 3, cohort.DEFAULT_WINDOW)
    assert (
        collect_sorted_rows(outcomes_df, "entity", *cohort.FEATURES, "label")
        == expected
    )


def test_entity_summary_is_independent_of_stored_event_order(spark):
    log = make_activity_log(
        spark, [make_pull_request(1, 1, 0), *[make_pull_request(2, 1, 4, merged=5)] * 2]
    )
    reversed_events = (
        cohort.leading_events(log.events, 3).toArrow().sort_by([("rank", "descending")])
    )
    summary_df = cohort.summarise_entities(spark.createDataFrame(reversed_events), [3])
    assert collect_sorted_rows(summary_df, *cohort.FEATURES) == [
        (2 / 3, "NONE", 2.0, 4)
    ]


def test_computes_log_statistics_once_and_minimises_file_scans(
    spark, tmp_path, tiny_hot_keys
):
    write_log(
        tmp_path / "pull_requests.parquet",
        [make_pull_request(id_, min(id_, 7), 9 * id_) for id_ in range(40)],
    )
    log = read_pull_request_log(spark, str(tmp_path))
    with mock.patch.object(activity, "census", wraps=activity.census) as stats_spy:
        assert get_physical_plan(cohort.retention_dataset(log)).count("FileScan") == 1
        # Apart from the materialised windows, expect one scan for the hot key and one for the remaining authors.
        assert get_physical_plan(cohort.count_returns(log)).count("FileScan") == 2
    stats_spy.assert_called_once()


def test_count_returns_labels_match_retention_dataset(spark, tiny_hot_keys):
    log = make_activity_log(
        spark,
        BOUNDARY_ROWS + [make_pull_request(100 + i, 9, 3 * i) for i in range(100)],
    )
    counts_df = cohort.count_returns(log)
    assert collect_sorted_rows(counts_df, "entity", "label") == collect_sorted_rows(
        cohort.retention_dataset(log), "user_id", "label"
    )
    assert dict(collect_sorted_rows(counts_df, "entity", "n_returns")) == {
        1: 1,
        2: 0,
        3: 1,
        4: 0,
        5: 0,
        7: 0,
        9: 60,
    }


def test_point_in_time_outcomes_exclude_merges_after_cutoff(spark):
    log = make_activity_log(
        spark, BOUNDARY_ROWS, replace(PULL_REQUESTS, keeps=("merged_at",))
    )
    outcomes_df = cohort.compute_point_in_time_outcomes(log, "merged_at").filter(
        "entity = 1"
    )
    assert collect_sorted_rows(outcomes_df, "frac_success", "n_late_successes") == [
        (1 / 3, 1)
    ]


def test_extra_features_aggregate_only_observed_events(spark):
    log = make_activity_log(spark, BOUNDARY_ROWS, replace(PULL_REQUESTS, keeps=("id",)))
    features_df = cohort.compute_early_features(
        log, extra={"id_sum": "sum(id)"}
    ).filter("entity IN (1, 5)")
    assert collect_sorted_rows(features_df, "entity", "id_sum") == [
        (1, 1 + 2 + 3),
        (5, 8 + 9 + 10),
    ]


def test_cohort_funnel_accounts_for_every_author(spark):
    funnel_df = cohort_reports.build_cohort_funnel(
        make_activity_log(spark, BOUNDARY_ROWS), ns=(3, 9)
    )
    assert collect_sorted_rows(funnel_df) == [
        (3, 5, 8, 1, 1, 2, 4, 1 / 3),
        (9, 5, 8, 8, 0, 0, 0, None),
    ]


@pytest.mark.parametrize(
    ("data_type", "times"),
    [
        # The middle timestamp falls in a DST gap, so it does not exist in the session time zone.
        ("timestamp_ntz", [datetime(2020, 3, day, 2, 30) for day in (7, 8, 9)]),
        ("date", [date(1969, 12, 30), date(1969, 12, 31), date(1970, 1, 1)]),
    ],
)
def test_naive_timestamps_and_dates_are_read_as_utc(spark, data_type, times):
    schema = f"o_custkey int, o_orderkey int, o_orderdate {data_type}, o_orderstatus string, o_orderpriority string"
    orders_df = create_local_dataframe(
        spark, [(1, i, time, None, "LOW") for i, time in enumerate(times)], schema
    )
    features_df = cohort.compute_early_features(ActivityLog(orders_df, ORDERS))
    assert collect_sorted_rows(features_df, *cohort.FEATURES) == [(0.0, "LOW", 1.0, 2)]


def test_retention_dataset_uses_single_shuffle_with_map_side_limit(spark, data_dir):
    plan = get_physical_plan(
        cohort.retention_dataset(read_pull_request_log(spark, data_dir))
    )
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan.split("Exchange")[1]
    assert not any(keyword in plan for keyword in ("Join", "Python", "body#"))


def test_build_dataset_writes_dataset_and_report(spark, tmp_path):
    source = write_log(tmp_path / "log.parquet", BOUNDARY_ROWS)
    datasets.build_dataset(spark, source, str(tmp_path), n=2)
    dataset_df = datasets.build_dataset(spark, source, str(tmp_path))
    assert_same_table(read_dataset(spark, str(tmp_path / "dataset.csv")), dataset_df)
    expected_report = {
        "n_rows": 33,
        "n_ignored_rows": 5,
        "n_censored": 1,
        "n_labelled": 6,
        "n_positive": 2,
    }
    assert read_report(tmp_path) == expected_report


def test_build_datasets_overwrites_only_requested_partitions(spark, tmp_path):
    source = write_log(tmp_path / "log.parquet", BOUNDARY_ROWS)
    datasets.build_datasets(spark, source, str(tmp_path), ns=(2, 3))
    datasets.build_datasets(
        spark, source, str(tmp_path), ns=(2,), window=timedelta(days=5000)
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "datasets")).groupBy("n").count()
    ) == [(3, 6)]


def test_schema_error_lists_missing_columns(spark):
    with pytest.raises(
        SchemaError, match="user_id, created_at, author_association, merged_at"
    ):
        ActivityLog(spark.range(1), PULL_REQUESTS)
