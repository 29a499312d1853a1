"""Check that streaming results match batch results regardless of micro-batch boundaries, ordering or restarts."""

from __future__ import annotations

import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from comeback.operators.cohort import DEFAULT_WINDOW
from comeback.sources import keyed_table
from comeback.streaming import audit, cohort, pages, upserts
from tests import brute_force
from tests.helpers import (
    assert_same_table,
    make_page,
    make_pull_request,
    collect_sorted_rows,
    run_reference_sql,
    stopping,
    write_log,
    write_pages,
)


@pytest.fixture
def arrivals(tmp_path, data_root):
    """Return a function that writes one part of a shuffled sample table to a directory named after the table."""

    def write_part(table_name: str, part: int, n_parts: int = 3) -> str:
        table = pq.read_table(data_root / "sf0.001" / f"{table_name}.parquet")
        shuffled_indices = random.Random(0).sample(
            range(table.num_rows), table.num_rows
        )
        source_dir = tmp_path / f"{table_name}.parquet"
        source_dir.mkdir(exist_ok=True)
        pq.write_table(
            table.take(shuffled_indices[part::n_parts]), source_dir / f"{part}.parquet"
        )
        return str(source_dir)

    return write_part


def remove_last_batch_commit(output) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = output / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_pages_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    source = tmp_path / "pages"
    output = tmp_path / "out"
    record = {"id": 1, "user": {"id": 7}, "title": "", "unknown": [1]}
    write_pages(
        source / "a.parquet",
        [make_page(1, [record, {"id": 2, "user": None}]), make_page(2, '[{"id": 3}')],
    )
    pages.collect_pages(spark, str(source), str(output))
    remove_last_batch_commit(output)
    write_pages(
        source / "b.parquet",
        [make_page(3, [record]), make_page(4, []), make_page(5, None, None)],
    )
    loaded_df = pages.collect_pages(spark, str(source), str(output))

    expected = [(1, 1, 1, 7, ""), (1, 2, 2, None, None), (3, 1, 1, 7, "")]
    assert (
        collect_sorted_rows(
            loaded_df, "page_id", "position", "id", "`user.id`", "title"
        )
        == expected
    )
    quarantined_df = spark.read.parquet(str(output / "raw")).filter(
        "outcome = 'quarantined'"
    )
    assert collect_sorted_rows(quarantined_df, "page_id", "reason") == [
        (2, "malformed JSON"),
        (5, "no response"),
    ]


def test_upserts_handle_batch_replay_and_out_of_order_updates(
    spark, tmp_path, arrivals
):
    sources = [arrivals("pull_requests", 0), arrivals("pr_updates", 0, n_parts=1)]
    output = tmp_path / "out"
    upserts.upsert_deliveries(spark, sources, str(output))
    remove_last_batch_commit(output)
    for part in (1, 2):
        arrivals("pull_requests", part)
    result_df = upserts.upsert_deliveries(
        spark, sources, str(output), files_per_batch=1
    )
    assert_same_table(
        result_df, run_reference_sql("stream_upsert_pull_requests", tmp_path)
    )


def test_audit_counts_each_row_exactly_once(spark, tmp_path, arrivals):
    source = arrivals("pr_raw", 0)
    output = tmp_path / "out"
    audit.watch_missing_values(spark, source, str(output))
    remove_last_batch_commit(output)
    arrivals("pr_raw", 1)
    with stopping(keyed_table, "write_document"):
        audit.watch_missing_values(spark, source, str(output))
    result_df = audit.watch_missing_values(spark, source, str(output))
    assert_same_table(result_df, run_reference_sql("stream_missing_values", tmp_path))


def test_labels_update_when_horizon_advances_or_late_data_arrives(spark, tmp_path):
    batches = [
        [make_pull_request(0, 1, None)],
        [
            make_pull_request(10 * user + i, user, 100 + i)
            for user in (1, 2)
            for i in range(3)
        ],
        [make_pull_request(3, None, 282)],
        [make_pull_request(4, 2, 50, merged=60)],
    ]
    source = tmp_path / "log"
    ingested_rows = []
    labels = []
    for batch_id, batch in enumerate(batches):
        write_log(source / f"{batch_id}.parquet", batch)
        ingested_rows += batch
        result_rows = collect_sorted_rows(
            cohort.maintain_dataset(spark, str(source), str(tmp_path / "out"))
        )
        assert result_rows == brute_force.compute_retention_rows(
            ingested_rows, 3, DEFAULT_WINDOW
        )
        labels.append([row[-1] for row in result_rows])
    assert labels == [[], [None, None], [0, 0], [0, 1]]

    write_log(source / "more.parquet", batches[1])
    with pytest.raises(StreamingQueryException, match="was kept for"):
        cohort.maintain_dataset(spark, str(source), str(tmp_path / "out"), n=4)


def test_single_author_batch_reads_only_matching_buckets(spark, tmp_path, monkeypatch):
    source = tmp_path / "log"
    output = str(tmp_path / "out")
    existing_rows = [
        make_pull_request(10 * user + i, user, user + i)
        for user in range(60)
        for i in range(3)
    ]
    write_log(source / "all.parquet", existing_rows)
    cohort.maintain_dataset(spark, str(source), output)
    write_log(source / "one.parquet", [make_pull_request(999, 7, 0)])

    read_calls = []
    original_read = keyed_table.KeyedTable.read
    monkeypatch.setattr(
        keyed_table.KeyedTable,
        "read",
        lambda table, *args: read_calls.append(args) or original_read(table, *args),
    )
    assert cohort.maintain_dataset(spark, str(source), output).count() == 60
    *batch_calls, final_call = read_calls
    assert (
        final_call == ()
        and batch_calls
        and all(len(buckets) == 1 for (buckets,) in batch_calls)
    )


@pytest.mark.parametrize("table", ["waiting", "leading_events"])
def test_dataset_recovers_from_failure_between_commits(
    spark, tmp_path, arrivals, table
):
    source = [arrivals("pull_requests", part) for part in range(3)][0]
    output = str(tmp_path / "out")
    second_commit_path = f"{table}/commits/0000000001"
    with stopping(
        keyed_table,
        "write_document",
        when=lambda _, path, __: second_commit_path in path,
    ):
        cohort.maintain_dataset(spark, source, output, files_per_batch=1)
    result_df = cohort.maintain_dataset(spark, source, output, files_per_batch=1)
    assert_same_table(
        result_df, run_reference_sql("stream_retention_dataset", tmp_path)
    )


def test_scores_update_when_late_data_arrives(spark, tmp_path, arrivals, data_root):
    trees_path = str(
        shutil.copyfile(
            data_root / "sf0.001" / "model_trees.parquet",
            tmp_path / "model_trees.parquet",
        )
    )
    source = arrivals("pull_requests", 0)
    output = tmp_path / "out"
    cohort.maintain_scores(spark, source, trees_path, str(output))
    remove_last_batch_commit(output)
    for part in (1, 2):
        arrivals("pull_requests", part)
    result_df = cohort.maintain_scores(
        spark, source, trees_path, str(output), files_per_batch=1
    )
    assert_same_table(
        result_df, run_reference_sql("stream_score_contributors", tmp_path)
    )
