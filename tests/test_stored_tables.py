from __future__ import annotations

import random

import pytest

from comeback.errors import SchemaError
from comeback.limits import TABLE_BUCKETS
from comeback.operators import skew
from comeback.plans.refresh import refresh_dataset, upsert_crawl
from comeback.sources import keyed_table
from comeback.sources.keyed_table import KeyedTable
from comeback.sources.tables import create_local_dataframe
from tests.helpers import (
    get_physical_plan,
    make_pull_request,
    collect_sorted_rows,
    stopping,
    write_log,
)

SCHEMA = "key int, value string"


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_the_table_stays_equal_to_a_dictionary(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", broadcast_limit)
    table, expected, draw = (
        KeyedTable(spark, str(tmp_path), ["key"]),
        dict.fromkeys(range(3, 16)),
        random.Random(0),
    )
    table.merge(create_local_dataframe(spark, expected.items(), SCHEMA))
    for batch in range(6):
        keys = draw.sample(range(12), 6)
        upserts, deletes = {
            key: draw.choice([None, f"v{batch}"]) for key in keys[:4]
        }, keys[4:]
        table.merge(
            create_local_dataframe(spark, upserts.items(), SCHEMA),
            create_local_dataframe(spark, zip(deletes), "key int"),
        )
        expected = {
            key: value
            for key, value in (expected | upserts).items()
            if key not in deletes
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert "Exchange" not in get_physical_plan(table.read())


def test_a_batch_of_one_key_reads_and_rewrites_one_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    batch = create_local_dataframe(spark, [(5, "new")], SCHEMA)
    table.replace(
        create_local_dataframe(spark, dict.fromkeys(range(800)).items(), SCHEMA)
    )
    before = set(table.read().inputFiles())
    near = table.read_near(batch)
    assert (5, None) in collect_sorted_rows(near) and near.count() < 150
    table.merge(batch)
    assert before - set(table.read().inputFiles()) == set(near.inputFiles())


def test_a_stop_or_a_torn_commit_leaves_the_earlier_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(create_local_dataframe(spark, [(1, "old")], SCHEMA))
    with stopping(keyed_table, "write_document"):
        table.merge(create_local_dataframe(spark, [(1, "lost"), (2, "lost")], SCHEMA))
    (tmp_path / "commits" / "0000000001.json").write_text('{"version": 1, "buck')
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.merge(create_local_dataframe(spark, [(1, "new")], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "new")]


def test_other_schemas_and_used_versions_are_refused(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(create_local_dataframe(spark, [], SCHEMA), version=5)
    with pytest.raises(SchemaError, match="extra, value"):
        table.merge(create_local_dataframe(spark, [], "key int, value int, extra int"))
    with pytest.raises(ValueError, match="already committed"):
        table.merge(create_local_dataframe(spark, [], SCHEMA), version=5)


def test_a_recrawl_replaces_only_older_versions(spark, tmp_path):
    stored = [
        make_pull_request(id_, 1, 0, updated=5, fetched=5, title="stored")
        for id_ in (1, 1, 2, 3, 4)
    ]
    recrawl = [
        make_pull_request(1, None, 0, updated=7, fetched=8, title=None),
        make_pull_request(1, 1, 0, updated=6, fetched=9, title="overtaken"),
        make_pull_request(2, 1, 0, updated=4, fetched=9, title="outdated"),
        make_pull_request(3, 1, 0, updated=5, fetched=5, title="tie"),
        make_pull_request(5, 1, 0, title="new"),
    ]
    upsert_crawl(spark, write_log(tmp_path / "stored.parquet", stored), str(tmp_path))
    source = write_log(tmp_path / "recrawl.parquet", recrawl)
    merged = [
        (1, None, "updated"),
        (2, "stored", "kept"),
        (3, "tie", "kept"),
        (4, "stored", "kept"),
        (5, "new", "inserted"),
    ]
    assert (
        collect_sorted_rows(
            upsert_crawl(spark, source, str(tmp_path)), "id", "title", "change_type"
        )
        == merged
    )
    again = collect_sorted_rows(
        upsert_crawl(spark, source, str(tmp_path)), "id", "title", "change_type"
    )
    assert again == [(id_, title, "kept") for id_, title, _ in merged]


def test_a_stopped_refresh_ends_equal_to_a_rebuild(spark, tmp_path):
    starts = {1: 0, 2: 0, 3: 0, 4: 300}
    stored = [
        make_pull_request(10 * user + i, user, start + i)
        for user, start in starts.items()
        for i in range(3)
    ]
    recrawl = [
        make_pull_request(20, 2, 0, merged=1, updated=1),
        make_pull_request(30, None, 0, updated=1),
        make_pull_request(50, 5, 500),
    ]
    output = str(tmp_path / "stepwise")
    source = write_log(tmp_path / "recrawl.parquet", recrawl)
    refresh_dataset(spark, write_log(tmp_path / "stored.parquet", stored), output)
    with stopping(
        keyed_table,
        "write_document",
        when=lambda _, location, __: "/dataset/" in location,
    ):
        refresh_dataset(spark, source, output)

    changes = collect_sorted_rows(
        refresh_dataset(spark, source, output), "user_id", "frac_merged", "change_type"
    )
    assert changes == [
        (1, 0.0, "kept"),
        (2, 1 / 3, "updated"),
        (3, None, "deleted"),
        (4, 0.0, "inserted"),
    ]
    rebuilt = refresh_dataset(
        spark,
        write_log(tmp_path / "all.parquet", stored + recrawl),
        str(tmp_path / "at_once"),
    )
    assert collect_sorted_rows(
        KeyedTable(spark, f"{output}/dataset", ["user_id"]).read()
    ) == collect_sorted_rows(rebuilt.drop("change_type"))


@pytest.mark.parametrize("job", [upsert_crawl, refresh_dataset])
def test_a_large_recrawl_needs_no_job_to_count_its_keys(
    spark, tmp_path, monkeypatch, job
):
    stored = [make_pull_request(id_, id_ // 3, id_ % 3) for id_ in range(600)] + [
        make_pull_request(600, None, 500)
    ]
    recrawl = [
        make_pull_request(id_, id_ // 3, 0, merged=1, updated=1)
        for id_ in range(0, 600, 3)
    ]
    job(spark, write_log(tmp_path / "stored.parquet", stored), str(tmp_path))

    actions, frame_type = [], type(spark.range(0))

    def recorded(action):
        return lambda frame: actions.append((action.__name__, frame.columns)) or action(
            frame
        )

    with monkeypatch.context() as patch:
        for name in ("count", "collect"):
            patch.setattr(frame_type, name, recorded(getattr(frame_type, name)))
        result = job(
            spark, write_log(tmp_path / "recrawl.parquet", recrawl), str(tmp_path)
        )
    assert result.filter("change_type = 'updated'").count() == len(recrawl)
    assert [
        (name, columns)
        for name, columns in actions
        if name == "count" or "count" in columns
    ] == []


def test_a_small_recrawl_rewrites_only_the_buckets_that_change(spark, tmp_path):
    stored = [make_pull_request(id_, 1, 0, updated=5) for id_ in range(200)]
    recrawl = [
        make_pull_request(id_, 1, 0, updated=4 if id_ else 6) for id_ in range(30)
    ]
    table = KeyedTable(spark, f"{tmp_path}/pull_requests", ["id"])
    upsert_crawl(spark, write_log(tmp_path / "stored.parquet", stored), str(tmp_path))
    before = table.latest().folders
    upsert_crawl(spark, write_log(tmp_path / "recrawl.parquet", recrawl), str(tmp_path))
    assert len(table.latest().folders.items() - before.items()) == 1


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
@pytest.mark.parametrize("n_plain", [0, 200])
def test_odd_and_empty_crawls_are_merged(
    spark, tmp_path, monkeypatch, broadcast_limit, n_plain
):
    for module in (keyed_table, skew):
        monkeypatch.setattr(module, "MAX_BROADCAST_KEYS", broadcast_limit)

    def merged(name, rows):
        result = upsert_crawl(
            spark, write_log(tmp_path / f"{name}.parquet", rows), str(tmp_path)
        )
        return collect_sorted_rows(result, "id", "title", "change_type")

    # Rows without ids, times or texts, made up for the test.
    stored = [
        make_pull_request(1, 1, 0, updated=None, title="undated"),
        make_pull_request(2, 1, 0, title="dated"),
        make_pull_request(3, None, None, updated=None, fetched=None, title="bare"),
        make_pull_request(None, 1, 0, title="first without id"),
    ]
    recrawl = [
        make_pull_request(1, 1, 0, title=None),
        make_pull_request(2, 1, 0, updated=None, title="undated"),
        make_pull_request(3, None, None, updated=None, fetched=None, title=""),
        *(make_pull_request(10 + i, 1, 0, title="plain") for i in range(n_plain)),
        make_pull_request(None, 1, 0, title="second without id"),
    ]
    expected = [
        (1, None, "updated"),
        (2, "dated", "kept"),
        (3, "", "kept"),
        *((10 + i, "plain", "inserted") for i in range(n_plain)),
        (None, "first without id", "kept"),
        (None, "second without id", "kept"),
    ]
    assert merged("nothing", []) == []
    merged("stored", stored * 2)
    assert merged("recrawl", recrawl * 2) == expected
    assert merged("nothing_more", []) == [
        (id_, title, "kept") for id_, title, _ in expected
    ]


def test_a_refresh_takes_odd_and_empty_crawls(spark, tmp_path):
    def refreshed(name, rows):
        result = refresh_dataset(
            spark, write_log(tmp_path / f"{name}.parquet", rows), str(tmp_path)
        )
        return collect_sorted_rows(
            result, "user_id", "days_to_reach_nth_pr", "change_type"
        )

    # Rows without ids, authors or times, made up for the test.
    stored = [
        make_pull_request(1, 1, 0),
        make_pull_request(2, 1, 1),
        make_pull_request(3, 1, None),
        make_pull_request(4, None, 500),
    ]
    assert refreshed("stored", stored * 2) == []
    assert refreshed("no_id", [make_pull_request(None, 1, 7)] * 2) == [
        (1, 7, "inserted")
    ]
    assert refreshed("nothing", []) == [(1, 7, "kept")]
    assert refreshed("no_time", [make_pull_request(4, None, None, updated=1)]) == [
        (1, None, "deleted")
    ]
    assert (
        collect_sorted_rows(
            KeyedTable(spark, f"{tmp_path}/dataset", ["user_id"]).read()
        )
        == []
    )


@pytest.mark.parametrize(("n_buckets", "n_shuffles"), [(8, 1), (11, 2)])
def test_a_first_crawl_is_shuffled_once_if_partitions_are_buckets(
    spark, tmp_path, monkeypatch, set_limit, n_buckets, n_shuffles
):
    set_limit(TABLE_BUCKETS, n_buckets)
    plans, commit_with = [], KeyedTable._commit_with

    def recorded(table, rows, commit):
        plans.append(get_physical_plan(rows))
        commit_with(table, rows, commit)

    monkeypatch.setattr(KeyedTable, "_commit_with", recorded)
    crawl = [
        make_pull_request(id_, 1, 0, updated=age, title=f"v{age}")
        for id_ in range(200)
        for age in (1, 2, 0)
    ]
    stored = upsert_crawl(
        spark, write_log(tmp_path / "crawl.parquet", crawl), str(tmp_path)
    )
    assert collect_sorted_rows(stored, "id", "title") == [
        (id_, "v2") for id_ in range(200)
    ]
    assert len(stored.inputFiles()) == n_buckets
    (plan,) = plans
    assert plan.count("Exchange") == n_shuffles
    # Map tasks drop the older copies, so that an id with very many never fills one task.
    assert "WindowGroupLimit" in plan.rpartition("Exchange")[2]


def test_a_table_keeps_the_buckets_that_it_was_made_with(spark, tmp_path):
    stored = write_log(
        tmp_path / "stored.parquet",
        [make_pull_request(id_, 1, 0, title="old") for id_ in range(40)],
    )
    table = KeyedTable(
        spark, f"{tmp_path}/pull_requests", ["id"], bucket="pmod(xxhash64(id), 8)"
    )
    table.replace(spark.read.parquet(stored))
    recrawl = [make_pull_request(id_, 1, 0, updated=1, title="new") for id_ in range(3)]
    merged = upsert_crawl(
        spark, write_log(tmp_path / "recrawl.parquet", recrawl), str(tmp_path)
    )
    assert collect_sorted_rows(merged, "id", "title") == [
        (id_, "new" if id_ < 3 else "old") for id_ in range(40)
    ]
