from __future__ import annotations

import json

from comeback.limits import MAX_COLUMNS
from comeback.operators import flatten
from comeback.plans.ingest import collect_pages
from comeback.queries.ingest import collect_pull_requests
from comeback.sources import pages
from comeback.sources.tables import repartition_if_small
from tests.helpers import (
    make_page,
    get_physical_plan,
    read_report,
    collect_sorted_rows,
    write_pages,
)

SPECIAL_CHARS_BODY = 'say "hi",\r\nnext line \\ \x00 🚀 '
RECORDS = [
    {
        "id": 2**62 + 1,
        "user": {"id": 7, "login": "u7"},
        "title": "",
        "body": SPECIAL_CHARS_BODY,
        "labels": [{"name": "a"}, {}],
    },
    {
        "id": 2,
        "user": None,
        "title": None,
        "labels": [],
        "base": {"repo": {"name": "demo"}},
        "position": 1.5,
    },
    {},
]


def write_and_parse_pages(spark, tmp_path, requests):
    return pages.parse_pages(
        pages.read_pages(spark, write_pages(tmp_path / "pr_pages.parquet", requests))
    )


def test_valid_page_requires_status_200_and_single_json_array(spark, tmp_path):
    # Synthetic responses, most of them intentionally invalid.
    cases = [
        (' [ {"id": 1} ]\n', 200, None),
        ("[]", 200, None),
        ("[]", None, "no response"),
        ("[]", 403, "status 403"),
        (None, 200, "empty payload"),
        ("", 200, "empty payload"),
        ('[{"id": 1}, {"id"', 200, "malformed JSON"),
        ('[{"id": 1}][{"id": 1}]', 200, "malformed JSON"),
        ('[{"id": 1}] <html>', 200, "malformed JSON"),
        ('[{"id": 1},]', 200, "malformed JSON"),
        ("[{'id': 1}]", 200, "malformed JSON"),
        ('[{"id": NaN}]', 200, "malformed JSON"),
        ('[{"id": 1}]]', 200, "not one JSON array"),
        ('[{"id": 1}], 0', 200, "not one JSON array"),
        ('{"message": "slow down"}', 200, "not one JSON array"),
        ('"[]"', 200, "not one JSON array"),
        ("null", 200, "not one JSON array"),
    ]
    requests = [
        make_page(i, payload, status)
        for i, (payload, status, _) in enumerate(cases, start=1)
    ]
    actual = collect_sorted_rows(
        write_and_parse_pages(spark, tmp_path, requests),
        "page_id",
        "payload",
        "http_status",
        "reason",
    )
    assert [row[1:] for row in actual] == cases


def test_collect_pages_preserves_all_keys_and_quarantines_failed_pages(spark, tmp_path):
    source = write_pages(
        tmp_path / "pages.parquet",
        [make_page(1, RECORDS), make_page(2, "["), make_page(3, [])],
    )
    raw_df = collect_pages(spark, source, str(tmp_path))
    assert raw_df.columns == [
        *(
            "page_id",
            "position",
            "base.repo.name",
            "body",
            "id",
            "labels",
            "record.position",
            "title",
        ),
        *("user.id", "user.login"),
    ]
    assert collect_sorted_rows(raw_df) == [
        (
            1,
            1,
            None,
            SPECIAL_CHARS_BODY,
            2**62 + 1,
            '[{"name":"a"},{}]',
            None,
            "",
            7,
            "u7",
        ),
        (1, 2, "demo", None, 2, "[]", 1.5, None, None, None),
        (1, 3, *[None] * 8),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")), "page_id", "payload"
    ) == [(2, "[")]
    assert read_report(tmp_path) == {
        "n_pages": 3,
        "n_quarantined_pages": 1,
        "n_records": 3,
    }


def test_fields_missing_from_all_records_are_null(spark, tmp_path):
    write_pages(tmp_path / "pr_pages.parquet", [make_page(1, RECORDS)])
    actual = collect_sorted_rows(
        collect_pull_requests(spark, str(tmp_path)),
        "position",
        "head_repo_license_key",
        "n_labels",
    )
    assert actual == [(1, None, 2), (2, None, 0), (3, None, None)]


def test_read_pages_supports_json_files(spark, tmp_path):
    (tmp_path / "page-1.json").write_text(json.dumps(RECORDS, indent=1))
    (tmp_path / "page-2.json").write_text("[]")
    restart_points_df = pages.find_restart_points(
        pages.parse_pages(pages.read_pages(spark, f"{tmp_path}/*.json"))
    )
    assert collect_sorted_rows(restart_points_df.drop("repo_id")) == [
        (2, 0, 3, True, None)
    ]


def test_extracts_one_row_per_leaf_value_at_any_depth(spark, tmp_path):
    nested = 1e300
    for _ in range(19):
        nested = {"a>": nested}
    record = {
        "text": "12",
        "": {"flag": False, "none": None, "hollow": {}},
        "list": [[{"x": 1}], 2],
        "a>": nested,
    }
    fields_df = flatten.extract_record_fields(
        pages.explode_page_records(
            write_and_parse_pages(spark, tmp_path, [make_page(1, [{}, record])])
        )
    )
    assert collect_sorted_rows(fields_df) == [
        (1, 2, ".flag", None, None, False, None),
        (1, 2, ".".join(["a>"] * 20), None, 1e300, None, None),
        (1, 2, "list", None, None, None, 2),
        (1, 2, "text", "12", None, None, None),
    ]
    assert "Python" not in get_physical_plan(fields_df)


def test_key_path_profile_distinguishes_null_from_missing(spark, tmp_path):
    records = [{"user": {"id": 1}, "gone": None}, {"user": None}, {"user": {}}, {}]
    paths_df = flatten.profile_key_paths(
        pages.explode_page_records(
            write_and_parse_pages(spark, tmp_path, [make_page(1, records)])
        )
    )
    assert collect_sorted_rows(paths_df) == [
        ("gone", None, 1, 1, 3),
        ("user", "object", 3, 1, 1),
        ("user.id", "number", 1, 0, 3),
    ]


def test_sparse_keys_over_column_limit_preserve_rows_and_values(
    spark, tmp_path, set_limit
):
    set_limit(MAX_COLUMNS, 50)
    records = [{"id": number, f"extra{number}": number} for number in range(5001)] + [
        {"id": -1, "title": "rare too"}
    ]
    source = write_pages(
        tmp_path / "pr_pages.parquet", [make_page(n, records[n::60]) for n in range(60)]
    )
    actual = collect_sorted_rows(
        collect_pull_requests(spark, str(tmp_path)), "id", "title"
    )
    assert actual == [(-1, "rare too"), *((number, None) for number in range(5001))]

    raw_df = collect_pages(spark, source, str(tmp_path))
    extra_columns = {name for name in raw_df.columns if name.startswith("extra")}
    overflow_fields = dict(
        spark.read.parquet(f"{tmp_path}/other_fields").select("path", "value").collect()
    )
    assert "title" in raw_df.columns and len(extra_columns) == 48
    assert overflow_fields == {
        f"extra{n}": str(n) for n in range(5001) if f"extra{n}" not in extra_columns
    }


def test_supports_carriage_return_in_keys(spark, tmp_path):
    source = write_pages(
        tmp_path / "pr_pages.parquet",
        [make_page(1, [{"id": 1, "a\rb": "x"}, {"id": 2}])],
    )
    assert collect_sorted_rows(collect_pull_requests(spark, str(tmp_path)), "id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(collect_pages(spark, source, str(tmp_path))) == [
        (1, 1, "x", 1),
        (1, 2, None, 2),
    ]


def test_mixed_string_and_object_values_are_preserved(spark, tmp_path):
    records_df = pages.explode_page_records(
        write_and_parse_pages(
            spark, tmp_path, [make_page(1, [{"a": "s"}, {"a": {"b": {"c": 1}}}])]
        )
    )
    assert collect_sorted_rows(flatten.extract_record_fields(records_df), "path") == [
        ("a",),
        ("a.b.c",),
    ]
    assert collect_sorted_rows(
        flatten.flatten(records_df, flatten.infer_union_schema(records_df).struct), "a"
    ) == [("s",), ('{"b":{"c":1}}',)]


def test_payloads_are_parsed_once_and_only_small_inputs_are_repartitioned(
    spark, tmp_path
):
    source = write_pages(tmp_path / "pr_pages.parquet", [make_page(1, RECORDS)])
    assert "parseJson" in get_physical_plan(
        pages.parse_pages(pages.read_pages(spark, source))
    )
    assert "parseJson" not in get_physical_plan(
        pages.parse_once(pages.read_pages(spark, source))
    )
    session = spark.newSession()
    assert "Exchange" in get_physical_plan(
        repartition_if_small(session.read.parquet(source))
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "1")
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(session.read.parquet(source))
    )


def test_restart_points(spark, tmp_path):
    full, empty, failed = [{}, {}], [], "["
    crawls = {
        1: [(1, full), (2, failed), (2, full), (3, empty), (3, failed)],
        2: [(1, full), (3, empty)],
        3: [(1, empty), (1, full)],
        4: [(2, full)],
        5: [(1, empty), (2**31 - 1, failed)],
    }
    flat_requests = [
        (repo, *request) for repo, requests in crawls.items() for request in requests
    ]
    requests = [
        make_page(i, payload, repo=repo, number=number)
        for i, (repo, number, payload) in enumerate(flat_requests)
    ]
    assert collect_sorted_rows(
        pages.find_restart_points(write_and_parse_pages(spark, tmp_path, requests))
    ) == [
        (1, 5, 2, 4, True, None),
        (2, 2, 0, 2, False, 2),
        (3, 2, 0, 2, False, 2),
        (4, 1, 0, 2, False, 1),
        (5, 2, 1, 0, True, None),
    ]
