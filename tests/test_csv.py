from __future__ import annotations

import csv
import io
import itertools

import pytest

from comeback.domains import REQUIRED_FIELDS
from comeback.errors import SchemaError
from comeback.limits import MAX_COLUMNS
from comeback.plans.ingest import load_exports
from comeback.plans.profiling import profile_exports
from comeback.sources import csv_exports
from comeback.sources.csv_tables import read_csv, write_csv
from comeback.sources.inputs import read_dataset
from comeback.sources.tables import create_local_dataframe
from tests.helpers import assert_same_table, day, collect_sorted_rows

SPECIAL_FRAGMENTS = ['"', ",", "\\", "\r", "\n", " ", "#", "\x00", " ", "﻿", "🚀", "$1"]
EDGE_CASE_TEXTS = [
    "".join(parts)
    for size in (1, 2, 3)
    for parts in itertools.product(SPECIAL_FRAGMENTS, repeat=size)
]
EDGE_CASE_TEXTS.append('a "long" text,\n' * 20_000)


def make_parsed_exports(spark, *contents):
    files = [(i, f"{i}.csv", content) for i, content in enumerate(contents)]
    return csv_exports.parse_and_checkpoint(
        create_local_dataframe(
            spark, files, "file_id bigint, file_name string, content string"
        )
    )


def union_exports(files_df, required=(), ids=()):
    return csv_exports.union_records(
        files_df, csv_exports.column_names(files_df, required), ids
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_stdlib_csv_writer_output(spark, line_end):
    rows = [(text, str(i), text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows([("a", "b", "c"), *rows])
    loaded_df = union_exports(make_parsed_exports(spark, buffer.getvalue()))
    assert collect_sorted_rows(loaded_df, "a", "b", "c") == sorted(rows)


def test_each_file_is_parsed_with_its_own_header(spark):
    files_df = make_parsed_exports(
        spark, '\r\n\na,b\r\n1, 2\r\n\r\n\n5" disk,x\ry\n', 'c,a,a,A,\nNONE,"NA",2,3,'
    )
    loaded_df = union_exports(files_df, required=["a"])
    assert loaded_df.columns == ["file_id", "a", "_2", "A_2", "b", "c"]
    assert collect_sorted_rows(loaded_df) == [
        (0, "1", None, None, " 2", None),
        (0, '5" disk', None, None, "x\ry", None),
        (1, None, None, "3", None, "NONE"),
    ]


def test_id_parsing_accepts_integer_valued_floats(spark):
    expected_ids = {
        "007": 7,
        "12.0": 12,
        "9223372036854775807.0": 2**63 - 1,
        "9223372036854775808": None,
    }
    expected_ids |= dict.fromkeys(["-1", "1.5", "1.00", " 1", "1e3", "１"])
    files_df = make_parsed_exports(
        spark, "text,id\n" + "".join(f"{text},{text}\n" for text in expected_ids)
    )
    assert (
        dict(collect_sorted_rows(union_exports(files_df, ids=["id"]), "text", "id"))
        == expected_ids
    )


def test_malformed_files_and_records_are_quarantined(spark, tmp_path):
    header = ",".join(REQUIRED_FIELDS)
    # Synthetic exports, intentionally malformed.
    contents = {
        "blank": "\r\n\n",
        "cut": f'{header},extra\n1,2,u,,,,t,b,x\n2,2,u\n3,2,u,,,,t,b,x,y\n4,2,u,,,,t,b,"open ""\n5,2,u,,,,t,b,x\n',
        "narrow": "id,title\n1,t\n",
        "open": f'{header},"extra\n',
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / f"{name}.csv").write_bytes(content.encode())
    loaded_df = load_exports(spark, f"{tmp_path}/in/*.csv", str(tmp_path))
    assert collect_sorted_rows(loaded_df, "id", "extra") == [(1, "x")]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        "file_name",
        "record_no",
        "reason",
    ) == [
        ("blank.csv", None, "blank file"),
        ("cut.csv", 2, "3 fields under a header of 9"),
        ("cut.csv", 3, "10 fields under a header of 9"),
        ("cut.csv", 4, "unclosed quote"),
        (
            "narrow.csv",
            None,
            "missing columns: user.id, user.login, created_at, merged_at, author_association, body",
        ),
        ("open.csv", None, "unclosed quote in the header"),
    ]


def test_least_frequent_columns_overflow_to_long_format_table(
    spark, tmp_path, set_limit
):
    set_limit(MAX_COLUMNS, len(REQUIRED_FIELDS) + 1)
    for name, extra_columns in {"one": "common,rare", "two": "odd,common"}.items():
        (tmp_path / f"{name}.csv").write_text(
            f"{','.join(REQUIRED_FIELDS)},{extra_columns}\n1,2,u,,,,t,b,x,y\n"
        )
    loaded_df = load_exports(spark, f"{tmp_path}/*.csv", str(tmp_path))
    assert loaded_df.columns == ["file_id", *REQUIRED_FIELDS, "common"]
    overflow_df = spark.read.parquet(f"{tmp_path}/other_fields")
    assert collect_sorted_rows(overflow_df.drop("file_id")) == [
        (1, "odd", "x"),
        (1, "rare", "y"),
    ]


def test_profile_exports_uses_inferred_types(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "a.n,flag,a.n,void\n7,True,x,\n7.0,TRUE,x,NA\nbroken\n"
    )
    (tmp_path / "two.csv").write_text('id,a.n,Flag\n007,10,"b"c\n7,,a\n')
    null_numeric_stats = [None] * 7
    assert collect_sorted_rows(
        profile_exports(spark, f"{tmp_path}/*.csv", str(tmp_path))
    ) == [
        ("Flag", "string", 2, 2, 50.0, 2, *null_numeric_stats, "a", 1),
        (
            "a.n",
            "double",
            3,
            1,
            25.0,
            2,
            8.0,
            3**0.5,
            7.0,
            7.0,
            7.0,
            8.5,
            10.0,
            None,
            None,
        ),
        ("flag", "boolean", 2, 2, 50.0, 1, *null_numeric_stats, "true", 2),
        ("id", "bigint", 2, 2, 50.0, 1, 7.0, 0.0, *[7.0] * 5, None, None),
        ("void", "empty", 0, 4, 100.0, 0, *null_numeric_stats, None, None),
    ]
    types = [
        data_type for _, data_type in spark.read.parquet(f"{tmp_path}/loaded").dtypes
    ]
    assert types == ["bigint", "string", "double", "boolean", "bigint", "string"]
    assert spark.read.parquet(f"{tmp_path}/quarantine").first().text == "broken"


def test_type_inference_uses_all_values_across_files(spark):
    files_df = make_parsed_exports(
        spark,
        "whole,long,real,flag,mixed,padded,void\n-1,1,1,TRUE,1,1,NA\nbroken,record\n",
        'long,real,flag,mixed,padded\n1234567890123456789,2.5E+12,false,true,"1\n"\n',
        "unused,whole\n",
    )
    assert collect_sorted_rows(csv_exports.infer_types(files_df)) == [
        ("flag", "boolean", 2, 2),
        ("long", "double", 2, 2),
        ("mixed", "string", 2, 2),
        ("padded", "string", 2, 2),
        ("real", "double", 2, 2),
        ("unused", "empty", 1, 0),
        ("void", "empty", 1, 0),
        ("whole", "bigint", 2, 1),
    ]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "", None, "NA", "null"]
    rows = [(text, 2**62 + i, day(i / 7), text) for i, text in enumerate(texts)]
    df = create_local_dataframe(
        spark, rows, "first string, `user.id` bigint, at timestamp, last string"
    ).coalesce(1)
    assert_same_table(write_csv(df, str(tmp_path / "out.csv")), df)
    csv.field_size_limit(10**6)
    with next((tmp_path / "out.csv").glob("part-*")).open(
        newline="", encoding="utf-8"
    ) as file:
        assert [row["last"] for row in csv.DictReader(file)] == [
            text or "" for text in texts
        ]


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "raw.csv").write_bytes(
        b'id,share,body\r\n1,0.5,"two\nlines"\r\n2,,\r\n'
    )
    assert collect_sorted_rows(
        read_csv(spark, str(tmp_path / "raw.csv"), infer=True)
    ) == [(1, 0.5, "two\nlines"), (2, None, None)]


def test_read_dataset_normalizes_column_names_and_requires_label(spark, tmp_path):
    header = "user.id,frac_merged,author_association,avg_days_between_prs,days_to_reach_Nth_pr"
    (tmp_path / "labelled.csv").write_text(f"{header},label\n7,0.5,NONE,1.5,3,1\n")
    (tmp_path / "unlabelled.csv").write_text(f"{header}\n7,0.5,NONE,1.5,3\n")
    assert collect_sorted_rows(read_dataset(spark, str(tmp_path / "labelled.csv"))) == [
        (7, 0.5, "NONE", 1.5, 3, 1)
    ]
    with pytest.raises(SchemaError, match="label"):
        read_dataset(spark, str(tmp_path / "unlabelled.csv"))
