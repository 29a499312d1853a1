"""Fuzzed copies of the sample tables. All injected edge cases are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXTS = [
    *("", " ", "NONE", "none", "NONE ", "MEMBER", "null", None),
    *(
        "it's",
        'a"b',
        "`",
        "${env:HOME}",
        "%s",
        "a,b",
        "\\",
        "x\ny",
        "\x00",
        "￿",
        "🚀",
        "\xe9",
        "é",
    ),
]
TIMES = [
    None,
    datetime(1, 1, 2, tzinfo=timezone.utc),
    datetime(1582, 10, 10, tzinfo=timezone.utc),
    *(
        datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc) + timedelta(days)
        for days in (0, 1, 180, -400)
    ),
    *(
        datetime(2021, 3, 14, 10, 0, 0, microsecond, timezone.utc)
        for microsecond in range(3)
    ),
]
TIME_TEXTS = ["0001-01-01T00:00:00Z", "1582-10-10T00:00:00Z", "9999-12-31T23:59:59Z"]
IDS = [-(2**63), -1, 0, 2**63 - 1]
NUMBERS = [0, -1, -0.0, 1.5, 1e-7, 1e22, 2**63, 10**40]
KEYS = [
    "a b",
    "x-y",
    "\xe9",
    "$ref",
    "<t>",
    "`",
    "1",
    "page_id",
    "record",
    'q"',
    "k,",
    "r",
    "select",
    "n\nl",
    " lead",
]


def write_edge_case_tables(samples_dir: Path, output_dir: Path, seed: int = 0) -> str:
    """Write fuzzed copies of the sample tables to `output_dir` and return its path."""
    draw = random.Random(seed)

    def write_fuzzed(
        name: str,
        fuzz: Callable[[random.Random, list[dict]], list[dict]],
        scale: str = "sf0.001",
    ) -> None:
        table = pq.read_table(samples_dir / scale / f"{name}.parquet")
        rows = fuzz(draw, table.to_pylist())
        draw.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )

    write_fuzzed("pull_requests", _fuzz_pull_requests)
    write_fuzzed("pr_updates", _fuzz_pull_requests)
    write_fuzzed("pr_pages", _fuzz_pages, "sf0.01")
    write_fuzzed("pr_csv_files", _fuzz_exports, "sf0.01")
    write_fuzzed("pr_raw", _fuzz_raw_rows)
    write_fuzzed("contributor_cohort", _fuzz_contributors)
    write_fuzzed("new_contributors", _fuzz_contributors)
    write_fuzzed("model_trees", _fuzz_trees)
    write_fuzzed(
        "orders",
        lambda _, rows: [
            row | {"o_custkey": None} if row["o_orderkey"] % 9 == 0 else row
            for row in rows
        ],
    )
    write_fuzzed(
        "events",
        lambda _, rows: rows + [row | {"event_type": None} for row in rows[:300]],
    )
    return str(output_dir)


def _maybe_replace_value(
    draw: random.Random, probability: float, row, key, values: list
) -> None:
    if draw.random() < probability:
        row[key] = draw.choice(values)


def _fuzz_pull_requests(draw: random.Random, rows: list[dict]) -> list[dict]:
    for row in rows:
        for column in ("author_association", "user_login", "title", "body"):
            _maybe_replace_value(draw, 0.3, row, column, TEXTS)
        _maybe_replace_value(draw, 0.1, row, "id", IDS)
        _maybe_replace_value(draw, 0.2, row, "user_id", [*IDS, None])
        _maybe_replace_value(draw, 0.3, row, "created_at", TIMES)
    unique_rows = list({(row["id"], row["fetched_at"]): row for row in rows}.values())
    return (
        unique_rows
        + draw.choices(unique_rows, k=len(unique_rows) // 4)
        + unique_rows[:1] * 300
    )


def _random_json_value(draw: random.Random, path: str):
    """Return None or a random JSON value whose type depends only on `path`."""
    type_index = sum(map(ord, path)) % 5
    if draw.random() < 0.2:
        return None
    if type_index == 4:
        return {
            key: _random_json_value(draw, path + key)
            for key in draw.sample("abcdefg", draw.randrange(4))
        }
    return draw.choice(
        [TEXTS, NUMBERS, [True, False], [[], [[], {"z": {"y": [1]}}, "x"]]][type_index]
    )


def _fuzz_pages(draw: random.Random, rows: list[dict]) -> list[dict]:
    for row in rows:
        if (row["payload"] or "").endswith("}]"):
            records = json.loads(row["payload"])
            for record in records:
                record.update(
                    {
                        key: _random_json_value(draw, key)
                        for key in draw.sample(KEYS, 4)
                    },
                    body=draw.choice(TEXTS),
                )
                for key in ("id", "user", "head", "labels", "created_at"):
                    _maybe_replace_value(draw, 0.03, record, key, [None])
                del record[draw.choice(list(record))]
            payload = json.dumps(
                records, ensure_ascii=draw.random() < 0.5, indent=draw.choice([None, 1])
            )
            row["payload"] = payload + draw.choice(["", "", "", "\n", " x"])
    return rows


def _fuzz_exports(draw: random.Random, rows: list[dict]) -> list[dict]:
    csv.field_size_limit(10**7)
    for row in rows:
        records = [
            record
            for record in csv.reader(io.StringIO(row["content"], newline=""))
            if record
        ]
        for record in records[1:]:
            for field_index in range(len(record)):
                _maybe_replace_value(
                    draw,
                    0.03,
                    record,
                    field_index,
                    [*TEXTS, "1e5", "-0", "TRUE", "\r", "1.", "007.0"],
                )
        buffer = io.StringIO()
        quoting = draw.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=draw.choice(["\n", "\r\n", "\n\n"]), quoting=quoting
        ).writerows(records)
        row["content"] = buffer.getvalue()[: draw.choice([None, None, -7, 5000])]
    return rows


def _fuzz_raw_rows(draw: random.Random, rows: list[dict]) -> list[dict]:
    replacements = {
        str: TEXTS + 5 * TIME_TEXTS,
        float: [0.0, -0.0, 1e-300, 1e100, float("nan")],
    }
    for row in rows:
        for column, value in row.items():
            _maybe_replace_value(
                draw, 0.03, row, column, replacements.get(type(value), [value])
            )
    return rows


def _fuzz_contributors(draw: random.Random, rows: list[dict]) -> list[dict]:
    for row in rows:
        _maybe_replace_value(draw, 0.3, row, "author_association", TEXTS)
        _maybe_replace_value(draw, 0.3, row, "frac_merged", [3 * draw.random()])
        _maybe_replace_value(draw, 0.02, row, "avg_days_between_prs", [1e-12, 1e15])
        _maybe_replace_value(draw, 0.02, row, "days_to_reach_nth_pr", [10**7])
    return rows


def _fuzz_trees(draw: random.Random, rows: list[dict]) -> list[dict]:
    for row in rows:
        _maybe_replace_value(draw, 0.1, row, "model_name", ["", "it's", "${a}"])
    return rows
