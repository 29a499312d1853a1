"""Tests for secret detection and redaction. All credentials in this file are fake."""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from comeback.llm import queries
from comeback.llm.secret_scan import (
    ALLOW_LIST,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    add_conflicting_columns,
)

HEX_TOKEN = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
RANDOM_TOKEN = "q7Zp2Xv9LmK4wR8tYb3NcE6uHs1J"
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def find_pattern_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_detected_secrets(spark, texts, **options) -> list[list[tuple]]:
    rows = collect_sorted_rows(
        find_secrets(make_documents(spark, enumerate(texts)), **options)
    )
    return [
        [(span.kind, texts[doc_id][span.start : span.end]) for span in spans]
        for doc_id, spans in rows
    ]


def test_known_patterns_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "😀",
        "AKIA",
        "ABCDEF123456",
    ]
    parts += [HEX_TOKEN[:31], "a", "short", "."]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=40)) for _ in range(300)),
        f"{generate_text(50_000, 0)} {HEX_TOKEN}",
    ]
    add_conflicting_columns(make_documents(spark, enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for row, text in zip(
        sorted(queries.secret_spans(spark, str(tmp_path)).collect()), texts, strict=True
    ):
        expected = [":".join(map(str, span)) for span in find_pattern_spans(text)]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            sum(kind in span for span in expected) for kind in PATTERNS
        ]
        assert [
            span for span in row.spans.split(",") if span and "entropy" not in span
        ] == expected


def test_incremental_entropy_matches_per_window_calculation():
    candidate = "".join(random.Random(1).choices("abcdefg012", k=500))
    window_counts = (Counter(candidate[start : start + 20]) for start in range(481))
    expected = [
        -sum(n / 20 * math.log2(n / 20) for n in counts.values())
        for counts in window_counts
    ]
    assert list(window_entropies(candidate, 20)) == pytest.approx(expected)


def test_detects_high_entropy_strings_by_character_class_even_when_padded(spark):
    padded = f"{'A' * 200}{RANDOM_TOKEN}{'A' * 200}"
    texts = [
        f"é {RANDOM_TOKEN}.",
        HEX_TOKEN.upper(),
        "seed JBSWY3DPEHPK3PXP7MQZ4TLA",
        padded,
        f"secret={RANDOM_TOKEN}",
    ]
    assert collect_detected_secrets(spark, texts) == [
        [("entropy_base64", RANDOM_TOKEN)],
        [("entropy_hex", HEX_TOKEN.upper())],
        [("entropy_base32", "JBSWY3DPEHPK3PXP7MQZ4TLA")],
        [("entropy_base64", padded)],
        [("assign", f"secret={RANDOM_TOKEN}")],
    ]
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits + "+/", k=40))
        for _ in range(500)
    ]
    assert sum(map(bool, collect_detected_secrets(spark, keys))) >= 490


def test_allow_list_suppresses_only_entropy_detections(spark):
    non_secrets = [
        "QuickBrownFoxJumpsOverLazyDogs",
        "/backups/Zurich/Monday/July_fixtures",
        string.ascii_letters,
    ]
    non_secrets += [
        "f47ac10b-58cc-4372-a567-0e02b2c3d479",
        "40128888888818813579246",
        generate_text(2000, 0),
    ]
    assert not any(collect_detected_secrets(spark, non_secrets))
    assert all(collect_detected_secrets(spark, non_secrets[:3], allow_list=()))
    assert collect_detected_secrets(
        spark, [RANDOM_TOKEN, HEX_TOKEN], allow_list=(*ALLOW_LIST, "q7Z.*", HEX_TOKEN)
    ) == [[], [("hex", HEX_TOKEN)]]


def test_redaction_replaces_only_secret_values(spark):
    rows = [
        (1, f'😀 token = "{HEX_TOKEN}" and {RANDOM_TOKEN}'),
        (2, None),
        (3, "plain"),
        (3, "plain"),
        (None, HEX_TOKEN),
    ]
    docs_df = add_conflicting_columns(make_documents(spark, rows))
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == [
        (1, '😀 token = "[REDACTED]" and [REDACTED]'),
        *rows[1:4],
        (None, "[REDACTED]"),
    ]
    assert (
        find_secrets(make_documents(spark, [])).count()
        == redact_secrets(make_documents(spark, [])).count()
        == 0
    )
