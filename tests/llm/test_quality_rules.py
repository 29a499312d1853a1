from __future__ import annotations

from collections import Counter

import duckdb
import numpy as np
import pytest

from comeback.llm import queries
from comeback.llm.quality_rules import (
    MAX_PRIOR_STRENGTH,
    fit_prior,
    evaluate_quality_by_host,
    compute_text_metrics,
)
from comeback.sources.tables import create_local_dataframe
from tests.helpers import assert_same_table, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    sort_rows,
    generate_text,
    add_conflicting_columns,
    split_words,
)


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_for_edge_case_long_and_duplicate_rows(spark):
    passage = generate_text(9, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        "a\n \n \na\na\r\n#<|>",
        f"{passage} {generate_text(42, 2)} {passage}",
    ]
    texts += [
        f"{passage} {generate_text(41, 2)} {passage}",
        f"{passage} {generate_text(60_000, 3)} {passage}",
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    actual = collect_sorted_rows(
        evaluate_quality_by_host(add_conflicting_columns(make_documents(spark, rows))),
        *columns,
    )
    assert actual == sort_rows(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )


def test_rejects_host_with_many_failures_but_not_with_few(spark):
    counts_by_host = {f"site{i}.test": (i % 5, 30) for i in range(40)}
    counts_by_host |= {
        "https://www.Spam.test:80/page": (27, 30),
        "unlucky.test": (2, 3),
        None: (20, 22),
    }
    rows = [
        ("buy$$$ now$$$" if i < n_failed else generate_text(40, i), host)
        for host, (n_failed, n_docs) in counts_by_host.items()
        for i in range(n_docs)
    ]
    result = evaluate_quality_by_host(
        make_documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    ).toPandas()
    assert set(result.host[result.host_rejected]) == {"spam.test"}
    assert result.kept.equals(~result.base_failed & (result.host != "spam.test"))
    rates = result.groupby("host").host_failure_rate.first()
    assert (
        0 < rates["site0.test"] < rates["unlucky.test"] < 0.5 < rates["spam.test"] < 0.9
    )
    assert result.host_failure_rate[result.host.isna()].isna().all()


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    host_sizes = rng.integers(1, 200, 4000)

    def sample_and_fit(failure_rates) -> tuple:
        counts = zip(
            host_sizes.tolist(), rng.binomial(host_sizes, failure_rates).tolist()
        )
        return fit_prior(
            create_local_dataframe(spark, counts, "n_docs bigint, n_failed bigint")
        )

    assert sample_and_fit(rng.beta(2, 8, len(host_sizes))) == pytest.approx(
        (2, 8), rel=0.1
    )
    assert sum(sample_and_fit(0.2)) == pytest.approx(MAX_PRIOR_STRENGTH)


def test_handles_empty_input_and_computes_metrics_without_python_udfs(spark):
    assert evaluate_quality_by_host(make_documents(spark, [])).count() == 0
    plan = get_physical_plan(compute_text_metrics(make_documents(spark, [(1, "text")])))
    assert "Python" not in plan and "Arrow" not in plan


def test_host_quality_query_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(
            queries.get_reference_sql("host_quality")
        ).to_arrow_table()
    assert_same_table(queries.host_quality(spark, data_dir), expected)
