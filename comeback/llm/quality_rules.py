"""Heuristic text quality rules, and rejection of hosts whose documents frequently fail them.

Each host's failure rate is shrunk towards the corpus-wide rate using a beta prior fitted to all hosts, so a few
pages alone do not decide whether a host is rejected. Everything is implemented with Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comeback.functions.columns import parse_expressions, quoted, require_columns
from comeback.functions.numbers import double
from comeback.llm.batches import select_texts
from comeback.llm.joins import salted_left_join
from comeback.llm.scratch import materialize

REPEAT_WINDOW = 8

# Failing one of these rejects the document itself.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}

# Failing any of these counts towards the failure rate of the document's host.
RULES = {
    **BASE_RULES,
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
}

# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0

_WHITESPACE = r"\x20\x09-\x0D"


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates, expressed as pseudo-counts of failing and passing documents."""

    failing: float
    passing: float


def evaluate_quality_by_host(
    docs: DataFrame,
    host_col: str = "source",
    max_failure_rate: float = 0.5,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Return each row's text metrics, `failed_rules`, `base_failed`, host-level results and `kept` flag.

    A document is kept if it passes `BASE_RULES` and its smoothed `host_failure_rate` is at most `max_failure_rate`.
    `rules` are SQL predicates on the output of `compute_text_metrics`. Null text is treated as empty and therefore
    too short. Rows with a null host have no host rate and are filtered by `BASE_RULES` only. Duplicate rows and
    rows with a null id are all counted and returned. Empty input gives empty output. The text is read once and
    never shuffled.
    """
    failed_rules = F.array_compact(
        F.array(*(F.when(F.expr(rule), name) for name, rule in rules.items()))
    )
    metrics = materialize(
        compute_text_metrics(docs, host_col).withColumn("failed_rules", failed_rules),
        "rule-measures",
    )
    host_rates = compute_host_failure_rates(metrics, max_failure_rate).select(
        "host", "host_failure_rate", "host_rejected"
    )
    return (
        salted_left_join(metrics, host_rates, "host", salt_by="doc_id")
        .select(
            *metrics.columns,
            "host_failure_rate",
            F.expr("host_rejected <=> true AS host_rejected"),
        )
        .withColumn("base_failed", F.expr(" OR ".join(BASE_RULES.values())))
        .withColumn("kept", F.expr("NOT (base_failed OR host_rejected)"))
    )


def compute_text_metrics(docs: DataFrame, host_col: str = "source") -> DataFrame:
    """Return `doc_id`, `host` and metrics over the full text, splitting words on ASCII whitespace.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols` (characters in `#*$%&|<>`),
    `n_lines` (non-blank lines), `n_dup_lines` (non-blank lines that duplicate an earlier one) and `n_repeat_words`
    (words covered by an 8-gram that occurs more than once).
    """
    require_columns(docs, [host_col], "The table of documents")
    window_words = ", ".join(
        f"get(words, i + {offset})" for offset in range(REPEAT_WINDOW)
    )
    column_exprs = {
        "words": f"array_remove(split(text, r'[{_WHITESPACE}]+'), '')",
        "lines": rf"filter(split(text, '\n'), line -> line RLIKE r'[^{_WHITESPACE}]')",
        # The trailing windows are truncated. Each has a different length, so they never match another window.
        "windows": f"transform(words, (word, i) -> concat_ws(' ', {window_words}))",
        # Sort to make duplicate windows adjacent. Most texts have none, so run a cheaper hash-based check first.
        "ordered": """if(size(array_distinct(windows)) = size(windows), array(),
            sort_array(transform(windows, (phrase, start) -> named_struct('phrase', phrase, 'start', start))))""",
        "starts": """sort_array(filter(ordered, (one, i) ->
            one.phrase = get(ordered, i - 1).phrase OR one.phrase = get(ordered, i + 1).phrase).start)""",
    }
    df = select_texts(docs, extract_domain(F.col(quoted(host_col))).alias("host"))
    for name, expr in column_exprs.items():
        df = df.withColumn(name, F.expr(expr))
    covered_word_counts = f"transform(starts, (start, i) -> least({REPEAT_WINDOW}, get(starts, i + 1) - start))"
    return df.selectExpr(
        "doc_id",
        "host",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"aggregate({covered_word_counts}, 0L, (total, n) -> total + n) AS n_repeat_words",
    )


def extract_domain(source: Column) -> Column:
    """Return a URL's host, or the value itself if not a URL, lowercased and without `www.`. Blanks become null."""
    trimmed = F.trim(source.cast("string"))
    url_host = F.regexp_extract(
        trimmed, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    host = F.regexp_replace(
        F.lower(F.coalesce(F.nullif(url_host, F.lit("")), trimmed)), r"^www\.", ""
    )
    return F.nullif(host, F.lit(""))


def compute_host_failure_rates(
    metrics: DataFrame, max_failure_rate: float = 0.5
) -> DataFrame:
    """Return `n_docs`, `n_failed`, the posterior mean `host_failure_rate` and `host_rejected` for each `host`."""
    count_exprs = parse_expressions(
        "count(*) AS n_docs", "count_if(size(failed_rules) > 0) AS n_failed"
    )
    host_counts = metrics.filter("host IS NOT NULL").groupBy("host").agg(*count_exprs)
    prior = fit_prior(host_counts)
    return host_counts.selectExpr(
        "*",
        f"(n_failed + {double(prior.failing)}) / (n_docs + {double(sum(prior))}) AS host_failure_rate",
        f"host_failure_rate > {double(max_failure_rate)} AS host_rejected",
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the overdispersion of host failure rates by the method of moments (Kleinman, 1973)."""
    n_hosts, n_docs, n_failed, squared_sizes, squared_rates = host_counts.selectExpr(
        "count(*)",
        "sum(n_docs)",
        "sum(n_failed)",
        "sum(pow(n_docs, 2))",
        "sum(pow(n_failed, 2) / n_docs)",
    ).first()
    mean = n_failed / n_docs if n_hosts else 0.0
    strength = MAX_PRIOR_STRENGTH
    if 0 < mean < 1 and 1 < n_hosts < n_docs:
        overdispersion = (squared_rates - n_docs * mean**2) / (mean * (1 - mean)) - (
            n_hosts - 1
        )
        max_overdispersion = n_docs - squared_sizes / n_docs - (n_hosts - 1)
        if overdispersion > 0:
            strength = min(
                max(max_overdispersion / overdispersion - 1, MIN_PRIOR_STRENGTH),
                MAX_PRIOR_STRENGTH,
            )
    return BetaPrior(mean * strength, (1 - mean) * strength)
