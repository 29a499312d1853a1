"""Column definitions for the built-in activity logs. To support another log, define its `ColumnRoles`."""

from __future__ import annotations

from dataclasses import replace

from comeback.operators.activity import ColumnRoles

CONTRIBUTOR = "user_id"
AUTHOR_ASSOCIATION = "author_association"
N_OBSERVED = "n_obs_prs"
AVG_DAYS_BETWEEN_PRS = "avg_days_between_prs"
NUMERIC_FEATURES = ("frac_merged", AVG_DAYS_BETWEEN_PRS, "days_to_reach_nth_pr")

# Pull requests are keyed by `id`. The latest version is chosen by comparing these timestamps in order.
PULL_REQUEST_KEY = ("id",)
PULL_REQUEST_VERSION = ("updated_at", "fetched_at")

# Raw record fields required by downstream jobs, and default values for missing text fields.
REQUIRED_FIELDS = (
    "id",
    "user.id",
    "user.login",
    "created_at",
    "merged_at",
    AUTHOR_ASSOCIATION,
    "title",
    "body",
)
ID_FIELDS = ("id", "user.id")
FEATURE_TIMESTAMP_COLUMNS = ("created_at", "merged_at")
TEXT_DEFAULTS = {"body": "no_description", "title": "no_title"}

DATASET_TYPES = {
    CONTRIBUTOR: "bigint",
    N_OBSERVED: "bigint",
    "frac_merged": "double",
    AUTHOR_ASSOCIATION: "string",
    AVG_DAYS_BETWEEN_PRS: "double",
    "days_to_reach_nth_pr": "bigint",
    "label": "int",
}

PULL_REQUESTS = ColumnRoles(
    entity=CONTRIBUTOR,
    time="created_at",
    tie_breaks=("id", "fetched_at"),
    success="merged_at IS NOT NULL",
    category=AUTHOR_ASSOCIATION,
    reads=("id", "merged_at", "fetched_at"),
    names={
        "n_observed": N_OBSERVED,
        "frac_success": "frac_merged",
        "category": AUTHOR_ASSOCIATION,
        "avg_days_between": AVG_DAYS_BETWEEN_PRS,
        "days_to_reach_nth": "days_to_reach_nth_pr",
        "n_late_successes": "n_late_merges",
        "n_entities": "n_authors",
        "n_events": "n_prs",
        "rank": "pr_rank",
        "days_since_previous": "days_since_prev_pr",
    },
)

# Exports have no fetch timestamp, so ties are broken on the values used to compute the features.
EXPORTED_PULL_REQUESTS = replace(
    PULL_REQUESTS,
    tie_breaks=("id", "merged_at IS NOT NULL", AUTHOR_ASSOCIATION),
    reads=("id", "merged_at"),
)

CRAWLED_PULL_REQUESTS = replace(
    PULL_REQUESTS,
    tie_breaks=("id", "page_id", "position"),
    reads=("id", "merged_at", "page_id", "position"),
)

ORDERS = ColumnRoles(
    entity="o_custkey",
    time="o_orderdate",
    tie_breaks=("o_orderkey",),
    success="o_orderstatus = 'F'",
    category="o_orderpriority",
    reads=("o_orderkey", "o_orderstatus"),
)

PRODUCT_EVENTS = ColumnRoles(
    entity="user_id",
    time="ts",
    tie_breaks=("event_id", "event_type"),
    success="event_type = 'purchase'",
    category="event_type",
    reads=("event_id",),
)
