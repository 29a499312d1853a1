"""Mutual information between numeric features and a binary label.

Implements the nearest-neighbour estimator from Ross, "Mutual Information between Discrete and Continuous Data
Sets" (2014): psi(n) + mean psi(k) - mean psi(c) - mean psi(m). For each row, c is the size of its class and
m counts the rows of any label, itself included, that are closer than its kth neighbour of the same label.

Ties are usually broken with random noise. Here the estimate is instead averaged over all permutations of tied
rows, which has a closed form. It therefore needs no seed, and it operates on counts of distinct values, so
a value shared by a billion rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.functions.columns import parse_expressions
from comeback.functions.numbers import digamma
from comeback.operators.ordering import sum_before, sum_overall, add_window_aggregates
from comeback.workspace import checkpoint

N_NEIGHBOURS = 3

_BLOCK = 1_024
_TERMS_PER_ROW = 65_536


def mutual_information(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate each group's mutual information `score`, in nats, from `value`, `n_negative` and `n_positive`.

    The score is never negative, and is 0 if either class has fewer than two rows.
    """
    points_df = counts.selectExpr(
        *by,
        "value",
        "stack(2, 0, n_negative, n_positive, 1, n_positive, n_negative) AS (label, n, n_other)",
    ).filter("n > 0")
    neighbour_counts_df = _count_other_label(
        _compute_kth_neighbour_intervals(points_df, by), by
    )
    terms_df = _with_mean_digamma_of_m(neighbour_counts_df, by).selectExpr(
        *by,
        "n",
        "c",
        f"if(k > 0, {digamma('k')} - {digamma('c')} - psi_of_m, 0D) AS term",
    )
    estimate_expr = f"{digamma('sum(n)')} + sum(n * term) / sum(n)"
    # Round away floating-point noise from summation order, so identical features tie in every run.
    score_expr = f"if(min(c) BETWEEN 2 AND sum(n) - 1, round(greatest({estimate_expr}, 0D), 10), 0D) AS score"
    return terms_df.groupBy(*by).agg(*parse_expressions(score_expr))


def _compute_kth_neighbour_intervals(
    points_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """For each value and label, compute the interval [`low`, `high`] bounded by its kth same-label neighbour.

    `n_edge` same-label rows lie exactly at that distance, and `r` is the neighbour's rank among them.
    """
    partition_keys = [*by, "label"]
    indexed_df = add_window_aggregates(
        checkpoint(points_df),
        ["value"],
        partition_keys,
        index=sum_before("1"),
        c=sum_overall("n"),
    )
    # The neighbour is within k values on either side, so blocks that overlap by k can be processed independently.
    block_ids_expr = f"array_distinct(array((index - {N_NEIGHBOURS}) div {_BLOCK}, (index + {N_NEIGHBOURS}) div {_BLOCK}))"
    neighbours_expr = f"""collect_list(struct(value, n)) OVER (
        PARTITION BY {", ".join(partition_keys)}, block ORDER BY index
        ROWS BETWEEN {N_NEIGHBOURS} PRECEDING AND {N_NEIGHBOURS} FOLLOWING
    )"""
    distances_expr = """transform(nearby, other -> struct(
        other.value AS value, abs(other.value - value) AS distance, other.n - int(other.value = value) AS n
    ))"""
    row_distances_expr = "flatten(transform(near, other -> array_repeat(other.distance, int(least(other.n, k)))))"

    def count_neighbours(distance_condition: str) -> str:
        return f"aggregate(near, 0L, (total, other) -> total + if(other.distance {distance_condition}, other.n, 0))"

    return (
        indexed_df.selectExpr(
            "*",
            f"least({N_NEIGHBOURS}, c - 1) AS k",
            f"explode({block_ids_expr}) AS block",
        )
        .selectExpr("*", f"{neighbours_expr} AS nearby")
        .filter(f"block = index div {_BLOCK}")
        .selectExpr(
            "*",
            f"{distances_expr} AS near",
            f"get(sort_array({row_distances_expr}), int(k) - 1) AS radius",
            "filter(near, other -> other.distance = radius).value AS edge",
        )
        .selectExpr(
            *partition_keys,
            *("value", "n", "n_other", "c", "k"),
            "if(array_min(edge) < value, array_min(edge), value - radius) AS low",
            "if(array_max(edge) > value, array_max(edge), value + radius) AS high",
            f"{count_neighbours('= radius')} AS n_edge",
            f"k - {count_neighbours('< radius')} AS r",
        )
    )


def _count_other_label(intervals_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the opposite-label rows strictly inside each interval and on its boundary.

    Uses a sweep line to avoid a range join: markers just before and after each endpoint are sorted with the
    opposite label's values, and the counts are differences of the running total at the markers.
    """
    markers_df = intervals_df.selectExpr(
        "* EXCEPT (low, high)",
        """stack(5,
            label,     value, 1,  0,  0,
            1 - label, low,   0,  0, -1,
            1 - label, low,   2, -1,  1,
            1 - label, high,  0,  1, -1,
            1 - label, high,  2,  0,  1
        ) AS (among, at, turn, inside_sign, edge_sign)""",
    ).filter("turn = 1 OR n <= k")
    running_totals_df = add_window_aggregates(
        checkpoint(markers_df),
        ["at", "turn"],
        [*by, "among"],
        passed=sum_before("if(turn = 1, n, 0)"),
    )
    return running_totals_df.groupBy(
        *(name for name in intervals_df.columns if name not in ("low", "high"))
    ).agg(
        *parse_expressions(
            "sum(inside_sign * passed) AS other_inside",
            "sum(edge_sign * passed) AS other_edge",
        )
    )


def _with_mean_digamma_of_m(
    neighbour_counts_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """For each value and label, compute `psi_of_m`, the mean of psi(m) over all permutations of tied rows.

    If the kth neighbour has the same value as the row, order statistics give the mean directly. Otherwise m is
    k, plus the opposite-label rows inside the interval, plus the number J of those on its boundary that precede
    the neighbour, where J is negative hypergeometric. The sum is not truncated. Long sums are split into chunks
    across tasks, each computed relative to the probability of its first term, then rescaled and combined in order.
    """
    group_keys = [*by, "label", "value", "n", "n_other", "c", "k"]
    n_terms_expr = "if(n > k, 1, other_edge + 1)"
    chunk_starts = F.explode(
        F.expr(f"sequence(0L, {n_terms_expr} - 1, {_TERMS_PER_ROW}L)")
    )
    probability_ratio_expr = "(j + r) / (j + 1) * (other_edge - j) / greatest(n_edge + other_edge - r - j, 1)"
    partial_sum_expr = f"""aggregate(
        sequence(start, least(start + {_TERMS_PER_ROW}, {n_terms_expr}) - 1),
        struct(start, 1D AS chance, {digamma("greatest(k + other_inside + start, 1)")} AS psi, 0D AS mass, 0D AS total),
        (so_far, j) -> struct(
            start,
            so_far.chance * {probability_ratio_expr} AS chance,
            so_far.psi + 1 / greatest(k + other_inside + j, 1) AS psi,
            so_far.mass + so_far.chance AS mass,
            so_far.total + so_far.chance * so_far.psi AS total
        )
    )"""
    combined_mean_expr = """aggregate(
        sort_array(collect_list(part)),
        struct(1D AS chance, 0D AS mass, 0D AS total),
        (so_far, next) -> struct(
            so_far.chance * next.chance AS chance,
            so_far.mass + so_far.chance * next.mass AS mass,
            so_far.total + so_far.chance * next.total AS total
        ),
        so_far -> so_far.total / so_far.mass
    )"""
    zero_radius_expr = f"{digamma('k')} - {digamma('n')} + {digamma('(n + n_other)')}"
    n_partitions = int(
        neighbour_counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        neighbour_counts_df.withColumn("start", chunk_starts)
        .repartition(n_partitions, *group_keys, "start")
        .withColumn("part", F.expr(partial_sum_expr))
        .groupBy(*group_keys)
        .agg(
            F.expr(
                f"CASE WHEN k = 0 THEN 0D WHEN n > k THEN {zero_radius_expr} ELSE {combined_mean_expr} END AS psi_of_m"
            )
        )
    )
