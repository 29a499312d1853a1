"""Numeric expressions that are not built into Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

_DIGAMMA_SHIFT = 6


def double(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def parse_id(column: str) -> str:
    """Parse a digit string as a bigint, or null if invalid. Accepts the `.0` added by tools that read ids as floats."""
    return rf"try_cast(regexp_extract({column}, r'\A(\d+)(\.0)?\z', 1) AS bigint)"


def balanced_sum(terms: Sequence[str]) -> str:
    """Sum terms as a balanced binary tree, so that thousands of them do not nest too deeply for the planner."""
    mid = len(terms) // 2
    return (
        f"({balanced_sum(terms[:mid])} + {balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )


def divide_or_zero(numerator: str, denominator: str) -> str:
    """Divide two expressions, returning 0 if the denominator is 0 or either is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def sigmoid(log_odds: str) -> str:
    """Convert log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def log_loss(log_odds: str, label: str) -> str:
    """Compute the log loss (base e) of one prediction, in a form that cannot overflow."""
    return f"(greatest({log_odds}, 0D) - {label} * {log_odds} + log1p(exp(-abs({log_odds}))))"


def digamma(x: str) -> str:
    """Approximate digamma for x >= 1 to within 1e-9, using the asymptotic series at x + 6 and downward recurrence."""
    y = f"({x} + {_DIGAMMA_SHIFT}D)"
    series = f"ln({y}) - 0.5D / {y} - pow({y}, -2) / 12 + pow({y}, -4) / 120 - pow({y}, -6) / 252"
    recurrence_terms = "".join(
        f" - 1 / ({x} + {step}D)" for step in range(_DIGAMMA_SHIFT)
    )
    return f"({series}{recurrence_terms})"


def count_below(sorted_array: str, value: str, max_length: int) -> str:
    """Count the elements of an ascending array that are less than `value`, using binary search."""
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(max(max_length, 1).bit_length()))
    )
    return (
        f"aggregate(array({strides}), 0,"
        f" (_found, _stride) -> if(get({sorted_array}, _found + _stride - 1) < {value}, _found + _stride, _found))"
    )


def correlation(x: str, y: str, min_range: float = 1e-9) -> str:
    """Build a Pearson correlation aggregate that is null if either input's range is below `min_range`."""
    both_vary = (
        f"least(max({x}) - min({x}), max({y}) - min({y})) >= {double(min_range)}"
    )
    return f"if({both_vary}, covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})), NULL)"
