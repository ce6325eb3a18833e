"""Joins under a caller-chosen physical strategy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

# Join strategy hints Spark honours, in the names Spark uses.
JOIN_STRATEGIES = ("broadcast", "merge", "shuffle_hash", "shuffle_replicate_nl")


def check_strategy(strategy: str) -> str:
    """Fail early on a name Spark would silently ignore as a hint."""
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; expected one of {JOIN_STRATEGIES}")
    return strategy


def join_with_strategy(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str] | Column,
    strategy: str,
    how: str = "inner",
) -> DataFrame:
    """Join with ``strategy`` hinted on the right (dimension) side.

    The hint changes only the physical plan: every strategy returns the same
    rows.
    """
    check_strategy(strategy)
    return left.join(right.hint(strategy), on, how)
