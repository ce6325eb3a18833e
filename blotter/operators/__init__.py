"""Reusable table operators: joins with size checks or caller-chosen
strategies, deterministic one-row-per-key reductions and ranking."""

from blotter.operators.asof import asof_join
from blotter.operators.bounded import lookup_join
from blotter.operators.dedup import latest_per_key, smallest_per_key
from blotter.operators.joins import JOIN_STRATEGIES, check_strategy, join_with_strategy
from blotter.operators.ranking import extreme_distinct, top_n_per_group

__all__ = [
    "JOIN_STRATEGIES",
    "asof_join",
    "check_strategy",
    "extreme_distinct",
    "join_with_strategy",
    "latest_per_key",
    "lookup_join",
    "smallest_per_key",
    "top_n_per_group",
]
