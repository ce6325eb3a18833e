"""Joining a large table to a list of what its keys stand for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join ``fact`` to the list ``dim``, which Spark broadcasts if it is small.

    There is no hint and no count: adaptive execution measures the list when it
    has been computed, and broadcasts it up to
    ``spark.sql.autoBroadcastJoinThreshold``. Beyond that both sides are shuffled,
    and a key that holds a large share of the rows (a busy block, reports without a
    position) is split over several tasks, for which
    ``spark.sql.adaptive.skewJoin.enabled`` must be on, as it is by default.
    """
    return fact.join(dim, on, how)
