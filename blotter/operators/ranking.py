"""Ranking within groups and the extreme values of a column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANKERS = {"dense": F.dense_rank, "rank": F.rank}


def top_n_per_group(
    df: DataFrame,
    partition: Sequence[str],
    order: Column,
    n: int = 3,
    method: str = "dense",
    rank_name: str = "ranking",
) -> DataFrame:
    """Rows ranked 1..n within each group; ties share a rank, so a group can
    keep more than n rows. ``method`` is ``dense`` (no gaps) or ``rank``
    (gaps after ties). Spark limits each group before the window sorts it."""
    ranker = _RANKERS[method]
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(rank_name, ranker().over(w)).where(F.col(rank_name) <= n)


def extreme_distinct(
    df: DataFrame,
    col: str,
    k: int,
    highest: bool,
    partition: Sequence[str] = (),
    rank_name: str = "value_rank",
) -> DataFrame:
    """The k largest (or smallest) distinct non-NULL values of ``col``, with
    rank 1 for the most extreme, per ``partition`` group if given.

    The distinct values are reduced by an aggregation first, so only one row
    per value (and group) reaches the ranking.
    """
    values = df.select(*partition, col).where(F.col(col).isNotNull()).distinct()
    order = F.col(col).desc() if highest else F.col(col).asc()
    if partition:
        return top_n_per_group(values, partition, order, n=k, method="dense", rank_name=rank_name)
    # Without groups: a global top-k (each partition keeps its k best before
    # the merge), then ranks over those k rows only.
    top = values.orderBy(order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(order)))
