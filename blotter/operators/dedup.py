"""One row per key, chosen deterministically.

Both reductions are plain aggregations: Spark combines rows map-side before
the shuffle, so a key repeated in a third of all rows costs no more than any
other, and the chosen row never depends on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the largest ``order_col`` (later lines win)."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("__row"))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in others]).select(*df.columns)


def smallest_per_key(df: DataFrame, keys: Sequence[str], value: Column, name: str) -> DataFrame:
    """One row per key with the smallest non-NULL ``value`` (NULL if all are)."""
    return df.groupBy(*keys).agg(F.min(value).alias(name))
