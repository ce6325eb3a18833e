"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is dealt to several tasks from this part of all rows on, so fewer keys than this are.
PARTS = 1_000


def join_spread(rows: DataFrame, values: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``values``, which holds each ``key`` once.

    Column ``n`` of ``values`` says how many of the ``total`` rows have the key. Keys
    with many rows are cut into slices by a hash of the whole row, each with a copy of
    the key's values; the list of these keys, at most ``PARTS`` rows, is broadcast.
    ``values`` is read more than once: pass a written table rather than a long plan.
    Returns the columns of ``rows``, then those of ``values`` without ``key`` and ``n``.
    """
    added = [c for c in values.columns if c not in (key, "n")]
    most = max(1, total // PARTS)
    slices = values.withColumn("_slices", F.ceil(F.col("n") / most).cast("int"))
    hot = slices.where("_slices > 1").select(key, "_slices")
    if hot.isEmpty():
        return rows.join(values.drop("n"), key).select(*rows.columns, *added)
    dealt = rows.join(F.broadcast(hot), key, "left").withColumn(
        "_slice", F.coalesce(F.pmod(F.xxhash64(*rows.columns), "_slices"), F.lit(0)).cast("int")
    )
    copies = slices.withColumn("_slice", F.explode(F.expr("sequence(0, _slices - 1)"))).drop("n", "_slices")
    joined = dealt.drop("_slices").join(copies, [key, "_slice"])
    return joined.select(*rows.columns, *added)
