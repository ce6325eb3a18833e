"""Joining rows to what a history said at their time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    history: DataFrame,
    on: Sequence[str],
    at: str,
    since: str,
    latest: str,
    period: Column | None = None,
) -> DataFrame:
    """``left`` with ``found``: of the history entries of its key dated ``since`` its time
    ``at`` or earlier, the one with the largest ``latest``, as a struct.

    The entries' order by date and by ``latest`` may differ: a later version can be dated
    earlier. Entries of the same time count. ``found`` is NULL without any, or if ``at`` is
    NULL; entries without a date never count. Keys match if they are equal, not if NULL.
    ``left`` keeps all its rows.

    Both tables go through one shuffle and one sort by key and time; nothing is paired. A
    key with very many rows can be split: ``period`` gives the part of time that a time
    belongs to, for a column called ``_at`` (such as ``F.trunc("_at", "month")``), rising
    with it. Each part then starts from the largest entry of the parts before.
    """
    on = list(on)
    others = [c for c in history.columns if c not in on]
    # Struct comparison starts with the first field.
    entry = F.struct(F.col(latest), *[c for c in others if c != latest]).alias("found")
    dated = history.where(F.col(since).isNotNull()).select(*on, F.col(since).alias("_at"), entry)
    asked = left.select(*on, F.col(at).alias("_at"), F.struct(*left.columns).alias("_row"))
    split = []
    if period is not None:
        split = ["_part"]
        asked, dated = asked.withColumn("_part", period), dated.withColumn("_part", period)
        parts = dated.groupBy(*on, "_part").agg(F.max("found").alias("found")).unionByName(
            asked.select(*on, "_part").distinct(), allowMissingColumns=True
        ).groupBy(*on, "_part").agg(F.max("found").alias("found"))
        earlier = Window.partitionBy(*on).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        carried = parts.withColumn("found", F.max("found").over(earlier)).where("found is not null")
        # Older than every time in the part.
        dated = dated.unionByName(carried, allowMissingColumns=True)
    rows = dated.unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy(*on, *split).orderBy(F.asc_nulls_first("_at")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    known = F.col("_row").isNotNull() & F.col(f"_row.{at}").isNotNull()
    for key in on:
        known &= F.col(key).isNotNull()
    return rows.withColumn("found", F.max("found").over(so_far)).where("_row is not null").select(
        "_row.*", F.when(known, F.col("found")).alias("found")
    )
