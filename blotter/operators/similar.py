"""Joining texts that are nearly equal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def closest_text(texts: DataFrame, known: DataFrame, column: str, by: Sequence[str] = (), most: int = 3) -> DataFrame:
    """``texts`` with ``matched`` and ``edit_distance``: the known text with the fewest
    characters inserted, deleted or replaced, at most ``most``; equal distances go to the
    first in text order. Texts without a match are left out.

    Both tables hold distinct (``by``, ``column``) and match within equal ``by`` only. A
    known text is cut into ``most`` + 1 pieces: so many edits leave one piece as it was,
    moved by a few places. Only texts that share a piece are compared.
    """
    by, cuts = list(by), most + 1
    # Length and start of piece i of a text of size characters; the last ones are longer.
    length = f"(size div {cuts} + if(i >= {cuts} - size % {cuts}, 1, 0))"
    start = f"(i * (size div {cuts}) + greatest(0, i - {cuts} + size % {cuts}))"
    pieces = known.where(F.col(column).isNotNull()).select(*by, F.col(column).alias("matched")).select(
        "*", F.length("matched").alias("size"), F.explode(F.sequence(F.lit(0), F.lit(most))).alias("i")
    ).select(*by, "matched", "size", "i", F.expr(f"substr(matched, {start} + 1, {length})").alias("piece"))
    # With edits before a piece and after it, it can only have moved so far.
    sized = texts.where(F.col(column).isNotNull()).select(*by, column, F.length(column).alias("own")).select(
        "*", F.explode(F.expr(f"sequence(greatest(0, own - {most}), own + {most})")).alias("size")
    ).select("*", F.explode(F.sequence(F.lit(0), F.lit(most))).alias("i"))
    low = f"greatest(0, {start} - i, {start} + own - size - {most} + i)"
    high = f"least(own - {length}, {start} + i, {start} + own - size + {most} - i)"
    ranged = sized.select("*", F.expr(low).alias("low"), F.expr(high).alias("high")).where("low <= high")
    wanted = ranged.select("*", F.explode(F.sequence("low", "high")).alias("at")).select(
        *by, column, "size", "i", F.expr(f"substr({column}, at + 1, {length})").alias("piece")
    )
    met = wanted.join(pieces, [*by, "size", "i", "piece"]).withColumn("edits", F.levenshtein(column, "matched", most))
    best = F.min(F.struct("edits", "matched")).alias("best")
    return met.where("edits >= 0").groupBy(*by, column).agg(best).select(
        *by, column, "best.matched", F.col("best.edits").alias("edit_distance")
    )
