"""Positions for unlocated reports, from the block addresses of located ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.util import as_col
from blotter.operators.similar import closest_text
from blotter.session import cut_lineage

# Most characters by which a mistyped address may differ.
MOST_EDITS = 3


def plain_address(location: Column | str) -> Column:
    """A block address in upper case with single spaces, none at its ends."""
    return F.trim(F.regexp_replace(F.upper(as_col(location)), r"\s+", " "))


def is_located() -> Column:
    return F.coalesce((F.col("lat") != 0) & (F.col("lon") != 0), F.lit(False))


def positions_by_address(reports: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """The unlocated rows of ``reports`` (dr_no, area, address, lat, lon) with the best
    matching known address of their area, how far it is from their own, and its usual
    position; NULLs without a match.

    Every distinct address is looked up once. An address's position is its most frequent
    one; ties go to the smaller latitude, then longitude.
    """
    key = ["area", "address"]
    counted = reports.where(is_located()).groupBy(*key, "lat", "lon").agg(F.count(F.lit(1)).alias("n"))
    known = counted.groupBy(*key).agg(F.min(F.struct(-F.col("n"), "lat", "lon")).alias("at"))
    known = cut_lineage(known.select(*key, "at.lat", "at.lon"), "known-addresses")
    lost = reports.where(~is_located()).select("dr_no", *key)
    matches = closest_text(lost.select(*key).distinct(), known.select(*key), "address", by=["area"], most=most_edits)
    found = matches.join(known.withColumnRenamed("address", "matched"), ["area", "matched"])
    return lost.join(found, key, "left").select(
        "dr_no", *key, F.col("matched").alias("matched_address"), "edit_distance", "lat", "lon"
    )
