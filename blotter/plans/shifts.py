"""Months in which an area's level of reports shifted lastingly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.plans.reports import monthly_counts
from blotter.session import cut_lineage
from blotter.sources import crime_reports

# Months that a stretch must have to be split, and the strength of a shift that splits it:
# the 5% point of the largest value of a Brownian bridge.
LEAST_MONTHS = 24
LEAST_STRENGTH = 1.36


def level_shifts(counts: np.ndarray, first_month: int) -> list[tuple[int, float, float, float]]:
    """(place, strength, mean before, mean after) of each shift in monthly counts.

    Counts are compared with the mean of their calendar month (``first_month`` is that of
    the first one, 0 to 11). Where their sums stray furthest from a steady course, a
    stretch is split, and both parts are looked at again.
    """
    season = (np.arange(len(counts)) + first_month) % 12
    usual = np.bincount(season, counts, 12) / np.maximum(np.bincount(season, minlength=12), 1)
    residuals = counts - usual[season]
    found, stretches = [], [(0, len(counts))]
    while stretches:
        low, high = stretches.pop()
        part = residuals[low:high]
        spread = part.std() if len(part) >= LEAST_MONTHS else 0.0
        if spread < 1e-9:
            continue
        sums = np.abs(np.cumsum(part - part.mean())[:-1])
        # Equal sums must not be told apart by rounding errors.
        split = low + 1 + int(np.argmax(sums >= sums.max() - 1e-9))
        strength = float(sums.max() / (spread * np.sqrt(len(part))))
        if strength >= LEAST_STRENGTH:
            found.append((split, strength, float(counts[low:split].mean()), float(counts[split:high].mean())))
            stretches += [(low, split), (split, high)]
    return sorted(found)


def shifts_per_area(counts: DataFrame) -> DataFrame:
    """(area, year, month, strength, mean_before, mean_after) from stored (area, year,
    month, incident_count). A month is missing where an area had no reports. Each area's
    months, a few hundred at most, are one group."""
    at = F.col("year") * 12 + F.col("month") - 1
    first, last = counts.agg(F.min(at), F.max(at)).first()

    def find(area: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(last - first + 1)
        series[area["year"] * 12 + area["month"] - 1 - first] = area["incident_count"]
        rows = [
            (area["area"].iloc[0], *divmod(first + place, 12), *numbers) for place, *numbers in level_shifts(series, first % 12)
        ]
        return pd.DataFrame(rows, columns=["area", "year", "month", "strength", "mean_before", "mean_after"])

    schema = "area int, year int, month int, strength double, mean_before double, mean_after double"
    return counts.groupBy("area").applyInPandas(find, schema).withColumn("month", F.col("month") + 1)


def area_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lasting shifts in the monthly reports of every area, apart from the seasons."""
    counts = monthly_counts(crime_reports(spark, base_dir), by=("area",)).where("year is not null")
    return shifts_per_area(cut_lineage(counts, "monthly-counts"))
