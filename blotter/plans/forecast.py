"""Forecast of each area's reports for the coming month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import occurrence_time
from blotter.session import cut_lineage
from blotter.sources import crime_reports

FORECAST_YEAR = 2023
# Months that give an area's level, and the city's seasons. The last month before the
# forecast is left out of the level, since many of its reports have not been filed yet.
LEVEL_MONTHS = 12
SEASON_MONTHS = 60


def _month_number(day: str):
    when = occurrence_time(day)
    return F.year(when) * 12 + F.month(when) - 1


def forecast_months(counts: DataFrame, first: int, months: int = 12) -> DataFrame:
    """(area, target, predicted_count) for ``months`` months from number ``first`` on.

    ``counts`` holds (area, at, filed, n): reports by month of occurrence and of filing. A
    forecast takes the area's monthly mean of the last year, times how much busier than
    others the calendar month was in the whole city over five years. It only knows what
    was filed before its month.
    """
    target = F.explode(F.sequence(F.lit(first), F.lit(first + months - 1)))
    known = counts.withColumn("target", target).where("filed < target and at < target")
    age = F.col("target") - F.col("at")
    level = known.groupBy("target", "area").agg(
        (F.sum(F.when((age > 1) & (age <= LEVEL_MONTHS + 1), F.col("n")).otherwise(0)) / LEVEL_MONTHS).alias("level")
    )
    same = (F.col("target") - F.col("at")) % 12 == 0
    season = known.where(age <= SEASON_MONTHS).groupBy("target").agg(
        (F.sum(F.when(same, F.col("n")).otherwise(0)) * 12 / F.sum("n")).alias("season")
    )
    return level.join(season, "target", "left").select(
        "area", "target", (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("predicted_count")
    )


def area_month_forecast(spark: SparkSession, base_dir: str, year: int = FORECAST_YEAR) -> DataFrame:
    """Each area's reports in every month of ``year``, beside what would have been
    forecast for it just before."""
    counts = crime_reports(spark, base_dir).select(
        "area", _month_number("date_occ").alias("at"), _month_number("date_rptd").alias("filed")
    ).groupBy("area", "at", "filed").agg(F.count(F.lit(1)).alias("n"))
    # A few rows for each area and month.
    counts = cut_lineage(counts, "monthly-counts")
    first = year * 12
    areas = counts.where(F.col("filed") < first).select("area").distinct()
    months = areas.withColumn("target", F.explode(F.sequence(F.lit(first), F.lit(first + 11))))
    happened = counts.groupBy("area", F.col("at").alias("target")).agg(F.sum("n").alias("incident_count"))
    found = months.join(happened, ["area", "target"], "left").join(forecast_months(counts, first), ["area", "target"], "left")
    return found.select(
        "area", (F.col("target") % 12 + 1).cast("int").alias("month"),
        F.coalesce("incident_count", F.lit(0)).cast("long").alias("incident_count"),
        F.coalesce("predicted_count", F.lit(0.0)).alias("predicted_count"),
    )
