"""Victim age profiles, reporting delays and case-status revisions.

Both are single aggregations over the report table, combined map-side, so
skewed areas or years shuffle no more than one partial row per group and
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import occurrence_time
from blotter.sources import crime_reports

# Victim age bands: (label, lowest age, highest age), both inclusive. An age
# of 0 means unknown or no person and is not a victim age; negative ages are
# recording errors and are skipped as well.
AGE_BANDS: list[tuple[str, int, int | None]] = [
    ("0-17", 1, 17),
    ("18-24", 18, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65+", 65, None),
]

# A report filed more than this many days after the occurrence day is late.
LATE_AFTER_DAYS = 30


def age_band(c: str = "vict_age"):
    """Band label of a victim age; NULL for 0, negative or missing ages."""
    age = F.col(c)
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = (age >= lo) if hi is None else ((age >= lo) & (age <= hi))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def victims_by_area_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Victims (rows with a positive vict_age) per area and age band, with
    their mean age, over both extracts, repeats kept."""
    reports = crime_reports(spark, base_dir).where(F.col("vict_age") > 0)
    return reports.groupBy("area", age_band().alias("age_band")).agg(
        F.count(F.lit(1)).alias("victim_count"), F.avg("vict_age").alias("mean_age")
    )


def report_delay_by_year(spark: SparkSession, base_dir: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per occurrence year: how long reports took to be filed.

    Over rows of both extracts whose occurrence and report days both parse:
    report_count, avg_delay_days and max_delay_days (report day minus
    occurrence day), late_count (filed more than ``late_after_days`` days
    after) and early_count (filed before the day it says it occurred, a
    recording error). Rows with an unparseable day are left out.
    """
    reports = crime_reports(spark, base_dir).select(
        F.to_date(occurrence_time("date_occ")).alias("occurred"),
        F.to_date(occurrence_time("date_rptd")).alias("reported"),
    )
    dated = reports.where(F.col("occurred").isNotNull() & F.col("reported").isNotNull()).select(
        F.year("occurred").alias("year"), F.datediff("reported", "occurred").alias("delay")
    )
    return dated.groupBy("year").agg(
        F.count(F.lit(1)).alias("report_count"),
        F.avg("delay").alias("avg_delay_days"),
        F.max("delay").alias("max_delay_days"),
        F.count_if(F.col("delay") > late_after_days).alias("late_count"),
        F.count_if(F.col("delay") < 0).alias("early_count"),
    )


def status_changes_per_area(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report numbers filed again with a different case status, per area and
    set of statuses seen.

    A report number counts when its rows (over both extracts) carry at least
    two distinct non-NULL statuses; nothing orders the versions, so the
    statuses are given as a sorted, comma-joined set. One row per (area,
    statuses): report_count. The first aggregation reduces each report
    number to its few distinct statuses map-side, so a report number never
    brings more than a handful of values into one group.
    """
    reports = crime_reports(spark, base_dir).where(F.col("status").isNotNull())
    versions = reports.groupBy("dr_no", "area").agg(F.array_sort(F.collect_set("status")).alias("seen"))
    changed = versions.where(F.size("seen") >= 2)
    return changed.groupBy("area", F.array_join("seen", ",").alias("statuses")).agg(
        F.count(F.lit(1)).alias("report_count")
    )


# ---------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect) over views named like the input
# tables, for checking the jobs above.

_REPORTS = "(SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_present)"

VICTIMS_BY_AREA_AGE_BAND_SQL = f"""
SELECT area,
  CASE WHEN vict_age <= 17 THEN '0-17' WHEN vict_age <= 24 THEN '18-24' WHEN vict_age <= 34 THEN '25-34'
       WHEN vict_age <= 44 THEN '35-44' WHEN vict_age <= 54 THEN '45-54' WHEN vict_age <= 64 THEN '55-64'
       ELSE '65+' END AS age_band,
  count(*) AS victim_count, avg(vict_age) AS mean_age
FROM {_REPORTS} WHERE vict_age > 0 GROUP BY 1, 2
"""

REPORT_DELAY_BY_YEAR_SQL = f"""
SELECT CAST(year(o) AS INTEGER) AS year, count(*) AS report_count,
       avg(date_diff('day', o, r)) AS avg_delay_days, CAST(max(date_diff('day', o, r)) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE date_diff('day', o, r) > 30) AS late_count,
       count(*) FILTER (WHERE date_diff('day', o, r) < 0) AS early_count
FROM (SELECT CAST(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS o,
             CAST(try_strptime(date_rptd, '%m/%d/%Y %I:%M:%S %p') AS DATE) AS r FROM {_REPORTS})
WHERE o IS NOT NULL AND r IS NOT NULL GROUP BY 1
"""

STATUS_CHANGES_PER_AREA_SQL = f"""
SELECT area, statuses, count(*) AS report_count FROM (
  SELECT dr_no, area, string_agg(DISTINCT status, ',' ORDER BY status) AS statuses, count(DISTINCT status) AS n
  FROM {_REPORTS} WHERE status IS NOT NULL GROUP BY dr_no, area)
WHERE n >= 2 GROUP BY 1, 2
"""
