"""Reports per part of the day (Morning 5:00-11:59, Afternoon 12:00-16:59,
Evening 17:00-20:59, Night otherwise, including a missing time).

Every count here is a filter plus one hash aggregation, combined map-side, so
the shuffle carries at most (groups x tasks) rows however skewed the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import day_part, occurrence_year
from blotter.sources import crime_reports, read_csv_fields

# The premise text that marks a street report, compared exactly.
STREET = "STREET"

# Field positions of the report files read as untyped text.
TIME_FIELD = 3
PREMISE_FIELD = 15


def count_day_parts(reports: DataFrame, by: Sequence[str] = (), premise: str | None = STREET) -> DataFrame:
    """(by..., day_part, incident_count) over reports whose premise equals
    ``premise`` exactly (all reports when ``premise`` is None)."""
    if premise is not None:
        reports = reports.where(F.col("premis_desc") == premise)
    keyed = reports.select(*by, day_part("time_occ").alias("day_part"))
    return keyed.groupBy(*by, "day_part").agg(F.count(F.lit(1)).alias("incident_count"))


def busiest_first(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.col("incident_count").desc(), F.col("day_part").asc())


def street_day_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Street reports per part of the day, busiest first (ties by name)."""
    return busiest_first(count_day_parts(crime_reports(spark, base_dir)))


def day_parts_per_area(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_day_parts(crime_reports(spark, base_dir), by=("area",))


def day_parts_by_premise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every premise text as stored (NULL one group) against part of day."""
    return count_day_parts(crime_reports(spark, base_dir), by=("premis_desc",), premise=None)


def street_day_parts_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    reports = crime_reports(spark, base_dir).withColumn("year", occurrence_year("date_occ"))
    return count_day_parts(reports, by=("year",))


def street_day_parts_from_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Street day parts from report CSV files read as untyped positional fields.

    All files are read as one input; the time field is read as an integer
    (leading zeros allowed, anything else Night) and the premise compared as
    text.
    """
    fields = read_csv_fields(spark, paths, {"time_occ": TIME_FIELD, "premis_desc": PREMISE_FIELD})
    typed = fields.select(F.col("time_occ").try_cast("int").alias("time_occ"), "premis_desc")
    return busiest_first(count_day_parts(typed))


# ---------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect) over views named like the input
# tables, for checking the jobs above.

_DAY_PART_SQL = """CASE WHEN time_occ >= 500 AND time_occ < 1200 THEN 'Morning'
       WHEN time_occ >= 1200 AND time_occ < 1700 THEN 'Afternoon'
       WHEN time_occ >= 1700 AND time_occ < 2100 THEN 'Evening' ELSE 'Night' END"""

_REPORTS_SQL = "(SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_present)"

STREET_DAY_PARTS_SQL = f"""
SELECT {_DAY_PART_SQL} AS day_part, count(*) AS incident_count
FROM {_REPORTS_SQL} WHERE premis_desc = 'STREET' GROUP BY 1 ORDER BY 2 DESC, 1
"""

DAY_PARTS_PER_AREA_SQL = f"""
SELECT area, {_DAY_PART_SQL} AS day_part, count(*) AS incident_count
FROM {_REPORTS_SQL} WHERE premis_desc = 'STREET' GROUP BY 1, 2
"""

DAY_PARTS_BY_PREMISE_SQL = f"""
SELECT premis_desc, {_DAY_PART_SQL} AS day_part, count(*) AS incident_count
FROM {_REPORTS_SQL} GROUP BY 1, 2
"""

STREET_DAY_PARTS_BY_YEAR_SQL = f"""
SELECT CAST(year(try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS year,
       {_DAY_PART_SQL} AS day_part, count(*) AS incident_count
FROM {_REPORTS_SQL} WHERE premis_desc = 'STREET' GROUP BY 1, 2
"""
