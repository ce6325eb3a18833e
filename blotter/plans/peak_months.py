"""The busiest occurrence months of each year.

Reports are counted per (year, month) first; only the few hundred resulting
rows reach the ranking window, which Spark limits per year before sorting.
Rows with an invalid occurrence day form their own NULL year, ranked like any
other year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators import top_n_per_group
from blotter.plans.reports import monthly_counts
from blotter.schemas import CRIME_SCHEMA
from blotter.sources import crime_extracts, crime_reports, read_by_format


def rank_peak_months(reports: DataFrame, n: int = 3, by: Sequence[str] = ()) -> DataFrame:
    """(by..., year, month, incident_count, ranking) for months densely ranked
    1..n by count within each (by..., year)."""
    counts = monthly_counts(reports, by=tuple(by))
    ranked = top_n_per_group(counts, [*by, "year"], F.col("incident_count").desc(), n=n, method="dense")
    return ranked.select(*by, "year", "month", "incident_count", F.col("ranking").cast("int"))


def peak_months_dense(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Per year, the n busiest months over both extracts (dense ranking)."""
    return rank_peak_months(crime_reports(spark, base_dir), n=n)


def peak_months_per_area(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Per area and year, the n busiest months (dense ranking)."""
    return rank_peak_months(crime_reports(spark, base_dir), n=n, by=("area",))


def peak_months_from_files(spark: SparkSession, paths: Sequence[str], fmt: str, n: int = 3) -> DataFrame:
    """Peak months from extracts stored as ``csv`` or ``parquet`` files.

    Any other format is rejected before anything is read. CSV is read with
    the declared report schema, so both formats give identical rows.
    """
    reports = read_by_format(spark, paths, fmt, schema=CRIME_SCHEMA)
    return rank_peak_months(reports, n=n)


def peak_months_sql_rank(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Peak months from counts that are never added across extracts.

    Each extract is counted on its own, and a month whose count is equal in both
    appears once. Ranks have gaps after ties.
    """
    counts = [monthly_counts(extract) for extract in crime_extracts(spark, base_dir).values()]
    merged = counts[0].union(counts[1]).distinct()
    ranked = top_n_per_group(merged, ["year"], F.col("incident_count").desc(), n=n, method="rank")
    return ranked.select("year", "month", F.col("incident_count").alias("crime_total"), F.col("ranking").cast("int"))


# ---------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect) over views named like the input
# tables, for checking the jobs above.

_MONTHLY_SQL = """
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS incident_count
FROM (SELECT try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS ts FROM crimes_2010_2019
      UNION ALL SELECT try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') FROM crimes_2020_present)
GROUP BY 1, 2
"""

PEAK_MONTHS_DENSE_SQL = f"""
SELECT year, month, incident_count, ranking FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY incident_count DESC) AS INTEGER) AS ranking
  FROM ({_MONTHLY_SQL})) WHERE ranking <= 3
"""

PEAK_MONTHS_PER_AREA_SQL = """
SELECT area, year, month, incident_count, ranking FROM (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY area, year ORDER BY incident_count DESC) AS INTEGER) AS ranking
  FROM (SELECT area, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
               count(*) AS incident_count
        FROM (SELECT area, try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS ts FROM crimes_2010_2019
              UNION ALL SELECT area, try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') FROM crimes_2020_present)
        GROUP BY 1, 2, 3)) WHERE ranking <= 3
"""

PEAK_MONTHS_SQL_RANK_DUCKDB = """
SELECT year, month, crime_total, ranking FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY crime_total DESC) AS INTEGER) AS ranking FROM (
    SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS crime_total
    FROM (SELECT try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS ts FROM crimes_2010_2019) GROUP BY 1, 2
    UNION
    SELECT CAST(year(ts) AS INTEGER), CAST(month(ts) AS INTEGER), count(*)
    FROM (SELECT try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS ts FROM crimes_2020_present) GROUP BY 1, 2))
WHERE ranking <= 3
"""
