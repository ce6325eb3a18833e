"""Caller-written SQL over the input tables registered under their names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.sources import crime_extracts, police_stations, rev_geocodes, sql_over_views, zip_incomes
from blotter.schemas import EXTRACT_TABLES

# An example of the SQL the views serve: street and firearm reports per
# station division and occurrence year, through nested derived tables and
# back-quoted names.
DIVISION_YEAR_SQL = """
SELECT `division`, `year`, `street reports`, `firearm reports`
FROM (
    SELECT s.division AS `division`, r.`year` AS `year`,
           SUM(CASE WHEN r.premis_desc = 'STREET' THEN 1 ELSE 0 END) AS `street reports`,
           SUM(CASE WHEN CAST(r.weapon_used_cd AS STRING) LIKE '1%' THEN 1 ELSE 0 END) AS `firearm reports`
    FROM (
        SELECT area, premis_desc, weapon_used_cd,
               YEAR(TRY_TO_TIMESTAMP(date_occ, 'MM/dd/yyyy hh:mm:ss a')) AS `year`
        FROM (SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_present) both_extracts
    ) r
    JOIN (
        SELECT prec, division FROM (
            SELECT prec, division, ROW_NUMBER() OVER (PARTITION BY prec ORDER BY fid DESC) AS `line rank`
            FROM police_stations
        ) ranked WHERE `line rank` = 1
    ) s ON r.area = s.prec
    GROUP BY s.division, r.`year`
) per_division
"""


def report_views(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The five input tables by name."""
    extracts = crime_extracts(spark, base_dir)
    views = {EXTRACT_TABLES[no]: df for no, df in extracts.items()}
    views["rev_geocodes"] = rev_geocodes(spark, base_dir)
    views["zip_incomes"] = zip_incomes(spark, base_dir)
    views["police_stations"] = police_stations(spark, base_dir)
    return views


def sql_over_report_views(spark: SparkSession, base_dir: str, query: str = DIVISION_YEAR_SQL) -> DataFrame:
    """Run ``query`` with the input tables registered as views."""
    return sql_over_views(spark, query, report_views(spark, base_dir))


# The same question in the DuckDB dialect, over views named like the inputs.
DIVISION_YEAR_DUCKDB_SQL = """
SELECT s.division AS "division", CAST(year(try_strptime(r.date_occ, '%m/%d/%Y %I:%M:%S %p')) AS INTEGER) AS "year",
       sum(CASE WHEN r.premis_desc = 'STREET' THEN 1 ELSE 0 END) AS "street reports",
       sum(CASE WHEN CAST(r.weapon_used_cd AS VARCHAR) LIKE '1%' THEN 1 ELSE 0 END) AS "firearm reports"
FROM (SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_present) r
JOIN (SELECT prec, division FROM police_stations QUALIFY row_number() OVER (PARTITION BY prec ORDER BY fid DESC) = 1) s
  ON r.area = s.prec
GROUP BY 1, 2
"""

__all__ = ["DIVISION_YEAR_DUCKDB_SQL", "DIVISION_YEAR_SQL", "report_views", "sql_over_report_views"]
