"""Row-level views and data-quality checks of the report feed.

All of these are narrow (scan, filter, project) except the distinct and
duplicate checks, which need one or two shuffles. Projections reach the
Parquet scans, so each job reads only the columns it returns or tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import (
    day_part,
    firearm_by_pattern,
    firearm_by_prefix,
    occurrence_month,
    occurrence_time,
    occurrence_year,
)
from blotter.operators import lookup_join
from blotter.schemas import CRIME_COLUMNS
from blotter.session import cut_lineage, work_dir
from blotter.sources import crime_reports, police_stations

# ---------------------------------------------------------------------------
# Transformations over the combined report table


def parse_occurrence(reports: DataFrame) -> DataFrame:
    """dr_no, date_occ, occurred_at (UTC), occ_year, occ_month per report row.

    Invalid or missing day text gives NULL in all three derived columns.
    """
    tz = reports.sparkSession.conf.get("spark.sql.session.timeZone")
    parsed = occurrence_time("date_occ")
    # The text names a wall-clock day; read it as UTC whatever the session zone.
    occurred_at = parsed if tz in ("UTC", "Etc/UTC", "Z", "+00:00") else F.from_utc_timestamp(parsed, tz)
    return reports.select(
        "dr_no",
        "date_occ",
        occurred_at.alias("occurred_at"),
        F.year(parsed).alias("occ_year"),
        F.month(parsed).alias("occ_month"),
    )


def flag_invalid_dates(reports: DataFrame) -> DataFrame:
    """Add ``reason``: NULL for a valid occurrence day, else 'missing' or
    'unparseable'."""
    reason = (
        F.when(F.col("date_occ").isNull(), F.lit("missing"))
        .when(occurrence_time("date_occ").isNull(), F.lit("unparseable"))
    )
    return reports.withColumn("reason", reason)


def label_day_parts(reports: DataFrame) -> DataFrame:
    return reports.select("dr_no", "time_occ", day_part("time_occ").alias("day_part"))


def located(reports: DataFrame) -> DataFrame:
    """Reports with both coordinates present and non-zero."""
    return reports.where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0)
    )


def duplicate_numbers(reports_with_extract: DataFrame) -> DataFrame:
    """Report numbers filed more than once, with copy, version and extract counts.

    Almost all numbers are unique, so the repeated ones are found from the number
    alone and written once. Only their rows are then compared in full. Rows without
    a number are left out.
    """
    numbers = reports_with_extract.where(F.col("dr_no").isNotNull()).groupBy("dr_no").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.bit_or(F.pow(F.lit(2), F.col("extract") - 1).cast("long")).alias("extracts"),
    )
    repeated = cut_lineage(numbers.where(F.col("row_count") > 1), "repeated-numbers")
    rows = lookup_join(reports_with_extract.select(*CRIME_COLUMNS), repeated, "dr_no", how="left_semi")
    versions = rows.distinct().groupBy("dr_no").agg(F.count(F.lit(1)).alias("version_count"))
    return versions.join(repeated, "dr_no").select(
        "dr_no",
        "row_count",
        "version_count",
        F.bit_count("extracts").cast("int").alias("extract_count"),
    )


def monthly_counts(reports: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Reports per (by..., year, month) of occurrence; invalid days form one
    NULL group."""
    keyed = reports.select(
        *by,
        occurrence_year("date_occ").alias("year"),
        occurrence_month("date_occ").alias("month"),
    )
    return keyed.groupBy(*by, "year", "month").agg(F.count(F.lit(1)).alias("incident_count"))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables


def crime_reports_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both extracts as one table, every row kept, named as the first."""
    return crime_reports(spark, base_dir)


def crime_reports_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both extracts with exact repeated rows removed (NULL equals NULL);
    revised versions of a report number are all kept."""
    return crime_reports(spark, base_dir).distinct()


def occurrence_dates_parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_occurrence(crime_reports(spark, base_dir))


def split_by_date(reports_with_extract: DataFrame, quarantine_dir: str) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) report rows by whether their occurrence day parses.

    The invalid rows are written to ``quarantine_dir`` as Parquet (extract, dr_no,
    date_occ, reason) and read back. The valid rows are handed on as they came, for
    later jobs to read straight from the input.
    """
    flagged = flag_invalid_dates(reports_with_extract)
    invalid = flagged.where(F.col("reason").isNotNull()).select("extract", "dr_no", "date_occ", "reason")
    invalid.write.mode("errorifexists").parquet(quarantine_dir)
    valid = flagged.where(F.col("reason").isNull()).drop("reason")
    return valid, reports_with_extract.sparkSession.read.parquet(quarantine_dir)


def invalid_occurrence_dates(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The rows that :func:`split_by_date` quarantines in ``quarantine_dir`` (a
    fresh folder under the checkpoint root if not given)."""
    reports = crime_reports(spark, base_dir, with_extract=True)
    return split_by_date(reports, quarantine_dir or work_dir(spark, "quarantine"))[1]


def report_day_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    return label_day_parts(crime_reports(spark, base_dir))


def geolocated_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    return located(crime_reports(spark, base_dir)).select("dr_no", "area", "lat", "lon")


def firearm_reports_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports whose weapon code starts with 1 (the station-join rule)."""
    reports = crime_reports(spark, base_dir)
    return reports.where(firearm_by_prefix("weapon_used_cd")).select("dr_no", "area", "weapon_used_cd", "lat", "lon")


def firearm_reports_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports whose weapon code contains 1 and two more digits (the distance rule)."""
    reports = crime_reports(spark, base_dir)
    return reports.where(firearm_by_pattern("weapon_used_cd")).select("dr_no", "area", "weapon_used_cd", "lat", "lon")


def duplicate_report_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_numbers(crime_reports(spark, base_dir, with_extract=True))


def monthly_report_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_counts(crime_reports(spark, base_dir))


def monthly_counts_by_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per extract, to show late reports landing in the other extract."""
    return monthly_counts(crime_reports(spark, base_dir, with_extract=True), by=("extract",))


def precinct_station_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports per area against station rows per precinct (0 where absent).

    Both sides are aggregated before the join, so the join sees one row per
    precinct on each side.
    """
    reports = crime_reports(spark, base_dir).groupBy(F.col("area").alias("precinct")).agg(
        F.count(F.lit(1)).alias("report_count")
    )
    stations = police_stations(spark, base_dir).groupBy(F.col("prec").alias("precinct")).agg(
        F.count(F.lit(1)).alias("station_count")
    )
    joined = reports.join(stations, "precinct", "full_outer")
    return joined.select(
        "precinct",
        F.coalesce("report_count", F.lit(0)).alias("report_count"),
        F.coalesce("station_count", F.lit(0)).alias("station_count"),
    )


# ---------------------------------------------------------------------------
# The same results as SQL (DuckDB dialect) over views named like the input
# tables, for checking the jobs above.

REPORTS_UNION_SQL = """
SELECT * FROM crimes_2010_2019 UNION ALL SELECT * FROM crimes_2020_present
"""

REPORTS_WITH_EXTRACT_SQL = """
SELECT 1 AS extract, * FROM crimes_2010_2019
UNION ALL SELECT 2 AS extract, * FROM crimes_2020_present
"""

DISTINCT_REPORTS_SQL = f"SELECT DISTINCT * FROM ({REPORTS_UNION_SQL})"

OCCURRENCE_DATES_SQL = f"""
SELECT dr_no, date_occ, ts AS occurred_at,
       CAST(year(ts) AS INTEGER) AS occ_year, CAST(month(ts) AS INTEGER) AS occ_month
FROM (SELECT *, try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS ts FROM ({REPORTS_UNION_SQL}))
"""

INVALID_DATES_SQL = f"""
SELECT extract, dr_no, date_occ,
       CASE WHEN date_occ IS NULL THEN 'missing' ELSE 'unparseable' END AS reason
FROM ({REPORTS_WITH_EXTRACT_SQL})
WHERE try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') IS NULL
"""

DAY_PARTS_SQL = f"""
SELECT dr_no, time_occ,
  CASE WHEN time_occ >= 500 AND time_occ < 1200 THEN 'Morning'
       WHEN time_occ >= 1200 AND time_occ < 1700 THEN 'Afternoon'
       WHEN time_occ >= 1700 AND time_occ < 2100 THEN 'Evening'
       ELSE 'Night' END AS day_part
FROM ({REPORTS_UNION_SQL})
"""

GEOLOCATED_SQL = f"""
SELECT dr_no, area, lat, lon FROM ({REPORTS_UNION_SQL})
WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0
"""

FIREARM_PREFIX_SQL = f"""
SELECT dr_no, area, weapon_used_cd, lat, lon FROM ({REPORTS_UNION_SQL})
WHERE starts_with(CAST(weapon_used_cd AS VARCHAR), '1')
"""

FIREARM_REGEX_SQL = f"""
SELECT dr_no, area, weapon_used_cd, lat, lon FROM ({REPORTS_UNION_SQL})
WHERE regexp_matches(CAST(weapon_used_cd AS VARCHAR), '1[0-9]{{2}}')
"""

DUPLICATE_NUMBERS_SQL = f"""
WITH r AS ({REPORTS_WITH_EXTRACT_SQL}),
v AS (SELECT DISTINCT * EXCLUDE (extract) FROM r)
SELECT n.dr_no, n.row_count, v2.version_count, n.extract_count
FROM (SELECT dr_no, count(*) AS row_count, CAST(count(DISTINCT extract) AS INTEGER) AS extract_count
      FROM r GROUP BY dr_no HAVING count(*) > 1) n
JOIN (SELECT dr_no, count(*) AS version_count FROM v GROUP BY dr_no) v2 USING (dr_no)
"""

MONTHLY_COUNTS_SQL = f"""
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS incident_count
FROM (SELECT try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS ts FROM ({REPORTS_UNION_SQL}))
GROUP BY 1, 2
"""

MONTHLY_COUNTS_BY_EXTRACT_SQL = f"""
SELECT extract, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       count(*) AS incident_count
FROM (SELECT extract, try_strptime(date_occ, '%m/%d/%Y %I:%M:%S %p') AS ts FROM ({REPORTS_WITH_EXTRACT_SQL}))
GROUP BY 1, 2, 3
"""

STATION_COVERAGE_SQL = f"""
SELECT coalesce(r.precinct, s.precinct) AS precinct,
       coalesce(r.report_count, 0) AS report_count, coalesce(s.station_count, 0) AS station_count
FROM (SELECT area AS precinct, count(*) AS report_count FROM ({REPORTS_UNION_SQL}) GROUP BY 1) r
FULL OUTER JOIN (SELECT prec AS precinct, count(*) AS station_count FROM police_stations GROUP BY 1) s
ON r.precinct = s.precinct
"""
